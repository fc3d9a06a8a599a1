"""Groups of near-duplicate texts: an exact similarity join of word shingles, cut vertically.

The range of shingle hashes is cut into fragments. Every task sends each fragment its part of the
shingle sets of its documents, packed; the fragment counts in how many documents each shingle occurs
and sends back only those that occur in more than one. A document can link only if enough of its
shingles come back, which most documents fail, so the comparison proper runs on few of them.

Equal sets become one representative. Representatives meet where their rarest shingles agree (two
sets above the threshold always share one among those). In every list of such representatives one
is the hub that the others are compared with, at first the text that the others resemble most, so a
list costs one comparison per member, not one per pair; members already known to be connected are
not compared again, and lists without others are dropped. After a few rounds the pairs of
different groups that no hub has settled are compared one by one, but for those whose parity bits
already differ in too many places. Overlaps are counted per fragment and summed per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.plan import bounded_broadcast, materialized
from ledgerloom.llm.hashing import mixed, pack, pack_keys, unpack, unpack_keys, word_hashes
from ledgerloom.llm.tokens import slices

#: Rounds of comparisons with hubs before the rest is compared pair by pair.
HUB_ROUNDS = 3
#: Lists in which a set meets a hub in one round.
HUB_LISTS = 4
#: Vertical cuts of one set when overlaps are counted.
CUTS = 8
#: Shingles that a task gathers before it sends them.
CHUNK = 1_000_000
LOW = np.uint64((1 << 48) - 1)
PACKED = "fragment int, chunk long, tokens binary, levels binary, owners binary, ids binary, sizes binary"


def shingle_sets(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, and the text each belongs to, ordered by text and hash.
    A text of fewer words gives one shingle of all its words; one without words gives none."""
    word, owner = word_hashes(texts)
    if not len(word):
        return word, owner
    with np.errstate(over="ignore"):
        count = np.bincount(owner, minlength=len(texts))
        begin = np.cumsum(count) - count
        left = count[owner] - (np.arange(len(word)) - begin[owner])  # words from here to the text's end
        used = (left >= words) | (left == count[owner])
        h = np.zeros(len(word), np.uint64)
        padded = np.concatenate([word, np.zeros(words, np.uint64)])
        for i in range(words):
            h = mixed(h + np.where(left > i, padded[i : i + len(word)], np.uint64(0)) + np.uint64(i))
    h, owner = h[used], owner[used]
    order = np.lexsort((h, owner))
    h, owner = h[order], owner[order]
    new = np.concatenate([[True], (h[1:] != h[:-1]) | (owner[1:] != owner[:-1])])
    return h[new], owner[new]


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


_PACKED = pa.schema(
    [("fragment", pa.int32()), ("chunk", pa.int64())]
    + [(c, pa.binary()) for c in ("tokens", "levels", "owners", "ids", "sizes")]
)


def shared_shingles(docs: DataFrame, key: str, text: str, words: int, least: float) -> DataFrame:
    """Per document: ``key``, n_shingles, ``tokens``: its shingles that other documents have too, as
    numbers from rare to frequent, null if they are fewer than the share ``least`` of its set; and
    ``spread``: how frequent they are on average."""
    fragments = min(1 << 14, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, held, size = TaskContext.get().partitionId() << 32, [], 0

        def flush() -> pa.RecordBatch:
            base = np.cumsum([0, *[len(ids) for ids, _, _ in held]])
            ids = np.concatenate([ids for ids, _, _ in held])
            h = np.concatenate([h for _, h, _ in held])
            owner = np.concatenate([o + b for (_, _, o), b in zip(held, base)])
            part = ((h >> np.uint64(48)) * np.uint64(fragments)) >> np.uint64(16)
            low = h & LOW
            order = np.lexsort((low, part))
            low, owner32 = low[order], owner[order].astype(np.uint32)
            cuts = np.searchsorted(part[order], np.arange(fragments + 1))
            sizes = np.bincount(owner, minlength=len(ids))
            rows = []
            for f, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if b > a or f == 0:
                    about = (pack(ids), pack(sizes)) if f == 0 else (None, None)
                    rows.append((f, chunk, pack_keys(low[a:b]), None, pack(owner32[a:b]), *about))
            return _batch(rows, _PACKED)

        for batch in batches:
            for at, n in slices(batch.column(1), 1_000_000):
                part = batch.slice(at, n)
                h, owner = shingle_sets(part.column(1).to_pylist(), words)
                held.append((part.column(0).to_numpy(zero_copy_only=False).astype(np.int64), h, owner))
                size += len(h)
                if size > CHUNK:
                    yield flush()
                    chunk, held, size = chunk + 1, [], 0
        if held:
            yield flush()

    def count(table: pa.Table) -> pa.Table:
        """In one fragment: keeps the shingles that more than one document has, with the level of their
        number of documents."""
        tokens = [unpack_keys(t.as_py()) for t in table["tokens"]]
        every = np.concatenate(tokens)
        every.sort()
        begin = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])[: len(every)])
        found = np.diff(begin, append=len(every))
        twice, level = every[begin[found > 1]], (8 * np.log2(found[found > 1])).astype(np.uint8)
        rows = []
        for f, chunk, own, owners, ids, sizes in zip(
            table["fragment"].to_pylist(), table["chunk"].to_pylist(), tokens, table["owners"].to_pylist(),
            table["ids"].to_pylist(), table["sizes"].to_pylist(),
        ):
            at = np.minimum(np.searchsorted(twice, own), max(len(twice) - 1, 0))
            kept = twice[at] == own if len(twice) else np.zeros(len(own), bool)
            rows.append((f, chunk, pack_keys(own[kept]), pack(level[at[kept]]), pack(unpack(owners, np.uint32)[kept]), ids, sizes))
        return pa.Table.from_batches([_batch(rows, _PACKED)])

    result = pa.schema([(key, pa.int64()), ("n_shingles", pa.int64()), ("tokens", pa.list_(pa.int64())), ("spread", pa.float64())])

    def gather(table: pa.Table) -> pa.Table:
        """For the documents of one chunk: what came back from all fragments."""
        parts, ids, sizes = [], None, None
        for f, own, levels, owners, i, s in zip(
            *[table[c].to_pylist() for c in ("fragment", "tokens", "levels", "owners", "ids", "sizes")]
        ):
            parts.append((unpack(owners, np.uint32), unpack(levels, np.uint8), unpack_keys(own) | np.uint64(f << 48)))
            if i is not None:
                ids, sizes = unpack(i, np.int64), unpack(s, np.int64)
        owner, level, token = (np.concatenate(p) for p in zip(*parts))
        order = np.lexsort((token, level, owner))
        owner, level, token = owner[order], level[order], token[order].view(np.int64)
        found = np.bincount(owner, minlength=len(ids))
        spread = np.bincount(owner, level, minlength=len(ids)) / np.maximum(sizes, 1)
        enough = (found > 0) & (found >= least * sizes - 1e-9)
        offsets = np.concatenate([[0], np.cumsum(np.where(enough, found, 0))]).astype(np.int32)
        lists = pa.ListArray.from_arrays(
            pa.array(offsets), pa.array(token[enough[owner]], pa.int64()), mask=pa.array(~enough)
        )
        return pa.table([pa.array(ids), pa.array(sizes), lists, pa.array(spread)], schema=result)

    sent = docs.select(F.col(key).cast("long"), text).where(F.col(key).isNotNull()).mapInArrow(send, PACKED)
    counted = sent.groupBy("fragment").applyInArrow(count, PACKED)
    return counted.groupBy("chunk").applyInArrow(gather, f"`{key}` long, n_shingles long, tokens array<long>, spread double")


def _stored(df: DataFrame, name: str) -> DataFrame:
    return materialized(df, f"similarity_{name}")


def connected(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` (id, group) with groups merged along ``links`` (a, b: ids): every group takes the
    smallest group that it is connected with. Labels move by joins until none changes, and jump over
    the labels of labels, so long chains take few rounds."""
    of = nodes.select(F.col("id").alias("a"), F.col("group").alias("ga"))
    ends = links.join(of, "a").join(of.toDF("b", "gb"), "b").select("ga", "gb").where("ga != gb")
    edges = _stored(ends.union(ends.select("gb", "ga")).distinct().toDF("x", "y"), "edges")
    labels = edges.select("x").distinct().select("x", F.col("x").alias("label"))
    while True:
        near = edges.join(labels.toDF("y", "l"), "y").groupBy("x").agg(F.min("l").alias("l"))
        lower = labels.join(near, "x").select("x", F.least("label", "l").alias("new"), "label")
        jump = lower.select(F.col("x").alias("new"), F.col("new").alias("far"))
        moved = _stored(lower.join(jump, "new", "left").select("x", F.least("new", "far").alias("new"), "label"), "labels")
        labels = moved.select("x", F.col("new").alias("label"))
        if moved.where("new != label").isEmpty():
            break
    merged = nodes.join(labels.toDF("group", "label"), "group", "left")
    return merged.select("id", F.coalesce("label", "group").alias("group"))


def parity_bits(tokens: str) -> Column:
    """256 bits as four numbers: each says whether an odd number of the tokens falls on it. Two sets
    differ in at least as many tokens as in bits."""
    bits = (
        f"aggregate({tokens}, 0L, (bits, t) -> "
        f"if((t >> 26 & 3) = {word}, bits ^ shiftleft(1L, int(t >> 20 & 63)), bits))"
        for word in range(4)
    )
    return F.array(*[F.expr(b) for b in bits])


def _linked(pairs: DataFrame, sets: DataFrame, similar: Column) -> DataFrame:
    """The pairs (a, b) whose sets (id, n, tokens) are similar. Sets are cut vertically; overlaps are
    counted within cuts and summed per pair."""
    cut = F.transform(
        F.sequence(F.lit(0), F.lit(CUTS - 1)),
        lambda c: F.struct(c.alias("cut"), F.filter("tokens", lambda t: F.pmod(t, F.lit(CUTS)) == c).alias("part")),
    )

    def side(name: str) -> DataFrame:
        # Only sets that have a pair are cut and sent; their ids are broadcast, so the others stay where they are.
        own = sets.join(bounded_broadcast(pairs.select(F.col(name).alias("id")).distinct()), "id", "left_semi")
        return own.select("id", "n", F.inline(cut)).toDF(name, f"n{name}", "cut", f"p{name}")

    met = pairs.join(side("a"), "a").join(side("b"), ["b", "cut"])
    overlap = met.select("a", "b", "na", "nb", F.size(F.array_intersect("pa", "pb")).alias("o"))
    return overlap.groupBy("a", "b", "na", "nb").agg(F.sum("o").alias("o")).where(similar).select("a", "b")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, percent: int = 85
) -> DataFrame:
    """One row per row of ``docs``: ``key`` (long), n_shingles and component_id.

    A text's set holds its distinct shingles of ``words`` words, ASCII capitals read as small letters.
    Two texts link when their sets' intersection is at least ``percent`` hundredths of their union;
    component_id is the smallest key that links reach. Null texts and texts without words have empty
    sets and link with nothing; rows without a key are left out. Repeated rows are copies of each
    other. Other columns are ignored.
    """
    everything = shared_shingles(docs, key, text, words, percent / 100)
    # Keys can repeat, so rows get numbers of their own; writing them keeps them the same.
    everything = everything.withColumnRenamed(key, "_key").withColumn("id", F.monotonically_increasing_id())
    everything = _stored(everything, "sets")
    tokens = everything.where("tokens is not null").select("id", F.col("n_shingles").alias("n"), "tokens", "spread")
    # Only complete sets can be equal; the others stand for themselves.
    whole = F.when(F.size("tokens") == F.col("n"), F.md5(F.array_join("tokens", ",")))
    prefix = F.floor((100 - percent) * F.col("n") / 100).cast("int") + 1 - (F.col("n") - F.size("tokens")).cast("int")
    named = _stored(tokens.select("id", F.coalesce(whole, F.concat(F.lit("#"), "id")).alias("h")), "names")
    named = _stored(named.join(named.groupBy("h").agg(F.min("id").alias("first")), "h").select("id", "first"), "copies")
    sets = named.where("id = first").select("id")
    groups = sets.select("id", F.col("id").alias("group"))

    # Shingles that no other document has come first in the order; what they leave of the prefix is what
    # has to agree with another set. It is cut off before the join, which then moves no whole sets; a semi
    # join would be planned below the cut.
    starts = tokens.where(prefix > 0).select(
        "id", F.struct("n", F.size("tokens").alias("c")).alias("size"), "spread",
        # Shingles are hashes: in their own order, similar sets begin with the same ones.
        F.array_sort(F.slice("tokens", 1, prefix)).alias("start"),
    )
    lists = starts.join(sets, "id").select("id", "size", "spread", F.posexplode("start").alias("place", "t"))
    similar = 100 * F.col("o") >= percent * (F.col("na") + F.col("nb") - F.col("o"))
    # Two sets share at most what either has in common with any other: most edited copies of one text
    # fail this against each other, as their own changes occur nowhere else.
    most = F.least("size.c", "other_size.c")
    fits = 100 * most >= percent * (F.col("size.n") + F.col("other_size.n") - most)
    tested = None
    for turn in range(HUB_ROUNDS + 1):
        # The hub of a list is first the set whose shingles are most frequent, as those of a text are
        # that the others were edited from; then another one each time, by hashes of list and set.
        order = -F.col("spread") if turn == 0 else F.xxhash64(F.lit(turn), "t", "id").cast("double")
        of_list = Window.partitionBy("t")
        here = lists.join(groups, "id").select(
            "*", F.min(F.struct(order.alias("o"), "id", "size", "group")).over(of_list).alias("hub"),
            F.min("group").over(of_list).alias("g1"), F.max("group").over(of_list).alias("g2"),
        )
        # Lists of one group are settled and need not be seen again.
        here = _stored(here.where("g1 != g2").drop("g1", "g2"), "open_lists")
        lists = here.drop("hub", "group", "spread")
        if turn < HUB_ROUNDS:
            pairs = here.where((F.col("place") % HUB_ROUNDS == turn) & (F.col("place") < HUB_ROUNDS * HUB_LISTS))
            pairs = pairs.select("id", "size", "group", "hub.*").toDF("id", "size", "group", "o", "b", "other_size", "other")
            near = fits
        else:
            # The bits are taken before the join, which then moves no whole sets.
            marked = tokens.select("id", F.size("tokens").alias("m"), parity_bits("tokens").alias("bits"))
            here = here.join(marked, "id").select("t", "id", "size", "group", "m", "bits")
            others = here.toDF("t", "b", "other_size", "other", "other_m", "other_bits")
            differ = sum(F.bit_count(F.col("bits")[i].bitwiseXOR(F.col("other_bits")[i])) for i in range(4))
            shared = (F.col("m") + F.col("other_m") - differ) / 2
            near = fits & (100 * shared >= percent * (F.col("size.n") + F.col("other_size.n") - shared))
            pairs = here.join(others, "t")
        pairs = pairs.where((F.col("group") != F.col("other")) & near)
        pairs = pairs.select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b")).distinct()
        pairs = _stored(pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti"), "pairs")
        if pairs.isEmpty():
            continue
        tested = pairs if tested is None else tested.union(pairs)
        links = _stored(_linked(pairs, tokens, similar), "links")
        if not links.isEmpty():
            groups = _stored(connected(groups, links), "groups")
    member = named.join(groups.toDF("first", "group"), "first").select("id", "group")
    least = member.join(everything.select("id", "_key"), "id").groupBy("group").agg(F.min("_key").alias("least"))
    found = everything.select("_key", "n_shingles", "id").join(member.join(least, "group"), "id", "left")
    return found.select(F.col("_key").alias(key), "n_shingles", F.coalesce("least", "_key").alias("component_id"))
