"""How the word use of each source departs from its language and from every other source.

Terms are dealt into blocks of each language. Within a block, the term counts of every source form a
segment tree whose equal subtrees are one shared node, whatever source or place they occur in. Two
trees are compared by walking both at once, level by level; a pair of nodes that has come up before
in the same comparison is not walked again but takes its known price. Sources that lack most terms
share most of their nodes, so a comparison costs as many steps as there are different pairs of
subtrees. Blocks' prices are whole numbers and add up exactly.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.plan import materialized

#: Runs of letters and of all characters beyond ASCII, in the bytes of lower-cased text.
TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Documents of a language that must have a term, and what is added to each count.
LEAST_DOCS = 10
PRIOR = 2
#: Probabilities are whole numbers of this unit.
UNIT = 1_000_000_000
#: Terms of a block, and sources of a language that are compared with others in one task.
BLOCK = 4096
TILE = 64
#: Pairs of sources that are walked at once.
PAIRS = 256
#: Terms reported for each source.
TOP = 10
#: Distinct terms that a task counts before it passes them on.
HELD = 400_000


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term by language and source, added up within a task. The
    empty term stands for the group itself."""
    held: dict[tuple, tuple[Counter, Counter]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (count, docs) in held.items():
            terms = list(docs)
            columns = [[lang] * len(terms), [source] * len(terms), terms, [count[t] for t in terms], list(docs.values())]
            types = (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64())
            names = ["lang", "source", "term", "n", "docs"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)
        held.clear()

    for batch in batches:
        for lang, source, text in zip(*[c.to_pylist() for c in batch.columns]):
            count, docs = held.setdefault((lang, source), (Counter(), Counter()))
            found = TERM.findall(text.lower())  # bytes: only ASCII capitals change
            count.update(found)
            docs.update({b"", *found})
        if sum(len(docs) for _, docs in held.values()) > HELD:
            yield from flush()
    yield from flush()


def scaled_share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(UNIT * count / total) in whole numbers, three decimal digits at a time."""
    share = np.zeros(np.broadcast(count, total).shape, np.int64)
    rest = count
    for _ in range(3):
        rest = rest * 1000
        share, rest = share * 1000 + rest // total, rest % total
    return share + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def shared_trees(counts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Segment trees over the rows of ``counts`` (trees x terms, a power of two): each tree's root, and
    for every level from the top the two children of its nodes. The leaves' numbers are places in the
    last item, the distinct counts. Equal subtrees of all trees are one node."""
    leaves, nodes = np.unique(counts, return_inverse=True)
    nodes, levels = nodes.reshape(counts.shape), [leaves]
    while nodes.shape[1] > 1:
        pairs = nodes[:, 0::2].astype(np.int64) << 32 | nodes[:, 1::2]
        distinct, nodes_up = np.unique(pairs, return_inverse=True)
        levels.insert(0, np.stack([distinct >> 32, distinct & 0xFFFFFFFF], axis=1))
        nodes = nodes_up.reshape(pairs.shape)
    return nodes[:, 0], levels


def compare_trees(roots: np.ndarray, levels: list[np.ndarray], totals: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The price of every pair of trees (a, b): the sum over all leaves of the difference of their
    shares. Trees of equal totals have equal shares, so pairs of nodes are remembered by totals."""
    sizes, size_of = np.unique(totals, return_inverse=True)
    kind = size_of[a].astype(np.int64) * len(sizes) + size_of[b]
    kinds, kind = np.unique(kind, return_inverse=True)
    left, right = roots[a], roots[b]
    back = []  # for every level, the distinct pair of nodes that each asked pair is
    for level in levels:
        wide = len(level)
        asked = (kind * wide + left) * wide + right  # kinds x nodes x nodes stays far below 2**63
        distinct, place = np.unique(asked, return_inverse=True)
        back.append(place)
        kind, left, right = distinct // wide // wide, distinct // wide % wide, distinct % wide
        if level.ndim == 2:
            kind = np.concatenate([kind, kind])
            left, right = level[left].T.ravel(), level[right].T.ravel()
    shares = [scaled_share(levels[-1][side] + PRIOR, sizes[of]) for side, of in ((left, kinds[kind] // len(sizes)), (right, kinds[kind] % len(sizes)))]
    price = difference(*shares)[back[-1]]
    for place in reversed(back[:-1]):
        half = len(price) // 2
        price = (price[:half] + price[half:])[place]
    return price


def _compare_block(table: pd.DataFrame, tile: int) -> pd.DataFrame:
    """One block of terms, for the pairs between one tile of a language's sources and another: every
    pair's price, and within a tile the terms that a source has more of than its language."""
    lang, first, second = table["lang"].iat[0], table["first"].iat[0], table["second"].iat[0]
    sources = table.drop_duplicates("source_no").sort_values("source_no")
    numbers, sizes = sources["source_no"].to_numpy(), sources["size"].to_numpy()
    width = int(table["width"].max())  # terms of the block, also those that no source here has
    table = table[table["n"].notna()]  # every source has a row without a term
    words, column = np.unique(table["term"].to_numpy(), return_inverse=True)
    row, n = np.searchsorted(numbers, table["source_no"].to_numpy()), table["n"].to_numpy(np.int64)
    found = []
    if first == second and len(words):
        p = scaled_share(n + PRIOR, sizes[row])
        q = scaled_share(table["total"].to_numpy(np.int64) + PRIOR, table["lang_size"].to_numpy(np.int64))
        more = p > q
        typical = pd.DataFrame({"source_no": numbers[row], "item": words[column], "value": difference(p, q), "at": column})[more]
        typical = typical.sort_values(["source_no", "value", "at"], ascending=[True, False, True])
        found.append(typical.groupby("source_no").head(TOP)[["source_no", "item", "value"]])
    a, b = np.meshgrid(np.flatnonzero(numbers // tile == first), np.flatnonzero(numbers // tile == second), indexing="ij")
    a, b = a[a < b], b[a < b]
    value = np.zeros(len(a), np.int64)
    if width:
        # Frequent terms come first, so that sources lack whole subtrees; places past the last term cost nothing.
        total = np.zeros(len(words), np.int64)
        total[column] = table["total"]
        place = np.empty(len(words), np.int64)
        place[np.argsort(-total, kind="stable")] = np.arange(len(words))
        counts = np.full((len(numbers), 1 << (width - 1).bit_length()), -PRIOR)
        counts[:, :width] = 0
        counts[row, place[column]] = n
        roots, levels = shared_trees(counts)
        for at in range(0, len(a), PAIRS):
            value[at : at + PAIRS] = compare_trees(roots, levels, sizes, a[at : at + PAIRS], b[at : at + PAIRS])
    found.append(pd.DataFrame({"source_no": numbers[a], "other": numbers[b], "value": value}))
    return pd.concat(found).assign(lang=lang).reindex(columns=["lang", "source_no", "other", "item", "value"])


def source_divergence(docs: DataFrame, text: str = "text", block: int = BLOCK, tile: int = TILE) -> DataFrame:
    """For every language and source of ``docs``: how far its words are from those of each other source
    of the language (part ``pair``), and the terms that it has more of than the language (part ``term``,
    ranks up to 10). Columns: lang, source, part, item, value, rank; higher values differ more.

    Terms are runs of letters and of characters beyond ASCII, with A-Z as small letters; those in fewer
    than 10 documents of the language are left out. Shares are 1 + floor(10**9 * (count + 2) / (all + 2 *
    terms)), a term's difference is floor((p - q)**2 / (p + q)). Null texts, languages and sources count as
    empty ones; repeated rows count as often as they occur; other columns are ignored. A source without
    any term is compared too; a language without frequent terms has pairs of value 0. ``block`` terms and
    two times ``tile`` sources meet in one task; results do not depend on them.
    """
    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("lang", "source", text)]
    counted = docs.select(columns[0].alias("lang"), columns[1].alias("source"), columns[2].cast("binary").alias("text"))
    counted = counted.mapInArrow(_term_counts, "lang string, source string, term binary, n long, docs long")
    # Dealt by language and term: sums per source and per language need no further shuffle.
    counted = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    every = Window.partitionBy("lang", "term")
    counted = counted.select("*", F.sum("docs").over(every).alias("all_docs"), F.sum("n").over(every).alias("total"))
    kept = materialized(counted.where((F.length("term") == 0) | (F.col("all_docs") >= LEAST_DOCS)), "frequent_terms")
    terms = kept.where(F.length("term") > 0).select("lang", "source", "term", "n", "total")

    per_term = terms.groupBy("lang", "term").agg(F.first("total").alias("total"))
    langs = per_term.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("all"))
    sums = terms.groupBy("lang", "source").agg(F.sum("n").alias("own"))
    groups = kept.where(F.length("term") == 0).select("lang", "source").join(langs, "lang", "left").join(sums, ["lang", "source"], "left")
    zero, v = F.lit(0).cast("long"), F.coalesce("terms", F.lit(0).cast("long"))
    groups = groups.select(
        "lang", "source",
        (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("source_no"),
        (F.coalesce("own", zero) + PRIOR * v).alias("size"),
        (F.coalesce("all", zero) + PRIOR * v).alias("lang_size"),
        F.greatest(F.ceil(v / block), F.lit(1)).cast("int").alias("blocks"),
        F.ceil(F.count(F.lit(1)).over(Window.partitionBy("lang")) / tile).cast("int").alias("tiles"),
    )
    groups = materialized(groups, "sources_of_languages")

    about = ["lang", "source_no", "size", "lang_size", "tiles"]
    place = F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block")
    widths = per_term.join(groups.select("lang", "blocks").distinct(), "lang").groupBy("lang", place).agg(F.count(F.lit(1)).alias("width"))
    filled = terms.join(groups, ["lang", "source"]).select(*about, place, "term", "n", "total", F.lit(None).cast("long").alias("width"))
    missing = [F.lit(None).cast(t).alias(c) for c, t in (("term", "binary"), ("n", "long"), ("total", "long"))]
    empty = groups.select(*about, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), *missing)
    empty = empty.join(widths, ["lang", "block"], "left").na.fill(0, "width")
    own = (F.col("source_no") / tile).cast("int")
    dealt = filled.unionByName(empty).withColumn("other_tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    dealt = dealt.withColumn("first", F.least(own, "other_tile")).withColumn("second", F.greatest(own, "other_tile"))
    parts = dealt.drop("tiles", "other_tile").groupBy("lang", "block", "first", "second").applyInPandas(
        lambda table: _compare_block(table, tile), "lang string, source_no int, other int, item binary, value long"
    )
    parts = materialized(parts, "differences")

    names = groups.select("lang", "source_no", "source")
    pairs = parts.where(F.col("other").isNotNull()).groupBy("lang", "source_no", "other").agg(F.sum("value").alias("value"))
    pairs = pairs.unionByName(pairs.select("lang", F.col("other").alias("source_no"), F.col("source_no").alias("other"), "value"))
    others = names.select("lang", F.col("source_no").alias("other"), F.col("source").alias("item"))
    pairs = pairs.join(others, ["lang", "other"]).select("lang", "source_no", F.lit("pair").alias("part"), "item", "value")
    typical = parts.where(F.col("item").isNotNull()).select(
        "lang", "source_no", F.lit("term").alias("part"), F.col("item").cast("string").alias("item"), "value"
    )
    order = Window.partitionBy("lang", "source_no", "part").orderBy(F.desc("value"), "item")
    ranked = pairs.unionByName(typical).withColumn("rank", F.row_number().over(order))
    ranked = ranked.where((F.col("part") == "pair") | (F.col("rank") <= TOP))
    return ranked.join(names, ["lang", "source_no"]).select("lang", "source", "part", "item", "value", "rank")
