"""A Katz backoff model of word pairs, counted over the corpus and applied to every document.

Tokens are words and one end token per text, which also stands before a text's first word. Counts
up to LARGE are discounted after Good and Turing. A word pair seen in training has a discounted
probability of its own; every other pair backs off to its word's probability times a weight of the
first word, which makes the probabilities after each word sum to one exactly. Words that training
lacks share what words met once had.

The texts are cut into chunks of a bounded number of tokens. The model's tables are cut into
fragments by the hash of word or pair. Each chunk sends every fragment what it has there, once per
distinct word and pair however often they occur; the fragment adds up and answers each chunk. That
happens twice: for the counts, and for the backoff weights, which need the counts. Chunks, counts
and first sums are tables in the session's shared folder.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.plan import materialized
from ledgerloom.llm.hashing import K1, mixed, pack, pack_keys, unpack, unpack_keys, word_hashes

#: Counts above this are trusted as they are.
LARGE = 5
#: The hash that stands for the end of a text.
END = np.uint64(1)
#: Tokens that a task gathers before it closes a chunk.
CHUNK = 2_000_000

CHUNKS = "chunk long, ids array<long>, held array<boolean>, sizes binary, words binary, places binary"
SENT = "fragment int, chunk long, words binary, word_counts binary, pairs binary, pair_counts binary"
COUNTED = "fragment int, chunk long, words binary, pairs binary, met array<long>"
SUMS = (
    "chunk long, ids array<long>, held array<boolean>, n_tokens array<long>, n_known array<long>, base array<double>,"
    " score array<double>, histories binary, q binary, p binary, backed binary, owners binary"
)
ASKED = "fragment int, chunk long, histories binary, q binary, p binary"
WEIGHTS = "fragment int, chunk long, weights binary"
SCORED = "id long, held boolean, n_tokens long, n_known long, base double, score double"

_TYPES = {
    "int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "binary": pa.binary(),
    "array<long>": pa.list_(pa.int64()), "array<double>": pa.list_(pa.float64()), "array<boolean>": pa.list_(pa.bool_()),
}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(",")]
    columns = list(zip(*rows)) or [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, _TYPES[t]) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])


def _table(rows: list[tuple], schema: str) -> pa.Table:
    return pa.Table.from_batches([_batch(rows, schema)])


def _cuts(keys: np.ndarray, bits: int, fragments: int) -> np.ndarray:
    """Where ascending keys of so many bits pass from one fragment to the next."""
    part = ((keys >> np.uint64(bits - 24)) * np.uint64(fragments)) >> np.uint64(24)
    return np.searchsorted(part, np.arange(fragments + 1))


def _in_order(table: pa.Table, column: str, dtype: type) -> np.ndarray:
    """A chunk's answers from all fragments, which is the order of its keys."""
    rows = sorted(zip(table["fragment"].to_pylist(), table[column].to_pylist()))
    return np.concatenate([np.zeros(0, dtype), *[unpack(data, dtype) for _, data in rows]])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts (key, held out, text) as numbers of their chunk's words, frequent ones first."""
    chunk, held, size = TaskContext.get().partitionId() << 32, [], 0

    def close() -> pa.RecordBatch:
        keys, out, sizes, tokens = (sum((h[i] for h in held), []) if i < 2 else np.concatenate([h[i] for h in held]) for i in range(4))
        words, places, count = np.unique(tokens, return_inverse=True, return_counts=True)
        order = np.lexsort((words, -count))
        rank = np.empty(len(order), np.uint32)
        rank[order] = np.arange(len(order), dtype=np.uint32)
        row = (chunk, keys, out, pack(sizes.astype(np.uint32)), pack_keys(words[order]), pack(rank[places]))
        return _batch([row], CHUNKS)

    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            word, owner = word_hashes(part.column(2).to_pylist())
            count = np.bincount(owner, minlength=part.num_rows)
            tokens = np.insert(word, np.cumsum(count), END)
            held.append((part.column(0).to_pylist(), part.column(1).to_pylist(), count + 1, tokens))
            size += len(tokens)
            if size > CHUNK:
                yield close()
                chunk, held, size = chunk + 1, [], 0
    if held:
        yield close()


def _pairs(words: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word before each token, and a 56-bit key of both."""
    end = np.flatnonzero(words == END)
    before = np.concatenate([end.astype(places.dtype), places[:-1]])
    return before, mixed(mixed(words[before] + K1) + words[places]) >> np.uint64(8)


def _sender(fragments: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each chunk's distinct words and pairs with their numbers in training texts."""
        for batch in batches:
            for chunk, held, sizes, words, places in zip(*[batch.column(c).to_pylist() for c in (0, 2, 3, 4, 5)]):
                words, places = unpack_keys(words), unpack(places, np.uint32)
                train = np.repeat(np.array([h is False for h in held]), unpack(sizes, np.uint32))
                order = np.argsort(words)
                word_counts = np.bincount(places[train], minlength=len(words))[order].astype(np.uint64)
                pairs, at = np.unique(_pairs(words, places)[1], return_inverse=True)
                pair_counts = np.bincount(at[train], minlength=len(pairs)).astype(np.uint64)
                words = words[order]
                w, p = _cuts(words, 64, fragments), _cuts(pairs, 56, fragments)
                rows = [
                    (f, chunk, pack_keys(words[a:b]), pack(word_counts[a:b]), pack_keys(pairs[c:d]), pack(pair_counts[c:d]))
                    for f, (a, b, c, d) in enumerate(zip(w, w[1:], p, p[1:]))
                    if b > a or d > c
                ]
                yield _batch(rows, SENT)

    return send


def _totals(keys: list[bytes], counts: list[bytes]) -> tuple[list[np.ndarray], list[int]]:
    """Per chunk: twice the total of each of its keys, plus one where the chunk is the first to have it.
    Also the sum of totals, the number of keys met, and of those met once, twice and so on."""
    parts = [unpack_keys(k) for k in keys]
    unique, first, at = np.unique(np.concatenate(parts), return_index=True, return_inverse=True)
    numbers = np.concatenate([unpack(c, np.uint64) for c in counts])
    total = np.bincount(at, weights=numbers, minlength=len(unique)).astype(np.uint64)
    answer = total[at] * np.uint64(2)
    answer[first] += np.uint64(1)
    met = np.bincount(np.minimum(total, LARGE + 2).astype(np.int64), minlength=LARGE + 3)
    return np.split(answer, np.cumsum([len(p) for p in parts])[:-1]), [int(total.sum()), int((total > 0).sum()), *met[1:-1].tolist()]


def _count(table: pa.Table) -> pa.Table:
    """One fragment of the words and pairs: their counts in the corpus, for each chunk that has them."""
    sent = table.to_pydict()
    words, met = _totals(sent["words"], sent["word_counts"])
    pairs, pairs_met = _totals(sent["pairs"], sent["pair_counts"])
    stats = [met + pairs_met] + [None] * (len(words) - 1)
    rows = zip(sent["fragment"], sent["chunk"], map(pack, words), map(pack, pairs), stats)
    return _table(list(rows), COUNTED)


def discounts(met: Mapping[int, int], large: int = LARGE) -> dict[int, float]:
    """Katz's factor for each count from 1 to ``large``, from the numbers of types met that often.

    The numbers are smoothed first by a power of the count, fitted to their logarithms, so one class
    that is out of line bends no factor: all lie between 0 and 1, for every corpus."""
    r = np.arange(1, large + 2)
    # One more of each keeps classes that no type is in.
    slope = np.polyfit(np.log(r), np.log([met.get(int(c), 0) + 1 for c in r]), 1)[0]
    power = slope + 1 if abs(slope + 1) > 1e-6 else 1e-6
    rest = (large + 1.0) ** power
    return {int(c): float(((1 + 1 / c) ** power - rest) / (1 - rest)) for c in r[:-1]}


def _discounted(c: np.ndarray, factors: Mapping[int, float]) -> np.ndarray:
    by_count = np.array([factors.get(r, 1.0) for r in range(LARGE + 2)])
    return c * by_count[np.minimum(c, LARGE + 1)]


def _scorer(total: int, types: int, met: Mapping[int, int], pairs_met: Mapping[int, int]):
    factors, pair_factors = discounts(met), discounts(pairs_met)
    # Words met once say how often a new one comes; the others share the rest by discounted counts.
    new = max(met[1], 1) / (total + 1)
    seen = (1 - new) / max(total - sum(r * met[r] * (1 - d) for r, d in factors.items()), 1e-9)

    def score(counted: pa.Table, chunks: pa.Table) -> pa.Table:
        """A chunk's sums per text without backoff weights, and what these weights need."""
        chunk, ids, held, sizes, words, places = (chunks[c][0].as_py() for c in chunks.column_names)
        sizes, words, places = unpack(sizes, np.uint32), unpack_keys(words), unpack(places, np.uint32)
        order = np.argsort(words)
        c = np.empty(len(words), np.int64)
        c[order] = _in_order(counted, "words", np.uint64) >> np.uint64(1)
        p = np.where(c > 0, _discounted(c, factors) * seen, new)
        before, keys = _pairs(words, places)
        _, example, at = np.unique(keys, return_index=True, return_inverse=True)
        answer = _in_order(counted, "pairs", np.uint64)
        pair_c = (answer >> np.uint64(1)).astype(np.int64)
        # One more than the count of the word before leaves room for what never followed it.
        q = _discounted(pair_c, pair_factors) / (c[before[example]] + 1)
        kept = pair_c > 0

        text = np.repeat(np.arange(len(sizes)), sizes)
        own = kept[at]
        base = np.log10((c + 0.1) / (total + 0.1 * (types + 1)))
        sums = np.bincount(text, np.log10(np.where(own, q[at], p[places])), len(sizes))
        # The first chunk that has a pair reports it for the weight of its first word.
        told = kept & ((answer & np.uint64(1)) > 0)
        heads = before[example[told]]
        taken_q, taken_p = (np.bincount(heads, v, len(words)) for v in (q[told], p[places[example[told]]]))
        # A word that training lacks starts no kept pair: its weight is one.
        backed = ~own & (c[before] > 0)
        times = np.bincount(before[backed], minlength=len(words))
        used = order[(times[order] > 0) | (taken_q[order] > 0)]
        rank = np.zeros(len(words), np.int64)
        rank[used] = np.arange(len(used))
        owners = text[backed][np.lexsort((text[backed], rank[before[backed]]))]
        row = (
            chunk, ids, held, sizes, np.bincount(text, c[places] > 0, len(sizes)).astype(np.int64),
            np.bincount(text, base[places], len(sizes)), sums, pack_keys(words[used]), pack(taken_q[used]), pack(taken_p[used]),
            pack(times[used].astype(np.uint32)), pack(owners.astype(np.uint32)),
        )
        return _table([row], SUMS)

    return score


def _asker(fragments: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, keys, q, p in zip(*[c.to_pylist() for c in batch.columns]):
                keys, q, p = unpack_keys(keys), unpack(q, np.float64), unpack(p, np.float64)
                cuts = _cuts(keys, 64, fragments)
                rows = [(f, chunk, pack_keys(keys[a:b]), pack(q[a:b]), pack(p[a:b])) for f, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                yield _batch(rows, ASKED)

    return ask


def _weigh(table: pa.Table) -> pa.Table:
    """One fragment of the backoff weights: what a word's kept pairs leave, over what their words leave."""
    sent = table.to_pydict()
    parts = [unpack_keys(k) for k in sent["histories"]]
    unique, at = np.unique(np.concatenate(parts), return_inverse=True)
    q, p = (np.bincount(at, np.concatenate([unpack(v, np.float64) for v in sent[c]]), len(unique)) for c in "qp")
    weights = np.split(np.log10((1 - q) / (1 - p))[at], np.cumsum([len(k) for k in parts])[:-1])
    return _table(list(zip(sent["fragment"], sent["chunk"], map(pack, weights))), WEIGHTS)


def _finish(weights: pa.Table, sums: pa.Table) -> pa.Table:
    """A chunk's texts with their backoff weights added."""
    row = {c: sums[c][0].as_py() for c in sums.column_names}
    each = np.repeat(_in_order(weights, "weights", np.float64), unpack(row["backed"], np.uint32))
    score = np.array(row["score"]) + np.bincount(unpack(row["owners"], np.uint32), each, len(row["ids"]))
    columns = (row["ids"], row["held"], row["n_tokens"], row["n_known"], row["base"], score.tolist())
    return _table(list(zip(*columns)), SCORED)


def score_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", held_out: str = "held_out") -> DataFrame:
    """One row per row of ``docs``: ``key`` (long), ``held_out``, n_tokens, n_known, train_tokens, base_score and
    score (both log10 probabilities of the whole text).

    Rows whose ``held_out`` is false train the model; all are scored. Null texts count as empty and
    have the end token alone. Repeated rows train once each and score alike; a null key stays null.
    Without any training row every word is unknown. Other columns are ignored.

    The model has as many fragments as the session has shuffle partitions; one has to fit a task.
    """
    fragments = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(key).cast("long"), F.col(held_out), F.col(text))
    chunks = materialized(rows.mapInArrow(_chunks, CHUNKS), "language_chunks")
    sent = chunks.mapInArrow(_sender(fragments), SENT)
    counted = materialized(sent.groupBy("fragment").applyInArrow(_count, COUNTED), "language_counts")
    stats = counted.where("met is not null").select(F.posexplode("met")).groupBy("pos").agg(F.sum("col"))
    stats = [n for _, n in sorted(stats.collect())] or [0] * 2 * (LARGE + 3)
    words, pairs = stats[: LARGE + 3], stats[LARGE + 3 :]
    met, pairs_met = (dict(enumerate(s[2:], 1)) for s in (words, pairs))

    score = _scorer(words[0], words[1], met, pairs_met)
    answers = counted.select("fragment", "chunk", "words", "pairs").groupBy("chunk")
    sums = materialized(answers.cogroup(chunks.groupBy("chunk")).applyInArrow(score, SUMS), "language_sums")
    asked = sums.select("chunk", "histories", "q", "p").mapInArrow(_asker(fragments), ASKED)
    weights = asked.groupBy("fragment").applyInArrow(_weigh, WEIGHTS)
    scored = weights.groupBy("chunk").cogroup(sums.drop("histories", "q", "p").groupBy("chunk")).applyInArrow(_finish, SCORED)
    return scored.select(
        F.col("id").alias(key),
        F.col("held").alias(held_out),
        "n_tokens",
        "n_known",
        F.lit(words[0]).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"),
        "score",
    )
