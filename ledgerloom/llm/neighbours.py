"""Nearest neighbours by inner product through binary codes (multi-index hashing).

A rotation learned on a bounded sample turns a vector into a code of one sign bit per rotated
dimension. Codes are cut into substrings, and each substring has an index of its own: the rows in
order of the substring's value. Two codes within Hamming distance r agree in at least one substring
up to r // substrings bits, so looking up all values that close to a query's substrings finds every
row within r. The rows found are checked against r by their whole codes, then ranked by the exact
inner product.

Rows and queries meet in blocks of a fixed size, each pair of blocks in one task; every task returns
at most k rows per query, which a last aggregate merges. Search radius and recall go together: the
radius is learned so that the wanted share of true neighbours in the sample lies inside.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that rotation and radius are fitted on, at most; the smallest hashes of their ids.
SAMPLE_ROWS = 10_000
#: Share of the sample's true neighbours inside the search radius.
RECALL = 0.98
SUBSTRING_BITS = 8
ROW_BLOCK, QUERY_BLOCK = 16_384, 4_096
FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Codes:
    """Centre and rotation of the codes, and the Hamming radius of a search."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, x: np.ndarray) -> np.ndarray:
        """One byte per substring of SUBSTRING_BITS bits."""
        return np.packbits((x - self.centre) @ self.rotation > 0, axis=1)


def learn_codes(x: np.ndarray, k: int, recall: float = RECALL, rounds: int = 30, seed: int = 1) -> Codes:
    """Rotates the principal axes until the signs lose as little as possible (iterative quantization),
    and measures how far the codes of true neighbours lie apart."""
    d = x.shape[1]
    centre = x.mean(0)
    z = x - centre
    _, _, axes = np.linalg.svd(z.T @ z)
    y = z @ axes.T
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(d, d)))[0]
    for _ in range(rounds):
        signs = np.where(y @ turn > 0, 1.0, -1.0)
        u, _, v = np.linalg.svd(y.T @ signs)
        turn = u @ v
    codes = Codes(centre, axes.T @ turn, d)
    if len(x) <= k + 1:
        return codes
    own = np.arange(0, len(x), max(1, len(x) // 1000))
    scores = x[own] @ x.T
    scores[np.arange(len(own)), own] = -np.inf
    near = np.argpartition(-scores, k, axis=1)[:, :k]
    bits = np.unpackbits(codes.encode(x), axis=1)
    apart = (bits[own][:, None, :] != bits[near]).sum(2)
    return Codes(centre, codes.rotation, int(np.quantile(apart, recall, method="higher")))


BIT_COUNT = np.array([bin(i).count("1") for i in range(256)], np.uint8)


class MultiIndex:
    """For each substring: row numbers in order of the substring's value, and where a value starts."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(c, kind="stable") for c in codes.T]
        self.starts = [np.searchsorted(c[o], np.arange(257)) for c, o in zip(codes.T, self.order)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All row numbers whose code lies within ``radius`` bits of ``code``, in order."""
        hit = np.zeros(len(self.codes), bool)
        for value, order, starts in zip(code, self.order, self.starts):
            close = np.flatnonzero(BIT_COUNT[np.arange(256) ^ value] <= radius // len(code))
            sizes = starts[close + 1] - starts[close]
            at = np.repeat(starts[close] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            hit[order[at]] = True
        rows = np.flatnonzero(hit)
        return rows[BIT_COUNT[self.codes[rows] ^ code].sum(1, dtype=np.int64) <= radius]


def search_block(codes: Codes, ids: np.ndarray, x: np.ndarray, qids: np.ndarray, q: np.ndarray, k: int):
    """The k best rows of one block for each query: (query ids, row ids, scores)."""
    order = np.argsort(ids, kind="stable")
    ids, x = ids[order], x[order]
    index, found = MultiIndex(codes.encode(x)), []
    for qid, vector, code in zip(qids, q, codes.encode(q)):
        rows = index.within(code, codes.radius)
        rows = rows[ids[rows] != qid]
        if len(rows) < k:  # too few inside the radius: every row is a candidate
            rows = np.flatnonzero(ids != qid)
        # The same sum in the same order for every row: equal vectors get equal scores.
        scores = (x[rows] * vector).sum(1)
        if len(rows) > k:
            edge = np.partition(scores, len(scores) - k)[len(scores) - k]
            keep = scores >= edge
            rows, scores = rows[keep], scores[keep]
        best = np.lexsort((ids[rows], -scores))[:k]
        found.append((np.full(len(best), qid), ids[rows[best]], scores[best]))
    return [np.concatenate(c) for c in zip(*found)]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, sample: int = SAMPLE_ROWS) -> DataFrame:
    """The ``k`` rows of ``vectors`` found nearest to each row of ``queries`` (both: vec_id,
    embedding): query_id, rank (from 1), vec_id, score. A row never finds its own id; ties go to the
    smaller vec_id. Vectors that are null, zero or hold null or non-finite components, and rows
    without an id, take no part; repeated rows count once. All vectors need one length."""

    def sound(df: DataFrame) -> DataFrame:
        df = df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
        finite = F.forall("embedding", lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
        kept = df.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda v: v != 0))
        return kept.dropDuplicates(["vec_id"])

    rows, asked = sound(vectors), sound(queries)
    fitted = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").collect()
    if not fitted:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    codes = learn_codes(np.array([r[0] for r in fitted]), k)
    row_blocks, query_blocks = (max(1, -(-df.count() // size)) for df, size in ((rows, ROW_BLOCK), (asked, QUERY_BLOCK)))

    def blocks(df: DataFrame, own: int, other: int, first: bool) -> DataFrame:
        """Each row goes to its own block, once for every block of the other side."""
        mine = F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int")
        others = F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        names = ("rb", "qb") if first else ("qb", "rb")
        return df.select("*", mine.alias(names[0]), others.alias(names[1])).select("rb", "qb", "vec_id", "embedding")

    def arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = table["embedding"].combine_chunks().flatten().to_numpy()
        return table["vec_id"].to_numpy(), flat.reshape(table.num_rows, -1)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        if not left.num_rows or not right.num_rows:
            return schema.empty_table()
        return pa.table(search_block(codes, *arrays(left), *arrays(right), k), schema=schema)

    pairs = blocks(rows, row_blocks, query_blocks, True).groupBy("rb", "qb").cogroup(
        blocks(asked, query_blocks, row_blocks, False).groupBy("rb", "qb")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = pairs.applyInArrow(search, FOUND).withColumn("rank", F.row_number().over(best))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
