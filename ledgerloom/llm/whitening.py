"""Whitening of vectors by their exact covariance, counted in bit planes.

Entries are scaled to integers. Every task shifts each dimension of a block of rows to start at zero,
packs the bits of equal weight of all its rows into words, and counts the common bits of every two
such planes: the weighted counts are the exact sums of products of every two dimensions. Shifts are
taken back in integers, tasks' sums are added as whole numbers, and the covariance is centred as
integers before its eigenvectors are found. Only these sums, as many as there are pairs of
dimensions, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerloom.functions.plan import materialized

#: Integer steps between 0 and 1.
SCALE = 1024
#: Larger entries leave no room for whole-number sums of a block.
LARGEST = 2.0**50
#: Rows whose bits are packed together.
BLOCK = 8192
#: Components with less than this share of the variance have no direction of their own.
FLAT = 1e-12


@dataclass(frozen=True)
class Whitening:
    """Vector length, number and sums of the fitted vectors (scaled to integers), components as rows,
    the variance along each and the variance in all."""

    size: int
    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float


def integer_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each vector length in a batch: the places of its complete vectors, and their entries as integers."""
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    ends = np.cumsum(sizes)
    for size in np.unique(sizes[sizes > 0]):
        places = np.flatnonzero(sizes == size)
        entries = flat[(ends[places] - size)[:, None] + np.arange(size)]
        complete = (np.abs(entries) <= LARGEST).all(axis=1)  # not so for missing and infinite entries
        if complete.any():
            yield places[complete], np.floor(SCALE * entries[complete]).astype(np.int64)


def product_sums(values: np.ndarray) -> np.ndarray:
    """Exact sums over all rows of the products of every two columns. ``values``: integers from 0 on."""
    rows, dims = values.shape
    bits = max(1, int(values.max()).bit_length())
    columns = np.zeros((dims, -(-rows // 64) * 64), np.int64)
    columns[:, :rows] = values.T
    planes = np.stack([np.packbits((columns >> b) & 1, axis=1) for b in range(bits)], axis=1)
    planes = planes.view(np.uint64).reshape(dims * bits, -1)
    common = np.zeros((dims * bits, dims * bits), np.int64)
    for at, plane in enumerate(planes):
        common[at, at:] = np.bitwise_count(planes[at:] & plane).sum(axis=1, dtype=np.int64)
    common += np.triu(common, 1).T
    # Sums that may not fit 64 bits are added as Python integers.
    exact = np.int64 if 2 * bits + rows.bit_length() < 63 else object
    weights = np.array([[1 << (a + b) for b in range(bits)] for a in range(bits)], exact)
    return (common.reshape(dims, bits, dims, bits).astype(exact) * weights[:, None, :]).sum(axis=(1, 3))


_SUMS = pa.schema([("size", pa.int32()), ("i", pa.int32()), ("j", pa.int32()), ("total", pa.decimal128(38, 0))])


def _task_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per vector length: the number of vectors (i and j -1), sums (j -1) and sums of products (i <= j)."""
    found: dict[int, list] = {}
    for batch in batches:
        for _, vectors in integer_vectors(batch.column(0)):
            for at in range(0, len(vectors), BLOCK):
                block = vectors[at : at + BLOCK]
                shift = block.min(axis=0)
                above = block - shift
                shift, sums = shift.astype(object), above.sum(axis=0).astype(object)
                cross = np.outer(shift, sums)
                products = product_sums(above) + cross + cross.T + len(block) * np.outer(shift, shift)
                own = found.setdefault(block.shape[1], [0, 0, 0])
                own[0] += len(block)
                own[1] += sums + len(block) * shift
                own[2] += products
    for size, (n, sums, products) in found.items():
        i, j = np.triu_indices(size)
        first, second = [-1, *range(size), *i.tolist()], [-1] * (size + 1) + j.tolist()
        totals = [n, *map(int, sums), *map(int, products[i, j])]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(([size] * len(first), first, second, totals), _SUMS)], schema=_SUMS
        )


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 8) -> Whitening | None:
    """The strongest components of all complete vectors, at most ``components``; None without any.

    Vectors that are null, empty or hold a null, infinite or not-a-number entry (or one above 2**50)
    take no part. Of vectors of different lengths the most frequent length counts, of equally frequent
    ones the longest. Repeated rows count as often as they occur; other columns are ignored.
    """
    sums = vectors.select(F.col(column).cast("array<double>")).mapInArrow(_task_sums, "size int, i int, j int, total decimal(38,0)")
    sums = materialized(sums.groupBy("size", "i", "j").agg(F.sum("total").alias("total")), "product_sums")
    most = sums.where("i = -1").orderBy(F.desc("total"), F.desc("size")).first()
    if most is None:
        return None
    size, n = most["size"], int(most["total"])
    linear, products = [0] * size, np.zeros((size, size), object)
    for row in sums.where((F.col("size") == size) & (F.col("i") >= 0)).toLocalIterator():
        if row["j"] < 0:
            linear[row["i"]] = int(row["total"])
        else:
            products[row["i"], row["j"]] = products[row["j"], row["i"]] = int(row["total"])
    centred = n * products - np.outer(np.array(linear, object), np.array(linear, object))
    covariance = (centred / n**2).astype(np.float64)
    variances, directions = np.linalg.eigh(covariance)
    strongest = np.argsort(-variances, kind="stable")[:components]
    total = float(np.trace(centred) / n**2)
    return Whitening(size, n, linear, directions[:, strongest].T.copy(), variances[strongest].clip(0), total)


def whiten(vectors: DataFrame, model: Whitening, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """One row per complete vector of the model's length: ``key``, deviation (decimal: the squared
    distance of n times the scaled vector from the sums of all, exact) and whitened (its centred
    projection on every component over that component's standard deviation; null where nothing varies).
    Rows with a null key are kept; other columns are ignored."""
    key_type = vectors.schema[key].dataType
    schema = pa.schema(
        [(key, to_arrow_type(key_type)), ("deviation", pa.decimal128(38, 0)), ("whitened", pa.list_(pa.float64()))]
    )
    n = model.n
    centre = np.array([(2 * s + n) // (2 * n) for s in model.sums])  # nearest integers to the means
    rest = np.array([s - n * int(c) for s, c in zip(model.sums, centre)], object)
    offset, rest_square = (rest / n).astype(np.float64), int((rest * rest).sum())
    varied = model.variances > FLAT * model.total
    scaled = model.components.T / np.sqrt(np.where(varied, model.variances, 1))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, values in integer_vectors(batch.column(1)):
                if values.shape[1] != model.size:
                    continue
                values = values - centre
                wide = values if np.abs(values).max() < 1 << 24 else values.astype(object)
                squares = (wide * wide).sum(axis=1).astype(object)
                deviation = n * n * squares - 2 * n * (values.astype(object) @ rest) + rest_square
                whitened = (values - offset) @ scaled
                flat = pa.array(whitened.ravel(), mask=np.tile(~varied, len(values)))
                lists = pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * len(varied), flat)
                columns = [batch.column(0).take(pa.array(places)), pa.array(deviation.tolist(), pa.decimal128(38, 0)), lists]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    ddl = f"`{key}` {key_type.simpleString()}, deviation decimal(38,0), whitened array<double>"
    return vectors.select(F.col(key), F.col(column).cast("array<double>")).mapInArrow(rows, ddl)


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of whitened vectors is from the identity: the largest difference of any
    entry. Components without variance are left out; 0 if none is left."""
    z = [F.get("whitened", F.lit(i)) for i in range(components)]
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    found = whitened.agg(*[F.covar_pop(z[i], z[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    return max((abs(c - (i == j)) for (i, j), c in zip(pairs, found) if c is not None), default=0.0)
