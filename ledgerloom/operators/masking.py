"""Seeded disguise of money columns for demos.

x -> x * u / 100 + (i / n) * 0.20 * max(x) / 100, where u is uniform on [0, 1)
drawn from a hash of the seed, the record key and the column, i is the
record's 0-based position in its account and n the account's record count.
Keys, dates, quantities and text are left as they are. This hides amounts
from a casual viewer; it is not a privacy guarantee.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType

from ledgerloom.functions.columns import MONEY, money
from ledgerloom.functions.plan import ordinal

SKIPPED = {"quantity", "date", "trade_day"}
DRIFT = 0.20


def _uniform(seed: int, key: Sequence[str], column: str):
    h = F.xxhash64(F.lit(seed), F.lit(column), *[F.col(k) for k in key])
    # 53 random bits -> [0, 1)
    return F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)


def mask_numeric(
    df: DataFrame, by: str, key: Sequence[str], blocks: Sequence[str], order: Sequence[str], seed: int = 0,
    skip: Sequence[str] = (),
) -> DataFrame:
    """Masks every numeric non-key column of ``df``. Positions are counted within ``by``
    ordered by ``(*blocks, *order)`` (block-wise, so a large account is not one task)."""
    skipped = SKIPPED | set(skip) | set(key) | {by, *blocks, *order}
    numeric = [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, (DecimalType, DoubleType, FloatType)) and f.name not in skipped
    ]
    placed = ordinal(df, [by], blocks, order, "_pos")
    stats = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("_n"), *[F.max(c).cast("double").alias(f"_max_{c}") for c in numeric]
    )
    placed = placed.join(stats, by, "left")
    cols = []
    for f in df.schema.fields:
        c = f.name
        if c in numeric:
            x = F.col(c).cast("double")
            u = _uniform(seed, key, c)
            masked = x * u / 100.0 + ((F.col("_pos") - 1) / F.col("_n")) * DRIFT * F.col(f"_max_{c}") / 100.0
            out = money(masked) if isinstance(f.dataType, DecimalType) else masked
            cols.append(out.cast(f.dataType if not isinstance(f.dataType, DecimalType) else MONEY).alias(c))
        else:
            cols.append(F.col(c))
    return placed.select(*cols)
