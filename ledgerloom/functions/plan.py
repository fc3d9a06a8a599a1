"""Plan-building helpers that keep hot keys from landing in one task.

* ``running_sum`` / ``ordinal``: a running total (or 1-based position) inside a
  key, computed as the total of earlier *blocks* (days, then responses within a
  day) plus a running total inside the finest block. A key holding a third of
  all rows is then spread over one task per block instead of one task.
* ``asof_backward`` / ``asof_forward``: as-of joins written as a union and a
  running ``last(..., ignorenulls=True)``; no inequality join, no pairs.
* ``latest_per_key``: the newest version of each row by an ordering, as a
  partial (map-side) aggregate.
* ``exact_median``: an exact median per group from running counts of distinct values.
* ``concurrently``: independent actions submitted as concurrent jobs.
* ``bounded_broadcast``: a broadcast hint only after the row count is checked.
* ``materialized``: a small derived table that several parts of one plan read,
  written once to the session's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import col_of
from ledgerloom.session import run_folder

DEFAULT_BROADCAST_ROWS = 2_000_000
T = TypeVar("T")


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` if it has at most ``max_rows`` rows; otherwise leave the join
    strategy to the planner (sort-merge, or AQE's runtime broadcast)."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def materialized(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written as Parquet to a new folder under the session's
    ``spark.checkpoint.dir`` and read back.

    For small derived tables (a calendar, an index series) that one plan reads several
    times: their bounds, size checks and joins then read the stored rows instead of
    recomputing them from the large inputs; the stored size also gives the planner an
    exact estimate, and the lineage is cut, so a lost executor does not send the work
    back to the scans."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def concurrently(actions: Mapping[str, Callable[[], T]]) -> dict[str, T]:
    """Runs independent Spark actions (writes, checkpoints) from driver threads and returns
    their results by name. Small jobs then share the executors instead of queuing one
    after another; the first failure is raised."""
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = {name: pool.submit(action) for name, action in actions.items()}
        return {name: future.result() for name, future in futures.items()}


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple. Runs as a partial
    aggregate, so repeated rows of a hot key are reduced before the shuffle."""
    cols = [c for c in df.columns if c not in keys]
    ranked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[col_of(o) for o in order])).alias("_row")
    )
    return ranked.select(*keys, *[F.col("_row")[c].alias(c) for c in cols]).select(*df.columns)


def running_sum(
    df: DataFrame,
    by: Sequence[str],
    blocks: str | Sequence[str],
    order: Sequence[Column | str],
    value: Column | str,
    out: str,
) -> DataFrame:
    """Running sum of ``value`` within ``by`` ordered by ``(*blocks, *order)``, current row included.

    ``blocks`` are non-null columns, coarsest first, that form the leading part of the
    order (a day, then a response within the day, ...). Totals per finest block are
    aggregated once and rolled up to coarser blocks; at each level a window whose
    partition holds one row per block (of one parent block) gives the total of earlier
    blocks. The offsets are added up on these small tables, and rows are summed only
    inside their finest block, so no task ever holds a whole key.
    """
    by = list(by)
    blocks = [blocks] if isinstance(blocks, str) else list(blocks)
    totals = [df.groupBy(*by, *blocks).agg(F.sum(value).alias("_t"))]
    for i in range(len(blocks) - 1, 0, -1):
        totals.insert(0, totals[0].groupBy(*by, *blocks[:i]).agg(F.sum("_t").alias("_t")))
    offsets = None
    for i, level in enumerate(totals):
        parent = by + blocks[:i]
        w = Window.partitionBy(*parent).orderBy(blocks[i]).rowsBetween(Window.unboundedPreceding, -1)
        prior = level.select(*parent, blocks[i], F.coalesce(F.sum("_t").over(w), F.lit(0)).alias("_p"))
        if offsets is None:
            offsets = prior.withColumnRenamed("_p", "_off")
        else:
            offsets = prior.join(offsets, parent, "inner").select(
                *parent, blocks[i], (F.col("_p") + F.col("_off")).alias("_off")
            )
    w_inside = Window.partitionBy(*by, *blocks).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inside = df.withColumn("_inside", F.sum(value).over(w_inside))
    joined = inside.join(offsets, [*by, *blocks], "inner")
    return joined.withColumn(out, F.col("_off") + F.col("_inside")).drop("_off", "_inside").select(*df.columns, out)


def ordinal(
    df: DataFrame, by: Sequence[str], blocks: str | Sequence[str], order: Sequence[Column | str], out: str
) -> DataFrame:
    """1-based position of each row within ``by`` ordered by ``(*blocks, *order)``;
    the order must be total. Same block-wise plan as :func:`running_sum`."""
    counted = running_sum(df.withColumn("_one", F.lit(1).cast("long")), by, blocks, order, "_one", out)
    return counted.drop("_one")


def exact_median(df: DataFrame, by: Sequence[str], value: str, out: str, count_out: str) -> DataFrame:
    """Exact median of the non-null ``value`` per ``by`` (the mean of the two middle values for an
    even count), with the number of values used; one row per group with a value.

    Equal values are counted once per group first (a partial aggregate), then each distinct
    value's running count is found block-wise over coarse and fine value buckets (rounding is
    monotone, so bucket order is value order). The middle ranks are picked from those counts,
    so no task ever holds a whole group, however many values it has."""
    by = list(by)
    values = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    values = values.withColumn("_b1", F.bround(F.col(value), 0)).withColumn("_b2", F.bround(F.col(value), 4))
    ranked = running_sum(values, by, ["_b1", "_b2"], [value], "_c", "_upto")
    totals = values.groupBy(*by).agg(F.sum("_c").alias("_n"))
    ranked = ranked.join(totals, by, "inner")
    # Middle ranks, 1-based: equal for an odd count, adjacent for an even one.
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    first = F.col("_upto") - F.col("_c") + 1

    def covers(rank):
        return (first <= rank) & (rank <= F.col("_upto"))

    picked = ranked.where(covers(lo) | covers(hi)).groupBy(*by).agg(
        F.max(F.when(covers(lo), F.col(value))).alias("_lo"),
        F.max(F.when(covers(hi), F.col(value))).alias("_hi"),
        F.max("_n").alias(count_out),
    )
    return picked.select(*by, (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * 0.5).alias(out), count_out)


def _asof(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_on: str,
    right_on: str,
    values: Sequence[str],
    backward: bool,
    inclusive: bool,
) -> DataFrame:
    by = list(by)
    left_cols = left.columns
    r_struct = F.struct(*[F.col(v) for v in values])
    null_r = F.lit(None).cast(right.select(r_struct.alias("r")).schema["r"].dataType)
    l_side = left.select(
        *[F.col(b).alias(f"_k_{b}") for b in by],
        F.col(left_on).alias("_t"),
        F.lit(1).alias("_side"),
        F.struct(*[F.col(c) for c in left_cols]).alias("_l"),
        null_r.alias("_r"),
    )
    null_l = F.lit(None).cast(l_side.schema["_l"].dataType)
    # Right rows sort before left rows of the same time when the match is inclusive.
    r_side_rank = 0 if inclusive else 2
    r_side = right.select(
        *[F.col(b).alias(f"_k_{b}") for b in by],
        F.col(right_on).alias("_t"),
        F.lit(r_side_rank).alias("_side"),
        null_l.alias("_l"),
        r_struct.alias("_r"),
    )
    both = l_side.unionByName(r_side)
    keys = [f"_k_{b}" for b in by]
    if backward:
        w = Window.partitionBy(*keys).orderBy(F.col("_t").asc(), F.col("_side").asc())
    else:
        # A forward match is a backward match on reversed time; inclusive right rows still come first.
        side = F.when(F.col("_side") == 1, 1).otherwise(0 if inclusive else 2)
        w = Window.partitionBy(*keys).orderBy(F.col("_t").desc(), side.asc())
    w = w.rowsBetween(Window.unboundedPreceding, 0)
    matched = both.withColumn("_m", F.last("_r", ignorenulls=True).over(w)).where(F.col("_side") == 1)
    return matched.select(*[F.col("_l")[c].alias(c) for c in left_cols], *[F.col("_m")[v].alias(v) for v in values])


def asof_backward(left, right, by, left_on, right_on, values, inclusive: bool = True) -> DataFrame:
    """Each left row with ``values`` of the latest right row (same ``by``) at or before
    (``inclusive``) or strictly before its time. The right side must hold one row per
    key and time. Null when no such row."""
    return _asof(left, right, by, left_on, right_on, values, backward=True, inclusive=inclusive)


def asof_forward(left, right, by, left_on, right_on, values, inclusive: bool = True) -> DataFrame:
    """Each left row with ``values`` of the earliest right row (same ``by``) at or after its time."""
    return _asof(left, right, by, left_on, right_on, values, backward=False, inclusive=inclusive)
