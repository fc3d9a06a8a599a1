"""Recursive values of long series, block by block.

A value that follows from the one before it (an average that decays) seems to need the whole series in
one place. But its steps compose: any run of linear steps is one linear step again. Each block of a
series is reduced to such a step, the few steps of all blocks give every block its first value, and
rows are filled in within their own block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Step:
    """How a row's value follows from the last one: ``factor`` * last + ``addend``, or ``first`` where no
    row had a value yet. Where factor or addend is null the last value stays."""

    factor: Column
    addend: Column
    first: Column


def decaying_mean(value: Column, span: float) -> Step:
    """The exponentially weighted mean: the first value, then (1 - a) * last + a * value, a = 2 / (span + 1)."""
    if span <= 0:
        raise ValueError("span must be positive")
    weight = 2.0 / (span + 1.0)
    return Step(F.lit(1.0 - weight), value * weight, value)


def _following(last: Column, factor: Column, addend: Column, first: Column) -> Column:
    return F.when(last.isNull(), first).otherwise(factor * last + addend)


def recursive_columns(df: DataFrame, by: Sequence[str], block: Column, order: str, steps: Mapping[str, Step]) -> DataFrame:
    """``df`` with one more column for each of ``steps``. A series is ``by``, ordered by ``order`` (unique in
    it); ``block`` parts it into stretches of time, in the same order, of at most some hundred rows."""
    names = list(steps)
    kept = [c for c in df.columns if c not in by and c != order]
    moves = []
    for name in names:
        s = steps[name]
        known = s.factor.isNotNull() & s.addend.isNotNull()
        factor, addend = F.when(known, s.factor).otherwise(1.0), F.when(known, s.addend).otherwise(0.0)
        moves.append(F.struct(factor.alias("a"), addend.alias("b"), s.first.cast("double").alias("c")).alias(name))
    row = F.struct(order, *kept, F.struct(*moves).alias("_move"))
    blocks = df.groupBy(*by, block.alias("_block")).agg(F.collect_list(row).alias("_rows"))
    blocks = blocks.withColumn("_rows", F.array_sort("_rows", lambda x, y: F.when(x[order] < y[order], -1).when(x[order] > y[order], 1).otherwise(0)))

    # Up to each row of a block: value = a * (value before the block) + b, or c where there is none.
    kind = "struct<" + ",".join(f"`{n}`:struct<a:double,b:double,c:double>" for n in names) + ">"
    nothing = F.struct(*[F.struct(F.lit(1.0).alias("a"), F.lit(0.0).alias("b"), F.lit(None).cast("double").alias("c")).alias(n) for n in names])

    def joined(last: Column, move: Column) -> Column:
        parts = []
        for n in names:
            l, m = last[n], move[n]
            parts.append(F.struct((m["a"] * l["a"]).alias("a"), (m["a"] * l["b"] + m["b"]).alias("b"), _following(l["c"], m["a"], m["b"], m["c"]).alias("c")).alias(n))
        return F.struct(*parts)

    upto = F.aggregate(
        F.transform("_rows", lambda r: r["_move"]), F.array(nothing).cast(f"array<{kind}>"),
        lambda done, move: F.concat(done, F.transform(F.slice(done, -1, 1), lambda last: joined(last, move)).cast(f"array<{kind}>")),
    )
    blocks = blocks.withColumn("_upto", F.slice(upto, F.lit(2), F.size("_rows")))

    # The value before each block, from the steps of the blocks before it.
    whole = blocks.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("_block", F.element_at("_upto", -1).alias("m")))).alias("_all"))
    values = "struct<" + ",".join(f"`{n}`:double" for n in names) + ">"
    none = F.struct(*[F.lit(None).cast("double").alias(n) for n in names])
    starts = F.aggregate(
        "_all", F.array(none).cast(f"array<{values}>"),
        lambda done, r: F.concat(done, F.array(F.struct(*[
            _following(F.element_at(done, -1)[n], r["m"][n]["a"], r["m"][n]["b"], r["m"][n]["c"]).alias(n) for n in names
        ])).cast(f"array<{values}>")),
    )
    starts = whole.select(*by, F.explode(F.arrays_zip(F.col("_all._block").alias("block"), starts.alias("start"))).alias("_s"))
    starts = starts.where(F.col("_s.block").isNotNull()).select(*by, F.col("_s.block").alias("_block"), F.col("_s.start").alias("_start"))

    rows = blocks.join(starts, [*by, "_block"]).select(*by, "_start", F.explode(F.arrays_zip("_rows", "_upto")).alias("_r"))
    found = [_following(F.col("_start")[n], F.col("_r._upto")[n]["a"], F.col("_r._upto")[n]["b"], F.col("_r._upto")[n]["c"]).alias(n) for n in names]
    return rows.select(*[c if c in by else F.col("_r._rows")[c].alias(c) for c in df.columns], *found)
