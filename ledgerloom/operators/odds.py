"""How often a price is higher some time later, for all prices and after peaks and dips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.sources.market import candle_bars

#: Calendar days looked ahead: a day, a week, a month, three and four months.
HORIZONS = (1, 7, 30, 90, 120)


def movement_odds(candles: DataFrame, as_of, n: int = 20, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Per symbol, horizon and state: how many daily bars have a later bar, and how many of those later
    closes are higher or lower. The later bar is the first one ``days`` or more after a bar; bars after
    ``as_of`` do not exist. States: any bar, peak and dip (the close is the highest or lowest of the
    ``n`` bars that end with it; the first n - 1 bars are neither).

    Bars are shuffled once, by symbol. Every bar asks for its later bars in the same sorted pass in
    which they occur, so all horizons are answered together."""
    if n < 1:
        raise ValueError("n must be positive")
    bars = candle_bars(candles, ["OneDay"], ["close"]).where(F.col("bar_day") <= F.lit(as_of).cast("date"))
    bars = bars.select("symbol_id", "bar_start", "bar_day", "close").repartition("symbol_id")
    series = Window.partitionBy("symbol_id").orderBy("bar_start")
    recent = series.rowsBetween(1 - n, 0)
    full = F.row_number().over(series) >= n
    bars = bars.select(
        "*",
        (full & (F.col("close") == F.max("close").over(recent))).alias("peak"),
        (full & (F.col("close") == F.min("close").over(recent))).alias("dip"),
    )
    # Horizon 0 is the bar itself; the others are questions, placed on the day they look at.
    asked = bars.select("*", F.explode(F.array(*[F.lit(d) for d in (0, *horizons)])).alias("days"))
    asked = asked.withColumn("_day", F.date_add("bar_day", F.col("days"))).withColumn("_asks", F.col("days") > 0)
    backwards = Window.partitionBy("symbol_id").orderBy(F.desc("_day"), "_asks", F.desc("bar_start"))
    later = F.last(F.when(~F.col("_asks"), F.col("close")), ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0))
    answered = asked.withColumn("later", later).where(F.col("_asks") & F.col("later").isNotNull())
    states = F.array(F.lit("any"), F.when(F.col("peak"), "peak"), F.when(F.col("dip"), "dip"))
    counted = answered.select("symbol_id", "days", "close", "later", F.explode(F.array_compact(states)).alias("state"))
    counted = counted.groupBy("symbol_id", "days", "state").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if(F.col("later") > F.col("close")).alias("ups"),
        F.count_if(F.col("later") < F.col("close")).alias("downs"),
    )
    return counted.withColumn("up_rate", F.col("ups") / F.col("bars"))
