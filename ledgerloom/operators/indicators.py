"""Trading indicators for every bar: Bollinger bands, relative strength, slow stochastic and MACD."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import to_double
from ledgerloom.functions.recursion import Step, decaying_mean, recursive_columns
from ledgerloom.sources.market import read_candles

BAND, STRENGTH, SMOOTH = 20, 14, 3
FAST, SLOW, SIGNAL = 12, 26, 9


def indicator_table(candles: DataFrame, interval: str = "OneDay") -> DataFrame:
    """One row per bar of ``interval``. Bands: mean of 20 closes and two standard deviations around it.
    Relative strength: average rises over average rises and falls, which start as means of 14 changes and
    then decay. Stochastic: the close within the range of 14 bars, averaged over 3 bars (slow_k) and
    again (slow_d). MACD: 12-bar less 26-bar exponential average, and its 9-bar signal. A column is null
    until its first full window."""
    bars = read_candles(candles, interval).select("symbol_id", "bar_start", "high", "low", to_double("close").alias("c"))
    series = Window.partitionBy("symbol_id").orderBy("bar_start")

    def last(n: int) -> Window:
        return series.rowsBetween(1 - n, 0)

    def from_bar(k: int, value: Column) -> Column:
        return F.when(F.col("k") >= k, value)

    change = F.col("c") - F.lag("c").over(series)
    bars = bars.select("*", F.row_number().over(series).alias("k"), F.greatest(change, F.lit(0.0)).alias("rise"), F.greatest(-change, F.lit(0.0)).alias("fall"))
    mean, spread = F.avg("c").over(last(BAND)), 2 * F.stddev_pop("c").over(last(BAND))
    low, high = (to_double(f("low" if f is F.min else "high").over(last(STRENGTH))) for f in (F.min, F.max))
    bars = bars.select(
        "symbol_id", "bar_start", "k", "c", "rise", "fall",
        from_bar(BAND, mean).alias("band_mid"), from_bar(BAND, mean + spread).alias("band_high"), from_bar(BAND, mean - spread).alias("band_low"),
        from_bar(STRENGTH, F.when(high == low, 50.0).otherwise(100 * (F.col("c") - low) / (high - low))).alias("fast_k"),
        F.avg("rise").over(last(STRENGTH)).alias("mean_rise"), F.avg("fall").over(last(STRENGTH)).alias("mean_fall"),
    )
    bars = bars.withColumn("slow_k", from_bar(STRENGTH + SMOOTH - 1, F.avg("fast_k").over(last(SMOOTH))))
    bars = bars.withColumn("slow_d", from_bar(STRENGTH + 2 * SMOOTH - 2, F.avg("slow_k").over(last(SMOOTH))))

    def average(column: str, start: str) -> Step:
        """Begins as the mean of the first changes; later changes count a fourteenth."""
        first = F.when(F.col("k") == STRENGTH + 1, F.col(start))
        return Step(F.lit((STRENGTH - 1) / STRENGTH), F.when(F.col("k") > STRENGTH + 1, F.col(column) / STRENGTH), first)

    month = F.trunc("bar_start", "month")
    steps = {
        "rises": average("rise", "mean_rise"), "falls": average("fall", "mean_fall"),
        "fast": decaying_mean(F.col("c"), FAST), "slow": decaying_mean(F.col("c"), SLOW),
    }
    bars = recursive_columns(bars, ["symbol_id"], month, "bar_start", steps).withColumn("macd", F.col("fast") - F.col("slow"))
    bars = recursive_columns(bars, ["symbol_id"], month, "bar_start", {"macd_signal": decaying_mean(F.col("macd"), SIGNAL)})
    moved = F.col("rises") + F.col("falls")
    strength = F.when(moved == 0, 50.0).otherwise(100 * F.col("rises") / moved)
    return bars.select(
        "symbol_id", "bar_start", "band_mid", "band_high", "band_low", F.when(moved.isNotNull(), strength).alias("rsi"),
        "slow_k", "slow_d", "macd", "macd_signal",
    )
