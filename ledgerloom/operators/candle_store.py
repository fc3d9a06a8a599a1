"""A store of price bars at every coarser interval, built from one-minute bars."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import iso_local_time
from ledgerloom.functions.plan import latest_per_key

#: Minutes of the intervals inside a day, counted from local midnight.
MINUTES = {
    "TwoMinutes": 2, "ThreeMinutes": 3, "FourMinutes": 4, "FiveMinutes": 5, "TenMinutes": 10, "FifteenMinutes": 15,
    "TwentyMinutes": 20, "HalfHour": 30, "OneHour": 60, "TwoHours": 120, "FourHours": 240, "OneDay": 1440,
}
#: Longer intervals and the calendar unit that each begins with.
CALENDAR = {"OneWeek": "week", "OneMonth": "month", "OneYear": "year"}
#: Minutes that one task merges into bars, on average.
TASK_MINUTES = 200_000
BAR = ["symbol_id", "interval", "bar_start", "open", "high", "low", "close", "volume", "vwap", "minutes"]


def _merged(bars: DataFrame, *keys: str) -> DataFrame:
    """Finer bars merged into one per key; ``at`` orders them."""
    return bars.groupBy(*keys).agg(
        F.min_by("open", "at").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "at").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("priced_value").alias("priced_value"),
        F.sum("priced_volume").alias("priced_volume"),
        F.sum("minutes").alias("minutes"),
    )


def intraday_bars(minute_bars: DataFrame) -> DataFrame:
    """Bars of all intervals up to a day. A minute fetched or restated again counts once, as landed last.

    Minutes are dealt out by symbol and day once; finding their last version and merging them into
    all intervals happens inside those partitions. Their number follows from the rows, so a task needs
    the same memory however many there are."""
    at = iso_local_time("start")
    parts = max(1, math.ceil(minute_bars.count() / TASK_MINUTES))
    rows = minute_bars.select(
        "symbol_id", F.to_date(at).alias("day"), "start", "open", "high", "low", "close", "volume", "vwap",
        "snapshot_date", "response_seq",
    ).repartition(parts, "symbol_id", "day")
    rows = latest_per_key(rows, ["symbol_id", "day", "start"], ["snapshot_date", "response_seq"])
    priced = F.col("vwap").isNotNull()
    rows = rows.select(
        "symbol_id", "day", at.alias("at"), "open", "high", "low", "close", "volume",
        F.when(priced, F.col("vwap") * F.col("volume")).alias("priced_value"),
        F.when(priced, F.col("volume")).alias("priced_volume"),
        F.lit(1).cast("long").alias("minutes"),
        F.inline(F.array(*[F.struct(F.lit(n).alias("interval"), F.lit(m).alias("width")) for n, m in MINUTES.items()])),
    )
    minute = F.hour("at") * 60 + F.minute("at")
    begin = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(mins=(minute - minute % F.col("width")).cast("int"))
    return _merged(rows.withColumn("bar_start", begin), "symbol_id", "day", "interval", "bar_start").drop("day")


def build_candle_store(minute_bars: DataFrame, location: str) -> DataFrame:
    """Writes the bars of all intervals under ``location``, one folder per interval, and returns them.
    Weeks, months and years are merged from the stored days."""
    spark = minute_bars.sparkSession
    intraday_bars(minute_bars).write.mode("overwrite").partitionBy("interval").parquet(location)
    days = spark.read.parquet(location).where(F.col("interval") == "OneDay").withColumn("at", F.col("bar_start"))
    periods = F.array(*[
        F.struct(F.lit(name).alias("interval"), F.date_trunc(unit, "at").cast("timestamp_ntz").alias("bar_start"))
        for name, unit in CALENDAR.items()
    ])
    longer = days.drop("interval", "bar_start").select("*", F.inline(periods))
    _merged(longer, "symbol_id", "interval", "bar_start").write.mode("append").partitionBy("interval").parquet(location)
    vwap = F.when(F.col("priced_volume") != 0, F.col("priced_value") / F.col("priced_volume"))
    return spark.read.parquet(location).withColumn("vwap", vwap).select(*BAR)
