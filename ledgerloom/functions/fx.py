"""Exchange rates: one rate per day, and the rate in force on any date.

The rate on a date is the CAD-per-USD rate of the latest rate date on or
before it that has a non-null rate; within one rate date the latest
publication wins. Rates are a daily series, so the forward-filled calendar
has one row per day of the span and is broadcast to the fact side, turning
the as-of lookup into an equi-join on the date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import col_of
from ledgerloom.functions.plan import bounded_broadcast

# A calendar of daily rates covers at most this many days (about 270 years).
MAX_CALENDAR_DAYS = 100_000


def daily_rates(fx: DataFrame) -> DataFrame:
    """(rate_date, rate): the latest published non-null rate of each rate date."""
    return (
        fx.where(F.col("cad_per_usd").isNotNull())
        .groupBy("rate_date")
        .agg(F.max_by("cad_per_usd", "published_at").alias("rate"))
    )


def rate_calendar(fx: DataFrame) -> DataFrame:
    """(date, rate) for every day from the first to the last rate date, forward-filled."""
    rates = daily_rates(fx)
    days = rates.agg(F.explode(F.sequence(F.min("rate_date"), F.max("rate_date"))).alias("date"))
    filled = days.join(rates, days["date"] == rates["rate_date"], "left")
    # The calendar is one row per day, so a single ordered window over it is small.
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select("date", F.last("rate", ignorenulls=True).over(w).alias("rate"))


def with_rate_on(df: DataFrame, date_col: Column | str, fx: DataFrame, out: str = "rate") -> DataFrame:
    """Adds the rate in force on each row's date; null before the first rate.
    Dates after the last rate date take the last rate."""
    cal = rate_calendar(fx)
    last_day = cal.agg(F.max("date")).scalar()
    cal = bounded_broadcast(cal.select(F.col("date").alias("_rate_day"), F.col("rate").alias(out)), MAX_CALENDAR_DAYS)
    keyed = df.withColumn("_rate_key", F.least(col_of(date_col), last_day))
    return keyed.join(cal, keyed["_rate_key"] == cal["_rate_day"], "left").drop("_rate_key", "_rate_day")


def rate_at(fx: DataFrame, as_of) -> Column:
    """The rate in force on ``as_of`` as a scalar (uncorrelated subquery) column."""
    rates = daily_rates(fx).where(F.col("rate_date") <= F.lit(as_of).cast("date"))
    return rates.agg(F.max_by("rate", "rate_date")).scalar()
