"""Realized gains by average cost, and money-weighted returns.

Average cost is a running state, but no task folds a whole history. Shares held follow from a running
sum of quantities and its lowest value so far (sales never go below zero). A partial sale scales the
cost of all earlier purchases by the share that is kept, so what is left of a purchase is its price
times the product of later shares: a running sum of logarithms.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import MONEY
from ledgerloom.functions.plan import materialized

HOLDING = ["account_id", "symbol"]
ORDER = ["date", "response_seq", "item_no"]
#: Yearly rates that count as a solution.
LOWEST_RATE, HIGHEST_RATE = -0.99, 1e9


def realized_gains(ledger: DataFrame) -> DataFrame:
    """Per account and symbol of a trade ledger: realized_gain of the shares sold, income (dividends),
    and quantity and cost of the shares still held. Selling more than is held sells all of it. A row
    without a cost leaves all but the quantity unknown; rows without a symbol are ignored."""
    rows = ledger.where(F.trim("symbol") != "").select(*HOLDING, "date", "response_seq", "item_no", "quantity", "total_cost")
    rows = materialized(rows, "ledger_of_holdings").withColumn("year", F.year("date"))
    held = _shares_held(rows)

    # Inside a year, costs are scaled by the shares kept in later sales, back to the last time all was sold.
    year = Window.partitionBy(*HOLDING, "year")
    so_far = year.orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    emptied = F.max(F.when((F.col("quantity") < 0) & (F.col("held") == 0), F.col("at"))).over(year)
    held = held.withColumn("_emptied", emptied)
    since = F.col("_emptied").isNull() | (F.col("at") > F.col("_emptied"))
    kept = F.col("held").cast("double") / (F.col("held") - F.col("quantity")).cast("double")
    held = held.withColumn("_log", F.when(since & (F.col("quantity") < 0), F.log(kept)).otherwise(0.0))
    held = held.withColumn("_later", F.sum("_log").over(year) - F.sum("_log").over(so_far))
    left = F.when(since & (F.col("quantity") > 0), -F.col("total_cost").cast("double") * F.exp("_later"))
    years = held.groupBy(*HOLDING, "year").agg(
        F.sum(left).alias("_cost"),
        F.sum("_log").alias("_log"),
        F.max(F.col("_emptied").isNotNull()).alias("_emptied"),
        F.sum("total_cost").alias("_total"),
        F.sum(F.when(F.col("quantity") == 0, F.col("total_cost"))).alias("_income"),
        F.bool_and(F.col("total_cost").isNotNull()).alias("_known"),
        F.max_by("held", "at").alias("_held"),
        F.bool_and(F.coalesce(F.col("quantity") >= 0, F.lit(False))).alias("_unsold"),
    )

    # The same from year to year: a holding has one row for each.
    later = Window.partitionBy(*HOLDING).orderBy(F.col("year").desc()).rowsBetween(Window.unboundedPreceding, -1)
    scale = F.exp(F.coalesce(F.sum("_log").over(later), F.lit(0.0)))
    gone = F.coalesce(F.max("_emptied").over(later), F.lit(False))
    totals = years.withColumn("_cost", F.when(~gone, F.col("_cost") * scale)).groupBy(*HOLDING).agg(
        F.coalesce(F.sum("_cost"), F.lit(0.0)).alias("_cost"),
        F.sum("_total").alias("_total"),
        F.coalesce(F.sum("_income"), F.lit(0)).alias("_income"),
        F.bool_and("_known").alias("_known"),
        F.bool_and("_unsold").alias("_unsold"),
        F.max_by("_held", "year").cast(MONEY).alias("open_quantity"),
    )
    # What was paid is either sold or still held, so the gain follows from the sums.
    gain = F.when(F.col("_unsold"), 0.0).otherwise((F.col("_total") - F.col("_income")).cast("double") + F.col("_cost"))
    return totals.select(
        *HOLDING,
        F.when(F.col("_known"), gain).alias("realized_gain"),
        F.when(F.col("_known"), F.col("_income")).cast(MONEY).alias("income"),
        "open_quantity",
        F.when(F.col("_known"), F.col("_cost")).alias("open_cost"),
    )


def _shares_held(rows: DataFrame) -> DataFrame:
    """``rows`` with ``held``, the shares after each, and ``at``, its place in the order. Sums and their
    lowest values are taken inside years, then carried over from year to year."""
    year = [*HOLDING, "year"]
    so_far = Window.partitionBy(*year).orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    inside = rows.withColumn("_sum", F.sum("quantity").over(so_far))
    before = Window.partitionBy(*HOLDING).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    years = inside.groupBy(*year).agg(F.sum("quantity").alias("_all"), F.min("_sum").alias("_least"))
    years = years.withColumn("_start", F.coalesce(F.sum("_all").over(before), F.lit(0)))
    years = years.withColumn("_lowest", F.min(F.col("_start") + F.col("_least")).over(before))
    held = inside.withColumn("_low", F.min("_sum").over(so_far)).join(years.select(*year, "_start", "_lowest"), year)
    total = F.col("_start") + F.col("_sum")
    lowest = F.least(F.col("_start") + F.col("_low"), "_lowest", F.lit(0))
    return held.withColumn("held", total - lowest).withColumn("at", F.struct(*ORDER)).drop("_sum", "_low", "_start", "_lowest")


def yearly_rate(years: np.ndarray, amounts: np.ndarray, worth: float) -> float | None:
    """The rate r nearest 0 for which ``amounts``, paid ``years`` ago, have grown to ``worth``; None
    without one. There may be several: intervals of rates are searched from 0 outwards, left aside where
    bounds of the difference exclude a solution, and halved until the difference only rises or falls."""
    factors, powers = np.append(amounts, -worth), np.append(years, 0.0)
    # Terms are scaled by the size of the largest growth, which changes no solution and overflows nowhere.
    longest = powers.max()

    def bounds(low: float, high: float, weights: np.ndarray, shift: float) -> tuple[float, float]:
        a, b = weights * np.exp((powers - shift) * low), weights * np.exp((powers - shift) * high)
        return float(np.minimum(a, b).sum()), float(np.maximum(a, b).sum())

    def value(u: float, shift: float) -> float:
        return float((factors * np.exp((powers - shift) * u)).sum())

    def nearest(low: float, high: float) -> float:
        return min(abs(math.expm1(low)), abs(math.expm1(high)))

    best, ends = None, (math.log1p(LOWEST_RATE), math.log1p(HIGHEST_RATE))
    waiting = [(0.0, ends[0], 0.0), (0.0, 0.0, ends[1])]
    while waiting:
        distance, low, high = heapq.heappop(waiting)
        if best is not None and distance >= abs(best):
            break
        shift = longest if high > 0 else 0.0
        least, most = bounds(low, high, factors, shift)
        slack = 1e-13 * float(np.abs(factors * np.exp((powers - shift) * high)).sum())
        if least > slack or most < -slack:
            continue
        slope = bounds(low, high, factors * (powers - shift), shift)
        if slope[0] > 0 or slope[1] < 0 or high - low < 1e-8:
            first, last = value(low, shift), value(high, shift)
            if first * last > 0 and min(abs(first), abs(last)) > slack:
                continue
            a, b = low, high
            while b - a > 1e-12 * max(1.0, abs(a)):
                middle = (a + b) / 2
                if middle in (a, b):
                    break
                a, b = (middle, b) if (value(middle, shift) > 0) == (first > 0) else (a, middle)
            found = math.expm1((a + b) / 2)
            best = found if best is None or abs(found) < abs(best) else best
            continue
        middle = (low + high) / 2
        for part in ((low, middle), (middle, high)):
            heapq.heappush(waiting, (nearest(*part), *part))
    return best


def money_weighted_return(snapshot: DataFrame, transfers: DataFrame, as_of) -> DataFrame:
    """Per account with a balance by ``as_of``: its latest total equity, the net deposits until then, and
    the yearly rate at which the deposits would have grown to it. Of several such rates the one nearest
    0 is given; null without one, without an equity or without a deposit before that day."""
    day = F.lit(as_of).cast("date")
    latest = snapshot.where(F.col("date") <= day).groupBy("account_id").agg(
        F.max("date").alias("date"), F.max_by("total_equity", "date").alias("total_equity")
    )
    # One row per account and day, so an account brings at most as many rows as there are days.
    flows = transfers.groupBy("account_id", F.col("date").alias("paid_on")).agg(F.sum("added").alias("added"))
    paid = latest.join(flows, "account_id", "left").where("paid_on is null or paid_on <= date")
    flow = F.struct(F.datediff("date", "paid_on").alias("days"), "added")
    paid = paid.groupBy("account_id").agg(
        F.sum("added").alias("deposits"), F.collect_list(F.when(F.col("paid_on").isNotNull(), flow)).alias("flows")
    )
    paid = latest.join(paid, "account_id", "left").select(
        "account_id", "date", "total_equity", F.coalesce("deposits", F.lit(0)).cast(MONEY).alias("deposits"),
        F.col("flows.days").alias("days"), F.col("flows.added").cast("array<double>").alias("amounts"),
    )

    @F.pandas_udf("double")
    def rate(days: pd.Series, amounts: pd.Series, equity: pd.Series, deposits: pd.Series) -> pd.Series:
        found = []
        for since, paid_in, worth, total in zip(days, amounts, equity, deposits):
            if worth is None or since is None or not len(since) or max(since) <= 0:
                found.append(None)
            elif worth == total:
                found.append(0.0)
            else:
                found.append(yearly_rate(np.asarray(since) / 365.0, np.asarray(paid_in, float), float(worth)))
        return pd.Series(found, dtype="float64")

    return paid.select("account_id", "date", "total_equity", "deposits", rate("days", "amounts", "total_equity", "deposits").alias("rate"))
