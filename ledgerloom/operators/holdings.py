"""Holdings: valued positions, cash, daily totals, allocation and implied FX rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import CANADIAN_LISTING, MONEY, money
from ledgerloom.functions.fx import with_rate_on
from ledgerloom.functions.plan import exact_median
from ledgerloom.sources.snapshots import latest_balances, read_positions

CASH = "cash"


def implied_fx_rate(balances: DataFrame) -> DataFrame:
    """Per account and day: start-of-day CAD cash / USD cash; null if either is missing or USD cash is 0."""
    sod = latest_balances(balances).where(F.col("kind") == "sodCombinedBalances")
    per_day = sod.groupBy("account_id", F.col("snapshot_date").alias("date")).agg(
        F.max(F.when(F.col("item_no") == 0, F.col("cash"))).alias("cad"),
        F.max(F.when(F.col("item_no") == 1, F.col("cash"))).alias("usd"),
    )
    rate = F.when(F.col("usd") != 0, F.col("cad").cast("double") / F.col("usd").cast("double"))
    return per_day.select("account_id", "date", rate.alias("rate"))


def daily_exchange_rate(balances: DataFrame) -> DataFrame:
    """One CAD-per-USD rate per date: the median of all accounts' implied rates that day."""
    # A date's group holds one rate per account, so the median is taken from running counts
    # rather than from all of a date's rates in one buffer.
    return exact_median(implied_fx_rate(balances), ["date"], "rate", "rate", "accounts")


def open_positions(positions: DataFrame) -> DataFrame:
    """Holdings with a market value above zero per account and day, in listing currency."""
    held = read_positions(positions).where(F.col("current_market_value") > 0)
    return held.select(
        "account_id", F.col("snapshot_date").alias("date"), "symbol_id", "symbol", "open_quantity", "current_market_value"
    )


def value_positions(positions: DataFrame, fx: DataFrame) -> DataFrame:
    """Open holdings (market value > 0) in CAD per account and day: Canadian listings as is,
    others at the rate in force on the snapshot date."""
    p = read_positions(positions).where(F.col("current_market_value") > 0)
    p = with_rate_on(p, "snapshot_date", fx, "rate")
    value = F.when(F.col("symbol").contains(CANADIAN_LISTING), F.col("current_market_value")).otherwise(
        money(F.col("current_market_value") * F.col("rate"))
    )
    return p.select("account_id", F.col("snapshot_date").alias("date"), "symbol", value.cast(MONEY).alias("value"))


def cash_rows(balances: DataFrame) -> DataFrame:
    """One 'cash' holding per account and day: combined CAD cash, even if zero or negative."""
    b = latest_balances(balances).where((F.col("kind") == "combinedBalances") & (F.col("item_no") == 0))
    return b.select("account_id", F.col("snapshot_date").alias("date"), F.lit(CASH).alias("symbol"), F.col("cash").alias("value"))


def position_snapshot(positions: DataFrame, balances: DataFrame, fx: DataFrame) -> DataFrame:
    """The daily holdings table: valued open positions plus the cash row."""
    return value_positions(positions, fx).unionByName(cash_rows(balances))


def daily_value(holdings: DataFrame) -> DataFrame:
    """Total value per account and day, cash included."""
    return holdings.groupBy("account_id", "date").agg(F.sum("value").cast(MONEY).alias("value"))


def portfolio_allocation(holdings: DataFrame, date, exact: bool = False) -> DataFrame:
    """Holdings and percentage weights on ``date`` (exact) or on the account's latest
    snapshot on or before it."""
    d = F.lit(date).cast("date")
    if exact:
        day = holdings.where(F.col("date") == d)
    else:
        latest = holdings.where(F.col("date") <= d).groupBy("account_id").agg(F.max("date").alias("date"))
        day = holdings.join(latest, ["account_id", "date"], "inner")
    total = F.sum(F.col("value")).over(Window.partitionBy("account_id")).cast("double")
    weight = F.when(total != 0, 100.0 * F.col("value").cast("double") / total)
    return day.select("account_id", "date", "symbol", "value", weight.alias("weight"))
