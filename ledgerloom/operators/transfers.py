"""Deposits and withdrawals: running net deposits and what they are compared with."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import MONEY, iso_day
from ledgerloom.functions.plan import asof_backward, running_sum
from ledgerloom.operators.holdings import implied_fx_rate
from ledgerloom.sources.activities import records_by_response
from ledgerloom.sources.snapshots import latest_balances

TRANSFER_TYPES = ("Deposits", "Withdrawals")
_NO_DATE = "0001-01-01"


def cumulative_transfers(activities: DataFrame) -> DataFrame:
    """One row per deposit or withdrawal: added (face value) and the account's running
    net deposits ordered by (date, response_seq, item_no)."""
    t = activities.where(F.col("type").isin(*TRANSFER_TYPES)).select(
        "account_id", "response_seq", "item_no", "trade_date", "net_amount"
    )
    t = t.select(
        "account_id", "response_seq", "item_no", iso_day("trade_date").alias("date"), F.col("net_amount").alias("added")
    )
    t = t.withColumn("_day", F.coalesce(F.col("date"), F.lit(_NO_DATE).cast("date")))
    t = records_by_response(t, "_day")
    # Earlier days and responses are summed per block first, so a very active account is split.
    out = running_sum(t, ["account_id"], ["_day", "response_seq"], ["item_no"], "added", "cumulative")
    return out.select(
        "account_id", "response_seq", "item_no", "date", "added", F.col("cumulative").cast(MONEY).alias("cumulative")
    )


def daily_transfers(transfers: DataFrame) -> DataFrame:
    """Per account and date: the day's net amount and the end-of-day running total."""
    return (
        transfers.where(F.col("date").isNotNull())
        .groupBy("account_id", "date")
        .agg(
            F.sum("added").cast(MONEY).alias("added"),
            F.max_by("cumulative", F.struct("response_seq", "item_no")).alias("cumulative"),
        )
    )


def deposits_asof(df: DataFrame, transfers: DataFrame, date_col: str = "date", out: str = "cumulative") -> DataFrame:
    """Adds the net deposits at the end of each row's day (last transfer on or before it); null before any."""
    daily = daily_transfers(transfers).select("account_id", F.col("date").alias("_tday"), F.col("cumulative").alias(out))
    return asof_backward(df, daily, ["account_id"], date_col, "_tday", [out])


def balance_snapshot(balances: DataFrame, transfers: DataFrame) -> DataFrame:
    """Per account and day: combined CAD cash, market value and equity, the implied rate,
    and net deposits so far (0 before the first transfer)."""
    b = latest_balances(balances)
    days = b.select("account_id", F.col("snapshot_date").alias("date")).distinct()
    combined = b.where((F.col("kind") == "combinedBalances") & (F.col("item_no") == 0)).select(
        "account_id", F.col("snapshot_date").alias("date"), "cash", "market_value", "total_equity"
    )
    days = days.join(combined, ["account_id", "date"], "left")
    days = days.join(implied_fx_rate(balances).withColumnRenamed("rate", "exchange_rate"), ["account_id", "date"], "left")
    with_dep = deposits_asof(days, transfers, "date", "cumulative")
    return with_dep.select(
        "account_id",
        "date",
        "exchange_rate",
        F.coalesce(F.col("cumulative"), F.lit(0).cast(MONEY)).cast(MONEY).alias("cumulative"),
        "cash",
        "market_value",
        "total_equity",
    )


def actual_returns(snapshot: DataFrame) -> DataFrame:
    """Per balance day: total equity minus net deposits so far."""
    return snapshot.select(
        "account_id", "date", "total_equity", "cumulative",
        (F.col("total_equity") - F.col("cumulative")).cast(MONEY).alias("profit"),
    )


def recent_balances(snapshot: DataFrame, n: int = 7) -> DataFrame:
    """The ``n`` latest balance rows of each account."""
    if n < 1:
        raise ValueError("n must be positive")
    w = Window.partitionBy("account_id").orderBy(F.col("date").desc())
    return snapshot.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")


def transfers_with_close(transfers: DataFrame, as_of) -> DataFrame:
    """Daily transfers up to ``as_of`` plus a closing row on ``as_of`` (added 0) per account,
    with the running total recomputed in date order."""
    d = F.lit(as_of).cast("date")
    daily = daily_transfers(transfers).where(F.col("date") <= d).select("account_id", "date", "added")
    closing = daily.select("account_id").distinct().select("account_id", d.alias("date"), F.lit(0).cast(MONEY).alias("added"))
    rows = daily.unionByName(closing).groupBy("account_id", "date").agg(F.sum("added").cast(MONEY).alias("added"))
    # One row per account and day, so an account's window holds at most one row per calendar day.
    w = Window.partitionBy("account_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("cumulative", F.sum("added").over(w).cast(MONEY))


def expected_return(transfers: DataFrame, as_of, rate: float = 0.02) -> DataFrame:
    """What deposits would have earned at simple annual interest ``rate``: the running sum of
    rate/365 x days since the previous row x the previous row's net deposits."""
    rows = transfers_with_close(transfers, as_of)
    w = Window.partitionBy("account_id").orderBy("date")
    term = (
        F.lit(rate) / 365.0
        * F.datediff("date", F.lag("date").over(w)).cast("double")
        * F.lag("cumulative").over(w).cast("double")
    )
    rows = rows.withColumn("_term", term)
    expected = F.sum("_term").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return rows.select("account_id", "date", "added", "cumulative", expected.alias("expected"))
