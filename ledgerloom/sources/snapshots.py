"""Position and balance snapshots as landed from the account API.

An account can be fetched several times on one day; the response with the
highest ``response_seq`` is that day's snapshot. Rows of a response landed
twice repeat exactly and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BALANCE_KINDS = ("combinedBalances", "sodCombinedBalances", "perCurrencyBalances")
CURRENCIES = ("CAD", "USD")


def _winning_response(df: DataFrame) -> DataFrame:
    # One account-day per window partition: a day's responses only, never an account's history.
    top = F.max("response_seq").over(Window.partitionBy("account_id", "snapshot_date"))
    return df.withColumn("_top", top).where(F.col("response_seq") == F.col("_top")).drop("_top")


def read_positions(positions: DataFrame) -> DataFrame:
    """Holdings per account and snapshot day in listing currency, one row per symbol_id."""
    p = positions.select(
        "account_id", "snapshot_date", "response_seq", "symbol_id", "symbol", "open_quantity",
        "current_market_value", "current_price", "average_entry_price",
    ).distinct()
    return _winning_response(p).drop("response_seq")


def latest_balances(balances: DataFrame) -> DataFrame:
    """Balance rows of each account-day's winning response, copies removed."""
    b = balances.select(
        "account_id", "snapshot_date", "response_seq", "kind", "item_no", "currency", "cash", "market_value",
        "total_equity",
    ).distinct()
    return _winning_response(b)


def read_balances(balances: DataFrame, kind: str = "all", currency: str = "all") -> DataFrame:
    """Combined, start-of-day and per-currency balances as one long table, optionally filtered."""
    if kind != "all" and kind not in BALANCE_KINDS:
        raise ValueError(f"kind must be 'all' or one of {BALANCE_KINDS}")
    if currency != "all" and currency not in CURRENCIES:
        raise ValueError(f"currency must be 'all' or one of {CURRENCIES}")
    b = latest_balances(balances)
    if kind != "all":
        b = b.where(F.col("kind") == kind)
    if currency != "all":
        b = b.where(F.col("currency") == currency)
    return b.select("account_id", "snapshot_date", "kind", "currency", "cash", "market_value", "total_equity")
