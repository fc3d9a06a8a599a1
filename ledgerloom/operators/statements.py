"""Statements and checks that put two records of the same account side by side: monthly money
movements, reported against implied holdings, and orders against their fills."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import MONEY, clean_symbol, iso_day, listing_currency, trim_space
from ledgerloom.functions.plan import bounded_broadcast
from ledgerloom.sources.activities import distinct_records
from ledgerloom.sources.snapshots import read_positions

KINDS = ("bought", "sold", "dividends", "deposits", "withdrawals", "other")


def account_statement(activities: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account, month and currency: money in and out by kind, and the running total. Records
    without a readable trade date belong to no month and are left out."""
    recs = distinct_records(activities.select(
        "account_id", "response_seq", "item_no", "trade_date", "type", "symbol", "currency", "quantity", "net_amount"
    ))
    kind = (
        F.when((F.col("type") == "Trades") & (F.col("quantity") > 0), "bought")
        .when(F.col("type") == "Trades", "sold")
        .when(F.col("type").isin("Dividends", "Deposits", "Withdrawals"), F.lower("type"))
        .otherwise("other")
    )
    recs = recs.select(
        "account_id", F.trunc(iso_day("trade_date"), "month").alias("month"),
        listing_currency(clean_symbol("symbol"), "currency").alias("currency"), kind.alias("kind"), "net_amount",
    ).where(F.col("month").isNotNull())
    sums = [F.sum(F.when(F.col("kind") == k, F.col("net_amount")).otherwise(0)).cast(MONEY).alias(k) for k in KINDS]
    months = recs.groupBy("account_id", "month", "currency").agg(*sums, F.sum("net_amount").cast(MONEY).alias("net"))
    # One row per month by now, so an account's window is bounded by the calendar.
    so_far = Window.partitionBy("account_id", "currency").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    months = months.withColumn("balance", F.sum("net").over(so_far).cast(MONEY))
    named = accounts.select("account_id", "number", trim_space("nickname").alias("name"), "account_type")
    return months.join(named, "account_id", "left").select(
        "account_id", "month", "currency", "number", "name", "account_type", *KINDS, "net", "balance"
    )


def reconcile_holdings(positions: DataFrame, activities: DataFrame, as_of) -> DataFrame:
    """Per account and symbol at the account's latest snapshot up to ``as_of``: the shares the broker
    reports, those that the activity history implies, and what the difference points to."""
    day = F.lit(as_of).cast("date")
    held = read_positions(positions.where(F.col("snapshot_date") <= day))
    held = held.select("account_id", F.col("snapshot_date").alias("date"), clean_symbol("symbol").alias("symbol"), "open_quantity")
    latest = bounded_broadcast(held.groupBy("account_id").agg(F.max("date").alias("date")))
    reported = held.join(latest, ["account_id", "date"]).select(
        "account_id", "symbol", "date", F.col("open_quantity").alias("held"), F.lit(0).cast(MONEY).alias("expected")
    )
    moved = distinct_records(
        activities.where(~F.col("type").eqNullSafe("Dividends"))
        .select("account_id", "response_seq", "item_no", "trade_date", "symbol", "quantity")
    )
    # A day's records are summed first; only those sums meet the account's snapshot date.
    moved = moved.groupBy("account_id", clean_symbol("symbol").alias("symbol"), iso_day("trade_date").alias("day")).agg(
        F.sum("quantity").alias("quantity")
    )
    implied = moved.join(latest, "account_id").where(F.col("day") <= F.col("date")).select(
        "account_id", "symbol", "date", F.lit(0).cast(MONEY).alias("held"), F.col("quantity").alias("expected")
    )
    both = reported.unionByName(implied).where(F.col("symbol").isNotNull()).groupBy("account_id", "symbol", "date").agg(
        F.coalesce(F.sum("held"), F.lit(0)).cast(MONEY).alias("held"),
        F.coalesce(F.sum("expected"), F.lit(0)).cast(MONEY).alias("expected"),
    )
    status = (
        F.when(F.col("held") == F.col("expected"), "match")
        .when(F.col("expected") == 0, "unexplained")
        .when(F.col("held") == 0, "missing")
        .otherwise("differs")
    )
    return both.where((F.col("held") != 0) | (F.col("expected") != 0)).select(
        "account_id", "symbol", "date", "held", "expected",
        (F.col("held") - F.col("expected")).cast(MONEY).alias("difference"), status.alias("status"),
    )


def order_fills(orders: DataFrame, fills: DataFrame) -> DataFrame:
    """Current orders matched with their fills, one row per order id found in either. Fills without
    an order id match nothing and are left out."""
    zero = F.lit(0).cast(MONEY)
    filled = fills.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("fills"),
        F.sum("quantity").cast(MONEY).alias("executed_quantity"),
        F.sum(F.col("quantity") * F.col("price")).cast("double").alias("_paid"),
        F.sum("commission").cast(MONEY).alias("commission"),
    )
    placed = orders.select(
        "order_id", "account_id", "symbol", "side", "state", "limit_price", "filled_quantity", F.lit(True).alias("_placed")
    )
    executed = F.coalesce("executed_quantity", zero)
    status = (
        F.when(F.col("_placed").isNull(), "no_order")
        .when(F.col("filled_quantity") == executed, "match")
        .otherwise("differs")
    )
    return placed.join(filled, "order_id", "full_outer").select(
        "order_id", "account_id", "symbol", "side", "state", "limit_price", "filled_quantity",
        F.coalesce("fills", F.lit(0).cast("long")).alias("fills"),
        executed.alias("executed_quantity"),
        F.when(executed != 0, F.col("_paid") / executed.cast("double")).alias("average_price"),
        F.coalesce("commission", zero).alias("commission"),
        status.alias("status"),
    )
