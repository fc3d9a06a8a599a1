"""The trade ledger: trades and dividends in the base currency.

Order of work, as in the account statements: reshape trades and dividends,
reconcile journal entries of cross-listed pairs over the whole history, move
reconciled alias rows onto the canonical listing at the pair rate, then
convert what is still in USD at one rate for the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import (
    BASE_CURRENCY,
    FOREIGN_CURRENCY,
    MONEY,
    clean_symbol,
    iso_day,
    listing_currency,
    money,
)
from ledgerloom.functions.fx import rate_at
from ledgerloom.functions.plan import bounded_broadcast
from ledgerloom.sources.activities import distinct_records

# Cross-listed pairs form a short reference list.
MAX_PAIRS = 100_000


_LEDGER_FIELDS = ["account_id", "response_seq", "item_no", "trade_date", "type", "symbol", "quantity", "net_amount", "currency"]


LEDGER_COLUMNS = ["account_id", "response_seq", "item_no", "date", "symbol", "quantity", "total_cost", "currency"]


def _ledger_shape(records: DataFrame, keep=()) -> DataFrame:
    """Trades and dividends of distinct records (symbols already cleaned) in ledger form."""
    return records.where(F.col("type").isin("Trades", "Dividends")).select(
        "account_id",
        "response_seq",
        "item_no",
        iso_day("trade_date").alias("date"),
        "symbol",
        F.when(F.col("type") == "Dividends", F.lit(0).cast(MONEY)).otherwise(F.col("quantity")).alias("quantity"),
        F.col("net_amount").alias("total_cost"),
        listing_currency("symbol", "currency").alias("currency"),
        *keep,
    )


def ledger_rows(activities: DataFrame) -> DataFrame:
    """Trades and dividends (quantity 0) as signed cash flows:
    (account_id, response_seq, item_no, date, symbol, quantity, total_cost, currency)."""
    a = activities.where(F.col("type").isin("Trades", "Dividends")).select(*_LEDGER_FIELDS)
    return _ledger_shape(distinct_records(a.withColumn("symbol", clean_symbol("symbol"))))


def normalize_trades(activities: DataFrame) -> DataFrame:
    """Trade records in ledger form: signed quantity, total_cost = net amount, listing currency."""
    return ledger_rows(activities.where(F.col("type") == "Trades"))


def dividends_as_trades(activities: DataFrame) -> DataFrame:
    """Dividend records in ledger form with quantity 0, so they add cash but no shares."""
    return ledger_rows(activities.where(F.col("type") == "Dividends"))


def _pair_symbols(pairs: DataFrame) -> DataFrame:
    """Each pair listed under both of its symbols, with the role of that symbol."""
    alias = pairs.select(F.col("alias_symbol").alias("symbol"), "alias_symbol", "canonical_symbol", F.lit("alias").alias("role"))
    canon = pairs.select(F.col("canonical_symbol").alias("symbol"), "alias_symbol", "canonical_symbol", F.lit("canonical").alias("role"))
    return alias.unionByName(canon)


def _pair_records(records: DataFrame, pairs: DataFrame) -> DataFrame:
    """Distinct records of pair symbols (cleaned), each tagged with its pair and role.
    The broadcast join runs before de-duplication, so only pair rows are shuffled."""
    ps = bounded_broadcast(_pair_symbols(pairs), 2 * MAX_PAIRS)
    cols = ["account_id", "response_seq", "item_no", "type", "symbol", "currency", "quantity"]
    return distinct_records(records.select(*cols).join(ps, "symbol", "inner"))


def _journal_status(rows: DataFrame) -> DataFrame:
    """u, c, q and status per account and pair from tagged pair records."""
    zero = F.lit(0).cast(MONEY)
    is_alias = F.col("role") == "alias"
    u = F.when((F.col("type") == "Other") & is_alias & (F.col("currency") == FOREIGN_CURRENCY), F.col("quantity"))
    c = F.when((F.col("type") == "Other") & ~is_alias & (F.col("currency") == BASE_CURRENCY), F.col("quantity"))
    q = F.when((F.col("type") == "Trades") & is_alias, F.col("quantity"))
    sums = rows.groupBy("account_id", "alias_symbol", "canonical_symbol").agg(
        F.coalesce(F.sum(u), zero).cast(MONEY).alias("u"),
        F.coalesce(F.sum(c), zero).cast(MONEY).alias("c"),
        F.coalesce(F.sum(q), zero).cast(MONEY).alias("q"),
    )
    status = (
        F.when(((F.col("u") + F.col("c")) == 0) & (F.col("c") == F.col("q")), F.lit("matched"))
        .when(F.abs(F.col("c")) < F.abs(F.col("q")), F.lit("unconverted"))
        .otherwise(F.lit("partial"))
    )
    return sums.withColumn("status", status)


def reconcile_journals(activities: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per account and cross-listed pair, over all history:
    u = USD journal quantity of the alias, c = CAD journal quantity of the canonical,
    q = traded quantity of the alias; status matched / partial / unconverted. One row per
    account and pair where the account has any record of either symbol."""
    a = activities.select("account_id", "response_seq", "item_no", "type", "symbol", "currency", "quantity")
    return _journal_status(_pair_records(a.withColumn("symbol", clean_symbol("symbol")), pairs))


def _merge_pairs(activities: DataFrame, pairs: DataFrame) -> DataFrame:
    """Ledger rows with reconciled alias rows moved to the canonical listing at the pair rate.

    Rows are tagged with their pair (a broadcast join on the cleaned symbol) before
    de-duplication, so each branch shuffles only its own rows: ordinary ledger rows,
    alias ledger rows, and journal or trade rows of pair symbols. An account with
    ledger rows of an alias has its status from trades, dividends and journals alone."""
    base = activities.where(F.col("type").isin("Trades", "Dividends", "Other")).select(*_LEDGER_FIELDS)
    base = base.withColumn("symbol", clean_symbol("symbol"))
    pair_rates = bounded_broadcast(
        pairs.select(F.col("alias_symbol").alias("symbol"), "canonical_symbol", "pair_rate"), MAX_PAIRS
    )
    tagged = base.join(pair_rates, "symbol", "left")
    ledger_recs = distinct_records(tagged.where(F.col("type").isin("Trades", "Dividends")))
    ledger = _ledger_shape(ledger_recs, keep=["canonical_symbol", "pair_rate"])
    moved = _journal_status(_pair_records(base, pairs)).where(F.col("status").isin("matched", "partial"))
    moved = moved.select("account_id", F.col("alias_symbol").alias("symbol"), F.lit(True).alias("_moved"))
    # Only alias rows need the per-account status; other rows (hot symbols included) skip that shuffle.
    alias_rows = ledger.where(F.col("pair_rate").isNotNull()).join(moved, ["account_id", "symbol"], "left")
    alias_rows = alias_rows.select(
        "account_id",
        "response_seq",
        "item_no",
        "date",
        F.when(F.col("_moved"), F.col("canonical_symbol")).otherwise(F.col("symbol")).alias("symbol"),
        "quantity",
        F.when(F.col("_moved"), money(F.col("total_cost") * F.col("pair_rate"))).otherwise(F.col("total_cost")).alias(
            "total_cost"
        ),
        F.when(F.col("_moved"), F.lit(BASE_CURRENCY)).otherwise(F.col("currency")).alias("currency"),
    )
    other_rows = ledger.where(F.col("pair_rate").isNull()).select(*LEDGER_COLUMNS)
    return other_rows.unionByName(alias_rows)


def merge_cross_listed(activities: DataFrame, pairs: DataFrame) -> DataFrame:
    """Ledger rows where alias trades of reconciled pairs (matched or partial) carry the
    canonical symbol, CAD, and total_cost times the pair rate."""
    merged = _merge_pairs(activities, pairs)
    return merged.select("account_id", "response_seq", "item_no", "symbol", "currency", "quantity", "total_cost")


def _to_base(df: DataFrame, rate) -> DataFrame:
    converted = F.when(F.col("currency") == FOREIGN_CURRENCY, money(F.col("total_cost") * rate)).otherwise(
        F.col("total_cost")
    )
    return df.withColumn("total_cost", converted.cast(MONEY)).withColumn("currency", F.lit(BASE_CURRENCY))


def convert_trades(activities: DataFrame, fx: DataFrame, as_of) -> DataFrame:
    """Ledger rows with USD amounts converted at the rate in force on ``as_of``; no pair merge."""
    out = _to_base(ledger_rows(activities), rate_at(fx, as_of))
    return out.select("account_id", "response_seq", "item_no", "date", "symbol", "quantity", "total_cost", "currency")


def trade_ledger(activities: DataFrame, pairs: DataFrame, fx: DataFrame, as_of, start=None, end=None) -> DataFrame:
    """The ledger in CAD: pairs merged by reconciliation over the whole history,
    remaining USD rows at the ``as_of`` rate, then ``start <= date <= end`` (either open)."""
    merged = _merge_pairs(activities, pairs)
    out = _to_base(merged, rate_at(fx, as_of))
    if start is not None:
        out = out.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.where(F.col("date") <= F.lit(end).cast("date"))
    return out.select("account_id", "response_seq", "item_no", "date", "symbol", "quantity", "total_cost")
