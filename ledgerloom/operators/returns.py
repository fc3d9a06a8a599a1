"""Marks and per-symbol profit and loss."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import FOREIGN_CURRENCY, MONEY, clean_symbol, listing_currency, money
from ledgerloom.functions.fx import rate_at
from ledgerloom.operators.ledger import trade_ledger
from ledgerloom.sources.market import candle_bars, latest_symbols


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def last_daily_close(candles: DataFrame, as_of, key: str = "symbol_id") -> DataFrame:
    """(key, close): the close of the latest OneDay bar dated before ``as_of``."""
    bars = candle_bars(candles, ["OneDay"], ["symbol", "close"]).where(F.col("bar_day") < F.lit(as_of).cast("date"))
    if key == "symbol":
        bars = bars.withColumn("symbol", clean_symbol("symbol"))
    return bars.groupBy(key).agg(F.max_by("close", "bar_start").alias("close"))


def _in_base(mark, currency, rate):
    return money(F.when(currency == FOREIGN_CURRENCY, mark * rate).otherwise(mark))


def mark_prices(candles: DataFrame, symbols: DataFrame, fx: DataFrame, as_of) -> DataFrame:
    """Per symbol_id of the master: the last daily close before ``as_of`` (else the previous
    close), in CAD at the ``as_of`` rate. Null without a price or a needed rate."""
    syms = latest_symbols(symbols, ["symbol", "currency", "prev_day_close_price"]).select(
        "symbol_id", "symbol", "currency", "prev_day_close_price"
    )
    closes = last_daily_close(candles, as_of, "symbol_id")
    marked = syms.join(closes, "symbol_id", "left")
    mark = F.coalesce(F.col("close"), F.col("prev_day_close_price"))
    currency = listing_currency("symbol", "currency")
    return marked.select("symbol_id", "symbol", _in_base(mark, currency, rate_at(fx, as_of)).alias("mark"))


def marks_by_symbol(candles: DataFrame, symbols: DataFrame, fx: DataFrame, as_of) -> DataFrame:
    """(symbol, mark, factor) keyed by symbol text, for valuing ledger symbols: last daily close
    before ``as_of`` of bars with that symbol, else the master's previous close, in listing
    currency and not rounded; ``factor`` converts it to CAD."""
    syms = latest_symbols(symbols, ["symbol", "currency", "prev_day_close_price"])
    syms = syms.withColumn("symbol", clean_symbol("symbol"))
    syms = syms.groupBy("symbol").agg(
        F.max_by(
            F.struct("currency", "prev_day_close_price"), F.struct("snapshot_date", "symbol_id")
        ).alias("_m")
    ).select("symbol", F.col("_m.currency").alias("currency"), F.col("_m.prev_day_close_price").alias("prev"))
    closes = last_daily_close(candles, as_of, "symbol")
    both = closes.join(syms, "symbol", "full_outer")
    mark = F.coalesce(F.col("close"), F.col("prev"))
    currency = listing_currency("symbol", "currency")
    factor = F.when(currency == FOREIGN_CURRENCY, rate_at(fx, as_of)).otherwise(F.lit(1)).cast("decimal(12,8)")
    return both.select("symbol", mark.cast(MONEY).alias("mark"), factor.alias("factor"))


def symbol_returns(
    activities: DataFrame,
    pairs: DataFrame,
    fx: DataFrame,
    symbols: DataFrame,
    candles: DataFrame,
    as_of,
) -> DataFrame:
    """Profit per account and symbol from the whole ledger before ``as_of``.

    q = net quantity, c = net cash flow. Held (q > 0): c + q x mark, status open.
    Flat: c, closed. Negative: c, assumed_split (a sold-out split, not a short).
    ``date`` is the account's latest ledger date.
    """
    end = _as_date(as_of) - dt.timedelta(days=1)
    ledger = trade_ledger(activities, pairs, fx, as_of, end=end)
    # Aggregate before the join: partial sums run map-side, so hot symbols shrink early.
    per_symbol = ledger.groupBy("account_id", "symbol").agg(
        F.sum("quantity").alias("q"), F.sum("total_cost").alias("c"), F.max("date").alias("last_date")
    )
    marks = marks_by_symbol(candles, symbols, fx, as_of)
    valued = per_symbol.join(marks, "symbol", "left")
    q, c = F.col("q"), F.col("c")
    status = F.when(q > 0, "open").when(q == 0, "closed").otherwise("assumed_split")
    # Types wide enough for exact products, so the profit is rounded once, at the end.
    value = (q.cast(MONEY) * F.col("mark")).cast("decimal(24,8)") * F.col("factor")
    profit = F.when(q > 0, c.cast("decimal(20,4)") + value).otherwise(c)
    # One row per (account, symbol) here, so this window holds an account's symbols only.
    account_last = F.max("last_date").over(Window.partitionBy("account_id"))
    return valued.select(
        "account_id",
        "symbol",
        account_last.alias("date"),
        F.when(q > 0, q).cast(MONEY).alias("quantity"),
        money(profit).alias("net_profit"),
        status.alias("status"),
    )


def rank_profits(returns: DataFrame) -> DataFrame:
    """Symbols per account by profit, highest first (nulls last, ties by symbol);
    open_profit only where shares are still held."""
    w = Window.partitionBy("account_id").orderBy(F.col("net_profit").desc_nulls_last(), F.col("symbol").asc())
    return returns.select(
        "account_id",
        "symbol",
        F.row_number().over(w).alias("rank"),
        "net_profit",
        F.when(F.col("status") == "open", F.col("net_profit")).alias("open_profit"),
    )
