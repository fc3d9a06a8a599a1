"""Symbol master and price bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import iso_day, iso_local_time, listing_currency
from ledgerloom.functions.plan import latest_per_key

INTERVALS = ("OneHour", "OneDay", "OneWeek")
BAR_ORDER = ("snapshot_date", "response_seq")


def _needed(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None) -> DataFrame:
    """``df`` narrowed to ``keys`` and ``columns`` before a row-wise de-duplication, so the
    scan reads only those columns (a whole-row aggregate would otherwise keep them all)."""
    return df if columns is None else df.select(*dict.fromkeys([*keys, *columns]))


def latest_symbols(symbols: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per symbol_id: its row with the latest snapshot_date, with only ``columns``
    (plus the key and snapshot_date) when given."""
    symbols = _needed(symbols, ["symbol_id", "snapshot_date"], columns)
    return latest_per_key(symbols, ["symbol_id"], ["snapshot_date"])


def read_symbols(symbols: DataFrame) -> DataFrame:
    """Symbol master: id, symbol, description, currency (given, else by listing suffix) and previous close."""
    s = latest_symbols(symbols, ["symbol", "description", "currency", "prev_day_close_price"])
    return s.select(
        "symbol_id",
        "symbol",
        "description",
        listing_currency("symbol", "currency", venture=True).alias("currency"),
        "prev_day_close_price",
    )


BAR_VALUES = ("symbol", "end", "open", "high", "low", "close", "volume", "vwap")


def candle_bars(
    candles: DataFrame, intervals: Sequence[str] | None = None, values: Sequence[str] = BAR_VALUES
) -> DataFrame:
    """Distinct bars of the given intervals (all if None): a bar restated or fetched twice keeps
    its latest snapshot_date, then highest response_seq. Adds local bar_start, bar_day and, when
    ``end`` is among ``values``, bar_end. Only ``values`` are kept, so callers needing a few
    (a close per day) have the scan read just those."""
    c = candles if intervals is None else candles.where(F.col("interval").isin(list(intervals)))
    keys = ["symbol_id", "interval", "start"]
    c = latest_per_key(_needed(c, [*keys, *BAR_ORDER], list(values)), keys, list(BAR_ORDER))
    times = [iso_local_time("start").alias("bar_start")]
    if "end" in values:
        times.append(iso_local_time("end").alias("bar_end"))
    times.append(iso_day("start").alias("bar_day"))
    kept = [F.col(v) for v in BAR_VALUES if v in values and v not in ("symbol", "end")]
    lead = ["symbol"] if "symbol" in values else []
    return c.select("symbol_id", *lead, "interval", *times, *kept)


def read_candles(candles: DataFrame, interval: str = "OneDay") -> DataFrame:
    """Clean OHLCV bars with VWAP of one interval, one row per (symbol_id, bar_start)."""
    if interval not in INTERVALS:
        raise ValueError(f"interval must be one of {INTERVALS}")
    return candle_bars(candles, [interval]).select(
        "symbol_id", "symbol", "bar_start", "bar_end", "open", "high", "low", "close", "volume", "vwap"
    )
