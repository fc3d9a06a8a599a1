"""Explicit schemas of the landed tables and a loader for a folder of Parquet files.

Schemas are fixed rather than inferred, so a scan over many files reads no
footers up front and a drifting file fails loudly instead of widening types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "accounts": (
        "account_id bigint, number string, account_type string, nickname string, client_type string, "
        "status string, is_primary boolean, opened_on date"
    ),
    "symbols": (
        "symbol_id bigint, symbol string, description string, currency string, listing_exchange string, "
        "security_type string, prev_day_close_price decimal(18,4), dividend decimal(18,4), "
        "is_tradable boolean, snapshot_date date"
    ),
    "activities": (
        "account_id bigint, response_seq bigint, item_no int, snapshot_date date, landed_at timestamp, "
        "trade_date string, transaction_date string, settlement_date string, type string, action string, "
        "symbol string, symbol_id bigint, description string, currency string, quantity decimal(18,4), "
        "price decimal(18,4), gross_amount decimal(18,4), commission decimal(18,4), net_amount decimal(18,4)"
    ),
    "activity_responses": (
        "response_id bigint, account_id bigint, window_start date, window_end date, fetched_at timestamp, body string"
    ),
    "position_snapshots": (
        "account_id bigint, snapshot_date date, response_seq bigint, symbol string, symbol_id bigint, "
        "open_quantity decimal(18,4), current_market_value decimal(18,4), current_price decimal(18,4), "
        "average_entry_price decimal(18,4), total_cost decimal(18,4), is_real_time boolean"
    ),
    "balance_snapshots": (
        "account_id bigint, snapshot_date date, response_seq bigint, kind string, item_no int, currency string, "
        "cash decimal(18,4), market_value decimal(18,4), total_equity decimal(18,4), "
        "buying_power decimal(18,4), is_real_time boolean"
    ),
    "candles": (
        "symbol_id bigint, symbol string, interval string, start string, `end` string, open decimal(18,4), "
        "high decimal(18,4), low decimal(18,4), close decimal(18,4), volume bigint, vwap double, "
        "snapshot_date date, response_seq bigint"
    ),
    "minute_bars": (
        "symbol_id bigint, symbol string, start string, open decimal(18,4), high decimal(18,4), low decimal(18,4), "
        "close decimal(18,4), volume bigint, vwap double, snapshot_date date, response_seq bigint"
    ),
    "order_payloads": "account_id bigint, response_seq bigint, snapshot_date date, payload string",
    "executions": "account_id bigint, response_seq bigint, snapshot_date date, payload string",
    "watchlist_entries": "account_id bigint, list_name string, entry_no int, symbol_text string",
    "fx_rates": "rate_date date, cad_per_usd decimal(12,8), source string, published_at timestamp",
    "symbol_pairs": "alias_symbol string, canonical_symbol string, pair_rate decimal(12,8)",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table from ``folder`` (a Parquet file or folder named ``<name>.parquet``)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Landed:
    """Lazy access to the landed tables of one folder: ``Landed(spark, folder).activities``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
