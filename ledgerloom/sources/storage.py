"""Storage of the five flat account tables: append exports, dated copies and reads.

The flat tables are positions (daily holdings), balances (daily balances with
net deposits), trades (the ledger), returns (profit per symbol) and transfers
(running net deposits). Each has a fixed column order and schema.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.plan import concurrently

FLAT_SCHEMAS: dict[str, str] = {
    "positions": "account_id bigint, date date, symbol string, value decimal(18,4)",
    "balances": (
        "account_id bigint, date date, exchange_rate double, cumulative decimal(18,4), cash decimal(18,4), "
        "market_value decimal(18,4), total_equity decimal(18,4)"
    ),
    "trades": (
        "account_id bigint, response_seq bigint, item_no int, date date, symbol string, quantity decimal(18,4), "
        "total_cost decimal(18,4)"
    ),
    "returns": (
        "account_id bigint, date date, symbol string, quantity decimal(18,4), net_profit decimal(18,4), status string"
    ),
    "transfers": (
        "account_id bigint, response_seq bigint, item_no int, date date, added decimal(18,4), cumulative decimal(18,4)"
    ),
}

COPY_PARTITION = "copy_date"


def flat_columns(name: str) -> list[str]:
    """Column names of a flat table in their fixed order."""
    return re.findall(r"(?:^|,)\s*(\w+)\s", FLAT_SCHEMAS[name])


def _path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}"


def export_tables(spark: SparkSession, tables: Mapping[str, DataFrame], location: str, after="2000-01-01") -> DataFrame:
    """Append each flat table's rows dated after ``after``, columns in the fixed order.
    Returns (table_name, rows_appended)."""

    def append(name: str) -> int:
        df = tables[name].where(F.col("date") > F.lit(after).cast("date")).select(*flat_columns(name))
        # Counted and written from one computation; lost blocks are recomputed from lineage.
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        n = df.count()
        df.write.mode("append").parquet(_path(location, name))
        df.unpersist()
        return n

    # The five tables are independent, so they are written as concurrent jobs.
    counts = concurrently({name: (lambda name=name: append(name)) for name in FLAT_SCHEMAS})
    return spark.createDataFrame([(name, counts[name]) for name in FLAT_SCHEMAS], "table_name string, rows_appended bigint")


def load_tables(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """The five stored flat tables with their fixed schemas."""
    return {name: spark.read.schema(FLAT_SCHEMAS[name]).parquet(_path(location, name)) for name in FLAT_SCHEMAS}


def snapshot_tables(spark: SparkSession, tables: Mapping[str, DataFrame], location: str, as_of) -> DataFrame:
    """Write a copy of each table under ``copy_date = as_of``; a rerun for the same date
    replaces only that date's copy. Returns (table_name, row_count) read from the copies."""

    def copy(name: str, df: DataFrame) -> None:
        # The date's own folder is overwritten, so an empty table replaces an earlier copy too.
        df.write.mode("overwrite").parquet(f"{_path(location, name)}/{COPY_PARTITION}={as_of}")

    concurrently({name: (lambda name=name, df=df: copy(name, df)) for name, df in tables.items()})
    parts = [
        read_snapshot(spark, location, name, as_of).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_snapshot(spark: SparkSession, location: str, name: str, as_of) -> DataFrame:
    """The copy of one table taken on ``as_of``, without the partition column."""
    df = spark.read.parquet(_path(location, name))
    return df.where(F.col(COPY_PARTITION) == F.lit(as_of).cast("date")).drop(COPY_PARTITION)
