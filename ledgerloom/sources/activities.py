"""Landing of raw activity responses into a clean, ordered activity table.

A landed response may arrive twice (its rows then repeat exactly) and may
arrive months late. A record is identified by ``(response_seq, item_no)``;
two identical fills inside one response differ only in ``item_no`` and are
both real, so records are never de-duplicated on content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import clean_symbol, iso_day, month_of
from ledgerloom.functions.plan import ordinal

RECORD_KEY = ["response_seq", "item_no"]

CLEAN_COLUMNS = [
    "account_id",
    "response_seq",
    "item_no",
    "seq",
    "trade_day",
    "type",
    "action",
    "symbol",
    "symbol_id",
    "currency",
    "quantity",
    "price",
    "commission",
    "net_amount",
    "landed_at",
]

CATEGORY_OF_TYPE = {
    "Trades": "trade",
    "Dividends": "dividend",
    "Other": "journal",
    "Deposits": "transfer",
    "Withdrawals": "transfer",
}


def distinct_records(activities: DataFrame) -> DataFrame:
    """One row per record. Rows sharing ``(response_seq, item_no)`` are exact copies
    of a response landed twice, so a hash ``distinct`` over the projected columns
    (which keeps map-side partial de-duplication) leaves one row per record.
    Project the needed columns, key included, before calling it."""
    return activities.distinct()


def records_by_response(rows: DataFrame, day: str) -> DataFrame:
    """One row per record, hash-partitioned by ``(account_id, day, response_seq)``.

    Copies of a record are identical, so they meet in one partition and one row per
    record key is kept (hashing the key, not the whole row) without a shuffle of its own; the per-response totals, the running
    positions inside a response and the join back to response offsets that follow
    (``functions.plan.running_sum``) use the same partitioning. A very active account is
    spread over its responses. ``day`` must be a column of ``rows``."""
    return rows.repartition("account_id", day, "response_seq").dropDuplicates(["account_id", day, "response_seq", "item_no"])


def with_record_fields(activities: DataFrame) -> DataFrame:
    """Adds ``trade_day`` (local date of trade_date) and cleans ``symbol``."""
    return activities.withColumn("trade_day", iso_day("trade_date")).withColumn("symbol", clean_symbol("symbol"))


def classify_activities(activities: DataFrame) -> DataFrame:
    """Each record's category: trade, dividend, journal, transfer or ignored."""
    category = F.lit("ignored")
    for type_name, cat in reversed(list(CATEGORY_OF_TYPE.items())):
        category = F.when(F.col("type") == type_name, F.lit(cat)).otherwise(category)
    recs = distinct_records(activities.select("account_id", "response_seq", "item_no", "trade_date", "type"))
    return recs.select(
        "account_id", "response_seq", "item_no", iso_day("trade_date").alias("trade_day"), "type",
        category.alias("category"),
    )


def reject_reason(trade_day: str = "trade_day", type_col: str = "type"):
    """Why a record cannot be landed, or null if it can."""
    return (
        F.when(F.col(trade_day).isNull(), F.lit("invalid_trade_date"))
        .when(F.col(type_col).isNull(), F.lit("null_type"))
    )


def landable(trade_date: str = "trade_date", type_col: str = "type"):
    """A row can be landed when its trade date reads as a date and its type is present."""
    return iso_day(trade_date).isNotNull() & F.col(type_col).isNotNull()


_LANDED_FIELDS = [
    "account_id", "response_seq", "item_no", "trade_date", "type", "action", "symbol", "symbol_id", "currency",
    "quantity", "price", "commission", "net_amount", "landed_at",
]


def split_landing(activities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean records, quarantined records with a reason). Clean records carry
    ``seq``: their 1-based position in the account by (trade_day, response_seq, item_no).

    Copies of a record are identical, so the row test runs before de-duplication and
    clean rows are de-duplicated over the kept columns only (free-text notes stay out
    of the shuffle), in the layout the sequence numbering reuses."""
    ok = landable()
    good = activities.where(ok).select(*_LANDED_FIELDS).withColumn("trade_day", iso_day("trade_date"))
    good = records_by_response(good, "trade_day").withColumn("symbol", clean_symbol("symbol"))
    bad = distinct_records(activities.where(~ok)).withColumn("trade_day", iso_day("trade_date"))
    quarantine = bad.withColumn("reject_reason", reject_reason()).drop("trade_day")
    # Positions are counted per response, offset by earlier responses of the day and
    # earlier days, so one very active account never lands in a single task.
    sequenced = ordinal(good, ["account_id"], ["trade_day", "response_seq"], ["item_no"], "seq")
    return sequenced.select(*CLEAN_COLUMNS), quarantine


@dataclass
class Landing:
    table: DataFrame
    quarantine: DataFrame
    counts: DataFrame


STATUS = "landing_status"
MONTH = "trade_month"


def land_activities(activities: DataFrame, location: str) -> Landing:
    """Land raw activities under ``location``.

    Clean and rejected records are written in one pass to ``records``,
    partitioned by ``landing_status`` (clean / rejected) and trade month, so the
    de-duplication shuffle runs once. ``table`` is the clean partition (with
    ``seq``), ``quarantine`` the rejected records with their reason and raw
    fields; ``landing_counts`` holds rows read, repeated, rejected and written.
    Landing the same input again rewrites the same table.
    """
    spark = activities.sparkSession
    clean, quarantine = split_landing(activities)
    base = location.rstrip("/")
    records = clean.withColumn(STATUS, F.lit("clean")).unionByName(
        quarantine.withColumn(STATUS, F.lit("rejected")), allowMissingColumns=True
    )
    (
        records.withColumn(MONTH, month_of("trade_day"))
        # Range partitioning on a fine-grained key keeps files few per task and
        # sizes even, even when one account or month is very large.
        .repartitionByRange(STATUS, MONTH, "account_id", "trade_day", "response_seq")
        .sortWithinPartitions(STATUS, MONTH, "account_id", "trade_day", "response_seq", "item_no")
        .write.mode("overwrite")
        .partitionBy(STATUS, MONTH)
        .parquet(f"{base}/records")
    )
    stored = spark.read.parquet(f"{base}/records")
    table = stored.where(F.col(STATUS) == "clean").select(*CLEAN_COLUMNS)
    rejected = stored.where(F.col(STATUS) == "rejected").select(*activities.columns, "reject_reason")
    n_read = activities.agg(F.count(F.lit(1))).scalar()
    n_written = table.agg(F.count(F.lit(1))).scalar()
    n_rejected = rejected.agg(F.count(F.lit(1))).scalar()
    counts = spark.range(1).select(
        n_read.alias("rows_read"),
        # Every distinct record is either written or rejected.
        (n_read - n_written - n_rejected).alias("rows_repeated"),
        n_rejected.alias("rows_rejected"),
        n_written.alias("rows_written"),
    )
    counts.write.mode("overwrite").parquet(f"{base}/landing_counts")
    return Landing(table, rejected, spark.read.parquet(f"{base}/landing_counts"))
