"""Streaming ingest of landed activity files into the clean activity table.

Each micro-batch de-duplicates its records, quarantines unusable ones and
appends the rest under its own ``ingest_batch`` partition (inside the trade
month). Writes overwrite that batch's partitions only, so a micro-batch
replayed after a failure rewrites exactly what it wrote before. A record that
arrives again in a later file (a replayed response) is dropped by an anti-join
against earlier batches of the same trade months. The months of the batch, a
few numbers, are read first and filter the stored table by partition.
The stream's progress lives in its checkpoint folder only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.columns import iso_day, month_of
from ledgerloom.session import path_exists
from ledgerloom.sources.activities import distinct_records, landable, reject_reason, with_record_fields
from ledgerloom.sources.tables import SCHEMAS

STREAM_COLUMNS = [
    "account_id", "response_seq", "item_no", "trade_day", "type", "action", "symbol", "symbol_id", "currency",
    "quantity", "net_amount", "landed_at",
]
BATCH = "ingest_batch"
MONTH = "trade_month"


def _write_batch(spark: SparkSession, location: str, batch: DataFrame, batch_id: int) -> None:
    base = location.rstrip("/")
    ok = landable()
    bad = distinct_records(batch.where(~ok)).withColumn("trade_day", iso_day("trade_date"))
    quarantine = bad.withColumn("reject_reason", reject_reason()).drop("trade_day").withColumn(BATCH, F.lit(batch_id))
    (
        quarantine.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH).parquet(f"{base}/quarantine")
    )
    fields = [c for c in STREAM_COLUMNS if c != "trade_day"] + ["trade_date"]
    good = with_record_fields(distinct_records(batch.where(ok).select(*fields)))
    good = good.select(*STREAM_COLUMNS).withColumn(MONTH, month_of("trade_day"))
    target = f"{base}/activities"
    if path_exists(spark, target):
        months = [row[0] for row in good.select(MONTH).distinct().collect()]
        earlier = spark.read.parquet(target).where(F.col(MONTH).isin(months) & (F.col(BATCH) < batch_id))
        earlier = earlier.select(MONTH, "response_seq", "item_no")
        good = good.join(earlier, [MONTH, "response_seq", "item_no"], "left_anti")
    (
        good.withColumn(BATCH, F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH, BATCH)
        .parquet(target)
    )


def start_ingest(
    spark: SparkSession,
    source: str,
    location: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start the stream over Parquet files landing in ``source``; runs until all files
    available now are processed. Returns the StreamingQuery."""
    reader = spark.readStream.schema(SCHEMAS["activities"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(spark, location, batch, batch_id)

    return (
        stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def ingested_table(spark: SparkSession, location: str) -> DataFrame:
    """The clean activity table built by the stream."""
    return spark.read.parquet(f"{location.rstrip('/')}/activities").select(*STREAM_COLUMNS)


def ingest_activity_stream(spark: SparkSession, source: str, location: str, checkpoint: str, file_glob: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the ingest stream to completion over the files available now; returns the table."""
    query = start_ingest(spark, source, location, checkpoint, file_glob, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return ingested_table(spark, location)
