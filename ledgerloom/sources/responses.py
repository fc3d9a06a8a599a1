"""Raw responses to activity requests, made into one current table of activity records.

Every run of the download asks for the whole period again, in windows that overlap earlier ones, so a
record arrives several times and carries no id of its own. For each account and day the response
fetched last is the truth: its records replace all earlier ones of that day, so corrections take
effect and cancelled records vanish.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import clean_symbol, iso_day, month_of

RECORD_COLUMNS = (
    "response_id", "item_no", "account_id", "trade_day", "type", "action", "symbol", "symbol_id", "currency",
    "quantity", "price", "commission", "net_amount",
)
#: Name in a record, name in the table and type of the fields that are kept as given.
FIELDS = (
    ("tradeDate", "trade_date", "string"), ("type", "type", "string"), ("action", "action", "string"),
    ("symbol", "symbol", "string"), ("symbolId", "symbol_id", "bigint"), ("currency", "currency", "string"),
    ("quantity", "quantity", "decimal(18,4)"), ("price", "price", "decimal(18,4)"),
    ("commission", "commission", "decimal(18,4)"), ("netAmount", "net_amount", "decimal(18,4)"),
)


def _field(record: Column, name: str, kind: str) -> Column:
    """One field of a record; null when it is missing or cannot be read as ``kind``."""
    return F.try_variant_get(record, f"$.{name}", kind)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Each response with its records (``items``, in order) or the reason why it cannot be used
    (``reject_reason``): a body that is no JSON, or has no list of activities."""
    parsed = responses.withColumn("_body", F.try_parse_json("body"))
    parsed = parsed.withColumn("_list", F.try_variant_get("_body", "$.activities", "array<variant>"))
    items = F.transform(
        "_list", lambda r: F.struct(*[_field(r, name, kind).alias(out) for name, out, kind in FIELDS], F.to_json(r).alias("record"))
    )
    reason = F.when(F.col("_body").isNull(), "invalid_json").when(F.col("_list").isNull(), "no_activities")
    return parsed.select(*responses.columns, items.alias("items"), reason.alias("reject_reason"))


def latest_responses(usable: DataFrame) -> DataFrame:
    """For every account and day that a response covers, the response that counts: the one fetched last,
    then the one with the highest id. A response covers its days even if it has no record of them."""
    days = usable.where("window_start <= window_end").select(
        "account_id", F.explode(F.sequence("window_start", "window_end")).alias("trade_day"), "fetched_at", "response_id"
    )
    return days.groupBy("account_id", "trade_day").agg(
        F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("response_id")
    )


@dataclass
class LandedResponses:
    """The clean activity table, the rejected records and the unusable responses, as stored."""

    table: DataFrame
    rejected: DataFrame
    unusable: DataFrame


def land_activity_responses(responses: DataFrame, location: str) -> LandedResponses:
    """Lands ``responses`` (unique response_id) under ``location``.

    ``responses``: parsed bodies, by whether they are usable; unusable ones keep their text and the
    reason. ``records``: the current records, by trade month. ``rejected_records``: records without a
    readable trade date or a type, or dated outside their response's window, with the reason and their
    text. Landing the same responses again writes the same tables.
    """
    spark, base = responses.sparkSession, location.rstrip("/")
    # Bodies are parsed once; everything below reads the typed records.
    parsed = parse_responses(responses)
    good = F.col("reject_reason").isNull()
    parsed = parsed.withColumn("status", F.when(good, "usable").otherwise("unusable")).withColumn("body", F.when(~good, F.col("body")))
    parsed.write.mode("overwrite").partitionBy("status").parquet(f"{base}/responses")
    stored = spark.read.parquet(f"{base}/responses")
    usable = stored.where("status = 'usable'")

    records = usable.select("response_id", "account_id", "window_start", "window_end", F.posexplode("items").alias("item_no", "r"))
    records = records.select("*", "r.*").withColumn("trade_day", iso_day("trade_date")).withColumn("symbol", clean_symbol("symbol"))
    inside = F.col("trade_day").between(F.col("window_start"), F.col("window_end"))
    records = records.withColumn(
        "reject_reason",
        F.when(F.col("trade_day").isNull(), "invalid_trade_date")
        .when(F.col("type").isNull(), "null_type")
        .when(~F.coalesce(inside, F.lit(False)), "outside_window"),
    )
    rejected = records.where("reject_reason is not null").select("response_id", "item_no", "account_id", "record", "reject_reason")
    rejected.write.mode("overwrite").parquet(f"{base}/rejected_records")

    current = records.where("reject_reason is null").join(latest_responses(usable), ["account_id", "trade_day", "response_id"], "left_semi")
    (
        current.select(*RECORD_COLUMNS, month_of("trade_day").alias("trade_month"))
        .repartitionByRange("trade_month", "account_id", "trade_day", "item_no")
        .write.mode("overwrite").partitionBy("trade_month").parquet(f"{base}/records")
    )
    return LandedResponses(
        spark.read.parquet(f"{base}/records").select(*RECORD_COLUMNS),
        spark.read.parquet(f"{base}/rejected_records"),
        stored.where("status = 'unusable'").drop("items", "status"),
    )
