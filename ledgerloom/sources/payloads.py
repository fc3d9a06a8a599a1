"""Execution and order records landed as one JSON object per row.

Payloads are parsed with a fixed schema; a payload that does not parse, or
lacks its id or time, is kept aside with its row instead of being dropped
silently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import iso_local_time

EXECUTION_FIELDS = (
    "id long, orderId long, symbol string, symbolId long, quantity decimal(18,4), side string, "
    "price decimal(18,4), commission decimal(18,4), timestamp string, venue string"
)
ORDER_FIELDS = (
    "id long, symbol string, symbolId long, totalQuantity decimal(18,4), filledQuantity decimal(18,4), "
    "side string, orderType string, limitPrice decimal(18,4), state string, timeInForce string, "
    "creationTime string, updateTime string, notes string"
)
OPEN_STATES = ("Queued", "Accepted", "Partial", "Pending")
STATE_FILTERS = ("All", "Open", "Closed")


def _parsed(df: DataFrame, fields: str, required: Sequence[str]) -> DataFrame:
    p = df.withColumn("_j", F.from_json("payload", fields, {"mode": "PERMISSIVE"}))
    ok = F.lit(True)
    for f in required:
        ok = ok & F.col(f"_j.{f}").isNotNull()
    return p.withColumn("_ok", ok)


def _execution_reject_reason():
    return (
        F.when(F.expr("try_parse_json(payload)").isNull(), F.lit("invalid_json"))
        .when(F.col("_j.id").isNull(), F.lit("missing_id"))
        .when(F.col("_j.timestamp").isNull(), F.lit("missing_timestamp"))
        .when(F.col("_at").isNull(), F.lit("invalid_timestamp"))
    )


def parse_executions(executions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fills, rejected rows with a ``reject_reason``). Identical rows count once; one fill
    per execution id."""
    rows = executions.distinct()
    # A field of the wrong type reads as null; only a payload that does not parse is no fill.
    p = rows.withColumn("_j", F.from_json("payload", EXECUTION_FIELDS, {"mode": "PERMISSIVE"}))
    p = p.withColumn("_at", iso_local_time("_j.timestamp")).withColumn("reject_reason", _execution_reject_reason())
    good = p.where(F.col("reject_reason").isNull())
    rejected = p.where(F.col("reject_reason").isNotNull()).select(*executions.columns, "reject_reason")
    fills = good.select(
        F.col("_j.id").alias("execution_id"),
        "account_id",
        F.col("_j.orderId").alias("order_id"),
        F.col("_j.symbol").alias("symbol"),
        F.col("_j.symbolId").alias("symbol_id"),
        F.col("_j.quantity").alias("quantity"),
        F.col("_j.side").alias("side"),
        F.col("_j.price").alias("price"),
        F.col("_j.commission").alias("commission"),
        F.col("_at").alias("executed_at"),
        F.col("_j.venue").alias("venue"),
        "response_seq",
    )
    # The same fill fetched in two responses: keep the latest response.
    fills = fills.groupBy("execution_id").agg(F.max_by(F.struct(*[c for c in fills.columns if c != "execution_id"]), "response_seq").alias("_f"))
    fills = fills.select("execution_id", "_f.*").drop("response_seq")
    return fills, rejected


def read_executions(executions: DataFrame, start, end, rejects_location: str | None = None) -> DataFrame:
    """Fills with start <= executed_at < end (local times). Rows whose payload cannot be read
    are written with their reason to ``rejects_location`` when it is given."""
    fills, rejected = parse_executions(executions)
    if rejects_location is not None:
        rejected.write.mode("overwrite").parquet(rejects_location)
    at = F.col("executed_at")
    return fills.where((at >= F.lit(start).cast("timestamp_ntz")) & (at < F.lit(end).cast("timestamp_ntz")))


def rejected_orders(orders: DataFrame) -> DataFrame:
    """Landed order rows whose payload does not parse or has no id, with the reason."""
    reason = F.when(F.expr("try_parse_json(payload)").isNull(), "invalid_json").otherwise("missing_id")
    bad = _parsed(orders, "id long", ["id"]).where(~F.col("_ok"))
    return bad.select(*orders.columns, reason.alias("reject_reason"))


def current_orders(orders: DataFrame) -> DataFrame:
    """The current record of each order: latest update time, then highest response_seq.
    Unparseable payloads are skipped."""
    p = _parsed(orders, ORDER_FIELDS, ["id"]).where(F.col("_ok"))
    p = p.select(
        F.col("_j.id").alias("order_id"),
        "account_id",
        F.col("_j.symbol").alias("symbol"),
        F.col("_j.symbolId").alias("symbol_id"),
        F.col("_j.side").alias("side"),
        F.col("_j.orderType").alias("order_type"),
        F.col("_j.totalQuantity").alias("total_quantity"),
        F.col("_j.filledQuantity").alias("filled_quantity"),
        F.col("_j.limitPrice").alias("limit_price"),
        F.col("_j.state").alias("state"),
        iso_local_time("_j.creationTime").alias("created_at"),
        iso_local_time("_j.updateTime").alias("updated_at"),
        "response_seq",
    )
    latest = p.groupBy("order_id").agg(
        F.max_by(F.struct(*[c for c in p.columns if c != "order_id"]), F.struct("updated_at", "response_seq")).alias("_o")
    )
    return latest.select("order_id", "_o.*").drop("response_seq")


def read_orders(orders: DataFrame, start, end, state_filter: str = "All", open_states: Sequence[str] = OPEN_STATES,
                order_id: int | None = None) -> DataFrame:
    """Current orders created in [start, end), optionally only open or closed ones, or one id."""
    if state_filter not in STATE_FILTERS:
        raise ValueError(f"state_filter must be one of {STATE_FILTERS}")
    o = current_orders(orders)
    created = F.col("created_at")
    o = o.where((created >= F.lit(start).cast("timestamp_ntz")) & (created < F.lit(end).cast("timestamp_ntz")))
    is_open = F.col("state").isin(list(open_states))
    if state_filter == "Open":
        o = o.where(is_open)
    elif state_filter == "Closed":
        o = o.where(~is_open | F.col("state").isNull())
    if order_id is not None:
        o = o.where(F.col("order_id") == F.lit(order_id))
    return o
