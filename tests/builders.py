"""Small hand-built landed tables for worked examples. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerloom.sources.tables import SCHEMAS


def iso(day: dt.date | str, time: str = "00:00:00") -> str:
    return f"{day}T{time}.000000-05:00"


def activity(account_id, response_seq, item_no, day, type_, symbol, quantity, net_amount, currency="CAD",
             landed_at=None, trade_date=None):
    landed = landed_at or dt.datetime(2030, 1, 1)
    return (
        account_id, response_seq, item_no, dt.date(2030, 1, 1), landed, trade_date or iso(day), iso(day), iso(day),
        type_, "", symbol, 0, "", currency, Decimal(str(quantity)), Decimal("0"), Decimal("0"), Decimal("0"),
        Decimal(str(net_amount)),
    )


def frame(spark, table: str, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


def fx(spark, rate="1.25", day="2019-01-01"):
    return frame(spark, "fx_rates", [(dt.date.fromisoformat(day), Decimal(rate), "noon", dt.datetime(2019, 1, 1))])


def pairs(spark, rows=()):
    return frame(spark, "symbol_pairs", [(a, c, Decimal(r)) for a, c, r in rows])
