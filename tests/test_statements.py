"""Order fills and the candle store, on made-up rows and against plain Python."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerloom import jobs
from ledgerloom.operators import candle_store, statements
from ledgerloom.sources import payloads
from ledgerloom.sources.tables import read_table
from tests.builders import frame

DAY = dt.date(2024, 7, 2)


def test_orders_meet_their_fills(spark):
    # Made-up payloads: order 1 filled in two parts (one landed twice), 2 without a fill, 3 known from a fill only.
    orders = frame(spark, "order_payloads", [
        (7, 1, DAY, '{"id": 1, "symbol": "AAA", "filledQuantity": 3, "updateTime": "2024-07-02T10:00:00.000000-04:00"}'),
        (7, 2, DAY, '{"id": 2, "symbol": "BBB", "filledQuantity": null}'),
    ])
    fill = '{{"id": {}, "orderId": {}, "quantity": {}, "price": {}, "timestamp": "2024-07-02T10:00:00.000000-04:00"}}'
    texts = [fill.format(1, 1, 1, 10), fill.format(1, 1, 1, 10), fill.format(2, 1, 2, 13), fill.format(3, 3, 5, 1),
             fill.format(4, "null", 5, 1)]
    fills, _ = payloads.parse_executions(frame(spark, "executions", [(7, i, DAY, t) for i, t in enumerate(texts)]))
    got = {r.order_id: r for r in statements.order_fills(payloads.current_orders(orders), fills).collect()}
    assert {k: (r.fills, r.executed_quantity, r.average_price, r.status) for k, r in got.items()} == {
        1: (2, Decimal(3), 12.0, "match"), 2: (0, Decimal(0), None, "differs"), 3: (1, Decimal(5), 1.0, "no_order")
    }


def test_candle_store_equals_plain_python(spark, sf001, scratch):
    out = jobs.build_candle_store(spark, sf001, location=f"{scratch}/bars").collect()
    last = {}
    for r in read_table(spark, sf001, "minute_bars").collect():
        key, version = (r.symbol_id, r.start), (r.snapshot_date, r.response_seq)
        if key not in last or version > last[key][0]:
            last[key] = (version, r)
    bars = defaultdict(list)
    for _, r in last.values():
        at = dt.datetime.fromisoformat(r.start[:19])
        midnight = dt.datetime.combine(at.date(), dt.time())
        starts = {name: midnight + (at - midnight) // dt.timedelta(minutes=m) * dt.timedelta(minutes=m)
                  for name, m in candle_store.MINUTES.items()}
        starts |= {"OneWeek": midnight - dt.timedelta(days=at.weekday()), "OneMonth": midnight.replace(day=1),
                   "OneYear": midnight.replace(day=1, month=1)}
        for name, start in starts.items():
            bars[r.symbol_id, name, start].append((at, r))
    assert len(out) == len(bars)
    for b in out:
        rows = [r for _, r in sorted(bars[b.symbol_id, b.interval, b.bar_start], key=lambda x: x[0])]
        assert (b.open, b.close, b.minutes) == (rows[0].open, rows[-1].close, len(rows))
        assert (b.high, b.low, b.volume) == (max(r.high for r in rows), min(r.low for r in rows), sum(r.volume for r in rows))
        volume = sum(r.volume for r in rows if r.vwap is not None)
        value = sum(r.vwap * r.volume for r in rows if r.vwap is not None)
        assert b.vwap == (pytest.approx(value / volume) if volume else None)
