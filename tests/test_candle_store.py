"""The store of price bars built from one-minute bars."""

import datetime as dt
from decimal import Decimal

from ledgerloom.operators import candle_store
from tests.builders import frame


def test_tasks_grow_with_the_minutes(spark, monkeypatch):
    """More minutes go to more tasks, not to larger ones, and the bars are the same."""
    one = Decimal(1)
    bars = frame(spark, "minute_bars", [
        (1, "AAA", f"2024-01-{day:02}T10:{minute:02}:00.000000-05:00", one, one, one, one, 5, 1.0, dt.date(2024, 2, 1), day)
        for day in range(1, 21) for minute in range(10)
    ])
    expected = sorted(candle_store.intraday_bars(bars).collect())
    monkeypatch.setattr(candle_store, "TASK_MINUTES", 10)
    found = candle_store.intraday_bars(bars)
    assert found.rdd.getNumPartitions() == 20
    assert sorted(found.collect()) == expected
