"""Correlation of daily returns, worked out by hand and by brute force."""

import datetime as dt
import math

import numpy as np

from ledgerloom import jobs
from ledgerloom.operators import technical
from ledgerloom.operators.technical import symbol_correlations


def _bars(spark, closes):
    rows = [
        (symbol, "OneDay", dt.datetime(2024, 1, 1) + dt.timedelta(days=day), close)
        for symbol, series in closes.items() for day, close in enumerate(series) if close is not None
    ]
    return spark.createDataFrame(rows, "symbol_id long, interval string, bar_start timestamp_ntz, close double")


def test_correlations_worked_by_hand(spark):
    bars = _bars(spark, {
        1: [100.0, 110.0, 99.0, 99.0],
        2: [10.0, 11.0, 9.9, 9.9],  # the same returns
        3: [8.0, 8.0, 8.0, 8.0],  # never moves
        4: [None, None, 5.0, 6.0],  # one common date
        5: [0.0, 1.0, 2.0, 1.0],  # the return after a close of 0 is left out
    })
    found = {(r.symbol_id, r.other_id): (r.days, r.correlation) for r in symbol_correlations(bars).collect()}
    assert len(found) == 10
    assert found[1, 2][0] == 3 and math.isclose(found[1, 2][1], 1)
    assert found[1, 3] == (3, None) and found[1, 4] == (1, None)
    assert found[1, 5][0] == 2 and math.isclose(found[1, 5][1], -1)


def test_correlations_equal_a_plain_loop(spark, sf001):
    series = {}
    for r in jobs.prepare_candles(spark, sf001, "OneDay").orderBy("symbol_id", "bar_start").collect():
        series.setdefault(r.symbol_id, []).append((r.bar_start.date(), float(r.close)))
    returns = {s: {d: c / p - 1 for (_, p), (d, c) in zip(bars, bars[1:]) if p} for s, bars in series.items()}
    found = jobs.symbol_correlations(spark, sf001).collect()
    assert len(found) == sum(bool(returns[a].keys() & returns[b].keys()) for a in returns for b in returns if a < b)
    for r in found:
        days = sorted(returns[r.symbol_id].keys() & returns[r.other_id].keys())
        assert r.days == len(days)
        if r.correlation is not None:
            pair = [[returns[s][d] for d in days] for s in (r.symbol_id, r.other_id)]
            assert math.isclose(r.correlation, np.corrcoef(pair)[0, 1], abs_tol=1e-9)


def test_correlations_across_blocks(spark, monkeypatch):
    """Blocks of few symbols give every pair once, and pairs are not shuffled."""
    rng = np.random.default_rng(3)
    bars = _bars(spark, {s: rng.uniform(5, 6, 12).tolist() for s in range(1, 41)})
    whole = {(r.symbol_id, r.other_id): r.correlation for r in symbol_correlations(bars).collect()}
    monkeypatch.setattr(technical, "BLOCK_SYMBOLS", 7)
    found = symbol_correlations(bars)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    rows = found.collect()
    assert len(rows) == len(whole) == 40 * 39 // 2
    assert all(math.isclose(whole[r.symbol_id, r.other_id], r.correlation, abs_tol=1e-12) for r in rows)
