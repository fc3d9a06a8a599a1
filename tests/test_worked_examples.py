"""Hand-worked cases of the main formulas."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import ledger, performance, returns, technical, transfers
from tests.builders import activity, frame, fx, pairs

D = dt.date


def _symbols(spark, rows):
    return frame(spark, "symbols", [
        (sid, sym, "made up", cur, "TSX", "Stock", Decimal(close) if close else None, Decimal("0"), True, D(2020, 1, 1))
        for sid, sym, cur, close in rows
    ])


def _candles(spark, rows):
    return frame(spark, "candles", [
        (sid, sym, "OneDay", f"{day}T00:00:00.000000-05:00", f"{day}T00:00:00.000000-05:00",
         Decimal(c), Decimal(c), Decimal(c), Decimal(c), 100, 1.0, D(2020, 1, 1), 1)
        for sid, sym, day, c in rows
    ])


def test_symbol_returns_statuses(spark):
    acts = frame(spark, "activities", [
        activity(1, 1, 0, "2020-01-02", "Trades", "AAA.TO", 10, -1000),
        activity(1, 1, 1, "2020-01-03", "Trades", "AAA.TO", -10, 1200),
        activity(2, 2, 0, "2020-01-02", "Trades", "BBB", 5, -500, currency="CAD"),
        activity(2, 2, 1, "2020-01-03", "Dividends", "BBB", 0, 10, currency="CAD"),
        activity(3, 3, 0, "2020-01-02", "Trades", "CCC.TO", 1, -100),
        activity(3, 3, 1, "2020-01-03", "Trades", "CCC.TO", -2, 150),
    ])
    syms = _symbols(spark, [(1, "AAA.TO", "CAD", "1"), (2, "BBB", "USD", None), (3, "CCC.TO", "CAD", "1")])
    bars = _candles(spark, [(2, "BBB", "2020-01-10", "100")])
    out = returns.symbol_returns(acts, pairs(spark), fx(spark), syms, bars, "2020-02-01")
    got = {r.account_id: (r.net_profit, r.quantity, r.status) for r in out.collect()}
    assert got[1] == (Decimal("200.0000"), None, "closed")
    assert got[2] == (Decimal("135.0000"), Decimal("5.0000"), "open")
    assert got[3] == (Decimal("50.0000"), None, "assumed_split")


def test_profit_is_rounded_once(spark):
    acts = frame(spark, "activities", [activity(1, 1, 0, "2020-01-02", "Trades", "BBB", "3000.5", -1000, currency="USD")])
    syms = _symbols(spark, [(2, "BBB", "USD", None)])
    bars = _candles(spark, [(2, "BBB", "2020-01-10", "10.0001")])
    out = returns.symbol_returns(acts, pairs(spark), fx(spark, "1.33333333"), syms, bars, "2020-02-01").collect()
    # -1000 x 1.33333333 rounds to -1333.3333; 3000.5 x 10.0001 x 1.33333333 = 40007.0666...
    exact = Decimal("-1333.3333") + Decimal("3000.5") * Decimal("10.0001") * Decimal("1.33333333")
    assert out[0].net_profit == exact.quantize(Decimal("0.0001"), "ROUND_HALF_UP")


def test_journal_reconciliation_and_conversion(spark):
    rows = []
    for acct, (u, c, q) in enumerate([(100, -100, -100), (100, -100, -60), (50, -50, -100)], start=1):
        rows += [
            activity(acct, acct, 0, "2020-01-02", "Other", "AAA", u, 0, currency="USD"),
            activity(acct, acct, 1, "2020-01-02", "Other", "AAA.TO", c, 0, currency="CAD"),
            activity(acct, acct, 2, "2020-01-03", "Trades", "AAA", q, 1000, currency="USD"),
        ]
    acts = frame(spark, "activities", rows)
    pr = pairs(spark, [("AAA", "AAA.TO", "1.25")])
    status = {r.account_id: r.status for r in ledger.reconcile_journals(acts, pr).collect()}
    assert status == {1: "matched", 2: "partial", 3: "unconverted"}
    led = ledger.trade_ledger(acts, pr, fx(spark, "1.30"), "2020-02-01")
    got = {r.account_id: (r.symbol, r.total_cost) for r in led.collect()}
    assert got[1] == ("AAA.TO", Decimal("1250.0000"))
    assert got[2] == ("AAA.TO", Decimal("1250.0000"))
    assert got[3] == ("AAA", Decimal("1300.0000"))


def test_deposits_expected_and_benchmark(spark):
    acts = frame(spark, "activities", [
        activity(1, 1, 0, "2020-01-01", "Deposits", None, 0, 1000),
        activity(1, 1, 1, "2020-03-14", "Deposits", None, 0, 500),
    ])
    tr = transfers.cumulative_transfers(acts)
    exp = transfers.expected_return(tr, "2020-05-26", 0.02).orderBy("date").collect()
    assert [r.cumulative for r in exp] == [Decimal("1000.0000"), Decimal("1500.0000"), Decimal("1500.0000")]
    assert exp[0].expected is None
    assert exp[1].expected == pytest.approx(4.0)
    assert exp[2].expected == pytest.approx(10.0)
    index = spark.createDataFrame([(D(2020, 1, 1), 1.0), (D(2020, 3, 14), 1.25), (D(2020, 5, 26), 1.5)], "date date, index double")
    bench = performance.benchmark_return(tr, index).orderBy("date").collect()
    assert [round(r.profit, 9) for r in bench] == [0.0, 250.0, 600.0]


def test_benchmark_counts_transfer_on_next_index_date(spark):
    acts = frame(spark, "activities", [activity(1, 1, 0, "2020-01-04", "Deposits", None, 0, 100)])
    index = spark.createDataFrame([(D(2020, 1, 3), 1.0), (D(2020, 1, 6), 2.0), (D(2020, 1, 7), 3.0)], "date date, index double")
    bench = performance.benchmark_return(transfers.cumulative_transfers(acts), index).orderBy("date").collect()
    assert [(r.date, round(r.profit, 9)) for r in bench] == [(D(2020, 1, 6), 0.0), (D(2020, 1, 7), 50.0)]


def _series(spark, mids, volumes, step_days=1):
    rows = []
    for i, (m, v) in enumerate(zip(mids, volumes)):
        start = dt.datetime(1970, 1, 1) + dt.timedelta(days=i * step_days)
        rows.append((1, "OneDay", start, Decimal(m), Decimal(m), Decimal(m), Decimal(m), v, None, float(m)))
    return spark.createDataFrame(
        rows,
        "symbol_id bigint, interval string, bar_start timestamp_ntz, open decimal(18,4), high decimal(18,4), "
        "low decimal(18,4), close decimal(18,4), volume bigint, vwap double, mid_oc double",
    )


def test_moving_average_ema_and_momentum(spark):
    s = _series(spark, [10, 12, 11, 15, 14, 18, 13], [100, 200, 300, 400, 500, 600, 700])
    ma = [r.ma for r in technical.moving_average(s, "mid_oc", 3).orderBy("bar_start").collect()]
    assert ma[:3] == [None, None, None]
    assert ma[3:] == pytest.approx([12.6667, 13.3333, 15.6667, 15.0], abs=1e-4)
    ema = [r.ema for r in technical.ema(s, "mid_oc", 3).orderBy("bar_start").collect()]
    assert ema == pytest.approx([10, 11, 11, 13, 13.5, 15.75, 14.375])
    mom = [r.momentum for r in technical.volume_momentum(s, 3).orderBy("bar_start").collect()]
    assert mom[:4] == [None] * 4
    assert mom[4:] == pytest.approx([0.2083, 1.0, 0.2917], abs=1e-4)
    assert all(-1 <= m <= 1 for m in mom[4:])


def test_ema_skips_nulls(spark):
    s = _series(spark, [10, 12, 11, 15, 14], [1, 2, 3, 4, 5]).withColumn(
        "mid_oc", F.when(F.col("volume") == 3, None).otherwise(F.col("mid_oc"))
    )
    ema = [r.ema for r in technical.ema(s, "mid_oc", 3).orderBy("bar_start").collect()]
    assert ema == pytest.approx([10, 11, 11, 13, 13.5])


def test_segment_extrema_and_trendlines(spark):
    s = _series(spark, [10, 12, 11, 15, 14, 18, 13], [1] * 7)
    ext = technical.segment_extrema(s, 2).orderBy("segment").collect()
    assert [(r.max_mid, r.max_start.day - 1) for r in ext] == [(12.0, 1), (18.0, 5)]
    assert [(r.min_mid, r.min_start.day - 1) for r in ext] == [(10.0, 0), (14.0, 4)]
    lines = {r.side: r for r in technical.trendlines(technical.segment_extrema(s, 2)).collect()}
    assert (lines["max"].slope, lines["max"].intercept) == pytest.approx((1.5, 10.5))
    assert (lines["min"].slope, lines["min"].intercept) == pytest.approx((1.0, 10.0))


def test_signals_and_success_rate(spark):
    rows = []
    for day, mid in [(0, 100), (7, 98), (14, 101), (21, 98)]:
        start = dt.datetime(2020, 1, 1) + dt.timedelta(days=day)
        low = Decimal(mid) * Decimal("0.9") if day != 14 else Decimal(mid)
        rows.append((1, "OneWeek", start, Decimal(mid), Decimal(mid), low, Decimal(mid), 10, None, float(mid)))
    s = spark.createDataFrame(
        rows,
        "symbol_id bigint, interval string, bar_start timestamp_ntz, open decimal(18,4), high decimal(18,4), "
        "low decimal(18,4), close decimal(18,4), volume bigint, vwap double, mid_oc double",
    )
    out = technical.signal_outcomes(s, -5, 8).orderBy("bar_start").collect()
    assert [r.outcome for r in out] == ["success", "failure", "pending"]
    rate = technical.signal_success_rate(technical.signal_outcomes(s, -5, 8)).collect()[0]
    assert (rate.signals, rate.successes, rate.failures, rate.pending) == (3, 1, 1, 1)
    assert rate.success_rate == pytest.approx(1 / 3)


def test_invalid_parameters_are_rejected(spark):
    s = _series(spark, [10, 11], [1, 1])
    with pytest.raises(ValueError):
        technical.big_moves(s, 0)
    with pytest.raises(ValueError):
        technical.segment_extrema(s, 0)


def test_filter_date_range_bounds(spark):
    ts = dt.datetime
    rows = spark.createDataFrame(
        [(1, ts(2018, 1, 1)), (2, ts(2018, 1, 1, 0, 0, 1)), (3, ts(2019, 6, 1)), (4, ts(2020, 1, 1)), (5, None)],
        "k int, t timestamp_ntz",
    )

    def keys(start, end, closed):
        return sorted(r.k for r in technical.filter_date_range(rows, "t", start, end, closed).collect())

    assert keys("creation", "2020-01-01", "neither") == [2, 3]
    assert keys("creation", "2020-01-01", "both") == [1, 2, 3, 4]
    assert keys("creation", D(2020, 1, 1), "left") == [1, 2, 3]
    assert keys("beginning", "2020-01-01", "right") == [1, 2, 3, 4]
    assert keys("2019-01-01", "today", "neither") == [3, 4]
    with pytest.raises(ValueError):
        technical.filter_date_range(rows, "t", "creation", "today", "open")


def test_ledger_rows_by_type(spark):
    acts = frame(spark, "activities", [
        activity(1, 1, 0, "2020-01-02", "Trades", " aaa.to ", 10, -1000, currency=None),
        activity(1, 1, 0, "2020-01-02", "Trades", " aaa.to ", 10, -1000, currency=None),
        activity(1, 1, 1, "2020-01-03", "Dividends", "BBB", 7, 12),
        activity(1, 1, 2, "2020-01-03", "Deposits", None, 0, 500),
    ])
    trades = ledger.normalize_trades(acts).collect()
    assert [(r.symbol, r.quantity, r.total_cost, r.currency) for r in trades] == [
        ("AAA.TO", Decimal("10.0000"), Decimal("-1000.0000"), "CAD")
    ]
    divs = ledger.dividends_as_trades(acts).collect()
    assert [(r.symbol, r.quantity, r.total_cost) for r in divs] == [("BBB", Decimal("0.0000"), Decimal("12.0000"))]


def test_exact_median_matches_brute_force(spark):
    import random
    import statistics

    from ledgerloom.functions.plan import exact_median

    rng = random.Random(3)
    rows = [("hot", rng.choice([1.25, 1.3, 1.3, 1.35]) + rng.choice([0.0, 1e-7, 0.5])) for _ in range(3001)]
    rows += [("even", v) for v in (4.0, -2.0, 10.0, 1.0)]
    rows += [("one", 7.5), ("ties", 2.0), ("ties", 2.0), ("ties", 2.0), ("ties", 9.0)]
    rows += [("nulls", None), ("nulls", 3.0), ("only_null", None)]
    rows += [("wide", v) for v in (1e12, -1e12, 0.0, 123.456, 0.001)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.m, r.n) for r in exact_median(df, ["g"], "v", "m", "n").collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vs in groups.items():
        assert got[g][1] == len(vs)
        assert got[g][0] == pytest.approx(statistics.median(vs), rel=1e-12, abs=1e-12)
