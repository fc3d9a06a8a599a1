"""Realized gains, money-weighted returns, movement odds and current records from raw responses. All rows are made up."""

import datetime as dt
import json
from decimal import Decimal

import numpy as np
import pytest

from ledgerloom.operators import gains, odds, performance, transfers
from ledgerloom.sources.responses import land_activity_responses
from ledgerloom.sources.tables import SCHEMAS
from tests.builders import activity, frame

DAY = dt.date(2024, 1, 1)
LEDGER = "account_id long, response_seq long, item_no int, date date, symbol string, quantity decimal(18,4), total_cost decimal(18,4)"


def plain_gains(rows):
    """Shares, cost, gain and income, one row after the other."""
    held, cost, gain, income = 0.0, 0.0, 0.0, 0.0
    for *_, quantity, total in rows:
        q, c = float(quantity), float(total)
        if q > 0:
            held, cost = held + q, cost - c
        elif q < 0:
            sold = cost * -q / held if -q < held else cost
            gain, cost, held = gain + c - sold, cost - sold, max(held + q, 0)
        else:
            income += c
    return gain, income, held, cost


def test_realized_gains(spark):
    rng = np.random.default_rng(0)
    example = [(1, i, 0, DAY, "ABC", Decimal(q), Decimal(c)) for i, (q, c) in enumerate([(10, -100), (10, -200), (-5, 100)])]
    mixed, rows = [], []
    for i in range(400):
        q = int(rng.integers(-14, 14))
        cost = Decimal(-q * int(rng.integers(5, 15))) if q else Decimal(3)
        mixed.append((1, i // 3, i % 3, DAY + dt.timedelta(i // 20), "XYZ", Decimal(q), cost))
    unknown = [(2, 1, 0, DAY, "ABC", Decimal(5), None), (2, 2, 0, DAY, "ABC", Decimal(-2), Decimal(9))]
    rows = example + mixed + unknown + [(1, 9, 0, DAY, s, Decimal(1), Decimal(1)) for s in (None, " ")]
    got = {(r.account_id, r.symbol): r for r in gains.realized_gains(spark.createDataFrame(rows, LEDGER).repartition(4)).collect()}
    assert len(got) == 3
    r = got[1, "ABC"]
    assert (r.realized_gain, r.income, r.open_quantity, r.open_cost) == (pytest.approx(25), 0, 15, pytest.approx(225))
    r = got[1, "XYZ"]
    assert (r.realized_gain, float(r.income), float(r.open_quantity), r.open_cost) == pytest.approx(plain_gains(mixed), abs=1e-6)
    assert r.realized_gain + float(r.income) - r.open_cost == pytest.approx(float(sum(m[-1] for m in mixed)))
    r = got[2, "ABC"]
    assert (r.realized_gain, r.income, r.open_quantity, r.open_cost) == (None, None, 3, None)


def test_realized_gains_over_years(spark):
    """Costs carry over from year to year until all is sold, and rows are shuffled a few times only."""
    day = [dt.date(2020 + year, month, 1) for year in range(4) for month in (2, 9)]
    trades = {
        "KEPT": [(10, -100), (-5, 80), (10, -300), (0, 7), (-3, 60), (4, -50), (-4, 90), (1, -20)],
        "SOLD": [(10, -100), (-4, 80), (5, -60), (-20, 300), (6, -90), (-2, 50), (-1, 10), (3, -33)],
        "LEFT": [(10, -100), (-2, 30), (-3, 40), (-9, 70), (0, 1), (0, 2), (0, 3), (0, 4)],
    }
    rows = [(1, n, 0, d, s, Decimal(q), Decimal(c)) for s, t in trades.items() for n, (d, (q, c)) in enumerate(zip(day, t))]
    found = gains.realized_gains(spark.createDataFrame(rows, LEDGER))
    assert found._jdf.queryExecution().sparkPlan().toString().count("Scan parquet") <= 2
    for r in found.collect():
        expected = plain_gains([x for x in rows if x[4] == r.symbol])
        assert (r.realized_gain, float(r.income), float(r.open_quantity), r.open_cost) == pytest.approx(expected, abs=1e-6)



def test_rates_with_several_none_and_extreme_solutions():
    # 100 x**2 - 230 x + 132 = 0 has the solutions 1.1 and 1.2.
    years = np.array([2.0, 1.0])
    assert gains.yearly_rate(years, np.array([100.0, -230.0]), -132.0) == pytest.approx(0.1, abs=1e-6)
    # 100 x**2 - 170 x + 72 = 0: 0.8 and 0.9.
    assert gains.yearly_rate(years, np.array([100.0, -170.0]), -72.0) == pytest.approx(-0.1, abs=1e-6)
    assert gains.yearly_rate(years, np.array([100.0, -100.0]), -132.0) is None
    assert gains.yearly_rate(np.array([1.0]), np.array([100.0]), -5.0) is None
    assert gains.yearly_rate(np.array([2.0]), np.array([1000.0]), 1210.0) == pytest.approx(0.1)
    assert gains.yearly_rate(np.array([1.0]), np.array([1.0]), 5e8) == pytest.approx(5e8 - 1)
    assert gains.yearly_rate(np.array([80.0]), np.array([1.0]), 2.0) == pytest.approx(2 ** (1 / 80) - 1)
    assert gains.yearly_rate(np.array([1.0]), np.array([100.0]), 0.5) is None  # below the lowest rate


def test_money_weighted_return(spark):
    balance = "account_id long, date date, total_equity decimal(18,4)"
    flow = "account_id long, date date, added decimal(18,4)"
    old = DAY - dt.timedelta(730)
    equities = [(1, DAY, 1210), (1, old, 5), (2, DAY, None), (3, DAY, 700), (4, DAY, 50), (5, DAY, 80), (1, DAY + dt.timedelta(9), 1)]
    flows = [(1, old, 1000), (2, old, 10), (3, old, 1000), (3, DAY, -300), (5, DAY, 60), (1, DAY + dt.timedelta(1), 99)]
    decimals = lambda rows: [(a, d, None if v is None else Decimal(v)) for a, d, v in rows]
    got = gains.money_weighted_return(
        spark.createDataFrame(decimals(equities), balance), spark.createDataFrame(decimals(flows), flow), DAY
    )
    got = {r.account_id: (r.date, r.total_equity, r.deposits, r.rate and round(r.rate, 9)) for r in got.collect()}
    assert got == {
        1: (DAY, 1210, 1000, 0.1), 2: (DAY, None, 10, None), 3: (DAY, 700, 700, 0.0), 4: (DAY, 50, 0, None), 5: (DAY, 80, 60, None),
    }


def test_movement_odds_match_a_plain_search(spark):
    rng, rows, series = np.random.default_rng(1), [], {}
    for symbol in (1, 2):
        days = sorted(rng.choice(400, 150, replace=False).tolist())
        series[symbol] = [(DAY + dt.timedelta(int(d)), int(rng.integers(5, 12))) for d in days]
        for day, close in series[symbol]:
            c = Decimal(close)
            rows.append((symbol, "S", "OneDay", f"{day}T00:00:00.000000-05:00", f"{day}T00:00:00.000000-05:00", c, c, c, c, 1, 1.0, DAY, 1))
    as_of = DAY + dt.timedelta(380)
    want = {}
    for symbol, bars in series.items():
        bars = [b for b in bars if b[0] <= as_of]
        for i, (day, close) in enumerate(bars):
            last = [c for _, c in bars[max(0, i - 4) : i + 1]]
            states = ["any"] + ["peak"] * (i >= 4 and close == max(last)) + ["dip"] * (i >= 4 and close == min(last))
            for days in odds.HORIZONS:
                later = next((c for d, c in bars if d >= day + dt.timedelta(days)), None)
                for state in states if later is not None else ():
                    found = want.setdefault((symbol, days, state), [0, 0, 0])
                    found[0] += 1
                    found[1] += later > close
                    found[2] += later < close
    got = odds.movement_odds(frame(spark, "candles", rows + rows[:3]), as_of, 5)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(symbol_id#") == 2  # restated bars, then bars by symbol
    assert {(r.symbol_id, r.days, r.state): [r.bars, r.ups, r.downs] for r in got.collect()} == want


def record(day, net, **other):
    return {"tradeDate": f"{day}T00:00:00.000000-05:00", "type": "Trades", "action": "Buy", "symbol": " abc ", "symbolId": 7,
            "currency": "CAD", "quantity": 1.5, "price": 2, "commission": -0.12345, "netAmount": net} | other


def test_latest_response_of_a_day_counts(spark, scratch):
    d = [DAY + dt.timedelta(i) for i in range(5)]
    noon = dt.datetime(2024, 2, 1, 12)
    bodies = [
        (1, 1, d[0], d[3], noon, [record(d[0], -1), record(d[1], -2), record(d[3], -3)]),
        # Fetched later: one record corrected, the one of the next day cancelled, two equal fills.
        (2, 1, d[1], d[2], noon + dt.timedelta(1), [record(d[2], -9), record(d[2], -9)]),
        (3, 1, d[0], d[0], noon, [record(d[0], -5), record(d[4], -6), record("x", -7), record(d[0], -8, type=None), "odd"]),
        (4, 2, d[0], d[3], noon, [record(d[0], "text", quantity=None)]),
    ]
    rows = [(*b[:5], json.dumps({"activities": b[5]})) for b in bodies]
    rows += [(5, 1, d[0], d[4], noon + dt.timedelta(9), '{"code": 1, "message": "busy"}'), (6, 1, d[0], d[4], noon + dt.timedelta(9), '{"activities": [{"tr')]
    rows += [(7, 1, d[0], d[4], noon + dt.timedelta(9), None), (8, 1, d[0], d[4], noon + dt.timedelta(9), '{"activities": {}}')]
    landed = land_activity_responses(spark.createDataFrame(rows, SCHEMAS["activity_responses"]).repartition(3), scratch)
    got = sorted((r.response_id, r.item_no, r.trade_day, r.net_amount and int(r.net_amount)) for r in landed.table.collect())
    assert got == [(1, 2, d[3], -3), (2, 0, d[2], -9), (2, 1, d[2], -9), (3, 0, d[0], -5), (4, 0, d[0], None)]
    first = landed.table.where("response_id = 3").first()
    assert (first.symbol, first.commission, first.quantity) == ("ABC", Decimal("-0.1235"), Decimal("1.5"))
    assert sorted((r.item_no, r.reject_reason) for r in landed.rejected.collect()) == [
        (1, "outside_window"), (2, "invalid_trade_date"), (3, "null_type"), (4, "invalid_trade_date"),
    ]
    assert {r.response_id: r.reject_reason for r in landed.unusable.collect()} == {
        5: "no_activities", 6: "invalid_json", 7: "invalid_json", 8: "no_activities",
    }


def test_report_takes_the_peak_within_a_day(spark):
    rows = [activity(1, 1, 0, DAY, "Deposits", None, 0, 1000), activity(1, 1, 1, DAY, "Withdrawals", None, 0, -600)]
    paid = transfers.cumulative_transfers(frame(spark, "activities", rows))
    balance = [(1, DAY, 1, "combinedBalances", 0, "CAD", *[Decimal(500)] * 4, False)]
    bench = spark.createDataFrame([], "account_id long, date date, profit double")
    got = performance.performance_report(frame(spark, "balance_snapshots", balance), paid, bench, DAY).first()
    assert (got.cumulative, got.actual_ratio) == (400, 0.1)
