"""Recursive averages block by block against one pass over the series. All values are made up."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.recursion import decaying_mean, recursive_columns
from ledgerloom.operators import indicators
from tests.builders import frame

START = dt.datetime(2024, 1, 5)


@pytest.mark.parametrize("span", [0.5, 1, 3, 40])
def test_blocks_give_the_same_average_as_one_pass(spark, span):
    rng, rows = np.random.default_rng(0), []
    for series in range(3):
        for i in range(150):
            missing = rng.random() < 0.2 or (series == 1 and i < 70)
            rows.append((series, START + dt.timedelta(i), None if missing else float(rng.normal())))
    rows.append((3, START, None))
    df = spark.createDataFrame(rows, "series int, at timestamp_ntz, x double").repartition(4)
    got = recursive_columns(df, ["series"], F.trunc("at", "month"), "at", {"y": decaying_mean(F.col("x"), span)}).toPandas()
    assert len(got) == len(rows)
    for _, own in got.sort_values("at").groupby("series"):
        want = own["x"].astype(float).ewm(alpha=2 / (span + 1), adjust=False, ignore_na=True).mean() if span >= 1 else None
        if want is None:  # the weight of a new value is above one
            last, values = None, []
            for x in own["x"]:
                last = last if pd.isna(x) else x if last is None else last + (x - last) * 2 / (span + 1)
                values.append(last)
            want = pd.Series(values, dtype=float)
        np.testing.assert_allclose(own["y"].astype(float), want, rtol=1e-9)


def test_known_average(spark):
    df = spark.createDataFrame([(1, START + dt.timedelta(20 * i), float(x)) for i, x in enumerate([10, 12, 11, 15, 14])], "s int, at timestamp_ntz, x double")
    got = recursive_columns(df, ["s"], F.trunc("at", "month"), "at", {"y": decaying_mean(F.col("x"), 3)}).orderBy("at").collect()
    assert [r.y for r in got] == [10, 11, 11, 13, 13.5]


def plain_indicators(high, low, close):
    """One bar after the other; None before a column's first full window."""
    out, fast, slow_k, gain, loss = [], [], [], None, None
    short = long = signal = close[0]
    for i, c in enumerate(close):
        band = close[i - 19 : i + 1] if i >= 19 else None
        top, bottom = max(high[max(0, i - 13) : i + 1]), min(low[max(0, i - 13) : i + 1])
        fast.append(50.0 if top == bottom else 100 * (c - bottom) / (top - bottom))
        slow_k.append(np.mean(fast[-3:]) if i >= 15 else None)
        if i == 14:
            steps = np.diff(close[:15])
            gain, loss = steps.clip(0).mean(), (-steps).clip(0).mean()
        elif i > 14:
            gain, loss = (13 * gain + max(c - close[i - 1], 0)) / 14, (13 * loss + max(close[i - 1] - c, 0)) / 14
        if i:
            short, long = short + (c - short) * 2 / 13, long + (c - long) * 2 / 27
        signal = signal + (short - long - signal) * 2 / 10 if i else 0.0
        mid, spread = (np.mean(band), 2 * np.std(band)) if band else (None, None)
        out.append([
            mid, mid and mid + spread, mid and mid - spread, None if gain is None else 50.0 if gain + loss == 0 else 100 * gain / (gain + loss),
            slow_k[-1], np.mean(slow_k[-3:]) if i >= 17 else None, short - long, signal,
        ])
    return out


def test_indicators_match_a_plain_pass(spark):
    rng, rows, want = np.random.default_rng(2), [], {}
    for symbol in (1, 2, 3):
        close = [9.0] * 30 if symbol == 3 else (20 + rng.integers(-8, 8, 90 if symbol == 1 else 16)).astype(float).tolist()
        high, low = ([c + d * (symbol != 3) for c in close] for d in (1, -2))
        for i, (h, l, c) in enumerate(zip(high, low, close)):
            day = f"{START.date() + dt.timedelta(i)}T00:00:00.000000-05:00"
            rows.append((symbol, "S", "OneDay", day, day, Decimal(c), Decimal(h), Decimal(l), Decimal(c), 1, 1.0, START.date(), 1))
        want[symbol] = plain_indicators(high, low, close)
    got = indicators.indicator_table(frame(spark, "candles", rows).repartition(3)).orderBy("symbol_id", "bar_start").collect()
    plain = [row for symbol in want for row in want[symbol]]
    assert len(got) == len(plain)
    for r, row in zip(got, plain):
        assert list(r[2:]) == [None if v is None else pytest.approx(v, abs=1e-9) for v in row]
