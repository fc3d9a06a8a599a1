"""Technical analysis of price series, every series at once.

A series is ``(symbol_id, interval)`` ordered by ``bar_start``. Windows are
partitioned by series; a series is bounded by its time span (one bar per
interval), so no window partition grows with the number of symbols or accounts.
Recursive averages are built from steps of one month each; everything is
built-in Spark expressions.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import days_since_epoch, to_double
from ledgerloom.functions.correlation import correlate_blocks
from ledgerloom.functions.plan import asof_forward, materialized
from ledgerloom.functions.recursion import decaying_mean, recursive_columns
from ledgerloom.sources.market import INTERVALS, candle_bars, read_candles

SERIES = ["symbol_id", "interval"]
#: Symbols whose returns one task compares with as many others, on average.
BLOCK_SYMBOLS = 500
TARGETS = {"OneDay": "day", "OneWeek": "week", "OneMonth": "month", "OneYear": "year"}


def _series_window(*order) -> Window:
    return Window.partitionBy(*SERIES).orderBy(*(order or ("bar_start",)))


def prepare_bars(candles: DataFrame, start, end, intervals=None) -> DataFrame:
    """Distinct bars with start < bar date < end (both excluded) and mid_oc = (open + close) / 2."""
    bars = candle_bars(candles, intervals).where(
        (F.col("bar_day") > F.lit(start).cast("date")) & (F.col("bar_day") < F.lit(end).cast("date"))
    )
    return bars.select(
        "symbol_id", "interval", "bar_start", "open", "high", "low", "close", "volume", "vwap",
        to_double((F.col("open") + F.col("close")) / 2).alias("mid_oc"),
    )


def prepare_candles(candles: DataFrame, interval: str, start, end) -> DataFrame:
    """Bars of one interval strictly inside (start, end), with the open-close midpoint."""
    if interval not in INTERVALS:
        raise ValueError(f"interval must be one of {INTERVALS}")
    return prepare_bars(candles, start, end, [interval])


# Named range bounds: when account history starts, a bound before any data, and next midnight.
NAMED_BOUNDS = {"creation": dt.datetime(2018, 1, 1), "beginning": dt.datetime(2000, 1, 1)}
CLOSED = ("both", "neither", "left", "right")


def range_bound(value) -> dt.datetime:
    """A bound as a local timestamp: a named bound ('creation', 'beginning', 'today' = the
    next midnight), a date (its midnight) or a date-time."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time())
    text = str(value).strip()
    if text == "today":
        return dt.datetime.combine(dt.date.today() + dt.timedelta(days=1), dt.time())
    if text in NAMED_BOUNDS:
        return NAMED_BOUNDS[text]
    return dt.datetime.fromisoformat(text)


def filter_date_range(df: DataFrame, column: str, start="creation", end="today", closed: str = "neither") -> DataFrame:
    """Rows whose ``column`` lies between ``start`` and ``end``; ``closed`` says which bounds
    are included (the candle analysis excludes both). The bounds are literals, so the
    filter reaches the scan."""
    if closed not in CLOSED:
        raise ValueError(f"closed must be one of {CLOSED}")
    lo = F.lit(range_bound(start)).cast("timestamp_ntz")
    hi = F.lit(range_bound(end)).cast("timestamp_ntz")
    c = F.col(column).cast("timestamp_ntz")
    above = c >= lo if closed in ("both", "left") else c > lo
    below = c <= hi if closed in ("both", "right") else c < hi
    return df.where(above & below)


def filter_lookback(
    candles: DataFrame, interval: str, as_of, years=0, months=0, weeks=0, days=0, hours=0
) -> DataFrame:
    """Bars from the midnight of (as_of - look-back) to as_of, both included. A year counts
    365 days and a month 30."""
    as_of = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    back = dt.timedelta(days=years * 365 + months * 30 + weeks * 7 + days, hours=hours)
    window_start = dt.datetime.combine((as_of - back).date(), dt.time())
    bars = read_candles(candles, interval)
    ts = F.col("bar_start")
    bars = bars.where((ts >= F.lit(window_start).cast("timestamp_ntz")) & (ts <= F.lit(as_of).cast("timestamp_ntz")))
    return bars.select("symbol_id", "bar_start", "open", "high", "low", "close", "volume")


def _move_ratio(change: float):
    if change == 0:
        raise ValueError("change must be nonzero")
    side = "low" if change < 0 else "high"
    ratio = F.when(F.col("open") != 0, to_double(side) / to_double("open"))
    keep = ratio < (1 + change / 100.0) if change < 0 else ratio > (1 + change / 100.0)
    return ratio, keep


def big_moves(prepared: DataFrame, change: float) -> DataFrame:
    """Bars whose low (change < 0) or high (change > 0) over the open passes 1 + change/100."""
    ratio, keep = _move_ratio(change)
    moved = prepared.withColumn("ratio", ratio).where(keep)
    return moved.select("symbol_id", "interval", "bar_start", "open", "high", "low", "close", "ratio")


def signal_outcomes(prepared: DataFrame, change: float, delta_days: int = 8) -> DataFrame:
    """For each big move, the first bar of its series on or after bar_start + delta days:
    success if the midpoint rose (after a drop) or the close rose (after a jump), failure
    otherwise, pending if there is no such bar. Differences are later minus signal."""
    ratio, keep = _move_ratio(change)
    fields = ["open", "high", "low", "close", "vwap", "volume", "mid_oc"]
    signals = prepared.withColumn("_ratio", ratio).where(keep).withColumn(
        "_target", F.col("bar_start") + F.make_dt_interval(F.lit(delta_days))
    )
    later = prepared.select(*SERIES, F.col("bar_start").alias("later_start"), *[F.col(f).alias(f"l_{f}") for f in fields])
    matched = _forward_bar(signals, later)
    compared = F.col("l_mid_oc") > F.col("mid_oc") if change < 0 else F.col("l_close") > F.col("close")
    outcome = F.when(F.col("later_start").isNull(), "pending").when(compared, "success").otherwise("failure")

    def diff(f):
        d = F.col(f"l_{f}") - F.col(f)
        return d.cast("long" if f == "volume" else "double").alias(f"d_{f}")

    return matched.select(*SERIES, "bar_start", "later_start", outcome.alias("outcome"), *[diff(f) for f in fields])


def _forward_bar(signals: DataFrame, later: DataFrame) -> DataFrame:
    values = [c for c in later.columns if c not in SERIES]
    return asof_forward(signals, later, SERIES, "_target", "later_start", values)


def signal_success_rate(outcomes: DataFrame) -> DataFrame:
    """Per series with signals: counts by outcome and successes / all signals (pending included)."""
    g = outcomes.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("signals"),
        F.count_if(F.col("outcome") == "success").alias("successes"),
        F.count_if(F.col("outcome") == "failure").alias("failures"),
        F.count_if(F.col("outcome") == "pending").alias("pending"),
    )
    return g.withColumn("success_rate", F.col("successes") / F.col("signals"))


def _segmented(prepared: DataFrame, periods: int) -> DataFrame:
    if periods < 1:
        raise ValueError("periods must be positive")
    i = F.row_number().over(_series_window()) - 1
    n = F.count(F.lit(1)).over(Window.partitionBy(*SERIES))
    bars = prepared.withColumn("_i", i).withColumn("_n", n)
    t = F.floor(F.col("_n") / periods)
    bars = bars.withColumn("_t", t)
    in_segment = (F.col("_t") > 0) & (F.col("_i") < periods * F.col("_t"))
    return bars.withColumn("segment", F.when(in_segment, F.floor(F.col("_i") / F.col("_t")).cast("int")))


def segment_extrema(prepared: DataFrame, periods: int = 4) -> DataFrame:
    """Each series cut into ``periods`` runs of floor(n / periods) bars (remainder dropped):
    the largest and smallest midpoint of each run and the first bar reaching each."""
    bars = _segmented(prepared, periods).where(F.col("segment").isNotNull())
    return bars.groupBy(*SERIES, "segment").agg(
        F.max_by("bar_start", F.struct(F.col("mid_oc"), -F.col("_i"))).alias("max_start"),
        F.max("mid_oc").alias("max_mid"),
        F.min_by("bar_start", F.struct(F.col("mid_oc"), F.col("_i"))).alias("min_start"),
        F.min("mid_oc").alias("min_mid"),
    )


def trendlines(extrema: DataFrame) -> DataFrame:
    """Least-squares lines of segment maxima and minima against days since 1970 (with the
    time of day as a fraction): slope, intercept and the fitted first and last values."""
    points = extrema.select(
        *SERIES, "segment",
        F.explode(F.array(
            F.struct(F.lit("max").alias("side"), days_since_epoch("max_start").alias("x"), F.col("max_mid").alias("y")),
            F.struct(F.lit("min").alias("side"), days_since_epoch("min_start").alias("x"), F.col("min_mid").alias("y")),
        )).alias("p"),
    ).select(*SERIES, "segment", "p.side", "p.x", "p.y")
    fit = points.groupBy(*SERIES, "side").agg(
        F.regr_slope("y", "x").alias("_slope"),
        F.regr_intercept("y", "x").alias("_intercept"),
        F.count_distinct("x").alias("_nx"),
        F.min_by("x", "segment").alias("_x0"),
        F.max_by("x", "segment").alias("_x1"),
    )
    ok = F.col("_nx") >= 2
    slope = F.when(ok, F.col("_slope"))
    intercept = F.when(ok, F.col("_intercept"))
    return fit.select(
        *SERIES, "side", slope.alias("slope"), intercept.alias("intercept"),
        (slope * F.col("_x0") + intercept).alias("fitted_first"),
        (slope * F.col("_x1") + intercept).alias("fitted_last"),
    )


def _moving_mean(column, n: int):
    if n < 1:
        raise ValueError("n must be positive")
    k = F.row_number().over(_series_window())
    mean = F.avg(to_double(column)).over(_series_window().rowsBetween(1 - n, 0))
    return F.when(k > n, mean)


def moving_average(prepared: DataFrame, column: str = "mid_oc", n: int = 3) -> DataFrame:
    """Mean of the last ``n`` bars; the first ``n`` bars of each series are null."""
    if column not in ("mid_oc", "close", "volume"):
        raise ValueError("column must be mid_oc, close or volume")
    return prepared.select(*SERIES, "bar_start", _moving_mean(column, n).alias("ma"))


def ewm_columns(df: DataFrame, specs: Mapping[str, tuple[str, float]], keep=()) -> DataFrame:
    """Exponentially weighted means per series: ``specs`` maps an output column to
    (input column, span). y0 = first non-null x; then y = (1 - a) y + a x with a = 2 / (span + 1);
    a null x keeps the previous y. A series is averaged month by month."""
    columns = list(dict.fromkeys([*keep, *[c for c, _ in specs.values()]]))
    steps = {out: decaying_mean(to_double(column), span) for out, (column, span) in specs.items()}
    found = recursive_columns(df.select(*SERIES, "bar_start", *columns), SERIES, F.trunc("bar_start", "month"), "bar_start", steps)
    return found.select(*SERIES, "bar_start", *keep, *specs)


def ema(prepared: DataFrame, column: str = "mid_oc", span: float = 10) -> DataFrame:
    """Recursive exponentially weighted average of ``column`` per series."""
    if column not in ("mid_oc", "volume"):
        raise ValueError("column must be mid_oc or volume")
    return ewm_columns(prepared, {"ema": (column, span)})


def volume_momentum(prepared: DataFrame, span: float = 10) -> DataFrame:
    """EMA of the 3-bar moving midpoint, its first difference times volume, scaled by the
    series' largest absolute value (so it looks ahead); first defined at the fifth bar."""
    m = prepared.select(*SERIES, "bar_start", "volume", _moving_mean("mid_oc", 3).alias("m"))
    e = ewm_columns(m, {"e": ("m", span)}, keep=["volume"])
    raw = (F.col("e") - F.lag("e").over(_series_window())) * to_double("volume")
    e = e.withColumn("raw", raw)
    scale = F.max(F.abs("raw")).over(Window.partitionBy(*SERIES))
    return e.select(*SERIES, "bar_start", F.when(scale != 0, F.col("raw") / scale).alias("momentum"))


def rebase_prices(prepared: DataFrame) -> DataFrame:
    """Close over the series' first close in range; null if that close is 0."""
    first = F.first("close").over(_series_window())
    rebased = F.when(first != 0, to_double("close") / to_double(first))
    return prepared.select(*SERIES, "bar_start", rebased.alias("rebased"))


def symbol_correlations(prepared: DataFrame) -> DataFrame:
    """For every two symbols with returns on common dates: how many, and the Pearson correlation of the
    returns over them; null for a single date or if either symbol's returns are all equal. A return is
    close / previous close - 1. Symbols are dealt into blocks of a bounded size and each task compares two
    blocks, so series are shuffled, a few times each, and pairs are not."""
    previous = to_double(F.lag("close").over(_series_window()))
    returns = prepared.select(
        "symbol_id", F.unix_date(F.to_date("bar_start")).alias("date"),
        F.when(previous != 0, to_double("close") / previous - 1).alias("x"),
    ).where("symbol_id is not null and date is not null and x is not null")
    series = returns.groupBy("symbol_id").agg(F.collect_list(F.struct("date", "x")).alias("_s"))
    series = materialized(series.select("symbol_id", "_s.date", "_s.x"), "daily_returns")
    blocks = max(1, math.ceil(series.count() / BLOCK_SYMBOLS))
    series = series.withColumn("block", F.pmod(F.xxhash64("symbol_id"), F.lit(blocks)))
    first = series.select("*", F.explode(F.sequence("block", F.lit(blocks - 1).cast("long"))).alias("other_block"))
    second = series.withColumnRenamed("block", "other_block").select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), "other_block")).alias("block")
    )
    pair = ["block", "other_block"]
    found = first.groupBy(*pair).cogroup(second.groupBy(*pair)).applyInPandas(
        correlate_blocks, "symbol_id long, other_id long, days long, correlation double"
    )
    # Stored, as a mere count of the rows would leave out columns that the comparison reads.
    return materialized(found, "correlations")


def resample_candles(candles: DataFrame, source: str = "OneDay", target: str = "OneWeek") -> DataFrame:
    """Coarser bars from finer ones: first open, max high, min low, last close, summed volume,
    volume-weighted VWAP (bars with a VWAP only), per calendar day, Monday week, month or year."""
    if source not in ("OneHour", "OneDay"):
        raise ValueError("source must be OneHour or OneDay")
    if target not in TARGETS:
        raise ValueError(f"target must be one of {tuple(TARGETS)}")
    bars = read_candles(candles, source)
    day = F.to_date("bar_start")
    period = day if target == "OneDay" else F.trunc(day, TARGETS[target])
    bars = bars.withColumn("_period", period.cast("timestamp_ntz"))
    has_vwap = F.col("vwap").isNotNull()
    vw_volume = F.sum(F.when(has_vwap, F.col("volume")))
    vw_value = F.sum(F.when(has_vwap, F.col("vwap") * F.col("volume").cast("double")))
    out = bars.groupBy("symbol_id", "_period").agg(
        F.min_by("open", "bar_start").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "bar_start").alias("close"),
        F.sum("volume").alias("volume"),
        F.when(vw_volume != 0, vw_value / vw_volume.cast("double")).alias("vwap"),
        F.count(F.lit(1)).alias("bars"),
    )
    return out.select("symbol_id", F.col("_period").alias("bar_start"), "open", "high", "low", "close", "volume", "vwap", "bars")


def analyze_symbols(
    candles: DataFrame, start, end, periods: int = 4, change: float = -5, delta_days: int = 8,
    span: float = 10, span_volume: float = 10,
) -> DataFrame:
    """One row per bar of every series in (start, end): segment extrema flags, big-move
    signals with their outcome, and EMAs of the midpoint and the volume."""
    bars = prepare_bars(candles, start, end)
    seg = _segmented(bars, periods)
    w_seg = Window.partitionBy(*SERIES, "segment")
    first_max = F.max_by("_i", F.struct(F.col("mid_oc"), -F.col("_i"))).over(w_seg)
    first_min = F.min_by("_i", F.struct(F.col("mid_oc"), F.col("_i"))).over(w_seg)
    in_seg = F.col("segment").isNotNull()
    ratio, keep = _move_ratio(change)
    flagged = seg.select(
        *SERIES, "bar_start", "mid_oc",
        (in_seg & (F.col("_i") == first_max)).alias("is_segment_max"),
        (in_seg & (F.col("_i") == first_min)).alias("is_segment_min"),
        F.coalesce(keep, F.lit(False)).alias("is_signal"),
    )
    outcomes = signal_outcomes(bars, change, delta_days).select(*SERIES, "bar_start", "outcome")
    smooth = ewm_columns(bars, {"ema_mid": ("mid_oc", span), "ema_volume": ("volume", span_volume)})
    out = flagged.join(outcomes, [*SERIES, "bar_start"], "left").join(smooth, [*SERIES, "bar_start"], "inner")
    return out.select(
        *SERIES, "bar_start", "mid_oc", "is_segment_max", "is_segment_min", "is_signal", "outcome", "ema_mid", "ema_volume"
    )
