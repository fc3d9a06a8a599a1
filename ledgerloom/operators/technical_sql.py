"""Reference SQL (DuckDB dialect) for the price-series operators, with the jobs' default
parameters. The exponential average is a recursive CTE over bar positions, an
independent route from the per-series pandas pass."""

from ledgerloom.defaults import SIGNAL_CHANGE, TA_END, TA_INTERVAL, TA_START

_DAY = (
    "CASE WHEN regexp_matches(substr({c}, 1, 10), '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') "
    "THEN try_cast(substr({c}, 1, 10) AS DATE) END"
)
_LOCAL = (
    "try_cast(replace(regexp_extract({c}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})T(\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?)', 0), "
    "'T', ' ') AS TIMESTAMP)"
)


def _bars(intervals: str) -> str:
    return f"""
bars AS (
  SELECT * FROM candles WHERE interval IN ({intervals})
  QUALIFY row_number() OVER (PARTITION BY symbol_id, interval, start ORDER BY snapshot_date DESC, response_seq DESC) = 1),
prep AS (
  SELECT symbol_id, interval, {_LOCAL.format(c='start')} AS bar_start, open, high, low, close, volume, vwap,
         CAST((open + close) / 2 AS DOUBLE) AS mid_oc
  FROM bars
  WHERE {_DAY.format(c='start')} > DATE '{TA_START}' AND {_DAY.format(c='start')} < DATE '{TA_END}'),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY symbol_id, interval ORDER BY bar_start) AS k,
         count(*) OVER (PARTITION BY symbol_id, interval) AS n
  FROM prep),
"""


def _ema(name: str, source: str, value: str, span: float) -> str:
    alpha = 2.0 / (span + 1.0)
    return f"""
{name}(symbol_id, interval, k, bar_start, y) AS (
  SELECT symbol_id, interval, k, bar_start, CAST({value} AS DOUBLE) FROM {source} WHERE k = 1
  UNION ALL
  SELECT p.symbol_id, p.interval, p.k, p.bar_start,
         CASE WHEN p.{value} IS NULL THEN r.y
              WHEN r.y IS NULL THEN CAST(p.{value} AS DOUBLE)
              ELSE (1 - {alpha!r}) * r.y + {alpha!r} * CAST(p.{value} AS DOUBLE) END
  FROM {name} r JOIN {source} p ON p.symbol_id = r.symbol_id AND p.interval = r.interval AND p.k = r.k + 1),
"""


_ONE = f"'{TA_INTERVAL}'"
_DONE = "done AS (SELECT 1)\n"
_W1 = "WITH RECURSIVE " + _bars(_ONE)

READ_CANDLES_SQL = f"""WITH bars AS (
  SELECT * FROM candles WHERE interval = {_ONE}
  QUALIFY row_number() OVER (PARTITION BY symbol_id, interval, start ORDER BY snapshot_date DESC, response_seq DESC) = 1)
SELECT symbol_id, symbol, {_LOCAL.format(c='start')} AS bar_start, {_LOCAL.format(c='"end"')} AS bar_end,
  open, high, low, close, volume, vwap FROM bars"""

FILTER_DATE_RANGE_SQL = f"""WITH bars AS (
  SELECT * FROM candles WHERE interval = {_ONE}
  QUALIFY row_number() OVER (PARTITION BY symbol_id, interval, start ORDER BY snapshot_date DESC, response_seq DESC) = 1),
b AS (SELECT symbol_id, symbol, {_LOCAL.format(c='start')} AS bar_start, {_LOCAL.format(c='"end"')} AS bar_end,
  open, high, low, close, volume, vwap FROM bars)
SELECT * FROM b
WHERE bar_start > TIMESTAMP '2000-01-01 00:00:00' AND bar_start < CAST(current_date + 1 AS TIMESTAMP)"""

PREPARE_CANDLES_SQL = _W1 + _DONE + "SELECT symbol_id, interval, bar_start, open, high, low, close, volume, vwap, mid_oc FROM prep"

FILTER_LOOKBACK_SQL = f"""WITH bars AS (
  SELECT * FROM candles WHERE interval = 'OneWeek'
  QUALIFY row_number() OVER (PARTITION BY symbol_id, interval, start ORDER BY snapshot_date DESC, response_seq DESC) = 1),
b AS (SELECT symbol_id, {_LOCAL.format(c='start')} AS bar_start, open, high, low, close, volume FROM bars)
SELECT * FROM b
WHERE bar_start >= CAST(CAST(TIMESTAMP '2025-06-30 16:00:00' - INTERVAL 730 DAY AS DATE) AS TIMESTAMP)
  AND bar_start <= TIMESTAMP '2025-06-30 16:00:00'"""

_RATIO = "CASE WHEN open <> 0 THEN CAST({side} AS DOUBLE) / CAST(open AS DOUBLE) END"


def _signals(change: float) -> str:
    side = "low" if change < 0 else "high"
    cmp = "<" if change < 0 else ">"
    return f"""
sig AS (
  SELECT *, {_RATIO.format(side=side)} AS ratio, bar_start + INTERVAL 8 DAY AS target FROM prep
  WHERE {_RATIO.format(side=side)} {cmp} 1 + ({change}) / 100.0),
outcomes AS (
  SELECT s.symbol_id, s.interval, s.bar_start, l.bar_start AS later_start,
    CASE WHEN l.bar_start IS NULL THEN 'pending'
         WHEN {'l.mid_oc > s.mid_oc' if change < 0 else 'l.close > s.close'} THEN 'success' ELSE 'failure' END AS outcome,
    CAST(l.open - s.open AS DOUBLE) AS d_open, CAST(l.high - s.high AS DOUBLE) AS d_high,
    CAST(l.low - s.low AS DOUBLE) AS d_low, CAST(l.close - s.close AS DOUBLE) AS d_close,
    CAST(l.vwap - s.vwap AS DOUBLE) AS d_vwap, CAST(l.volume - s.volume AS BIGINT) AS d_volume,
    CAST(l.mid_oc - s.mid_oc AS DOUBLE) AS d_mid_oc
  FROM sig s ASOF LEFT JOIN prep l
    ON s.symbol_id = l.symbol_id AND s.interval = l.interval AND s.target <= l.bar_start),
"""


BIG_MOVES_SQL = _W1 + _signals(SIGNAL_CHANGE) + _DONE + "SELECT symbol_id, interval, bar_start, open, high, low, close, ratio FROM sig"

SIGNAL_OUTCOMES_SQL = _W1 + _signals(SIGNAL_CHANGE) + _DONE + "SELECT * FROM outcomes"

SIGNAL_SUCCESS_RATE_SQL = _W1 + _signals(SIGNAL_CHANGE) + _DONE + """SELECT symbol_id, interval, count(*) AS signals,
  count(*) FILTER (WHERE outcome = 'success') AS successes, count(*) FILTER (WHERE outcome = 'failure') AS failures,
  count(*) FILTER (WHERE outcome = 'pending') AS pending,
  count(*) FILTER (WHERE outcome = 'success') / count(*) AS success_rate
FROM outcomes GROUP BY symbol_id, interval"""

_SEGMENTS = """
seg AS (
  SELECT *, CAST((k - 1) // (n // 4) AS INTEGER) AS segment FROM numbered
  WHERE n // 4 > 0 AND k - 1 < 4 * (n // 4)),
seg_max AS (
  SELECT symbol_id, interval, segment, bar_start AS max_start, mid_oc AS max_mid FROM seg
  QUALIFY row_number() OVER (PARTITION BY symbol_id, interval, segment ORDER BY mid_oc DESC, k ASC) = 1),
seg_min AS (
  SELECT symbol_id, interval, segment, bar_start AS min_start, mid_oc AS min_mid FROM seg
  QUALIFY row_number() OVER (PARTITION BY symbol_id, interval, segment ORDER BY mid_oc ASC, k ASC) = 1),
extrema AS (
  SELECT a.symbol_id, a.interval, a.segment, a.max_start, a.max_mid, b.min_start, b.min_mid
  FROM seg_max a JOIN seg_min b USING (symbol_id, interval, segment)),
"""

SEGMENT_EXTREMA_SQL = _W1 + _SEGMENTS + _DONE + "SELECT symbol_id, interval, segment, max_start, max_mid, min_start, min_mid FROM extrema"

TRENDLINES_SQL = _W1 + _SEGMENTS + """
pts AS (
  SELECT symbol_id, interval, segment, 'max' AS side, epoch(max_start) / 86400.0 AS x, max_mid AS y FROM extrema
  UNION ALL
  SELECT symbol_id, interval, segment, 'min', epoch(min_start) / 86400.0, min_mid FROM extrema),
fit AS (
  SELECT symbol_id, interval, side,
    CASE WHEN count(DISTINCT x) >= 2 THEN regr_slope(y, x) END AS slope,
    CASE WHEN count(DISTINCT x) >= 2 THEN regr_intercept(y, x) END AS intercept,
    arg_min(x, segment) AS x0, arg_max(x, segment) AS x1
  FROM pts GROUP BY symbol_id, interval, side)
SELECT symbol_id, interval, side, slope, intercept, slope * x0 + intercept AS fitted_first, slope * x1 + intercept AS fitted_last
FROM fit"""

MOVING_AVERAGE_SQL = _W1 + _DONE + """SELECT symbol_id, interval, bar_start,
  CASE WHEN k > 3 THEN avg(mid_oc) OVER (PARTITION BY symbol_id, interval ORDER BY bar_start ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS ma
FROM numbered"""

EMA_SQL = _W1 + _ema("ema_r", "numbered", "mid_oc", 10) + _DONE + "SELECT symbol_id, interval, bar_start, y AS ema FROM ema_r"

VOLUME_MOMENTUM_SQL = _W1 + """
with_ma AS (
  SELECT *, CASE WHEN k > 3 THEN avg(mid_oc) OVER (PARTITION BY symbol_id, interval ORDER BY bar_start
                                              ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS m
  FROM numbered),
""" + _ema("ema_m", "with_ma", "m", 10) + """
raw AS (
  SELECT e.symbol_id, e.interval, e.bar_start,
         (e.y - lag(e.y) OVER (PARTITION BY e.symbol_id, e.interval ORDER BY e.k)) * CAST(w.volume AS DOUBLE) AS raw
  FROM ema_m e JOIN with_ma w USING (symbol_id, interval, k)),
"""  + _DONE + """SELECT symbol_id, interval, bar_start,
  CASE WHEN max(abs(raw)) OVER (PARTITION BY symbol_id, interval) <> 0
       THEN raw / max(abs(raw)) OVER (PARTITION BY symbol_id, interval) END AS momentum
FROM raw"""

REBASE_PRICES_SQL = _W1 + _DONE + """SELECT symbol_id, interval, bar_start,
  CASE WHEN first_value(close) OVER w <> 0 THEN CAST(close AS DOUBLE) / CAST(first_value(close) OVER w AS DOUBLE) END AS rebased
FROM prep WINDOW w AS (PARTITION BY symbol_id, interval ORDER BY bar_start)"""

RESAMPLE_CANDLES_SQL = f"""WITH bars AS (
  SELECT * FROM candles WHERE interval = 'OneDay'
  QUALIFY row_number() OVER (PARTITION BY symbol_id, interval, start ORDER BY snapshot_date DESC, response_seq DESC) = 1),
b AS (SELECT symbol_id, {_LOCAL.format(c='start')} AS bar_start, open, high, low, close, volume, vwap FROM bars)
SELECT symbol_id, CAST(date_trunc('week', bar_start) AS TIMESTAMP) AS bar_start,
  arg_min(open, bar_start) AS open, max(high) AS high, min(low) AS low, arg_max(close, bar_start) AS close,
  CAST(sum(volume) AS BIGINT) AS volume,
  CASE WHEN sum(volume) FILTER (WHERE vwap IS NOT NULL) <> 0
       THEN sum(vwap * CAST(volume AS DOUBLE)) FILTER (WHERE vwap IS NOT NULL)
            / CAST(sum(volume) FILTER (WHERE vwap IS NOT NULL) AS DOUBLE) END AS vwap,
  count(*) AS bars
FROM b GROUP BY symbol_id, date_trunc('week', bar_start)"""

ANALYZE_SYMBOLS_SQL = "WITH RECURSIVE " + _bars("'OneHour', 'OneDay', 'OneWeek'") + _SEGMENTS + _signals(-5) + _ema(
    "ema_mid", "numbered", "mid_oc", 10
) + _ema("ema_vol", "numbered", "volume", 10) + _DONE + """SELECT b.symbol_id, b.interval, b.bar_start, b.mid_oc,
  coalesce(b.bar_start = mx.max_start, false) AS is_segment_max,
  coalesce(b.bar_start = mn.min_start, false) AS is_segment_min,
  coalesce(CASE WHEN b.open <> 0 THEN CAST(b.low AS DOUBLE) / CAST(b.open AS DOUBLE) END < 1 + (-5) / 100.0, false) AS is_signal,
  o.outcome, em.y AS ema_mid, ev.y AS ema_volume
FROM numbered b
LEFT JOIN seg s ON s.symbol_id = b.symbol_id AND s.interval = b.interval AND s.k = b.k
LEFT JOIN seg_max mx ON mx.symbol_id = b.symbol_id AND mx.interval = b.interval AND mx.segment = s.segment
LEFT JOIN seg_min mn ON mn.symbol_id = b.symbol_id AND mn.interval = b.interval AND mn.segment = s.segment
LEFT JOIN outcomes o ON o.symbol_id = b.symbol_id AND o.interval = b.interval AND o.bar_start = b.bar_start
JOIN ema_mid em ON em.symbol_id = b.symbol_id AND em.interval = b.interval AND em.k = b.k
JOIN ema_vol ev ON ev.symbol_id = b.symbol_id AND ev.interval = b.interval AND ev.k = b.k"""
