"""Reference SQL (DuckDB dialect) for holdings, transfers and performance, over the landed
tables registered as views under their own names, with the jobs' default parameters.
The as-of lookups use DuckDB's ASOF joins, a different route from the Spark plans."""

from ledgerloom.defaults import AS_OF, BENCH_MEMBERS, BENCH_START, EXPECTED_RATE, WEEK_AFTER
from ledgerloom.operators.ledger_sql import LEDGER_PARTS

_DAY = (
    "CASE WHEN regexp_matches(substr({c}, 1, 10), '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') "
    "THEN try_cast(substr({c}, 1, 10) AS DATE) END"
)
_AS_OF = f"DATE '{AS_OF}'"

SNAPSHOT_PARTS = """
pos_rows AS (
  SELECT DISTINCT account_id, snapshot_date, response_seq, symbol_id, symbol, open_quantity,
         current_market_value, current_price, average_entry_price FROM position_snapshots),
pos AS (
  SELECT * FROM pos_rows
  QUALIFY response_seq = max(response_seq) OVER (PARTITION BY account_id, snapshot_date)),
bal_rows AS (
  SELECT DISTINCT account_id, snapshot_date, response_seq, kind, item_no, currency, cash, market_value, total_equity
  FROM balance_snapshots),
bal AS (
  SELECT * FROM bal_rows
  QUALIFY response_seq = max(response_seq) OVER (PARTITION BY account_id, snapshot_date)),
fx_day AS (
  SELECT rate_date, max_by(cad_per_usd, published_at) AS rate
  FROM fx_rates WHERE cad_per_usd IS NOT NULL GROUP BY rate_date),
implied AS (
  SELECT account_id, snapshot_date AS date,
         CASE WHEN usd <> 0 THEN CAST(cad AS DOUBLE) / CAST(usd AS DOUBLE) END AS rate
  FROM (SELECT account_id, snapshot_date,
               max(cash) FILTER (WHERE item_no = 0) AS cad, max(cash) FILTER (WHERE item_no = 1) AS usd
        FROM bal WHERE kind = 'sodCombinedBalances' GROUP BY account_id, snapshot_date)),
vp AS (
  SELECT p.account_id, p.snapshot_date AS date, p.symbol,
         CAST(CASE WHEN contains(p.symbol, '.TO') THEN p.current_market_value
                   ELSE round(p.current_market_value * r.rate, 4) END AS DECIMAL(18,4)) AS value
  FROM pos p ASOF LEFT JOIN fx_day r ON p.snapshot_date >= r.rate_date
  WHERE p.current_market_value > 0),
ps AS (
  SELECT * FROM vp
  UNION ALL
  SELECT account_id, snapshot_date AS date, 'cash' AS symbol, cash AS value
  FROM bal WHERE kind = 'combinedBalances' AND item_no = 0),
dv AS (SELECT account_id, date, CAST(sum(value) AS DECIMAL(18,4)) AS value FROM ps GROUP BY account_id, date),
"""

TRANSFER_PARTS = f"""
tr_rows AS (
  SELECT DISTINCT account_id, response_seq, item_no, trade_date, net_amount
  FROM activities WHERE type IN ('Deposits', 'Withdrawals')),
tr_dated AS (SELECT account_id, response_seq, item_no, {_DAY.format(c='trade_date')} AS date, net_amount AS added FROM tr_rows),
tr AS (
  SELECT *, CAST(sum(added) OVER (PARTITION BY account_id ORDER BY date ASC NULLS FIRST, response_seq, item_no
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,4)) AS cumulative
  FROM tr_dated),
eod AS (
  SELECT account_id, date, cumulative FROM tr WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id, date ORDER BY response_seq DESC, item_no DESC) = 1),
bs AS (
  SELECT d.account_id, d.date, i.rate AS exchange_rate, CAST(coalesce(e.cumulative, 0) AS DECIMAL(18,4)) AS cumulative,
         c.cash, c.market_value, c.total_equity
  FROM (SELECT DISTINCT account_id, snapshot_date AS date FROM bal) d
  LEFT JOIN (SELECT account_id, snapshot_date AS date, cash, market_value, total_equity
             FROM bal WHERE kind = 'combinedBalances' AND item_no = 0) c
         ON d.account_id = c.account_id AND d.date = c.date
  LEFT JOIN implied i ON d.account_id = i.account_id AND d.date = i.date
  ASOF LEFT JOIN eod e ON d.account_id = e.account_id AND d.date >= e.date),
closing_rows AS (
  SELECT account_id, date, CAST(sum(added) AS DECIMAL(18,4)) AS added FROM (
    SELECT account_id, date, added FROM tr WHERE date IS NOT NULL AND date <= {_AS_OF}
    UNION ALL
    SELECT DISTINCT account_id, {_AS_OF} AS date, 0 AS added FROM tr WHERE date IS NOT NULL AND date <= {_AS_OF})
  GROUP BY account_id, date),
expected AS (
  SELECT account_id, date, added, cumulative,
         sum(term) OVER (PARTITION BY account_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS expected
  FROM (
    SELECT *, {EXPECTED_RATE} / 365.0 * datediff('day', lag(date) OVER w, date)
              * CAST(lag(cumulative) OVER w AS DOUBLE) AS term
    FROM (SELECT *, CAST(sum(added) OVER (PARTITION BY account_id ORDER BY date) AS DECIMAL(18,4)) AS cumulative
          FROM closing_rows)
    WINDOW w AS (PARTITION BY account_id ORDER BY date))),
"""

_MEMBERS = ", ".join(f"'{m}'" for m in BENCH_MEMBERS)
_MEMBER_ROWS = ", ".join(f"('{m}')" for m in BENCH_MEMBERS)

BENCHMARK_PARTS = f"""
day_bars_all AS (
  SELECT * FROM candles WHERE interval = 'OneDay'
  QUALIFY row_number() OVER (PARTITION BY symbol_id, interval, start ORDER BY snapshot_date DESC, response_seq DESC) = 1),
member_bars AS (
  SELECT symbol AS member, {_DAY.format(c='start')} AS date, close, CAST(substr(start, 1, 26) AS TIMESTAMP) AS bar_start
  FROM day_bars_all WHERE symbol IN ({_MEMBERS})),
member_close AS (
  SELECT member, date, max_by(close, bar_start) AS close FROM member_bars
  WHERE date >= DATE '{BENCH_START}' AND date <= {_AS_OF} GROUP BY member, date),
rebased AS (
  SELECT member, date,
    CASE WHEN first_value(close) OVER (PARTITION BY member ORDER BY date) <> 0
         THEN CAST(close AS DOUBLE) / CAST(first_value(close) OVER (PARTITION BY member ORDER BY date) AS DOUBLE) END AS value
  FROM member_close),
idx AS (
  SELECT g.date, avg(r.value) AS "index"
  FROM (SELECT d.date, m.member FROM (SELECT DISTINCT date FROM member_close WHERE member = '{BENCH_MEMBERS[0]}') d
        CROSS JOIN (VALUES {_MEMBER_ROWS}) m(member)) g
  ASOF LEFT JOIN rebased r ON g.member = r.member AND g.date >= r.date
  GROUP BY g.date),
tr_day AS (SELECT account_id, date, sum(added) AS a FROM tr WHERE date IS NOT NULL GROUP BY account_id, date),
counted AS (
  SELECT t.account_id, i.date, sum(CAST(t.a AS DOUBLE) / i."index") AS units, sum(CAST(t.a AS DOUBLE)) AS paid
  FROM tr_day t ASOF JOIN idx i ON t.date <= i.date
  GROUP BY t.account_id, i.date),
bench AS (
  SELECT account_id, date,
    "index" * sum(coalesce(units, 0)) OVER w - sum(coalesce(paid, 0)) OVER w AS profit
  FROM (SELECT s.account_id, i.date, i."index", c.units, c.paid
        FROM (SELECT account_id, min(date) AS f FROM counted GROUP BY account_id) s
        JOIN idx i ON i.date >= s.f
        LEFT JOIN counted c ON c.account_id = s.account_id AND c.date = i.date)
  WINDOW w AS (PARTITION BY account_id ORDER BY date ROWS UNBOUNDED PRECEDING)),
"""

METRIC_PARTS = f"""
book AS (SELECT account_id, max_by(value, date) AS book_value FROM dv WHERE date <= {_AS_OF} GROUP BY account_id),
init AS (SELECT account_id, CAST(sum(added) AS DECIMAL(18,4)) AS init_value FROM tr WHERE date <= {_AS_OF} GROUP BY account_id),
metrics AS (
  SELECT coalesce(b.account_id, i.account_id) AS account_id, b.book_value,
         CAST(coalesce(i.init_value, 0) AS DECIMAL(18,4)) AS init_value,
         CAST(b.book_value - coalesce(i.init_value, 0) AS DECIMAL(18,4)) AS net_profit
  FROM book b FULL OUTER JOIN init i ON b.account_id = i.account_id),
probes AS (
  SELECT f.account_id, h.days, greatest({_AS_OF} - h.days, f.first_date) AS from_date
  FROM (SELECT account_id, min(date) AS first_date FROM dv WHERE date <= {_AS_OF} GROUP BY account_id) f
  CROSS JOIN (VALUES (365), (30)) h(days)),
trail AS (
  SELECT p.account_id, CAST(p.days AS INTEGER) AS days, p.from_date,
         CAST(m.net_profit - (v.value - coalesce((SELECT sum(t.added) FROM tr t
                                                  WHERE t.account_id = p.account_id AND t.date <= p.from_date), 0))
              AS DECIMAL(18,4)) AS change
  FROM probes p
  ASOF LEFT JOIN dv v ON p.account_id = v.account_id AND p.from_date >= v.date
  LEFT JOIN metrics m ON m.account_id = p.account_id),
alloc AS (
  SELECT ps.account_id, ps.date, ps.symbol, ps.value,
         CASE WHEN sum(ps.value) OVER (PARTITION BY ps.account_id) <> 0
              THEN 100.0 * CAST(ps.value AS DOUBLE) / CAST(sum(ps.value) OVER (PARTITION BY ps.account_id) AS DOUBLE) END AS weight
  FROM ps JOIN (SELECT account_id, max(date) AS d FROM ps WHERE date <= {_AS_OF} GROUP BY account_id) l
    ON ps.account_id = l.account_id AND ps.date = l.d),
"""

_W = "WITH " + SNAPSHOT_PARTS
_DONE = "done AS (SELECT 1)\n"

READ_POSITIONS_SQL = _W + _DONE + """SELECT account_id, snapshot_date, symbol_id, symbol, open_quantity,
  current_market_value, current_price, average_entry_price FROM pos"""

READ_BALANCES_SQL = _W + _DONE + "SELECT account_id, snapshot_date, kind, currency, cash, market_value, total_equity FROM bal"

IMPLIED_FX_RATE_SQL = _W + _DONE + "SELECT account_id, date, rate FROM implied"

DAILY_EXCHANGE_RATE_SQL = _W + _DONE + """SELECT date, median(rate) AS rate, count(rate) AS accounts
FROM implied WHERE rate IS NOT NULL GROUP BY date"""

VALUE_POSITIONS_SQL = _W + _DONE + "SELECT account_id, date, symbol, value FROM vp"

POSITION_SNAPSHOT_SQL = _W + _DONE + "SELECT account_id, date, symbol, value FROM ps"

DAILY_VALUE_SQL = _W + _DONE + "SELECT account_id, date, value FROM dv"

POSITION_HISTORY_SQL = _W + _DONE + f"SELECT account_id, date, symbol, value FROM ps WHERE date <= {_AS_OF}"

_WT = "WITH " + SNAPSHOT_PARTS + TRANSFER_PARTS

CUMULATIVE_TRANSFERS_SQL = _WT + _DONE + "SELECT account_id, response_seq, item_no, date, added, cumulative FROM tr"

TRANSFER_HISTORY_SQL = _WT + _DONE + f"""SELECT account_id, response_seq, item_no, date, added AS deposit,
  cumulative AS cum_deposit FROM tr WHERE date <= {_AS_OF}"""

BALANCE_SNAPSHOT_SQL = _WT + _DONE + "SELECT * FROM bs"

ACTUAL_RETURNS_SQL = _WT + _DONE + """SELECT account_id, date, total_equity, cumulative,
  CAST(total_equity - cumulative AS DECIMAL(18,4)) AS profit FROM bs"""

RECENT_BALANCES_SQL = _WT + _DONE + """SELECT * FROM bs
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY date DESC) <= 7"""

EXPECTED_RETURN_SQL = _WT + _DONE + "SELECT * FROM expected"

PROFIT_BY_DATE_SQL = _WT + _DONE + """SELECT v.account_id, v.date, v.value, e.cumulative AS deposits,
  CAST(v.value - e.cumulative AS DECIMAL(18,4)) AS profit
FROM dv v ASOF JOIN eod e ON v.account_id = e.account_id AND v.date >= e.date"""

_WM = "WITH " + SNAPSHOT_PARTS + TRANSFER_PARTS + METRIC_PARTS

ACCOUNT_METRICS_SQL = _WM + _DONE + "SELECT * FROM metrics"

TRAILING_PROFIT_SQL = _WM + _DONE + "SELECT * FROM trail"

PORTFOLIO_ALLOCATION_SQL = _WM + _DONE + "SELECT * FROM alloc"

DASHBOARD_METRICS_SQL = _WM + _DONE + """SELECT m.account_id, m.book_value, m.init_value, m.net_profit,
  (SELECT max(change) FROM trail t WHERE t.account_id = m.account_id AND t.days = 365) AS change_365,
  (SELECT max(change) FROM trail t WHERE t.account_id = m.account_id AND t.days = 30) AS change_30,
  CAST(coalesce((SELECT count(*) FROM alloc a WHERE a.account_id = m.account_id AND a.symbol <> 'cash'), 0) AS BIGINT) AS holdings
FROM metrics m"""

WEEKLY_SUMMARY_SQL = _WT + _DONE + f"""SELECT r.account_id, r.date, CAST(round_even(r.value, 2) AS DECIMAL(18,2)) AS total,
  CAST(coalesce(c.nt, 0) AS BIGINT) AS new_trades, CAST(coalesce(c.ntr, 0) AS BIGINT) AS new_transfers
FROM (SELECT * FROM dv WHERE date <= {_AS_OF}
      QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY date DESC) <= 7) r
LEFT JOIN (
  SELECT account_id, count(*) FILTER (WHERE type IN ('Trades', 'Dividends')) AS nt,
         count(*) FILTER (WHERE type IN ('Deposits', 'Withdrawals')) AS ntr
  FROM (SELECT DISTINCT account_id, response_seq, item_no, type, {_DAY.format(c='trade_date')} AS d
        FROM activities WHERE type IN ('Trades', 'Dividends', 'Deposits', 'Withdrawals'))
  WHERE d > DATE '{WEEK_AFTER}' AND d <= {_AS_OF}
  GROUP BY account_id) c ON r.account_id = c.account_id"""

_WB = "WITH " + SNAPSHOT_PARTS + TRANSFER_PARTS + BENCHMARK_PARTS

BENCHMARK_INDEX_SQL = _WB + _DONE + 'SELECT date, "index" FROM idx'

BENCHMARK_RETURN_SQL = _WB + _DONE + "SELECT account_id, date, profit FROM bench"

RETURN_RATIOS_SQL = _WB + _DONE + f"""SELECT t.account_id,
  CASE WHEN t.peak <> 0 THEN CAST(a.profit AS DOUBLE) / CAST(t.peak AS DOUBLE) END AS actual_ratio,
  CASE WHEN t.last <> 0 THEN b.profit / CAST(t.last AS DOUBLE) END AS benchmark_ratio
FROM (SELECT account_id, max(cumulative) AS peak,
             arg_max(cumulative, date::VARCHAR || lpad(response_seq::VARCHAR, 20, '0') || lpad(item_no::VARCHAR, 10, '0')) AS last
      FROM tr WHERE date <= {_AS_OF} GROUP BY account_id) t
LEFT JOIN (SELECT account_id, max_by(CAST(total_equity - cumulative AS DECIMAL(18,4)), date) AS profit
           FROM bs WHERE date <= {_AS_OF} GROUP BY account_id) a ON a.account_id = t.account_id
LEFT JOIN (SELECT account_id, max_by(profit, date) AS profit FROM bench WHERE date <= {_AS_OF} GROUP BY account_id) b
  ON b.account_id = t.account_id"""

PERFORMANCE_REPORT_SQL = _WB + _DONE + f"""SELECT x.account_id, x.date, x.added, x.cumulative, x.expected,
  x.benchmark_profit, x.actual_profit,
  CASE WHEN x.date = {_AS_OF} AND k.peak <> 0 THEN CAST(x.actual_profit AS DOUBLE) / CAST(k.peak AS DOUBLE) END AS actual_ratio,
  CASE WHEN x.date = {_AS_OF} AND x.cumulative <> 0
       THEN x.benchmark_profit / CAST(x.cumulative AS DOUBLE) END AS benchmark_ratio
FROM (
  SELECT e.*, b.profit AS benchmark_profit, CAST(q.total_equity - e.cumulative AS DECIMAL(18,4)) AS actual_profit
  FROM expected e
  ASOF LEFT JOIN bench b ON e.account_id = b.account_id AND e.date >= b.date
  ASOF LEFT JOIN (SELECT account_id, snapshot_date AS date, max(total_equity) AS total_equity
                  FROM bal WHERE kind = 'combinedBalances' AND currency = 'CAD' GROUP BY account_id, snapshot_date) q
    ON e.account_id = q.account_id AND e.date >= q.date) x
JOIN (SELECT account_id, max(cumulative) AS peak FROM tr WHERE date <= {_AS_OF} GROUP BY account_id) k USING (account_id)"""

PROFIT_BY_POSITION_SQL = "WITH " + LEDGER_PARTS + SNAPSHOT_PARTS + f"""
flows AS (SELECT account_id, symbol, sum(total_cost) AS cost FROM ledger_all WHERE date <= {_AS_OF} GROUP BY account_id, symbol),
latest AS (SELECT account_id, max(date) AS d FROM ps WHERE date <= {_AS_OF} GROUP BY account_id),
held AS (SELECT ps.account_id, ps.symbol, sum(ps.value) AS held FROM ps JOIN latest l ON ps.account_id = l.account_id AND ps.date = l.d
         GROUP BY ps.account_id, ps.symbol),
both_parts AS (
  SELECT coalesce(f.account_id, h.account_id) AS account_id, coalesce(f.symbol, h.symbol) AS symbol,
         CAST(CASE WHEN f.account_id IS NOT NULL THEN f.cost ELSE 0 END + coalesce(h.held, 0) AS DECIMAL(18,4)) AS profit
  FROM flows f FULL OUTER JOIN held h ON f.account_id = h.account_id AND f.symbol = h.symbol)
SELECT account_id, symbol, profit,
  CAST(row_number() OVER (PARTITION BY account_id ORDER BY profit DESC NULLS LAST, symbol ASC NULLS FIRST) AS INTEGER) AS rank
FROM both_parts WHERE symbol IS NULL OR symbol <> 'cash'"""

TRADE_HISTORY_SQL = "WITH " + LEDGER_PARTS + _DONE + f"""SELECT account_id, response_seq, item_no, date, symbol, quantity,
  total_cost AS value FROM ledger_all WHERE date <= {_AS_OF}"""
