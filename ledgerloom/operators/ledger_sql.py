"""Reference SQL (DuckDB dialect) for the ledger and returns operators, over the landed
tables registered as views under their own names, with the jobs' default parameters.
Tests run both engines and compare the rows."""

from ledgerloom.defaults import AS_OF

# Shared pieces: record de-duplication, text clean-up and the rate in force at as_of.
_RECORDS = """
recs AS (SELECT DISTINCT * FROM activities),
"""

_CLEAN = "nullif(upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')), '')"
_DAY = (
    "CASE WHEN regexp_matches(substr({c}, 1, 10), '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') "
    "THEN try_cast(substr({c}, 1, 10) AS DATE) END"
)

_RATE_AT = f"""
daily_rate AS (
  SELECT rate_date, max_by(cad_per_usd, published_at) AS rate
  FROM fx_rates WHERE cad_per_usd IS NOT NULL GROUP BY rate_date),
run_rate AS (SELECT max_by(rate, rate_date) AS rate FROM daily_rate WHERE rate_date <= DATE '{AS_OF}'),
"""

_LEDGER = f"""
led0 AS (
  SELECT account_id, response_seq, item_no, type,
         {_DAY.format(c='trade_date')} AS date,
         {_CLEAN.format(c='symbol')} AS symbol,
         CAST(CASE WHEN type = 'Dividends' THEN 0 ELSE quantity END AS DECIMAL(18,4)) AS quantity,
         net_amount AS total_cost, currency AS given_currency
  FROM recs WHERE type IN ('Trades', 'Dividends')),
led AS (
  SELECT * EXCLUDE (given_currency),
         coalesce(given_currency, CASE WHEN contains(symbol, '.TO') THEN 'CAD' ELSE 'USD' END) AS currency
  FROM led0),
"""

_RECONCILE = f"""
sym_recs AS (SELECT account_id, type, currency, quantity, {_CLEAN.format(c='symbol')} AS symbol FROM recs),
recon AS (
  SELECT s.account_id, p.alias_symbol, p.canonical_symbol, p.pair_rate,
    CAST(coalesce(sum(CASE WHEN s.type = 'Other' AND s.symbol = p.alias_symbol AND s.currency = 'USD'
                      THEN s.quantity END), 0) AS DECIMAL(18,4)) AS u,
    CAST(coalesce(sum(CASE WHEN s.type = 'Other' AND s.symbol = p.canonical_symbol AND s.currency = 'CAD'
                      THEN s.quantity END), 0) AS DECIMAL(18,4)) AS c,
    CAST(coalesce(sum(CASE WHEN s.type = 'Trades' AND s.symbol = p.alias_symbol
                      THEN s.quantity END), 0) AS DECIMAL(18,4)) AS q
  FROM sym_recs s JOIN symbol_pairs p ON s.symbol = p.alias_symbol OR s.symbol = p.canonical_symbol
  GROUP BY s.account_id, p.alias_symbol, p.canonical_symbol, p.pair_rate),
status AS (
  SELECT *, CASE WHEN u + c = 0 AND c = q THEN 'matched'
                 WHEN abs(c) < abs(q) THEN 'unconverted' ELSE 'partial' END AS status
  FROM recon),
"""

_MERGED = """
merged AS (
  SELECT l.account_id, l.response_seq, l.item_no, l.date,
    CASE WHEN st.status IN ('matched', 'partial') THEN st.canonical_symbol ELSE l.symbol END AS symbol,
    l.quantity,
    CAST(CASE WHEN st.status IN ('matched', 'partial') THEN round(l.total_cost * st.pair_rate, 4)
         ELSE l.total_cost END AS DECIMAL(18,4)) AS total_cost,
    CASE WHEN st.status IN ('matched', 'partial') THEN 'CAD' ELSE l.currency END AS currency
  FROM led l LEFT JOIN status st ON l.account_id = st.account_id AND l.symbol = st.alias_symbol),
ledger_all AS (
  SELECT account_id, response_seq, item_no, date, symbol, quantity,
    CAST(CASE WHEN currency = 'USD' THEN round(total_cost * (SELECT rate FROM run_rate), 4)
         ELSE total_cost END AS DECIMAL(18,4)) AS total_cost
  FROM merged),
"""

LEDGER_PARTS = _RECORDS + _RATE_AT + _LEDGER + _RECONCILE + _MERGED
_LEDGER_CTES = "WITH " + LEDGER_PARTS

TRADE_LEDGER_SQL = _LEDGER_CTES + "done AS (SELECT 1)\nSELECT * FROM ledger_all"

_LEDGER_FORM = "SELECT account_id, response_seq, item_no, date, symbol, quantity, total_cost, currency FROM led"

NORMALIZE_TRADES_SQL = "WITH " + _RECORDS + _LEDGER + "done AS (SELECT 1)\n" + _LEDGER_FORM + " WHERE type = 'Trades'"

DIVIDENDS_AS_TRADES_SQL = "WITH " + _RECORDS + _LEDGER + "done AS (SELECT 1)\n" + _LEDGER_FORM + " WHERE type = 'Dividends'"

CONVERT_TRADES_SQL = (
    "WITH " + _RECORDS + _RATE_AT + _LEDGER + """
done AS (SELECT 1)
SELECT account_id, response_seq, item_no, date, symbol, quantity,
  CAST(CASE WHEN currency = 'USD' THEN round(total_cost * (SELECT rate FROM run_rate), 4)
       ELSE total_cost END AS DECIMAL(18,4)) AS total_cost,
  'CAD' AS currency
FROM led"""
)

RECONCILE_JOURNALS_SQL = (
    "WITH " + _RECORDS + _RECONCILE + "done AS (SELECT 1)\n"
    "SELECT account_id, alias_symbol, canonical_symbol, u, c, q, status FROM status"
)

MERGE_CROSS_LISTED_SQL = (
    "WITH " + _RECORDS + _LEDGER + _RECONCILE + """
merged AS (
  SELECT l.account_id, l.response_seq, l.item_no,
    CASE WHEN st.status IN ('matched', 'partial') THEN st.canonical_symbol ELSE l.symbol END AS symbol,
    CASE WHEN st.status IN ('matched', 'partial') THEN 'CAD' ELSE l.currency END AS currency,
    l.quantity,
    CAST(CASE WHEN st.status IN ('matched', 'partial') THEN round(l.total_cost * st.pair_rate, 4)
         ELSE l.total_cost END AS DECIMAL(18,4)) AS total_cost
  FROM led l LEFT JOIN status st ON l.account_id = st.account_id AND l.symbol = st.alias_symbol)
SELECT * FROM merged"""
)

_MARKS = f"""
sym_latest AS (SELECT * FROM symbols QUALIFY row_number() OVER (PARTITION BY symbol_id ORDER BY snapshot_date DESC) = 1),
day_bars AS (
  SELECT * FROM candles WHERE interval = 'OneDay'
  QUALIFY row_number() OVER (PARTITION BY symbol_id, interval, start
                             ORDER BY snapshot_date DESC, response_seq DESC) = 1),
day_bars_before AS (
  SELECT *, CAST(substr(start, 1, 26) AS TIMESTAMP) AS bar_start FROM day_bars
  WHERE {_DAY.format(c='start')} < DATE '{AS_OF}'),
"""

MARK_PRICES_SQL = "WITH " + _RATE_AT + _MARKS + """
last_close AS (SELECT symbol_id, max_by(close, bar_start) AS close FROM day_bars_before GROUP BY symbol_id)
SELECT s.symbol_id, s.symbol,
  CAST(round(CASE WHEN coalesce(s.currency, CASE WHEN contains(s.symbol, '.TO') THEN 'CAD' ELSE 'USD' END) = 'USD'
             THEN coalesce(l.close, s.prev_day_close_price) * (SELECT rate FROM run_rate)
             ELSE coalesce(l.close, s.prev_day_close_price) END, 4) AS DECIMAL(18,4)) AS mark
FROM sym_latest s LEFT JOIN last_close l USING (symbol_id)"""

SYMBOL_RETURNS_SQL = _LEDGER_CTES + _MARKS.replace("WITH ", "") + f"""
close_by_text AS (
  SELECT {_CLEAN.format(c='symbol')} AS symbol, max_by(close, bar_start) AS close FROM day_bars_before GROUP BY 1),
master_by_text AS (
  SELECT {_CLEAN.format(c='symbol')} AS symbol,
         max_by(currency, (snapshot_date, symbol_id)) AS currency,
         max_by(prev_day_close_price, (snapshot_date, symbol_id)) AS prev
  FROM sym_latest GROUP BY 1),
marks AS (
  SELECT coalesce(c.symbol, m.symbol) AS symbol, m.currency, coalesce(c.close, m.prev) AS mark
  FROM close_by_text c FULL OUTER JOIN master_by_text m ON c.symbol = m.symbol),
marks_cad AS (
  SELECT symbol, CAST(mark AS DECIMAL(12,4)) AS mark,
    CAST(CASE WHEN coalesce(currency, CASE WHEN contains(symbol, '.TO') THEN 'CAD' ELSE 'USD' END) = 'USD'
         THEN (SELECT rate FROM run_rate) ELSE 1 END AS DECIMAL(12,8)) AS factor
  FROM marks),
per_symbol AS (
  SELECT account_id, symbol, sum(quantity) AS q, sum(total_cost) AS c, max(date) AS last_date
  FROM ledger_all WHERE date <= DATE '{AS_OF}' - INTERVAL 1 DAY
  GROUP BY account_id, symbol)
SELECT p.account_id, p.symbol, CAST(max(p.last_date) OVER (PARTITION BY p.account_id) AS DATE) AS date,
  CAST(CASE WHEN q > 0 THEN q END AS DECIMAL(18,4)) AS quantity,
  CAST(round(CASE WHEN q > 0 THEN CAST(c AS DECIMAL(20,4)) + CAST(q AS DECIMAL(38,4)) * m.mark * m.factor ELSE c END, 4) AS DECIMAL(18,4)) AS net_profit,
  CASE WHEN q > 0 THEN 'open' WHEN q = 0 THEN 'closed' ELSE 'assumed_split' END AS status
FROM per_symbol p LEFT JOIN marks_cad m ON p.symbol = m.symbol"""

RANK_PROFITS_SQL = f"""
WITH r AS ({SYMBOL_RETURNS_SQL})
SELECT account_id, symbol,
  CAST(row_number() OVER (PARTITION BY account_id ORDER BY net_profit DESC NULLS LAST, symbol ASC NULLS FIRST) AS INTEGER) AS rank,
  net_profit, CASE WHEN status = 'open' THEN net_profit END AS open_profit
FROM r"""
