"""Reference SQL (DuckDB dialect) for the scans, landing and warehouse-support queries,
over the landed tables registered as views under their own names, with the jobs'
default parameters."""

from ledgerloom.defaults import AS_OF, DIMENSION_CUTOFF, LOAD_CUTOFF, PAYLOAD_END, PAYLOAD_START
from ledgerloom.operators.holdings_sql import SNAPSHOT_PARTS, TRANSFER_PARTS
from ledgerloom.operators.ledger_sql import LEDGER_PARTS, SYMBOL_RETURNS_SQL

_CLEAN = "nullif(upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')), '')"
_DAY = (
    "CASE WHEN regexp_matches(substr({c}, 1, 10), '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') "
    "THEN try_cast(substr({c}, 1, 10) AS DATE) END"
)
_LOCAL = (
    "try_cast(replace(regexp_extract({c}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})T(\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?)', 0), "
    "'T', ' ') AS TIMESTAMP)"
)
_CUTOFF = f"TIMESTAMPTZ '{LOAD_CUTOFF}'"

READ_ACCOUNTS_SQL = """SELECT account_id,
  CAST(row_number() OVER (ORDER BY number, account_id) - 1 AS INTEGER) AS account_index,
  number, account_type, nullif(regexp_replace(nickname, '^\\s+|\\s+$', '', 'g'), '') AS nickname, status, opened_on
FROM accounts"""

_SYM_LATEST = "sym_latest AS (SELECT * FROM symbols QUALIFY row_number() OVER (PARTITION BY symbol_id ORDER BY snapshot_date DESC) = 1)"

READ_SYMBOLS_SQL = f"""WITH {_SYM_LATEST}
SELECT symbol_id, symbol, description,
  coalesce(currency, CASE WHEN contains(symbol, '.TO') OR ends_with(symbol, '.V') THEN 'CAD' ELSE 'USD' END) AS currency,
  prev_day_close_price
FROM sym_latest"""

READ_WATCHLIST_SQL = f"""SELECT account_id, list_name, entry_no, symbol_text, {_CLEAN.format(c='symbol_text')} AS symbol
FROM watchlist_entries"""

LOOKUP_SYMBOLS_SQL = f"""WITH {_SYM_LATEST}
SELECT w.account_id, w.list_name, w.entry_no, s.symbol_id, s.symbol, s.currency, s.prev_day_close_price
FROM watchlist_entries w JOIN sym_latest s ON {_CLEAN.format(c='w.symbol_text')} = {_CLEAN.format(c='s.symbol')}"""


def _json(field: str, typ: str) -> str:
    return f"try_cast(json_extract_string(payload, '$.{field}') AS {typ})"


READ_EXECUTIONS_SQL = f"""WITH rows AS (SELECT DISTINCT * FROM executions),
fills AS (
  SELECT {_json('id', 'BIGINT')} AS execution_id, account_id, {_json('orderId', 'BIGINT')} AS order_id,
    json_extract_string(payload, '$.symbol') AS symbol, {_json('symbolId', 'BIGINT')} AS symbol_id,
    {_json('quantity', 'DECIMAL(18,4)')} AS quantity, json_extract_string(payload, '$.side') AS side,
    {_json('price', 'DECIMAL(18,4)')} AS price, {_json('commission', 'DECIMAL(18,4)')} AS commission,
    {_LOCAL.format(c="json_extract_string(payload, '$.timestamp')")} AS executed_at,
    json_extract_string(payload, '$.venue') AS venue, response_seq
  FROM rows WHERE json_valid(payload))
SELECT * EXCLUDE (response_seq) FROM fills
WHERE execution_id IS NOT NULL AND executed_at IS NOT NULL
  AND executed_at >= TIMESTAMP '{PAYLOAD_START}' AND executed_at < TIMESTAMP '{PAYLOAD_END}'
QUALIFY row_number() OVER (PARTITION BY execution_id ORDER BY response_seq DESC) = 1"""

READ_ORDERS_SQL = f"""WITH o AS (
  SELECT {_json('id', 'BIGINT')} AS order_id, account_id, json_extract_string(payload, '$.symbol') AS symbol,
    {_json('symbolId', 'BIGINT')} AS symbol_id, json_extract_string(payload, '$.side') AS side,
    json_extract_string(payload, '$.orderType') AS order_type,
    {_json('totalQuantity', 'DECIMAL(18,4)')} AS total_quantity, {_json('filledQuantity', 'DECIMAL(18,4)')} AS filled_quantity,
    {_json('limitPrice', 'DECIMAL(18,4)')} AS limit_price, json_extract_string(payload, '$.state') AS state,
    {_LOCAL.format(c="json_extract_string(payload, '$.creationTime')")} AS created_at,
    {_LOCAL.format(c="json_extract_string(payload, '$.updateTime')")} AS updated_at, response_seq
  FROM order_payloads WHERE json_valid(payload)),
cur AS (
  SELECT * FROM o WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, response_seq DESC) = 1)
SELECT * EXCLUDE (response_seq) FROM cur
WHERE created_at >= TIMESTAMP '{PAYLOAD_START}' AND created_at < TIMESTAMP '{PAYLOAD_END}'"""

_RECS = f"""recs AS (
  SELECT DISTINCT * FROM activities),
clean AS (
  SELECT *, {_DAY.format(c='trade_date')} AS trade_day, {_CLEAN.format(c='symbol')} AS clean_symbol FROM recs),
"""

CLASSIFY_ACTIVITIES_SQL = "WITH " + _RECS + """done AS (SELECT 1)
SELECT account_id, response_seq, item_no, trade_day, type,
  CASE type WHEN 'Trades' THEN 'trade' WHEN 'Dividends' THEN 'dividend' WHEN 'Other' THEN 'journal'
            WHEN 'Deposits' THEN 'transfer' WHEN 'Withdrawals' THEN 'transfer' ELSE 'ignored' END AS category
FROM clean"""

LAND_ACTIVITIES_SQL = "WITH " + _RECS + """done AS (SELECT 1)
SELECT account_id, response_seq, item_no,
  row_number() OVER (PARTITION BY account_id ORDER BY trade_day, response_seq, item_no) AS seq,
  trade_day, type, action, clean_symbol AS symbol, symbol_id, currency, quantity, price, commission, net_amount, landed_at
FROM clean WHERE trade_day IS NOT NULL AND type IS NOT NULL"""

INGEST_ACTIVITY_STREAM_SQL = "WITH " + _RECS + """done AS (SELECT 1)
SELECT account_id, response_seq, item_no, trade_day, type, action, clean_symbol AS symbol, symbol_id, currency,
  quantity, net_amount, landed_at
FROM clean WHERE trade_day IS NOT NULL AND type IS NOT NULL"""

CHECK_INTEGRITY_SQL = """SELECT * FROM (VALUES
  ('activities_unknown_account',
   (SELECT count(*) FROM activities a WHERE a.account_id NOT IN (SELECT account_id FROM accounts))),
  ('activities_unknown_symbol',
   (SELECT count(*) FROM activities a WHERE a.symbol_id <> 0 AND a.symbol_id NOT IN (SELECT symbol_id FROM symbols))),
  ('activities_repeated',
   (SELECT count(*) - count(DISTINCT (response_seq, item_no)) FROM activities)),
  ('activities_null_currency', (SELECT count(*) FROM activities WHERE currency IS NULL)),
  ('positions_unknown_symbol',
   (SELECT count(*) FROM position_snapshots p WHERE p.symbol_id NOT IN (SELECT symbol_id FROM symbols))),
  ('positions_null_value', (SELECT count(*) FROM position_snapshots WHERE current_market_value IS NULL)),
  ('balances_zero_usd_sod_cash',
   (SELECT count(*) FROM balance_snapshots WHERE kind = 'sodCombinedBalances' AND item_no = 1 AND cash = 0)),
  ('fx_null_rate', (SELECT count(*) FROM fx_rates WHERE cad_per_usd IS NULL)),
  ('fx_repeated_date', (SELECT count(*) - count(DISTINCT rate_date) FROM fx_rates)),
  ('symbols_null_close', (SELECT count(*) FROM symbols WHERE prev_day_close_price IS NULL))
) t(rule, violations)"""

UPSERT_DIMENSIONS_SQL = f"""WITH seen AS (
  SELECT {_CLEAN.format(c='symbol')} AS symbol, snapshot_date FROM activities WHERE type IN ('Trades', 'Dividends')
  UNION ALL SELECT {_CLEAN.format(c='symbol')}, snapshot_date FROM position_snapshots
  UNION ALL SELECT 'cash', min(snapshot_date) FROM position_snapshots),
first_seen AS (SELECT symbol, min(snapshot_date) AS f FROM seen WHERE symbol IS NOT NULL GROUP BY symbol),
early AS (SELECT symbol, row_number() OVER (ORDER BY symbol) AS id FROM first_seen WHERE f <= DATE '{DIMENSION_CUTOFF}'),
late AS (SELECT symbol, (SELECT count(*) FROM early) + row_number() OVER (ORDER BY symbol) AS id
         FROM first_seen WHERE NOT (f <= DATE '{DIMENSION_CUTOFF}')),
days AS (
  SELECT {_DAY.format(c='trade_date')} AS d FROM activities
  UNION SELECT snapshot_date FROM activities
  UNION SELECT snapshot_date FROM position_snapshots)
SELECT 'symbol' AS kind, symbol AS value, CAST(id AS BIGINT) AS id FROM early
UNION ALL SELECT 'symbol', symbol, CAST(id AS BIGINT) FROM late
UNION ALL SELECT 'date', strftime(d, '%Y-%m-%d'), CAST(strftime(d, '%Y%m%d') AS BIGINT) FROM days WHERE d IS NOT NULL"""

HIGH_WATER_MARKS_SQL = f"""WITH stored AS (
  SELECT account_id, type, {_DAY.format(c='trade_date')} AS d FROM activities WHERE landed_at <= {_CUTOFF})
SELECT account_id, 'trades' AS fact, max(d) AS max_date FROM stored
WHERE type IN ('Trades', 'Dividends') AND d IS NOT NULL GROUP BY account_id
UNION ALL
SELECT account_id, 'transfers', max(d) FROM stored
WHERE type IN ('Deposits', 'Withdrawals') AND d IS NOT NULL GROUP BY account_id
UNION ALL
SELECT account_id, 'positions', max(snapshot_date) FROM position_snapshots
WHERE snapshot_date <= CAST({_CUTOFF} AS DATE) GROUP BY account_id"""

INCREMENTAL_ROWS_SQL = f"""WITH recs AS (
  SELECT DISTINCT account_id, response_seq, item_no, trade_date, type, landed_at FROM activities),
r AS (SELECT *, {_DAY.format(c='trade_date')} AS trade_day FROM recs),
marks AS (SELECT account_id, max(trade_day) AS mark FROM r WHERE landed_at <= {_CUTOFF} GROUP BY account_id)
SELECT r.account_id, r.response_seq, r.item_no, r.trade_day, r.type
FROM r LEFT JOIN marks m ON r.account_id = m.account_id
WHERE NOT (r.landed_at <= {_CUTOFF}) AND (m.mark IS NULL OR r.trade_day > m.mark)"""

APPEND_HISTORY_SQL = f"""SELECT account_id, response_seq, item_no, trade_date, type, net_amount,
  CASE WHEN landed_at <= {_CUTOFF} THEN NULL ELSE symbol END AS symbol,
  CASE WHEN landed_at <= {_CUTOFF} THEN NULL ELSE quantity END AS quantity
FROM activities"""

_AS_OF = f"DATE '{AS_OF}'"

LOAD_WAREHOUSE_SQL = "WITH " + SNAPSHOT_PARTS.replace(
    "FROM position_snapshots)", f"FROM position_snapshots WHERE snapshot_date <= {_AS_OF})"
).replace(
    "FROM balance_snapshots)", f"FROM balance_snapshots WHERE snapshot_date <= {_AS_OF})"
) + "done AS (SELECT 1)\nSELECT account_id, date, symbol, value FROM ps"

SNAPSHOT_TABLES_SQL = """SELECT 'position_snapshots' AS table_name, count(*) AS row_count FROM position_snapshots
UNION ALL SELECT 'balance_snapshots', count(*) FROM balance_snapshots
UNION ALL SELECT 'activities', count(*) FROM activities"""

EXPORT_TABLES_SQL = "WITH " + LEDGER_PARTS + SNAPSHOT_PARTS + TRANSFER_PARTS + f"""
returns_rows AS ({SYMBOL_RETURNS_SQL})
SELECT 'positions' AS table_name, count(*) AS rows_appended FROM ps WHERE date > DATE '2000-01-01'
UNION ALL SELECT 'balances', count(*) FROM bs WHERE date > DATE '2000-01-01'
UNION ALL SELECT 'trades', count(*) FROM ledger_all WHERE date > DATE '2000-01-01'
UNION ALL SELECT 'returns', count(*) FROM returns_rows WHERE date > DATE '2000-01-01'
UNION ALL SELECT 'transfers', count(*) FROM tr WHERE date > DATE '2000-01-01'"""
