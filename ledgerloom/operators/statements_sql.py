"""Reference SQL (DuckDB) of the account statement and the reconciliation of holdings."""

from ledgerloom.defaults import AS_OF

_RECORDS = """recs AS (
  SELECT DISTINCT account_id, response_seq, item_no, type, currency, quantity, net_amount,
    nullif(upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')), '') AS symbol,
    CASE WHEN regexp_matches(left(trade_date, 10), '^\\d{4}-\\d{2}-\\d{2}$')
      THEN try_cast(left(trade_date, 10) AS DATE) END AS day
  FROM activities)"""

ACCOUNT_STATEMENT_SQL = f"""WITH {_RECORDS}, months AS (
  SELECT account_id, CAST(date_trunc('month', day) AS DATE) AS month,
    coalesce(currency, CASE WHEN contains(symbol, '.TO') THEN 'CAD' ELSE 'USD' END) AS currency,
    coalesce(sum(net_amount) FILTER (type = 'Trades' AND quantity > 0), 0) AS bought,
    coalesce(sum(net_amount) FILTER (type = 'Trades' AND NOT coalesce(quantity > 0, false)), 0) AS sold,
    coalesce(sum(net_amount) FILTER (type = 'Dividends'), 0) AS dividends,
    coalesce(sum(net_amount) FILTER (type = 'Deposits'), 0) AS deposits,
    coalesce(sum(net_amount) FILTER (type = 'Withdrawals'), 0) AS withdrawals,
    coalesce(sum(net_amount) FILTER (
      type IS NULL OR type NOT IN ('Trades', 'Dividends', 'Deposits', 'Withdrawals')), 0) AS other,
    sum(net_amount) AS net
  FROM recs WHERE day IS NOT NULL GROUP BY ALL)
SELECT m.account_id, month, m.currency, a.number,
  nullif(regexp_replace(a.nickname, '^\\s+|\\s+$', '', 'g'), '') AS name, a.account_type,
  bought, sold, dividends, deposits, withdrawals, other, net,
  sum(net) OVER (PARTITION BY m.account_id, m.currency ORDER BY month) AS balance
FROM months m LEFT JOIN accounts a USING (account_id)"""

RECONCILE_HOLDINGS_SQL = f"""WITH {_RECORDS}, days AS (
  SELECT account_id, max(snapshot_date) AS date FROM position_snapshots
  WHERE snapshot_date <= DATE '{AS_OF}' GROUP BY ALL),
top AS (
  SELECT p.account_id, d.date, max(p.response_seq) AS response_seq
  FROM position_snapshots p JOIN days d ON p.account_id = d.account_id AND p.snapshot_date = d.date GROUP BY ALL),
pos AS (
  SELECT DISTINCT p.account_id, t.date, p.symbol_id, p.symbol, p.open_quantity, p.current_market_value,
    p.current_price, p.average_entry_price
  FROM position_snapshots p JOIN top t
    ON p.account_id = t.account_id AND p.snapshot_date = t.date AND p.response_seq = t.response_seq),
sides AS (
  SELECT account_id, date, nullif(upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')), '') AS symbol,
    open_quantity AS held, 0 AS expected FROM pos
  UNION ALL
  SELECT account_id, date, symbol, 0, quantity FROM recs JOIN days USING (account_id)
  WHERE day <= date AND type IS DISTINCT FROM 'Dividends'),
sums AS (
  SELECT account_id, symbol, date, coalesce(sum(held), 0) AS held, coalesce(sum(expected), 0) AS expected
  FROM sides WHERE symbol IS NOT NULL GROUP BY ALL)
SELECT account_id, symbol, date, held, expected, held - expected AS difference,
  CASE WHEN held = expected THEN 'match' WHEN expected = 0 THEN 'unexplained' WHEN held = 0 THEN 'missing'
    ELSE 'differs' END AS status
FROM sums WHERE held <> 0 OR expected <> 0"""
