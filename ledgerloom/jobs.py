"""Jobs: each reads the landed tables of one folder and returns a DataFrame.

Every job takes ``(spark, folder)`` plus keyword parameters with defaults, so
it can be scheduled as is. Jobs that write (landing, warehouse loads, exports,
streams) write under ``location`` or, when it is not given, a new run folder
below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.defaults import (
    AS_OF,
    BENCH_MEMBERS,
    DIMENSION_CUTOFF,
    LOAD_CUTOFF,
    PAYLOAD_END,
    PAYLOAD_START,
    BENCH_START,
    EXPECTED_RATE,
    SIGNAL_CHANGE,
    TA_END,
    TA_INTERVAL,
    TA_START,
    WEEK_AFTER,
)
from ledgerloom.functions.columns import MONEY, clean_symbol, iso_day
from ledgerloom.functions.plan import running_sum
from ledgerloom.operators import (
    candle_store,
    gains,
    holdings,
    indicators,
    ledger,
    masking,
    odds,
    performance,
    returns,
    statements,
    technical,
    transfers,
)
from ledgerloom.plans import daily_load, ledger_store, warehouse
from ledgerloom.session import run_folder
from ledgerloom.sources import accounts, market, payloads, responses, snapshots, storage
from ledgerloom.sources import activities as act
from ledgerloom.streaming import ingest
from ledgerloom.sources.tables import Landed


def _where(spark: SparkSession, location: str | None, name: str) -> str:
    return location or run_folder(spark, name)


# ---------------------------------------------------------------- activities and ledger


def land_activities(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Clean, ordered activity table written by trade month; rejects go to quarantine."""
    t = Landed(spark, folder)
    return act.land_activities(t.activities, _where(spark, location, "land_activities")).table


def land_activity_responses(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Current activity records from raw responses over overlapping periods. Unusable responses and
    rejected records are written aside under ``location``, with their reasons."""
    raw = Landed(spark, folder).activity_responses
    return responses.land_activity_responses(raw, _where(spark, location, "land_activity_responses")).table


def read_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, de-duplicated activity records with their position in the account (not written)."""
    return act.split_landing(Landed(spark, folder).activities)[0]


def normalize_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Trade records in ledger form, before any pair merge or conversion."""
    return ledger.normalize_trades(Landed(spark, folder).activities)


def dividends_as_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Dividend records in ledger form with quantity 0."""
    return ledger.dividends_as_trades(Landed(spark, folder).activities)


def classify_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Every activity record with its category."""
    return act.classify_activities(Landed(spark, folder).activities)


def trade_ledger(spark: SparkSession, folder: str, as_of=AS_OF, start=None, end=None) -> DataFrame:
    """Trade and dividend ledger in CAD."""
    t = Landed(spark, folder)
    return ledger.trade_ledger(t.activities, t.symbol_pairs, t.fx_rates, as_of, start, end)


def update_ledger(spark: SparkSession, folder: str, cutoff=LOAD_CUTOFF, as_of=AS_OF, location: str | None = None) -> DataFrame:
    """Updates the ledger stored under ``location`` for the accounts with new activities; returns what
    was added or restated. A first run stores what had landed by ``cutoff`` before that."""
    t = Landed(spark, folder)
    where = _where(spark, location, "update_ledger")
    return ledger_store.update_ledger(t.activities, t.symbol_pairs, t.fx_rates, as_of, cutoff, where)


def convert_trades(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Ledger rows converted to CAD at one rate, before any pair merge."""
    t = Landed(spark, folder)
    return ledger.convert_trades(t.activities, t.fx_rates, as_of)


def reconcile_journals(spark: SparkSession, folder: str) -> DataFrame:
    """Journal reconciliation status per account and cross-listed pair."""
    t = Landed(spark, folder)
    return ledger.reconcile_journals(t.activities, t.symbol_pairs)


def merge_cross_listed(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows with reconciled alias trades moved to the canonical listing."""
    t = Landed(spark, folder)
    return ledger.merge_cross_listed(t.activities, t.symbol_pairs)


def mark_prices(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Closing price per symbol used to value holdings at as_of, in CAD."""
    t = Landed(spark, folder)
    return returns.mark_prices(t.candles, t.symbols, t.fx_rates, as_of)


def symbol_returns(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Profit or loss per account and symbol."""
    t = Landed(spark, folder)
    return returns.symbol_returns(t.activities, t.symbol_pairs, t.fx_rates, t.symbols, t.candles, as_of)


def rank_profits(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Symbols per account ranked by profit."""
    return returns.rank_profits(symbol_returns(spark, folder, as_of))


# ---------------------------------------------------------------- holdings and balances


def _holdings(t: Landed) -> DataFrame:
    return holdings.position_snapshot(t.position_snapshots, t.balance_snapshots, t.fx_rates)


def read_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Holdings per account and snapshot day in listing currency."""
    return snapshots.read_positions(Landed(spark, folder).position_snapshots)


def read_balances(spark: SparkSession, folder: str, kind: str = "all", currency: str = "all") -> DataFrame:
    """Balances of all kinds as one long table."""
    return snapshots.read_balances(Landed(spark, folder).balance_snapshots, kind, currency)


def implied_fx_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Rate implied by start-of-day balances per account and day."""
    return holdings.implied_fx_rate(Landed(spark, folder).balance_snapshots)


def daily_exchange_rate(spark: SparkSession, folder: str) -> DataFrame:
    """One rate per date: the median implied rate across accounts."""
    return holdings.daily_exchange_rate(Landed(spark, folder).balance_snapshots)


def open_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Positions still held per account and snapshot day, in listing currency."""
    return holdings.open_positions(Landed(spark, folder).position_snapshots)


def value_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Open holdings valued in CAD."""
    t = Landed(spark, folder)
    return holdings.value_positions(t.position_snapshots, t.fx_rates)


def position_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Daily holdings with one cash row per account and day."""
    return _holdings(Landed(spark, folder))


def daily_value(spark: SparkSession, folder: str) -> DataFrame:
    """Total value per account and day."""
    return holdings.daily_value(_holdings(Landed(spark, folder)))


def portfolio_allocation(spark: SparkSession, folder: str, date=AS_OF, exact: bool = False) -> DataFrame:
    """Holdings and weights on a date or the latest snapshot before it."""
    return holdings.portfolio_allocation(_holdings(Landed(spark, folder)), date, exact)


# ---------------------------------------------------------------- transfers and performance


def _transfers(t: Landed) -> DataFrame:
    return transfers.cumulative_transfers(t.activities)


def cumulative_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Deposits and withdrawals with running net deposits."""
    return _transfers(Landed(spark, folder))


def balance_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and day: cash, market value, equity, implied rate, net deposits."""
    t = Landed(spark, folder)
    return transfers.balance_snapshot(t.balance_snapshots, _transfers(t))


def actual_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Total equity minus net deposits per balance day."""
    return transfers.actual_returns(balance_snapshot(spark, folder))


def recent_balances(spark: SparkSession, folder: str, n: int = 7) -> DataFrame:
    """The latest balance rows per account."""
    return transfers.recent_balances(balance_snapshot(spark, folder), n)


def expected_return(spark: SparkSession, folder: str, as_of=AS_OF, rate: float = EXPECTED_RATE) -> DataFrame:
    """Deposits grown at a simple annual rate."""
    return transfers.expected_return(_transfers(Landed(spark, folder)), as_of, rate)


def account_metrics(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Value, net deposits and net profit per account."""
    t = Landed(spark, folder)
    return performance.account_metrics(holdings.daily_value(_holdings(t)), _transfers(t), as_of)


def trailing_profit(spark: SparkSession, folder: str, as_of=AS_OF, horizons=(365, 30)) -> DataFrame:
    """Change in net profit over the trailing year and month."""
    t = Landed(spark, folder)
    return performance.trailing_profit(holdings.daily_value(_holdings(t)), _transfers(t), as_of, horizons)


def profit_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Daily value minus net deposits."""
    t = Landed(spark, folder)
    return performance.profit_by_date(holdings.daily_value(_holdings(t)), _transfers(t))


def profit_by_position(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Trade cash flows plus held value per symbol, ranked."""
    t = Landed(spark, folder)
    led = ledger.trade_ledger(t.activities, t.symbol_pairs, t.fx_rates, as_of, end=as_of)
    return performance.profit_by_position(led, _holdings(t), as_of)


def weekly_summary(spark: SparkSession, folder: str, as_of=AS_OF, after=WEEK_AFTER) -> DataFrame:
    """Last seven daily totals with counts of new trades and transfers."""
    t = Landed(spark, folder)
    return performance.weekly_summary(holdings.daily_value(_holdings(t)), t.activities, as_of, after)


def dashboard_metrics(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Dashboard figures per account."""
    t = Landed(spark, folder)
    return performance.dashboard_metrics(_holdings(t), _transfers(t), as_of)


def benchmark_index(spark: SparkSession, folder: str, members=BENCH_MEMBERS, start=BENCH_START, end=AS_OF) -> DataFrame:
    """Equal-weight index of rebased member series."""
    return performance.benchmark_index(Landed(spark, folder).candles, members, start, end)


def benchmark_return(spark: SparkSession, folder: str, members=BENCH_MEMBERS, start=BENCH_START, end=AS_OF) -> DataFrame:
    """Profit had every deposit bought the benchmark index."""
    t = Landed(spark, folder)
    index = performance.benchmark_index(t.candles, members, start, end)
    return performance.benchmark_return(_transfers(t), index)


def return_ratios(spark: SparkSession, folder: str, as_of=AS_OF, members=BENCH_MEMBERS, start=BENCH_START) -> DataFrame:
    """Actual and benchmark profit ratios per account."""
    t = Landed(spark, folder)
    tr = _transfers(t)
    actual = transfers.actual_returns(transfers.balance_snapshot(t.balance_snapshots, tr))
    bench = performance.benchmark_return(tr, performance.benchmark_index(t.candles, members, start, as_of))
    return performance.return_ratios(actual, tr, bench, as_of)


def performance_report(spark: SparkSession, folder: str, as_of=AS_OF, members=BENCH_MEMBERS, start=BENCH_START) -> DataFrame:
    """Deposits against expected return, benchmark and actual profit."""
    t = Landed(spark, folder)
    tr = _transfers(t)
    bench = performance.benchmark_return(tr, performance.benchmark_index(t.candles, members, start, as_of))
    return performance.performance_report(t.balance_snapshots, tr, bench, as_of, EXPECTED_RATE)


def realized_gains(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Realized profit, income and what is still held per account and symbol, by average cost."""
    return gains.realized_gains(trade_ledger(spark, folder, as_of, end=as_of))


def money_weighted_return(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Yearly money-weighted return per account at its latest balance."""
    return gains.money_weighted_return(balance_snapshot(spark, folder), cumulative_transfers(spark, folder), as_of)


# ---------------------------------------------------------------- statements and reconciliation


def account_statement(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Monthly money in and out per account and currency. Records without a readable trade date are
    written aside under ``location`` (``undated_records``)."""
    t = Landed(spark, folder)
    undated = t.activities.where(iso_day("trade_date").isNull()).distinct()
    undated.write.mode("overwrite").parquet(f"{_where(spark, location, 'account_statement')}/undated_records")
    return statements.account_statement(t.activities, t.accounts)


def reconcile_holdings(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Reported shares against those that the activity history implies."""
    t = Landed(spark, folder)
    return statements.reconcile_holdings(t.position_snapshots, t.activities, as_of)


def order_fills(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Orders matched with their fills. Unreadable payloads and fills without an order id are written
    aside under ``location`` (``rejected_orders``, ``rejected_executions``, ``unmatched_fills``)."""
    t, where = Landed(spark, folder), _where(spark, location, "order_fills")
    fills, rejected = payloads.parse_executions(t.executions)
    rejected.write.mode("overwrite").parquet(f"{where}/rejected_executions")
    payloads.rejected_orders(t.order_payloads).write.mode("overwrite").parquet(f"{where}/rejected_orders")
    fills.where(F.col("order_id").isNull()).write.mode("overwrite").parquet(f"{where}/unmatched_fills")
    return statements.order_fills(payloads.current_orders(t.order_payloads), fills)


# ---------------------------------------------------------------- price series


def build_candle_store(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Bars of every coarser interval, built from one-minute bars and stored by interval."""
    where = _where(spark, location, "build_candle_store")
    return candle_store.build_candle_store(Landed(spark, folder).minute_bars, where)


def _prepared(spark: SparkSession, folder: str, interval: str, start, end) -> DataFrame:
    return technical.prepare_candles(Landed(spark, folder).candles, interval, start, end)


def read_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Symbol master from the latest snapshot."""
    return market.read_symbols(Landed(spark, folder).symbols)


def read_candles(spark: SparkSession, folder: str, interval: str = TA_INTERVAL) -> DataFrame:
    """Clean bars of one interval."""
    return market.read_candles(Landed(spark, folder).candles, interval)


def prepare_candles(spark: SparkSession, folder: str, interval=TA_INTERVAL, start=TA_START, end=TA_END) -> DataFrame:
    """Bars in range with the open-close midpoint."""
    return _prepared(spark, folder, interval, start, end)


def filter_date_range(spark: SparkSession, folder: str, interval: str = TA_INTERVAL, start="beginning", end="today",
                      closed: str = "neither") -> DataFrame:
    """Bars of one interval whose start lies in a date range (named bounds allowed)."""
    bars = market.read_candles(Landed(spark, folder).candles, interval)
    return technical.filter_date_range(bars, "bar_start", start, end, closed)


def filter_lookback(spark: SparkSession, folder: str, interval: str = "OneWeek", as_of="2025-06-30 16:00:00",
                    years=2, months=0, weeks=0, days=0, hours=0) -> DataFrame:
    """Bars of a trailing look-back window."""
    return technical.filter_lookback(Landed(spark, folder).candles, interval, as_of, years, months, weeks, days, hours)


def big_moves(spark: SparkSession, folder: str, interval=TA_INTERVAL, start=TA_START, end=TA_END, change=SIGNAL_CHANGE) -> DataFrame:
    """Bars with a large intrabar move."""
    return technical.big_moves(_prepared(spark, folder, interval, start, end), change)


def signal_outcomes(spark: SparkSession, folder: str, interval=TA_INTERVAL, start=TA_START, end=TA_END,
                    change=SIGNAL_CHANGE, delta=8) -> DataFrame:
    """Outcome of each big move some days later."""
    return technical.signal_outcomes(_prepared(spark, folder, interval, start, end), change, delta)


def signal_success_rate(spark: SparkSession, folder: str, interval=TA_INTERVAL, start=TA_START, end=TA_END,
                        change=SIGNAL_CHANGE, delta=8) -> DataFrame:
    """Share of successful signals per series."""
    return technical.signal_success_rate(signal_outcomes(spark, folder, interval, start, end, change, delta))


def segment_extrema(spark: SparkSession, folder: str, interval=TA_INTERVAL, start=TA_START, end=TA_END, periods=4) -> DataFrame:
    """Extrema of equal runs of each series."""
    return technical.segment_extrema(_prepared(spark, folder, interval, start, end), periods)


def trendlines(spark: SparkSession, folder: str, interval=TA_INTERVAL, start=TA_START, end=TA_END, periods=4) -> DataFrame:
    """Trend lines through segment maxima and minima."""
    return technical.trendlines(segment_extrema(spark, folder, interval, start, end, periods))


def moving_average(spark: SparkSession, folder: str, interval=TA_INTERVAL, start=TA_START, end=TA_END,
                   column="mid_oc", n=3) -> DataFrame:
    """Trailing mean of the last n bars."""
    return technical.moving_average(_prepared(spark, folder, interval, start, end), column, n)


def ema(spark: SparkSession, folder: str, interval=TA_INTERVAL, start=TA_START, end=TA_END, column="mid_oc", span=10) -> DataFrame:
    """Exponentially weighted moving average."""
    return technical.ema(_prepared(spark, folder, interval, start, end), column, span)


def volume_momentum(spark: SparkSession, folder: str, interval=TA_INTERVAL, start=TA_START, end=TA_END, span=10) -> DataFrame:
    """Scaled volume-weighted momentum."""
    return technical.volume_momentum(_prepared(spark, folder, interval, start, end), span)


def rebase_prices(spark: SparkSession, folder: str, interval=TA_INTERVAL, start=TA_START, end=TA_END) -> DataFrame:
    """Closes as a ratio to the first close in range."""
    return technical.rebase_prices(_prepared(spark, folder, interval, start, end))


def resample_candles(spark: SparkSession, folder: str, source="OneDay", target="OneWeek") -> DataFrame:
    """Coarser bars from finer bars."""
    return technical.resample_candles(Landed(spark, folder).candles, source, target)


def indicator_table(spark: SparkSession, folder: str, interval: str = TA_INTERVAL) -> DataFrame:
    """Bollinger bands, relative strength, slow stochastic and MACD of every bar."""
    return indicators.indicator_table(Landed(spark, folder).candles, interval)


def movement_odds(spark: SparkSession, folder: str, as_of=AS_OF, n: int = 20) -> DataFrame:
    """How often prices are higher a day, week, month, three or four months later."""
    return odds.movement_odds(Landed(spark, folder).candles, as_of, n)


def symbol_correlations(spark: SparkSession, folder: str, start=TA_START, end=TA_END) -> DataFrame:
    """Correlation of the daily returns of every two symbols."""
    return technical.symbol_correlations(_prepared(spark, folder, "OneDay", start, end))


def analyze_symbols(spark: SparkSession, folder: str, start=TA_START, end=TA_END, periods=4, change=-5, delta=8,
                    span=10, span_volume=10) -> DataFrame:
    """Per-bar technical analysis of every series."""
    return technical.analyze_symbols(Landed(spark, folder).candles, start, end, periods, change, delta, span, span_volume)


# ---------------------------------------------------------------- accounts, symbols and payloads


def read_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts with their listing position."""
    return accounts.read_accounts(Landed(spark, folder).accounts)


def read_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Watchlist entries with the typed names read as symbols."""
    return accounts.read_watchlist(Landed(spark, folder).watchlist_entries)


def lookup_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Watchlist names resolved to the symbol master."""
    t = Landed(spark, folder)
    return accounts.lookup_symbols(t.watchlist_entries, t.symbols)


def read_executions(spark: SparkSession, folder: str, start=PAYLOAD_START, end=PAYLOAD_END,
                    location: str | None = None) -> DataFrame:
    """Typed fills within a time range; unreadable payloads are written aside with their row
    and reason under ``location`` (``rejected_executions``)."""
    rejects = f"{_where(spark, location, 'read_executions').rstrip('/')}/rejected_executions"
    return payloads.read_executions(Landed(spark, folder).executions, start, end, rejects)


def read_orders(spark: SparkSession, folder: str, start=PAYLOAD_START, end=PAYLOAD_END, state_filter="All",
                open_states=payloads.OPEN_STATES, order_id=None) -> DataFrame:
    """Current state of each order in a creation range."""
    return payloads.read_orders(Landed(spark, folder).order_payloads, start, end, state_filter, open_states, order_id)


# ---------------------------------------------------------------- storage of flat tables


def _flat_tables(t: Landed, as_of) -> dict[str, DataFrame]:
    tr = transfers.cumulative_transfers(t.activities)
    return {
        "positions": _holdings(t),
        "balances": transfers.balance_snapshot(t.balance_snapshots, tr),
        "trades": ledger.trade_ledger(t.activities, t.symbol_pairs, t.fx_rates, as_of),
        "returns": returns.symbol_returns(t.activities, t.symbol_pairs, t.fx_rates, t.symbols, t.candles, as_of),
        "transfers": tr,
    }


def export_tables(spark: SparkSession, folder: str, as_of=AS_OF, after="2000-01-01", location: str | None = None) -> DataFrame:
    """Append the five flat tables dated after a cut-off; rows appended per table."""
    t = Landed(spark, folder)
    return storage.export_tables(spark, _flat_tables(t, as_of), _where(spark, location, "export_tables"), after)


def load_tables(spark: SparkSession, folder: str, as_of=AS_OF, location: str | None = None) -> DataFrame:
    """Export the flat tables, read them back with their fixed schemas, and summarise each:
    rows and date span as stored."""
    where = _where(spark, location, "load_tables")
    storage.export_tables(spark, _flat_tables(Landed(spark, folder), as_of), where)
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
        .select(F.lit(name).alias("table_name"), "rows", "first_date", "last_date")
        for name, df in storage.load_tables(spark, where).items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def snapshot_tables(spark: SparkSession, folder: str, as_of=AS_OF, location: str | None = None) -> DataFrame:
    """Dated copy of the landed account tables; rows written per table."""
    t = Landed(spark, folder)
    tables = {
        "position_snapshots": t.position_snapshots,
        "balance_snapshots": t.balance_snapshots,
        "activities": t.activities,
    }
    return storage.snapshot_tables(spark, tables, _where(spark, location, "snapshot_tables"), as_of)


# ---------------------------------------------------------------- warehouse


def position_history(spark: SparkSession, folder: str, accounts_=(), as_of=AS_OF, location: str | None = None) -> DataFrame:
    """Daily holdings of chosen accounts (all when empty) up to a date, from the warehouse at ``location``
    or, without one, from the landed tables."""
    if location:
        rows = warehouse.stored_history(spark, location, "positions", accounts_, as_of)
    else:
        rows = warehouse.history_filter(_holdings(Landed(spark, folder)), accounts_, as_of)
    return rows.select("account_id", "date", "symbol", "value")


def trade_history(spark: SparkSession, folder: str, accounts_=(), as_of=AS_OF, location: str | None = None) -> DataFrame:
    """Ledger trades of chosen accounts up to a date, from the warehouse at ``location`` (at the rate of its
    last load) or, without one, from the landed tables."""
    if location:
        rows = warehouse.stored_history(spark, location, "trades", accounts_, as_of)
    else:
        t = Landed(spark, folder)
        led = ledger.trade_ledger(t.activities, t.symbol_pairs, t.fx_rates, as_of, end=as_of)
        rows = warehouse.history_filter(led, accounts_, as_of).withColumn("value", F.col("total_cost"))
    return rows.select("account_id", "response_seq", "item_no", "date", "symbol", "quantity", "value")


def transfer_history(spark: SparkSession, folder: str, accounts_=(), as_of=AS_OF, location: str | None = None) -> DataFrame:
    """Deposits of chosen accounts up to a date with running totals, from the warehouse at ``location`` or,
    without one, from the landed tables."""
    if location:
        rows = warehouse.stored_history(spark, location, "transfers", accounts_, as_of)
        rows = running_sum(rows, ["account_id"], ["date", "response_seq"], ["item_no"], "deposit", "cum_deposit")
        rows = rows.withColumn("cum_deposit", F.col("cum_deposit").cast(MONEY))
    else:
        tr = transfers.cumulative_transfers(Landed(spark, folder).activities)
        rows = warehouse.history_filter(tr, accounts_, as_of).withColumnsRenamed({"added": "deposit", "cumulative": "cum_deposit"})
    return rows.select("account_id", "response_seq", "item_no", "date", "deposit", "cum_deposit")


def upsert_dimensions(spark: SparkSession, folder: str, cutoff=DIMENSION_CUTOFF) -> DataFrame:
    """Symbol and date dimensions with stable ids."""
    t = Landed(spark, folder)
    return warehouse.upsert_dimensions(t.activities, t.position_snapshots, cutoff)


def resolve_fact_keys(spark: SparkSession, folder: str, as_of=AS_OF, cutoff=DIMENSION_CUTOFF,
                      location: str | None = None) -> DataFrame:
    """Trades fact with dimension ids. Rows that do not resolve are written with their
    unresolved key and reason under ``location`` (``rejected_trades``)."""
    t = Landed(spark, folder)
    where = _where(spark, location, "resolve_fact_keys").rstrip("/")
    # The ledger feeds both outputs: computed once, lineage cut.
    led = ledger.trade_ledger(t.activities, t.symbol_pairs, t.fx_rates, as_of, end=as_of).checkpoint(eager=True)
    dims = warehouse.symbol_dimension(t.activities, t.position_snapshots, cutoff)
    facts, rejects = warehouse.resolve_fact_keys(led, dims, t.accounts)
    rejects.write.mode("overwrite").parquet(f"{where}/rejected_trades")
    return facts


def high_water_marks(spark: SparkSession, folder: str, cutoff=LOAD_CUTOFF) -> DataFrame:
    """Latest stored date per account and fact."""
    t = Landed(spark, folder)
    return warehouse.high_water_marks(t.activities, t.position_snapshots, cutoff)


def incremental_rows(spark: SparkSession, folder: str, cutoff=LOAD_CUTOFF, mode: str = "date") -> DataFrame:
    """New activity records to load after a cut-off."""
    return warehouse.incremental_rows(Landed(spark, folder).activities, cutoff, mode)


def append_history(spark: SparkSession, folder: str, cutoff=LOAD_CUTOFF) -> DataFrame:
    """Stored history (a few columns) with newly landed rows appended by name."""
    a = Landed(spark, folder).activities
    cut = F.lit(cutoff).cast("timestamp")
    history = a.where(F.col("landed_at") <= cut).select(
        "account_id", "response_seq", "item_no", "trade_date", "type", "net_amount"
    )
    new = a.where(~(F.col("landed_at") <= cut))
    return warehouse.append_history(history, new).select(
        "account_id", "response_seq", "item_no", "trade_date", "type", "net_amount", "symbol", "quantity"
    )


def check_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Constraint violations per rule in the landed tables."""
    t = Landed(spark, folder)
    return warehouse.check_integrity(
        t.accounts, t.symbols, t.activities, t.position_snapshots, t.balance_snapshots, t.fx_rates
    )


def _landed_by(t: Landed, as_of=None) -> list[DataFrame]:
    tables = [t.position_snapshots, t.balance_snapshots, t.activities]
    return tables if as_of is None else [df.where(F.col("snapshot_date") <= F.lit(as_of).cast("date")) for df in tables]


def _star_input(t: Landed, as_of=None, new: daily_load.NewRecords | None = None) -> warehouse.FlatTables:
    pos, bal, acts = _landed_by(t, as_of)
    all_bal = bal
    if new:
        pos, bal, all_bal, acts = new.positions(pos), new.balances(bal), new.balances_of_dates(bal), new.activities(acts)
    run_as_of = as_of or AS_OF
    names = market.latest_symbols(t.symbols, ["symbol", "description"]).groupBy(clean_symbol("symbol").alias("symbol")).agg(
        F.max_by("description", "symbol_id").alias("name")
    )
    return warehouse.FlatTables(
        positions=holdings.position_snapshot(pos, bal, t.fx_rates),
        trades=ledger.trade_ledger(acts, t.symbol_pairs, t.fx_rates, run_as_of),
        transfers=transfers.cumulative_transfers(acts),
        rates=holdings.daily_exchange_rate(all_bal).select("date", "rate"),
        symbol_names=names,
        as_of=run_as_of if isinstance(run_as_of, dt.date) else dt.date.fromisoformat(str(run_as_of)),
        days=new.days if new else None,
        accounts=new.accounts if new else None,
    )


def _load_new(t: Landed, as_of, location: str) -> dict[str, int]:
    """Takes in what the warehouse has not seen yet; months rewritten per fact, none if nothing is new."""
    new = daily_load.find_new(*_landed_by(t, as_of), t.symbol_pairs, t.fx_rates, as_of, location)
    if new is None:
        return {}
    # The first load takes everything in, so nothing needs to be picked.
    rewritten = warehouse.load_star(t.activities.sparkSession, _star_input(t, as_of, new if new.number else None), location)
    daily_load.note(new, location)
    return rewritten


def load_warehouse(spark: SparkSession, folder: str, as_of=AS_OF, location: str | None = None) -> DataFrame:
    """Daily warehouse load of snapshots up to as_of; returns the stored positions fact. Only accounts and
    days with records that no earlier load has seen are computed."""
    where = _where(spark, location, "load_warehouse")
    _load_new(Landed(spark, folder), as_of, where)
    return warehouse.stored_positions(spark, where)


def migrate_flat_to_star(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Bulk migration of the whole flat history into the star schema; rows per star table."""
    where = _where(spark, location, "migrate_flat_to_star")
    warehouse.load_star(spark, _star_input(Landed(spark, folder)), where)
    star = warehouse.read_star(spark, where)
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n, df in star.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- streaming and masking


def ingest_activity_stream(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Stream the activity files of ``folder`` into the clean table; returns it once all are processed."""
    where = _where(spark, location, "ingest_activity_stream")
    # A landed table is one Parquet file or a folder of them; the pattern finds the files of either.
    source = f"{folder.rstrip('/')}/activities*.parquet"
    return ingest.ingest_activity_stream(spark, source, f"{where}/table", f"{where}/checkpoint")


def mask_numeric(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """Activity records with money columns disguised for demos."""
    recs = Landed(spark, folder).activities.withColumn("trade_day", iso_day("trade_date"))
    recs = recs.withColumn("_day", F.coalesce("trade_day", F.lit("0001-01-01").cast("date")))
    recs = act.records_by_response(recs, "_day")
    masked = masking.mask_numeric(recs, "account_id", ["response_seq", "item_no"], ["_day", "response_seq"],
                                  ["item_no"], seed)
    return masked.drop("_day")
