"""Index of the reference SQL kept beside each operator module.

Each constant is DuckDB SQL over the landed tables (registered as views under
their own names) with the jobs' default parameters; tests compare the Spark
jobs with it row by row.
"""

from __future__ import annotations

from ledgerloom.operators import holdings_sql, ledger_sql, statements_sql, technical_sql
from ledgerloom.sources import sources_sql


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL."""
    return {
        "trade_ledger": ledger_sql.TRADE_LEDGER_SQL,
        "convert_trades": ledger_sql.CONVERT_TRADES_SQL,
        "normalize_trades": ledger_sql.NORMALIZE_TRADES_SQL,
        "dividends_as_trades": ledger_sql.DIVIDENDS_AS_TRADES_SQL,
        "reconcile_journals": ledger_sql.RECONCILE_JOURNALS_SQL,
        "merge_cross_listed": ledger_sql.MERGE_CROSS_LISTED_SQL,
        "mark_prices": ledger_sql.MARK_PRICES_SQL,
        "symbol_returns": ledger_sql.SYMBOL_RETURNS_SQL,
        "rank_profits": ledger_sql.RANK_PROFITS_SQL,
        "read_positions": holdings_sql.READ_POSITIONS_SQL,
        "read_balances": holdings_sql.READ_BALANCES_SQL,
        "implied_fx_rate": holdings_sql.IMPLIED_FX_RATE_SQL,
        "daily_exchange_rate": holdings_sql.DAILY_EXCHANGE_RATE_SQL,
        "value_positions": holdings_sql.VALUE_POSITIONS_SQL,
        "position_snapshot": holdings_sql.POSITION_SNAPSHOT_SQL,
        "daily_value": holdings_sql.DAILY_VALUE_SQL,
        "position_history": holdings_sql.POSITION_HISTORY_SQL,
        "cumulative_transfers": holdings_sql.CUMULATIVE_TRANSFERS_SQL,
        "transfer_history": holdings_sql.TRANSFER_HISTORY_SQL,
        "balance_snapshot": holdings_sql.BALANCE_SNAPSHOT_SQL,
        "actual_returns": holdings_sql.ACTUAL_RETURNS_SQL,
        "recent_balances": holdings_sql.RECENT_BALANCES_SQL,
        "expected_return": holdings_sql.EXPECTED_RETURN_SQL,
        "profit_by_date": holdings_sql.PROFIT_BY_DATE_SQL,
        "account_metrics": holdings_sql.ACCOUNT_METRICS_SQL,
        "trailing_profit": holdings_sql.TRAILING_PROFIT_SQL,
        "portfolio_allocation": holdings_sql.PORTFOLIO_ALLOCATION_SQL,
        "dashboard_metrics": holdings_sql.DASHBOARD_METRICS_SQL,
        "weekly_summary": holdings_sql.WEEKLY_SUMMARY_SQL,
        "benchmark_index": holdings_sql.BENCHMARK_INDEX_SQL,
        "benchmark_return": holdings_sql.BENCHMARK_RETURN_SQL,
        "return_ratios": holdings_sql.RETURN_RATIOS_SQL,
        "performance_report": holdings_sql.PERFORMANCE_REPORT_SQL,
        "profit_by_position": holdings_sql.PROFIT_BY_POSITION_SQL,
        "trade_history": holdings_sql.TRADE_HISTORY_SQL,
        "account_statement": statements_sql.ACCOUNT_STATEMENT_SQL,
        "reconcile_holdings": statements_sql.RECONCILE_HOLDINGS_SQL,
        "read_candles": technical_sql.READ_CANDLES_SQL,
        "prepare_candles": technical_sql.PREPARE_CANDLES_SQL,
        "filter_lookback": technical_sql.FILTER_LOOKBACK_SQL,
        "filter_date_range": technical_sql.FILTER_DATE_RANGE_SQL,
        "big_moves": technical_sql.BIG_MOVES_SQL,
        "signal_outcomes": technical_sql.SIGNAL_OUTCOMES_SQL,
        "signal_success_rate": technical_sql.SIGNAL_SUCCESS_RATE_SQL,
        "segment_extrema": technical_sql.SEGMENT_EXTREMA_SQL,
        "trendlines": technical_sql.TRENDLINES_SQL,
        "moving_average": technical_sql.MOVING_AVERAGE_SQL,
        "ema": technical_sql.EMA_SQL,
        "volume_momentum": technical_sql.VOLUME_MOMENTUM_SQL,
        "rebase_prices": technical_sql.REBASE_PRICES_SQL,
        "resample_candles": technical_sql.RESAMPLE_CANDLES_SQL,
        "analyze_symbols": technical_sql.ANALYZE_SYMBOLS_SQL,
        "read_accounts": sources_sql.READ_ACCOUNTS_SQL,
        "read_symbols": sources_sql.READ_SYMBOLS_SQL,
        "lookup_symbols": sources_sql.LOOKUP_SYMBOLS_SQL,
        "read_watchlist": sources_sql.READ_WATCHLIST_SQL,
        "read_executions": sources_sql.READ_EXECUTIONS_SQL,
        "read_orders": sources_sql.READ_ORDERS_SQL,
        "classify_activities": sources_sql.CLASSIFY_ACTIVITIES_SQL,
        "land_activities": sources_sql.LAND_ACTIVITIES_SQL,
        "read_activities": sources_sql.LAND_ACTIVITIES_SQL,
        "ingest_activity_stream": sources_sql.INGEST_ACTIVITY_STREAM_SQL,
        "check_integrity": sources_sql.CHECK_INTEGRITY_SQL,
        "upsert_dimensions": sources_sql.UPSERT_DIMENSIONS_SQL,
        "high_water_marks": sources_sql.HIGH_WATER_MARKS_SQL,
        "incremental_rows": sources_sql.INCREMENTAL_ROWS_SQL,
        "append_history": sources_sql.APPEND_HISTORY_SQL,
        "load_warehouse": sources_sql.LOAD_WAREHOUSE_SQL,
        "snapshot_tables": sources_sql.SNAPSHOT_TABLES_SQL,
        "export_tables": sources_sql.EXPORT_TABLES_SQL,
    }
