"""Default parameters of the scheduled jobs, shared with their reference SQL."""

import datetime as dt

# Valuation date: the last trading day of the landed span.
AS_OF = dt.date(2025, 6, 30)
# Cut-off for "newly loaded" counts in the weekly report.
WEEK_AFTER = dt.date(2025, 6, 23)
# Technical analysis range (both bounds excluded) and interval.
TA_START = dt.date(2023, 6, 30)
TA_END = dt.date(2025, 7, 1)
TA_INTERVAL = "OneDay"
# Benchmark range (inclusive) and members: three index trackers.
BENCH_START = dt.date(2022, 1, 1)
BENCH_MEMBERS = ("ZQA.TO", "ZIX.TO", "ZSPX")
EXPECTED_RATE = 0.02
# Landing-time cut-off splitting stored from incoming activity records (an instant, in UTC).
LOAD_CUTOFF = "2024-07-01 00:00:00+00:00"
# Symbols first seen on or before this date form the first dimension batch.
DIMENSION_CUTOFF = dt.date(2024, 1, 1)
# Intrabar move (percent) that counts as a signal for daily bars.
SIGNAL_CHANGE = -3
# Time range (local, end excluded) for reading executions and orders.
PAYLOAD_START = "2024-07-01 00:00:00"
PAYLOAD_END = "2025-07-01 00:00:00"
