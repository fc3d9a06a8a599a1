"""Performance: value against deposits, trailing changes, benchmarks and the reports built on them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import CENTS, MONEY, iso_day
from ledgerloom.functions.plan import asof_backward, bounded_broadcast, materialized
from ledgerloom.operators.holdings import CASH, daily_value, portfolio_allocation
from ledgerloom.operators.transfers import daily_transfers, deposits_asof, expected_return
from ledgerloom.sources.activities import distinct_records
from ledgerloom.sources.market import candle_bars
from ledgerloom.sources.snapshots import latest_balances

# An index series has one row per trading day.
MAX_INDEX_DAYS = 100_000


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


# ------------------------------------------------------------------ value against deposits


def account_metrics(values: DataFrame, transfers: DataFrame, as_of) -> DataFrame:
    """Per account at ``as_of``: book_value (latest daily value), init_value (net deposits)
    and net_profit; accounts with a daily value or a transfer by then."""
    d = F.lit(as_of).cast("date")
    book = values.where(F.col("date") <= d).groupBy("account_id").agg(F.max_by("value", "date").alias("book_value"))
    init = (
        transfers.where(F.col("date") <= d)
        .groupBy("account_id")
        .agg(F.sum("added").cast(MONEY).alias("init_value"))
    )
    both = book.join(init, "account_id", "full_outer")
    init_value = F.coalesce(F.col("init_value"), F.lit(0).cast(MONEY))
    return both.select(
        "account_id",
        "book_value",
        init_value.cast(MONEY).alias("init_value"),
        (F.col("book_value") - init_value).cast(MONEY).alias("net_profit"),
    )


def trailing_profit(values: DataFrame, transfers: DataFrame, as_of, horizons: Sequence[int] = (365, 30)) -> DataFrame:
    """Change in net profit over each horizon (days), the start clamped to the account's
    first daily value."""
    d = F.lit(as_of).cast("date")
    dv = values.where(F.col("date") <= d)
    first = dv.groupBy("account_id").agg(F.min("date").alias("first_date"))
    now = account_metrics(values, transfers, as_of).select("account_id", F.col("net_profit").alias("_now"))
    probes = first.select(
        "account_id", "first_date", F.explode(F.array(*[F.lit(int(h)) for h in horizons])).alias("days")
    ).withColumn("from_date", F.greatest(F.date_sub(d, F.col("days")), F.col("first_date")))
    book = dv.select("account_id", F.col("date").alias("_vday"), F.col("value").alias("_book"))
    probes = asof_backward(probes, book, ["account_id"], "from_date", "_vday", ["_book"])
    probes = deposits_asof(probes, transfers, "from_date", "_init")
    then = F.col("_book") - F.coalesce(F.col("_init"), F.lit(0).cast(MONEY))
    out = probes.join(now, "account_id", "left")
    return out.select(
        "account_id", F.col("days").cast("int").alias("days"), "from_date",
        (F.col("_now") - then).cast(MONEY).alias("change"),
    )


def profit_by_date(values: DataFrame, transfers: DataFrame) -> DataFrame:
    """Daily value minus net deposits at the end of that day, from the first transfer on."""
    with_dep = deposits_asof(values, transfers, "date", "deposits").where(F.col("deposits").isNotNull())
    return with_dep.select(
        "account_id", "date", "value", "deposits", (F.col("value") - F.col("deposits")).cast(MONEY).alias("profit")
    )


def profit_by_position(ledger: DataFrame, holdings: DataFrame, as_of) -> DataFrame:
    """Per account and symbol: trade cash flows plus the value held in the account's latest
    snapshot by ``as_of`` (no prices needed); cash excluded; ranked highest first."""
    d = F.lit(as_of).cast("date")
    flows = ledger.groupBy("account_id", "symbol").agg(F.sum("total_cost").alias("cost"), F.max(F.lit(True)).alias("_traded"))
    snap = holdings.where(F.col("date") <= d)
    latest = snap.groupBy("account_id").agg(F.max("date").alias("date"))
    held = snap.join(latest, ["account_id", "date"]).groupBy("account_id", "symbol").agg(F.sum("value").alias("held"))
    both = flows.join(held, ["account_id", "symbol"], "full_outer").where(
        F.col("symbol").isNull() | (F.col("symbol") != CASH)
    )
    cost = F.when(F.col("_traded"), F.col("cost")).otherwise(F.lit(0))
    profit = (cost + F.coalesce(F.col("held"), F.lit(0))).cast(MONEY)
    both = both.withColumn("profit", profit)
    w = Window.partitionBy("account_id").orderBy(F.col("profit").desc_nulls_last(), F.col("symbol").asc())
    return both.select("account_id", "symbol", "profit", F.row_number().over(w).alias("rank"))


def weekly_summary(values: DataFrame, activities: DataFrame, as_of, after, days: int = 7) -> DataFrame:
    """The last ``days`` daily totals per account (to cents, half-even), with counts of trade
    and transfer records whose trade day is in (after, as_of]."""
    d = F.lit(as_of).cast("date")
    dv = values.where(F.col("date") <= d)
    w = Window.partitionBy("account_id").orderBy(F.col("date").desc())
    recent = dv.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= days)
    recs = distinct_records(
        activities.where(F.col("type").isin("Trades", "Dividends", "Deposits", "Withdrawals")).select(
            "account_id", "response_seq", "item_no", "type", "trade_date"
        )
    ).withColumn("_day", iso_day("trade_date"))
    recs = recs.where((F.col("_day") > F.lit(after).cast("date")) & (F.col("_day") <= d))
    counts = recs.groupBy("account_id").agg(
        F.count_if(F.col("type").isin("Trades", "Dividends")).alias("new_trades"),
        F.count_if(F.col("type").isin("Deposits", "Withdrawals")).alias("new_transfers"),
    )
    out = recent.join(counts, "account_id", "left")
    return out.select(
        "account_id",
        "date",
        F.bround("value", 2).cast(CENTS).alias("total"),
        F.coalesce("new_trades", F.lit(0)).cast("long").alias("new_trades"),
        F.coalesce("new_transfers", F.lit(0)).cast("long").alias("new_transfers"),
    )


def dashboard_metrics(holdings: DataFrame, transfers: DataFrame, as_of) -> DataFrame:
    """Dashboard figures per account: value, deposits, profit, 365- and 30-day change and
    the number of holdings in the latest snapshot by ``as_of``."""
    values = daily_value(holdings)
    metrics = account_metrics(values, transfers, as_of)
    trail = trailing_profit(values, transfers, as_of, (365, 30)).groupBy("account_id").agg(
        F.max(F.when(F.col("days") == 365, F.col("change"))).alias("change_365"),
        F.max(F.when(F.col("days") == 30, F.col("change"))).alias("change_30"),
    )
    held = portfolio_allocation(holdings, as_of, exact=False).groupBy("account_id").agg(
        F.count_if(F.col("symbol") != CASH).alias("holdings")
    )
    out = metrics.join(trail, "account_id", "left").join(held, "account_id", "left")
    return out.select(
        "account_id", "book_value", "init_value", "net_profit", "change_365", "change_30",
        F.coalesce("holdings", F.lit(0)).cast("long").alias("holdings"),
    )


# ------------------------------------------------------------------ benchmark


def benchmark_index(candles: DataFrame, members: Sequence[str], start, end) -> DataFrame:
    """Equal-weight index of the members' closes rebased to their first close in
    [start, end], on the first member's dates, carrying each member's last value forward."""
    members = list(members)
    if not members:
        raise ValueError("members must not be empty")
    # Members are picked before bars are de-duplicated, so the filter reaches the scan.
    bars = candle_bars(candles.where(F.col("symbol").isin(members)), ["OneDay"], ["symbol", "close"]).where(
        (F.col("bar_day") >= F.lit(start).cast("date"))
        & (F.col("bar_day") <= F.lit(end).cast("date"))
    )
    closes = bars.groupBy(F.col("symbol").alias("member"), F.col("bar_day").alias("date")).agg(
        F.max_by("close", "bar_start").alias("close")
    )
    # A member's series is one row per trading day.
    first_close = F.first("close").over(Window.partitionBy("member").orderBy("date"))
    rebased = closes.select(
        "member", "date", F.when(first_close != 0, F.col("close").cast("double") / first_close.cast("double")).alias("value")
    )
    dates = closes.where(F.col("member") == members[0]).select("date").distinct()
    grid = dates.select("date", F.explode(F.array(*[F.lit(m) for m in members])).alias("member"))
    carried = asof_backward(
        grid, rebased.select("member", F.col("date").alias("_bday"), "value"), ["member"], "date", "_bday", ["value"]
    )
    return carried.groupBy("date").agg(F.avg("value").alias("index"))


def benchmark_return(transfers: DataFrame, index: DataFrame) -> DataFrame:
    """Profit had each day's net transfer bought the index: I(t) x sum(a_i / I(d_i)) - sum(a_i)
    over transfers counted by t. A transfer on a day without an index value counts on the
    next index date; per account from its first counted transfer on."""
    # One row per index date: stored once, then its bounds, calendar and joins read it.
    index = materialized(index.select("date", "index"), "benchmark_index")
    idx = bounded_broadcast(index, MAX_INDEX_DAYS)
    first_day = index.agg(F.min("date")).scalar()
    last_day = index.agg(F.max("date")).scalar()
    # Every calendar day of the index span mapped to the next index date: one row per day.
    days = index.agg(F.explode(F.sequence(F.min("date"), F.max("date"))).alias("day"))
    marked = days.join(idx, days["day"] == idx["date"], "left")
    w_next = Window.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, 0)
    next_idx = marked.select(
        "day",
        F.last("date", ignorenulls=True).over(w_next).alias("counted"),
        F.last("index", ignorenulls=True).over(w_next).alias("counted_index"),
    )
    next_idx = bounded_broadcast(next_idx, MAX_INDEX_DAYS)
    daily = daily_transfers(transfers).withColumn("_key", F.greatest(F.col("date"), first_day))
    counted = daily.join(next_idx, daily["_key"] == next_idx["day"], "inner")
    per_day = counted.groupBy("account_id", F.col("counted").alias("date")).agg(
        F.sum(F.col("added").cast("double") / F.col("counted_index")).alias("_units"),
        F.sum(F.col("added").cast("double")).alias("_paid"),
    )
    starts = per_day.groupBy("account_id").agg(F.min("date").alias("_first"))
    grid = starts.select("account_id", F.explode(F.sequence(F.col("_first"), last_day)).alias("date"))
    grid = grid.join(idx, "date", "inner").join(per_day, ["account_id", "date"], "left")
    # One row per account and index date.
    w = Window.partitionBy("account_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    units = F.sum(F.coalesce("_units", F.lit(0.0))).over(w)
    paid = F.sum(F.coalesce("_paid", F.lit(0.0))).over(w)
    return grid.select("account_id", "date", (F.col("index") * units - paid).alias("profit"))


def return_ratios(actual: DataFrame, transfers: DataFrame, bench: DataFrame, as_of) -> DataFrame:
    """Per account with a transfer by ``as_of``: latest actual profit / peak net deposits and
    latest benchmark profit / last net deposits."""
    d = F.lit(as_of).cast("date")
    tr = transfers.where(F.col("date") <= d).groupBy("account_id").agg(
        F.max("cumulative").alias("peak"),
        F.max_by("cumulative", F.struct("date", "response_seq", "item_no")).alias("last"),
    )
    act = actual.where(F.col("date") <= d).groupBy("account_id").agg(F.max_by("profit", "date").alias("_actual"))
    bm = bench.where(F.col("date") <= d).groupBy("account_id").agg(F.max_by("profit", "date").alias("_bench"))
    out = tr.join(act, "account_id", "left").join(bm, "account_id", "left")
    return out.select(
        "account_id",
        F.when(F.col("peak") != 0, F.col("_actual").cast("double") / F.col("peak").cast("double")).alias("actual_ratio"),
        F.when(F.col("last") != 0, F.col("_bench") / F.col("last").cast("double")).alias("benchmark_ratio"),
    )


def performance_report(balances: DataFrame, transfers: DataFrame, bench: DataFrame, as_of, rate: float = 0.02) -> DataFrame:
    """Per account and transfer date, plus a closing row on ``as_of``: deposits, expected
    return at ``rate``, benchmark profit, actual profit, and on the closing row the
    actual / peak-deposit and benchmark / last-deposit ratios."""
    d = F.lit(as_of).cast("date")
    rows = expected_return(transfers, as_of, rate)
    bm = bench.select("account_id", F.col("date").alias("_bday"), F.col("profit").alias("benchmark_profit"))
    rows = asof_backward(rows, bm, ["account_id"], "date", "_bday", ["benchmark_profit"])
    eq = latest_balances(balances).where((F.col("kind") == "combinedBalances") & (F.col("currency") == "CAD"))
    eq = eq.groupBy("account_id", F.col("snapshot_date").alias("_eday")).agg(F.max("total_equity").alias("_equity"))
    rows = asof_backward(rows, eq, ["account_id"], "date", "_eday", ["_equity"])
    rows = rows.withColumn("actual_profit", (F.col("_equity") - F.col("cumulative")).cast(MONEY))
    # The peak may lie within a day, between a deposit and a withdrawal.
    peaks = transfers.where(F.col("date") <= d).groupBy("account_id").agg(F.max("cumulative").cast("double").alias("_peak"))
    rows = rows.join(peaks, "account_id")
    acct = Window.partitionBy("account_id")
    closing, peak = F.col("date") == d, F.col("_peak")
    last = F.max_by("cumulative", "date").over(acct).cast("double")
    return rows.select(
        "account_id",
        "date",
        "added",
        "cumulative",
        "expected",
        "benchmark_profit",
        "actual_profit",
        F.when(closing & (peak != 0), F.col("actual_profit").cast("double") / peak).alias("actual_ratio"),
        F.when(closing & (last != 0), F.col("benchmark_profit") / last).alias("benchmark_ratio"),
    )
