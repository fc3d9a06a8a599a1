"""Warehouse loads take in new records only and do not depend on their order."""

import datetime as dt
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.plans import daily_load, warehouse
from ledgerloom.sources.tables import Landed

AS_OF = dt.date(2025, 6, 30)
TABLES = ("position_snapshots", "balance_snapshots", "activities", "symbol_pairs", "fx_rates", "symbols")


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture
def landed(spark, sf001):
    """The landed tables of three accounts."""
    t = Landed(spark, sf001)
    few = [r[0] for r in t.position_snapshots.select("account_id").distinct().orderBy("account_id").limit(3).collect()]
    tables = {n: getattr(t, n) for n in TABLES}
    for n in TABLES[:3]:
        tables[n] = tables[n].where(F.col("account_id").isin(few)).checkpoint()
    return SimpleNamespace(**tables)


def _with(landed, **changed):
    return SimpleNamespace(**{**vars(landed), **changed})


def _new(t, where):
    return daily_load.find_new(*jobs._landed_by(t, AS_OF), t.symbol_pairs, t.fx_rates, AS_OF, where)


def test_one_new_account_day_is_all_that_a_load_takes_in(spark, landed, scratch):
    last = landed.position_snapshots.where(F.col("snapshot_date") <= AS_OF).orderBy(F.desc("snapshot_date"), "account_id").first()
    late = (F.col("account_id") == last.account_id) & (F.col("snapshot_date") == last.snapshot_date)
    before = _with(landed, **{n: getattr(landed, n).where(~late) for n in TABLES[:2]})
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    jobs._load_new(before, AS_OF, a)
    new = _new(landed, a)
    assert {(r.account_id, r.date) for r in new.days.collect()} == {(last.account_id, last.snapshot_date)}
    assert new.accounts.count() == 0
    assert jobs._load_new(landed, AS_OF, a)["positions"] == 1
    jobs._load_new(landed, AS_OF, b)
    assert _rows(warehouse.stored_positions(spark, a)) == _rows(warehouse.stored_positions(spark, b))
    for fact in ("trades", "transfers", "exchange_rate"):
        assert warehouse.read_star(spark, a)[fact].count() == warehouse.read_star(spark, b)[fact].count()
    assert jobs._load_new(landed, AS_OF, a) == {}


def test_the_higher_response_of_a_day_stays_in_either_order(spark, landed, scratch):
    # Made-up correction: every holding of one account-day is sold, but for one that doubles.
    first = landed.position_snapshots.where("current_market_value > 0").orderBy("snapshot_date", "account_id").first()
    day = (F.col("account_id") == first.account_id) & (F.col("snapshot_date") == first.snapshot_date)
    old = landed.position_snapshots.where(day)
    value = F.when(F.col("symbol_id") == first.symbol_id, F.col("current_market_value") * 2).otherwise(0)
    fixed = old.withColumn("response_seq", F.col("response_seq") + 10**9).withColumn(
        "current_market_value", value.cast(old.schema["current_market_value"].dataType)
    )
    batches = [_with(landed, position_snapshots=p) for p in (old, fixed)]
    found = []
    for name, order in (("a", batches), ("b", batches[::-1])):
        for t in order:
            jobs._load_new(t, AS_OF, os.path.join(scratch, name))
        found.append(_rows(warehouse.stored_positions(spark, os.path.join(scratch, name)).where("symbol != 'cash'")))
    assert found[0] == found[1] and len(found[0]) == 1


def test_a_month_whose_holdings_are_gone_is_emptied(spark, landed, scratch):
    # Made-up correction: the only day has no holdings after all, and no balances have landed.
    first = landed.position_snapshots.where("current_market_value > 0").orderBy("snapshot_date", "account_id").first()
    day = landed.position_snapshots.where(
        (F.col("account_id") == first.account_id) & (F.col("snapshot_date") == first.snapshot_date)
    )
    none = day.withColumn("response_seq", F.col("response_seq") + 1).withColumn(
        "current_market_value", F.lit(0).cast(day.schema["current_market_value"].dataType)
    )
    bare = _with(landed, balance_snapshots=landed.balance_snapshots.limit(0))
    jobs._load_new(_with(bare, position_snapshots=day), AS_OF, scratch)
    assert warehouse.stored_positions(spark, scratch).count() > 0
    jobs._load_new(_with(bare, position_snapshots=none), AS_OF, scratch)
    assert warehouse.stored_positions(spark, scratch).count() == 0


def test_history_comes_from_the_stored_months(spark, landed, scratch):
    jobs._load_new(landed, AS_OF, scratch)
    until = dt.date(2024, 3, 15)
    held = jobs.position_history(spark, "", as_of=until, location=scratch)
    t = landed
    assert _rows(held) == _rows(jobs._holdings(t).where(F.col("date") <= until).select(*held.columns))
    moved = jobs.transfer_history(spark, "", as_of=until, location=scratch)
    t = _with(landed, activities=landed.activities.where(F.col("snapshot_date") <= AS_OF))  # what the load could see
    expected = jobs._transfers(t).where(F.col("date") <= until)
    assert _rows(moved) == _rows(expected.select("account_id", "response_seq", "item_no", "date", "added", "cumulative").toDF(*moved.columns))
    one = held.first().account_id
    traded = jobs.trade_history(spark, "", [one], until, scratch)
    ledger = jobs.ledger.trade_ledger(t.activities, t.symbol_pairs, t.fx_rates, AS_OF, end=until)
    ledger = ledger.where((F.col("account_id") == one) & F.col("symbol").isNotNull()).withColumn("value", F.col("total_cost"))
    assert _rows(traded) == _rows(ledger.select(*traded.columns))
    assert "month" in traded._jdf.queryExecution().toString().split("PartitionFilters:")[1].split("]")[0]
