"""The stored ledger after late records equals a full rebuild, and other accounts stay as they are. All rows are made up."""

import datetime as dt
import os

from ledgerloom.operators.ledger import trade_ledger
from ledgerloom.plans.ledger_store import stored_ledger, update_ledger
from tests.builders import activity, frame, fx, pairs

EARLY, LATE = dt.datetime(2024, 3, 1), dt.datetime(2024, 9, 1)
AS_OF, CUTOFF = dt.date(2024, 12, 31), "2024-07-01 00:00:00"


def contents(folder):
    files = [os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]
    return {f: os.stat(f).st_mtime_ns for f in files}


def test_late_records_touch_their_accounts_only(spark, scratch):
    day = dt.date(2024, 1, 5)
    rows = [
        activity(1, 1, 0, day, "Trades", "DLR.U.TO", 100, -1000, "USD", landed_at=EARLY),
        activity(2, 2, 0, day, "Trades", "ABC", 10, -50, "USD", landed_at=EARLY),
        activity(2, 2, 0, day, "Trades", "ABC", 10, -50, "USD", landed_at=EARLY),
    ]
    late = [
        # The shares were moved to the other listing, so the old purchase counts there.
        activity(1, 3, 0, day + dt.timedelta(3), "Other", "DLR.U.TO", -100, 0, "USD", landed_at=LATE),
        activity(1, 3, 1, day + dt.timedelta(3), "Other", "DLR.TO", 100, 0, landed_at=LATE),
        activity(3, 4, 0, day, "Trades", "XYZ", 5, -10, landed_at=LATE),
    ]
    rates, listed = fx(spark), pairs(spark, [("DLR.U.TO", "DLR.TO", "1.25")])
    acts = frame(spark, "activities", rows + late)
    folder = f"{scratch}/ledger"
    first = frame(spark, "activities", rows)
    assert update_ledger(first, listed, rates, AS_OF, CUTOFF, folder).count() == 0
    stored = contents(folder)

    got = {(r.account_id, r.change): r for r in update_ledger(acts, listed, rates, AS_OF, CUTOFF, folder).collect()}
    assert set(got) == {(1, "restated"), (3, "added")}
    assert (got[1, "restated"].old_symbol, got[1, "restated"].symbol) == ("DLR.U.TO", "DLR.TO")
    assert got[3, "added"].old_symbol is None and got[3, "added"].total_cost == -10
    now = contents(folder)
    assert stored.items() <= now.items()
    assert {r.account_id for r in spark.read.parquet(f"{folder}/rows").where("generation = 1").collect()} == {1, 3}

    full = sorted(map(tuple, trade_ledger(acts, listed, rates, AS_OF, end=AS_OF).collect()))
    columns = trade_ledger(acts, listed, rates, AS_OF).columns
    assert sorted(map(tuple, stored_ledger(spark, folder).select(*columns).collect())) == full
    assert update_ledger(acts, listed, rates, AS_OF, CUTOFF, folder).count() == 0
    assert contents(folder) == now
