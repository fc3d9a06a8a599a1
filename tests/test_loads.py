"""Landing, streaming, warehouse loads, copies and exports: repeatable and restartable."""

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.operators import masking
from ledgerloom.plans import warehouse
from ledgerloom.sources import activities as act
from ledgerloom.sources import payloads, storage
from ledgerloom.sources.tables import Landed, read_table
from ledgerloom.streaming import ingest
from tests.builders import activity, frame


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_landing_quarantines_and_repeats(spark, sf001, scratch):
    raw = read_table(spark, sf001, "activities")
    # Made-up bad records: an unreadable trade date and a missing type.
    bad = frame(spark, "activities", [
        activity(1, 10**9, 0, "2020-01-02", "Trades", "X", 1, 1, trade_date="not a date"),
        activity(1, 10**9, 1, "2020-01-02", None, "X", 1, 1),
    ])
    src = raw.unionByName(bad)
    first = act.land_activities(src, os.path.join(scratch, "a"))
    rows_first = _rows(first.table)
    counts = first.counts.collect()[0]
    assert counts.rows_rejected == 2
    assert counts.rows_read == src.count()
    assert counts.rows_written == len(rows_first)
    assert counts.rows_repeated == src.count() - src.select("response_seq", "item_no").distinct().count()
    reasons = {r.reject_reason for r in first.quarantine.collect()}
    assert reasons == {"invalid_trade_date", "null_type"}
    seqs = first.table.groupBy("account_id").agg(F.count("*").alias("n"), F.max("seq").alias("m"), F.min("seq").alias("s"))
    assert all(r.n == r.m and r.s == 1 for r in seqs.collect())
    again = act.land_activities(src, os.path.join(scratch, "a"))
    assert _rows(again.table) == rows_first


def test_stream_restart_and_replay_equal_batch(spark, sf001, scratch):
    raw = read_table(spark, sf001, "activities")
    source = os.path.join(scratch, "landing")
    parts = [raw.where(F.col("response_seq") % 3 == k) for k in range(3)]
    # A response landing again in a later file must not add rows.
    replayed = raw.where(F.col("response_seq") % 3 == 0).limit(50)
    for i, df in enumerate(parts[:2]):
        df.coalesce(1).write.parquet(os.path.join(source, f"activities-{i}"))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    src_glob = os.path.join(source, "*")
    first = ingest.start_ingest(spark, src_glob, out, ckpt, max_files_per_trigger=1)
    first.awaitTermination()
    parts[2].coalesce(1).write.parquet(os.path.join(source, "activities-2"))
    replayed.coalesce(1).write.parquet(os.path.join(source, "activities-3"))
    ingest.start_ingest(spark, src_glob, out, ckpt, max_files_per_trigger=1).awaitTermination()
    got = _rows(ingest.ingested_table(spark, out))
    expected = _rows(act.split_landing(raw)[0].select(*ingest.STREAM_COLUMNS))
    assert got == expected
    # Forget the last commit: the last batch runs again and must leave the table as it was.
    commits = sorted(int(n) for n in os.listdir(os.path.join(ckpt, "commits")) if n.isdigit())
    os.remove(os.path.join(ckpt, "commits", str(commits[-1])))
    crc = os.path.join(ckpt, "commits", f".{commits[-1]}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    ingest.start_ingest(spark, src_glob, out, ckpt, max_files_per_trigger=1).awaitTermination()
    assert _rows(ingest.ingested_table(spark, out)) == expected


def test_stream_reads_a_table_of_several_files(spark, scratch):
    # Made-up deposits, landed as a folder of files named by their writer.
    rows = [activity(1, seq, 0, "2024-01-02", "Deposits", None, 0, seq) for seq in range(1, 7)]
    frame(spark, "activities", rows).repartition(3).write.parquet(os.path.join(scratch, "activities.parquet"))
    found = jobs.ingest_activity_stream(spark, scratch, os.path.join(scratch, "out"))
    assert sorted(r.response_seq for r in found.collect()) == [1, 2, 3, 4, 5, 6]


def _named(star, fact):
    rows = star[fact]
    if "symbol_id" in rows.columns:
        rows = rows.join(star["symbols"].select("symbol_id", "symbol"), "symbol_id").drop("symbol_id")
    return sorted(map(str, rows.select(*sorted(rows.columns)).collect()))


def test_a_corrected_day_loses_its_old_holding(spark, scratch):
    # Made-up holdings: the second load has one fewer on the same day, and one trade without a symbol.
    day = dt.date(2024, 7, 2)

    def flat(held, as_of):
        return warehouse.FlatTables(
            positions=spark.createDataFrame([(1, day, s, 5) for s in held], "account_id long, date date, symbol string, value int"),
            trades=spark.createDataFrame(
                [(1, 1, 0, day, None, 1, 2), (1, 1, 2, day, "AAA", 1, 2)],
                "account_id long, response_seq long, item_no int, date date, symbol string, quantity int, total_cost int",
            ),
            transfers=spark.createDataFrame([(1, 1, 1, day, 9)], "account_id long, response_seq long, item_no int, date date, added int"),
            rates=spark.createDataFrame([(day, 1.3)], "date date, rate double"),
            as_of=as_of,
        )

    warehouse.load_star(spark, flat(["AAA", "BBB"], day), scratch)
    warehouse.load_star(spark, flat(["AAA"], day + dt.timedelta(days=1)), scratch)
    assert [r.symbol for r in warehouse.stored_positions(spark, scratch).collect()] == ["AAA"]
    warehouse.load_star(spark, flat(["AAA", "BBB"], day), scratch)
    assert [r.symbol for r in warehouse.stored_positions(spark, scratch).collect()] == ["AAA"]
    assert [r.reason for r in spark.read.parquet(f"{scratch}/rejects").collect()] == ["no_symbol"]


def test_warehouse_load_is_idempotent_and_order_free(spark, sf001, scratch):
    t = Landed(spark, sf001)
    early, late = dt.date(2023, 12, 31), dt.date(2025, 6, 30)
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    warehouse.load_star(spark, jobs._star_input(t, early), a)
    warehouse.load_star(spark, jobs._star_input(t, late), a)
    warehouse.load_star(spark, jobs._star_input(t, late), b)
    warehouse.load_star(spark, jobs._star_input(t, early), b)
    assert _rows(warehouse.stored_positions(spark, a)) == _rows(warehouse.stored_positions(spark, b))
    for fact in ("trades", "transfers", "exchange_rate"):
        # Symbol ids follow the order of loads; everything else must be equal.
        one, other = (_named(warehouse.read_star(spark, where), fact) for where in (a, b))
        assert one == other
    rewritten = warehouse.load_star(spark, jobs._star_input(t, late), a)
    assert rewritten == {"positions": 0, "trades": 0, "transfers": 0, "exchange_rate": 0}
    star = warehouse.read_star(spark, a)
    assert star["symbols"].select("symbol").distinct().count() == star["symbols"].count()
    assert star["positions"].select("position_id").distinct().count() == star["positions"].count()
    expected = _rows(jobs.position_snapshot(spark, sf001).where(F.col("date") <= F.lit(late)))
    assert _rows(warehouse.stored_positions(spark, a)) == expected


def test_dimension_ids_never_change(spark):
    first = warehouse.extend_dimension(None, spark.createDataFrame([("B",), ("A",)], "symbol string"), "symbol", "symbol_id")
    second = warehouse.extend_dimension(first, spark.createDataFrame([("C",), ("AA",), ("A",)], "symbol string"),
                                        "symbol", "symbol_id")
    assert sorted(map(tuple, first.collect())) == [("A", 1), ("B", 2)]
    assert sorted(map(tuple, second.collect())) == [("AA", 3), ("C", 4)]


def test_snapshot_rerun_replaces_only_that_date(spark, sf001, scratch):
    t = Landed(spark, sf001)
    loc = os.path.join(scratch, "copies")
    d1, d2 = dt.date(2025, 6, 1), dt.date(2025, 6, 2)
    storage.snapshot_tables(spark, {"activities": t.activities}, loc, d1).collect()
    storage.snapshot_tables(spark, {"activities": t.activities}, loc, d2).collect()
    fewer = t.activities.where(F.col("response_seq") % 2 == 0)
    counts = storage.snapshot_tables(spark, {"activities": fewer}, loc, d1).collect()
    assert counts[0].row_count == fewer.count()
    assert _rows(storage.read_snapshot(spark, loc, "activities", d2)) == _rows(t.activities)
    assert _rows(storage.read_snapshot(spark, loc, "activities", d1)) == _rows(fewer)
    counts = storage.snapshot_tables(spark, {"activities": t.activities.limit(0)}, loc, d1).collect()
    assert counts[0].row_count == 0
    assert storage.read_snapshot(spark, loc, "activities", d2).count() == t.activities.count()


def test_export_round_trip(spark, sf001, scratch):
    loc = os.path.join(scratch, "flat")
    counts = {r.table_name: r.rows_appended for r in jobs.export_tables(spark, sf001, location=loc).collect()}
    back = storage.load_tables(spark, loc)
    for name, df in back.items():
        assert df.count() == counts[name]
        assert df.columns == storage.flat_columns(name)
    assert _rows(back["positions"]) == _rows(jobs.position_snapshot(spark, sf001))


def test_masking_keeps_keys_and_is_seeded(spark, sf001):
    one = jobs.mask_numeric(spark, sf001, seed=1)
    same = jobs.mask_numeric(spark, sf001, seed=1)
    other = jobs.mask_numeric(spark, sf001, seed=2)
    assert _rows(one) == _rows(same)
    assert _rows(one) != _rows(other)
    raw = act.distinct_records(read_table(spark, sf001, "activities"))
    keep = ["account_id", "response_seq", "item_no", "quantity", "trade_date", "symbol"]
    assert _rows(one.select(*keep)) == _rows(raw.select(*keep))
    changed = one.alias("m").join(raw.alias("r"), ["response_seq", "item_no"]).where(
        F.col("m.net_amount") != F.col("r.net_amount")
    )
    assert changed.count() > 0
    assert masking.DRIFT == 0.20


def test_fact_keys_unique_and_rejects_kept(spark, sf001):
    t = Landed(spark, sf001)
    led = jobs.ledger.trade_ledger(t.activities, t.symbol_pairs, t.fx_rates, dt.date(2025, 6, 30))
    dims = warehouse.symbol_dimension(t.activities, t.position_snapshots, dt.date(2024, 1, 1))
    some_accounts = t.accounts.where(F.col("account_id") != F.lit(t.accounts.first().account_id))
    facts, rejects = warehouse.resolve_fact_keys(led, dims, some_accounts)
    assert facts.select("trade_id").distinct().count() == facts.count()
    assert facts.count() + rejects.count() == led.count()
    assert {r.reason for r in rejects.collect()} <= {"unknown_account", "unknown_symbol", "unknown_date"}
    assert facts.where("trade_id != response_seq * 1048576 + item_no").count() == 0
    again, _ = warehouse.resolve_fact_keys(led, dims, some_accounts)
    assert _rows(again) == _rows(facts)


def test_unparseable_executions_are_kept_aside(spark, sf01):
    t = Landed(spark, sf01)
    fills, rejected = payloads.parse_executions(t.executions)
    distinct = t.executions.distinct()
    assert fills.count() + rejected.count() >= distinct.count() - fills.groupBy("execution_id").count().where("count > 1").count()
    assert rejected.where(F.col("payload").isNull()).count() == 0
    assert rejected.where(F.col("reject_reason").isNull()).count() == 0
    assert fills.select("execution_id").distinct().count() == fills.count()


def test_execution_rejects_are_written_with_a_reason(spark, scratch):
    # Made-up payloads: one good fill, one truncated, one without a time, one without an id.
    good = '{"id": 1, "orderId": 9, "symbol": "AAA", "quantity": 1, "timestamp": "2024-07-02T10:00:00.000000-04:00"}'
    rows = [(1, 1, dt.date(2024, 7, 2), good), (1, 2, dt.date(2024, 7, 2), '{"id": 2, "time'),
            (1, 3, dt.date(2024, 7, 2), '{"id": 3}'), (1, 4, dt.date(2024, 7, 2), '{"timestamp": "2024-07-02"}')]
    raw = frame(spark, "executions", rows)
    where = os.path.join(scratch, "rejects")
    fills = payloads.read_executions(raw, "2024-07-01 00:00:00", "2024-08-01 00:00:00", where)
    assert [r.execution_id for r in fills.collect()] == [1]
    kept = {r.response_seq: r.reject_reason for r in spark.read.parquet(where).collect()}
    assert kept == {2: "invalid_json", 3: "missing_timestamp", 4: "missing_id"}


def test_a_mistyped_field_is_null_and_the_fill_stays(spark):
    # Made-up payload: valid JSON whose quantity is no number.
    text = '{"id": 1, "symbol": "AAA", "quantity": "n/a", "timestamp": "2024-07-02T10:00:00.000000-04:00"}'
    fills, rejected = payloads.parse_executions(frame(spark, "executions", [(1, 1, dt.date(2024, 7, 2), text)]))
    assert [(r.execution_id, r.symbol, r.quantity) for r in fills.collect()] == [(1, "AAA", None)]
    assert rejected.count() == 0


def test_changed_months_compares_rows_only_where_fingerprints_differ(spark):
    schema = "k int, v string, w string, month int"
    stored = spark.createDataFrame([(1, "a", None, 202401), (2, None, "b", 202401), (3, "c", "c", 202402)], schema)
    new = spark.createDataFrame(
        [(1, "a", None, 202401), (2, None, "b", 202401), (3, "x", "c", 202402), (4, "d", "d", 202403)], schema
    )
    assert sorted(warehouse.changed_months(new, stored)) == [202402, 202403]
    # A batch holding only stored rows changes nothing, though its month fingerprint differs.
    assert warehouse.changed_months(new.where(F.col("k") == 1), stored) == []
    # A null moved to the other column is a different row.
    swapped = spark.createDataFrame([(1, None, "a", 202401)], schema)
    assert warehouse.changed_months(swapped, stored) == [202401]


def test_migration_round_trips_the_flat_tables(spark, sf001, scratch):
    flat = jobs._star_input(Landed(spark, sf001))
    loc = os.path.join(scratch, "star")
    warehouse.load_star(spark, flat, loc)
    star = warehouse.read_star(spark, loc)
    symbols = star["symbols"].select("symbol_id", "symbol")
    dates = star["dates"]
    for name, key in [("accounts", ["account_id"]), ("symbols", ["symbol"]), ("dates", ["date"])]:
        assert star[name].select(*key).distinct().count() == star[name].count()
    assert star["symbols"].select("symbol_id").distinct().count() == star["symbols"].count()

    positions = star["positions"].join(symbols, "symbol_id").join(dates, "date_id")
    assert _rows(positions.select("account_id", "date", "symbol", "value")) == _rows(
        flat.positions.select("account_id", "date", "symbol", "value")
    )
    trades = star["trades"].join(symbols, "symbol_id").join(dates, "date_id")
    resolvable = flat.trades.where(F.col("date").isNotNull() & F.col("symbol").isNotNull())
    assert _rows(trades.select("account_id", "response_seq", "item_no", "date", "symbol", "quantity", "value")) == _rows(
        resolvable.select("account_id", "response_seq", "item_no", "date", "symbol", "quantity", "total_cost")
    )
    transfers = star["transfers"].join(dates, "date_id")
    assert _rows(transfers.select("account_id", "response_seq", "item_no", "date", "deposit")) == _rows(
        flat.transfers.where(F.col("date").isNotNull()).select("account_id", "response_seq", "item_no", "date", "added")
    )
    rates = star["exchange_rate"].join(dates, "date_id")
    assert _rows(rates.select("date", "cad_usd")) == _rows(flat.rates.select("date", "rate"))
    referenced = star["positions"].select("account_id").unionByName(star["trades"].select("account_id"))
    assert referenced.join(star["accounts"], "account_id", "left_anti").count() == 0


def test_fact_key_job_keeps_rejects_aside(spark, sf001, scratch):
    facts = jobs.resolve_fact_keys(spark, sf001, location=scratch)
    rejects = spark.read.parquet(os.path.join(scratch, "rejected_trades"))
    t = Landed(spark, sf001)
    led = jobs.ledger.trade_ledger(t.activities, t.symbol_pairs, t.fx_rates, dt.date(2025, 6, 30), end=dt.date(2025, 6, 30))
    assert facts.count() + rejects.count() == led.count()
    assert "reason" in rejects.columns
