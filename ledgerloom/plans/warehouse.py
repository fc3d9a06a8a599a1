"""The account warehouse: a star schema kept in Parquet.

Dimensions ``accounts``, ``symbols`` and ``dates``; facts ``positions``,
``trades``, ``transfers`` and ``exchange_rate``, each partitioned by month.
Parquet enforces no keys and has no MERGE, so:

* dimension ids never change: new values are appended with the next ids;
* fact ids are hashes of natural keys, the same on every rerun;
* a load computes the new rows, finds the months whose rows changed (a per-month
  fingerprint first, rows compared only where fingerprints differ), stages
  the merged rows of those months (a reliable checkpoint, which also cuts the
  plan's dependence on the files it will replace) and overwrites only them.
  A rerun over the same input changes no month and writes nothing;
* a load knows the date it was made for. A later one replaces what an earlier one stored, an
  earlier one that runs afterwards only adds what is missing, so the order of loads does not matter;
* a daily load holds new days and changed accounts only (see ``daily_load``) and says which days its
  positions replace, so a day whose holdings are gone is emptied too;
* trades and transfers without a symbol or date fit no dimension: they are kept under ``rejects``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.columns import clean_symbol, iso_day, month_of, yyyymmdd
from ledgerloom.functions.plan import bounded_broadcast, concurrently, ordinal
from ledgerloom.operators.holdings import CASH
from ledgerloom.session import path_exists
from ledgerloom.sources.activities import distinct_records

MONTH = "month"
TRADE_TYPES = ("Trades", "Dividends")
TRANSFER_TYPES = ("Deposits", "Withdrawals")


# ------------------------------------------------------------------ dimensions


def extend_dimension(existing: DataFrame | None, candidates: DataFrame, value: str, id_col: str) -> DataFrame:
    """New dimension rows for candidate values not yet present: ids continue after the
    largest existing id in ascending value order. Existing rows are not returned."""
    cand = candidates.select(value).where(F.col(value).isNotNull()).distinct()
    if existing is None:
        base = F.lit(0).cast("long")
        new = cand
    else:
        base = F.coalesce(existing.agg(F.max(id_col)).scalar(), F.lit(0).cast("long"))
        new = cand.join(existing.select(value), value, "left_anti")
    new = new.withColumn("_block", F.substring(value, 1, 2))
    ranked = ordinal(new, [], "_block", [value], "_n")
    return ranked.select(value, (base + F.col("_n")).cast("long").alias(id_col))


def symbol_first_seen(activities: DataFrame, positions: DataFrame) -> DataFrame:
    """(symbol, first_seen): cleaned symbols of trades, dividends and positions with their
    earliest snapshot date, plus 'cash' from the first position snapshot."""
    traded = activities.where(F.col("type").isin(*TRADE_TYPES)).select(
        clean_symbol("symbol").alias("symbol"), "snapshot_date"
    )
    held = positions.select(clean_symbol("symbol").alias("symbol"), "snapshot_date")
    seen = traded.unionByName(held).where(F.col("symbol").isNotNull())
    seen = seen.groupBy("symbol").agg(F.min("snapshot_date").alias("first_seen"))
    cash = positions.agg(F.min("snapshot_date").alias("first_seen")).select(F.lit(CASH).alias("symbol"), "first_seen")
    return seen.unionByName(cash).groupBy("symbol").agg(F.min("first_seen").alias("first_seen"))


def symbol_dimension(activities: DataFrame, positions: DataFrame, cutoff) -> DataFrame:
    """Symbol ids as two loads would assign them: symbols first seen by ``cutoff`` get
    1..k in symbol order, later ones k+1 onward."""
    seen = symbol_first_seen(activities, positions)
    early = seen.where(F.col("first_seen") <= F.lit(cutoff).cast("date"))
    late = seen.where(~(F.col("first_seen") <= F.lit(cutoff).cast("date")))
    first = extend_dimension(None, early, "symbol", "symbol_id")
    second = extend_dimension(first, late, "symbol", "symbol_id")
    return first.unionByName(second)


def date_dimension(dates: DataFrame, col: str = "date") -> DataFrame:
    """(date_id = yyyyMMdd, date) for the distinct non-null dates."""
    d = dates.select(F.col(col).alias("date")).where(F.col("date").isNotNull()).distinct()
    return d.select(yyyymmdd("date").alias("date_id"), "date")


def upsert_dimensions(activities: DataFrame, positions: DataFrame, cutoff) -> DataFrame:
    """Symbol and date dimensions as (kind, value, id)."""
    syms = symbol_dimension(activities, positions, cutoff).select(
        F.lit("symbol").alias("kind"), F.col("symbol").alias("value"), F.col("symbol_id").alias("id")
    )
    days = activities.select(iso_day("trade_date").alias("date")).unionByName(
        activities.select(F.col("snapshot_date").alias("date"))
    ).unionByName(positions.select(F.col("snapshot_date").alias("date")))
    dates = date_dimension(days).select(
        F.lit("date").alias("kind"), F.date_format("date", "yyyy-MM-dd").alias("value"), F.col("date_id").alias("id")
    )
    return syms.unionByName(dates)


# ------------------------------------------------------------------ fact keys


def fact_id(*cols: str):
    """A repeatable id from a natural key."""
    return F.xxhash64(*[F.col(c) for c in cols])


def record_id():
    """An exact id of a landed record: its response number, then its position in 20 bits (a response
    covers days, far from a million records). Distinct records never share it."""
    return F.shiftleft(F.col("response_seq").cast("long"), 20) + F.col("item_no")


def resolve_fact_keys(ledger: DataFrame, symbols_dim: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(trades fact rows, rejects). Symbols and dates become ids; the account must exist.
    Rejects carry the reason and the unresolved key."""
    known = accounts.select("account_id").distinct().withColumn("_known", F.lit(True))
    rows = ledger.join(symbols_dim, "symbol", "left").join(known, "account_id", "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_account"))
        .when(F.col("symbol_id").isNull(), F.lit("unknown_symbol"))
        .when(F.col("date").isNull(), F.lit("unknown_date"))
    )
    rows = rows.withColumn("reason", reason)
    facts = rows.where(F.col("reason").isNull()).select(
        record_id().alias("trade_id"),
        "account_id",
        "symbol_id",
        yyyymmdd("date").alias("date_id"),
        "quantity",
        F.col("total_cost").alias("value"),
        "response_seq",
        "item_no",
    )
    rejects = rows.where(F.col("reason").isNotNull()).select(
        "account_id", "response_seq", "item_no", "date", "symbol", "quantity", "total_cost", "reason"
    )
    return facts, rejects


# ------------------------------------------------------------------ watermarks and increments


def high_water_marks(activities: DataFrame, positions: DataFrame, cutoff) -> DataFrame:
    """Latest stored date per account in each fact (trades, transfers, positions)."""
    cut = F.lit(cutoff).cast("timestamp")
    stored = activities.where(F.col("landed_at") <= cut).select("account_id", "type", iso_day("trade_date").alias("d"))
    fact = F.when(F.col("type").isin(*TRADE_TYPES), "trades").when(F.col("type").isin(*TRANSFER_TYPES), "transfers")
    acts = stored.withColumn("fact", fact).where(F.col("fact").isNotNull() & F.col("d").isNotNull())
    acts = acts.groupBy("account_id", "fact").agg(F.max("d").alias("max_date"))
    pos = (
        positions.where(F.col("snapshot_date") <= F.to_date(cut))
        .groupBy("account_id")
        .agg(F.max("snapshot_date").alias("max_date"))
        .select("account_id", F.lit("positions").alias("fact"), "max_date")
    )
    return acts.unionByName(pos)


def incremental_rows(activities: DataFrame, cutoff, mode: str = "date") -> DataFrame:
    """Incoming records (landed after ``cutoff``) to load. ``date``: only records dated after
    the account's stored watermark (all for accounts with nothing stored; late records are
    dropped). ``key``: every incoming record whose key is not stored yet."""
    if mode not in ("date", "key"):
        raise ValueError("mode must be 'date' or 'key'")
    cut = F.lit(cutoff).cast("timestamp")
    recs = distinct_records(
        activities.select("account_id", "response_seq", "item_no", "trade_date", "type", "landed_at")
    ).withColumn("trade_day", iso_day("trade_date"))
    stored = recs.where(F.col("landed_at") <= cut)
    incoming = recs.where(~(F.col("landed_at") <= cut))
    if mode == "key":
        picked = incoming.join(stored.select("response_seq", "item_no"), ["response_seq", "item_no"], "left_anti")
    else:
        marks = stored.groupBy("account_id").agg(F.max("trade_day").alias("_mark"))
        picked = incoming.join(marks, "account_id", "left").where(
            F.col("_mark").isNull() | (F.col("trade_day") > F.col("_mark"))
        )
    return picked.select("account_id", "response_seq", "item_no", "trade_day", "type")


def append_history(history: DataFrame, new: DataFrame) -> DataFrame:
    """Union by column name; duplicates kept, missing columns null."""
    return history.unionByName(new, allowMissingColumns=True)


# ------------------------------------------------------------------ integrity


def check_integrity(
    accounts: DataFrame,
    symbols: DataFrame,
    activities: DataFrame,
    positions: DataFrame,
    balances: DataFrame,
    fx: DataFrame,
) -> DataFrame:
    """Counts of rows breaking each key, reference or not-null rule (0 when none).

    Each table is read once: its rules are conditional counts of one aggregate. Key
    lookups are left joins to the (size-checked, broadcast) key lists, and repeats are
    counted per key after a partial aggregate, so only one row per key is shuffled."""
    acct = bounded_broadcast(accounts.select("account_id").distinct().withColumn("_acct", F.lit(True)))
    sym = bounded_broadcast(symbols.select("symbol_id").distinct().withColumn("_sym", F.lit(True)))

    def rules(totals: DataFrame) -> DataFrame:
        names = totals.columns
        cols = [F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names]
        return totals.select(*cols).unpivot([], names, "rule", "violations")

    a = activities.select("account_id", "symbol_id", "response_seq", "item_no", "currency")
    a = a.join(acct, "account_id", "left").join(sym, "symbol_id", "left")
    per_record = a.groupBy("response_seq", "item_no").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("_acct").isNull()).alias("_unknown_account"),
        F.count_if((F.col("symbol_id") != 0) & F.col("_sym").isNull()).alias("_unknown_symbol"),
        F.count_if(F.col("currency").isNull()).alias("_null_currency"),
    )
    activity_rules = rules(per_record.agg(
        F.sum("_unknown_account").alias("activities_unknown_account"),
        F.sum("_unknown_symbol").alias("activities_unknown_symbol"),
        F.sum(F.col("_n") - 1).alias("activities_repeated"),
        F.sum("_null_currency").alias("activities_null_currency"),
    ))
    position_rules = rules(positions.select("symbol_id", "current_market_value").join(sym, "symbol_id", "left").agg(
        F.count_if(F.col("_sym").isNull()).alias("positions_unknown_symbol"),
        F.count_if(F.col("current_market_value").isNull()).alias("positions_null_value"),
    ))
    sod_usd_zero = (F.col("kind") == "sodCombinedBalances") & (F.col("item_no") == 1) & (F.col("cash") == 0)
    balance_rules = rules(balances.agg(F.count_if(sod_usd_zero).alias("balances_zero_usd_sod_cash")))
    per_day = fx.groupBy("rate_date").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("cad_per_usd").isNull()).alias("_null")
    )
    fx_rules = rules(per_day.agg(F.sum("_null").alias("fx_null_rate"), F.sum(F.col("_n") - 1).alias("fx_repeated_date")))
    symbol_rules = rules(symbols.agg(F.count_if(F.col("prev_day_close_price").isNull()).alias("symbols_null_close")))
    return (
        activity_rules.unionByName(position_rules)
        .unionByName(balance_rules)
        .unionByName(fx_rules)
        .unionByName(symbol_rules)
    )


# ------------------------------------------------------------------ loading the star


@dataclass
class FlatTables:
    """Daily holdings, ledger, transfers and one rate per date, the input of a star load."""

    positions: DataFrame  # account_id, date, symbol, value
    trades: DataFrame  # account_id, response_seq, item_no, date, symbol, quantity, total_cost
    transfers: DataFrame  # account_id, response_seq, item_no, date, added
    rates: DataFrame  # date, rate
    symbol_names: DataFrame | None = None  # symbol, name
    as_of: dt.date | None = None  # the date that the tables were computed for
    days: DataFrame | None = None  # account_id, date, is_cash: what ``positions`` replace, if not all it holds
    accounts: DataFrame | None = None  # account_id: whose trades and transfers these are, if not everyone's


def _path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}"


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_exists(spark, path) else None


def append_dimension(spark: SparkSession, path: str, candidates: DataFrame, value: str, id_col: str,
                     attributes: DataFrame | None = None) -> DataFrame:
    """Append unseen values to a dimension with the next ids; returns the whole dimension."""
    existing = _read(spark, path)
    new = extend_dimension(existing, candidates, value, id_col)
    if attributes is not None:
        new = new.join(attributes, value, "left")
    new.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def month_digest(df: DataFrame) -> DataFrame:
    """(month, rows, two 64-bit row-hash sums) per month: an order-free fingerprint of a
    month's rows, computed with partial aggregation (one small row per month and task
    is shuffled). Null flags enter the hash, so a null cannot trade places with a value."""
    cols = [F.col(c) for c in df.columns if c != MONTH]
    fields = [*cols, *[c.isNull() for c in cols]]
    h1 = F.xxhash64(*fields).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("second"), *fields).cast("decimal(38,0)")
    return df.groupBy(MONTH).agg(F.count(F.lit(1)).alias("_n"), F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2"))


def changed_months(new: DataFrame, existing: DataFrame, replace_key: list[str] | None = None) -> list:
    """Months holding a ``new`` row that ``existing`` lacks or, given ``replace_key``, an ``existing``
    row that is gone from the ``new`` rows of its key.

    Months whose fingerprints agree hold the same rows and are skipped without a
    shuffle of their rows; only the others (the latest month of a daily load, or
    months shared with another batch) are compared row by row."""
    touched = [r[0] for r in new.select(MONTH).distinct().collect()]
    a, b = month_digest(new), month_digest(existing.where(F.col(MONTH).isin(touched)))
    same = (F.col("a._n") == F.col("b._n")) & (F.col("a._h1") == F.col("b._h1")) & (F.col("a._h2") == F.col("b._h2"))
    candidates = a.alias("a").join(b.alias("b"), MONTH, "left").where(~F.coalesce(same, F.lit(False))).select(MONTH)
    months = [r[0] for r in candidates.collect()]
    if not months:
        return []
    in_months = F.col(MONTH).isin(months)
    new, existing = new.where(in_months), existing.where(in_months)
    differing = new.subtract(existing).select(MONTH)
    if replace_key:
        gone = existing.join(new.select(*replace_key).distinct(), replace_key, "left_semi").select(*new.columns).subtract(new)
        differing = differing.union(gone.select(MONTH))
    differing = differing.distinct()
    return [r[0] for r in differing.collect()]


def merge_months(spark: SparkSession, path: str, new: DataFrame, replace_key: list[str], replace: bool = True) -> int:
    """Merge ``new`` rows (with a ``month`` column) into the fact at ``path``: stored rows sharing
    ``replace_key`` with a new row are replaced or, without ``replace``, kept instead of it. Only months
    that change are rewritten. Returns the number of months rewritten."""
    if not path_exists(spark, path):
        new.write.mode("overwrite").partitionBy(MONTH).parquet(path)
        # Months are directory names of the stored fact: counting them reads no row data.
        return spark.read.schema(new.schema).parquet(path).select(MONTH).distinct().count()
    # A fact without rows has no files to take a schema from.
    existing = spark.read.schema(new.schema).parquet(path).select(*new.columns)
    if not replace:
        new = new.join(existing.select(*replace_key).distinct(), replace_key, "left_anti").select(*existing.columns)
    months = changed_months(new, existing, replace_key)
    if not months:
        return 0
    in_months = F.col(MONTH).isin(months)
    fresh = new.where(in_months)
    kept = existing.where(in_months).join(fresh.select(*replace_key).distinct(), replace_key, "left_anti")
    staged = kept.unionByName(fresh).checkpoint(eager=True)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path)
    return len(months)


def replace_days(spark: SparkSession, path: str, new: DataFrame, days: DataFrame, cash_id: int | None) -> int:
    """Puts ``new`` positions in place of the stored ones of ``days`` (account_id, date_id, is_cash, month).
    Reads and rewrites the months of these days only; returns their number."""
    months = [r[0] for r in days.select(MONTH).distinct().collect()]
    if not months:
        return 0
    stored = spark.read.schema(new.schema).parquet(path).select(*new.columns).where(F.col(MONTH).isin(months))
    stored = stored.withColumn("is_cash", F.col("symbol_id").eqNullSafe(F.lit(cash_id)))
    kept = stored.join(bounded_broadcast(days.drop(MONTH)), ["account_id", "date_id", "is_cash"], "left_anti")
    staged = kept.select(*new.columns).unionByName(new).checkpoint(eager=True)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path)
    # Months that have no rows any more are not part of that write.
    for month in set(months) - {r[0] for r in staged.select(MONTH).distinct().collect()}:
        staged.where(F.col(MONTH) == month).drop(MONTH).write.mode("overwrite").parquet(f"{path}/{MONTH}={month}")
    return len(months)


def unresolved(flat: FlatTables) -> DataFrame:
    """Trades and transfers that the facts cannot hold, with the reason."""
    trades = flat.trades.select(
        F.lit("trades").alias("fact"), "account_id", "response_seq", "item_no", "date", "symbol", "quantity",
        F.col("total_cost").alias("value"),
        F.when(F.col("date").isNull(), "no_date").when(F.col("symbol").isNull(), "no_symbol").alias("reason"),
    )
    transfers = flat.transfers.select(
        F.lit("transfers").alias("fact"), "account_id", "response_seq", "item_no", "date", F.col("added").alias("value"),
        F.when(F.col("date").isNull(), "no_date").alias("reason"),
    )
    return trades.unionByName(transfers, allowMissingColumns=True).where(F.col("reason").isNotNull())


def load_star(spark: SparkSession, flat: FlatTables, location: str) -> dict[str, int]:
    """Write dimensions, then the four facts, idempotently. Returns months rewritten per fact."""
    # Each input feeds a dimension and a fact: compute it once and cut the lineage
    # (a reliable checkpoint survives the loss of executors).
    # The four are independent, so they run as concurrent jobs.
    stored = concurrently({
        name: (lambda df=getattr(flat, name): df.checkpoint(eager=True))
        for name in ("positions", "trades", "transfers", "rates")
    })
    flat = replace(flat, **stored)
    loads = _read(spark, _path(location, "loads"))
    newest = None if loads is None else loads.agg(F.max("as_of")).first()[0]
    latest = newest is None or flat.as_of is None or flat.as_of >= newest
    if latest:
        rejects, earlier = unresolved(flat), _read(spark, _path(location, "rejects"))
        if flat.accounts is not None and earlier is not None:
            others = earlier.join(flat.accounts.select("account_id"), "account_id", "left_anti")
            rejects = others.unionByName(rejects).checkpoint(eager=True)
        rejects.write.mode("overwrite").parquet(_path(location, "rejects"))
    dims = {name: _path(location, f"dims/{name}") for name in ("accounts", "symbols", "dates")}
    facts = {name: _path(location, f"facts/{name}") for name in ("positions", "trades", "transfers", "exchange_rate")}

    accounts = (
        flat.positions.select("account_id")
        .unionByName(flat.trades.select("account_id"))
        .unionByName(flat.transfers.select("account_id"))
        .distinct()
    )
    stored_accounts = _read(spark, dims["accounts"])
    new_accounts = accounts if stored_accounts is None else accounts.join(stored_accounts, "account_id", "left_anti")

    symbols = flat.positions.select("symbol").unionByName(flat.trades.select("symbol"))

    dates = (
        flat.positions.select("date")
        .unionByName(flat.trades.select("date"))
        .unionByName(flat.transfers.select("date"))
        .unionByName(flat.rates.select("date"))
    )
    stored_dates = _read(spark, dims["dates"])
    new_dates = date_dimension(dates)
    if stored_dates is not None:
        new_dates = new_dates.join(stored_dates.select("date_id"), "date_id", "left_anti")

    # The three dimensions are independent of each other; the facts need the symbol ids.
    written = concurrently({
        "accounts": lambda: new_accounts.write.mode("append").parquet(dims["accounts"]),
        "symbols": lambda: append_dimension(spark, dims["symbols"], symbols, "symbol", "symbol_id", flat.symbol_names),
        "dates": lambda: new_dates.write.mode("append").parquet(dims["dates"]),
    })
    sym_ids = written["symbols"].select("symbol", "symbol_id")
    positions = flat.positions.join(sym_ids, "symbol", "inner").select(
        fact_id("account_id", "date", "symbol").alias("position_id"),
        "account_id",
        "symbol_id",
        yyyymmdd("date").alias("date_id"),
        F.lit(None).cast("decimal(18,4)").alias("quantity"),
        "value",
        month_of("date").alias(MONTH),
    )
    trades = flat.trades.where(F.col("date").isNotNull()).join(sym_ids, "symbol", "inner").select(
        record_id().alias("trade_id"),
        "account_id",
        "symbol_id",
        yyyymmdd("date").alias("date_id"),
        "quantity",
        F.col("total_cost").alias("value"),
        "response_seq",
        "item_no",
        month_of("date").alias(MONTH),
    )
    transfers = flat.transfers.where(F.col("date").isNotNull()).select(
        record_id().alias("transfer_id"),
        "account_id",
        yyyymmdd("date").alias("date_id"),
        F.col("added").alias("deposit"),
        "response_seq",
        "item_no",
        month_of("date").alias(MONTH),
    )
    rates = flat.rates.select(
        fact_id("date").alias("ex_id"), yyyymmdd("date").alias("date_id"), F.col("rate").alias("cad_usd"),
        month_of("date").alias(MONTH),
    )
    # Each fact lives in its own folder, so the merges are independent concurrent jobs.
    keyed = {
        "positions": (positions, ["account_id", "date_id"]),
        "trades": (trades, ["trade_id"]),
        "transfers": (transfers, ["transfer_id"]),
        "exchange_rate": (rates, ["date_id"]),
    }
    merges = {
        name: (lambda name=name, rows=rows, key=key: merge_months(spark, facts[name], rows, key, latest))
        for name, (rows, key) in keyed.items()
    }
    if flat.days is not None and path_exists(spark, facts["positions"]):
        days = flat.days.select("account_id", yyyymmdd("date").alias("date_id"), "is_cash", month_of("date").alias(MONTH))
        cash = sym_ids.where(F.col("symbol") == CASH).agg(F.min("symbol_id")).first()[0]
        merges["positions"] = lambda: replace_days(spark, facts["positions"], positions, days, cash)
    rewritten = concurrently(merges)
    # Noted last: a load that was cut off is repeated as the latest one.
    if flat.as_of is not None and (newest is None or flat.as_of > newest):
        spark.range(1).select(F.lit(flat.as_of).alias("as_of")).write.mode("append").parquet(_path(location, "loads"))
    return rewritten


def read_star(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """Dimensions and facts of a star at ``location``."""
    names = ["dims/accounts", "dims/symbols", "dims/dates", "facts/positions", "facts/trades", "facts/transfers",
             "facts/exchange_rate"]
    return {n.split("/")[1]: spark.read.parquet(_path(location, n)) for n in names}


def stored_positions(spark: SparkSession, location: str) -> DataFrame:
    """The positions fact with natural keys: (account_id, date, symbol, value)."""
    positions, symbols, dates = (spark.read.parquet(_path(location, n)) for n in ("facts/positions", "dims/symbols", "dims/dates"))
    named = positions.join(symbols.select("symbol_id", "symbol"), "symbol_id").join(dates, "date_id")
    return named.select("account_id", "date", "symbol", "value")


def stored_history(spark: SparkSession, location: str, fact: str, accounts, as_of) -> DataFrame:
    """Rows of a stored fact (positions, trades or transfers) with their date and symbol, for the chosen
    accounts (all when empty) up to ``as_of``. Months after it are not read."""
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    rows = spark.read.parquet(_path(location, f"facts/{fact}")).where(F.col(MONTH) <= day.year * 100 + day.month)
    if "symbol_id" in rows.columns:
        symbols = spark.read.parquet(_path(location, "dims/symbols")).select("symbol_id", "symbol")
        rows = rows.join(bounded_broadcast(symbols), "symbol_id")
    return history_filter(rows.withColumn("date", F.to_date(F.col("date_id").cast("string"), "yyyyMMdd")), accounts, day)


def history_filter(df: DataFrame, accounts, as_of) -> DataFrame:
    """Rows of the chosen accounts (all when empty) dated on or before ``as_of``."""
    out = df.where(F.col("date") <= F.lit(as_of).cast("date"))
    accounts = list(accounts or [])
    if accounts:
        out = out.where(F.col("account_id").isin(accounts))
    return out
