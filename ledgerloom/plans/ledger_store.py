"""A stored trade ledger that is brought up to date account by account.

A journal that lands late can restate trades that are years old, so an account with new records is
rebuilt from its whole history; all others are left alone. Every load writes the rebuilt accounts as a
new generation and then notes which accounts it holds; an account's current rows are those of its
latest noted generation. Nothing stored is rewritten, and a load that was cut off leaves no trace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.ledger import trade_ledger
from ledgerloom.session import path_exists

KEY = ["account_id", "response_seq", "item_no"]
CHANGES = [*KEY, "change", "date", "symbol", "quantity", "total_cost", "old_symbol", "old_total_cost"]


def _generations(spark: SparkSession, location: str) -> DataFrame:
    """account_id, landed_upto, as_of and generation of every account in every load."""
    return spark.read.parquet(f"{location}/generations")


def stored_ledger(spark: SparkSession, location: str) -> DataFrame:
    """The current ledger at ``location``."""
    latest = _generations(spark, location).groupBy("account_id").agg(F.max("generation").alias("generation"))
    return spark.read.parquet(f"{location}/rows").join(latest, ["account_id", "generation"]).drop("generation")


def _store(accounts: DataFrame, rows: DataFrame, location: str, generation: int, upto, as_of) -> None:
    rows.write.mode("overwrite").parquet(f"{location}/rows/generation={generation}")
    noted = accounts.select("account_id", F.lit(upto).cast("timestamp").alias("landed_upto"), F.lit(as_of).cast("date").alias("as_of"))
    noted.write.mode("overwrite").parquet(f"{location}/generations/generation={generation}")


def update_ledger(activities: DataFrame, pairs: DataFrame, fx: DataFrame, as_of, cutoff, location: str) -> DataFrame:
    """Brings the ledger at ``location`` up to date with all ``activities`` and returns what that added or
    restated: a row's new values, and the symbol and cost it had before.

    Only accounts with records landed since the last load are read in full and written; a run without
    new records changes nothing. A first run stores what had landed by ``cutoff`` before it goes on. An
    ``as_of`` other than the last one brings another exchange rate and rebuilds every account."""
    spark, location = activities.sparkSession, location.rstrip("/")
    landed_on = F.col("landed_at")
    if not path_exists(spark, f"{location}/generations"):
        old = activities.where(landed_on <= F.lit(cutoff).cast("timestamp"))
        _store(old.select("account_id").distinct(), trade_ledger(old, pairs, fx, as_of, end=as_of), location, 0, cutoff, as_of)
    last = _generations(spark, location).agg(
        F.max("generation").alias("generation"), F.max("landed_upto").alias("upto"), F.max_by("as_of", "generation").alias("as_of")
    ).first()
    generation, upto = (last["generation"] or 0) + 1, F.lit(last["upto"] if last["upto"] is not None else cutoff).cast("timestamp")
    new = activities if last["as_of"] is not None and str(last["as_of"]) != str(as_of) else activities.where(landed_on > upto)
    newest = new.agg(F.max("landed_at")).first()[0]

    before = stored_ledger(spark, location)
    if newest is not None:
        accounts = new.select("account_id").distinct()
        history = activities.join(accounts, "account_id", "left_semi").select(*activities.columns)
        _store(accounts, trade_ledger(history, pairs, fx, as_of, end=as_of), location, generation, newest, as_of)
        after = spark.read.parquet(f"{location}/rows/generation={generation}")
    else:
        after = before.limit(0)
    known = before.select(*KEY, F.col("symbol").alias("old_symbol"), F.col("total_cost").alias("old_total_cost"), F.lit(True).alias("_known"))
    restated = ~(F.col("symbol").eqNullSafe(F.col("old_symbol")) & F.col("total_cost").eqNullSafe(F.col("old_total_cost")))
    change = F.when(F.col("_known").isNull(), "added").when(restated, "restated")
    return after.join(known, KEY, "left").withColumn("change", change).where("change is not null").select(*CHANGES)
