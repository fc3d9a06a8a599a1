"""What a daily warehouse load has to do: the landed records that no earlier load has seen.

A load notes, under ``loaded``, what it has stored: for each account and day the response that its
holdings and its cash came from with a fingerprint of that response, and for each account a
fingerprint of its activity records. The next load takes the same fingerprints of what has landed,
which needs partial aggregates only, and computes holdings for the days and ledgers for the accounts
that differ. Of two responses for one account and day the higher numbered one stays, whichever is
loaded first. Exchange rates and cross-listed pairs are part of the fingerprints, so a restated rate
brings back every row that it changes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.fx import daily_rates, with_rate_on
from ledgerloom.functions.plan import bounded_broadcast, concurrently
from ledgerloom.session import path_exists

DAY = ["account_id", "date", "is_cash"]


@dataclass
class NewRecords:
    """What a load has to take in."""

    days: DataFrame  # account_id, date, is_cash, response_seq, digest
    accounts: DataFrame  # account_id, digest
    number: int  # of the load, from 0

    def positions(self, landed: DataFrame) -> DataFrame:
        """The position snapshots of the new days."""
        return _only(landed, self.days.where(~F.col("is_cash")), ["account_id", "snapshot_date"])

    def balances(self, landed: DataFrame) -> DataFrame:
        """The balance snapshots of the new days."""
        return _only(landed, self.days.where("is_cash"), ["account_id", "snapshot_date"])

    def balances_of_dates(self, landed: DataFrame) -> DataFrame:
        """All accounts' balance snapshots on dates with a new one, for figures across accounts."""
        return _only(landed, self.days.where("is_cash"), ["snapshot_date"])

    def activities(self, landed: DataFrame) -> DataFrame:
        """The whole history of accounts with new records."""
        return _only(landed, self.accounts, ["account_id"])


def _only(landed: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    # A daily load has few new keys; they are broadcast after a count, so the landed table is not shuffled.
    wanted = new.withColumnRenamed("date", "snapshot_date").select(*keys).distinct()
    return landed.join(bounded_broadcast(wanted), keys, "left_semi").select(*landed.columns)


def _fingerprint(df: DataFrame) -> Column:
    """An order-free sum of row hashes; null flags keep a null from trading places with a value."""
    columns = [F.col(c) for c in sorted(df.columns)]
    return F.sum(F.xxhash64(*columns, *[c.isNull() for c in columns]).cast("decimal(38,0)"))


def landed_days(positions: DataFrame, balances: DataFrame, fx: DataFrame) -> DataFrame:
    """Per account and day, for holdings and for cash: the winning response and its fingerprint."""

    def winning(df: DataFrame, is_cash: bool) -> DataFrame:
        by_response = df.groupBy("account_id", "snapshot_date", "response_seq").agg(_fingerprint(df).alias("digest"))
        best = by_response.groupBy("account_id", F.col("snapshot_date").alias("date")).agg(
            F.max(F.struct("response_seq", "digest")).alias("r")
        )
        return best.select("account_id", "date", F.lit(is_cash).alias("is_cash"), "r.response_seq", "r.digest")

    held = with_rate_on(winning(positions, False), "date", fx, "_rate")
    held = held.withColumn("digest", F.col("digest") + F.xxhash64("_rate")).drop("_rate")
    return held.unionByName(winning(balances, True)).withColumn("digest", F.col("digest").cast("string"))


def landed_accounts(activities: DataFrame, pairs: DataFrame, fx: DataFrame, as_of) -> DataFrame:
    """Per account: a fingerprint of its records and of the rates that its ledger is converted at."""
    pair_digest = pairs.agg(_fingerprint(pairs).cast("string")).first()[0]
    rates = daily_rates(fx).where(F.col("rate_date") <= F.lit(as_of).cast("date"))
    rate = rates.agg(F.max_by("rate", "rate_date").cast("string")).first()[0]
    found = activities.groupBy("account_id").agg(_fingerprint(activities).cast("string").alias("d"))
    return found.select("account_id", F.concat_ws("/", "d", F.lit(pair_digest), F.lit(rate)).alias("digest"))


def find_new(positions: DataFrame, balances: DataFrame, activities: DataFrame, pairs: DataFrame, fx: DataFrame,
             as_of, location: str) -> NewRecords | None:
    """The records that the warehouse at ``location`` has not taken in yet; None if there are none."""
    spark, noted = positions.sparkSession, f"{location.rstrip('/')}/loaded"
    days, accounts, number = landed_days(positions, balances, fx), landed_accounts(activities, pairs, fx, as_of), 0
    # Accounts are noted last, so a load that was cut off is repeated.
    if path_exists(spark, f"{noted}/accounts"):
        seen, known = spark.read.parquet(f"{noted}/days"), spark.read.parquet(f"{noted}/accounts")
        number = known.agg(F.max("load")).first()[0] + 1
        seen = seen.where(F.col("load") < number).groupBy(*DAY).agg(
            F.max_by(F.struct("response_seq", "digest"), "load").alias("old")
        )
        newer = F.col("old").isNull() | (F.col("response_seq") > F.col("old.response_seq"))
        restated = (F.col("response_seq") == F.col("old.response_seq")) & (F.col("digest") != F.col("old.digest"))
        days = days.join(seen, DAY, "left").where(newer | restated).drop("old")
        known = known.where("account_id is not null").groupBy("account_id").agg(F.max_by("digest", "load").alias("old"))
        accounts = accounts.join(known, "account_id", "left").where(~F.col("digest").eqNullSafe(F.col("old"))).drop("old")
    stored = concurrently({"days": lambda: days.checkpoint(eager=True), "accounts": lambda: accounts.checkpoint(eager=True)})
    if number and stored["days"].isEmpty() and stored["accounts"].isEmpty():
        return None
    return NewRecords(stored["days"], stored["accounts"], number)


def note(new: NewRecords, location: str) -> None:
    """Remembers that ``new`` is in the warehouse."""
    noted = f"{location.rstrip('/')}/loaded"
    new.days.write.mode("overwrite").parquet(f"{noted}/days/load={new.number}")
    # One row without an account keeps the number of a load that brought none.
    marked = new.accounts.unionByName(new.accounts.sparkSession.range(1).selectExpr("cast(null as long) account_id", "'' digest"))
    marked.write.mode("overwrite").parquet(f"{noted}/accounts/load={new.number}")
