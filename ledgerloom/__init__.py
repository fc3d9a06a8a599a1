"""ledgerloom: brokerage ledger, portfolio performance and price analytics on Spark.

Every operator is a plain function from DataFrames to DataFrames, keyed by
``account_id`` (ledger and performance) or by ``(symbol_id, interval)``
(price series), so all accounts and symbols are processed in one plan.
Jobs that read a folder of landed Parquet tables live in :mod:`ledgerloom.jobs`.
"""

__version__ = "0.1.0"
