"""Scalar column expressions: text clean-up, ISO times, money and rates.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 4)
RATE = DecimalType(12, 8)
CENTS = DecimalType(18, 2)

BASE_CURRENCY = "CAD"
FOREIGN_CURRENCY = "USD"
CANADIAN_LISTING = ".TO"
VENTURE_LISTING = ".V"

_ISO_LOCAL = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}(\.\d{1,9})?)"
_EDGE_SPACE = r"^\s+|\s+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_symbol(c: Column | str) -> Column:
    """Symbol as typed -> trimmed, upper-cased; null when null or empty."""
    s = F.upper(F.regexp_replace(col_of(c), _EDGE_SPACE, ""))
    return F.when(s != "", s)


def trim_space(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks); empty -> null."""
    s = F.regexp_replace(col_of(c), _EDGE_SPACE, "")
    return F.when(s != "", s)


def iso_day(c: Column | str) -> Column:
    """The local date in the first 10 characters of an ISO text; null if not a valid date."""
    head = F.substring(col_of(c), 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), head.try_cast("date"))


def iso_local_time(c: Column | str) -> Column:
    """ISO-8601 text with an offset -> exchange-local TIMESTAMP_NTZ, the offset dropped."""
    local = F.regexp_extract(col_of(c), _ISO_LOCAL, 0)
    return F.when(local != "", F.regexp_replace(local, "T", " ").try_cast("timestamp_ntz"))


def money(c: Column | str) -> Column:
    """Round half away from zero to 4 places and store as decimal(18,4)."""
    return F.round(col_of(c), 4).cast(MONEY)


def listing_currency(symbol: Column | str, given: Column | str | None = None, venture: bool = False) -> Column:
    """Currency of a row: the given one if present, else CAD for Canadian listings, else USD."""
    sym = col_of(symbol)
    canadian = sym.contains(CANADIAN_LISTING)
    if venture:
        canadian = canadian | sym.endswith(VENTURE_LISTING)
    guess = F.when(canadian, F.lit(BASE_CURRENCY)).otherwise(F.lit(FOREIGN_CURRENCY))
    return guess if given is None else F.coalesce(col_of(given), guess)


def to_double(c: Column | str) -> Column:
    return col_of(c).cast("double")


def days_since_epoch(ts: Column | str) -> Column:
    """Days since 1970-01-01 of a local timestamp, with the time of day as a fraction."""
    t = col_of(ts)
    seconds = F.hour(t) * 3600 + F.minute(t) * 60 + F.date_part(F.lit("SECOND"), t).cast("double")
    return F.unix_date(F.to_date(t)).cast("double") + seconds / 86400.0


def yyyymmdd(d: Column | str) -> Column:
    """A date as the number yyyyMMdd."""
    return F.date_format(col_of(d), "yyyyMMdd").cast("long")


def month_of(d: Column | str) -> Column:
    """Partition label of a date: its month as the number yyyyMM."""
    return F.date_format(col_of(d), "yyyyMM").cast("int")
