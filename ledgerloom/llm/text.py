"""Column expressions on whole texts that several operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space; every other character belongs to a word.
SPACE = r"[\x09-\x0D\x20]"
WORD = r"[^\x09-\x0D\x20]"


def words(text: Column | str) -> Column:
    """The words of a text in order; none for a null or blank text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{SPACE}+"), "")


def id_remainder(key: Column | str, modulus: int) -> Column:
    """crc32 of the key's decimal text, modulo ``modulus``: a stable split of rows into folds.
    A null key counts as empty text."""
    key = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")), F.lit(modulus))


def constant_array(values) -> Column:
    """A model's weights as one constant array expression; the optimizer folds it into a single
    literal, so rows look weights up without a join."""
    return F.split(F.lit(",".join(f"{v:.6g}" for v in values)), ",").cast("array<double>")
