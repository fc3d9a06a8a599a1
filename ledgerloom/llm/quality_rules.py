"""Quality rules: base text statistics and a hashed n-gram log-likelihood ratio.

Words and word pairs of a text are hashed into a fixed number of buckets. Two multinomials over
the buckets, one counted over trusted texts and one over the whole raw corpus, give each bucket a
log-likelihood ratio. A document's score is the mean ratio of its n-grams; a document is kept if
it passes the base rules and its score reaches the threshold. Everything is built-in column work:
the only shuffle holds one row per bucket and task, and only the bucket table (a fixed size)
reaches the Spark driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text import WORD, constant_array, words

BUCKETS = 16_384
#: Mean log ratio per n-gram that a kept document reaches.
THRESHOLD = -0.07
SYMBOLS = r"[^#*$%&|<>]+"
MIN_WORDS = 50


def _hashes(word_list: Column) -> Column:
    return F.transform(word_list, lambda w: F.xxhash64(w))


def _runs(h: Column, n: int) -> Column:
    """All runs of ``n`` neighbouring elements as structs with fields 0 to n - 1. Lambdas below see
    only these, never another column: a filter on the result may make the optimizer write a column's
    expression into its uses, and inside a lambda it would run once per element."""
    size = F.greatest(F.size(h) - (n - 1), F.lit(0))
    return F.arrays_zip(*[F.slice(h, i + 1, size).alias(str(i)) for i in range(n)])


def _grams(h: Column) -> Column:
    """Buckets of all words and word pairs, from the word hashes."""
    pairs = F.transform(_runs(h, 2), lambda x: F.xxhash64(x["0"], x["1"]))
    return F.transform(F.concat(h, pairs), lambda x: F.pmod(x, F.lit(BUCKETS)).cast("int"))


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Adds n_repeat_words, the number of words inside 3-word windows that occur at least twice in
    the text, from the word hashes ``_h``."""
    windows = F.transform(_runs(F.col("_h"), 3), lambda x: F.xxhash64(x["0"], x["1"], x["2"]))
    df = df.withColumn("_windows", windows)
    placed = F.array_sort(F.transform("_windows", lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    unique = F.size(F.array_distinct("_windows")) == F.size("_windows")
    df = df.withColumn("_sorted", F.when(~unique, placed))
    twice = F.filter(_runs(F.col("_sorted"), 2), lambda x: x["0"]["h"] == x["1"]["h"])
    starts = F.flatten(F.transform(twice, lambda x: F.array(x["0"]["i"], x["1"]["i"])))
    df = df.withColumn("_starts", F.array_sort(F.array_distinct(starts)))
    # Overlapping windows share words: a window adds at most the distance to the next one.
    added = F.transform(_runs(F.col("_starts"), 2), lambda x: F.least(F.lit(3), x["1"] - x["0"]))
    covered = F.when(F.size("_starts") > 0, F.aggregate(added, F.lit(3), lambda a, b: a + b))
    df = df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    return df.drop("_windows", "_sorted", "_starts")


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with word_chars, n_symbols, n_dup_lines, n_repeat_words, n_words, base_failed and
    the word hashes ``_h``. Null and empty texts have no words and fail the base rules."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(WORD))
    staged = docs.withColumn("_w", words(text)).withColumn("_lines", lines)
    staged = staged.withColumn("_h", _hashes(F.col("_w")))
    n_words = F.size("_w").cast("long")
    out = staged.withColumns(
        {
            "n_words": n_words,
            "word_chars": F.char_length(F.array_join("_w", "")).cast("long"),
            "n_symbols": F.char_length(F.regexp_replace(body, SYMBOLS, "")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        }
    )
    out = _with_repeated_words(out)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return out.withColumn("base_failed", failed).drop("_w", "_lines")


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """Occurrences of every n-gram bucket over all rows of ``texts``."""
    hashed = texts.select(_hashes(words(text)).alias("h"))
    rows = hashed.select(F.explode(_grams(F.col("h"))).alias("b")).groupBy("b").count().collect()
    counts = np.zeros(BUCKETS)
    for b, n in rows:
        counts[b] = n
    return counts


def likelihood_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log ratio of the two smoothed multinomials per bucket; zero everywhere without target texts."""
    if target.sum() == 0:
        return np.zeros(len(raw))
    p = (target + 1) / (target.sum() + len(target))
    q = (raw + 1) / (raw.sum() + len(raw))
    return np.log(p / q)


def apply_quality_rules(
    docs: DataFrame, trusted: DataFrame, text: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """Every row of ``docs`` with its statistics, ``score`` and ``kept``.

    ``trusted`` holds the texts (same column name) whose language the kept documents should
    resemble. Repeated rows are scored alike and all returned. Columns of ``docs`` named like an
    added column are replaced.
    """
    ratios = constant_array(likelihood_ratios(bucket_counts(trusted, text), bucket_counts(docs, text)))
    scored = text_statistics(docs, text).withColumn("_g", _grams(F.col("_h")))
    total = F.aggregate("_g", F.lit(0.0), lambda a, b: a + F.get(ratios, b))
    scored = scored.withColumn("score", total / F.greatest(F.size("_g"), F.lit(1)))
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold)).drop("_h", "_g")
