"""Quality scores learned from preferences between documents (Bradley-Terry).

A document's strength is a weighted sum of cheap text measures. For a pair of documents of which
one is labelled better, the model's probability of the right order is the logistic function of
the difference of strengths; the weights minimise that loss over all pairs of a good and a bad
labelled row. Pairs are not formed: rows of nearly equal strength are summed up where they lie, and
the sums are compared. The cut between good and bad is the strength at the quantile that matches the
share of bad rows. Scoring is a narrow projection of built-in columns.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.plan import materialized
from ledgerloom.llm.text import words

#: Rows whose strengths lie within one part of 1 / CELLS are compared with others as one.
CELLS = 32
#: Applies a function to the measures and labels of each part of the rows; the results.
Parts = Callable[[Callable[[np.ndarray, np.ndarray], object]], list]
#: Score given to a document whose strength lies exactly at the cut.
CUT_SCORE = 0.3


def measures(text: str) -> dict[str, Column]:
    """Text measures between about 0 and 1; null texts count as empty."""
    body = F.coalesce(F.col(text), F.lit(""))
    w = F.col("_w")
    chars = F.greatest(F.char_length(body), F.lit(1))
    n = F.greatest(F.size(w), F.lit(1))

    def share(pattern: str) -> Column:
        """Share of the characters left after the pattern's runs are taken out."""
        return F.char_length(F.regexp_replace(body, pattern, "")) / chars

    # Neighbours come zipped: a column named inside the lambda could be computed once per word.
    same = F.zip_with(w, F.slice(w, 2, n), lambda x, y: F.coalesce(x == y, F.lit(False)))
    repeats = F.size(F.filter(same, lambda x: x))
    return {
        "symbols": F.sqrt(share(r"[^#*$%&|<>~^=@_\\{}]+")),
        "shouting": F.sqrt(share(r"[^!?]+")),
        "capitals": F.sqrt(share(r"[^\p{Lu}]+")),
        "digits": F.sqrt(share(r"[^0-9]+")),
        "bars": F.sqrt(share(r"[^|]+")),
        "repeats": F.sqrt(repeats / n),
        "distinct": F.size(F.array_distinct(w)) / n,
        "word_length": F.least(F.char_length(F.array_join(w, "")) / n / 20, F.lit(2.0)),
        "length": F.log1p(F.size(w)) / 10,
        "short": (F.size(w) < 20).cast("double"),
    }


def _with_measures(docs: DataFrame, text: str) -> tuple[DataFrame, list[str]]:
    cols = measures(text)
    named = {f"_m_{k}": v.cast("double") for k, v in cols.items()}
    return docs.withColumn("_w", words(text)).withColumns(named).drop("_w"), list(named)


@dataclass(frozen=True)
class Ranking:
    """Weights per measure, the cut between bad and good strengths, and the scale of scores."""

    weights: np.ndarray
    cut: float
    scale: float


def _cells(x: np.ndarray, better: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the cells of strength (odd: good rows), and per cell the sums of products of (1, measures)."""
    numbers, at = np.unique(np.floor(x @ weights * CELLS) * 2 + (better == 1), return_inverse=True)
    rows = np.column_stack([np.ones(len(x)), x])[np.argsort(at, kind="stable")]
    ends = np.cumsum(np.bincount(at, minlength=len(numbers)))
    sums = [part.T @ part for part in np.split(rows, ends[:-1])] if len(x) else []
    return numbers, np.array(sums).reshape(-1, rows.shape[1], rows.shape[1])


def _compared(parts: Parts, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums per cell of all parts: those of good rows, those of bad rows."""
    found = parts(lambda x, better: _cells(x, better, weights))
    numbers, at = np.unique(np.concatenate([n for n, _ in found]), return_inverse=True)
    sums = np.zeros((len(numbers), len(weights) + 1, len(weights) + 1))
    np.add.at(sums, at, np.concatenate([s for _, s in found]))
    return sums[numbers % 2 == 1], sums[numbers % 2 == 0]


def _cut(parts: Parts, weights: np.ndarray, below: int) -> tuple[float, float]:
    """The strength with ``below`` rows under it, halfway to the next, and the deviation of strengths."""
    ends = parts(lambda x, _: (len(x), (s := x @ weights).sum(), s @ s, s.min(initial=np.inf), s.max(initial=-np.inf)))
    n, total, squares = (sum(e[i] for e in ends) for i in range(3))
    low, high = min(e[3] for e in ends), max(e[4] for e in ends)
    deviation = float(np.sqrt(max(squares / n - (total / n) ** 2, 0.0)))
    for _ in range(3):
        edges = np.linspace(low, high, 2001)[1:]
        counts = sum(parts(lambda x, _: np.searchsorted(np.sort(x @ weights), edges, side="right")))
        at = int(np.argmax(counts >= below))
        low, high = (edges[at - 1] if at else low), edges[at]
    near = parts(lambda x, _: ((s := x @ weights)[s <= high].max(initial=-np.inf), s[s > high].min(initial=np.inf)))
    last, following = max(a for a, _ in near), min(b for _, b in near)
    return float((last + following) / 2 if np.isfinite(following) else last), deviation


def _fit(parts: Parts, measured: int, steps: int = 30) -> Ranking:
    """Newton's method with a small ridge over all pairs of a good and a bad row. Without rows of both
    kinds there is no preference: all strengths are equal."""
    w, ridge = np.zeros(measured), 1e-3
    for _ in range(steps):
        good, bad = _compared(parts, w)
        if not len(good) or not len(bad):
            return Ranking(np.zeros(measured), -1.0, 1.0)
        (n1, x1), (n0, x0) = ((s[:, 0, 0], s[:, 0, 1:]) for s in (good, bad))
        ahead = (x1 @ w / n1)[:, None] - (x0 @ w / n0)[None, :]
        p = 1 / (1 + np.exp(np.clip(ahead, -30, 30)))  # probability of the wrong order
        q, pairs = p * (1 - p), n1.sum() * n0.sum()
        gradient = (x0.T @ (p.T @ n1) - x1.T @ (p @ n0)) / pairs + ridge * w
        both = x1.T @ q @ x0
        own = np.tensordot(q @ n0, good[:, 1:, 1:], 1) + np.tensordot(q.T @ n1, bad[:, 1:, 1:], 1)
        step = np.linalg.solve((own - both - both.T) / pairs + ridge * np.eye(measured), gradient)
        w = w - step / max(1.0, np.abs(step).max() / 5)
        if np.abs(step).max() < 1e-4:
            break
    cut, deviation = _cut(parts, w, round(n0.sum()))
    return Ranking(w, cut, max(deviation / 4, 1e-6))


def fit_pairs(x: np.ndarray, better: np.ndarray) -> Ranking:
    """Fits the weights on all pairs of a better and a worse row of ``x``."""
    return _fit(lambda function: [function(x, better)], x.shape[1])


def fit_ranking(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> Ranking:
    """Fits on all rows of ``labels`` (``key``, ``better`` 0 or 1). Their measures are written once below
    the session's checkpoint folder; only sums over them reach the Spark driver."""
    rows, names = _with_measures(docs.select(key, text), text)
    # Measured before the join: texts are not shuffled.
    rows = rows.select(key, *names).join(labels.where("better in (0, 1)").select(key, "better"), key)
    rows = materialized(rows.select(F.col("better").cast("double"), *names), "labelled_measures")

    def parts(function):
        def each(batches):
            data = [b.to_numpy(dtype=float) for b in batches]
            if data:
                data = np.concatenate(data)
                yield pd.DataFrame({"found": [pickle.dumps(function(data[:, 1:], data[:, 0]))]})

        found = [pickle.loads(r.found) for r in rows.mapInPandas(each, "found binary").collect()]
        return found or [function(np.empty((0, len(names))), np.empty(0))]

    return _fit(parts, len(names))


def score_quality(docs: DataFrame, ranking: Ranking, text: str = "text", threshold: float = CUT_SCORE) -> DataFrame:
    """Every row of ``docs`` with ``score`` (0 to 1) and ``predicted`` (1: good). Null and empty
    texts are scored as texts without words; columns of these names are replaced."""
    rows, names = _with_measures(docs, text)
    strength = sum((F.col(c) * float(w) for c, w in zip(names, ranking.weights)), F.lit(0.0))
    offset = float(np.log(CUT_SCORE / (1 - CUT_SCORE)))
    score = 1 / (1 + F.exp(-((strength - ranking.cut) / ranking.scale + offset)))
    return rows.withColumn("score", score).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    ).drop(*names)
