"""Toxicity scores from a small recurrent network that reads every window of a text.

A window is a run of words; windows overlap, so words near the end of one are read again with what
follows them. A word enters the network as the sum of vectors of the whole word and of its character
n-grams, so spellings that the training texts lack still look familiar. Long runs of letters, as in
scripts without blanks, enter as several overlapping parts. One gated recurrent layer
reads the window forwards and one backwards, attention pools their states, and a logistic unit
scores the window. A document scores as its highest window.

Training is plain numpy on a bounded sample of labelled documents. Labels belong to documents,
not windows, so in each round the current network picks the window of a document that counts.
Scoring runs in Arrow batches of whole texts; nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tokens import slices

WINDOW, STRIDE = 32, 24
#: Rows of the hashed vector tables of words and character n-grams, width of vectors and states.
BUCKETS, WIDTH, HIDDEN = 1 << 17, 8, 8
#: Labelled documents used for training, at most (each kind gives up to half).
SAMPLE_ROWS = 4_000
#: Score from which a document is predicted toxic.
THRESHOLD = 0.7
WORDS = re.compile(r"[^\W\d_]+")
#: Characters of a word that enters the network as one, and from one part of a longer run to the next.
LONGEST, STEP = 20, 10
#: Words whose vectors a worker remembers.
MAX_CACHE = 300_000
#: Windows that are scored at once.
SCORED = 2048
PRIME = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str) -> list[str]:
    """The lower-case words of a text in order. A run of more than LONGEST letters gives parts of at
    most that length; each begins STEP letters after the one before, and the last ends the run."""
    words = WORDS.findall(text.lower())
    if max(map(len, words), default=0) <= LONGEST:
        return words
    return [w[at : at + LONGEST] for w in words for at in range(0, max(len(w) - LONGEST + STEP, 1), STEP)]


def _row(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(40)).astype(np.int64) % BUCKETS


def word_rows(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of lower-case words: one row per whole word, and a matrix of rows for the beginnings
    and the 4-character n-grams of each (word ends marked), with -1 where a word has no more. Words
    have at most LONGEST characters."""
    chars = np.array([f"<{w}>" for w in words], dtype=f"U{LONGEST + 2}")
    chars = chars.view(np.uint32).reshape(len(words), -1).astype(np.uint64)
    with np.errstate(over="ignore"):
        whole, grams = np.zeros(len(words), np.uint64), []
        for i in range(chars.shape[1]):
            whole = (whole ^ chars[:, i]) * PRIME
            if 3 <= i < 10:  # the word's first 3 to 9 characters
                grams.append(np.where(chars[:, i : i + 1] > 0, _row(whole[:, None]) + BUCKETS, -1))
        h = np.zeros((len(words), chars.shape[1] - 3), np.uint64)
        for i in range(4):
            h = (h ^ chars[:, i : i + h.shape[1]]) * PRIME
        grams.append(np.where(chars[:, 3:] > 0, _row(h + PRIME) + BUCKETS, -1))
    return _row(whole), np.concatenate(grams, axis=1)


@dataclass
class Network:
    """Vector tables and weights; gates are stored side by side (update, reset, candidate)."""

    vectors: np.ndarray  # 2 * BUCKETS x WIDTH
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @staticmethod
    def fresh(vectors: np.ndarray, seed: int = 3) -> Network:
        rng = np.random.default_rng(seed)

        def draw(*shape: int) -> np.ndarray:
            return (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)

        w = {}
        for side in "fb":
            w |= {f"W{side}": draw(WIDTH, 3 * HIDDEN), f"U{side}": draw(HIDDEN, 3 * HIDDEN)}
            w[f"b{side}"] = np.zeros(3 * HIDDEN, np.float32)
        w |= {"att": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        return Network(vectors, w)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(x: np.ndarray, mask: np.ndarray, w: dict, side: str) -> tuple[np.ndarray, list]:
    """States of one gated layer over windows ``x`` (steps x windows x WIDTH), with what the
    backward pass needs. Steps behind a window's end keep its state."""
    u, h, hid = w[f"U{side}"], np.zeros((x.shape[1], HIDDEN), np.float32), HIDDEN
    steps = range(len(x)) if side == "f" else range(len(x) - 1, -1, -1)
    states, kept = np.empty((len(x), x.shape[1], HIDDEN), np.float32), []
    gates = x @ w[f"W{side}"] + w[f"b{side}"]
    for t in steps:
        zr = _sigmoid(gates[t][:, : 2 * hid] + h @ u[:, : 2 * hid])
        z, r = zr[:, :hid], zr[:, hid:]
        c = np.tanh(gates[t][:, 2 * hid :] + (r * h) @ u[:, 2 * hid :])
        z = z * mask[t][:, None]
        kept.append((t, h, z, r, c))
        h = h + z * (c - h)
        states[t] = h
    return states, kept


def score_windows(net: Network, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Logit per window."""
    w = net.weights
    forward, kf = _read(x, mask, w, "f")
    backward, kb = _read(x, mask, w, "b")
    h = np.concatenate([forward, backward], axis=2)
    a = h @ w["att"] - 1e9 * (1 - mask)
    a = np.exp(a - a.max(0))
    a /= a.sum(0)
    pooled = np.einsum("tn,tnh->nh", a, h)
    return pooled @ w["out"] + w["bias"][0], (h, a, pooled, kf, kb)


def _unread(x: np.ndarray, dh_all: np.ndarray, mask: np.ndarray, kept: list, w: dict, side: str, grads: dict):
    """Backward pass through one gated layer; returns the gradient of its inputs."""
    u, hid = w[f"U{side}"], HIDDEN
    dx, dh = np.zeros_like(x), np.zeros((x.shape[1], hid), np.float32)
    du, dgates = np.zeros_like(u), np.zeros((len(x), x.shape[1], 3 * hid), np.float32)
    for t, h, z, r, c in reversed(kept):
        dh = dh + dh_all[t]
        dc = dh * z * (1 - c * c)
        m = np.maximum(mask[t][:, None], 1e-9)
        dz = dh * (c - h) * z * (1 - z / m)
        drh = dc @ u[:, 2 * hid :].T
        dr = drh * h * r * (1 - r)
        g = np.concatenate([dz, dr, dc], axis=1)
        du[:, : 2 * hid] += h.T @ g[:, : 2 * hid]
        du[:, 2 * hid :] += (r * h).T @ dc
        dh = dh * (1 - z) + drh * r + g[:, : 2 * hid] @ u[:, : 2 * hid].T
        dgates[t] = g
    grads[f"U{side}"] = du
    grads[f"W{side}"] = np.einsum("tnd,tng->dg", x, dgates)
    grads[f"b{side}"] = dgates.sum((0, 1))
    dx += dgates @ w[f"W{side}"].T
    return dx


def gradients(net: Network, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> tuple[float, dict, np.ndarray]:
    """Mean logistic loss of windows, its gradient per weight, and that of the inputs."""
    w = net.weights
    logit, (h, a, pooled, kf, kb) = score_windows(net, x, mask)
    p = _sigmoid(logit)
    loss = float(-np.mean(y * np.log(p + 1e-7) + (1 - y) * np.log(1 - p + 1e-7)))
    d = ((p - y) / len(y)).astype(np.float32)
    grads = {"out": pooled.T @ d, "bias": np.array([d.sum()], np.float32)}
    dpooled = d[:, None] * w["out"]
    da = np.einsum("tnh,nh->tn", h, dpooled)
    ds = a * (da - (a * da).sum(0))
    grads["att"] = np.einsum("tn,tnh->h", ds, h)
    dh = a[:, :, None] * dpooled + ds[:, :, None] * w["att"]
    dx = _unread(x, dh[:, :, :HIDDEN], mask, kf, w, "f", grads)
    dx += _unread(x, dh[:, :, HIDDEN:], mask, kb, w, "b", grads)
    return loss, grads, dx


class Reader:
    """Turns texts into windows of word numbers, and word numbers into input vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.numbers: dict[str, int] = {}
        self.inputs = np.zeros((1, WIDTH), np.float32)

    def _learn(self, new: list[str]) -> None:
        for at in range(0, len(new), 20_000):
            part = new[at : at + 20_000]
            whole, grams = word_rows(part)
            known = grams >= 0
            chars = np.zeros((len(part), WIDTH), np.float32)
            for j in range(grams.shape[1]):
                own = np.flatnonzero(known[:, j])
                chars[own] += self.vectors[grams[own, j]]
            vectors = self.vectors[whole] + chars / np.sqrt(np.maximum(known.sum(1), 1))[:, None]
            self.numbers |= zip(part, range(len(self.inputs), len(self.inputs) + len(part)))
            self.inputs = np.concatenate([self.inputs, vectors.astype(np.float32)])

    def windows(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers (steps x windows; 0 behind the end) and the text of each window. A text has
        a window at every STRIDE words, up to the one that reaches its end; at least one."""
        words = [split_words(t) for t in texts]
        if len(self.numbers) > MAX_CACHE:
            self.numbers, self.inputs = {}, self.inputs[:1]
        new = list({w for own in words for w in own if w not in self.numbers})
        if new:
            self._learn(new)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        flat = np.fromiter((self.numbers[w] for own in words for w in own), np.int64, int(sizes.sum()))
        flat = np.concatenate([flat, [0]])
        counts = np.maximum(1, -(-(sizes - WINDOW) // STRIDE) + 1)
        owner = np.repeat(np.arange(len(words)), counts)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        ends = np.cumsum(sizes)
        at = (ends - sizes)[owner] + nth * STRIDE + np.arange(WINDOW)[:, None]
        return np.where(at < ends[owner], flat[np.minimum(at, len(flat) - 1)], 0), owner


def score_texts(net: Network, reader: Reader, texts: list[str]) -> np.ndarray:
    """Highest window probability per text. A text without words scores as an empty window."""
    numbers, owner = reader.windows(texts)
    best = np.full(len(texts), -np.inf, np.float32)
    for at in range(0, len(owner), SCORED):
        part = numbers[:, at : at + SCORED]
        logit, _ = score_windows(net, reader.inputs[part], _mask(part))
        np.maximum.at(best, owner[at : at + SCORED], logit)
    return _sigmoid(best.astype(np.float64))


def _mask(numbers: np.ndarray) -> np.ndarray:
    mask = (numbers > 0).astype(np.float32)
    mask[0] = 1  # an empty window still has one (blank) step
    return mask


def starting_vectors(texts: list[str], toxic: np.ndarray, seed: int = 5) -> np.ndarray:
    """Vector tables whose first component says how much more often a word or character n-gram is
    seen in toxic documents (as far as that is no chance); the others start small and random."""
    seen = np.zeros((2, 2 * BUCKETS))
    for text, y in zip(texts, toxic):
        if own := list(set(split_words(text))):
            whole, grams = word_rows(own)
            seen[int(y), np.unique(np.concatenate([whole, grams[grams >= 0]]))] += 1
    n = np.bincount(np.asarray(toxic, int), minlength=2)[:, None]
    sure = np.maximum(seen - 1.5 * np.sqrt(seen), 0) * [[0], [1]] + seen * [[1], [0]]
    rate = (sure + 0.5) / (n + 1)
    vectors = np.random.default_rng(seed).normal(size=(2 * BUCKETS, WIDTH)) * 0.05
    vectors[:, 0] = np.clip(np.log(rate[1] / rate[0]), 0, 4) / 2
    return vectors.astype(np.float32)


def train(texts: list[str], toxic: np.ndarray, rounds: int = 6, seed: int = 11) -> Network:
    """Fits the network; without documents of both kinds it scores every text as clean."""
    toxic = np.asarray(toxic, dtype=np.float32)
    if not len(toxic) or toxic.min() == toxic.max():
        net = Network.fresh(np.zeros((2 * BUCKETS, WIDTH), np.float32))
        net.weights["out"][:] = 0
        net.weights["bias"][:] = -5
        return net
    net = Network.fresh(starting_vectors(texts, toxic))
    rng = np.random.default_rng(seed)
    # The network learns from documents whose own words did not shape their vectors: each half of the
    # documents is read with the vectors of the other half.
    half = rng.permutation(len(texts)) % 2
    parts, inputs, size = [], [], 0
    for side in (0, 1):
        own, others = np.flatnonzero(half == side), np.flatnonzero(half != side)
        reader = Reader(starting_vectors([texts[i] for i in others], toxic[others]))
        found, owner = reader.windows([texts[i] for i in own])
        parts.append((np.where(found > 0, found + size, 0), own[owner]))
        inputs.append(reader.inputs)
        size += len(reader.inputs)
    x_of = np.concatenate(inputs)
    numbers, owner = np.concatenate([p[0] for p in parts], axis=1), np.concatenate([p[1] for p in parts])
    # The windows of a document that its most telling words point to, and some random ones: any
    # window of a clean document is clean.
    lead = x_of[numbers, 0].max(0) + rng.random(len(owner)) * 1e-3
    order = np.lexsort((-lead, owner))
    rank = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])  # within a document
    some = np.concatenate([order[rank < 4], rng.choice(len(owner), min(len(owner), 2 * len(texts)), replace=False)])
    some = np.unique(some)
    numbers, owner, lead = numbers[:, some], owner[some], lead[some]
    mask = _mask(numbers)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.weights.items()}
    step = 0
    for _ in range(rounds):
        order = np.lexsort((lead, owner))
        top = order[np.flatnonzero(np.diff(owner[order], append=-1))]
        clean = np.flatnonzero(toxic[owner] == 0)
        chosen = np.concatenate([top, rng.choice(clean, min(len(clean), len(top)), replace=False)])
        size = int(np.clip(len(chosen) // 25, 16, 256))  # small samples get enough steps too
        for _ in range(4):
            rng.shuffle(chosen)
            for at in range(0, len(chosen), size):
                own = chosen[at : at + size]
                _, grads, _ = gradients(net, x_of[numbers[:, own]], mask[:, own], toxic[owner[own]])
                step += 1
                for k, g in grads.items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    fair = m / (1 - 0.9**step), v / (1 - 0.99**step)
                    net.weights[k] -= (0.01 * fair[0] / (np.sqrt(fair[1]) + 1e-8)).astype(np.float32)
        lead = np.concatenate(
            [score_windows(net, x_of[numbers[:, a : a + 8192]], mask[:, a : a + 8192])[0] for a in range(0, len(owner), 8192)]
        )
    return net


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", sample: int = SAMPLE_ROWS
) -> Network:
    """Trains on at most ``sample`` documents of ``labels`` (``key``, ``toxic`` 0 or 1): those with
    the smallest hashes of their ids, up to half of each kind."""
    order = [F.xxhash64(key), F.col(key)]
    kinds = [labels.where(F.col("toxic") == y).orderBy(*order).limit(sample // 2) for y in (0, 1)]
    chosen = kinds[0].unionByName(kinds[1]).select(key, "toxic")
    rows = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("body")).join(F.broadcast(chosen), key)
    found = sorted((r.body, r.toxic) for r in rows.select("body", "toxic").toLocalIterator())
    return train([b for b, _ in found], np.array([y for _, y in found]))


def score_toxicity(docs: DataFrame, net: Network, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Every row of ``docs`` with ``score`` (0 to 1) and ``predicted`` (1: toxic). Null and empty
    texts score as a window without words; repeated rows score alike; columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(net)
    columns = [c for c in docs.columns if c.lower() not in ("score", "predicted")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(shared.value.vectors)
        for batch in batches:
            for at, n in slices(batch.column(text), 1_000_000):
                part = batch.slice(at, n)
                scores = score_texts(shared.value, reader, [t or "" for t in part.column(text).to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], names=[*columns, "score"])

    kept = docs.select(*[F.col(f"`{c}`") for c in columns])
    schema = kept.withColumn("score", F.lit(0.0)).schema
    scored = kept.mapInArrow(score, schema)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
