"""SentencePiece encoding and decoding through a suffix array.

A batch's texts are cut before every run of blanks; no piece reaches across such a cut, so each
distinct fragment is encoded once. The new fragments of a batch are joined and indexed by a suffix
array as deep as the longest piece. A binary search finds the range of suffixes that begin with a
piece, for all pieces at once (by three characters first, then within their range); every hit is an edge from its start to its end. The edges are relaxed
in order of their ends: an edge extends the encoding of the text before it if the model would not
have merged anything across the seam, and for merge-ranked (BPE) models exactly one edge into each
position does. The result equals the library's own encoding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tokens import CUT, FragmentCoder, slices

BLANK = "▁"
MAX_SEAMS = 3_000_000
#: Bytes of new fragments that are encoded together; the suffix array needs about a hundred times as much memory.
BYTES = 500_000
#: Fragments that are learned in one step.
MAX_PART = 100_000
#: Bits of a character code.
BITS = 21


class PieceCoder(FragmentCoder):
    """Encodes texts with the vocabulary of a SentencePiece BPE model with byte fallback."""

    part = MAX_PART

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        ids = range(sp.vocab_size())
        self.texts = [sp.id_to_piece(i) for i in ids]
        special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i) for i in ids]
        self.rank = {self.texts[i]: -sp.get_score(i) for i in ids if not special[i]}
        self.bytes = {int(self.texts[i][3:5], 16): i for i in ids if sp.is_byte(i)}
        self.values = {i: v for v, i in self.bytes.items()}
        self.plain = ["" if s and i not in self.values else t for i, (s, t) in enumerate(zip(special, self.texts))]
        own = [i for i in ids if not special[i]]
        self.own = np.array(own)
        self.lengths = np.array([len(self.texts[i]) for i in own])
        self.deepest = int(self.lengths.max())
        chars = np.array([self.texts[i] for i in own], dtype=f"U{self.deepest}")
        self.chars = chars.view(np.uint32).reshape(len(own), self.deepest).astype(np.int64)
        self.length_of = np.ones(len(self.texts) + 1, np.int64)
        self.length_of[self.own] = self.lengths
        #: Pairs of neighbouring pieces met so far, sorted, and whether the model leaves both as they are.
        self.seams, self.kept = np.zeros(0, np.int64), np.zeros(0, bool)
        self.leading = self._leading(self.chars.ravel())[:: self.deepest]
        self._forget()

    @staticmethod
    def _leading(text: np.ndarray) -> np.ndarray:
        """The three characters from each place on as one number."""
        padded = np.concatenate([text, np.zeros(2, np.int64)])
        return padded[:-2] << 2 * BITS | padded[1:-1] << BITS | padded[2:]

    def _forget(self) -> None:
        self.known = pa.array([""])  # has no pieces
        self.begin, self.ids = np.zeros(2, np.int64), np.zeros(0, np.uint32)
        self.again = np.zeros(1, bool)

    def _keeps_seam(self, left: str, right: str) -> bool:
        """Whether merging ``left`` + ``right`` by rank ends in these two pieces."""
        parts, seam = [*left, *right], len(left)
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == np.inf:
                break
            i = ranks.index(best)
            if i == seam - 1:
                return False
            seam -= i < seam
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return len(parts) == (2 if left else 1)

    def _valid(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For pairs of piece ids (left -1: the fragment's start; unknown characters merge with nothing)."""
        n = len(self.texts)
        codes, at = np.unique((left + 1) * (n + 1) + right, return_inverse=True)
        answers = np.zeros(len(codes), bool)
        place = np.searchsorted(self.seams, codes)
        unknown = np.ones(len(codes), bool)
        inside = place < len(self.seams)
        unknown[inside] = self.seams[place[inside]] != codes[inside]
        answers = np.zeros(len(codes), bool)
        answers[~unknown] = self.kept[place[~unknown]]
        if unknown.any():
            for i in np.flatnonzero(unknown).tolist():
                a, b = divmod(int(codes[i]), n + 1)
                texts = ("" if a in (0, n + 1) else self.texts[a - 1]), ("" if b == n else self.texts[b])
                answers[i] = b == n or self._keeps_seam(*texts)
            if len(self.seams) > MAX_SEAMS:
                self.seams, self.kept = codes, answers
            else:
                self.seams = np.insert(self.seams, place[unknown], codes[unknown])
                self.kept = np.insert(self.kept, place[unknown], answers[unknown])
        return answers[at]

    def _suffixes(self, text: np.ndarray) -> np.ndarray:
        """Suffix order of ``text`` by its first ``deepest`` characters, by prefix doubling."""
        _, rank = np.unique(text, return_inverse=True)
        step = 1
        while step < self.deepest:
            ahead = np.concatenate([rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64)])[: len(rank)]
            _, rank = np.unique(rank * (len(text) + 1) + ahead, return_inverse=True)
            step *= 2
        return np.argsort(rank, kind="stable")

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and piece number of every occurrence of every piece."""
        order = self._suffixes(text)
        padded = np.concatenate([text, np.zeros(self.deepest, np.int64)])
        leading = self._leading(text)[order]
        first = np.searchsorted(leading, self.leading)
        behind = np.searchsorted(leading, self.leading + (1 << BITS * (3 - np.minimum(self.lengths, 3))))
        bounds = []
        for after in (False, True):  # the first suffix not before the piece, then the first behind its range
            low, high = first.copy(), behind.copy()
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                sign = np.zeros(len(open_), np.int64)
                for j in range(self.deepest):
                    d = np.sign(padded[order[middle] + j] - self.chars[open_, j])
                    sign = np.where((sign == 0) & (self.lengths[open_] > j), d, sign)
                right = sign <= 0 if after else sign < 0
                low[open_[right]], high[open_[~right]] = middle[right] + 1, middle[~right]
            bounds.append(low)
        sizes = bounds[1] - bounds[0]
        at = np.repeat(bounds[0] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return order[at], np.repeat(np.arange(len(self.own)), sizes)

    def _tokenized(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [self._pieces(fragments.slice(at, n).to_pylist()) for at, n in slices(fragments, BYTES)]
        ids, sizes = zip(*found)
        return np.concatenate(ids), np.concatenate(sizes)

    def _pieces(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encodes fragments together: all piece ids in order, and how many each fragment has."""
        text = np.array(["\0".join(new) + "\0"]).view(np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, new), np.int64, len(new))
        begin = np.cumsum(sizes + 1) - sizes - 1
        text = text[: int(sizes.sum()) + len(new)] if len(text) >= sizes.sum() + len(new) else np.append(text, 0)
        start, piece = self._edges(text)
        ids, ends = self.own[piece], start + self.lengths[piece]
        single = np.zeros(len(text), bool)
        single[start[self.lengths[piece] == 1]] = True
        unknown = np.flatnonzero(~single & (text > 0))
        start, ids, ends = (
            np.concatenate(x) for x in ((start, unknown), (ids, np.full(len(unknown), len(self.texts))), (ends, unknown + 1))
        )
        owner_begin = np.repeat(begin, sizes + 1)
        level = ends - owner_begin[start]
        order = np.argsort(level, kind="stable")
        start, ids, ends, level = start[order], ids[order], ends[order], level[order]
        last = np.full(len(text) + 1, -2)
        last[begin] = -1
        cuts = np.flatnonzero(np.diff(level, prepend=-1, append=-1))
        for a, b in zip(cuts, cuts[1:]):
            open_ = np.flatnonzero(last[start[a:b]] > -2) + a
            good = open_[self._valid(last[start[open_]], ids[open_])]
            last[ends[good]] = ids[good]
        # Walk back from every fragment's end.
        at, number, steps = begin + sizes, np.arange(len(new)), []
        while len(at):
            own = last[at]
            at = at - self.length_of[own]
            steps.append((number, own, at))
            more = at > begin[number]
            at, number = at[more], number[more]
        number, own, place = (np.concatenate(x) for x in zip(*steps))
        order = np.lexsort((place, number))
        number, own, place = number[order], own[order], place[order]
        unknown = np.flatnonzero(own == len(self.texts))
        if len(unknown):  # unknown characters become their bytes
            spelled = [[self.bytes[x] for x in chr(c).encode("utf-8", "replace")] for c in text[place[unknown]].tolist()]
            width = np.ones(len(own), np.int64)
            width[unknown] = list(map(len, spelled))
            own, number, long = np.repeat(own, width), np.repeat(number, width), np.repeat(own == len(self.texts), width)
            own[long] = np.concatenate(spelled)
        return own.astype(np.uint32), np.bincount(number, minlength=len(new))

    def _parts(self, texts: pa.Array) -> pa.Array:
        """The fragments of every text as lists, blanks written as the model does."""
        blank = pc.replace_substring(pc.binary_join_element_wise(" ", pc.replace_substring(texts, CUT, ""), ""), " ", BLANK)
        marked = pc.replace_substring(pc.replace_substring(blank, BLANK, CUT + BLANK), BLANK + CUT, BLANK)
        return pc.split_pattern(pc.if_else(pc.equal(pc.binary_length(texts), 0), "", marked), CUT)

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids; bytes that form no character become replacement characters."""
        if self.values.keys().isdisjoint(ids):
            text = "".join(map(self.plain.__getitem__, ids))
        else:
            raw = [bytes([self.values[i]]) if i in self.values else self.plain[i].encode() for i in ids]
            text = b"".join(raw).decode("utf-8", "replace")
        return text.replace(BLANK, " ").removeprefix(" ")


_coders: dict[int, PieceCoder] = {}


def _coder(model: bytes) -> PieceCoder:
    """One coder per worker process and model."""
    key = hash(model)
    if key not in _coders:
        _coders.clear()
        _coders[key] = PieceCoder(model)
    return _coders[key]


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``docs`` with ``pieces``, the piece ids of the whole text; empty for null and empty texts. A
    column of that name is replaced. ``model`` is the content of a model file."""
    columns = [c for c in docs.columns if c.lower() != "pieces"]
    kept = docs.select(*[F.col(f"`{c}`") for c in columns])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model)
        for whole in batches:
            for at, n in slices(whole.column(text)):
                batch = whole.slice(at, n)
                ids, sizes = coder.encode(batch.column(text))
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*columns, "pieces"])

    return kept.mapInArrow(encode, kept.withColumn("pieces", F.array().cast("array<int>")).schema)


def decode_pieces(docs: DataFrame, model: bytes, pieces: str = "pieces") -> DataFrame:
    """``docs`` with ``decoded``, the text of the piece ids; null ids give null."""
    columns = [c for c in docs.columns if c.lower() != "decoded"]
    kept = docs.select(*[F.col(f"`{c}`") for c in columns])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                texts = [None if p is None else coder.decode(p) for p in batch.column(pieces).to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*columns, "decoded"])

    return kept.mapInArrow(decode, kept.withColumn("decoded", F.lit("")).schema)
