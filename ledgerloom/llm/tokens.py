"""Token ids of whole batches of texts, looked up by fragment.

Byte-level BPE tokenizers part a text before every blank that precedes a word and around line ends;
nothing is merged across such a cut. The fragments between cuts repeat a lot, so a batch's texts are
cut together, and its distinct fragments are looked up among those that the worker process has tokenized
before; only new ones go to the tokenizer. The ids of a text are those of its fragments in order: the
same as the tokenizer's own for the text.
"""

from __future__ import annotations

import json
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A character that marks cuts; texts that hold it are tokenized whole.
CUT = "\0"
#: Kinds of white space besides the blank and the line end.
OTHER = r"\t\v\f\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
#: White space that does not part a text at every blank and line end: long runs, runs at the end, other kinds.
UNUSUAL = rf"[ \n]{{3}}|[ \n]{{2}}\z|[{OTHER}]"
BEFORE_WORD = re.compile(r" (?=\S)")
#: Fragments after which a worker forgets the rare ones, and how many it tokenizes at once.
MAX_KNOWN = 800_000
PART = 5_000
#: Fragments whose ids are copied at once.
COPIED = 50_000


class FragmentCoder:
    """Token ids of texts, for a tokenizer given as the content of its JSON file."""

    part = PART

    def __init__(self, tokenizer_json: str):
        # Every core has a worker process, so threads of the tokenizer's own would only take memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        settings = json.loads(tokenizer_json)
        split, added = settings.get("pre_tokenizer") or {}, settings.get("added_tokens") or []
        #: Whether cuts hold: byte-level splitting of the text as it is, and no special string across a cut.
        self.cuts = (
            settings.get("normalizer") is None
            and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
            and not any(re.search(r"\s", t["content"]) for t in added)
        )
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.begin, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)
        self.again = np.zeros(0, bool)

    def _forget_rare(self) -> None:
        """Keeps only the fragments that were met again since they were learned or last kept; none if
        those are too many to make room."""
        known, begin, ids, again = self.known, self.begin, self.ids, self.again
        self._forget()
        kept = np.flatnonzero(again)
        kept = kept[kept >= len(self.known)]
        if len(kept) <= MAX_KNOWN // 2:
            sizes = np.diff(begin)[kept]
            ends = np.cumsum(sizes)
            self.known = pa.concat_arrays([self.known, known.take(pa.array(kept))])
            self.ids = ids[np.repeat(begin[kept] - ends + sizes, sizes) + np.arange(sizes.sum())]
            self.begin = np.concatenate([self.begin, ends])
            self.again = np.zeros(len(self.known), bool)

    def _tokenized(self, new: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of some fragments in order, and how many each has."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(new.to_pylist(), add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def _learn(self, new: pa.Array) -> None:
        """Tokenizes fragments and appends them to the known ones."""
        ids, sizes = zip(*[self._tokenized(new.slice(at, self.part)) for at in range(0, len(new), self.part)])
        self.known = pa.concat_arrays([self.known, new])
        self.ids = np.concatenate([self.ids, *ids])
        self.begin = np.concatenate([self.begin, self.begin[-1] + np.cumsum(np.concatenate(sizes))])
        self.again = np.concatenate([self.again, np.zeros(len(new), bool)])

    def _numbers(self, distinct: pa.Array) -> np.ndarray:
        """The place of each fragment among the known ones."""
        if len(self.known) + len(distinct) > MAX_KNOWN:
            self._forget_rare()
        places = pc.index_in(distinct, value_set=self.known)
        self.again[places.drop_null().to_numpy()] = True
        if places.null_count:
            new = pc.is_null(places)
            first = len(self.known)
            self._learn(distinct.filter(new))
            places = pc.replace_with_mask(places, new, pa.array(np.arange(first, len(self.known), dtype=np.int32)))
        return places.to_numpy()

    def _parts(self, texts: pa.Array) -> pa.Array:
        """The fragments of every text as lists."""
        if not self.cuts:
            return pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32), texts)
        marked = pc.replace_substring(pc.replace_substring(texts, " ", CUT + " "), "\n", CUT + "\n" + CUT)
        unusual = pc.match_substring_regex(texts, UNUSUAL)
        if pc.any(unusual).as_py():
            own = [BEFORE_WORD.sub(CUT + " ", t) for t in texts.filter(unusual).to_pylist()]
            marked = pc.replace_with_mask(marked, unusual, pa.array(own, texts.type))
        parts = pc.split_pattern(marked, CUT)
        with_mark = pc.match_substring(texts, CUT)
        if pc.any(with_mark).as_py():
            whole = zip(parts.to_pylist(), texts.to_pylist(), with_mark.to_pylist())
            parts = pa.array([[text] if w else own for own, text, w in whole], parts.type)
        return parts

    def _placed(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the ids of every fragment begin, how many tokens the fragments up to each one have
        together (from 0), and the number of fragments up to the end of each text."""
        parts = self._parts(pc.fill_null(texts, ""))
        coded = parts.flatten().dictionary_encode()
        number = self._numbers(coded.dictionary)[coded.indices.to_numpy()]
        begin = self.begin[number]
        tokens = np.concatenate([[0], np.cumsum(self.begin[number + 1] - begin)])
        return begin, tokens, np.cumsum(pc.list_value_length(parts).to_numpy())

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text; null texts count as empty."""
        _, tokens, ends = self._placed(texts)
        pa.default_memory_pool().release_unused()  # what the lookup took, for the other workers
        return np.diff(tokens[ends], prepend=0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the texts in order, and how many each text has."""
        begin, tokens, ends = self._placed(texts)
        pa.default_memory_pool().release_unused()  # what the lookup took, for the other workers
        ids = np.empty(tokens[-1], self.ids.dtype)
        for at in range(0, len(begin), COPIED):
            to = tokens[at : at + COPIED + 1]
            ids[to[0] : to[-1]] = self.ids[np.repeat(begin[at : at + COPIED] - to[:-1], np.diff(to)) + np.arange(to[0], to[-1])]
        return ids, np.diff(tokens[ends], prepend=0)


_coders: dict[str, FragmentCoder] = {}


def fragment_coder(tokenizer_json: str) -> FragmentCoder:
    """One coder per worker process, so its memory of fragments outlives a task."""
    if tokenizer_json not in _coders:
        _coders.clear()
        _coders[tokenizer_json] = FragmentCoder(tokenizer_json)
    return _coders[tokenizer_json]


def slices(texts: pa.Array, most: int = 4_000_000) -> list[tuple[int, int]]:
    """Parts of a batch (first row, number of rows) of about ``most`` bytes each, single rows at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, most))).tolist()
    return list(zip([0, *cuts[1:]], np.diff([0, *cuts[1:], len(texts)]).tolist())) if len(texts) else []
