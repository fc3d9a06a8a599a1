"""Packing tokenized documents into sequences of a fixed length with almost no padding.

Each task packs the documents of its own partition, so nothing is shuffled. Full sequences are
cut off a long document first; what is left is placed by the sum-of-squares rule: an array counts
the partly filled sequences at each fill level, and the piece goes where the sum of the squared
counts becomes smallest. When the partition ends (or many sequences are open), pieces are moved
from the emptiest open sequences into the fullest ones, cut to fit, so at most one sequence per
task needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerloom.llm.tokens import fragment_coder, slices

LENGTH = 1024
END_ID = 0
#: Open sequences per task after which they are filled up and closed.
MAX_OPEN = 4096


class Packer:
    """Packs pieces (document row, start, ids) into sequences of ``length`` tokens."""

    def __init__(self, length: int = LENGTH, max_open: int = MAX_OPEN):
        self.length, self.max_open = length, max_open
        self.levels = np.zeros(length + 1, dtype=np.int64)
        self.open: dict[int, list[list]] = {}
        self.n_open = 0

    def add(self, doc, start: int, ids: bytes) -> Iterator[list]:
        """Places one document; yields the sequences that are full now, each a list of pieces."""
        size = self.length * 4
        whole = len(ids) // size * size
        for at in range(0, whole, size):
            yield [(doc, start + at // 4, ids[at : at + size])]
        if rest := (len(ids) - whole) // 4:
            sequence = self._place(rest)
            sequence.append((doc, start + whole // 4, ids[whole:]))
            level = sum(len(p[2]) for p in sequence) // 4
            if level == self.length:
                yield sequence
            else:
                self.open.setdefault(level, []).append(sequence)
                self.levels[level] += 1
                self.n_open += 1
                if self.n_open > self.max_open:
                    yield from self.close()

    def _place(self, n: int) -> list:
        """Takes out the open sequence (or a new one) that minimises the sum of squared counts."""
        room = self.length - n
        counts = self.levels[: room + 1]
        cost = 2 * self.levels[n:] + 1  # one more at the new level
        cost[room] = 0  # full sequences are not counted
        cost[1:] += 1 - 2 * counts[1:]  # one less at the old level
        cost[1:][counts[1:] == 0] = np.iinfo(np.int64).max
        level = int(np.argmin(cost))
        if not level:
            return []
        self.levels[level] -= 1
        self.n_open -= 1
        return self.open[level].pop()

    def close(self) -> Iterator[list]:
        """Fills up and yields all open sequences; only the last can be short."""
        waiting = [s for level in sorted(self.open, reverse=True) for s in self.open[level]]
        self.open, self.n_open = {}, 0
        self.levels[:] = 0
        spare: list = []
        first, last = 0, len(waiting) - 1
        while first <= last:
            sequence = waiting[first]
            first += 1
            room = self.length - sum(len(p[2]) for p in sequence) // 4
            while room and (spare or first <= last):
                if not spare:
                    spare = waiting[last]
                    last -= 1
                doc, start, ids = spare.pop()
                taken, left = ids[: room * 4], ids[room * 4 :]
                sequence.append((doc, start, taken))
                room -= len(taken) // 4
                if left:
                    spare.append((doc, start + len(taken) // 4, left))
            yield sequence
        if spare:
            yield spare


def pack_sequences(
    docs: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text", length: int = LENGTH
) -> DataFrame:
    """One row per piece of a document: ``key``, start (tokens of the document before it), length,
    ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset in the sequence.

    Every document ends with token 0, so null and empty texts have that token alone. Repeated rows
    are packed once each. ``tokenizer_json`` is the tokenizer file's content. A sequence id is
    unique within one result; a repeated task gives the same ids again.
    """
    fields = {
        "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(),
        "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64(),
    }
    key_type = docs.schema[key].dataType
    schema = pa.schema([(key, to_arrow_type(key_type)), *fields.items()])

    def rows(sequences: list[tuple[int, list]]) -> pa.RecordBatch:
        columns: list[list] = [[] for _ in range(7)]
        for number, pieces in sequences:
            offset = 0
            for (doc, doc_tokens), start, ids in pieces:
                n = len(ids) // 4
                for column, value in zip(columns, (doc, start, n, ids, doc_tokens, number, offset)):
                    column.append(value)
                offset += n
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, packer = fragment_coder(tokenizer_json), Packer(length)
        number = TaskContext.get().partitionId() << 33
        full: list[tuple[int, list]] = []
        end = np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            for at, n in slices(batch.column(1)):
                part = batch.slice(at, n)
                ids, sizes = coder.encode(part.column(1))
                ids, stops = ids.astype("<u4").tobytes(), (4 * np.cumsum(sizes)).tolist()
                for doc, begin, stop in zip(part.column(0).to_pylist(), [0, *stops], stops):
                    own = ids[begin:stop] + end
                    for sequence in packer.add((doc, len(own) // 4), 0, own):
                        full.append((number, sequence))
                        number += 1
                    if len(full) > 1000:
                        yield rows(full)
                        full = []
        for sequence in packer.close():
            full.append((number, sequence))
            number += 1
        yield rows(full)

    ddl = f"`{key}` {key_type.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(pack, ddl)
