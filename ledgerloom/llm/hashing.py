"""Word hashes of whole batches of texts, and compact arrays for tasks to send each other."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

K1, K2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers over the whole range."""
    h = (h ^ (h >> np.uint64(32))) * K2
    return (h ^ (h >> np.uint64(29))) * K1


def _byte_values() -> np.ndarray:
    """A fixed 64-bit value per byte. ASCII capitals have the values of their small letters."""
    with np.errstate(over="ignore"):
        values = mixed(mixed(np.arange(1, 257, dtype=np.uint64) * K1))
    values[65:91] = values[97:123]
    return values


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, in order, and the text each belongs to. ASCII white space parts
    words; ASCII capitals are read as small letters; null texts have no words."""
    raw = [(t or "").encode("utf-8", "replace") for t in texts]
    joined = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    ends = np.cumsum([len(r) + 1 for r in raw])
    inside = (joined != 32) & ((joined < 9) | (joined > 13))
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    places = np.flatnonzero(inside)
    first = np.searchsorted(places, starts)
    lengths = np.diff(first, append=len(places))
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(lengths.max(), K1 | np.uint64(1)), dtype=np.uint64)
        spot = np.arange(len(places)) - np.repeat(first, lengths)
        word = mixed(np.add.reduceat(_byte_values()[joined[places]] * powers[spot], first))
    return word, np.searchsorted(ends, starts, side="right")


def pack(values: np.ndarray) -> bytes:
    """An array's bytes, compressed: first bytes of all values, then second bytes, and so on."""
    raw = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(raw).to_bytes(8, "little") + (pa.compress(raw, "zstd", asbytes=True) if raw else b"")


def unpack(data: bytes, dtype: type) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(dtype).itemsize
    raw = pa.decompress(data[8:], size, "zstd", asbytes=True) if size else b""
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, size // width).T).view(dtype).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Like ``pack``, for 64-bit keys that mostly ascend: keeps differences."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)
