"""Words of whole texts as 64-bit fingerprints, computed on Arrow buffers.

A word is a run of bytes other than ASCII white space (space, tab to carriage
return); A-Z count as a-z. Hashing runs over the UTF-8 buffer of a column, so no
Python object is made per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Words are hashed in spans of at most this many bytes.
SPAN = 1 << 18
# Longer words get a digest each, because regular patterns of about a thousand bytes can cancel out in the shared sums.
LONG = 256


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the start of each row's text; nulls are empty."""
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = column.buffers()[2]
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0]


def text_batches(batches: Iterator[pa.RecordBatch], column: str = "text",
                 max_bytes: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``max_bytes`` of text (one row at least)."""
    for batch in batches:
        sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(ends):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


class WordHasher:
    """Fingerprints of words; built once per task."""

    def __init__(self) -> None:
        base = np.uint64(0x9E3779B97F4A7C15)
        inverse = np.uint64(pow(int(base), -1, 1 << 64))
        with np.errstate(over="ignore"):
            self.powers = np.cumprod(np.r_[np.uint64(1), np.full(SPAN, base)], dtype=np.uint64)
            self.inverses = np.cumprod(np.r_[np.uint64(1), np.full(SPAN, inverse)], dtype=np.uint64)
            codes = np.arange(256, dtype=np.uint64)
            codes[65:91] += np.uint64(32)
            self.codes = mixed(codes + np.uint64(0x632BE59BD9B4E019))
        self.space = np.zeros(256, bool)
        self.space[[9, 10, 11, 12, 13, 32]] = True

    def spans(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and the first word of each text (with the total last)."""
        inside = np.zeros(len(data) + 1, bool)
        np.logical_not(self.space[data], out=inside[:-1])
        begins = inside[:-1].copy()
        begins[1:] &= ~inside[:-2]
        edges = offsets[:-1][np.diff(offsets) > 0]
        begins[edges] = inside[edges]
        ends = inside[:-1] & ~inside[1:]
        ends[offsets[1:][np.diff(offsets) > 0] - 1] = inside[offsets[1:][np.diff(offsets) > 0] - 1]
        starts = np.flatnonzero(begins)
        return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)

    def hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One 64-bit fingerprint per word."""
        is_long = ends - starts > LONG
        if is_long.any():
            out = np.empty(len(starts), np.uint64)
            out[~is_long] = self.hashes(data, starts[~is_long], ends[~is_long])
            for i in np.flatnonzero(is_long):
                word = data[starts[i]: ends[i]].tobytes().lower()
                out[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
            return out
        out = np.empty(len(starts), np.uint64)
        i = 0
        with np.errstate(over="ignore"):
            while i < len(starts):
                j = int(np.searchsorted(ends, starts[i] + SPAN, "right"))
                first = starts[i]
                values = self.codes[data[first: ends[j - 1]]]
                values *= self.powers[: len(values)]
                total = np.zeros(len(values) + 1, np.uint64)
                np.cumsum(values, out=total[1:])
                a, b = starts[i:j] - first, ends[i:j] - first
                out[i:j] = (total[b] - total[a]) * self.inverses[a]
                i = j
            return mixed(out)

    def column(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints of all words of a string column, and the first word of each row (total last)."""
        data, offsets = text_buffer(column)
        starts, ends, first = self.spans(data, offsets)
        return self.hashes(data, starts, ends), first
