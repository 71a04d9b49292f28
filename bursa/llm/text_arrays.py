"""Arithmetic on the UTF-8 bytes of many texts at once: words, lines and hashes of any stretch.

White space is ``[\\x20\\x09-\\x0D]``. A stretch's hash is its polynomial over 64-bit integers, taken
from running totals, so the hash of any word, line or window costs the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over the whole value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


class Stretches:
    """Hashes of any stretch of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray):
        self.totals = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _powers_of(_BASE, len(codes)), out=self.totals[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        inverse = _powers_of(_INVERSE, len(self.totals))
        return mixed((self.totals[ends] - self.totals[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """``texts`` in runs of about ``most`` bytes; a longer text makes a run of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield texts.slice(start, end - start)
        start = end


class Texts:
    """The bytes of some texts end to end (null counts as empty) and where each begins.

    ``part_of_word`` says for each byte value whether it belongs to words.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, part_of_word: np.ndarray = ~SPACE):
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.n = len(texts)
        self.data = LOWER[data] if lower else data
        self.bounds = offsets - offsets[0]
        self._words(part_of_word)

    def _words(self, part_of_word: np.ndarray) -> None:
        inside = part_of_word[self.data]
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.bounds] = True
        after = np.concatenate([[False], inside])
        before = np.concatenate([inside, [False]])
        self.inside = inside
        self.starts = np.flatnonzero(before & (~after | edge))
        self.ends = np.flatnonzero(after & (~before | edge))
        self.first_word = np.searchsorted(self.starts, self.bounds)
        self.n_words = np.diff(self.first_word)
        self.text_of_word = np.repeat(np.arange(self.n), self.n_words)

    def stretches(self) -> Stretches:
        return Stretches(BYTE_CODES[self.data])

    def totals(self, per_byte: np.ndarray) -> np.ndarray:
        return group_totals(per_byte, self.bounds)


def group_totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Total of ``values`` between each pair of neighbouring ``bounds``."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    running = np.zeros(len(values) + 1, kind)
    np.cumsum(values, dtype=kind, out=running[1:])
    return np.diff(running[bounds])
