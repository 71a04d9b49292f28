"""Elias-Fano coding of non-decreasing numbers: little more than two bits each beside their low bits."""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<QQB")
_SAMPLE = 256
_ONES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(1).astype(np.uint8)


def encode(values: np.ndarray) -> bytes:
    """Code non-decreasing ``values`` from 0 up.

    The low bits of each value are stored as they are. The high bits are stored as gaps in unary, so that the
    i-th value is found at the i-th set bit; the place of every 256th set bit is kept to find it fast.
    """
    values = np.asarray(values, np.uint64)
    n, top = len(values), int(values[-1]) if len(values) else 0
    width = max(0, (top // n if n else 0).bit_length() - 1)
    ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
    high[ones] = 1
    low = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    parts = [ones[::_SAMPLE].astype("<u4"), np.packbits(high, bitorder="little"), np.packbits(low.astype(np.uint8), bitorder="little")]
    return _HEAD.pack(n, len(parts[1]), width) + b"".join(p.tobytes() for p in parts)


class MonotoneNumbers:
    """Numbers coded by :func:`encode`, read one at a time or all at once."""

    def __init__(self, data: bytes | memoryview):
        self.n, high, self.width = _HEAD.unpack_from(data)
        samples, at = -(-self.n // _SAMPLE), _HEAD.size
        self.samples = np.frombuffer(data, "<u4", samples, at)
        self.high = np.frombuffer(data, np.uint8, high, at + 4 * samples)
        self.low = np.frombuffer(data, np.uint8, -(-self.n * self.width // 8), at + 4 * samples + high)

    def __len__(self) -> int:
        return self.n

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.n:
            raise IndexError(i)
        place = int(self.samples[i // _SAMPLE])
        byte, wanted = place // 8, i % _SAMPLE + int(_ONES[self.high[place // 8] & ((1 << place % 8) - 1)])
        seen = np.cumsum(_ONES[self.high[byte : byte + 2 * _SAMPLE]], dtype=np.int64)
        while seen[-1] <= wanted:  # a long gap lies between two samples
            wanted -= int(seen[-1])
            byte += len(seen)
            seen = np.cumsum(_ONES[self.high[byte : byte + 2 * _SAMPLE]], dtype=np.int64)
        skip = int(np.searchsorted(seen, wanted, "right"))
        inside = wanted - (int(seen[skip - 1]) if skip else 0)
        bit = np.flatnonzero(np.unpackbits(self.high[byte + skip : byte + skip + 1], bitorder="little"))[inside]
        first = i * self.width
        window = int.from_bytes(self.low[first // 8 : (first + self.width + 7) // 8].tobytes(), "little")
        return (((byte + skip) * 8 + int(bit) - i) << self.width) | (window >> first % 8) & ((1 << self.width) - 1)

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.n] - np.arange(self.n)
        bits = np.unpackbits(self.low, bitorder="little")[: self.n * self.width].reshape(self.n, self.width).astype(np.uint64)
        low = (bits << np.arange(self.width, dtype=np.uint64)).sum(1, dtype=np.uint64)
        return (ones.astype(np.uint64) << np.uint64(self.width)) | low
