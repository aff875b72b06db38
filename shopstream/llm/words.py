"""Words of whole texts as 64-bit hashes, for many texts at once in NumPy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed together at most, unless one text alone has more.
SLICE_BYTES = 500_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_rng = np.random.default_rng(5)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = _BYTE.copy()
_LOWER[65:91] = _BYTE[97:123]
_BASE = int(_rng.integers(2**62, 2**63)) * 8 + 3 & (2**64 - 1)
_BACK = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, size: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    return _powers(base, 1 << max(16, int(size).bit_length()))[:size]


def rolling(values: np.ndarray, width: int, salt: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """A hash of each run of ``width`` consecutive values."""
    if len(values) < width:
        return np.zeros(0, dtype=np.uint64)
    base = _BASE ^ (salt & ~7)
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values * powers(base, len(values)))])
    runs = (sums[width:] - sums[:-width]) * powers(pow(base, -1, 2**64), len(values) - width + 1)
    return mix(runs)


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut an Arrow string array into slices of bounded size: first row, bytes, row offsets in them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def hash_words(data: np.ndarray, offsets: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word: runs of bytes other than ASCII white space, A-Z as a-z if ``lower``.

    Returns the hashes, each text's first word (with the word count at the
    end), and the words' first bytes and ends.
    """
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    edge = inside[1:] != inside[:-1]
    joints = offsets[1:-1]
    joints = joints[(joints > 0) & (joints < len(data))]
    joints = np.unique(joints[inside[joints] & inside[joints + 1]])  # a text's last word meets the next one's first
    marks = np.sort(np.concatenate([np.flatnonzero(edge), joints, joints]))
    starts, ends = marks[::2], marks[1::2]
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum((_LOWER if lower else _BYTE)[data] * powers(_BASE, len(data)))])
    hashes = mix((sums[ends] - sums[starts]) * powers(_BACK, len(data) + 1)[starts])
    return hashes, np.searchsorted(starts, offsets), starts, ends
