"""64-bit hashes of the words of a text and of runs of consecutive words.

A word is a run of bytes other than space and the controls 9 to 13; white space
outside ASCII belongs to words.  Two different words or runs get the same hash
with a probability near 2**-64, so comparing hashes stands for comparing text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\x0b\x0c\r"

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(WHITE_SPACE)] = True
_BLOCK = 1 << 18
#: Bytes of text that a task hashes together.
BLOCK_BYTES = 1 << 23
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(_BLOCK, _BASE, dtype=np.uint64), dtype=np.uint64)
_INVERSES = np.cumprod(np.full(_BLOCK, pow(_BASE, -1, 1 << 64), dtype=np.uint64), dtype=np.uint64)


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _hash_spans(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each span of ``codes``, which holds at most one block."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * _POWERS[:len(codes)], out=sums[1:])
    return (sums[ends] - sums[starts]) * _INVERSES[starts]


def word_hashes(raw: bytes) -> np.ndarray:
    """One hash per word of UTF-8 text, in order."""
    codes = np.frombuffer(raw, dtype=np.uint8)
    if not len(codes):
        return np.empty(0, dtype=np.uint64)
    inside = np.zeros(len(codes) + 2, dtype=np.int8)
    inside[1:-1] = ~_IS_SPACE[codes]
    steps = np.diff(inside)
    starts, ends = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
    if len(codes) <= _BLOCK:
        return scramble(_hash_spans(codes, starts, ends) ^ (ends - starts).astype(np.uint64))
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _BLOCK, side="right")))
        low, high = int(starts[first]), int(ends[last - 1])
        if high - low <= _BLOCK:
            hashes[first:last] = _hash_spans(codes[low:high], starts[first:last] - low, ends[first:last] - low)
        else:  # one word longer than a block: chain the hashes of its parts
            value = np.zeros(1, dtype=np.uint64)
            for at in range(low, high, _BLOCK):
                part = codes[at:min(at + _BLOCK, high)]
                value = scramble(value) + _hash_spans(part, np.array([0]), np.array([len(part)]))
            hashes[first] = value[0]
        first = last
    return scramble(hashes ^ (ends - starts).astype(np.uint64))


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words, in order."""
    count = len(words) - width + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    value = np.full(count, width, dtype=np.uint64)
    for k in range(width):
        value = scramble(value * np.uint64(_BASE) + words[k:k + count])
    return value


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word runs of a text, A-Z taken as a-z.

    A text of fewer words counts as one run; a text without words has none.
    """
    words = word_hashes((text or "").encode("utf-8", "surrogatepass").lower())
    return np.unique(run_hashes(words, min(width, max(len(words), 1))))


def text_blocks(batches: Iterator[pa.RecordBatch], room: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batches`` whose column text holds at most ``room`` bytes, or one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        low = 0
        while low < len(ends):
            before = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, before + room, side="right")))
            yield batch.slice(low, high - low)
            low = high
