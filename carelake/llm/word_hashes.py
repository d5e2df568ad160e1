"""Words of many texts as 64-bit hashes, computed together on their bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPACE_BYTES = b" \t\n\x0b\x0c\r"
_WORD = np.ones(256, bool)
_WORD[list(SPACE_BYTES)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others (one to one)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def odd_numbers(n: int, seed: int) -> np.ndarray:
    """The first ``n`` of a fixed sequence of odd 64-bit numbers."""
    steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(steps + np.uint64(seed)) | np.uint64(1)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text starts, with the total length last."""
    wide = pa.types.is_large_string(texts.type)
    _, ends, data = texts.buffers()
    at = np.frombuffer(ends, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data else np.empty(0, np.uint8)
    return data, at - at[0]


def hashed_words(texts: pa.Array, prefix: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, A-Z as a-z, and the number of each text's first word, with the total last.

    Words are runs of anything but space, tab, line feed, vertical tab, form
    feed and carriage return.  With ``prefix``, only so many bytes of each word
    count.
    """
    data, at = text_bytes(texts)
    word = _WORD[data]
    starts_here = word.copy()
    starts_here[1:] &= ~word[:-1]
    first = at[:-1][at[:-1] < len(data)]
    starts_here[first] = word[first]
    starts = np.flatnonzero(starts_here)
    bounds = np.searchsorted(starts, at)
    if not len(starts):
        return np.empty(0, np.uint64), bounds
    spans = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    values = _LOWER[data[starts[0]:]].astype(np.uint64)
    values += np.uint64(1)
    values *= odd_numbers(int(spans.max()), 1)[place]
    values *= word[starts[0]:] if prefix is None else word[starts[0]:] & (place < prefix)
    return mix(np.add.reduceat(values, starts - starts[0])), bounds
