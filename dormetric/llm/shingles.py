"""Sets of hashed word shingles, computed with array operations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_random = np.random.default_rng(2024)
_LETTER = _random.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LETTER[65:91] = _LETTER[97:123]  # A-Z count as a-z
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
with np.errstate(over="ignore"):
    _POWER = np.cumprod(np.full(65_536, 0x9E3779B97F4A7C15, dtype=np.uint64))
STRETCH_BYTES = 2_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words`` words.

    Words are stretches without ASCII white space, A-Z read as a-z. A text with
    fewer words is one shingle; one without words, or null, has none.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    at = 0
    while at < len(texts):
        begin = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, begin + STRETCH_BYTES, side="right")))
        yield from _stretch(texts.slice(at, stop - at), words)
        at = stop


def _stretch(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = ~_WHITE[data]
    new = inside.copy()
    new[1:] &= ~inside[:-1]
    fresh = offsets[:-1][offsets[:-1] < len(data)]
    new[fresh] = inside[fresh]
    starts = np.flatnonzero(new)
    if not len(starts):
        yield from (np.zeros(0, np.uint64) for _ in range(len(texts)))
        return
    with np.errstate(over="ignore"):
        edges = np.concatenate([[0], starts, [len(data)]])
        place = np.arange(len(data)) - np.repeat(edges[:-1], np.diff(edges))
        value = np.where(inside, _LETTER[data] * _POWER[place & 0xFFFF], np.uint64(0))
        word = mix(np.add.reduceat(value, starts))
        # The first word of each text among all words.
        first = np.searchsorted(starts, offsets)
        run = word
        for k in range(1, min(words, len(word))):
            run = run[:-1] * np.uint64(0xD6E8FEB86659FD93) + word[k:]
        run = mix(run)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= words:
                yield np.unique(run[a : b - words + 1])
            elif b > a:
                whole = word[a]
                for w in word[a + 1 : b]:
                    whole = whole * np.uint64(0xD6E8FEB86659FD93) + w
                yield mix(np.array([whole ^ np.uint64(b - a)], dtype=np.uint64))
            else:
                yield np.zeros(0, np.uint64)
