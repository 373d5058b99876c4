"""Sets of hashed word shingles, computed for many texts at once.

Letters A to Z are lower-cased; words are what white space (blank, tab to carriage return)
separates; a shingle is a run of five words. A text with fewer words has one shingle, its
whole sequence of words; one without words has none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewmart.llm.tables import in_slices

SHINGLE_WORDS = 5
#: Bytes of text hashed at a time; texts are never cut, their words are.
SLICE_BYTES = 1 << 19
#: Texts taken from an Arrow stream at a time.
TEXTS_AT_ONCE = 10_000

_SOLID = np.ones(256, dtype=bool)
_SOLID[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word; a word also ends at each position in ``breaks``."""
    solid = _SOLID[data]
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    opens[breaks] = solid[breaks]
    starts = np.flatnonzero(opens)
    if not len(starts):
        return starts, np.zeros(0, dtype=np.uint64)
    first = starts[0]
    place = np.arange(first, len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    powers = np.full(int(place.max()) + 1, _BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    values = (data[first:].astype(np.uint64) + np.uint64(1)) * powers[place] * solid[first:]
    return starts, _mix(np.add.reduceat(values, starts - first))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes (unsigned 64-bit) of each text; NULL counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return []
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8)[:offsets[-1]] if data else np.zeros(0, dtype=np.uint8)
    starts, hashes, begin = [], [], int(offsets[0])
    while begin < len(data):
        end = min(begin + SLICE_BYTES, len(data))
        while end < len(data) and _SOLID[data[end]]:  # up to the end of the word
            end += 1
        inside = offsets[np.searchsorted(offsets, begin):np.searchsorted(offsets, end)] - begin
        at, found = _word_hashes(_LOWER[data[begin:end]], inside)
        starts.append(at + begin)
        hashes.append(found)
        begin = end
    words = np.concatenate(hashes) if hashes else np.zeros(0, dtype=np.uint64)
    bounds = np.searchsorted(np.concatenate(starts), offsets) if starts else np.zeros(len(offsets), dtype=np.int64)
    runs = words[:max(len(words) - SHINGLE_WORDS + 1, 0)].copy()
    for k in range(1, SHINGLE_WORDS):
        runs = runs * _BASE + words[k:k + len(runs)]
    runs = _mix(runs)
    sets = []
    for first, last in zip(bounds[:-1], bounds[1:]):
        if last - first >= SHINGLE_WORDS:
            sets.append(np.unique(runs[first:last - SHINGLE_WORDS + 1]))
        elif last > first:
            short = np.array([last - first], dtype=np.uint64)
            for word in words[first:last]:
                short = _mix(short * _BASE + word)
            sets.append(short)
        else:
            sets.append(words[:0])
    return sets


def text_blocks(batches, most_bytes: int = 2 << 20):
    """``(ids, texts)`` of an (id, text) stream in blocks of about ``most_bytes`` of text."""
    for batch in in_slices(batches, TEXTS_AT_ONCE):
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
        first = 0
        while first < batch.num_rows:
            done = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, done + most_bytes, side="right")))
            yield batch.column(0)[first:last], batch.column(1)[first:last]
            first = last
