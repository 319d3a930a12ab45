"""Vectorised word splitting and hashing of Arrow text batches.

Whole batches are handled as one byte buffer in numpy, so that no Python code
runs per word. A word hash is a polynomial over a random value per byte;
equal words have equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RNG = np.random.default_rng(20240601)
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z hash like a-z
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_SEGMENT = 1 << 21

BLANKS = np.zeros(256, bool)
BLANKS[[9, 10, 11, 12, 13, 32]] = True
"""Bytes that separate whitespace words."""

PUNCTUATION = np.ones(256, bool)
PUNCTUATION[48:58] = PUNCTUATION[65:91] = PUNCTUATION[97:123] = PUNCTUATION[128:] = False
"""Bytes that separate words of ASCII letters, digits and non-ASCII characters."""


class Words(NamedTuple):
    """Words of a batch of texts; text ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base))
    out[:1] = 1
    return np.multiply.accumulate(out)


_cache: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd base modulo 2**64, kept between calls."""
    if len(_cache.get(base, ())) < n:
        _cache[base] = _powers(base, max(n, _SEGMENT + 1))
    return _cache[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one buffer and the offset of each text; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return (flat[offsets[0] : offsets[-1]], offsets - offsets[0]) if len(texts) else (flat[:0], np.zeros(1, np.int64))


def word_bounds(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray):
    """Byte starts and ends of all words; no word crosses from one text to the next."""
    inside = ~separators[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte run, computed from running sums over bounded segments."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + _SEGMENT, "right")))
        n = int(ends[j - 1] - base)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[base : base + n]] * powers(_BASE, n), out=sums[1:])
        s, e = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (sums[e] - sums[s]) * powers(_INVERSE, n + 1)[s]
        i = j
    return mix(out)


def split_words(texts: pa.Array, separators: np.ndarray = BLANKS) -> Words:
    """Hashes of all words of a batch, with A-Z and a-z taken as equal."""
    data, offsets = text_bytes(texts)
    starts, ends = word_bounds(data, offsets, separators)
    return Words(hash_runs(data, starts, ends), np.searchsorted(starts, offsets))


def sequence_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run of consecutive words ``starts[i]`` to ``ends[i]``."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(_BASE, len(hashes)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(hashes) + 1)[starts])


def gram_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` consecutive words."""
    starts = np.arange(max(0, len(hashes) - k + 1))
    return sequence_hashes(hashes, starts, starts + k)


def text_slices(texts: pa.Array, limit: int = 4 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Cut texts into slices of about ``limit`` bytes and at most 512 texts, each with its place.

    A text over the limit is a slice of its own.
    """
    sizes = np.maximum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64), limit // 512)
    slot = np.cumsum(sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(slot)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield a, texts.slice(a, b - a)


def rows_of(batch: pa.RecordBatch, counts: np.ndarray, **found: pa.Array) -> Iterator[pa.RecordBatch]:
    """What was found in a batch of texts, ``counts[i]`` rows for text ``i``, beside the batch's other columns."""
    owner = pa.array(np.repeat(np.arange(len(counts)), counts))
    keys = {name: batch.column(name).take(owner) for name in batch.schema.names if name not in ("text", *found)}
    if len(owner):
        yield pa.RecordBatch.from_pydict(keys | found)
