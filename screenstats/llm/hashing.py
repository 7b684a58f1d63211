"""Words, shingles and word windows of whole texts as 64-bit hashes, in bulk.

Every function works on the UTF-8 bytes of many texts at once with numpy, so a
task never builds a Python object per word.  Hashes are polynomial
(Rabin-Karp) sums modulo 2**64: prefix sums give the hash of any run of bytes
or words with two look-ups and one multiplication.  They depend only on the
text, never on the machine or the run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

#: Texts are processed in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 18

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
_U64 = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits (a bijection)."""
    x = x ^ (x >> _U64(30))
    x = x * _U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U64(27))
    x = x * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; one table per base grows as needed."""
    if len(_POWERS.get(base, ())) < n:
        steps = np.full(n + n // 4, base, dtype=_U64)
        steps[0] = 1
        _POWERS[base] = np.multiply.accumulate(steps)
    return _POWERS[base][:n]


@lru_cache(maxsize=8)
def _inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Rabin-Karp hashes of the runs values[start:end], mixed."""
    sums = np.zeros(len(values) + 1, dtype=_U64)
    np.cumsum(values * powers(base, len(values) + 1)[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_inverse(base), len(values) + 1)[starts])


@lru_cache(maxsize=4)
def _byte_tables(lower: bool) -> tuple[np.ndarray, np.ndarray]:
    codes = np.arange(256, dtype=_U64)
    if lower:
        codes[ord("A") : ord("Z") + 1] += _U64(32)
    inside = np.ones(256, dtype=bool)
    inside[list(WHITE_SPACE)] = False
    return mix(codes + _U64(1)) | _U64(1), inside


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding about SLICE_BYTES of text each (one row at least)."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    ends = np.cumsum(lengths)
    at = 0
    while at < len(lengths):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield at, stop
        at = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end and the offset of each; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_spans(
    data: np.ndarray, offsets: np.ndarray, inside: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of every word, and each text's word offsets.

    A word is a longest run of bytes for which the table ``inside`` is true; by
    default, of anything but white space.
    """
    inside = (_byte_tables(False)[1] if inside is None else inside)[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array, lower: bool, inside: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word (ASCII letters lower-cased first if asked) and each text's word offsets."""
    data, offsets = text_bytes(texts)
    starts, ends, words = word_spans(data, offsets, inside)
    return run_hashes(_byte_tables(lower)[0][data], starts, ends, _BYTE_BASE), words


def window_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and each text's run offsets."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    runs = np.concatenate(([0], np.cumsum(counts)))
    starts = np.arange(runs[-1]) + np.repeat(offsets[:-1] - runs[:-1], counts)
    return run_hashes(words, starts, starts + size, _WORD_BASE), runs


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of lower-cased ``size``-word shingles: sorted distinct hashes and offsets.

    A text with fewer words has its whole word sequence as its only shingle; a
    text without words (or null) has none.
    """
    words, offsets = word_hashes(texts, lower=True)
    hashes, runs = window_hashes(words, offsets, size)
    counts = np.diff(offsets)
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = run_hashes(words, offsets[short], offsets[short + 1], _WORD_BASE)
    runs[1:] += np.cumsum((counts > 0) & (counts < size))
    sets = np.empty(runs[-1], dtype=_U64)
    alone = np.zeros(len(sets), dtype=bool)
    alone[runs[short]] = True
    sets[alone], sets[~alone] = whole, hashes
    for start, end in zip(runs[:-1].tolist(), runs[1:].tolist(), strict=True):
        sets[start:end].sort()
    first = np.ones(len(sets), dtype=bool)
    first[1:] = sets[1:] != sets[:-1]
    first[runs[:-1][np.diff(runs) > 0]] = True
    kept = np.concatenate(([0], np.cumsum(first)))
    return sets[first], kept[runs]
