"""Circulant MinHash signatures: two permutations give every coordinate.

A set element is first placed by one fixed random permutation; coordinate k of
a signature is the smallest value that a second permutation, shifted by k
places, gives to any element.  Shifting replaces the independent permutations
of classic MinHash, so a whole signature reads one short run of a table per
element.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from screenstats.llm.hashing import mix

#: Places that elements are hashed to before the permutations.
UNIVERSE = 1 << 20


@lru_cache(maxsize=2)
def _permutations(coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.Generator(np.random.PCG64(20))
    placing = random.permutation(UNIVERSE).astype(np.int32)
    values = random.permutation(UNIVERSE).astype(np.int32)
    around = np.concatenate((values, values[:coordinates]))
    return placing, np.lib.stride_tricks.sliding_window_view(around, coordinates)


def signature(elements: np.ndarray, coordinates: int) -> np.ndarray:
    """The signature of one non-empty set of 64-bit element hashes."""
    placing, shifted = _permutations(coordinates)
    places = placing[(elements & np.uint64(UNIVERSE - 1)).astype(np.int64)]
    smallest = shifted[places[:4096]].min(axis=0)
    for at in range(4096, len(places), 4096):
        np.minimum(smallest, shifted[places[at : at + 4096]].min(axis=0), out=smallest)
    return smallest


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` coordinates, for signatures in rows of an array.

    The band's number is part of its key, so keys of different bands never meet.
    """
    count, coordinates = signatures.shape
    bands = coordinates // rows
    cells = signatures[:, : bands * rows].reshape(count, bands, rows).astype(np.uint64)
    keys = np.broadcast_to(mix(np.arange(1, bands + 1, dtype=np.uint64)), (count, bands))
    for row in range(rows):
        keys = mix(keys + cells[:, :, row])
    return keys.view(np.int64)
