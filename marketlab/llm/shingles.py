"""Sets of five-word shingles of texts, and their MinHash signatures."""

from __future__ import annotations

import numpy as np

from marketlab.llm.words import Words, mix

SHINGLE = 5
HASHES = 128

_random = np.random.default_rng(11)
_FACTORS = _random.integers(1, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_TERMS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32)


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, and where each set begins.

    Words are separated by ASCII white space, and A-Z count as lower case.  A text with
    fewer than five words has all of them as its one shingle, one without words has none.
    """
    words = Words([t.lower() for t in texts])
    hashes, first = words.hashes(), words.first
    sizes = np.diff(first)
    found = np.full(len(hashes), 29, np.uint64)
    for k in range(min(SHINGLE, len(hashes))):
        found[:len(hashes) - k] = mix(found[:len(hashes) - k] + hashes[k:])
    owner = words.document_of_word()
    whole = np.arange(len(hashes)) + SHINGLE <= first[1:][owner]
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE))
    for i in short.tolist():
        value = np.array([sizes[i]], np.uint64)
        for h in hashes[first[i]:first[i + 1]]:
            value = mix(value + h)
        found[first[i]] = value[0]
    whole[first[short]] = True
    found, owner = found[whole], owner[whole]
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each set the smallest value of its shingles under each of 128 hash functions."""
    out = np.full((len(first) - 1, HASHES), 0xFFFFFFFF, np.uint32)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        high = (shingles >> np.uint64(32)).astype(np.uint32)
        low = shingles.astype(np.uint32)
        for k in range(HASHES):
            value = (high ^ _TERMS[k]) * _FACTORS[k]
            value ^= value >> np.uint32(15)
            value = (value + low) * _FACTORS[k - 1]
            value ^= value >> np.uint32(16)
            out[full, k] = np.minimum.reduceat(value, first[full])
    return out
