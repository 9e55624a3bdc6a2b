"""Quality scores of texts from hashed word n-grams and logistic regression.

Terms are single words and pairs of neighbouring words, hashed into a table of
weights; a word that repeats its neighbour makes the same term whatever the word is,
and so do words of one shape (capitals, and the last characters if these are no
letters).  A text's features are its term frequencies.  The weights come from
follow-the-regularised-leader updates, which keep those of useless terms at zero.
"""

from __future__ import annotations

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from marketlab.llm.labelled import fit_in_one_task, score_column
from marketlab.llm.words import Words, document_groups, hash_spans, mix

BITS = 18
_SAME = np.uint64(1)
_PAIR = np.uint64(0x9E3779B97F4A7C15)

_IS_UPPER = np.zeros(256, np.int64)
_IS_UPPER[65:91] = 1
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[65:91] = _IS_LETTER[97:123] = _IS_LETTER[128:] = True


def terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Weight numbers of the terms of all texts, and where each text's terms begin."""
    words = Words(texts)
    n = len(words)
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    upper = np.concatenate(([0], np.cumsum(_IS_UPPER[words.data])))
    capitals = np.minimum(upper[words.ends] - upper[words.starts], 2)
    hashes = words.hashes()
    tails = hash_spans(words.data, np.maximum(words.starts, words.ends - 2), words.ends)
    tails[_IS_LETTER[words.data[words.ends - 1]]] = 0
    shapes = mix(tails + capitals.astype(np.uint64) + np.uint64(17))
    following = np.concatenate((hashes[1:], hashes[:1]))
    pairs = np.where(following == hashes, _SAME, mix(hashes * _PAIR + following))
    last = words.first[1:][np.diff(words.first) > 0] - 1
    pairs[last] = mix(hashes[last])                     # the last word has no neighbour
    found = np.stack((hashes, pairs, shapes), axis=1).reshape(-1)
    return (mix(found) >> np.uint64(64 - BITS)).astype(np.int64), words.first * 3


def train(texts: pa.Array, labels: np.ndarray, epochs: int = 3, alpha: float = 0.5,
          beta: float = 1.0, l1: float = 1e-4, l2: float = 1e-4) -> bytes:
    """Weights as 32-bit floats; the last is the constant term."""
    rows = []
    for _, group in document_groups(texts):
        found, first = terms(group)
        for a, b in zip(first[:-1], first[1:], strict=True):
            buckets, counts = np.unique(found[a:b], return_counts=True)
            rows.append((np.append(buckets, 1 << BITS).astype(np.int32),
                         np.append(counts / max(1, b - a), 0.3).astype(np.float32)))
    z, squares = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(z: np.ndarray, squares: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta * 1e-2 + np.sqrt(squares)) / alpha + l2)

    order = np.random.default_rng(3)
    for _ in range(epochs):
        for r in order.permutation(len(rows)):
            at, x = rows[r]
            w = weights(z[at], squares[at])
            p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
            g = (p - labels[r]) * x
            grown = squares[at] + g * g
            z[at] += g - (np.sqrt(grown) - np.sqrt(squares[at])) / alpha * w
            squares[at] = grown
    return weights(z, squares).astype("<f4").tobytes()


@lru_cache(maxsize=4)
def _weights(model: bytes) -> np.ndarray:
    return np.frombuffer(model, "<f4").astype(float)


def score_texts(texts: pa.Array, model: bytes) -> np.ndarray:
    """Chance of label 1 for each text; a null or empty one has the constant term's."""
    w = _weights(model)
    out = np.zeros(len(texts))
    for start, group in document_groups(texts):
        found, first = terms(group)
        total = np.concatenate(([0], np.cumsum(w[found])))
        sums = (total[first[1:]] - total[first[:-1]]) / np.maximum(np.diff(first), 1)
        out[start:start + len(group)] = sums + 0.3 * w[-1]
    return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def fit(sample: DataFrame) -> bytes:
    """Fit on a ``labelled_sample``; without rows every text scores 0.5."""
    return fit_in_one_task(sample, train)


def quality_score(text: Column, model: bytes) -> Column:
    return score_column(text, partial(score_texts, model=model))
