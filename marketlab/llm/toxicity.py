"""Toxicity scores from a factorization machine over hashed terms.

Terms are words and their beginnings.  A term alone can be harmless, such as an
insult that is quoted or a group that is named, so the model also learns a short
vector for every term and adds the products of the vectors of all pairs of terms in
the text.  Only terms that tell something about the label take part, by themselves or
together with another term, so long texts do not drown the few terms that matter.
"""

from __future__ import annotations

import io
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from marketlab.llm.labelled import fit_in_one_task, score_column
from marketlab.llm.words import Words, document_groups, hash_spans, mix

BITS = 20
PREFIXES = (4, 5)
FACTORS = 4
# Frequent terms of which all pairs are looked at, and pairs that are chosen, at most.
PAIRED, PAIRS = 2048, 100


def terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Table positions of the terms of all texts, and the text that each is from."""
    words = Words([t.lower() for t in texts])
    owner = words.document_of_word()
    found = [words.hashes()]
    owners = [owner]
    for k, size in enumerate(PREFIXES, 1):
        longer = words.ends - words.starts > size
        starts = words.starts[longer]
        found.append(mix(hash_spans(words.data, starts, starts + size) + np.uint64(k)))
        owners.append(owner[longer])
    return (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owners)


def _active(texts: pa.Array, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, chosen term) pairs in order of text; a repeated term counts twice at most."""
    rows, columns = [], []
    width = int(number.max()) + 2
    for start, group in document_groups(texts):
        found, owner = terms(group)
        chosen = number[found]
        keep = chosen >= 0
        pairs, counts = np.unique((owner[keep] + start) * width + chosen[keep], return_counts=True)
        pairs = np.repeat(pairs, np.minimum(counts, 2))
        rows.append(pairs // width)
        columns.append(pairs % width)
    return (np.concatenate(rows), np.concatenate(columns)) if rows else \
        (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _margins(n: int, rows: np.ndarray, columns: np.ndarray, bias: float, w: np.ndarray,
             v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Constant, linear and pairwise parts of each text, and the sums of its vectors."""
    sums = np.stack([np.bincount(rows, v[columns, f], n) for f in range(v.shape[1])], axis=1)
    squares = np.bincount(rows, (v[columns] ** 2).sum(axis=1), n)
    linear = np.bincount(rows, w[columns], n)
    return bias + linear + ((sums ** 2).sum(axis=1) - squares) / 2, sums


def _telling_pairs(texts: pa.Array, labels: np.ndarray, seen: np.ndarray, min_excess: float) -> np.ndarray:
    """Terms of pairs that have one label more often than either of their terms explains."""
    total = seen.sum(axis=0)
    common = np.flatnonzero((total >= 8) & (total <= 0.7 * len(labels)))
    common = common[np.argsort(-total[common], kind="stable")[:PAIRED]]
    number = np.full(1 << BITS, -1, np.int32)
    number[common] = np.arange(len(common))
    together = np.zeros((2, len(common), len(common)), np.float32)
    rows, columns = _active(texts, number)
    for start in range(0, len(labels), 1024):
        first, last = np.searchsorted(rows, (start, start + 1024))
        present = np.zeros((min(1024, len(labels) - start), len(common)), np.float32)
        present[rows[first:last] - start, columns[first:last]] = 1
        for k in (0, 1):
            of_label = present[labels[start:start + 1024] == k]
            together[k] += of_label.T @ of_label
    share = (seen[:, common] / total[common]).astype(np.float32)
    both = together.sum(axis=0)
    excess = np.zeros_like(both)
    for k in (0, 1):
        explained = np.maximum(share[k][:, None], share[k])
        spread = np.sqrt(both * explained * (1 - explained)) + 1
        excess = np.maximum(excess, (together[k] - both * explained - 2) / spread)
    a, b = np.nonzero(np.triu(excess > min_excess, 1))
    strongest = np.argsort(-excess[a, b], kind="stable")[:PAIRS]
    return common[np.union1d(a[strongest], b[strongest])]


def train(texts: pa.Array, labels: np.ndarray, epochs: int = 120, rate: float = 0.1,
          l2: float = 3e-4, min_excess: float = 3.5, min_pair_excess: float = 12) -> bytes:
    """Choose the terms, then fit bias, weights and vectors by adaptive gradient steps.

    A term is chosen if it is in more texts of label 1 than chance explains: by two
    texts and ``min_excess`` standard deviations.  So are both terms of a pair that has one
    label by ``min_pair_excess`` standard deviations more often than its terms have it.
    """
    seen = np.zeros((2, 1 << BITS))
    for start, group in document_groups(texts):
        found, owner = terms(group)
        pairs = np.unique(owner << BITS | found)
        label = labels[start + (pairs >> BITS)]
        for k in (0, 1):
            seen[k] += np.bincount(pairs[label == k] & (1 << BITS) - 1, minlength=1 << BITS)
    expected = seen.sum(axis=0) * (labels == 1).mean() if len(labels) else seen[1]
    chosen = np.flatnonzero(seen[1] > expected + min_excess * np.sqrt(expected) + 2)
    chosen = np.union1d(chosen, _telling_pairs(texts, labels, seen, min_pair_excess))
    number = np.full(1 << BITS, -1, np.int32)
    number[chosen] = np.arange(len(chosen))
    rows, columns = _active(texts, number)
    n, k = len(labels), len(chosen)
    random = np.random.default_rng(5)
    bias, w, v = 0.0, np.zeros(k), random.normal(0, 0.05, (k, FACTORS))
    grown_b, grown_w, grown_v = 1e-8, np.full(k, 1e-8), np.full((k, FACTORS), 1e-8)
    for _ in range(epochs if n else 0):
        margin, sums = _margins(n, rows, columns, bias, w, v)
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / n
        each = error[rows]
        gb = error.sum()
        gw = np.bincount(columns, each, k) + l2 / n * w
        gv = np.stack([np.bincount(columns, each * (sums[rows, f] - v[columns, f]), k)
                       for f in range(FACTORS)], axis=1) + l2 / n * v
        grown_b, grown_w, grown_v = grown_b + gb * gb, grown_w + gw * gw, grown_v + gv * gv
        bias -= rate * gb / np.sqrt(grown_b)
        w -= rate * gw / np.sqrt(grown_w)
        v -= rate * gv / np.sqrt(grown_v)
    out = io.BytesIO()
    np.savez(out, chosen=chosen, bias=bias, w=w, v=v)
    return out.getvalue()


@lru_cache(maxsize=4)
def _model(model: bytes) -> tuple[np.ndarray, float, np.ndarray, np.ndarray]:
    with np.load(io.BytesIO(model)) as parts:
        number = np.full(1 << BITS, -1, np.int32)
        number[parts["chosen"]] = np.arange(len(parts["chosen"]))
        return number, float(parts["bias"]), parts["w"], parts["v"]


def score_texts(texts: pa.Array, model: bytes) -> np.ndarray:
    """Chance of label 1 for each text; a null or empty one has the constant term's."""
    number, bias, w, v = _model(model)
    rows, columns = _active(texts, number)
    margin, _ = _margins(len(texts), rows, columns, bias, w, v)
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit(sample: DataFrame) -> bytes:
    """Fit on a ``labelled_sample``; without rows every text scores 0.5."""
    return fit_in_one_task(sample, train)


def toxicity_score(text: Column, model: bytes) -> Column:
    return score_column(text, partial(score_texts, model=model))
