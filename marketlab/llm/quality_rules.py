"""Quality rules over document statistics, learned as gradient-boosted trees.

Fixed rules come first: texts with few words, or made up mostly of repeated phrases,
fail.  Trees over rates of symbols, repeated lines and the like judge the rest.  More
symbols or repetition can never raise a score: splits that would do so are not made.
The fitted trees are flat arrays of nodes, and a batch of documents walks down all of
them at once.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlab.llm.labelled import fit_in_one_task
from marketlab.llm.words import IS_SPACE, Words, document_groups, hash_spans, mix

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each feature and its effect: -1 where more can only lower the score, 0 where it is free.
FEATURES = {
    "symbols_per_char": -1, "repeated_lines": -1, "repeated_phrases": -1, "same_neighbours": -1,
    "capitals": -1, "exclamations_per_word": -1, "mean_word_length": 0, "log_words": 0,
}

_CODE_POINT = (np.arange(256) & 0xC0) != 0x80


def _class(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SYMBOL = _class(SYMBOLS)
_UPPER = _class(bytes(range(65, 91)))
_LETTER = _UPPER | _class(bytes(range(97, 123)))
_EXCLAMATION = _class(b"!")


def _running(values: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(values)))


def _repeated_lines(words: Words, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word that equal an earlier line of their text, and lines with a word."""
    edge = np.zeros(len(words.data) + 1, bool)
    edge[words.offsets] = True
    newline = np.flatnonzero(words.data == 10)
    edge[newline + 1] = True
    starts = np.flatnonzero(edge[:-1])
    ends = np.flatnonzero(edge[1:]) + 1
    ends = ends - (words.data[ends - 1] == 10)
    content = _running(~IS_SPACE[words.data])
    full = content[ends] > content[starts]
    starts, ends = starts[full], ends[full]
    owner = np.searchsorted(words.offsets, starts, "right") - 1
    keys = mix(hash_spans(words.data, starts, ends) + mix(owner.astype(np.uint64)))
    again = pd.Series(keys).duplicated().to_numpy()
    return np.bincount(owner[again], minlength=texts), np.bincount(owner, minlength=texts)


def statistics(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Per text the ``COUNTS`` and the ``FEATURES``."""
    n, words = len(texts), Words(texts)
    first, data = words.first, words.data
    n_words = np.diff(first)
    points = _running(_CODE_POINT[data])
    word_chars = _running(points[words.ends] - points[words.starts])
    hashes = words.hashes()
    owner = words.document_of_word()
    repeated = np.zeros(len(words) + 2, bool)
    if len(words) > 2:
        at = np.flatnonzero(owner[2:] == owner[:-2])
        salt = mix(owner[at].astype(np.uint64) + np.uint64(1))
        phrases = mix(mix(mix(hashes[at] + salt) + hashes[at + 1]) + hashes[at + 2])
        found = at[pd.Series(phrases).duplicated(keep=False).to_numpy()]
        for shift in range(3):
            repeated[found + shift] = True
    same = np.zeros(len(words), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    dup_lines, lines = _repeated_lines(words, n)

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = _running(flags)
        return total[words.offsets[1:]] - total[words.offsets[:-1]]

    def over_words(values: np.ndarray) -> np.ndarray:
        return values[first[1:]] - values[first[:-1]]

    symbols = per_text(_SYMBOL[data])
    chars, repeats = over_words(word_chars), over_words(_running(repeated[:len(words)]))
    some = np.maximum(n_words, 1)
    features = np.stack([
        symbols / np.maximum(chars, 1), dup_lines / np.maximum(lines, 1), repeats / some,
        over_words(_running(same)) / some,
        per_text(_UPPER[data]) / np.maximum(per_text(_LETTER[data]), 1),
        per_text(_EXCLAMATION[data]) / some, chars / some, np.log1p(n_words)], axis=1)
    return np.stack([n_words, chars, symbols, dup_lines, repeats], axis=1).astype(np.int64), features


class Trees:
    """Boosted trees as flat node arrays; a leaf is its own left and right child."""

    def __init__(self, start: float, feature, threshold, left, right, value, roots):
        self.start, self.feature, self.threshold = float(start), feature, threshold
        self.left, self.right, self.value, self.roots = left, right, value, roots

    def __call__(self, features: np.ndarray) -> np.ndarray:
        at = np.repeat(self.roots[None, :], len(features), axis=0)
        rows = np.arange(len(features))[:, None]
        while True:
            below = np.where(features[rows, self.feature[at]] <= self.threshold[at],
                             self.left[at], self.right[at])
            if (below == at).all():
                return 1 / (1 + np.exp(-np.clip(self.start + self.value[at].sum(axis=1), -30, 30)))
            at = below


def boost(features: np.ndarray, labels: np.ndarray, effects: list[int], trees: int = 60,
          depth: int = 4, rate: float = 0.2, l2: float = 5.0, min_rows: int = 10,
          bins: int = 64) -> Trees:
    """Fit trees to 0/1 labels, with each feature's effect on the score as given."""
    n = len(labels)
    cuts = [np.unique(np.quantile(f, np.linspace(0, 1, bins + 1)[1:-1])) if n else np.zeros(0)
            for f in features.T]
    binned = np.stack([np.searchsorted(c, f) for c, f in zip(cuts, features.T, strict=True)], axis=1)
    mean = (labels.sum() + 1) / (n + 2)
    start = float(np.log(mean / (1 - mean)))
    margin = np.full(n, start)
    nodes: list[list] = []                              # feature, threshold, left, right, value

    def grow(rows: np.ndarray, g: np.ndarray, h: np.ndarray, low: float, high: float,
             level: int) -> int:
        total_g, total_h = g[rows].sum(), h[rows].sum()
        value = float(np.clip(-total_g / (total_h + l2), low, high))
        me = len(nodes)
        nodes.append([0, 0.0, me, me, rate * value])
        best = (1e-6, None)
        for f, effect in enumerate(effects if level < depth else ()):
            size = len(cuts[f]) + 1
            column = binned[rows, f]
            sums = [np.cumsum(np.bincount(column, w, size))[:-1] for w in (g[rows], h[rows], None)]
            lg, lh, count = sums
            lv = np.clip(-lg / (lh + l2), low, high)
            rv = np.clip(-(total_g - lg) / (total_h - lh + l2), low, high)
            gain = lg ** 2 / (lh + l2) + (total_g - lg) ** 2 / (total_h - lh + l2) \
                - total_g ** 2 / (total_h + l2)
            allowed = (count >= min_rows) & (len(rows) - count >= min_rows) & (effect * (rv - lv) >= 0)
            gain = np.where(allowed, gain, 0)
            if len(gain) and gain.max() > best[0]:
                k = int(gain.argmax())
                best = (gain[k], (f, k, (lv[k] + rv[k]) / 2))
        if best[1]:
            f, k, middle = best[1]
            lower = binned[rows, f] <= k
            # What lies below must stay on its side of the middle for the effect to hold.
            bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle)),
                      0: ((low, high), (low, high))}[effects[f]]
            left = grow(rows[lower], g, h, *bounds[0], level + 1)
            right = grow(rows[~lower], g, h, *bounds[1], level + 1)
            nodes[me][:4] = [f, cuts[f][k], left, right]
        else:
            margin[rows] += rate * value
        return me

    roots = []
    for _ in range(trees if n else 0):
        p = 1 / (1 + np.exp(-margin))
        roots.append(grow(np.arange(n), p - labels, p * (1 - p), -np.inf, np.inf, 0))
    columns = list(zip(*nodes, strict=True)) or [()] * 5
    kinds = (np.int64, float, np.int64, np.int64, float)
    return Trees(start, *(np.array(c, t) for c, t in zip(columns, kinds, strict=True)),
                 np.array(roots, np.int64))


def train(texts: pa.Array, labels: np.ndarray) -> bytes:
    features = [statistics(group)[1] for _, group in document_groups(texts)]
    table = np.concatenate(features) if features else np.zeros((0, len(FEATURES)))
    trees = boost(table, labels, list(FEATURES.values()))
    out = io.BytesIO()
    np.savez(out, **vars(trees))
    return out.getvalue()


@lru_cache(maxsize=4)
def _trees(model: bytes) -> Trees:
    with np.load(io.BytesIO(model)) as parts:
        return Trees(**parts)


def _judge(texts: pa.Array, model: bytes, min_words: int,
           max_repeated: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    trees = _trees(model)
    for _, group in document_groups(texts):
        counts, features = statistics(group)
        n_words, repeats = counts[:, 0], counts[:, 4]
        yield counts, (n_words < min_words) | (100 * repeats > max_repeated * n_words), trees(features)


def _judge_batches(batches: Iterator[pa.RecordBatch], **rules) -> Iterator[pa.RecordBatch]:
    """Append the counts, the fixed rules' verdict and the score to every row."""
    for batch in batches:
        found = list(_judge(batch.column(batch.num_columns - 1), **rules))
        if found:
            counts, failed, scores = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c) for c in counts.T), pa.array(failed), pa.array(scores)],
                ["doc_id", *COUNTS, "base_failed", "score"])


def fit(sample: DataFrame) -> bytes:
    """Fit on a ``labelled_sample``; without rows every text scores 0.5."""
    return fit_in_one_task(sample, train)


def judge_documents(docs: DataFrame, model: bytes, threshold: float = 0.3, min_words: int = 50,
                    max_repeated: int = 50, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Statistics and verdict of every document, one row per input row.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the characters
    of ``SYMBOLS``; ``n_dup_lines``, lines equal to an earlier one; ``n_repeat_words``,
    words in three-word phrases that occur again.  ``base_failed`` marks texts with fewer
    than ``min_words`` words, or more than ``max_repeated`` percent repeated ones.  Others
    are ``kept`` if the trees' ``score`` reaches ``threshold``.  A null text counts as an
    empty one.  Other input columns are not read.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column))
    fields = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), "base_failed boolean",
                        "score double"])
    return rows.mapInArrow(partial(_judge_batches, model=model, min_words=min_words,
                                   max_repeated=max_repeated), fields) \
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))


def passes_rules(text: Column, model: bytes, threshold: float = 0.3, min_words: int = 50,
                 max_repeated: int = 50) -> Column:
    """The verdict ``kept`` of ``judge_documents`` as a column of the text's own table."""
    @F.arrow_udf("boolean")
    def verdicts(texts: pa.Array) -> pa.Array:
        found = [~failed & (scores >= threshold)
                 for _, failed, scores in _judge(texts, model, min_words, max_repeated)]
        return pa.array(np.concatenate(found) if found else np.zeros(0, bool))
    return verdicts(text)
