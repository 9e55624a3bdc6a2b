"""Token counts of whole texts by byte-pair merging, without producing tokens.

Each distinct word is merged once: its symbols form a linked list, a heap holds
the adjacent pairs that have a piece, and the pair of lowest rank is merged until
none is left.  The count is the number of symbols less the number of merges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlab.llm.piece_model import PieceModel, as_marked, marked_word
from marketlab.llm.words import Memo, Words, document_groups, limit_batches


def merged_count(word: str, ranks: dict[str, int]) -> int:
    """Number of tokens of ``word``.

    A character without a piece cannot merge and counts one token per UTF-8 byte.
    """
    symbols: list[str | None] = list(word)
    n = len(symbols)
    count = n + sum(len(c.encode()) - 1 for c in symbols if c not in ranks)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    heap = []
    for i in range(n - 1):
        pair = symbols[i] + symbols[i + 1]
        rank = ranks.get(pair)
        if rank is not None:
            heap.append((rank, i, pair))
    heapify(heap)
    while heap:
        _, i, pair = heappop(heap)
        j = after[i]
        # Skip pairs that an earlier merge has changed.
        if symbols[i] is None or j >= n or symbols[i] + symbols[j] != pair:
            continue
        symbols[i], symbols[j] = pair, None
        count -= 1
        right = after[i] = after[j]
        if right < n:
            before[right] = i
            longer = pair + symbols[right]
            rank = ranks.get(longer)
            if rank is not None:
                heappush(heap, (rank, i, longer))
        left = before[i]
        if left >= 0:
            longer = symbols[left] + pair
            rank = ranks.get(longer)
            if rank is not None:
                heappush(heap, (rank, left, longer))
    return count


@lru_cache(maxsize=2)
def _counter(model: bytes) -> tuple[np.ndarray, Memo]:
    pieces = PieceModel(model)
    return pieces.joins, Memo(
        lambda words: [merged_count(marked_word(w), pieces.ranks) for w in words])


def count_texts(texts: pa.Array, model: bytes) -> np.ndarray:
    """Tokens of each text; none for a null or an empty one."""
    joins, counter = _counter(model)
    out = np.zeros(len(texts), np.int64)
    for start, group in document_groups(texts):
        words = Words([as_marked(t) for t in group], joins)
        codes, forms = words.distinct()
        counts = np.array(counter(forms), np.int64)[codes]
        total = np.concatenate(([0], np.cumsum(counts)))
        out[start:start + len(group)] = np.diff(total[words.first])
    return out


def _count_batches(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(count_texts(batch.column(2), model))],
            ["doc_id", "n_bytes", "n_tokens"])


def token_counts(docs: DataFrame, model_file: str, limit: int = 4096, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit``.

    One row per input row, repeated and null ids included; a null text counts as
    an empty one with no tokens.  Other input columns are not read.  ``model_file``
    is read here and sent to the tasks.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    limit_batches(docs.sparkSession)
    text = F.col(text_column)
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                       text.alias("text"))
    counted = rows.mapInArrow(partial(_count_batches, model=model),
                              "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
