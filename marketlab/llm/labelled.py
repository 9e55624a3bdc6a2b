"""Labelled documents for fitting a model, and scoring of documents with a fitted one.

A model is fitted in one task on a bounded sample of the labelled rows, and is a few
megabytes at most.  Scoring then is a column of the documents' own table: no join and
no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlab.llm.words import limit_batches

MAX_SAMPLE = 16_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int = MAX_SAMPLE,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Columns ``text`` and ``label`` of about ``limit`` labelled documents.

    The rows are chosen by a hash of their id, so the sample does not depend on how
    the tables are stored.  Labels other than 0 and 1 and null ids are left out.
    """
    known = labels.select(F.col(id_column).alias("labelled_id"),
                          F.col(label).cast("int").alias("label")) \
        .where("labelled_id is not null and label in (0, 1)")
    share = min(1.0, limit / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("labelled_id", F.lit("sample")), F.lit(1_000_000))
                         < int(share * 1_000_000))
    texts = docs.select(F.col(id_column).alias("labelled_id"), F.col(text_column).alias("text"))
    # The sample has a size limit, so it can be sent to every task.
    return texts.join(F.broadcast(chosen), "labelled_id").select("labelled_id", "text", "label")


def fit_in_one_task(sample: DataFrame, fit: Callable[[pa.Array, np.ndarray], bytes]) -> bytes:
    """Run ``fit(texts, labels)`` on a worker and return the model it makes.

    The rows reach ``fit`` in order of id, so equal samples give equal models.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [b for b in batches if len(b)]
        if found:
            table = pa.Table.from_batches(found).sort_by([("labelled_id", "ascending"), ("text", "ascending")])
            model = fit(table.column("text").combine_chunks(), table.column("label").to_numpy())
            # The worker goes on with other tasks, so it gives back what the sample took.
            del table, found
            pa.default_memory_pool().release_unused()
            yield pa.RecordBatch.from_arrays([pa.array([model], pa.binary())], ["model"])

    limit_batches(sample.sparkSession)
    rows = sample.select(F.col("labelled_id").cast("long"), "text", F.col("label").cast("int"))
    # All tasks look for the sample's rows, and only these go to one.
    fitted = rows.repartition(1).mapInArrow(run, "model binary").first()
    return bytes(fitted["model"]) if fitted else fit(pa.array([], pa.string()), np.zeros(0, np.int32))


def score_column(text: Column, score: Callable[[pa.Array], np.ndarray]) -> Column:
    """A column of ``score(texts)``, computed in Arrow batches."""
    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(score(texts), pa.float64())
    return scores(text)


def auc(scores: np.ndarray, labels: np.ndarray) -> float:
    """Chance that a random row of label 1 scores above one of label 0; ties count half."""
    ranks = pd.Series(scores).rank().to_numpy()
    ones = labels == 1
    n1, n0 = int(ones.sum()), int((~ones).sum())
    return (ranks[ones].sum() - n1 * (n1 + 1) / 2) / max(1, n1 * n0)
