"""Prepares a corpus for training: filters documents, drops near-duplicates, packs the rest.

Each stage takes a session, the documents that the stage before it kept, and the folder
with the ``labels`` that models are fitted on.  All but the last return documents with
all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlab.llm import jobs
from marketlab.llm.near_duplicates import one_of_each_group
from marketlab.llm.packing import pack_documents
from marketlab.llm.quality_classifier import quality_score
from marketlab.llm.quality_rules import passes_rules
from marketlab.session import new_output_dir
from marketlab.sources.tables import table_path


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = jobs.quality_model(spark, folder)
    return docs.where(quality_score(F.col("text"), model) >= jobs.QUALITY_THRESHOLD)


def within_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return docs.where(passes_rules(F.col("text"), jobs.rules_model(spark, folder)))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each_group(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' places in sequences of 2,048 tokens."""
    return pack_documents(docs, jobs.tokenizer_file(jobs.WORD_MODEL))


STAGES = [
    ("quality classifier", good_quality),
    ("quality rules", within_rules),
    ("near-duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``; each stage's result is written."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    work = new_output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
