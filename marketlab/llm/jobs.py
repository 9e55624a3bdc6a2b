"""Jobs over a folder's ``documents`` and ``labels`` tables, with production settings.

Each takes a session and the folder.  Tokenizer files are looked up in the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlab.llm import fingerprints, licenses, near_duplicates, packing, piece_codec, \
    quality_classifier, quality_rules, token_alignment as alignment, token_counts, toxicity, training_order, web_archive
from marketlab.llm.labelled import MAX_SAMPLE, labelled_sample
from marketlab.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_MODEL = "word_bpe_49k.json"
BYTE_MODEL = "byte_bpe_50k.json"
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
# Labelled texts that the quality models are fitted on, at most; more add nothing measurable.
QUALITY_SAMPLE = 6_000


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")


def fold(doc_id: Column, folds: int) -> Column:
    """A number from 0 to ``folds - 1`` that depends only on the id."""
    return F.crc32(doc_id.cast("string")) % folds


def _sample(spark: SparkSession, folder: str, label: str, held_out: Column,
            limit: int = MAX_SAMPLE) -> DataFrame:
    labels = spark.read.parquet(table_path(folder, "labels")).where(~held_out)
    return labelled_sample(documents(spark, folder), labels, label, limit)


def quality_model(spark: SparkSession, folder: str) -> bytes:
    """Fitted on four fifths of the labelled documents; the rest measures it."""
    return quality_classifier.fit(_sample(spark, folder, "quality", fold(F.col("doc_id"), 5) == 0, QUALITY_SAMPLE))


def rules_model(spark: SparkSession, folder: str) -> bytes:
    """Fitted on four fifths of the labelled documents; the rest measures it."""
    return quality_rules.fit(_sample(spark, folder, "quality", fold(F.col("doc_id"), 5) == 0, QUALITY_SAMPLE))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    return licenses.scan_licenses(documents(spark, folder))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and which exceed 4,096."""
    return token_counts.token_counts(documents(spark, folder), tokenizer_file(PIECE_MODEL))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in sequences of 2,048 tokens."""
    return packing.pack_documents(documents(spark, folder), tokenizer_file(WORD_MODEL))


def _scored(docs: DataFrame, held_out: Column, score: Column, threshold: float) -> DataFrame:
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, and whether its label was held out of fitting."""
    return _scored(documents(spark, folder), fold(F.col("doc_id"), 5) == 0,
                   quality_classifier.quality_score(F.col("text"), quality_model(spark, folder)),
                   QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, and whether its label was held out of fitting."""
    held_out = fold(F.col("doc_id"), 3) == 1
    model = toxicity.fit(_sample(spark, folder, "toxic", held_out))
    return _scored(documents(spark, folder), held_out, toxicity.toxicity_score(F.col("text"), model),
                   TOXICITY_THRESHOLD)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and the quality rules' verdict."""
    return quality_rules.judge_documents(documents(spark, folder), rules_model(spark, folder))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards in training order; returns their index."""
    return training_order.write_training_order(documents(spark, folder), tokenizer_file(PIECE_MODEL)).index


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    return piece_codec.codec_digests(documents(spark, folder), tokenizer_file(PIECE_MODEL))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, and which one is kept."""
    return near_duplicates.near_duplicates(documents(spark, folder))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version."""
    return fingerprints.fingerprint_edits(documents(spark, folder))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    return alignment.align_tokens(documents(spark, folder), tokenizer_file(BYTE_MODEL), tokenizer_file(PIECE_MODEL))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ``pages`` as web archives and read their records back."""
    pages = spark.read.parquet(table_path(folder, "pages"))
    return web_archive.read_archives(web_archive.write_archives(pages)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
