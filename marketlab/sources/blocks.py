"""Typed scan of movie-rating block files.

The export files hold blocks: a marker line ``<movie_id>:`` followed by rating
lines ``customer_id,rating,date``.  The raw table has one row per line with its
file name and 0-based line number.  This module classifies every line with
column expressions only (no Python per row):

* ``marker``  trimmed text is digits followed by ``:``; gives ``movie_id``.
* ``rating``  two or more comma-separated fields whose first (trimmed) is an
  integer customer id and whose second is a number ("4" and "4.0" alike);
  the date and later fields are never parsed.
* ``blank``   nothing but white space.
* ``bad``     anything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlab.functions.parsing import parse_int, parse_number
from marketlab.functions.rows import evaluate_once

MARKER_TEXT = r"^[0-9]+:$"


# White space removed from both ends of a line: space, tab, newline, form feed, return.
LINE_SPACE = " \t\n\f\r"


def _strip(col):
    return F.btrim(col, F.lit(LINE_SPACE))


def scan_block_lines(raw: DataFrame, line: str = "line") -> DataFrame:
    """One row per input line: file_name, line_no, kind, movie_id, customer_id, rating.

    The trimmed text and its fields are separate projection steps and the
    classification is evaluated once per line (consumers filter on the kind).
    """
    steps = (raw.select("file_name", "line_no", _strip(F.col(line)).alias("_text"))
             # Only the first two fields are used; the date and anything after stay unsplit.
             .withColumn("_fields", F.split("_text", ",", 3))
             .withColumn("_two", F.size("_fields") >= 2))
    marker_id = F.when(F.col("_text").rlike(MARKER_TEXT),
                       F.regexp_extract("_text", r"^([0-9]+):$", 1).try_cast("int"))
    customer = F.when(F.col("_two"), parse_int(F.get("_fields", 0)))
    rating = F.when(F.col("_two"), parse_number(F.get("_fields", 1)))
    parsed = evaluate_once(steps, F.col("file_name"), F.col("line_no"), F.col("_text"),
                           marker_id.alias("_marker"), customer.alias("_customer"),
                           rating.alias("_rating"))
    kind = (F.when(F.col("_text") == "", "blank")
            .when(F.col("_marker").isNotNull(), "marker")
            .when(F.col("_customer").isNotNull() & F.col("_rating").isNotNull(), "rating")
            .otherwise("bad"))
    return evaluate_once(
        parsed, F.col("file_name"), F.col("line_no"), kind.alias("kind"),
        F.col("_marker").alias("movie_id"),
        F.when(kind == "rating", F.col("_customer")).alias("customer_id"),
        F.when(kind == "rating", F.col("_rating")).alias("rating"))


def read_block_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw export files as (file_name, line_no, line), line numbers from 0 per file.

    Spark's text reader keeps lines in file order within each split; a split's
    byte offset and the row's place in the split give the order, and the
    bucketed dense index of :mod:`marketlab.operators.sequence` turns it into
    line numbers per file.  The read is checkpointed first so the numbering
    is computed from one materialised copy.
    """
    from marketlab.operators.sequence import dense_index

    lines = (spark.read.text(paths)
             .select(F.col("_metadata.file_name").alias("file_name"),
                     F.col("_metadata.file_block_start").alias("_split"),
                     F.monotonically_increasing_id().alias("_row"),
                     F.regexp_replace("value", "\r$", "").alias("line"))
             .checkpoint())
    # One bucket per split: its size is bounded by the reader's split size.
    numbered = dense_index(lines, "file_name", "_split", "line_no", bucket_size=1,
                           then=["_row"])
    offsets = numbered.groupBy("file_name").agg(F.min("line_no").alias("_first"))
    return (numbered.join(offsets, "file_name")
            .select("file_name", (F.col("line_no") - F.col("_first")).alias("line_no"), "line"))
