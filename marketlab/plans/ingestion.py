"""Ingestion jobs: message log to landed batches, running aggregates, models.

Each job reads the log of ``folder`` as a stream from its earliest message,
runs until everything present is processed (``availableNow``), and returns the
final result as a batch DataFrame read from what the stream wrote.  Outputs and
checkpoints live in a fresh folder below the cluster's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlab.plans import movie_service as M
from marketlab.plans.rating_preparation import SCAN_CTES, trimmed
from marketlab.session import new_output_dir
from marketlab.sources.delimited import export_part_files, numbered_lines
from marketlab.sources.messages import message_log_glob, read_message_stream
from marketlab.streaming import ratings_stream as S


def log_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_message_stream(spark, message_log_glob(folder))


def land(spark: SparkSession, folder: str, job: str, rows: int = S.BATCH_ROWS) -> S.Landing:
    out = new_output_dir(spark, job)
    landing = S.land_batches(log_stream(spark, folder), f"{out}/landed", f"{out}/checkpoints", rows)
    landing.await_done()
    return landing


def land_rating_batches_job(spark: SparkSession, folder: str) -> DataFrame:
    landing = land(spark, folder, "land_rating_batches")
    return S.read_landed(spark, landing.path)


def decode_rating_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    landing = land(spark, folder, "decode_rating_messages")
    return S.read_landed(spark, landing.path).select(
        "partition", "offset", "user_id", "rating", "movie_id", F.col("offset").alias("seq"))


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _aggregate(spark: SparkSession, aggregated: DataFrame, job: str, keys: list[str]) -> DataFrame:
    out = new_output_dir(spark, job)
    _finish(S.run_aggregate(aggregated, f"{out}/result", f"{out}/checkpoint", keys))
    return S.read_latest(spark, f"{out}/result", keys)


def batch_progress_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return _aggregate(spark, S.batch_progress(log_stream(spark, folder)), "batch_progress_counts",
                      ["partition", "batch"])


def streaming_movie_rating_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return _aggregate(spark, S.movie_rating_counts(log_stream(spark, folder)),
                      "streaming_movie_rating_counts", ["movie_id"])


def current_movie_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's current rating of every movie, kept up to date from the message log."""
    out = new_output_dir(spark, "current_movie_ratings")
    _finish(S.keep_current_ratings(log_stream(spark, folder), f"{out}/table", f"{out}/checkpoint"))
    return S.current_ratings(spark, f"{out}/table").read() \
        .select("user_id", "movie_id", "rating", "partition", "offset")


def rating_part_files_export_job(spark: SparkSession, folder: str, rows: int = S.BATCH_ROWS) -> DataFrame:
    """The received ratings as numbered text files, read back line by line."""
    out = f"{new_output_dir(spark, 'rating_part_files_export')}/parts"
    export_part_files(M.message_ratings(spark, folder), out, ("partition", "offset"), rows_per_part=rows)
    return numbered_lines(spark, out)


def stream_to_model_family(spark: SparkSession, folder: str, catalog: DataFrame | None = None
                           ) -> M.MovieFamily:
    """Land what the stream holds, then fit the three prefix models on the landed rows."""
    landing = land(spark, folder, "stream_to_model_family")
    landed = S.read_landed(spark, landing.path)
    sliced = M.with_first_slice(landed, "partition", "offset")
    if catalog is None:
        catalog = spark.createDataFrame([], "movie_id int, year int, title string")
    return M.MovieFamily.build(sliced, catalog)


def stream_to_model_family_job(spark: SparkSession, folder: str) -> DataFrame:
    return stream_to_model_family(spark, folder).summary().drop("catalog_movies")


def publish_prepared_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the trimmed prepared ratings as messages to a file sink; read them back."""
    kept = trimmed(spark, folder).withColumnRenamed("customer_id", "user_id")
    path = new_output_dir(spark, "publish_prepared_ratings")
    S.publish_ratings(kept, path)
    return spark.read.schema("value binary").parquet(path)


# The same results in SQL over the message log (decoding as in the movie service oracle).
_DECODED = "WITH " + M.DECODE_CTES

LAND_RATING_BATCHES_SQL = _DECODED + """
SELECT partition, CAST("offset" // 500000 AS BIGINT) AS batch, "offset", user_id, rating, movie_id
FROM ok
"""

BATCH_PROGRESS_COUNTS_SQL = """
SELECT partition, CAST("offset" // 500000 AS BIGINT) AS batch, count(*) AS messages
FROM rating_messages GROUP BY 1, 2
"""

STREAMING_MOVIE_RATING_COUNTS_SQL = _DECODED + """
SELECT movie_id, count(*) AS ratings, avg(rating) AS mean_rating FROM ok GROUP BY movie_id
"""

CURRENT_MOVIE_RATINGS_SQL = _DECODED + """
SELECT user_id, movie_id, rating, partition, "offset" FROM ok
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY partition DESC, "offset" DESC) = 1
"""

RATING_PART_FILES_EXPORT_SQL = _DECODED + """
, i AS (SELECT *, row_number() OVER (ORDER BY partition, "offset") - 1 AS i FROM ok)
SELECT CAST(i // 500000 AS INTEGER) AS part, i % 500000 AS line_no, user_id, rating, movie_id FROM i
"""

STREAM_TO_MODEL_FAMILY_SQL = _DECODED + """
, ix AS (SELECT *, row_number() OVER (ORDER BY partition, "offset") - 1 AS i,
                count(*) OVER () AS n FROM ok)
SELECT s AS slice, count(*) AS ratings, count(DISTINCT user_id) AS users,
       count(DISTINCT movie_id) AS movies
FROM ix JOIN (VALUES (0), (1), (2)) v(s) ON ix.i < ix.n * (s + 1) // 3
GROUP BY s
"""

PUBLISH_PREPARED_RATINGS_SQL = "WITH " + SCAN_CTES + """
SELECT encode('"' || p.customer_id || ',' || printf('%.1f', p.rating) || ',' || p.movie_id || '\\n"')
       AS value
FROM prep p
JOIN mc ON mc.movie_id = p.movie_id JOIN cc ON cc.customer_id = p.customer_id
WHERE mc.n >= (SELECT mt FROM th) AND cc.n >= (SELECT ct FROM th)
"""
