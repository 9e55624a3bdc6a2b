"""Structured Streaming jobs over the rating message log.

The log is read from its earliest message with a streaming file source over
parquet files holding a topic's columns (partition, offset, timestamp, value);
with Spark's Kafka connector on the classpath, ``spark.readStream.format("kafka")``
gives the same columns and every transform below applies unchanged.

* Landing: messages are numbered into batches of ``rows`` by
  ``offset div rows`` within each partition, which needs no state and does not
  depend on micro-batch boundaries.  One query decodes each message once and
  writes rows and rejects to separate partitions of one parquet file sink.  It is
  exactly-once through its checkpoint, so a stopped job resumes after the
  last landed message without loss or duplicates.
* Running aggregates (messages per batch, count and mean per movie) keep their
  state in the checkpoint and write the rows each trigger changed into a table
  with one row per key (``marketlab.streaming.keyed_table``).
* Current ratings: the same kind of table keeps the last rating of every (user, movie).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlab.sources.messages import encode_rating_message, with_decoded
from marketlab.streaming.keyed_table import KeyedTable

BATCH_ROWS = 500_000

LANDED_SCHEMA = ("rejected boolean, partition int, batch bigint, offset bigint, user_id int, "
                 "rating double, movie_id int, value binary")


def with_batch(messages: DataFrame, rows: int = BATCH_ROWS) -> DataFrame:
    """Batch number of each message: ``offset div rows`` within its partition."""
    return messages.withColumn("batch", F.floor(F.col("offset") / F.lit(rows)).cast("bigint"))


def decoded_stream(messages: DataFrame, rows: int = BATCH_ROWS) -> DataFrame:
    return with_decoded(with_batch(messages, rows))


@dataclass
class Landing:
    query: StreamingQuery
    path: str

    def await_done(self) -> None:
        self.query.awaitTermination()
        if self.query.exception() is not None:
            raise RuntimeError(str(self.query.exception()))


def land_batches(messages: DataFrame, out_dir: str, checkpoint_dir: str,
                 rows: int = BATCH_ROWS, available_now: bool = True,
                 processing_time: str | None = None) -> Landing:
    """Start the landing query, which writes rows and rejects to ``out_dir``.

    ``available_now`` processes everything present and stops; otherwise the
    query runs continuously with ``processing_time`` triggers.
    """
    is_reject = F.col("_rating").isNull()
    landed = decoded_stream(messages, rows).select(
        is_reject.alias("rejected"), "partition", "batch", "offset", "_rating.*",
        F.when(is_reject, F.col("value")).alias("value"))
    w = (landed.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint_dir)
         .partitionBy("rejected", "partition", "batch"))
    w = w.trigger(availableNow=True) if available_now else \
        w.trigger(processingTime=processing_time or "10 seconds")
    return Landing(w.start(out_dir), out_dir)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Landed ratings as a batch table (the file sink's log lists only committed files)."""
    return spark.read.schema(LANDED_SCHEMA).parquet(path).where("not rejected").select(
        "partition", "batch", "offset", "user_id", "rating", "movie_id")


def read_landed_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Messages that could not be decoded, with their place in the log."""
    return spark.read.schema(LANDED_SCHEMA).parquet(path).where("rejected").select(
        "partition", "batch", "offset", "value")


def _keep(table: KeyedTable, rows: DataFrame, checkpoint_dir: str, available_now: bool, mode: str,
          numbered: bool) -> StreamingQuery:
    def write(batch: DataFrame, epoch_id: int) -> None:
        table.update(batch.withColumn("epoch", F.lit(epoch_id)) if numbered else batch, epoch_id)

    w = rows.writeStream.outputMode(mode).option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def run_aggregate(aggregated: DataFrame, result_path: str, checkpoint_dir: str, keys: list[str],
                  available_now: bool = True) -> StreamingQuery:
    """Run a streaming aggregate and keep its current rows as a table in ``result_path``.

    The query runs in update mode: a trigger writes only the ``keys`` whose value
    changed, so its cost follows the new data, not the size of the state.  The
    aggregation state itself lives in the checkpoint.  Read the current table
    with :func:`read_latest`, also while the query runs.
    """
    table = KeyedTable(aggregated.sparkSession, result_path, keys, ["epoch"])
    return _keep(table, aggregated, checkpoint_dir, available_now, "update", numbered=True)


def read_latest(spark: SparkSession, result_path: str, keys: list[str]) -> DataFrame:
    """The current value of every key: its row from the latest trigger that changed it."""
    return KeyedTable(spark, result_path, keys, ["epoch"]).read().drop("epoch")


def current_ratings(spark: SparkSession, path: str) -> KeyedTable:
    """The table of every user's current rating of every movie in ``path``.

    The rating at the highest (partition, offset) counts, whatever its timestamp and in
    whatever order messages arrive.
    """
    return KeyedTable(spark, path, ["user_id", "movie_id"], ["partition", "offset"])


def keep_current_ratings(messages: DataFrame, path: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Update the table of :func:`current_ratings` from the message log."""
    ratings = with_decoded(messages).where(F.col("_rating").isNotNull()) \
        .select("_rating.user_id", "_rating.movie_id", "_rating.rating", "partition", "offset")
    return _keep(current_ratings(messages.sparkSession, path), ratings, checkpoint_dir, available_now, "append", numbered=False)


def batch_progress(messages: DataFrame, rows: int = BATCH_ROWS) -> DataFrame:
    """Running number of messages (rejects and header included) per (partition, batch)."""
    return (with_batch(messages, rows).groupBy("partition", "batch")
            .agg(F.count(F.lit(1)).alias("messages")))


def movie_rating_counts(messages: DataFrame) -> DataFrame:
    """Running count and mean rating per movie over the decodable messages."""
    decoded = with_decoded(messages).where(F.col("_rating").isNotNull()).select("_rating.*")
    return decoded.groupBy("movie_id").agg(F.count(F.lit(1)).alias("ratings"),
                                           F.avg("rating").alias("mean_rating"))


def publish_ratings(ratings: DataFrame, path: str | None = None,
                    kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Publish ratings as unkeyed messages, one CSV line (with newline) as a JSON string each.

    Writes to a Kafka topic when ``kafka_options`` (bootstrap servers, topic)
    are given, otherwise to parquet files of ``value`` under ``path``.  Returns
    the message DataFrame that was written.
    """
    messages = ratings.select(encode_rating_message().alias("value"))
    if kafka_options:
        messages.write.format("kafka").options(**kafka_options).save()
    else:
        messages.write.mode("overwrite").parquet(path)
    return messages
