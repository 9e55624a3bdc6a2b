"""Decoding of the rating message log.

Each message value is UTF-8 text holding one JSON string, and that string is a
CSV line with a trailing newline: ``"10,3.0,1\\n"`` is customer 10, rating 3.0,
movie 1.  Decoding is pure column expressions, so it runs unchanged on a batch
DataFrame and on a streaming one.  Anything that is not exactly three fields
(customer integer, rating number, movie integer) is a reject: the header
message, blank or non-JSON values, a missing or unparseable field.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlab.functions.parsing import parse_int, parse_number, strip_line_end
from marketlab.functions.rows import evaluate_once
from marketlab.sources.tables import RATING_MESSAGES, table_path

RATING_FIELDS = ["user_id", "rating", "movie_id"]


@dataclass
class Decoded:
    rows: DataFrame      # partition, offset, user_id, rating, movie_id, seq
    rejects: DataFrame   # partition, offset, value


def with_decoded(messages: DataFrame) -> DataFrame:
    """Add ``_rating``: a struct of the three fields, or null for a reject.

    The JSON decoding and the split are separate projection steps, and the
    result goes through :func:`evaluate_once`, so each message is decoded once
    however many fields and filters refer to it.
    """
    # Read as the only element of a list, a value with anything beside its string fails.
    listed = F.from_json(F.concat(F.lit("["), F.col("value").cast("string"), F.lit("]")),
                         "array<string>", {"allowSingleQuotes": "false"})
    steps = (messages
             .withColumn("_list", listed)
             .withColumn("_content", F.when(F.size("_list") == 1, strip_line_end(F.get("_list", 0))))
             .withColumn("_fields", F.split("_content", ","))
             .withColumn("_user", parse_int(F.get("_fields", 0)))
             .withColumn("_value", parse_number(F.get("_fields", 1)))
             .withColumn("_movie", parse_int(F.get("_fields", 2))))
    ok = ((F.size("_fields") == 3) & F.col("_user").isNotNull() & F.col("_value").isNotNull()
          & F.col("_movie").isNotNull())
    decoded = F.when(ok, F.struct(F.col("_user").alias("user_id"), F.col("_value").alias("rating"),
                                  F.col("_movie").alias("movie_id")))
    return evaluate_once(steps, *[F.col(c) for c in messages.columns], decoded.alias("_rating"))


def decode_messages(messages: DataFrame) -> Decoded:
    decoded = with_decoded(messages)
    rows = (decoded.where(F.col("_rating").isNotNull())
            .select("partition", "offset", "_rating.*", F.col("offset").alias("seq")))
    rejects = decoded.where(F.col("_rating").isNull()).select("partition", "offset", "value")
    return Decoded(rows, rejects)


def read_message_log(spark: SparkSession, folder: str) -> DataFrame:
    """The message log as a batch DataFrame."""
    return spark.read.schema(RATING_MESSAGES).parquet(table_path(folder, "rating_messages"))


def read_message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                        ) -> DataFrame:
    """The message log as a stream, from the earliest message.

    ``path`` is a folder or glob of parquet files with the log's columns
    (partition, offset, timestamp, value), which is how a topic is mirrored to
    storage; every file present is read, oldest first.
    """
    reader = spark.readStream.schema(RATING_MESSAGES).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      **options: str) -> DataFrame:
    """A Kafka topic as a stream from its earliest offset, with the log's columns.

    Needs Spark's Kafka connector on the classpath; extra ``options`` go to the
    source (security settings, ``maxOffsetsPerTrigger``, ...).
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select("partition", "offset", "timestamp", "value")


def message_log_glob(folder: str) -> str:
    """Glob matching the log table of ``folder`` (a streaming file source needs a pattern)."""
    return table_path(folder, "rating_messages")[:-1] + "[t]"


def encode_rating_message(user: str = "user_id", rating: str = "rating",
                          movie: str = "movie_id"):
    """Message value for a rating: UTF-8 bytes of the JSON string of the CSV line.

    Ids are written as plain integers and the rating with one decimal, followed
    by a newline: ``"10,3.0,1\\n"``.
    """
    line = F.concat(F.col(user).cast("string"), F.lit(","),
                    F.format_string("%.1f", F.col(rating)), F.lit(","),
                    F.col(movie).cast("string"), F.lit("\n"))
    # to_json has no scalar form: serialise a one-element array and drop the brackets.
    as_json = F.regexp_replace(F.to_json(F.array(line)), r"^\[|\]$", "")
    return F.encode(as_json, "UTF-8")
