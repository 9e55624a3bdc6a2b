"""Declared schemas of the raw tables and a reader for a folder of them.

Every job names its columns explicitly, so reading with a declared schema keeps
the scan narrow (only the projected columns reach ``ReadSchema``) and avoids a
type-inference pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY_TRANSFERS = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("name_orig", T.StringType()),
    T.StructField("old_balance_orig", T.DoubleType()),
    T.StructField("new_balance_orig", T.DoubleType()),
    T.StructField("name_dest", T.StringType()),
    T.StructField("old_balance_dest", T.DoubleType()),
    T.StructField("new_balance_dest", T.DoubleType()),
    T.StructField("is_fraud", T.IntegerType()),
    T.StructField("is_flagged_fraud", T.IntegerType()),
])

INVOICE_LINES = T.StructType([
    T.StructField("invoice_no", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("invoice_date", T.TimestampType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
])

JOKES = T.StructType([
    T.StructField("joke_id", T.IntegerType()),
    T.StructField("joke_text", T.StringType()),
])

JOKE_RATINGS = T.StructType([
    T.StructField("user_id", T.IntegerType()),
    T.StructField("joke_id", T.IntegerType()),
    T.StructField("rating", T.DoubleType()),
])

MOVIE_TITLES = T.StructType([T.StructField("line", T.StringType())])

RATING_BLOCK_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

RATING_MESSAGES = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

SCHEMAS = {
    "money_transfers": MONEY_TRANSFERS,
    "invoice_lines": INVOICE_LINES,
    "jokes": JOKES,
    "joke_ratings": JOKE_RATINGS,
    "movie_titles": MOVIE_TITLES,
    "rating_block_lines": RATING_BLOCK_LINES,
    "rating_messages": RATING_MESSAGES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one parquet table of ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
