"""CSV files that each have a header of their own, with quoted text over several lines.

Columns are found by the names in each file's header, so files can order them differently.
A quoted field can hold separators, quotes (doubled) and line breaks, and an empty field is
null only without quotes.  Such a file can't be read from its middle, so a task reads it
from beginning to end; many files are read in parallel.  This is done once: the typed records
are stored, and whatever uses them later reads only the columns it needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlab.functions.rows import evaluate_once
from marketlab.session import new_output_dir
from marketlab.sources.delimited import TRANSFER_EXPORT_COLUMNS, LoadResult, typed_field
from marketlab.sources.tables import JOKES, MONEY_TRANSFERS

# Stands for nothing at all, which a quoted empty field isn't.
NOTHING = "\x00"


def _in_order(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Records with their fields in the order of ``names``, without the headers.

    ``order`` tells which of them was the first in the file, the second, and so on.

    A task gets the records of a file in their order, the header first.
    """
    file, places = None, []
    for batch in batches:
        runs = pc.run_end_encode(batch.column("file"))
        begin = 0
        for end, name in zip(runs.run_ends.to_pylist(), runs.values.to_pylist(), strict=True):
            if name != file:
                file = name
                header = [(batch.column(i)[begin].as_py() or "").strip("\ufeff \t").lower() for i in range(len(names))]
                if sorted(header) != sorted(names) or batch.column("broken")[begin].is_valid:
                    raise ValueError(f"{name} has other columns than {', '.join(names)}")
                places, begin = [header.index(n) for n in names], begin + 1
            records = batch.slice(begin, end - begin)
            order = pa.repeat(pa.scalar([places.index(i) for i in range(len(names))], pa.list_(pa.int32())), len(records))
            yield pa.RecordBatch.from_arrays(
                [*(records.column(i) for i in places), records.column("broken"), records.column("file"), order],
                [*batch.schema.names, "order"])
            begin = end


def _quoted(field: Column) -> Column:
    """The field as text of a record; only what needs quotes has them."""
    quoted = F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(field.isNull(), "").when((field == "") | field.rlike('[",\\r\\n]'), quoted).otherwise(field)


def read_csv_records(spark: SparkSession, paths: str | list[str], schema: T.StructType, names: dict[str, str]) -> LoadResult:
    """Read CSV files into ``schema``; ``names`` gives the header's name of each column, in any letter case.

    A record with another number of fields, or with a field that isn't of its column's
    type, goes to ``rejects`` (``file_name``, ``line``) with its text.  A file whose header
    lacks a column or has another one stops the load.  The files are read by this call;
    the records are stored below the checkpoint folder.
    """
    texts = [f"c{i}" for i in range(len(schema))]
    fields = ", ".join(f"{c} string" for c in [*texts, "broken"])
    raw = spark.read.schema(fields).options(
        header=False, multiLine=True, quote='"', escape='"', nullValue=NOTHING, emptyValue="", columnPruning=False,
        columnNameOfCorruptRecord="broken", mode="PERMISSIVE").csv(paths)
    ordered = raw.select(*texts, "broken", F.col("_metadata.file_name").alias("file")) \
        .mapInArrow(partial(_in_order, names=[names[f.name].lower() for f in schema]), f"{fields}, file string, order array<int>")
    values, failed = [], []
    for text, field in zip(texts, schema, strict=True):
        values.append(typed_field(F.col(text), field.dataType).alias(field.name))
        given = F.lit(False) if isinstance(field.dataType, T.StringType) else F.trim(text) != ""
        failed.append(given & F.col(field.name).isNull())
    good = F.col("broken").isNull() & ~F.greatest(*failed, F.lit(False))
    path = new_output_dir(spark, "csv_records")
    # Only a rejected record keeps its fields, as its line is put together from them.
    evaluate_once(ordered, *values, *texts, "broken", F.col("file").alias("file_name"), "order").withColumn("_good", good) \
        .select(*schema.fieldNames(), "file_name", "_good", "broken", F.when(~F.col("_good"), F.array(*texts)).alias("_record"),
                F.when(~F.col("_good"), F.col("order")).alias("_order")).write.parquet(path)
    stored = spark.read.parquet(path)
    line = F.coalesce("broken", F.array_join(F.transform("_order", lambda i: _quoted(F.get("_record", i))), ","))
    return LoadResult(stored.where("_good").select(*schema.fieldNames()),
                      stored.where("not _good").select("file_name", line.alias("line")))


def read_transfer_records(spark: SparkSession, paths: str | list[str]) -> LoadResult:
    """The ledger's CSV export, whatever the quoting and column order of its files.

    Files that all have one order and no line breaks within fields can also be read by
    ``delimited.read_transfers_csv``, which splits them.
    """
    return read_csv_records(spark, paths, MONEY_TRANSFERS, {name: source for source, name in TRANSFER_EXPORT_COLUMNS})


def read_joke_catalog(spark: SparkSession, paths: str | list[str]) -> LoadResult:
    """The joke catalog's CSV export; records without an id or a text are left out."""
    loaded = read_csv_records(spark, paths, JOKES, {"joke_id": "jokeId", "joke_text": "jokeText"})
    return LoadResult(loaded.rows.na.drop(), loaded.rejects)
