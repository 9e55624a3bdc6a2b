"""Delimited-text readers with declared schemas and a rejects output.

No reader infers types: the caller's schema is applied by position.  Lines are
read as text and split with column expressions, and every field is validated
against its declared type, so a line with the wrong number of fields or a value
that does not parse goes to a rejects DataFrame instead of silently becoming
nulls, whichever columns a later query keeps.  Empty fields are nulls.  A field may be
quoted, but not run over several lines.  Files are split and read in parallel.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlab.functions.parsing import parse_int, parse_long, parse_number, strip_line_end
from marketlab.functions.rows import evaluate_once
from marketlab.operators.sequence import dense_index
from marketlab.sources.files import file_names, remove, rename
from marketlab.sources.tables import MONEY_TRANSFERS

# Column names of the ledger's CSV export, in file order, and the table column
# each one maps to.  The export spells the sender's old balance "oldbalanceOrg".
TRANSFER_EXPORT_COLUMNS = [
    ("txn_id", "txn_id"),
    ("step", "step"),
    ("type", "type"),
    ("amount", "amount"),
    ("nameOrig", "name_orig"),
    ("oldbalanceOrg", "old_balance_orig"),
    ("newbalanceOrig", "new_balance_orig"),
    ("nameDest", "name_dest"),
    ("oldbalanceDest", "old_balance_dest"),
    ("newbalanceDest", "new_balance_dest"),
    ("isFraud", "is_fraud"),
    ("isFlaggedFraud", "is_flagged_fraud"),
]


@dataclass
class LoadResult:
    """Parsed rows and the lines that could not be parsed."""

    rows: DataFrame
    rejects: DataFrame


def keep_rejects(loaded: LoadResult, path: str) -> DataFrame:
    """Write the rejects to ``path``, which must be new, and return the rows."""
    loaded.rejects.write.parquet(path)
    return loaded.rows


def typed_field(text: Column, data_type: T.DataType) -> Column:
    """The text as ``data_type``, or null if it isn't one."""
    if isinstance(data_type, T.IntegerType):
        return parse_int(text)
    if isinstance(data_type, T.LongType):
        return parse_long(text)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return parse_number(text).cast(data_type)
    if isinstance(data_type, T.StringType):
        return text
    return text.try_cast(data_type)


def _fields(line: Column, sep: str, width: int) -> Column:
    """The fields of a line; only lines with a quote mark need a CSV parser.

    A quoted line with another number of fields than ``width`` gives null.
    """
    names = [f"f{i}" for i in range(width)]
    parsed = F.from_csv(line, ", ".join(f"{n} string" for n in names) + ", bad string",
                        {"sep": sep, "columnNameOfCorruptRecord": "bad", "escape": '"'})
    quoted = F.when(parsed["bad"].isNull(), F.array(*[F.coalesce(parsed[n], F.lit("")) for n in names]))
    return F.when(F.contains(line, F.lit('"')), quoted).otherwise(F.split(line, re.escape(sep), -1))


def read_delimited(spark: SparkSession, paths: str | list[str], schema: T.StructType,
                   sep: str = ",", header: list[str] | None = None) -> LoadResult:
    """Read delimited text, naming columns by position with the declared ``schema``.

    ``header`` lists the column names of a header line (letter case ignored);
    lines equal to it are skipped, and a line with the same names in another order
    stops the load.  ``rows`` carries the schema's columns plus
    ``file_name``, ``file_path`` and ``block_start`` (byte offset of the file
    split the line came from).  ``rejects`` has ``file_name`` and ``line``.
    """
    raw = spark.read.text(paths).select(
        strip_line_end(F.col("value")).alias("_line"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"))
    if header:
        names = [h.lower() for h in header]
        found = F.split(F.lower(F.regexp_replace("_line", r'[\s"]', "")), re.escape(sep))
        starts_with_name = F.get(found, 0).isin(names)
        raw = raw.where(~(starts_with_name & (found == F.array(*map(F.lit, names)))))
        mixed = starts_with_name & (F.array_sort(found) == F.array(*map(F.lit, sorted(names))))
        raw = raw.withColumn("_line", F.when(mixed, F.raise_error(F.lit(
            "the files' headers name the columns in different orders"))).otherwise(F.col("_line")))
    # The split is its own step, so each field expression refers to it by name.
    split = raw.withColumn("_fields", _fields(F.col("_line"), sep, len(schema.fields)))
    parsed, failed = [], []
    for i, field in enumerate(schema.fields):
        text = F.get(F.col("_fields"), i)
        value = F.when(text != "", typed_field(text, field.dataType))
        parsed.append(value.alias(field.name))
        failed.append((text != "") & value.isNull())
    good = F.coalesce(F.size("_fields") == len(schema.fields), F.lit(False)) \
        & ~F.greatest(*failed, F.lit(False))
    meta = [F.col(c) for c in ("_line", "file_name", "file_path", "block_start")]
    checked = evaluate_once(split, *meta, *parsed, good.alias("_good"))
    rows = checked.where("_good").select(*schema.fieldNames(), "file_name", "file_path",
                                         "block_start")
    rejects = checked.where(~F.col("_good")).select("file_name", F.col("_line").alias("line"))
    return LoadResult(rows, rejects)


def read_csv_with_header(spark: SparkSession, paths: str | list[str],
                         schema: T.StructType | None = None, sep: str = ",") -> LoadResult:
    """CSV files whose first line names the columns.

    With a ``schema`` the fields are typed and validated as in
    :func:`read_delimited` (header lines naming the schema's fields are
    skipped).  Without one, Spark reads the header and infers the types, an
    extra pass over the data that suits exploration, not production loads;
    nothing is rejected in that mode.
    """
    if schema is not None:
        return read_delimited(spark, paths, schema, sep=sep, header=schema.fieldNames())
    rows = spark.read.option("header", True).option("inferSchema", True).option("sep", sep) \
        .csv(paths)
    empty = spark.createDataFrame([], "file_name string, line string")
    return LoadResult(rows, empty)


def read_transfers_csv(spark: SparkSession, paths: str | list[str]) -> LoadResult:
    """Load the ledger's CSV export into the transfers schema, columns found by name.

    The first file's header line gives the order of columns, in any letter case; all
    files must have the same order.
    """
    table_names = {source.lower(): name for source, name in TRANSFER_EXPORT_COLUMNS}
    header = [c.strip().lower() for c in spark.read.option("header", True).csv(paths).columns]
    if sorted(header) != sorted(table_names):
        raise ValueError(f"the header has other columns than the ledger export: {header}")
    ordered = T.StructType([MONEY_TRANSFERS[table_names[c]] for c in header])
    loaded = read_delimited(spark, paths, ordered, header=header)
    return LoadResult(loaded.rows.select(*MONEY_TRANSFERS.fieldNames()), loaded.rejects)


RATING_LINE = T.StructType([
    T.StructField("user_id", T.IntegerType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("movie_id", T.IntegerType()),
])


def read_ratings_positional(spark: SparkSession, paths: str | list[str],
                            names: tuple[str, ...] = ("user_id", "rating", "movie_id"),
                            types: tuple[T.DataType, ...] = (T.IntegerType(), T.DoubleType(),
                                                             T.IntegerType()),
                            sep: str = ",") -> LoadResult:
    """Headerless rating text, columns named by position with declared types."""
    schema = T.StructType([T.StructField(n, t) for n, t in zip(names, types)])
    return read_delimited(spark, paths, schema, sep=sep)


PART_FILE = re.compile(r"data_part_(\d+)\.txt(?:/|$)")


def read_part_files(spark: SparkSession, folder: str, stop_at_gap: bool = True,
                    schema: T.StructType = RATING_LINE) -> LoadResult:
    """Read ``data_part_0.txt``, ``data_part_1.txt``, ... in number order.

    Parts after the first missing number are ignored (``stop_at_gap``); a missing
    part 0 is an error.  A part may be one file or a folder of files written by
    a cluster.  The listing comes from Spark's file index (no data is read for
    it), and the chosen files are then read in one scan, each row taking its
    part number from its path.  Rows also carry ``file_path`` and
    ``block_start`` for ordering.
    """
    try:
        listing = spark.read.text(f"{folder.rstrip('/')}/*data_part_*.txt").inputFiles()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no data_part_N.txt files in {folder}") from err
    parts: dict[int, list[str]] = {}
    for path in listing:
        m = PART_FILE.search(path)
        if m:
            parts.setdefault(int(m.group(1)), []).append(path)
    if 0 not in parts:
        raise FileNotFoundError(f"no data_part_0.txt in {folder}")
    if stop_at_gap:
        chosen, n = [], 0
        while n in parts:
            chosen.extend(parts[n])
            n += 1
    else:
        chosen = [p for k in sorted(parts) for p in parts[k]]
    loaded = read_delimited(spark, chosen, schema)
    part = F.regexp_extract("file_path", r"data_part_(\d+)\.txt", 1).cast("int")
    rows = loaded.rows.select(part.alias("part"), *schema.fieldNames(), "file_path", "block_start")
    return LoadResult(rows, loaded.rejects)


def write_part_files(rows: DataFrame, folder: str, order: tuple[str, str],
                     columns: tuple[str, ...] = ("user_id", "rating", "movie_id"),
                     rows_per_part: int = 500_000) -> None:
    """Write rows as ``data_part_0.txt``, ``data_part_1.txt``, ... of equal row counts.

    ``order`` names a group column and a number that together order the rows.  Every
    part but the last has ``rows_per_part`` lines; all are written in one job, each as
    a folder that :func:`read_part_files` reads.
    """
    numbered = dense_index(rows, *order, out="_row")
    part = F.expr(f"_row div {rows_per_part}")
    numbered.select(F.concat(F.lit("data_part_"), part, F.lit(".txt")).alias("file"), "_row",
                    F.concat_ws(",", *columns).alias("line")) \
        .repartitionByRange("file", "_row").sortWithinPartitions("file", "_row") \
        .select("file", "line").write.partitionBy("file").text(folder)


def export_part_files(rows: DataFrame, folder: str, order: tuple[str, str],
                      columns: tuple[str, ...] = ("user_id", "rating", "movie_id"),
                      rows_per_part: int = 500_000) -> None:
    """Write rows as one text file per part: ``data_part_0.txt``, ``data_part_1.txt``, ...

    ``order`` names a group column and a number that together order the rows.  Every file
    but the last has exactly ``rows_per_part`` lines.  The folder then holds these files
    only: Spark's writer replaces what was there before, also when there are fewer parts.
    """
    spark = rows.sparkSession
    parts = -(-rows.count() // rows_per_part)
    numbered = dense_index(rows, *order, out="_row")
    numbered.select("_row", F.concat_ws(",", *columns).alias("line")) \
        .repartitionById(max(parts, 1), F.expr(f"int(_row div {rows_per_part})")).sortWithinPartitions("_row") \
        .select("line").write.mode("overwrite") \
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").text(folder)
    for name in file_names(spark, folder):
        number = re.match(r"part-(\d+)-", name)
        if number and parts:
            rename(spark, f"{folder}/{name}", f"{folder}/data_part_{int(number[1])}.txt")
        elif number:
            remove(spark, f"{folder}/{name}")           # the writer's empty file


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The part files' ratings with ``part`` and ``line_no``, the line's place in its file from 0.

    A part is numbered by one task, so its lines must fit there, as those of the export do.
    """
    rows = read_part_files(spark, folder).rows.withColumn("_row", F.monotonically_increasing_id())
    place = Window.partitionBy("part").orderBy("block_start", "_row")
    return rows.select("part", (F.row_number().over(place) - 1).cast("bigint").alias("line_no"), *RATING_LINE.fieldNames())
