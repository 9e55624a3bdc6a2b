"""Document fingerprints whose difference tells which passages differ.

A text is cut into passages: lines, and long lines every ``PASSAGE`` characters.  Each
passage has a digest, and the fingerprint is an invertible Bloom lookup table: every
digest is added by exclusive or to one cell of each of three groups.  Subtracting two
fingerprints leaves only the digests that one of the texts lacks.  A cell with a single
digest is known by the digest's own check bits; taking that digest out of its other
cells frees more of them, until all differing digests are recovered.  Where a fixed
size can't hold the difference, the digests are dealt over more tables and tried again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlab.session import new_output_dir

PASSAGE = 120
GROUPS, GROUP_CELLS = 3, 10
# Digests for which a table of these cells is expected to be readable.
TABLE_DIGESTS = 15
PEEL_ROUNDS = 8


def passage_digests(text: Column) -> Column:
    """Distinct digests of a text's passages: 40 hash bits and 24 check bits of these."""
    passages = F.regexp_extract_all(text, F.lit(f"[^\\n]{{1,{PASSAGE}}}"), F.lit(0))
    hashes = F.transform(passages, lambda passage: F.xxhash64(passage))
    return F.array_distinct(F.transform(hashes, lambda h: F.shiftleft(F.shiftrightunsigned(h, 24), 24)
                                        .bitwiseOR(_check_bits(h))))


def _check_bits(digest: Column) -> Column:
    return F.xxhash64(F.shiftrightunsigned(digest, 24)).bitwiseAND(F.lit((1 << 24) - 1))


def _cell(digest: Column, group: int) -> Column:
    """Where in a group of cells a digest goes."""
    return F.pmod(F.shiftrightunsigned(digest, 24 + 13 * group), F.lit(GROUP_CELLS)).cast("int")


def table_of(digests: Column) -> Column:
    """The cells that hold ``digests``."""
    def group(number: int) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(GROUP_CELLS - 1)), lambda i: F.aggregate(
            digests, F.lit(0).cast("long"),
            lambda x, d: F.when(_cell(d, number) == i, x.bitwiseXOR(d)).otherwise(x)))
    return F.concat(*[group(g) for g in range(GROUPS)])


def subtract(left: Column, right: Column) -> Column:
    """The table of the digests that only one of two tables holds."""
    return F.zip_with(left, right, lambda a, b: a.bitwiseXOR(b))


def recovered(table: Column) -> Column:
    """The number of digests in a table, or null if some can't be told apart."""
    def peel(state: Column, _: Column) -> Column:
        alone = F.array_distinct(F.filter(state["cells"], lambda x: (x != 0) & (
            x.bitwiseAND(F.lit((1 << 24) - 1)) == _check_bits(x))))
        placed = F.transform(alone, lambda d: F.struct(
            d.alias("digest"), *[(_cell(d, g) + g * GROUP_CELLS).alias(f"at{g}") for g in range(GROUPS)]))
        cells = F.aggregate(placed, state["cells"], lambda cells, p: F.transform(
            cells, lambda x, i: F.when((i == p["at0"]) | (i == p["at1"]) | (i == p["at2"]),
                                       x.bitwiseXOR(p["digest"])).otherwise(x)))
        return F.struct(cells.alias("cells"), (state["found"] + F.size(alone)).alias("found"))

    start = F.struct(table.alias("cells"), F.lit(0).alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(PEEL_ROUNDS)), start, peel, lambda end: F.when(
        ~F.exists(end["cells"], lambda x: x != 0), end["found"]))


def fingerprint(digests: Column) -> Column:
    """The number of passages and the cells of a text's table, as hexadecimal text."""
    return F.concat(F.hex(F.size(digests)), F.lit(":"), F.array_join(
        F.transform(table_of(digests), lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def differing_passages(pairs: DataFrame, key: str = "pair", left: str = "left",
                       right: str = "right") -> DataFrame:
    """For each pair of digest lists the number of digests that only one of them has.

    ``key`` must identify a row.  Each pair is first compared by tables of fixed size.
    Pairs whose difference does not come out are dealt over tables by their number of
    digests, and over twice as many each time until every table is readable.
    """
    spark = pairs.sparkSession
    folder = new_output_dir(spark, "fingerprints")
    first = pairs.select(key, left, right, recovered(
        subtract(table_of(F.col(left)), table_of(F.col(right)))).alias("n_differing"))
    first.write.parquet(f"{folder}/0")
    tried = spark.read.parquet(f"{folder}/0")
    done = tried.where("n_differing is not null").select(key, "n_differing")
    failed = tried.where("n_differing is null")
    size, attempt = 1, 0
    while not failed.isEmpty():
        attempt += 1
        tables = F.ceil((F.size(left) + F.size(right)) * size / TABLE_DIGESTS)
        # The digests of both sides in one table leave the same cells as a subtraction.
        dealt = failed.select(key, tables.alias("tables"), F.explode(F.concat(left, right)).alias("digest")) \
            .groupBy(key, F.pmod(F.xxhash64("digest", F.lit(attempt)), "tables").alias("table")) \
            .agg(F.collect_list("digest").alias("digests"))
        dealt.select(key, recovered(table_of(F.col("digests"))).alias("n")) \
            .groupBy(key).agg(F.when(F.count("n") == F.count("*"), F.sum("n")).cast("int").alias("n_differing")) \
            .write.parquet(f"{folder}/{attempt}")
        tried = spark.read.parquet(f"{folder}/{attempt}")
        done = done.union(tried.where("n_differing is not null").select(key, "n_differing"))
        failed = failed.select(key, left, right).join(
            tried.where("n_differing is null").select(key), key, "left_semi")
        size *= 2
    return done


def _next_bucket(buckets: DataFrame) -> DataFrame:
    """Each bucket number with the next larger one there is, null for the last.

    Numbers are compared within groups of 1,024; the ends of groups are joined with the
    start of the next group, found in the same way.
    """
    ordered = Window.orderBy("bucket")
    if buckets.count() <= 10_000:
        return buckets.select("bucket", F.lead("bucket").over(ordered).alias("next_bucket"))
    grouped = buckets.select("bucket", F.expr("bucket div 1024").alias("group"))
    starts = grouped.groupBy("group").agg(F.min("bucket").alias("start"))
    following = _next_bucket(starts.select(F.col("group").alias("bucket"))).join(
        starts.select(F.col("group").alias("next_bucket"), "start"), "next_bucket") \
        .select(F.col("bucket").alias("group"), "start")
    within = grouped.withColumn("after", F.lead("bucket").over(Window.partitionBy("group").orderBy("bucket")))
    return within.join(following, "group", "left") \
        .select("bucket", F.coalesce("after", "start").alias("next_bucket"))


def edited_text(text: Column, next_text: Column) -> Column:
    """``text`` with its second half replaced by as much of the start of ``next_text``."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half),
                    F.substring(next_text, F.lit(1), half))


def _edits(text: str, next_text: str) -> list[Column]:
    edited = edited_text(F.col(text), F.col(next_text))
    return [F.sha2(edited, 256).alias("edited_sha256"), passage_digests(edited).alias("edited")]


def _beside_next(docs: DataFrame, folder: str, bucket_rows: int) -> DataFrame:
    """Every document's digests, those of its edited text, and the next document's.

    The ids are cut into ranges of about ``bucket_rows`` rows.  Within a range a window
    gives each document the next one; the last of a range meets the first of the next
    range in a join of only these rows.  Texts are shuffled once.
    """
    stats = docs.agg(F.count("*").alias("n"), F.min("doc_id").alias("low"),
                     F.max("doc_id").alias("high")).first()
    span = (stats["high"] or 0) - (stats["low"] or 0)
    width = min(max(1, span * bucket_rows // max(1, stats["n"])), 1 << 62)
    bucket = F.coalesce(F.expr(f"doc_id div {width}L"), F.lit(-(1 << 63)))
    ordered = Window.partitionBy("bucket").orderBy("doc_id", "text")
    docs.withColumns({"bucket": bucket, "digests": passage_digests(F.col("text"))}) \
        .withColumns({"next_text": F.lead("text").over(ordered),
                      "next_digests": F.lead("digests").over(ordered),
                      "at": F.row_number().over(ordered)}) \
        .select("bucket", "doc_id", F.length("text").cast("long").alias("n_chars"), "digests",
                "next_digests", *_edits("text", "next_text"),
                F.when(F.col("at") == 1, F.col("text")).alias("first_text"),
                F.when(F.col("next_text").isNull(), F.col("text")).alias("last_text")) \
        .write.parquet(folder)
    ranges = docs.sparkSession.read.parquet(folder)
    firsts = ranges.where("first_text is not null").select(
        F.col("bucket").alias("next_bucket"), "first_text", F.col("digests").alias("first_digests"))
    least = ranges.agg(F.min("bucket")).first()[0]
    following = _next_bucket(firsts.select(F.col("next_bucket").alias("bucket"))) \
        .na.fill({"next_bucket": least or 0})
    columns = ["doc_id", "n_chars", "digests", "next_digests", "edited_sha256", "edited"]
    last = ranges.where("last_text is not null").drop("next_digests", "edited_sha256", "edited", "first_text") \
        .join(following, "bucket").join(firsts, "next_bucket") \
        .withColumn("next_digests", F.col("first_digests")) \
        .select("doc_id", "n_chars", "digests", "next_digests", *_edits("last_text", "first_text"))
    return ranges.where("last_text is null").select(columns).union(last.select(columns))


def fingerprint_edits(docs: DataFrame, bucket_rows: int = 256, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited version, and how alike texts are by them.

    The edited text has its second half replaced by the start of the next document, in
    order of id; the first document follows the last.  Null ids come first, and rows
    with equal ids are in order of text.  ``near_edited`` and ``near_next`` compare the
    text with its edited version and with the next document: the share of passages that
    both have, from 0 to 1, and 1 for two texts without passages.  One row per input
    row; a null text counts as an empty one.  Other input columns are not read.
    """
    spark = docs.sparkSession
    folder = new_output_dir(spark, "fingerprint-edits")
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    _beside_next(rows, f"{folder}/ranges", bucket_rows) \
        .withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    found = spark.read.parquet(f"{folder}/rows")
    pairs = found.select("row", "digests", F.posexplode(F.array("edited", "next_digests"))
                         .alias("kind", "right")) \
        .select((F.col("row") * 2 + F.col("kind")).alias("pair"), F.col("digests").alias("left"), "right")
    differing = differing_passages(pairs).groupBy(F.expr("pair div 2").alias("row")).agg(
        F.max(F.when(F.col("pair") % 2 == 0, F.col("n_differing"))).alias("from_edited"),
        F.max(F.when(F.col("pair") % 2 == 1, F.col("n_differing"))).alias("from_next"))

    def likeness(differing: str, other: str) -> Column:
        both = F.size("digests") + F.size(other)
        return F.when(both == 0, 1.0).otherwise(1 - F.col(differing) / both)

    return found.join(differing, "row").select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("digests")).alias("fingerprint"),
        fingerprint(F.col("edited")).alias("edited_fingerprint"),
        likeness("from_edited", "edited").alias("near_edited"),
        likeness("from_next", "next_digests").alias("near_next"))
