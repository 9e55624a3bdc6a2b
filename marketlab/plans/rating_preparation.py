"""Movie-rating preparation jobs over the raw block files.

The raw table ``rating_block_lines`` holds one row per line of the export files
(file name, 0-based line number, text).  The jobs classify the lines, assign
each rating to the movie of its block, profile the pool, trim sparse movies and
customers, and export the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlab.operators import ratings as R
from marketlab.operators.sequence import bucket_size_for, dense_index, every_nth
from marketlab.operators.sinks import export_prepared_csv
from marketlab.session import new_output_dir
from marketlab.sources.blocks import scan_block_lines
from marketlab.sources.catalog import parse_movie_titles
from marketlab.sources.tables import read_table

SAMPLE_EVERY = 5_000_000


def block_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_block_lines")


def scanned_lines(spark: SparkSession, folder: str) -> DataFrame:
    return scan_block_lines(block_lines(spark, folder))


def bucket_size(lines: DataFrame) -> int:
    """Bucket size for the line-order windows, from the number of lines (a cheap
    count: no column of the table is read)."""
    return bucket_size_for(lines.count(), lines.sparkSession.sparkContext.defaultParallelism)


def prepared(spark: SparkSession, folder: str, size: int | None = None) -> DataFrame:
    lines = block_lines(spark, folder)
    return R.prepared_ratings(scan_block_lines(lines), size or bucket_size(lines))


def block_line_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    return scanned_lines(spark, folder)


def block_ratings_by_marker_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = block_lines(spark, folder)
    return (R.ratings_by_marker(scan_block_lines(lines), bucket_size(lines))
            .drop("marker_line_no"))


def block_ratings_by_ordinal_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = block_lines(spark, folder)
    return R.ratings_by_ordinal(scan_block_lines(lines), bucket_size(lines))


def block_sizes_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = block_lines(spark, folder)
    return R.block_sizes(scan_block_lines(lines), bucket_size(lines))


def rating_pool_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return R.pool_summary(scanned_lines(spark, folder))


def rating_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    rated = scanned_lines(spark, folder).where(F.col("kind") == "rating")
    return R.rating_distribution(rated)


def movie_rating_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return R.rating_stats(prepared(spark, folder), "movie_id")


def customer_rating_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return R.rating_stats(prepared(spark, folder), "customer_id")


def customer_activity_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    """Number of customers per rating count: the distribution the trimming threshold cuts."""
    return (R.activity_histogram(prepared(spark, folder), "customer_id")
            .withColumnRenamed("keys", "customers"))


def activity_thresholds_job(spark: SparkSession, folder: str) -> DataFrame:
    return R.activity_thresholds(prepared(spark, folder))


def approx_activity_thresholds_job(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_activity_thresholds(prepared(spark, folder))


def trimmed(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings of busy movies by busy customers.

    Trimming reads the ratings twice, so their block assignment is materialised first.
    """
    return R.trim_sparse(prepared(spark, folder).checkpoint())


def trim_sparse_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    return trimmed(spark, folder)


def global_line_index_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = block_lines(spark, folder)
    return dense_index(lines.select("file_name", "line_no"), "file_name", "line_no",
                       bucket_size=bucket_size(lines))


def every_nth_block_line_job(spark: SparkSession, folder: str, n: int = SAMPLE_EVERY) -> DataFrame:
    lines = block_lines(spark, folder)
    indexed = dense_index(lines, "file_name", "line_no", bucket_size=bucket_size(lines))
    return every_nth(indexed, n).select("row_idx", "file_name", "line_no", "line")


def movie_rating_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customer by movie matrix over all trimmed ratings.

    The movie of each array position is written below the checkpoint folder.
    """
    ratings = trimmed(spark, folder)
    movies = f"{new_output_dir(spark, 'movie_rating_matrix')}/movies"
    R.matrix_columns(ratings).write.parquet(movies)
    return R.full_rating_matrix(ratings, spark.read.parquet(movies))


def ratings_by_release_year(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ratings, mean rating and rated movies per catalog release year.

    Movies missing from the catalog drop out (inner join); a null year is its
    own group.  The catalog has one row per movie and is broadcast by adaptive
    execution when small; otherwise the join shuffles by movie and a hot movie
    is split by the skew-join handling.
    """
    return (ratings.join(catalog.select("movie_id", "year"), "movie_id")
            .groupBy("year")
            .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"),
                 F.count_distinct("movie_id").alias("movies")))


def movie_ratings_by_release_year_job(spark: SparkSession, folder: str) -> DataFrame:
    """How the prepared ratings spread over the release years of the catalog."""
    catalog = parse_movie_titles(read_table(spark, folder, "movie_titles"))
    return ratings_by_release_year(prepared(spark, folder), catalog)


def movie_rating_preparation(lines: DataFrame, out_dir: str,
                             size: int | None = None) -> DataFrame:
    """The rating preparation end to end.

    Writes ``out_dir/rejects`` (bad lines and ratings outside any block, with
    file and line number), ``out_dir/profile/distribution`` and
    ``out_dir/profile/pool``, and the trimmed ratings as CSV with the header
    ``Cust_Id,Rating,Movie_Id`` in ``out_dir/ratings_csv``.  Returns the
    exported ratings as read back (user_id, rating, movie_id).
    """
    spark = lines.sparkSession
    # The classified lines feed the assignment, the rejects and the profiles.
    scanned = scan_block_lines(lines).checkpoint()
    # The block assignment feeds the rejects, the counts and the export: it is
    # materialised once in the checkpoint folder instead of being recomputed.
    by_marker = R.ratings_by_marker(scanned, size or bucket_size(lines)).checkpoint()
    bad = scanned.where(F.col("kind") == "bad").select("file_name", "line_no",
                                                        F.lit("bad line").alias("reason"))
    orphan = by_marker.where(F.col("movie_id").isNull()).select(
        "file_name", "line_no", F.lit("rating outside any block").alias("reason"))
    (bad.unionByName(orphan).join(lines, ["file_name", "line_no"])
     .write.mode("overwrite").parquet(f"{out_dir}/rejects"))
    rated = scanned.where(F.col("kind") == "rating")
    R.rating_distribution(rated).write.mode("overwrite").parquet(f"{out_dir}/profile/distribution")
    R.pool_summary(scanned).write.mode("overwrite").parquet(f"{out_dir}/profile/pool")
    kept = R.trim_sparse(by_marker.where(F.col("movie_id").isNotNull())
                         .select("customer_id", "rating", "movie_id"))
    return export_prepared_csv(spark, kept.withColumnRenamed("customer_id", "user_id"),
                               f"{out_dir}/ratings_csv")


def movie_rating_preparation_job(spark: SparkSession, folder: str) -> DataFrame:
    return movie_rating_preparation(block_lines(spark, folder),
                                    new_output_dir(spark, "movie_rating_preparation"))


def prepared_ratings_csv_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed prepared ratings written as CSV by the executors, then read back."""
    kept = trimmed(spark, folder).withColumnRenamed("customer_id", "user_id")
    return export_prepared_csv(spark, kept, new_output_dir(spark, "prepared_ratings_csv"))


# Line classification in SQL, shared by the oracles below.
SCAN_CTES = r"""
s0 AS (SELECT file_name, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t
       FROM rating_block_lines),
s1 AS (SELECT *, string_split(t, ',') AS f FROM s0),
s2 AS (SELECT file_name, line_no, t,
  CASE WHEN regexp_full_match(t, '[0-9]+:') THEN TRY_CAST(rtrim(t, ':') AS INTEGER) END AS marker,
  CASE WHEN len(f) >= 2 AND regexp_full_match(trim(f[1]), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(f[1]) AS INTEGER) END AS cust,
  CASE WHEN len(f) >= 2
        AND regexp_full_match(trim(f[2]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trim(f[2]) AS DOUBLE) END AS rat
  FROM s1),
scan AS (SELECT file_name, line_no,
  CASE WHEN t = '' THEN 'blank' WHEN marker IS NOT NULL THEN 'marker'
       WHEN cust IS NOT NULL AND rat IS NOT NULL THEN 'rating' ELSE 'bad' END AS kind,
  marker AS movie_id,
  CASE WHEN t <> '' AND marker IS NULL AND cust IS NOT NULL AND rat IS NOT NULL THEN cust END
    AS customer_id,
  CASE WHEN t <> '' AND marker IS NULL AND cust IS NOT NULL AND rat IS NOT NULL THEN rat END
    AS rating
  FROM s2),
filled AS (SELECT *,
  last_value(CASE WHEN kind = 'marker' THEN movie_id END IGNORE NULLS) OVER
    (PARTITION BY file_name ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS block_movie,
  last_value(CASE WHEN kind = 'marker' THEN line_no END IGNORE NULLS) OVER
    (PARTITION BY file_name ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS block_line
  FROM scan WHERE kind IN ('marker', 'rating')),
prep AS (SELECT customer_id, rating, block_movie AS movie_id FROM filled
         WHERE kind = 'rating' AND block_movie IS NOT NULL),
mc AS (SELECT movie_id, count(*) AS n FROM prep GROUP BY movie_id),
cc AS (SELECT customer_id, count(*) AS n FROM prep GROUP BY customer_id),
th AS (SELECT (SELECT CAST(round_even(quantile_cont(n, 0.8), 0) AS BIGINT) FROM mc) AS mt,
              (SELECT CAST(round_even(quantile_cont(n, 0.8), 0) AS BIGINT) FROM cc) AS ct)
"""

BLOCK_LINE_SCAN_SQL = "WITH " + SCAN_CTES + "SELECT * FROM scan"

BLOCK_RATINGS_BY_MARKER_SQL = "WITH " + SCAN_CTES + """
SELECT file_name, line_no, customer_id, rating, block_movie AS movie_id
FROM filled WHERE kind = 'rating'
"""

BLOCK_RATINGS_BY_ORDINAL_SQL = "WITH " + SCAN_CTES + """
, o AS (SELECT *, sum(CASE WHEN kind = 'marker' THEN 1 ELSE 0 END) OVER
          (ORDER BY file_name, line_no ROWS UNBOUNDED PRECEDING) AS ordinal
        FROM scan WHERE kind IN ('marker', 'rating'))
SELECT file_name, line_no, customer_id, rating, CAST(ordinal AS BIGINT) AS ordinal
FROM o WHERE kind = 'rating'
"""

BLOCK_SIZES_SQL = "WITH " + SCAN_CTES + """
SELECT m.file_name, m.line_no, m.movie_id,
  (SELECT count(*) FROM filled r WHERE r.kind = 'rating' AND r.file_name = m.file_name
     AND r.block_line = m.line_no) AS ratings
FROM scan m WHERE m.kind = 'marker'
"""

RATING_POOL_SUMMARY_SQL = "WITH " + SCAN_CTES + """
SELECT count(*) FILTER (WHERE kind = 'marker') AS markers,
       count(DISTINCT movie_id) FILTER (WHERE kind = 'marker') AS movies,
       count(DISTINCT customer_id) FILTER (WHERE kind = 'rating') AS customers,
       count(*) FILTER (WHERE kind = 'rating') AS ratings
FROM scan
"""

RATING_DISTRIBUTION_SQL = "WITH " + SCAN_CTES + """
SELECT rating, count(*) AS ratings,
       100.0 * count(*) / (SELECT count(*) FROM scan WHERE kind = 'rating') AS share_pct
FROM scan WHERE kind = 'rating' GROUP BY rating
"""

MOVIE_RATING_STATS_SQL = "WITH " + SCAN_CTES + """
SELECT movie_id, count(*) AS ratings, avg(rating) AS mean_rating FROM prep GROUP BY movie_id
"""

CUSTOMER_RATING_STATS_SQL = "WITH " + SCAN_CTES + """
SELECT customer_id, count(*) AS ratings, avg(rating) AS mean_rating FROM prep GROUP BY customer_id
"""

ACTIVITY_THRESHOLDS_SQL = "WITH " + SCAN_CTES + """
SELECT mt AS movie_threshold, ct AS customer_threshold FROM th
"""

TRIM_SPARSE_RATINGS_SQL = "WITH " + SCAN_CTES + """
SELECT p.customer_id, p.rating, p.movie_id FROM prep p
JOIN mc ON mc.movie_id = p.movie_id JOIN cc ON cc.customer_id = p.customer_id
WHERE mc.n >= (SELECT mt FROM th) AND cc.n >= (SELECT ct FROM th)
"""

GLOBAL_LINE_INDEX_SQL = """
SELECT file_name, line_no, row_number() OVER (ORDER BY file_name, line_no) - 1 AS row_idx
FROM rating_block_lines
"""

EVERY_NTH_BLOCK_LINE_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS row_idx, file_name, line_no, line
  FROM rating_block_lines) WHERE row_idx % 5000000 = 0
"""

MOVIE_RATING_PREPARATION_SQL = "WITH " + SCAN_CTES + """
SELECT p.customer_id AS user_id, p.rating, p.movie_id FROM prep p
JOIN mc ON mc.movie_id = p.movie_id JOIN cc ON cc.customer_id = p.customer_id
WHERE mc.n >= (SELECT mt FROM th) AND cc.n >= (SELECT ct FROM th)
"""

PREPARED_RATINGS_CSV_EXPORT_SQL = MOVIE_RATING_PREPARATION_SQL


MOVIE_RATINGS_BY_RELEASE_YEAR_SQL = r"""
WITH """ + SCAN_CTES.strip() + r""",
ct AS (SELECT regexp_replace(line, '[ \t\r\n]+$', '') AS l FROM movie_titles),
cp AS (SELECT l, strpos(l, ',') AS c1 FROM ct),
cq AS (SELECT l, c1, CASE WHEN c1 > 0 THEN strpos(substr(l, c1 + 1), ',') END AS c2r FROM cp),
cf AS (SELECT substr(l, 1, c1 - 1) AS a, substr(l, c1 + 1, c2r - 1) AS b FROM cq
       WHERE c1 > 0 AND c2r > 0),
cat AS (SELECT DISTINCT TRY_CAST(trim(a) AS INTEGER) AS movie_id,
          CASE WHEN regexp_full_match(trim(b), '[+-]?[0-9]+') THEN TRY_CAST(trim(b) AS INTEGER) END
            AS year
        FROM cf WHERE regexp_full_match(trim(a), '[+-]?[0-9]+'))
SELECT cat.year, count(*) AS ratings, avg(p.rating) AS mean_rating,
       count(DISTINCT p.movie_id) AS movies
FROM prep p JOIN cat ON cat.movie_id = p.movie_id GROUP BY cat.year
"""

CUSTOMER_ACTIVITY_HISTOGRAM_SQL = "WITH " + SCAN_CTES + """
SELECT n AS ratings, count(*) AS customers FROM cc GROUP BY n
"""

# One array element for every movie of the trimmed ratings, in ascending order.
MOVIE_RATING_MATRIX_SQL = TRIM_SPARSE_RATINGS_SQL.replace("SELECT p.customer_id", ", kept AS (SELECT p.customer_id") + """)
, means AS (SELECT customer_id, movie_id, avg(rating) AS mean FROM kept GROUP BY customer_id, movie_id)
SELECT c.customer_id, list(means.mean ORDER BY m.movie_id) AS ratings
FROM (SELECT DISTINCT customer_id FROM kept) c CROSS JOIN (SELECT DISTINCT movie_id FROM kept) m
LEFT JOIN means ON means.customer_id = c.customer_id AND means.movie_id = m.movie_id
GROUP BY c.customer_id
"""
