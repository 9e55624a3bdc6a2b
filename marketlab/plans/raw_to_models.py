"""From raw export files to the movie service's models, in stages that can be resumed.

Every stage writes its result below one folder, and a stage whose result is complete is
not run again.  Landing resumes within itself, from its stream's checkpoint.  So after a
stop the same call goes on where the last one ended, and gives the same models.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlab.operators import ratings as R
from marketlab.operators import recommend as rec
from marketlab.operators.sequence import bucket_size_for, dense_index
from marketlab.plans import movie_service as M
from marketlab.plans.rating_preparation import SCAN_CTES, block_lines, bucket_size
from marketlab.session import new_output_dir
from marketlab.sources.blocks import scan_block_lines
from marketlab.sources.files import file_names
from marketlab.sources.messages import encode_rating_message, read_message_stream
from marketlab.sources.tables import read_table
from marketlab.streaming import ratings_stream as S


def stage(spark: SparkSession, folder: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table in ``folder``, made first if it isn't complete."""
    if "_SUCCESS" not in file_names(spark, folder):
        make().write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def prepare(lines: DataFrame, out_dir: str) -> DataFrame:
    """Trimmed ratings with the place of their line; lines without a rating go to ``rejects``."""
    spark = lines.sparkSession
    assigned = stage(spark, f"{out_dir}/assigned", lambda: R.ratings_by_marker(scan_block_lines(lines), bucket_size(lines)))
    stage(spark, f"{out_dir}/rejects", lambda: scan_block_lines(lines).where(F.col("kind") == "bad").select("file_name", "line_no")
          .union(assigned.where(F.col("movie_id").isNull()).select("file_name", "line_no"))
          .join(lines, ["file_name", "line_no"]))
    return stage(spark, f"{out_dir}/prepared", lambda: R.trim_sparse(
        assigned.where(F.col("movie_id").isNotNull()).select("file_name", "line_no", "customer_id", "rating", "movie_id"))
        .withColumnRenamed("customer_id", "user_id"))


def publish_in_order(ratings: DataFrame) -> DataFrame:
    """The ratings as messages of one partition, whose offsets follow the source's lines."""
    size = bucket_size_for(ratings.count(), ratings.sparkSession.sparkContext.defaultParallelism)
    return dense_index(ratings, "file_name", "line_no", "offset", size) \
        .repartitionByRange("offset").sortWithinPartitions("offset") \
        .select(F.lit(0).alias("partition"), "offset", F.current_timestamp().alias("timestamp"),
                encode_rating_message().alias("value"))


def fit_saved(ratings: DataFrame, folder: str) -> ALSModel:
    """The slice's model, fitted and saved first if there is none."""
    if "_SUCCESS" not in file_names(ratings.sparkSession, f"{folder}/metadata"):
        rec.fit(ratings, M.MOVIES, M.SETTINGS).write().overwrite().save(folder)
    return ALSModel.load(folder)


def raw_ratings_to_models(lines: DataFrame, titles: DataFrame, out_dir: str, rows: int = S.BATCH_ROWS) -> M.MovieFamily:
    """Prepare raw rating lines, publish and land them, and fit the three slice models.

    Landed ratings keep the order of their lines.  An empty slice has no model.
    """
    spark = lines.sparkSession
    prepared = prepare(lines, out_dir)
    stage(spark, f"{out_dir}/log", lambda: publish_in_order(prepared))
    S.land_batches(read_message_stream(spark, f"{out_dir}/log"), f"{out_dir}/landed", f"{out_dir}/checkpoint", rows).await_done()
    sliced = stage(spark, f"{out_dir}/slices", lambda: M.with_first_slice(S.read_landed(spark, f"{out_dir}/landed"), "partition", "offset"))
    family = M.MovieFamily.build(sliced, M.parse_movie_titles(titles).checkpoint(), fit_now=())
    for s in M.SLICES:
        if not family.ratings(s).isEmpty():
            family.models[s] = fit_saved(family.ratings(s), f"{out_dir}/models/{s}")
    return family


def raw_ratings_to_model_family_job(spark: SparkSession, folder: str) -> DataFrame:
    """What the three models were fitted on, after all stages from the raw files."""
    return raw_ratings_to_models(block_lines(spark, folder), read_table(spark, folder, "movie_titles"),
                                 new_output_dir(spark, "raw_ratings_to_model_family")).summary()


RAW_RATINGS_TO_MODEL_FAMILY_SQL = "WITH " + SCAN_CTES + """
, kept AS (SELECT p.file_name, p.line_no, p.customer_id, mc.movie_id
           FROM filled p JOIN mc ON mc.movie_id = p.block_movie JOIN cc ON cc.customer_id = p.customer_id
           WHERE p.kind = 'rating' AND mc.n >= (SELECT mt FROM th) AND cc.n >= (SELECT ct FROM th)),
ix AS (SELECT *, row_number() OVER (ORDER BY file_name, line_no) - 1 AS i, count(*) OVER () AS n FROM kept),
cat AS (""" + M.MOVIE_CATALOG_PARSE_SQL + """)
SELECT s AS slice, count(*) AS ratings, count(DISTINCT customer_id) AS users, count(DISTINCT movie_id) AS movies,
       count(DISTINCT CASE WHEN movie_id IN (SELECT movie_id FROM cat) THEN movie_id END) AS catalog_movies
FROM ix JOIN (VALUES (0), (1), (2)) v(s) ON ix.i < ix.n * (s + 1) // 3 GROUP BY s
"""
