"""The movie recommender service: three models on nested prefixes of the ratings.

Ratings arrive in message order (partition, offset).  Slice s (0, 1, 2) holds
the first floor(n * (s + 1) / 3) ratings, so the slices are nested and slice 2
is everything.  ``MovieFamily`` keeps one (ratings, model) pair per slice; every
route names its slice, and adding ratings returns a new family in which only
that slice changed.  Nothing is global, so concurrent requests for different
slices never mix.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlab.operators import recommend as rec
from marketlab.operators import tuning
from marketlab.operators.fold_in import newcomer_vectors, order_of_arrival, predict_newcomers
from marketlab.operators.sequence import bucket_size_for, dense_index
from marketlab.operators.similar_items import similar_items
from marketlab.operators.sinks import export_json_lines
from marketlab.session import new_output_dir
from marketlab.sources.catalog import parse_movie_titles
from marketlab.sources.delimited import read_part_files
from marketlab.sources.messages import decode_messages, read_message_log
from marketlab.sources.tables import read_table

MOVIES = rec.Columns(user="user_id", item="movie_id", rating="rating")
SETTINGS = rec.AlsSettings(rank=10, max_iter=5, reg=0.01, seed=1)
SLICES = (0, 1, 2)
TOP_K = 10


def with_first_slice(ratings: DataFrame, group: str, pos: str, parts: int = len(SLICES),
                     bucket_size: int | None = None, then: list[str] | None = None
                     ) -> DataFrame:
    """Add ``first_slice``: the smallest prefix slice holding each row.

    Rows are numbered densely in (group, pos, *then) order with the bucketed
    index, so the slices do not depend on partitioning.  The row count, needed
    for the slice bounds, also sizes the buckets when ``bucket_size`` is not
    given, so the numbering spreads over the cluster's cores.
    """
    n = ratings.count()
    if bucket_size is None:
        bucket_size = bucket_size_for(n, ratings.sparkSession.sparkContext.defaultParallelism)
    bounds = [n * (s + 1) // parts for s in range(parts)]
    indexed = dense_index(ratings, group, pos, "_idx", bucket_size, then)
    first = F.lit(parts - 1)
    for s in reversed(range(parts - 1)):
        first = F.when(F.col("_idx") < bounds[s], s).otherwise(first)
    return indexed.withColumn("first_slice", first.cast("int")).drop("_idx")


def check_slice(slice_id: int) -> int:
    if slice_id not in SLICES:
        raise ValueError(f"slice must be one of {SLICES}, got {slice_id!r}")
    return slice_id


@dataclass(frozen=True)
class MovieFamily:
    slices: dict          # slice id -> ratings DataFrame (user_id, rating, movie_id)
    models: dict          # slice id -> ALSModel
    catalog: DataFrame    # movie_id, year, title

    @classmethod
    def build(cls, sliced: DataFrame, catalog: DataFrame,
              fit_now: tuple[int, ...] = SLICES) -> "MovieFamily":
        """Materialise the slices and fit their models.

        ``sliced`` carries ``first_slice``; it is checkpointed once so that the
        fits and every later route read the same materialised rows.  A service
        fits all three models before it serves (the default); a one-off job
        can name the slices it needs in ``fit_now``, and any other slice's
        model is fitted, once, when first used.
        """
        stored = sliced.select("user_id", "rating", "movie_id", "first_slice").checkpoint()
        slices = {s: stored.where(F.col("first_slice") <= s).drop("first_slice") for s in SLICES}
        models = {s: rec.fit(slices[s], MOVIES, SETTINGS) for s in fit_now}
        return cls(slices, models, catalog)

    def ratings(self, slice_id: int) -> DataFrame:
        return self.slices[check_slice(slice_id)]

    def model(self, slice_id: int) -> ALSModel:
        s = check_slice(slice_id)
        if s not in self.models:
            self.models[s] = rec.fit(self.slices[s], MOVIES, SETTINGS)
        return self.models[s]

    def summary(self) -> DataFrame:
        """Per slice: ratings, distinct users and movies, distinct movies in the catalog."""
        in_catalog = self.catalog.select(F.col("movie_id").alias("_cat")).distinct()
        parts = []
        for s in SLICES:
            flagged = self.slices[s].join(in_catalog, F.col("movie_id") == F.col("_cat"), "left")
            parts.append(flagged.agg(
                F.lit(s).alias("slice"), F.count(F.lit(1)).alias("ratings"),
                F.count_distinct("user_id").alias("users"),
                F.count_distinct("movie_id").alias("movies"),
                F.count_distinct("_cat").alias("catalog_movies")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def top_movies(self, slice_id: int, users: DataFrame, k: int = TOP_K) -> DataFrame:
        """Route 'top ratings': the k best movies per requested user, with year and title."""
        ranked = rec.top_items(self.model(slice_id), MOVIES, k, users)
        return (rec.attach_catalog(ranked, self.catalog, "movie_id")
                .select("user_id", "movie_id", "rank", "score", "year", "title"))

    def audience(self, slice_id: int, movies: DataFrame, k: int = TOP_K) -> DataFrame:
        """Route 'recommend movie': the users predicted to rate each movie highest."""
        ranked = rec.top_users(self.model(slice_id), MOVIES, k, movies)
        return (rec.attach_catalog(ranked, self.catalog, "movie_id")
                .select("movie_id", "user_id", "rank", "score", "year", "title"))

    def predict(self, slice_id: int, pairs: DataFrame) -> DataFrame:
        """Route 'rating for movie': predictions for requested (user, movie) pairs."""
        return rec.predict_pairs(self.model(slice_id), pairs, MOVIES)

    def history(self, slice_id: int, users: DataFrame) -> DataFrame:
        """Route 'history': the requested users' ratings in the slice, with year and title."""
        return (rec.history(self.ratings(slice_id), users, self.catalog, MOVIES)
                .select("user_id", "movie_id", "rating", "year", "title"))

    def top_unrated(self, slice_id: int, users: DataFrame, k: int = TOP_K) -> DataFrame:
        return rec.top_unrated(self.model(slice_id), self.ratings(slice_id), users, MOVIES, k)

    def add_ratings(self, slice_id: int, batch: DataFrame) -> "MovieFamily":
        """Route 'give rating': append to one slice and refit only its model."""
        s = check_slice(slice_id)
        appended = (rec.append_ratings(self.slices[s], batch, MOVIES)
                    .select("user_id", "rating", "movie_id").checkpoint())
        return replace(self, slices={**self.slices, s: appended},
                       models={**self.models, s: rec.fit(appended, MOVIES, SETTINGS)})


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return parse_movie_titles(read_table(spark, folder, "movie_titles"))


def message_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return decode_messages(read_message_log(spark, folder)).rows


def sliced_messages(spark: SparkSession, folder: str) -> DataFrame:
    return with_first_slice(message_ratings(spark, folder), "partition", "offset")


def build_family(spark: SparkSession, folder: str,
                 fit_now: tuple[int, ...] = SLICES) -> MovieFamily:
    return MovieFamily.build(sliced_messages(spark, folder), catalog(spark, folder).checkpoint(),
                             fit_now)


def family_from_part_files(spark: SparkSession, parts_folder: str, titles: DataFrame) -> MovieFamily:
    """Boot from landed batch files ``data_part_N.txt``, read up to the first gap.

    Ratings are ordered by part, then by position in the file: the split's byte
    offset and the row's place inside the split.
    """
    rows = (read_part_files(spark, parts_folder).rows
            .withColumn("_unit", F.struct("part", "file_path"))
            .withColumn("_row", F.monotonically_increasing_id())
            .checkpoint())
    # Every file split is a bucket of its own, so a large part spreads over many tasks.
    sliced = with_first_slice(rows, "_unit", "block_start", bucket_size=1, then=["_row"])
    return MovieFamily.build(sliced, parse_movie_titles(titles).checkpoint())


def movie_catalog_parse_job(spark: SparkSession, folder: str) -> DataFrame:
    return catalog(spark, folder)


def movie_prefix_slices_job(spark: SparkSession, folder: str) -> DataFrame:
    return sliced_messages(spark, folder).select(
        "partition", "offset", "user_id", "rating", "movie_id", "first_slice")


def movie_prefix_models_job(spark: SparkSession, folder: str) -> DataFrame:
    """Factor vectors of the three slice models, tagged with their slice."""
    family = build_family(spark, folder)
    out = None
    for s in SLICES:
        f = rec.factors(family.models[s], MOVIES).select(F.lit(s).alias("slice"), "*")
        out = f if out is None else out.unionByName(f)
    return out


def recommendation_json_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """History of every user of slice 2 exported as JSON Lines, then read back."""
    family = build_family(spark, folder, fit_now=())
    everyone = family.ratings(2).select("user_id")
    return export_json_lines(spark, family.history(2, everyone),
                             new_output_dir(spark, "recommendation_json_export"))


def similar_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten movies that the same users rate most alike, for every movie."""
    return similar_items(message_ratings(spark, folder), "user_id", "movie_id", "rating", TOP_K)


HELD_OUT_SHARE = 5


def slice_evaluation(messages: DataFrame) -> DataFrame:
    """Errors of the three slice models on the same held-out ratings, next to the mean's.

    A fifth of the (user, movie) pairs is held out with all their ratings.  The models
    predict those whose user and movie the smallest slice knows, so that their errors differ
    by the size of the slices only.  Errors are null if there is nothing to predict.
    """
    spark = messages.sparkSession
    held_out = tuning.fold_of(["user_id", "movie_id"], HELD_OUT_SHARE, SETTINGS.seed) == 0
    dealt = messages.withColumn("held_out", held_out).checkpoint()
    sliced = with_first_slice(dealt.where("not held_out"), "partition", "offset") \
        .select("user_id", "rating", "movie_id", "first_slice").checkpoint()
    test = dealt.where("held_out").select("user_id", "rating", "movie_id")
    test_rows = test.count()
    scored = tuning.known_rows(test, sliced.where("first_slice = 0"), MOVIES).checkpoint()
    results = []
    for s in SLICES:
        train = sliced.where(F.col("first_slice") <= s)
        rows, mean = train.agg(F.count(F.lit(1)), F.avg("rating")).first()
        n = scored.count()
        errors = None, None
        if n:
            _, squares = tuning.squared_errors(rec.fit(train, MOVIES, SETTINGS), scored, MOVIES)
            off = scored.agg(F.sum((F.col("rating") - mean) * (F.col("rating") - mean))).first()[0]
            errors = (squares / n) ** 0.5, (off / n) ** 0.5
        results.append((s, rows, test_rows, n, *errors))
    return spark.createDataFrame(results, "slice int, train_rows bigint, test_rows bigint, scored_rows bigint, "
                                          "rmse double, mean_rmse double")


def movie_slice_evaluation_job(spark: SparkSession, folder: str) -> DataFrame:
    return slice_evaluation(message_ratings(spark, folder))


NEWCOMER_SHARE = 5


def newcomer_predictions(messages: DataFrame) -> DataFrame:
    """Later ratings of users whom the model doesn't know, predicted from their first ones.

    A fifth of the users are newcomers.  The model is fitted once, on all others.  Of a
    newcomer's ratings of movies that it knows, the first half (the larger one) is given
    and the rest is predicted.
    """
    newcomer = tuning.fold_of(["user_id"], NEWCOMER_SHARE, SETTINGS.seed) == 0
    dealt = messages.select("partition", "offset", "user_id", "movie_id", "rating") \
        .withColumn("newcomer", newcomer).checkpoint()
    known = dealt.where("not newcomer")
    if known.isEmpty():
        return dealt.limit(0).select("partition", "offset", "user_id", "movie_id", "rating",
                                     F.lit(0).cast("long").alias("given"), F.lit(0.0).alias("prediction"))
    model = rec.fit(known, MOVIES, SETTINGS)
    theirs = dealt.where("newcomer").drop("newcomer") \
        .join(model.itemFactors.select(F.col("id").alias("movie_id")), "movie_id", "left_semi")
    placed = order_of_arrival(theirs, "user_id", "partition", "offset") \
        .withColumn("given", F.expr("n - n div 2")).checkpoint()
    vectors = newcomer_vectors(model, placed.where("nth <= given"), known, MOVIES)
    return predict_newcomers(model, placed.where("nth > given"), vectors, MOVIES) \
        .select("partition", "offset", "user_id", "movie_id", "rating", "given", "prediction")


def movie_newcomer_predictions_job(spark: SparkSession, folder: str) -> DataFrame:
    return newcomer_predictions(message_ratings(spark, folder))


MOVIE_CATALOG_PARSE_SQL = r"""
WITH t AS (SELECT regexp_replace(line, '[ \t\r\n]+$', '') AS l FROM movie_titles),
p AS (SELECT l, strpos(l, ',') AS c1 FROM t),
q AS (SELECT l, c1, CASE WHEN c1 > 0 THEN strpos(substr(l, c1 + 1), ',') END AS c2r FROM p),
f AS (SELECT substr(l, 1, c1 - 1) AS a, substr(l, c1 + 1, c2r - 1) AS b,
             substr(l, c1 + c2r + 1) AS c
      FROM q WHERE c1 > 0 AND c2r > 0)
SELECT DISTINCT
  CASE WHEN regexp_full_match(trim(a), '[+-]?[0-9]+') THEN TRY_CAST(trim(a) AS INTEGER) END
    AS movie_id,
  CASE WHEN regexp_full_match(trim(b), '[+-]?[0-9]+') THEN TRY_CAST(trim(b) AS INTEGER) END AS year,
  c AS title
FROM f
WHERE regexp_full_match(trim(a), '[+-]?[0-9]+') AND TRY_CAST(trim(a) AS INTEGER) IS NOT NULL
"""

# Decoding of the message log in SQL, shared by the oracles below.
DECODE_CTES = r"""
m AS (SELECT partition, "offset",
        regexp_replace(json_extract_string(TRY_CAST(decode(value) AS JSON), '$'), '[\r\n]+$', '')
          AS c
      FROM rating_messages),
s AS (SELECT partition, "offset", string_split(c, ',') AS f FROM m WHERE c IS NOT NULL),
d AS (SELECT partition, "offset",
        CASE WHEN regexp_full_match(trim(f[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1]) AS INTEGER) END
          AS user_id,
        CASE WHEN regexp_full_match(trim(f[2]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(trim(f[2]) AS DOUBLE) END AS rating,
        CASE WHEN regexp_full_match(trim(f[3]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[3]) AS INTEGER) END
          AS movie_id,
        len(f) AS nf
      FROM s),
ok AS (SELECT partition, "offset", user_id, rating, movie_id FROM d
       WHERE nf = 3 AND user_id IS NOT NULL AND rating IS NOT NULL AND movie_id IS NOT NULL)
"""

MOVIE_PREFIX_SLICES_SQL = "WITH " + DECODE_CTES + """
, ix AS (SELECT *, row_number() OVER (ORDER BY partition, "offset") - 1 AS i,
                count(*) OVER () AS n FROM ok)
SELECT partition, "offset", user_id, rating, movie_id,
       CAST(CASE WHEN i < n * 1 // 3 THEN 0 WHEN i < n * 2 // 3 THEN 1 ELSE 2 END AS INTEGER)
         AS first_slice
FROM ix
"""

DECODED_RATINGS_SQL = "WITH " + DECODE_CTES + """
SELECT partition, "offset", user_id, rating, movie_id, "offset" AS seq FROM ok
"""

SIMILAR_MOVIES_SQL = "WITH " + DECODE_CTES + """
, r AS (SELECT user_id, movie_id, avg(rating) AS v FROM ok GROUP BY ALL),
q AS (SELECT movie_id, sum(v * v) AS sq FROM r GROUP BY movie_id),
p AS (SELECT a.movie_id AS a, b.movie_id AS b, sum(a.v * b.v) AS dot, count(*) AS common
      FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id != b.movie_id GROUP BY ALL),
cosine AS (SELECT a, b, dot / sqrt(x.sq * y.sq) AS similarity, common
      FROM p JOIN q x ON x.movie_id = a JOIN q y ON y.movie_id = b WHERE x.sq > 0 AND y.sq > 0)
SELECT a AS movie_id, CAST(row_number() OVER w AS INTEGER) AS rank, b AS similar_id, similarity,
       common AS common_users
FROM cosine WINDOW w AS (PARTITION BY a ORDER BY round(similarity, 9) DESC, b)
QUALIFY row_number() OVER w <= 10
"""
