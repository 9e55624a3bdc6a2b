"""Rating preparation: blocks to (customer, rating, movie), profiles and trimming.

Input is the output of :func:`marketlab.sources.blocks.scan_block_lines`.
Lines are ordered by file name, then line number.  Assigning a rating line to
the block it sits in is a forward fill of the markers, done per file with the
bucketed windows of :mod:`marketlab.operators.sequence`, so a large file or a
hot movie never ends up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlab.operators.sequence import DEFAULT_BUCKET_SIZE, fill_forward, running_count

TRIM_QUANTILE = 0.8


def ratings_by_marker(scanned: DataFrame, bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """Rating lines with the movie id of the nearest marker above them in the same file.

    Columns: file_name, line_no, customer_id, rating, movie_id, marker_line_no.
    """
    # Kinds are filtered after the fill: a filter below it would be pushed into
    # the scan and evaluate the line classification a second time.
    marker = F.when(F.col("kind") == "marker",
                    F.struct(F.col("line_no").alias("at"), F.col("movie_id").alias("id")))
    filled = fill_forward(scanned, "file_name", "line_no", marker, "_block", bucket_size)
    return (filled.where(F.col("kind") == "rating")
            .select("file_name", "line_no", "customer_id", "rating",
                    F.col("_block.id").alias("movie_id"),
                    F.col("_block.at").alias("marker_line_no")))


def ratings_by_ordinal(scanned: DataFrame, bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """Rating lines numbered by the count of markers at or before them across all files.

    Files are concatenated in file-name order, so the first marker opens item 1
    whatever its text says.
    """
    counted = running_count(scanned, "file_name", "line_no", F.col("kind") == "marker",
                            "ordinal", bucket_size)
    return (counted.where(F.col("kind") == "rating")
            .select("file_name", "line_no", "customer_id", "rating", "ordinal"))


def block_sizes(scanned: DataFrame, bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """Rating lines per block (marker), empty blocks included with 0."""
    assigned = ratings_by_marker(scanned, bucket_size)
    counts = (assigned.groupBy(F.col("file_name"), F.col("marker_line_no").alias("line_no"))
              .agg(F.count(F.lit(1)).alias("ratings")))
    markers = scanned.where(F.col("kind") == "marker").select("file_name", "line_no", "movie_id")
    return (markers.join(counts, ["file_name", "line_no"], "left")
            .select("file_name", "line_no", "movie_id",
                    F.coalesce("ratings", F.lit(0)).cast("bigint").alias("ratings")))


def prepared_ratings(scanned: DataFrame, bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """(customer_id, rating, movie_id) for every rating line inside a block; repeats stay.

    A rating line above the first marker of its file belongs to no movie and is
    left out (the preparation job reports it with the rejects).
    """
    return (ratings_by_marker(scanned, bucket_size).where(F.col("movie_id").isNotNull())
            .select("customer_id", "rating", "movie_id"))


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Count and percentage share of each rating value.

    The total comes from a window over the grouped result, which has one row
    per distinct rating value.
    """
    counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("ratings"))
    total = F.sum("ratings").over(Window.partitionBy(F.lit(1)))
    return counts.withColumn("share_pct", F.col("ratings") * 100.0 / total)


def pool_summary(scanned: DataFrame) -> DataFrame:
    """Markers, distinct marker movie ids, distinct customers and rating lines."""
    is_marker = F.col("kind") == "marker"
    is_rating = F.col("kind") == "rating"
    return scanned.agg(
        F.count_if(is_marker).cast("bigint").alias("markers"),
        F.count_distinct(F.when(is_marker, F.col("movie_id"))).alias("movies"),
        F.count_distinct(F.when(is_rating, F.col("customer_id"))).alias("customers"),
        F.count_if(is_rating).cast("bigint").alias("ratings"))


def rating_stats(ratings: DataFrame, key: str) -> DataFrame:
    """Number of ratings and mean rating per ``key`` (movie or customer)."""
    return ratings.groupBy(key).agg(F.count(F.lit(1)).alias("ratings"),
                                    F.avg("rating").alias("mean_rating"))


def activity_counts(ratings: DataFrame, key: str) -> DataFrame:
    return ratings.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def activity_histogram(ratings: DataFrame, key: str = "customer_id") -> DataFrame:
    """How many keys have each rating count: (ratings, keys) rows.

    Two aggregations, both partial before their shuffles; the result has one
    row per distinct count value.
    """
    return (activity_counts(ratings, key).groupBy(F.col("n").alias("ratings"))
            .agg(F.count(F.lit(1)).alias("keys")))


def _two_thresholds(ratings: DataFrame, movie: str, customer: str, quantile) -> DataFrame:
    """Apply ``quantile`` to the per-movie and per-customer counts; one row, two columns.

    Both counts come from one pass over the ratings.
    """
    per = activity_counts_both(ratings, movie, customer).groupBy("_of").agg(quantile(F.col("n")).alias("_q"))
    return per.agg(
        F.max(F.when(F.col("_of") == "movie", F.col("_q"))).alias("movie_threshold"),
        F.max(F.when(F.col("_of") == "customer", F.col("_q"))).alias("customer_threshold"))


def activity_thresholds(ratings: DataFrame, q: float = TRIM_QUANTILE,
                        movie: str = "movie_id", customer: str = "customer_id") -> DataFrame:
    """Rounded (half to even) linearly interpolated ``q`` quantiles of per-movie
    and per-customer rating counts.

    ``percentile`` is exact; its buffer holds one entry per distinct count
    value, which is bounded by the largest count, not by the number of keys.
    """
    return _two_thresholds(
        ratings, movie, customer,
        lambda n: F.bround(F.percentile(n, F.lit(q)), 0).cast("bigint"))


def approx_activity_thresholds(ratings: DataFrame, q: float = TRIM_QUANTILE,
                               accuracy: int = 10000, movie: str = "movie_id",
                               customer: str = "customer_id") -> DataFrame:
    """Approximate ``q`` quantiles of the counts (rank error about 1/accuracy).

    Each value is an actual count.  Memory per quantile sketch is fixed by
    ``accuracy``, whatever the number of movies or customers.
    """
    return _two_thresholds(
        ratings, movie, customer,
        lambda n: F.percentile_approx(n, q, accuracy).cast("bigint"))


def activity_counts_both(ratings: DataFrame, movie: str = "movie_id",
                         customer: str = "customer_id") -> DataFrame:
    """Per-movie and per-customer rating counts from one pass over the ratings.

    A grouping-sets aggregate counts both keys at once; ``_of`` tells the rows
    apart ("movie" or "customer") and ``key`` holds the id.
    """
    grouped = ratings.groupingSets([[movie], [customer]], movie, customer) \
        .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_gid"))
    return grouped.select(
        F.when(F.col("_gid") == 1, "movie").otherwise("customer").alias("_of"),
        F.coalesce(F.col(movie), F.col(customer)).alias("key"), "n")


def trim_sparse(ratings: DataFrame, q: float = TRIM_QUANTILE, movie: str = "movie_id",
                customer: str = "customer_id") -> DataFrame:
    """Keep ratings whose movie and customer counts both reach their thresholds.

    Both thresholds and all counts come from the untrimmed ratings.  The counts
    of both keys are taken in one grouping-sets pass and checkpointed (they
    have one row per movie or customer), the two thresholds are read from that
    table, and the ratings are then filtered with two semi joins against the
    kept keys: the movie side is small and is broadcast by adaptive execution,
    and a hot key on the customer side is split by the skew-join handling.
    The ratings are therefore read twice, not once per count.
    """
    counts = activity_counts_both(ratings.where(F.col(movie).isNotNull()
                                                & F.col(customer).isNotNull()),
                                  movie, customer).checkpoint()
    th = (counts.groupBy("_of").agg(F.bround(F.percentile("n", F.lit(q)), 0).cast("bigint")
                                   .alias("t")).collect())
    limits = {r._of: r.t for r in th}
    if "movie" not in limits or "customer" not in limits:
        return ratings.limit(0)
    keep_movies = counts.where((F.col("_of") == "movie") & (F.col("n") >= limits["movie"])) \
        .select(F.col("key").alias(movie))
    keep_customers = counts.where((F.col("_of") == "customer")
                                  & (F.col("n") >= limits["customer"])) \
        .select(F.col("key").alias(customer))
    return (ratings.join(keep_movies, movie, "left_semi")
            .join(keep_customers, customer, "left_semi")
            .select(*ratings.columns))


def rating_matrix(ratings: DataFrame, movie_ids: list[int], row_key: str = "customer_id",
                  movie: str = "movie_id") -> DataFrame:
    """Customer by movie matrix of mean ratings over a caller's list of movies.

    The pivot values are given, so Spark plans one aggregation with a column per
    movie; missing cells are null and repeated pairs are averaged.
    """
    return (ratings.where(F.col(movie).isin(movie_ids))
            .groupBy(row_key).pivot(movie, movie_ids).avg("rating"))


def matrix_columns(ratings: DataFrame, movie: str = "movie_id") -> DataFrame:
    """Every distinct movie with its ``position`` in ascending order, from 0."""
    return (ratings.select(movie).distinct().agg(F.sort_array(F.collect_list(movie)).alias("ids"))
            .select(F.posexplode("ids").alias("position", movie)))


def full_rating_matrix(ratings: DataFrame, columns: DataFrame, row_key: str = "customer_id",
                       movie: str = "movie_id") -> DataFrame:
    """One array of mean ratings per customer, with an element for each row of ``columns``.

    An array is put together from the customer's own ratings and the runs of nulls
    between them, so the plan does not grow with the number of movies.
    """
    def nulls(count):
        return F.array_repeat(F.lit(None).cast("double"), count.cast("int"))

    width = columns.agg(F.count(F.lit(1)).alias("width"))
    rated = (ratings.groupBy(row_key, movie).agg(F.avg("rating").alias("mean")).join(columns, movie)
             .groupBy(row_key).agg(F.sort_array(F.collect_list(F.struct("position", "mean"))).alias("rated")))
    before = F.concat(F.array(F.lit(-1)), F.col("rated.position"))
    parts = F.zip_with("rated", F.slice(before, 1, F.size("rated")), lambda r, last: F.concat(
        nulls(r["position"] - last - 1), F.array(r["mean"])))
    rest = nulls(F.col("width") - 1 - F.element_at("rated", -1)["position"])
    return (rated.crossJoin(F.broadcast(width))
            .select(row_key, F.concat(F.flatten(parts), rest).alias("ratings")))
