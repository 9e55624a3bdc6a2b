"""K-means on one numeric feature, and the silhouette of any labelling.

The fit is Spark ML's k-means (k-means|| start, Lloyd rounds).  Clusters are
renumbered by ascending centre so that results read the same from run to run,
and each reported centre is recomputed as the mean of the points assigned to
it.  The silhouette uses the closed form for squared Euclidean distance: the
mean squared distance from x to the points of cluster C is
``x^2 - 2 x mean(C) + mean(C^2)``, so one pass collects (count, mean, mean of
squares) per cluster and a second pass scores every point.  No pairs of points
are ever formed.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def assemble_features(df: DataFrame, cols: tuple[str, ...] = ("amount",),
                      out: str = "_features") -> DataFrame:
    """Pack numeric columns, unscaled, into one vector column."""
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(df)


def fit_kmeans(points: DataFrame, feature: str, k: int = 3, seed: int = 1,
               max_iter: int = 20) -> KMeansModel:
    """Euclidean k-means on the unscaled ``feature`` column."""
    vec = assemble_features(points, (feature,))
    return KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features",
                  predictionCol="_raw_cluster").fit(vec)


def assign_clusters(model: KMeansModel, points: DataFrame, feature: str) -> DataFrame:
    """Add ``cluster`` (0..k-1 by ascending centre) and ``centre`` (mean of its points).

    The k-row table of centres is broadcast: its size is the cluster count.
    """
    order = sorted(range(len(model.clusterCenters())), key=lambda i: model.clusterCenters()[i][0])
    renumber = F.create_map(*[x for new, old in enumerate(order)
                              for x in (F.lit(old), F.lit(new))])
    vec = assemble_features(points, (feature,))
    labelled = (model.transform(vec)
                .withColumn("cluster", renumber[F.col("_raw_cluster")].cast("int"))
                .drop("_features", "_raw_cluster"))
    centres = labelled.groupBy("cluster").agg(F.avg(feature).alias("centre"))
    return labelled.join(F.broadcast(centres), "cluster").select(*points.columns, "cluster", "centre")


def cluster_centres(assigned: DataFrame) -> DataFrame:
    """One row per cluster: its centre and the number of points assigned to it."""
    return assigned.groupBy("cluster").agg(F.first("centre").alias("centre"),
                                           F.count(F.lit(1)).alias("points"))


def silhouette(points: DataFrame, value: str, label: str) -> DataFrame:
    """Mean silhouette of a one-dimensional labelling under squared Euclidean distance.

    For x in cluster A: a = mean (x-y)^2 over the other points of A, b = the
    smallest mean (x-y)^2 over another cluster, s = (b-a)/max(a,b); s = 0 when A
    has one point or max(a,b) = 0.  Values are centred on their overall mean
    first to keep the closed form numerically stable.  Null when there are
    fewer than two clusters.
    """
    pts = points.where(F.col(value).isNotNull() & F.col(label).isNotNull()) \
                .select(F.col(value).cast("double").alias("_x"), F.col(label).alias("_c"))
    mu = pts.agg(F.avg("_x")).first()[0]
    if mu is None:
        return points.sparkSession.createDataFrame([(None,)], "silhouette double")
    centred = pts.withColumn("_x", F.col("_x") - F.lit(mu))
    stats = centred.groupBy("_c").agg(F.count(F.lit(1)).alias("n"), F.avg("_x").alias("m"),
                                      F.avg(F.col("_x") * F.col("_x")).alias("q"))
    # One array with an entry per cluster, computed once and held by every row.
    clusters = stats.agg(F.collect_list(F.struct("_c", "n", "m", "q"))).scalar()
    x = F.col("_x")

    def mean_sq(cluster: Column) -> Column:
        # Rounding can push a mean squared distance a hair below zero.
        return F.greatest(x * x - 2 * x * cluster["m"] + cluster["q"], F.lit(0.0))

    seen = centred.withColumn("_all", clusters)
    own = F.filter("_all", lambda c: c["_c"] == F.col("_c"))[0]
    a = own["n"] * mean_sq(own) / F.greatest(own["n"] - 1, F.lit(1))
    b = F.array_min(F.transform(F.filter("_all", lambda c: c["_c"] != F.col("_c")), mean_sq))
    top = F.greatest(a, b)
    s = F.when((own["n"] <= 1) | (top == 0), F.lit(0.0)).otherwise((b - a) / top)
    return seen.agg(F.avg(F.when(F.size("_all") > 1, s)).alias("silhouette"))
