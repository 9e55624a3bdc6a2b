import pytest
from pyspark.sql import functions as F

from marketlab.operators import clustering as C


def test_silhouette_closed_form(spark):
    df = spark.createDataFrame([(0.0, 0), (2.0, 0), (10.0, 1), (12.0, 1)], "x double, c int")
    got = C.silhouette(df, "x", "c").first().silhouette
    assert got == pytest.approx(1 - (4 / 122 + 4 / 82) / 2, abs=1e-9)


def test_silhouette_single_point_cluster_and_one_cluster(spark):
    df = spark.createDataFrame([(0.0, 0), (5.0, 1), (6.0, 1)], "x double, c int")
    assert C.silhouette(df, "x", "c").first().silhouette is not None
    one = spark.createDataFrame([(0.0, 0), (5.0, 0)], "x double, c int")
    assert C.silhouette(one, "x", "c").first().silhouette is None


def test_planted_groups_recovered(spark):
    rows = [(c + d,) for c in (10.0, 1000.0, 100000.0) for d in (-1.0, 0.0, 0.5, 1.0)]
    df = spark.createDataFrame(rows, "amount double")
    model = C.fit_kmeans(df, "amount", 3, 1, 20)
    assigned = C.assign_clusters(model, df, "amount")
    centres = sorted((r.cluster, round(r.centre, 6), r.points)
                     for r in C.cluster_centres(assigned).collect())
    assert centres == [(0, 10.125, 4), (1, 1000.125, 4), (2, 100000.125, 4)]
    assert assigned.where(F.abs(F.col("amount") - F.col("centre")) > 2).count() == 0
