import os
import random

import pytest

from marketlab.operators import ratings as R
from marketlab.operators.sequence import dense_index, fill_forward, running_count
from marketlab.plans import rating_preparation as P
from marketlab.sources.blocks import scan_block_lines
from tests.conftest import data_root
from tests.oracle import assert_same


def block_file(spark, lines, name="f1", parts=1):
    rows = [(name, i, t) for i, t in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string") \
        .repartition(parts)


# Made-up block file lines: a marker, two ratings, an empty block, a marker and a rating.
EXAMPLE = ["1:", "10,3,2005-09-06", "11,5,2005-05-13", "2:", "7:", "10,4,2005-10-19"]


@pytest.mark.parametrize("bucket", [1, 2, 1 << 20])
def test_block_assignment(spark, bucket):
    scanned = scan_block_lines(block_file(spark, EXAMPLE, parts=3))
    by_marker = R.ratings_by_marker(scanned, bucket).orderBy("line_no").collect()
    assert [r.movie_id for r in by_marker] == [1, 1, 7]
    by_ordinal = R.ratings_by_ordinal(scanned, bucket).orderBy("line_no").collect()
    assert [r.ordinal for r in by_ordinal] == [1, 1, 3]
    sizes = R.block_sizes(scanned, bucket).orderBy("line_no").collect()
    assert [r.ratings for r in sizes] == [2, 0, 1]
    pool = R.pool_summary(scanned).first()
    assert (pool.markers, pool.movies, pool.customers, pool.ratings) == (3, 3, 2, 3)


def test_line_classification(spark):
    lines = ["  12:  ", "", "   ", "5, 4.0 ,2005-01-01\r", "6,4", "7,,2001-01-01", "8",
             "x,3,2000-01-01", "9:x"]
    got = [(r.kind, r.movie_id, r.customer_id, r.rating)
           for r in scan_block_lines(block_file(spark, lines)).orderBy("line_no").collect()]
    assert got == [("marker", 12, None, None), ("blank", None, None, None),
                   ("blank", None, None, None), ("rating", None, 5, 4.0),
                   ("rating", None, 6, 4.0), ("bad", None, None, None),
                   ("bad", None, None, None), ("bad", None, None, None),
                   ("bad", None, None, None)]


def test_fill_forward_matches_brute_force_across_buckets(spark):
    rnd = random.Random(7)
    rows = []
    for f in ("a", "b", "c"):
        pos = sorted(rnd.sample(range(500), 120))
        for p in pos:
            rows.append((f, p, rnd.choice([None, None, None, rnd.randint(1, 99)])))
    df = spark.createDataFrame(rows, "g string, p bigint, v int").repartition(5)
    want = {}
    for f in ("a", "b", "c"):
        last = None
        for g, p, v in sorted(r for r in rows if r[0] == f):
            last = v if v is not None else last
            want[(g, p)] = last
    for bucket in (1, 7, 64, 1 << 20):
        got = {(r.g, r.p): r.out for r in fill_forward(df, "g", "p", "v", "out", bucket).collect()}
        assert got == want


def test_dense_index_and_running_count_are_partition_independent(spark):
    rnd = random.Random(3)
    rows = [(f, p, rnd.random() < 0.3) for f in ("x", "y") for p in rnd.sample(range(1000), 300)]
    df = spark.createDataFrame(rows, "g string, p bigint, flag boolean")
    order = sorted(rows)
    want_idx = {(g, p): i for i, (g, p, _) in enumerate(order)}
    running, want_cnt = 0, {}
    for g, p, flag in order:
        running += flag
        want_cnt[(g, p)] = running
    for parts, bucket in ((1, 1 << 20), (7, 13), (3, 100)):
        d = df.repartition(parts)
        idx = {(r.g, r.p): r.row_idx for r in dense_index(d, "g", "p", bucket_size=bucket).collect()}
        cnt = {(r.g, r.p): r.n for r in running_count(d, "g", "p", "flag", "n", bucket).collect()}
        assert idx == want_idx and cnt == want_cnt


def test_thresholds_interpolate_and_round_half_even(spark):
    def counts(spark, per_movie):
        rows = [(i, m, 1.0) for m, c in enumerate(per_movie) for i in range(c)]
        return spark.createDataFrame(rows, "customer_id int, movie_id int, rating double")
    assert R.activity_thresholds(counts(spark, [1, 2, 3, 10])).first().movie_threshold == 6
    assert R.activity_thresholds(counts(spark, [2, 3]), q=0.5).first().movie_threshold == 2


def test_trim_keeps_only_dense_pairs(spark):
    df = spark.createDataFrame([(1, 1, 1.0), (1, 2, 1.0), (1, 3, 1.0), (2, 1, 1.0), (3, 1, 1.0)],
                               "customer_id int, movie_id int, rating double")
    assert [(r.customer_id, r.movie_id) for r in R.trim_sparse(df).collect()] == [(1, 1)]


def test_rating_matrix(spark):
    df = spark.createDataFrame([(1, 1, 2.0), (1, 1, 4.0), (2, 2, 5.0)],
                               "customer_id int, movie_id int, rating double")
    got = {r.customer_id: (r["1"], r["2"]) for r in R.rating_matrix(df, [1, 2]).collect()}
    assert got == {1: (3.0, None), 2: (None, 5.0)}


def test_full_rating_matrix_has_every_movie(spark):
    rows = [(1, m, float(m)) for m in range(12, 0, -1)] + [(1, 3, 5.0), (2, 2, 5.0), (2, 11, 1.0)]
    df = spark.createDataFrame(rows, "customer_id int, movie_id int, rating double")
    got = {r.customer_id: r.ratings for r in R.full_rating_matrix(df, R.matrix_columns(df)).collect()}
    assert got == {1: [1.0, 2.0, 4.0, *map(float, range(4, 13))], 2: [None, 5.0, *[None] * 8, 1.0, None]}


SQL_JOBS = [n[:-4].lower() for n in dir(P) if n.endswith("_SQL")]


@pytest.mark.parametrize("name", SQL_JOBS)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_preparation_jobs_match_sql(spark, name, scale):
    folder = os.path.join(data_root(), scale)
    assert_same(getattr(P, f"{name}_job")(spark, folder), folder, getattr(P, f"{name.upper()}_SQL"))


def test_small_buckets_give_same_assignment(spark):
    folder = os.path.join(data_root(), "odd")
    scanned = P.scanned_lines(spark, folder)
    big = R.ratings_by_marker(scanned).select("file_name", "line_no", "movie_id")
    small = R.ratings_by_marker(scanned, bucket_size=97).select("file_name", "line_no", "movie_id")
    assert big.exceptAll(small).count() == 0 and small.exceptAll(big).count() == 0


def test_approx_thresholds_close_to_exact(spark):
    folder = os.path.join(data_root(), "sf0.01")
    exact = P.activity_thresholds_job(spark, folder).first()
    approx = P.approx_activity_thresholds_job(spark, folder).first()
    prepared = P.prepared(spark, folder)
    for key, value in (("movie_id", approx.movie_threshold), ("customer_id", approx.customer_threshold)):
        counts = [r.n for r in R.activity_counts(prepared, key).collect()]
        below = sum(c < value for c in counts) / len(counts)
        at_or_below = sum(c <= value for c in counts) / len(counts)
        assert below - 0.01 <= 0.8 <= at_or_below + 0.01
    assert exact.movie_threshold is not None


def test_results_do_not_depend_on_file_splits(spark, tmp_path):
    import pyarrow.parquet as pq
    src = os.path.join(data_root(), "odd", "rating_block_lines.parquet")
    table = pq.read_table(src)
    many = str(tmp_path / "rating_block_lines.parquet")
    pq.write_table(table, many, row_group_size=500)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = spark.read.parquet(many)
        assert lines.rdd.getNumPartitions() > 4
        split = R.ratings_by_marker(scan_block_lines(lines), bucket_size=64)
        index = dense_index(lines.select("file_name", "line_no"), "file_name", "line_no",
                            bucket_size=64)
        split_rows, index_rows = split.collect(), index.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    whole = R.ratings_by_marker(P.scanned_lines(spark, os.path.join(data_root(), "odd")))
    assert sorted(map(tuple, split_rows)) == sorted(map(tuple, whole.collect()))
    ordered = sorted((r.file_name, r.line_no) for r in index_rows)
    assert {(f, n): i for i, (f, n) in enumerate(ordered)} == \
        {(r.file_name, r.line_no): r.row_idx for r in index_rows}
