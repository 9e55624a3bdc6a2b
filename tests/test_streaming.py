import os

import pandas as pd
import pytest
import pyarrow as pa
import pyarrow.parquet as pq

from marketlab.sources.messages import read_message_stream
from marketlab.streaming import ratings_stream as S


def write_messages(folder, name, offsets):
    """Made-up message files: a header at offset 0, then ratings, with one bad message."""
    def value(o):
        if o == 0:
            return b'"Cust_Id,Rating,Movie_Id\\n"'
        if o == 13:
            return b"garbage"
        return f'"{o},{o % 5 + 1}.0,{o % 3}\\n"'.encode()
    table = pa.table({"partition": pa.array([0] * len(offsets), pa.int32()),
                      "offset": pa.array(offsets, pa.int64()),
                      "timestamp": pa.array([pd.Timestamp("2024-03-01")] * len(offsets),
                                            pa.timestamp("us")),
                      "value": pa.array([value(o) for o in offsets], pa.binary())})
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, name))


def test_landing_is_exact_across_restarts(spark, tmp_path):
    src, out, ck = str(tmp_path / "log"), str(tmp_path / "out"), str(tmp_path / "ck")
    write_messages(src, "a.parquet", list(range(0, 25)))
    S.land_batches(read_message_stream(spark, src), out, ck, rows=10).await_done()
    write_messages(src, "b.parquet", list(range(25, 32)))
    S.land_batches(read_message_stream(spark, src), out, ck, rows=10).await_done()
    S.land_batches(read_message_stream(spark, src), out, ck, rows=10).await_done()
    landed = S.read_landed(spark, out)
    rejects = S.read_landed_rejects(spark, out)
    assert landed.count() == 30 and landed.select("offset").distinct().count() == 30
    assert sorted(r.offset for r in rejects.collect()) == [0, 13]
    per_batch = (landed.select("batch").unionByName(rejects.select("batch"))
                 .groupBy("batch").count().orderBy("batch").collect())
    assert [r["count"] for r in per_batch] == [10, 10, 10, 2]


def test_running_aggregates_equal_batch_after_restart(spark, tmp_path):
    src = str(tmp_path / "log")
    write_messages(src, "a.parquet", list(range(0, 20)))
    result, ck = str(tmp_path / "result"), str(tmp_path / "ck")
    S.run_aggregate(S.movie_rating_counts(read_message_stream(spark, src)), result, ck, ["movie_id"]).awaitTermination()
    write_messages(src, "b.parquet", list(range(20, 40)))
    S.run_aggregate(S.movie_rating_counts(read_message_stream(spark, src)), result, ck, ["movie_id"]).awaitTermination()
    latest = S.read_latest(spark, result, ["movie_id"])
    got = {r.movie_id: (r.ratings, round(r.mean_rating, 9)) for r in latest.collect()}
    good = [o for o in range(1, 40) if o != 13]
    want = {}
    for m in {o % 3 for o in good}:
        vals = [o % 5 + 1 for o in good if o % 3 == m]
        want[m] = (len(vals), round(sum(vals) / len(vals), 9))
    assert got == want


def test_batch_progress_counts_every_message(spark, tmp_path):
    src = str(tmp_path / "log")
    write_messages(src, "a.parquet", list(range(0, 23)))
    result = str(tmp_path / "result")
    S.run_aggregate(S.batch_progress(read_message_stream(spark, src), rows=10), result,
                    str(tmp_path / "ck"), ["partition", "batch"]).awaitTermination()
    got = sorted((r.batch, r.messages)
                 for r in S.read_latest(spark, result, ["partition", "batch"]).collect())
    assert got == [(0, 10), (1, 10), (2, 3)]


def test_publish_writes_one_message_per_rating(spark, tmp_path):
    ratings = spark.createDataFrame([(1, 3.0, 2), (1, 3.0, 2)], "user_id int, rating double, movie_id int")
    S.publish_ratings(ratings, str(tmp_path / "topic"))
    values = [r.value for r in spark.read.parquet(str(tmp_path / "topic")).collect()]
    assert values == [b'"1,3.0,2\\n"', b'"1,3.0,2\\n"']


@pytest.mark.parametrize("name", ["land_rating_batches", "batch_progress_counts",
                                  "streaming_movie_rating_counts", "stream_to_model_family",
                                  "publish_prepared_ratings"])
def test_ingestion_jobs_match_sql(spark, name):
    from marketlab.plans import ingestion
    from tests.conftest import data_root
    from tests.oracle import assert_same
    folder = os.path.join(data_root(), "sf0.01")
    assert_same(getattr(ingestion, f"{name}_job")(spark, folder), folder,
                getattr(ingestion, f"{name.upper()}_SQL"))


def test_batches_and_slices_follow_each_partition(spark, tmp_path):
    from marketlab.plans.movie_service import with_first_slice
    src, out, ck = str(tmp_path / "log"), str(tmp_path / "out"), str(tmp_path / "ck")
    # Made-up log with two partitions of different lengths.
    for part, count in ((0, 23), (1, 12)):
        table = pa.table({
            "partition": pa.array([part] * count, pa.int32()),
            "offset": pa.array(list(range(count)), pa.int64()),
            "timestamp": pa.array([pd.Timestamp("2024-03-01")] * count, pa.timestamp("us")),
            "value": pa.array([f'"{part * 100 + o},3.0,{o % 4}\\n"'.encode() for o in range(count)],
                              pa.binary())})
        os.makedirs(src, exist_ok=True)
        pq.write_table(table, os.path.join(src, f"p{part}.parquet"))
    S.land_batches(read_message_stream(spark, src), out, ck, rows=10).await_done()
    landed = S.read_landed(spark, out)
    sizes = sorted((r.partition, r.batch, r["count"])
                   for r in landed.groupBy("partition", "batch").count().collect())
    assert sizes == [(0, 0, 10), (0, 1, 10), (0, 2, 3), (1, 0, 10), (1, 1, 2)]
    sliced = with_first_slice(landed, "partition", "offset", bucket_size=4)
    got = {(r.partition, r.offset): r.first_slice for r in sliced.collect()}
    order = sorted(got)
    n = len(order)
    want = {key: (0 if i < n // 3 else 1 if i < 2 * n // 3 else 2) for i, key in enumerate(order)}
    assert got == want
