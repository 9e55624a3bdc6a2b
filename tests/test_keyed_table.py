"""Tables with one current row per key, fed with batches made up for the test."""

import random

import pytest

from marketlab.plans import ingestion
from marketlab.sources.files import file_names
from marketlab.sources.messages import read_message_stream
from marketlab.streaming import ratings_stream as S
from marketlab.streaming.keyed_table import KEPT_VERSIONS, KeyedTable
from tests.oracle import assert_same
from tests.test_streaming import write_messages

ROWS = "k int, at int, v string"


def test_table_follows_updates_and_stays_compact(spark, tmp_path):
    table, want, choose = KeyedTable(spark, str(tmp_path), ["k"], ["at"]), {}, random.Random(5)
    for epoch in range(12):
        rows = [(choose.randint(0, 40), choose.randint(0, 500), f"{epoch}-{i}") for i in range(choose.choice([0, 3, 30]))]
        rows = list({(k, at): (k, at, v) for k, at, v in rows if (k, at) not in want}.values())
        for k, at, v in rows:
            want[k, at] = v
        table.update(spark.createDataFrame(rows, ROWS), epoch)
        newest = {}
        for (k, at), v in want.items():
            newest[k] = max(newest.get(k, (-1, "")), (at, v))
        assert {r.k: (r.at, r.v) for r in KeyedTable(spark, str(tmp_path), ["k"], ["at"]).read().collect()} == newest
    assert len(file_names(spark, f"{tmp_path}/versions")) <= KEPT_VERSIONS + 1
    assert len(file_names(spark, f"{tmp_path}/runs")) < 12


def test_repeated_trigger_changes_nothing(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], ["at"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.update(spark.createDataFrame([(1, 1, "a")], ROWS), 0)
    reader = table.read()
    again = KeyedTable(spark, str(tmp_path), ["k"], ["at"])
    again.update(spark.createDataFrame([(1, 1, "a"), (2, 9, "b")], ROWS), 0)
    assert table.read().count() == 1
    again.update(spark.createDataFrame([(1, 0, "older"), (2, 9, "b")], ROWS), 1)
    assert sorted(r.v for r in table.read().collect()) == ["a", "b"]
    assert [r.v for r in reader.collect()] == ["a"]


def test_current_ratings_do_not_depend_on_the_order_of_files(spark, tmp_path):
    results = []
    for name, parts in (("one", [range(60)]), ("two", [range(40, 60), range(20), range(20, 40)])):
        out = str(tmp_path / name)
        for i, part in enumerate(parts):
            write_messages(f"{out}/log", f"{i}.parquet", list(part))
            S.keep_current_ratings(read_message_stream(spark, f"{out}/log"), f"{out}/table", f"{out}/ck").awaitTermination()
        results.append(sorted(map(tuple, S.current_ratings(spark, f"{out}/table").read().collect())))
    assert results[0] == results[1] and len(results[0]) == 58


@pytest.mark.parametrize("name", ["odd", "sf001"])
def test_current_ratings_match_sql(spark, request, name):
    folder = request.getfixturevalue(name)
    assert_same(ingestion.current_movie_ratings_job(spark, folder), folder, ingestion.CURRENT_MOVIE_RATINGS_SQL)
