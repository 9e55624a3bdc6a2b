"""CSV files made up for the test, with every kind of quoting."""

import pytest

from marketlab.plans import ingestion, ledger
from marketlab.sources.csv_records import read_joke_catalog, read_transfer_records
from marketlab.sources.delimited import export_part_files, numbered_lines, read_part_files
from marketlab.sources.files import file_names
from tests.oracle import assert_same, canon

TRANSFER_NAMES = ("txn_id step type amount nameOrig oldbalanceOrg newbalanceOrig nameDest oldbalanceDest "
                  "newbalanceDest isFraud isFlaggedFraud").split()


def write(path, text):
    path.write_bytes(text.encode())
    return str(path)


def test_joke_texts_come_back_character_for_character(spark, tmp_path):
    texts = [" two\nlines ", 'say ""hi"", then\r\ngo', "back\\slash\\", "", "“typographic”", "jokeText", "a,b", '""']
    rows = "".join(f'{i},"{t}"\n' for i, t in enumerate(texts))
    first = write(tmp_path / "a.csv", "jokeId,jokeText\n" + rows + '90,\n,"no id"\n')
    second = write(tmp_path / "b.csv", '﻿"JOKETEXT","jokeid"\r\n"turned\nround",91\r\n"x",y\r\n"x",5,6\r\n"",92')
    loaded = read_joke_catalog(spark, [first, second])
    want = [(i, t.replace('""', '"')) for i, t in enumerate(texts)] + [(91, "turned\nround"), (92, "")]
    assert sorted(map(tuple, loaded.rows.collect())) == want
    assert sorted((r.file_name, r.line) for r in loaded.rejects.collect()) == [("b.csv", '"x",5,6'), ("b.csv", "x,y")]


def test_other_headers_stop_the_load(spark, tmp_path):
    with pytest.raises(Exception, match="has other columns"):
        read_joke_catalog(spark, write(tmp_path / "a.csv", 'jokeId,text\n1,"x"\n')).rows.collect()


def test_files_are_read_once(spark, tmp_path):
    path = write(tmp_path / "a.csv", 'jokeId,jokeText\n1,"x"\ny,"a ""b"""\n')
    loaded = read_joke_catalog(spark, path)
    write(tmp_path / "a.csv", "jokeId,jokeText\n")
    assert [tuple(r) for r in loaded.rows.collect()] == [(1, "x")]
    assert [r.line for r in loaded.rejects.collect()] == ['y,"a ""b"""']


def test_report_ignores_layout_and_broken_records(spark, tmp_path):
    row = dict(zip(TRANSFER_NAMES, "1 30 PAYMENT 10.5 C1 60000 0 M1 0 0 0 0".split(), strict=True))
    rows = [row, row | {"type": '"CASH ""IN"",\nnow"', "amount": "1e3"}, row | {"type": "", "amount": ""}, row | {"type": '""'}]
    names, paths = TRANSFER_NAMES, []
    for i, part in enumerate((rows[:2], rows[2:])):
        names = names[5 * i:] + names[:5 * i]
        lines = [",".join(n.upper() if i else n for n in names), *(",".join(r[n] for n in names) for r in part),
                 ",".join((row | {"step": "1.5"})[n] for n in names), "1,2"]
        paths.append(write(tmp_path / f"{i}.csv", "\n".join(lines)))
    loaded = read_transfer_records(spark, paths)
    assert sorted((r.type or "null", r.amount or 0) for r in loaded.rows.collect()) == [
        ("CASH \"IN\",\nnow", 1000.0), ("PAYMENT", 10.5), ("null", 0), ("null", 10.5)]
    assert loaded.rows.where("type = ''").count() == 1
    report = ledger.transfer_question_report_from_csv(spark, paths, f"{tmp_path}/report", f"{tmp_path}/rejects")
    want = ledger.question_report(loaded.rows)
    assert canon(map(tuple, report.collect())) == canon(map(tuple, want.collect()))
    assert spark.read.parquet(f"{tmp_path}/rejects").count() == 4


@pytest.mark.parametrize("size", [1, 4, 7, 100])
def test_part_files_replace_earlier_ones(spark, tmp_path, size):
    folder = str(tmp_path / "parts")
    rows = [(p, o, o, o / 2, p) for p in (0, 1) for o in range(0, 20, 2)]
    ratings = spark.createDataFrame(rows, "partition int, offset long, user_id int, rating double, movie_id int").repartition(5)
    export_part_files(ratings, folder, ("partition", "offset"), rows_per_part=1)
    export_part_files(ratings, folder, ("partition", "offset"), rows_per_part=size)
    assert file_names(spark, folder) == sorted(f"data_part_{i}.txt" for i in range(-(-20 // size)))
    found = numbered_lines(spark, folder).orderBy("part", "line_no").collect()
    assert [tuple(r) for r in found] == [(i // size, i % size, *rows[i][2:]) for i in range(20)]
    assert read_part_files(spark, folder).rows.count() == 20
    export_part_files(ratings.limit(0), folder, ("partition", "offset"))
    assert file_names(spark, folder) == []


@pytest.mark.parametrize("name", ["odd", "sf001"])
def test_exported_parts_match_sql(spark, request, name):
    folder = request.getfixturevalue(name)
    assert_same(ingestion.rating_part_files_export_job(spark, folder), folder, ingestion.RATING_PART_FILES_EXPORT_SQL)
