import os

import pytest
from pyspark.sql import functions as F
from marketlab.sources.delimited import read_part_files, read_ratings_positional, \
    read_transfers_csv
from marketlab.sources.messages import decode_messages, encode_rating_message


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_transfer_csv_header_any_case_and_rejects(spark, tmp_path):
    header = "TXN_ID,step,Type,amount,NAMEORIG,oldbalanceOrg,newbalanceOrig,nameDest," \
             "oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud\n"
    # Made-up ledger lines: two good rows (one with empty fields), a short line and a bad number.
    write(str(tmp_path / "a.csv"), header + "1,2,PAYMENT,10.5,C1,100,89.5,M2,0,0,0,0\n"
          "2,3,,,C2,0,0,,0,0,1,0\n")
    write(str(tmp_path / "b.csv"), header.lower() + "3,4,CASH_IN\n"
          "4,5,TRANSFER,abc,C1,1,0,C3,0,0,0,0\n")
    loaded = read_transfers_csv(spark, str(tmp_path))
    rows = sorted(tuple(r) for r in loaded.rows.collect())
    assert rows == [(1, 2, "PAYMENT", 10.5, "C1", 100.0, 89.5, "M2", 0.0, 0.0, 0, 0),
                    (2, 3, None, None, "C2", 0.0, 0.0, None, 0.0, 0.0, 1, 0)]
    assert loaded.rows.count() == 2
    assert sorted(r.line for r in loaded.rejects.collect()) == \
        ["3,4,CASH_IN", "4,5,TRANSFER,abc,C1,1,0,C3,0,0,0,0"]


def test_positional_load_other_delimiter(spark, tmp_path):
    write(str(tmp_path / "r.txt"), "10|3.0|1\n11|4|2\n12|x|3\n13|5\n")
    loaded = read_ratings_positional(spark, str(tmp_path), sep="|")
    assert sorted(tuple(r)[:3] for r in loaded.rows.collect()) == [(10, 3.0, 1), (11, 4.0, 2)]
    assert loaded.rejects.count() == 2


def test_part_files_stop_at_gap(spark, tmp_path):
    for n in (0, 1, 3):
        write(str(tmp_path / f"data_part_{n}.txt"), f"{n},1.0,{n}\n{n},2.0,{n}\n")
    rows = read_part_files(spark, str(tmp_path)).rows
    assert sorted(r.part for r in rows.collect()) == [0, 0, 1, 1]


def test_part_files_need_part_zero(spark, tmp_path):
    write(str(tmp_path / "data_part_1.txt"), "1,1.0,1\n")
    with pytest.raises(FileNotFoundError):
        read_part_files(spark, str(tmp_path))


def test_message_decoding(spark):
    values = [b'"Cust_Id,Rating,Movie_Id\\n"', b'"10,3.0,1\\n"', b'"11,4,2\\r\\n"', b"not json",
              b'""', b'"12,,3\\n"', b'" 13 , 5 , 4 \\n"', b'"14,1.0,2,9\\n"']
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)],
                               "partition int, offset bigint, value binary")
    decoded = decode_messages(df)
    got = sorted((r.offset, r.user_id, r.rating, r.movie_id, r.seq) for r in decoded.rows.collect())
    assert got == [(1, 10, 3.0, 1, 1), (2, 11, 4.0, 2, 2), (6, 13, 5.0, 4, 6)]
    assert decoded.rejects.count() == 5


def test_encode_then_decode_round_trip(spark):
    ratings = spark.createDataFrame([(10, 3.0, 1), (2000000000, 4.5, 17770)],
                                    "user_id int, rating double, movie_id int")
    messages = ratings.select(F.lit(0).alias("partition"),
                              F.monotonically_increasing_id().alias("offset"),
                              encode_rating_message().alias("value"))
    assert sorted(r.value for r in messages.collect())[0] == b'"10,3.0,1\\n"'
    back = decode_messages(messages).rows.select("user_id", "rating", "movie_id")
    assert back.exceptAll(ratings).count() == 0 and ratings.exceptAll(back).count() == 0


def test_block_files_from_disk_get_line_numbers(spark, tmp_path):
    from marketlab.sources.blocks import read_block_files
    # Made-up export files; the second has a carriage return and a blank line.
    write(str(tmp_path / "a.txt"), "1:\n10,3,2005-09-06\n11,5,2005-05-13\n")
    write(str(tmp_path / "b.txt"), "2:\r\n\n7,4,2005-10-19\n")
    got = sorted(tuple(r) for r in read_block_files(spark, str(tmp_path)).collect())
    assert got == [("a.txt", 0, "1:"), ("a.txt", 1, "10,3,2005-09-06"), ("a.txt", 2, "11,5,2005-05-13"),
                   ("b.txt", 0, "2:"), ("b.txt", 1, ""), ("b.txt", 2, "7,4,2005-10-19")]


def test_header_csv_with_and_without_schema(spark, tmp_path):
    from pyspark.sql import types as T
    from marketlab.sources.delimited import read_csv_with_header
    write(str(tmp_path / "r.csv"), "user_id,rating\n1,2.5\n2,x\n")
    schema = T.StructType([T.StructField("user_id", T.IntegerType()),
                           T.StructField("rating", T.DoubleType())])
    typed = read_csv_with_header(spark, str(tmp_path), schema)
    assert [tuple(r)[:2] for r in typed.rows.collect()] == [(1, 2.5)]
    assert typed.rejects.count() == 1
    inferred = read_csv_with_header(spark, str(tmp_path)).rows
    assert inferred.columns == ["user_id", "rating"] and inferred.count() == 2


def test_first_keys_and_rows(spark):
    from marketlab.operators.profiling import first_distinct_keys, first_rows
    df = spark.createDataFrame([(3, "c"), (1, "a"), (1, "b"), (2, "d")], "k int, v string")
    assert [r.k for r in first_distinct_keys(df, "k", 2).collect()] == [1, 2]
    assert [r.v for r in first_rows(df, ["k", "v"], 3).collect()] == ["a", "b", "d"]


def test_every_table_reads_with_its_declared_schema(spark):
    from marketlab.sources.tables import SCHEMAS, read_table
    from tests.conftest import data_root
    folder = os.path.join(data_root(), "sf0.001")
    for name, schema in SCHEMAS.items():
        df = read_table(spark, folder, name)
        assert df.schema == schema and df.count() > 0
        assert df.limit(5).collect()
