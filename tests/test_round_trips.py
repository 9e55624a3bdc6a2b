"""Loads and services on small made-up inputs with awkward rows."""

import pytest
from pyspark.sql import functions as F

from marketlab.operators import baskets, clustering
from marketlab.operators.recommend import AlsSettings, Columns, fit
from marketlab.operators.sequence import fill_forward
from marketlab.session import new_output_dir
from marketlab.sources import delimited
from marketlab.sources.messages import decode_messages

HEADER = [source for source, _ in delimited.TRANSFER_EXPORT_COLUMNS]
# Made-up ledger fields in the export's order.
FIELDS = ["1", "2", '"PAYMENT"', "9.5", '"Smith, J"', "10.0", "0.5", "M1", "3.0", "4.0", "0", "0"]


def written(spark, name, *lines):
    folder = f"{new_output_dir(spark, 'tests')}/{name}"
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(folder)
    return folder


def test_csv_columns_are_found_by_name_and_quotes_are_read(spark):
    order = list(range(12))
    order[5], order[6] = 6, 5
    path = written(spark, "swapped", ",".join(HEADER[i].upper() for i in order),
                   ",".join(FIELDS[i] for i in order), '3,"short')
    loaded = delimited.read_transfers_csv(spark, path)
    row = loaded.rows.first()
    assert (row.old_balance_orig, row.new_balance_orig) == (10.0, 0.5)
    assert (row.type, row.name_orig) == ("PAYMENT", "Smith, J")
    assert loaded.rejects.count() == 1
    other = written(spark, "usual", ",".join(HEADER), ",".join(FIELDS))
    with pytest.raises(Exception, match="different orders"):
        delimited.read_transfers_csv(spark, [path, other]).rows.collect()


def test_only_a_json_string_alone_is_a_message(spark):
    # Made-up message values; only the first is well formed.
    values = ['"1,2.0,3\\n"', "'1,2.0,3'", '"1,2.0,3" x', '"1,2.0,3\n"', '"1,2.0,3" "1,2.0,3"', "1,2.0,3", "{}", ""]
    log = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset long, value string") \
        .withColumn("value", F.col("value").cast("binary"))
    decoded = decode_messages(log)
    assert [r.offset for r in decoded.rows.collect()] == [0]
    assert decoded.rejects.count() == len(values) - 1


def test_part_files_have_equal_row_counts(spark):
    rows = spark.range(25).select(F.lit(0).alias("partition"), (F.col("id") * 7).alias("offset"),
                                  F.col("id").cast("int").alias("user_id"), F.lit(3.0).alias("rating"),
                                  F.lit(1).alias("movie_id"))
    folder = f"{new_output_dir(spark, 'tests')}/parts"
    delimited.write_part_files(rows, folder, ("partition", "offset"), rows_per_part=10)
    read = delimited.read_part_files(spark, folder).rows
    assert {r.part: (r["n"], r["low"]) for r in read.groupBy("part").agg(
        F.count("*").alias("n"), F.min("user_id").alias("low")).collect()} == {0: (10, 0), 1: (10, 10), 2: (5, 20)}


def test_a_request_sent_twice_gets_the_same_suggestions(spark):
    rules = spark.createDataFrame([(["a", "b"], "c")], "antecedent array<string>, consequent string")
    once = spark.createDataFrame([("r", ["a", "b"])], "id string, items array<string>")
    assert baskets.suggest(once.union(once), rules, "id").collect() == baskets.suggest(once, rules, "id").collect() != []


def test_silhouette_of_many_clusters(spark):
    points = spark.range(3000).select((F.expr("id div 2") * 10.0 + F.col("id") % 2).alias("x"),
                                      F.expr("id div 2").alias("label"))
    assert clustering.silhouette(points, "x", "label").first()[0] == pytest.approx(0.99, abs=0.01)


def test_model_blocks_are_a_setting(spark):
    assert AlsSettings().blocks == 10
    ratings = spark.createDataFrame([(u, i, float(u * i % 5)) for u in range(20) for i in range(10)],
                                    "user_id int, item_id int, rating double")
    few = fit(ratings.coalesce(1), Columns()).userFactors.orderBy("id").collect()
    many = fit(ratings.repartition(7), Columns()).userFactors.orderBy("id").collect()
    assert [r.id for r in few] == [r.id for r in many]
    assert few[3].features == pytest.approx(many[3].features, rel=1e-3)


def test_rows_are_shuffled_once_for_a_forward_fill(spark):
    folder = f"{new_output_dir(spark, 'tests')}/lines"
    spark.range(5000).select(F.lit("f").alias("file"), "id", F.when(F.col("id") % 100 == 0, F.col("id")).alias("v"),
                             F.lit("text").alias("line")).write.parquet(folder)
    filled = fill_forward(spark.read.parquet(folder), "file", "id", "v", "last", bucket_size=500)
    assert filled.where("last != id div 100 * 100").count() == 0
    plan = filled._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    rows = [line for line in plan.splitlines() if "Scan parquet" in line and "line:string" in line]
    assert len(rows) == 1, (shuffles, plan)
