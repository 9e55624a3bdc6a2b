import os

import pytest
from pyspark.sql import functions as F

from marketlab.operators import baskets as B
from marketlab.plans import basket_mining
from tests.conftest import data_root
from tests.oracle import assert_same


def baskets(spark, lists):
    return spark.createDataFrame([(str(i), l) for i, l in enumerate(lists)],
                                 "invoice_no string, items array<string>")


SMALL = [["a", "b"], ["a", "b"], ["a"], ["c"], []]


def test_itemsets_at_half_support(spark):
    mined = B.mine_itemsets(baskets(spark, SMALL), 0.5)
    assert [(r["items"], r.freq) for r in mined.itemsets.collect()] == [(["a"], 3)]


def test_rules_and_completion(spark):
    b = baskets(spark, SMALL)
    mined = B.mine_itemsets(b, 0.4)
    rules = B.rules_from_itemsets(mined.itemsets, mined.baskets, 0.5)
    got = {(tuple(r.antecedent), r.consequent): (round(r.confidence, 6), round(r.lift, 6))
           for r in rules.collect()}
    assert got == {(("b",), "a"): (1.0, round(5 / 3, 6)),
                   (("a",), "b"): (round(2 / 3, 6), round(5 / 3, 6))}
    done = {r.invoice_no: r.prediction for r in B.complete_baskets(b, rules).collect()}
    assert done["2"] == ["b"] and done["0"] == [] and done["4"] == []


def test_new_baskets_null_empty_unknown_give_nothing(spark):
    b = baskets(spark, SMALL)
    mined = B.mine_itemsets(b, 0.4)
    rules = B.rules_from_itemsets(mined.itemsets, mined.baskets, 0.5)
    lines = spark.createDataFrame([("1", "b", "B ONE"), ("2", "b", "b one "), ("3", "b", None)],
                                  "invoice_no string, stock_code string, description string")
    requests = spark.createDataFrame([("x", None), ("y", []), ("z", ["zz"]), ("w", ["a", "a"])],
                                     "basket_id string, codes array<string>")
    got = sorted((r.basket_id, r.suggestion, r.description or "")
                 for r in B.complete_new_baskets(requests, rules, lines).collect())
    assert got == [("w", "b", ""), ("w", "b", "B ONE"), ("w", "b", "b one ")]


def test_invoice_baskets_sorted_with_repeats(spark):
    lines = spark.createDataFrame([("1", "b"), ("1", "a"), ("1", "b"), ("2", None)],
                                  "invoice_no string, stock_code string")
    got = {r.invoice_no: (r["items"], r.distinct_items) for r in B.invoice_baskets(lines).collect()}
    assert got == {"1": (["a", "b", "b"], ["a", "b"]), "2": ([], [])}


def test_popular_codes_exact_counts(spark):
    lines = spark.createDataFrame([("1", "a"), ("1", "a"), ("2", "a"), ("2", "b"), ("3", None)],
                                  "invoice_no string, stock_code string")
    got = [(r.stock_code, r.est_invoices) for r in B.popular_codes(lines, 20).collect()]
    assert got == [("a", 2), ("b", 1)]


SQL_JOBS = ["invoice_baskets", "frequent_itemsets", "association_rules",
            "threshold_sweep_itemsets", "complete_baskets", "stock_code_descriptions"]


@pytest.mark.parametrize("name", SQL_JOBS)
def test_basket_jobs_match_sql(spark, name):
    folder = os.path.join(data_root(), "sf0.01")
    job = getattr(basket_mining, f"{name}_job")
    assert_same(job(spark, folder), folder, getattr(basket_mining, f"{name.upper()}_SQL"))


def test_report_writes_rules_of_three_settings(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    lines = basket_mining.invoice_lines(spark, folder)
    requests = spark.createDataFrame([("r1", ["x"])], "basket_id string, codes array<string>")
    out = str(tmp_path / "report")
    rules = basket_mining.basket_mining_report(lines, requests, out)
    assert {r.setting for r in rules.select("setting").distinct().collect()} <= {1, 2, 3}
    assert spark.read.parquet(f"{out}/itemsets").where(F.col("setting") == 3).count() > 0
