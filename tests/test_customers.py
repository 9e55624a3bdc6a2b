from datetime import datetime

import numpy as np
import pytest

from marketlab.operators import customers as C
from marketlab.plans import customers
from marketlab.sources.tables import INVOICE_LINES, read_table
from tests.oracle import assert_same


def lines(spark, rows):
    """Made-up invoice lines: (customer, code, day, quantity, price)."""
    return spark.createDataFrame(
        [(f"{customer}-{day}", code, None, quantity, datetime(2011, 1, day, 12), price, customer, "France")
         for customer, code, day, quantity, price in rows], INVOICE_LINES)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_follow_ups_match_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert_same(customers.follow_up_purchases_job(spark, folder), folder, customers.FOLLOW_UP_PURCHASES_SQL)


def test_follow_ups_need_a_later_day(spark):
    rows = [(1, "a", 1, 1, 1.0), (1, "b", 1, 1, 1.0), (2, "a", 1, 1, 1.0), (2, "b", 3, 1, 1.0), (2, "c", 3, -1, 1.0)]
    assert [tuple(r) for r in C.follow_up_purchases(lines(spark, rows * 2)).collect()] == [("a", "b", 1, 0.5, 0.5)]
    assert C.follow_up_purchases(lines(spark, [])).count() == 0


def test_measures_net_cancellations(spark):
    rows = [(1, "a", 1, 2, 1.5), (1, "a", 2, -1, 1.5), (2, "a", 9, 1, 4.0), (2, "b", 9, 1, 1.0), (3, "a", 20, -1, 1.0)]
    assert sorted(tuple(r) for r in C.customer_measures(lines(spark, rows)).collect()) == [(1, 8, 1, 1.5), (2, 0, 1, 5.0)]


def test_every_customer_is_nearest_its_own_segment(spark, sf001):
    found = C.segment_customers(C.customer_measures(read_table(spark, sf001, "invoice_lines"))).toPandas()
    points = found[list(C.MEASURES)].to_numpy(float)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    label = found["segment"].to_numpy()
    assert sorted(set(label)) == [0, 1, 2]
    centres = np.stack([points[label == s].mean(axis=0) for s in range(3)])
    away = np.linalg.norm(points[:, None] - centres, axis=2)
    assert (away[np.arange(len(label)), label] <= away.min(axis=1) * 1.001).all()
    assert found.groupby("segment")["spend"].mean().is_monotonic_increasing


@pytest.mark.parametrize("different", [0, 1, 2, 3])
def test_few_different_customers(spark, different):
    rows = [(10 * i + copy, "a", 1, 1, 1.0 + i) for i in range(different) for copy in range(4)]
    segments = C.segment_customers(C.customer_measures(lines(spark, rows))).collect()
    assert {(r["spend"], r["segment"]) for r in segments} == {(1.0 + i, i) for i in range(different)}
