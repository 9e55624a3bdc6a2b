"""Jobs about the customers behind the invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlab.operators import customers as C
from marketlab.session import new_output_dir
from marketlab.sources.tables import read_table


def customer_cohort_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return C.cohort_retention(read_table(spark, folder, "invoice_lines"))


def follow_up_purchases_job(spark: SparkSession, folder: str) -> DataFrame:
    """What customers come back for, for follow-up offers."""
    return C.follow_up_purchases(read_table(spark, folder, "invoice_lines"))


def retail_customer_segments(lines: DataFrame, out_dir: str) -> DataFrame:
    """Three segments of customers; the profile of each segment goes to ``out_dir/profiles``."""
    segments = C.segment_customers(C.customer_measures(lines)).checkpoint()
    C.segment_profiles(segments).write.parquet(f"{out_dir}/profiles")
    return segments


def retail_customer_segments_job(spark: SparkSession, folder: str) -> DataFrame:
    return retail_customer_segments(read_table(spark, folder, "invoice_lines"),
                                    new_output_dir(spark, "retail_customer_segments"))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH b AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS m FROM invoice_lines
           WHERE customer_id IS NOT NULL AND quantity > 0),
c AS (SELECT customer_id, min(m) AS cohort_month FROM b GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_later,
       count(*) AS customers, any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS share
FROM b JOIN c USING (customer_id) JOIN s USING (cohort_month) GROUP BY 1, 2
"""

FOLLOW_UP_PURCHASES_SQL = """
WITH p AS (SELECT customer_id, stock_code, CAST(min(invoice_date) AS DATE) AS d1, CAST(max(invoice_date) AS DATE) AS d2
           FROM invoice_lines WHERE customer_id IS NOT NULL AND quantity > 0 GROUP BY ALL),
c AS (SELECT count(DISTINCT customer_id) AS n FROM p),
b AS (SELECT stock_code, count(*) AS buyers FROM p GROUP BY 1),
f AS (SELECT x.stock_code AS first_code, y.stock_code AS next_code, count(*) AS customers
      FROM p x JOIN p y ON y.customer_id = x.customer_id AND y.stock_code <> x.stock_code AND y.d2 > x.d1 GROUP BY ALL)
SELECT first_code, next_code, customers, customers / b1.buyers AS confidence,
       customers / b1.buyers / (b2.buyers / n) AS lift
FROM f JOIN b b1 ON b1.stock_code = first_code JOIN b b2 ON b2.stock_code = next_code, c
WHERE customers * 100 >= 2 * n AND customers * 100 >= 3 * b1.buyers
"""
