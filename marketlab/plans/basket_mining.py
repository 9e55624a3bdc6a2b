"""Basket jobs: frequent itemsets and association rules over the invoice lines.

Baskets are the distinct stock codes of each invoice (cancellations included,
codes compared exactly).  The three standard (support, confidence) settings
are mined with a single FP-growth run at the loosest support; stricter
settings are filters on the same itemset counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlab.operators import baskets as B
from marketlab.session import new_output_dir
from marketlab.sources.tables import read_table

# The standard (support, confidence) settings, numbered 1 to 3.
SETTINGS = {1: (0.05, 0.08), 2: (0.04, 0.06), 3: (0.02, 0.03)}
DEFAULT_SUPPORT, DEFAULT_CONFIDENCE = SETTINGS[3]


def invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "invoice_lines")


def mine(lines: DataFrame, min_support: float = DEFAULT_SUPPORT) -> B.ItemsetMining:
    return B.mine_itemsets(B.distinct_baskets(lines), min_support)


def invoice_baskets_job(spark: SparkSession, folder: str) -> DataFrame:
    return B.invoice_baskets(invoice_lines(spark, folder))


def frequent_itemsets_job(spark: SparkSession, folder: str) -> DataFrame:
    return mine(invoice_lines(spark, folder)).itemsets


def association_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    mined = mine(invoice_lines(spark, folder))
    return B.rules_from_itemsets(mined.itemsets, mined.baskets, DEFAULT_CONFIDENCE)


def sweep_itemsets(mined: B.ItemsetMining) -> DataFrame:
    """Itemsets of every setting, from one mining run at the loosest support."""
    return reduce(DataFrame.unionByName, [
        mined.at_support(s).select(F.lit(k).alias("setting"), "items", "freq")
        for k, (s, _) in SETTINGS.items()])


def sweep_rules(mined: B.ItemsetMining) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        B.rules_from_itemsets(mined.at_support(s), mined.baskets, c)
        .select(F.lit(k).alias("setting"), "*")
        for k, (s, c) in SETTINGS.items()])


def threshold_sweep_itemsets_job(spark: SparkSession, folder: str) -> DataFrame:
    return sweep_itemsets(mine(invoice_lines(spark, folder)))


def complete_baskets_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = invoice_lines(spark, folder)
    baskets = B.distinct_baskets(lines)
    mined = B.mine_itemsets(baskets, DEFAULT_SUPPORT)
    rules = B.rules_from_itemsets(mined.itemsets, mined.baskets, DEFAULT_CONFIDENCE)
    return B.complete_baskets(baskets, rules)


def stock_code_descriptions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Labels for every code the default rules can suggest, sorted by code."""
    lines = invoice_lines(spark, folder)
    mined = mine(lines)
    rules = B.rules_from_itemsets(mined.itemsets, mined.baskets, DEFAULT_CONFIDENCE)
    codes = rules.select(F.col("consequent").alias("stock_code"))
    return B.code_descriptions(lines, codes)


def approx_popular_stock_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    return B.popular_codes(invoice_lines(spark, folder), 20)


def basket_mining_report(lines: DataFrame, requests: DataFrame, out_dir: str) -> DataFrame:
    """The basket analysis end to end.

    Writes the itemsets of every setting to ``out_dir/itemsets`` (partitioned by
    setting) and the completed request baskets, with descriptions, to
    ``out_dir/completions``; returns the rules of every setting as written to
    ``out_dir/rules``.  ``requests`` has ``basket_id`` and ``codes``.
    """
    spark = lines.sparkSession
    mined = mine(lines)
    sweep_itemsets(mined).write.mode("overwrite").partitionBy("setting").parquet(f"{out_dir}/itemsets")
    rules = sweep_rules(mined)
    rules.write.mode("overwrite").parquet(f"{out_dir}/rules")
    stored = spark.read.parquet(f"{out_dir}/rules")
    default_rules = stored.where(F.col("setting") == 3).drop("setting")
    (B.complete_new_baskets(requests, default_rules, lines)
     .write.mode("overwrite").parquet(f"{out_dir}/completions"))
    return stored


def basket_mining_report_job(spark: SparkSession, folder: str, requests: DataFrame) -> DataFrame:
    return basket_mining_report(invoice_lines(spark, folder), requests,
                                new_output_dir(spark, "basket_mining_report"))


def _itemset_levels(support: float, depth: int = 7) -> str:
    """SQL text of level-wise itemset counting to ``depth`` items (used by the oracles)."""
    ctes = [
        "p AS (SELECT DISTINCT invoice_no AS b, stock_code AS i FROM invoice_lines "
        "WHERE stock_code IS NOT NULL)",
        "nb AS (SELECT count(DISTINCT invoice_no) AS n FROM invoice_lines)",
        f"mc AS (SELECT ceil({support} * n) AS m FROM nb)",
        "t1 AS (SELECT b, [i] AS items FROM p)",
        "f1 AS (SELECT items, count(*) AS freq FROM t1 GROUP BY items "
        "HAVING count(*) >= (SELECT m FROM mc))",
    ]
    for k in range(2, depth + 1):
        ctes.append(
            f"t{k} AS (SELECT t.b, list_append(t.items, p.i) AS items FROM t{k-1} t "
            f"JOIN f{k-1} USING (items) JOIN p ON p.b = t.b AND p.i > t.items[-1])")
        ctes.append(
            f"f{k} AS (SELECT items, count(*) AS freq FROM t{k} GROUP BY items "
            f"HAVING count(*) >= (SELECT m FROM mc))")
    union = " UNION ALL ".join(f"SELECT items, freq FROM f{k}" for k in range(1, depth + 1))
    return "WITH " + ",\n".join(ctes) + f",\nf AS ({union})\n"


def _rules_sql(support: float, confidence: float) -> str:
    return _itemset_levels(support) + f"""
, z AS (SELECT items AS z, freq AS zf, unnest(items) AS y FROM f WHERE len(items) >= 2)
SELECT list_filter(z, lambda x: x <> y) AS antecedent, y AS consequent,
       zf / fx.freq AS confidence, (zf / fx.freq) / (fy.freq / (SELECT n FROM nb)) AS lift,
       zf / (SELECT n FROM nb) AS support
FROM z JOIN f fx ON fx.items = list_filter(z, lambda x: x <> y) JOIN f fy ON fy.items = [y]
WHERE zf / fx.freq >= {confidence}
"""


INVOICE_BASKETS_SQL = """
SELECT invoice_no,
       coalesce(list_sort(list(stock_code) FILTER (WHERE stock_code IS NOT NULL)), []) AS items,
       coalesce(list_sort(list(DISTINCT stock_code) FILTER (WHERE stock_code IS NOT NULL)), [])
         AS distinct_items
FROM invoice_lines GROUP BY invoice_no
"""

FREQUENT_ITEMSETS_SQL = _itemset_levels(0.02) + "SELECT items, freq FROM f"

ASSOCIATION_RULES_SQL = _rules_sql(0.02, 0.03)

THRESHOLD_SWEEP_ITEMSETS_SQL = (_itemset_levels(0.02) + """
SELECT s.setting, f.items, f.freq FROM f
JOIN (VALUES (1, 0.05), (2, 0.04), (3, 0.02)) s(setting, support)
  ON f.freq >= ceil(s.support * (SELECT n FROM nb))
""")

COMPLETE_BASKETS_SQL = f"""
WITH r AS ({_rules_sql(0.02, 0.03)}),
bk AS (SELECT invoice_no,
  coalesce(list_sort(list(DISTINCT stock_code) FILTER (WHERE stock_code IS NOT NULL)), [])
    AS items
  FROM invoice_lines GROUP BY invoice_no),
s AS (SELECT DISTINCT bk.invoice_no, r.consequent FROM bk JOIN r
      ON list_has_all(bk.items, r.antecedent) AND NOT list_contains(bk.items, r.consequent))
SELECT bk.invoice_no, bk.items,
       coalesce((SELECT list_sort(list(s.consequent)) FROM s WHERE s.invoice_no = bk.invoice_no),
                []) AS prediction
FROM bk
"""

STOCK_CODE_DESCRIPTIONS_SQL = f"""
WITH r AS ({_rules_sql(0.02, 0.03)})
SELECT DISTINCT stock_code, description FROM invoice_lines
WHERE stock_code IN (SELECT consequent FROM r)
"""

BASKET_MINING_REPORT_SQL = " UNION ALL ".join(
    f"SELECT {k} AS setting, * FROM ({_rules_sql(s, c)})" for k, (s, c) in SETTINGS.items())
