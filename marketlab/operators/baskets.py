"""Market-basket analysis: baskets, frequent itemsets, association rules, completion.

A basket is the set of distinct stock codes of one invoice.  Frequent itemsets
come from Spark ML's parallel FP-growth; rules are then derived from the
itemset counts with joins, which keeps confidence, lift and support exact (they
are ratios of integer counts) and lets one fit at the loosest support serve
every stricter setting.  Completing baskets joins each basket's items with the
rules' antecedent items instead of shipping every rule to every row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound, in rows, for broadcasting exploded rule antecedents when
# completing baskets.  Beyond it the join shuffles (AQE splits skewed items).
RULE_BROADCAST_LIMIT = 200_000


def invoice_baskets(lines: DataFrame, key: str = "invoice_no", item: str = "stock_code") -> DataFrame:
    """One row per invoice: sorted codes with repeats, and the same without repeats.

    Null codes are skipped, so an invoice whose codes are all null gets empty
    arrays.  Sorting is by code text in byte order.
    """
    return (lines.groupBy(key)
            .agg(F.array_sort(F.collect_list(item)).alias("items"))
            .withColumn("distinct_items", F.array_distinct("items")))


def distinct_baskets(lines: DataFrame, key: str = "invoice_no", item: str = "stock_code") -> DataFrame:
    """One row per invoice with its sorted distinct codes (``collect_set`` dedups map-side)."""
    return lines.groupBy(key).agg(F.array_sort(F.collect_set(item)).alias("items"))


def min_count(min_support: float, baskets: int) -> int:
    """Smallest basket count that reaches ``min_support`` of ``baskets``."""
    return int(math.ceil(min_support * baskets))


@dataclass
class ItemsetMining:
    """Frequent itemsets at a support floor, with the basket total they refer to."""

    itemsets: DataFrame   # items array<string> (sorted), freq bigint
    baskets: int
    min_support: float

    def at_support(self, min_support: float) -> DataFrame:
        """Itemsets frequent at a support no lower than the one mined at."""
        if min_support < self.min_support:
            raise ValueError("cannot lower the support below the mined floor")
        return self.itemsets.where(F.col("freq") >= min_count(min_support, self.baskets))


def mine_itemsets(baskets: DataFrame, min_support: float, items_col: str = "items",
                  num_partitions: int | None = None) -> ItemsetMining:
    """Run FP-growth once and keep the itemsets at ``min_support``.

    ``baskets`` must hold distinct items per row (see :func:`distinct_baskets`).
    Empty baskets count towards the total.  The baskets are persisted while
    they are counted and mined, and the itemsets are checkpointed to the
    cluster's checkpoint folder: Spark ML's itemsets are otherwise recomputed,
    FP-tree and all, every time they are used.
    """
    cached = baskets.storageLevel.useMemory or baskets.storageLevel.useDisk
    if not cached:
        baskets = baskets.persist()
    try:
        n = baskets.count()
        fp = FPGrowth(itemsCol=items_col, minSupport=min_support, minConfidence=1.0)
        if num_partitions:
            fp = fp.setNumPartitions(num_partitions)
        model = fp.fit(baskets.select(items_col))
        itemsets = (model.freqItemsets
                    .select(F.array_sort("items").alias("items"),
                            F.col("freq").cast("bigint").alias("freq"))
                    .checkpoint(eager=True))
    finally:
        if not cached:
            baskets.unpersist()
    return ItemsetMining(itemsets, n, min_support)


def rules_from_itemsets(itemsets: DataFrame, baskets: int, min_confidence: float) -> DataFrame:
    """Single-consequent rules X -> y from a table of frequent itemsets.

    For every frequent Z with two or more items and every y in Z, X = Z - {y}.
    X and {y} are frequent whenever Z is, so their counts come from the same
    table by equi-joins on the sorted item arrays.
    """
    z = (itemsets.where(F.size("items") >= 2)
         .select(F.col("items").alias("z"), F.col("freq").alias("z_freq"),
                 F.explode("items").alias("consequent"))
         .withColumn("antecedent", F.array_except("z", F.array("consequent"))))
    x = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("x_freq"))
    y = (itemsets.where(F.size("items") == 1)
         .select(F.col("items")[0].alias("consequent"), F.col("freq").alias("y_freq")))
    n = F.lit(float(baskets))
    return (z.join(x, "antecedent").join(y, "consequent")
            .withColumn("confidence", F.col("z_freq") / F.col("x_freq"))
            .where(F.col("confidence") >= F.lit(min_confidence))
            .select("antecedent", "consequent", "confidence",
                    (F.col("confidence") / (F.col("y_freq") / n)).alias("lift"),
                    (F.col("z_freq") / n).alias("support")))


def association_rules(baskets: DataFrame, min_support: float = 0.02,
                      min_confidence: float = 0.03) -> DataFrame:
    mined = mine_itemsets(baskets, min_support)
    return rules_from_itemsets(mined.itemsets, mined.baskets, min_confidence)


def suggest(baskets: DataFrame, rules: DataFrame, key: str, items_col: str = "items") -> DataFrame:
    """(key, suggestion) for every rule whose antecedent lies inside the basket.

    Basket items are joined with rule antecedent items; a rule applies to a
    basket when all of its antecedent items matched.  Suggestions already in the
    basket are removed.  The exploded antecedents are broadcast when their row
    count is under :data:`RULE_BROADCAST_LIMIT`, so the basket side is not
    shuffled for the join and a hot item cannot skew it; above the limit the
    join shuffles and adaptive execution splits skewed items.
    """
    antecedent_items = rules.select("antecedent", "consequent",
                                    F.size("antecedent").alias("needed"),
                                    F.explode("antecedent").alias("item"))
    if antecedent_items.count() <= RULE_BROADCAST_LIMIT:
        antecedent_items = F.broadcast(antecedent_items)
    basket_items = (baskets.select(key, F.explode(F.array_distinct(items_col)).alias("item"))
                    .where(F.col("item").isNotNull()).distinct())
    matched = (basket_items.join(antecedent_items, "item")
               .groupBy(key, "antecedent", "consequent", "needed")
               .agg(F.count(F.lit(1)).alias("hits"))
               .where(F.col("hits") == F.col("needed")))
    suggestions = matched.select(key, F.col("consequent").alias("suggestion")).distinct()
    owned = basket_items.select(key, F.col("item").alias("suggestion"))
    return suggestions.join(owned, [key, "suggestion"], "left_anti")


def complete_baskets(baskets: DataFrame, rules: DataFrame, key: str = "invoice_no") -> DataFrame:
    """Every basket with its sorted distinct suggestions (empty when no rule applies)."""
    found = (suggest(baskets, rules, key)
             .groupBy(key).agg(F.array_sort(F.collect_list("suggestion")).alias("prediction")))
    return (baskets.select(key, "items").join(found, key, "left")
            .select(key, "items", F.coalesce("prediction", F.array().cast("array<string>"))
                    .alias("prediction")))


def code_descriptions(lines: DataFrame, codes: DataFrame, code_col: str = "stock_code") -> DataFrame:
    """Distinct (stock_code, description) pairs of the requested codes, sorted by code."""
    wanted = codes.select(F.col(code_col).alias("stock_code")).distinct()
    return (lines.select("stock_code", "description")
            .join(wanted, "stock_code", "left_semi")
            .distinct()
            .orderBy("stock_code", F.asc_nulls_first("description")))


def complete_new_baskets(requests: DataFrame, rules: DataFrame, lines: DataFrame) -> DataFrame:
    """Suggestions with every description the suggested code has in the invoice lines.

    ``requests`` has ``basket_id`` and ``codes`` (array of codes).  Null, empty
    or unknown baskets produce no rows.
    """
    found = suggest(requests.select("basket_id", F.col("codes").alias("items")), rules, "basket_id")
    described = (lines.select(F.col("stock_code").alias("suggestion"), "description")
                 .join(found.select("suggestion").distinct(), "suggestion", "left_semi")
                 .distinct())
    return found.join(described, "suggestion").select("basket_id", "suggestion", "description")


def popular_codes(lines: DataFrame, k: int = 20) -> DataFrame:
    """The k codes present in the most invoices, with their invoice counts.

    Counts are exact: (code, invoice) pairs are de-duplicated in a shuffle keyed
    by the pair (so no single code concentrates the work), then counted per code
    with a map-side partial count, and the top k is taken without a full sort.
    """
    pairs = lines.where(F.col("stock_code").isNotNull()).select("stock_code", "invoice_no").distinct()
    return (pairs.groupBy("stock_code").agg(F.count(F.lit(1)).alias("est_invoices"))
            .orderBy(F.desc("est_invoices"), "stock_code").limit(k))
