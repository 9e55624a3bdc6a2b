"""What retail customers do over time."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def purchases(lines: DataFrame) -> DataFrame:
    """Lines on which a known customer buys something; cancellations aren't purchases."""
    return lines.where(F.col("customer_id").isNotNull() & (F.col("quantity") > 0))


def stored_date(time: Column) -> Column:
    """The date as it was stored, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def cohort_retention(lines: DataFrame) -> DataFrame:
    """How many customers of each month's newcomers buy again, month by month.

    ``cohort_month`` is the month of a customer's first purchase and ``months_later`` the
    calendar months since.  Purchases are reduced to one row per customer and month while
    they are still on the task that read them, so a customer with very many is no burden.
    """
    months = purchases(lines).select("customer_id", F.trunc(stored_date(F.col("invoice_date")), "month").alias("month")).distinct()
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("months"))
    later = first.select("cohort_month", F.explode("months").alias("month")) \
        .withColumn("months_later", F.months_between("month", "cohort_month").cast("int"))
    counts = later.groupBy("cohort_month", "months_later").agg(F.count(F.lit(1)).alias("customers"))
    # All customers of a cohort buy in its first month.
    sizes = counts.where("months_later = 0").select("cohort_month", F.col("customers").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_later", "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("share"))


def follow_up_purchases(lines: DataFrame, min_support: float = 0.02, min_confidence: float = 0.03) -> DataFrame:
    """Pairs of codes of which customers buy the second on a later day than first buying the first.

    A customer follows ``first_code`` with ``next_code`` if the last day of the one is after
    the first day of the other, so two days per customer and code are enough.  Codes with too
    few buyers for any pair are left out before codes are paired.  What is left for one
    customer has at most (mean codes per customer) / ``min_support`` rows, however much they buy.
    """
    days = purchases(lines).groupBy("customer_id", "stock_code").agg(
        F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last")) \
        .select("customer_id", "stock_code", stored_date(F.col("first")).alias("first"),
                stored_date(F.col("last")).alias("last")).checkpoint()
    everyone = days.select("customer_id").distinct().count()
    buyers = days.groupBy("stock_code").agg(F.count(F.lit(1)).alias("buyers")) \
        .where(F.col("buyers") / everyone >= min_support) if everyone else \
        days.select("stock_code", F.lit(0).cast("long").alias("buyers"))
    # At most (mean codes per customer) / min_support codes are left.
    common = days.join(buyers, "stock_code", "left_semi")
    before = common.select("customer_id", F.col("stock_code").alias("first_code"), "first")
    after = common.select("customer_id", F.col("stock_code").alias("next_code"), "last")
    followed = before.join(after, "customer_id").where("last > first and first_code != next_code") \
        .groupBy("first_code", "next_code").agg(F.count(F.lit(1)).alias("customers"))
    return followed.join(buyers.select(F.col("stock_code").alias("first_code"), "buyers"), "first_code") \
        .join(buyers.select(F.col("stock_code").alias("next_code"), F.col("buyers").alias("next_buyers")), "next_code") \
        .withColumn("confidence", F.col("customers") / F.col("buyers")) \
        .where((F.col("customers") / F.lit(everyone) >= min_support) & (F.col("confidence") >= min_confidence)) \
        .select("first_code", "next_code", "customers", "confidence",
                (F.col("confidence") / (F.col("next_buyers") / F.lit(everyone))).alias("lift"))


MEASURES = ("recency_days", "invoices", "spend")


def customer_measures(lines: DataFrame) -> DataFrame:
    """How recently, how often and for how much each customer with a purchase buys.

    ``recency_days`` counts back from the last purchase of all; ``spend`` nets cancellations.
    """
    bought = F.col("quantity") > 0
    customers = lines.where("customer_id is not null").groupBy("customer_id").agg(
        F.max(F.when(bought, F.col("invoice_date"))).alias("last"),
        F.count_distinct(F.when(bought, F.col("invoice_no"))).alias("invoices"),
        F.round(F.sum(F.col("quantity") * F.col("unit_price")), 2).alias("spend")) \
        .where("last is not null").withColumn("last", stored_date(F.col("last"))).checkpoint()
    newest = customers.agg(F.max("last")).first()[0]
    return customers.select("customer_id", F.date_diff(F.lit(newest).cast("date"), "last").alias("recency_days"),
                            "invoices", "spend")


def segment_customers(measures: DataFrame, k: int = 3, seed: int = 1) -> DataFrame:
    """Add ``segment``: k-means clusters of the scaled measures, numbered by ascending mean spend.

    Each measure has mean 0 and standard deviation 1 before clustering.  There are ``k``
    segments, or one for each different customer if these are fewer.  A start that leaves
    a cluster without customers is replaced by that of the next seed.
    """
    wanted = min(k, measures.select(*MEASURES).distinct().limit(k).count())
    if wanted == 0:
        return measures.withColumn("segment", F.lit(None).cast("int"))
    packed = VectorAssembler(inputCols=list(MEASURES), outputCol="_raw").transform(measures)
    scaled = StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True).fit(packed).transform(packed)
    if wanted == 1:
        return measures.withColumn("segment", F.lit(0))
    for attempt in range(seed, seed + 20):
        model = KMeans(k=wanted, seed=attempt, maxIter=300, tol=1e-6, featuresCol="_scaled",
                       predictionCol="_cluster").fit(scaled)
        clustered = model.transform(scaled)
        found = clustered.groupBy("_cluster").agg(F.avg("spend").alias("spend")).orderBy("spend", "_cluster").collect()
        if len(found) == wanted:
            break
    number = F.create_map(*[F.lit(x) for new, row in enumerate(found) for x in (row["_cluster"], new)])
    return clustered.select(*measures.columns, number[F.col("_cluster")].alias("segment"))


def segment_profiles(segments: DataFrame) -> DataFrame:
    """Customers and the mean of each measure, per segment."""
    return segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), *[F.avg(m).alias(m) for m in MEASURES])
