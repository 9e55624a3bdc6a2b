"""Questions about a mobile-money ledger.

Each function takes the transfers table (columns as in
``marketlab.sources.tables.MONEY_TRANSFERS``) and returns a small DataFrame.
Rows count as they stand: a re-sent record counts each time, and text is
compared exactly.  Every aggregation is a partial (map-side) aggregate followed
by one shuffle of the grouped keys, so the work scales with the ledger while
the shuffle stays proportional to the number of groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from marketlab.functions.steps import day_bounds, day_of_step, hour_of_cycle
from marketlab.operators.components import connected_components


def transactions_by_type(txn: DataFrame) -> DataFrame:
    """Count of non-null ``type`` per type; the null type forms a group of 0."""
    return txn.groupBy("type").agg(F.count("type").alias("total"))


def largest_transactions(txn: DataFrame) -> DataFrame:
    """Every row whose amount equals the largest non-null amount (ties kept).

    The maximum is an uncorrelated scalar subquery: Spark evaluates it first
    and then filters the scan with the resulting literal.
    """
    return txn.sparkSession.sql(
        "SELECT * FROM {t} WHERE amount = (SELECT max(amount) FROM {t})", t=txn)


def fraud_flag_totals(txn: DataFrame) -> DataFrame:
    """Sum of ``is_fraud`` and of ``is_flagged_fraud`` (null on an empty table)."""
    return txn.agg(
        F.sum("is_fraud").cast("bigint").alias("fraud_total"),
        F.sum("is_flagged_fraud").cast("bigint").alias("flagged_total"),
    )


def large_outflow_count(txn: DataFrame, min_drop: float = 50000) -> DataFrame:
    """Number of rows with a non-null amount whose sender balance fell by at least ``min_drop``."""
    drop = F.col("old_balance_orig") - F.col("new_balance_orig")
    return (txn.where(F.col("amount").isNotNull() & (drop >= F.lit(min_drop)))
            .agg(F.count(F.lit(1)).alias("n")))


def senders_in_window(txn: DataFrame, after: int = 145, through: int = 168,
                      day: int | None = None) -> DataFrame:
    """Distinct senders with ``after < step <= through``.

    The defaults are the report's literal "day 7" window.  Passing
    ``day`` selects the calendar day instead (steps 24(d-1)+1 .. 24d).
    """
    if day is not None:
        first, last = day_bounds(day)
        after, through = first - 1, last
    step = F.col("step")
    return txn.where((step > after) & (step <= through)).select("name_orig").distinct()


def senders_in_period(txn: DataFrame, first: int = 360, last: int = 504,
                      days: tuple[int, int] | None = None) -> DataFrame:
    """Distinct senders with ``first <= step <= last`` (the report's days 15 to 21).

    ``days=(d1, d2)`` selects whole calendar days instead of literal steps.
    """
    if days is not None:
        first, last = day_bounds(days[0])[0], day_bounds(days[1])[1]
    return txn.where(F.col("step").between(first, last)).select("name_orig").distinct()


def recipients_with_balance_drop(txn: DataFrame) -> DataFrame:
    """Distinct recipients whose balance fell across a transfer."""
    fell = (F.col("new_balance_dest") - F.col("old_balance_dest")) < 0
    return txn.where(fell).select("name_dest").distinct()


def high_balance_senders(txn: DataFrame, above: float = 100000) -> DataFrame:
    """Distinct (sender, post-transfer balance) pairs with the balance strictly above ``above``."""
    return (txn.where(F.col("new_balance_orig") > F.lit(above))
            .select("name_orig", "new_balance_orig").distinct())


def _busiest(txn: DataFrame, bucket: Column, name: str, k: int) -> DataFrame:
    counts = txn.groupBy(bucket.alias(name)).agg(F.count(F.lit(1)).alias("total"))
    # orderBy + limit plans as TakeOrderedAndProject: a per-partition top-k, no full sort.
    return counts.orderBy(F.desc("total"), F.asc(name)).limit(k)


def busiest_hour_of_cycle(txn: DataFrame, k: int = 1) -> DataFrame:
    """The ``step % 24 + 1`` bucket with most rows and its count; lowest bucket wins ties."""
    return _busiest(txn, hour_of_cycle(F.col("step")), "bucket", k)


def busiest_day(txn: DataFrame, k: int = 1) -> DataFrame:
    """The calendar day with most rows and its count; lowest day wins ties."""
    return _busiest(txn, day_of_step(F.col("step")), "day", k)


def fraud_share_by_type(txn: DataFrame) -> DataFrame:
    """Per type: rows, fraud labels and their ratio."""
    return (txn.groupBy("type")
            .agg(F.count(F.lit(1)).alias("transfers"),
                 F.sum("is_fraud").cast("bigint").alias("frauds"))
            .withColumn("fraud_share", F.col("frauds") / F.col("transfers")))


def fraud_by_hour_of_cycle(txn: DataFrame) -> DataFrame:
    """Per ``step % 24 + 1`` bucket: rows, fraud labels and their ratio."""
    return (txn.groupBy(hour_of_cycle(F.col("step")).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("transfers"),
                 F.sum("is_fraud").cast("bigint").alias("frauds"))
            .withColumn("fraud_share", F.col("frauds") / F.col("transfers")))


def transfer_volume_by_day(txn: DataFrame) -> DataFrame:
    """Per calendar day: rows, sum of non-null amounts and fraud labels."""
    return (txn.groupBy(day_of_step(F.col("step")).alias("day"))
            .agg(F.count(F.lit(1)).alias("transfers"),
                 F.sum("amount").alias("amount_total"),
                 F.sum("is_fraud").cast("bigint").alias("frauds")))


def approx_senders_by_day(txn: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct senders per calendar day.

    Each day keeps one fixed-size sketch (about 16 K registers at the default
    relative standard deviation of 1%), so memory does not grow with the ledger.
    """
    return (txn.groupBy(day_of_step(F.col("step")).alias("day"))
            .agg(F.approx_count_distinct("name_orig", rsd).cast("bigint").alias("senders")))


def distinct_amount_profiles(txn: DataFrame) -> DataFrame:
    """Distinct (type, amount, is_fraud) combinations, nulls included."""
    return txn.select("type", "amount", "is_fraud").distinct()


def one_per_transaction(txn: DataFrame) -> DataFrame:
    """One record of each transaction; re-sent records are whole copies."""
    return txn.dropDuplicates(["txn_id"])


def transfers_cashed_out(txn: DataFrame, window: int = 24) -> DataFrame:
    """Transfers whose recipient takes cash out within ``window`` steps.

    Cash-outs in the transfer's own step count, as the order within a step is unknown.
    Both sides are first summed up per account and step, so that a window over an
    account has a row for each step and not for each transaction, however busy it is.
    No transfer is paired with single cash-outs.
    """
    records = one_per_transaction(txn)
    sent = records.where((F.col("type") == "TRANSFER") & F.col("name_dest").isNotNull())
    cash = records.where(F.col("type") == "CASH_OUT").groupBy(F.col("name_orig").alias("account"), "step").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"), F.first("step").alias("cash_step"))
    asked = sent.groupBy(F.col("name_dest").alias("account"), "step").agg(
        F.lit(0).cast("bigint").alias("n"), F.lit(None).cast("double").alias("amount"),
        F.lit(None).cast("int").alias("cash_step"))
    later = Window.partitionBy("account").orderBy("step").rangeBetween(0, window)
    # One row per account and step, so that a transfer finds a single one.
    steps = cash.unionByName(asked).groupBy("account", "step").agg(
        F.sum("n").alias("n"), F.sum("amount").alias("amount"), F.min("cash_step").alias("cash_step"))
    followed = steps.select(
        "account", "step", F.sum("n").over(later).alias("cash_outs"), F.sum("amount").over(later).alias("cashed_out"),
        F.min("cash_step").over(later).alias("first_step")).where("cash_outs > 0")
    return sent.select("txn_id", F.col("name_dest").alias("account"), "step", F.col("amount").alias("received"), "is_fraud") \
        .join(followed, ["account", "step"]) \
        .select("txn_id", "account", "received", "cash_outs", "cashed_out", "first_step", "is_fraud")


def linked_account_groups(txn: DataFrame) -> DataFrame:
    """Accounts that transfers connect, directly or through others, whatever the direction.

    A group is named by its lowest account name.  ``transfers`` and ``frauds`` count each
    transaction of the group once.  An account that only sends to itself is a group of one.
    """
    links = one_per_transaction(txn.where((F.col("type") == "TRANSFER") & F.col("name_dest").isNotNull())) \
        .select("name_orig", "name_dest", "is_fraud").checkpoint()
    linked = connected_components(links, "name_orig", "name_dest") \
        .select(F.col("node").alias("account"), F.col("component").alias("group_id"))
    alone = links.where("name_orig = name_dest").select(F.col("name_orig").alias("account")).distinct() \
        .join(linked, "account", "left_anti").withColumn("group_id", F.col("account"))
    members = linked.unionByName(alone).checkpoint()
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("accounts"))
    activity = links.withColumnRenamed("name_orig", "account").join(members, "account").groupBy("group_id").agg(
        F.count(F.lit(1)).alias("transfers"), F.count_if(F.col("is_fraud") == 1).alias("frauds"))
    return members.join(sizes.join(activity, "group_id"), "group_id") \
        .select("account", "group_id", "accounts", "transfers", "frauds")


def transfer_history_features(txn: DataFrame, window: int = 24) -> DataFrame:
    """What the sender and the recipient of each transaction did before it.

    Only earlier steps count, as the order within a step is unknown; recent ones are at most
    ``window`` steps back.  Accounts are first summed up per step, so that a window over an
    account has a row for each step and not for each transaction, however busy it is.
    """
    records = one_per_transaction(txn).select("txn_id", "step", "amount", "name_orig", "name_dest").checkpoint()

    def per_step(account: str) -> DataFrame:
        return records.where(F.col(account).isNotNull()).groupBy(account, "step").agg(
            F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))

    def recent(account: str) -> WindowSpec:
        return Window.partitionBy(account).orderBy("step").rangeBetween(-window, -1)

    senders = per_step("name_orig").select(
        "name_orig", "step", F.sum("n").over(recent("name_orig")).alias("sent"),
        F.sum("total").over(recent("name_orig")).alias("sent_amount"),
        (F.col("step") - F.lag("step").over(Window.partitionBy("name_orig").orderBy("step"))).alias("steps_since_sent"))
    recipients = per_step("name_dest").select(
        "name_dest", "step", F.sum("n").over(recent("name_dest")).alias("received"))
    pairs = records.where("name_dest is not null").groupBy("name_orig", "name_dest") \
        .agg(F.min("step").alias("first_step"))
    known = F.col("name_dest").isNotNull()
    return records.join(senders, ["name_orig", "step"], "left").join(recipients, ["name_dest", "step"], "left") \
        .join(pairs, ["name_orig", "name_dest"], "left").select(
            "txn_id", F.coalesce("sent", F.lit(0)).alias("sent"), F.coalesce("sent_amount", F.lit(0.0)).alias("sent_amount"),
            "steps_since_sent", F.when(known, F.coalesce("received", F.lit(0))).alias("received"),
            F.when(known, F.col("first_step") < F.col("step")).alias("known_recipient"))
