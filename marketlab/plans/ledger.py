"""Ledger jobs: the ten standard ledger questions and the ledger profiles.

Every ``*_job(spark, folder)`` reads the ``money_transfers`` table of
``folder`` and returns the answer as a DataFrame.  The ``*_SQL`` constants state
the same answers in plain SQL over a view named ``money_transfers``; the tests
run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlab.functions.steps import hour_of_cycle
from marketlab.operators import profiling, transfers
from marketlab.session import new_output_dir
from marketlab.sources.csv_records import read_transfer_records
from marketlab.sources.delimited import keep_rejects
from marketlab.sources.tables import read_table

# Parameters of the ten standard ledger questions.
LARGE_OUTFLOW_MIN_DROP = 50000
DAY_SEVEN_AFTER, DAY_SEVEN_THROUGH = 145, 168
DAYS_15_TO_21_FIRST, DAYS_15_TO_21_LAST = 360, 504
HIGH_BALANCE_ABOVE = 100000


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "money_transfers")


def transactions_by_type_job(spark: SparkSession, folder: str) -> DataFrame:
    return transfers.transactions_by_type(ledger(spark, folder))


def largest_transactions_job(spark: SparkSession, folder: str) -> DataFrame:
    return transfers.largest_transactions(ledger(spark, folder))


def fraud_flag_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return transfers.fraud_flag_totals(ledger(spark, folder))


def large_outflow_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return transfers.large_outflow_count(ledger(spark, folder), LARGE_OUTFLOW_MIN_DROP)


def senders_on_day_seven_job(spark: SparkSession, folder: str) -> DataFrame:
    return transfers.senders_in_window(ledger(spark, folder), DAY_SEVEN_AFTER, DAY_SEVEN_THROUGH)


def recipients_with_balance_drop_job(spark: SparkSession, folder: str) -> DataFrame:
    return transfers.recipients_with_balance_drop(ledger(spark, folder))


def senders_in_days_15_to_21_job(spark: SparkSession, folder: str) -> DataFrame:
    return transfers.senders_in_period(ledger(spark, folder), DAYS_15_TO_21_FIRST,
                                       DAYS_15_TO_21_LAST)


def high_balance_senders_job(spark: SparkSession, folder: str) -> DataFrame:
    return transfers.high_balance_senders(ledger(spark, folder), HIGH_BALANCE_ABOVE)


def busiest_hour_of_cycle_job(spark: SparkSession, folder: str) -> DataFrame:
    return transfers.busiest_hour_of_cycle(ledger(spark, folder))


def busiest_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return transfers.busiest_day(ledger(spark, folder))


def fraud_share_by_type_job(spark: SparkSession, folder: str) -> DataFrame:
    return transfers.fraud_share_by_type(ledger(spark, folder))


def linked_account_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rings of accounts that send each other money, with their fraud labels."""
    return transfers.linked_account_groups(ledger(spark, folder))


def transfer_history_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Inputs of fraud models and alert rules: what both accounts did in the day before."""
    return transfers.transfer_history_features(ledger(spark, folder))


def fraud_by_hour_of_cycle_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud labels per position in the 24-step cycle: when in the day fraud happens."""
    return transfers.fraud_by_hour_of_cycle(ledger(spark, folder))


def transfer_volume_by_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return transfers.transfer_volume_by_day(ledger(spark, folder))


def approx_senders_by_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return transfers.approx_senders_by_day(ledger(spark, folder))


def distinct_amount_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return transfers.distinct_amount_profiles(ledger(spark, folder))


def transfer_null_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.null_counts(ledger(spark, folder))


def transfers_cashed_out_job(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers whose recipient takes cash out within a day."""
    return transfers.transfers_cashed_out(ledger(spark, folder))


def question_report(txn: DataFrame) -> DataFrame:
    """All ten answers of the ledger report as (question, label, value) rows.

    One scan answers nine questions: a grouping-sets aggregate groups every row
    once per question (type; cycle bucket; each flagged set of names; and the
    grand total for the sums and the count), so the ledger is read and
    shuffled once, with partial aggregation before the shuffle.  The small
    aggregate is checkpointed and each answer is read from it.  The rows with
    the largest amount come from a second scan whose filter, the maximum as a
    literal, is pushed into the parquet reader.
    """
    step, orig, dest = F.col("step"), F.col("name_orig"), F.col("name_dest")
    flags = {
        "f6": (step > DAY_SEVEN_AFTER) & (step <= DAY_SEVEN_THROUGH),
        "f8": (F.col("new_balance_dest") - F.col("old_balance_dest")) < 0,
        "f9": step.between(DAYS_15_TO_21_FIRST, DAYS_15_TO_21_LAST),
        "f10": F.col("new_balance_orig") > HIGH_BALANCE_ABOVE,
    }
    drop = F.col("old_balance_orig") - F.col("new_balance_orig")
    base = txn.select(
        "type", hour_of_cycle(step).alias("bucket"),
        *[F.coalesce(c, F.lit(False)).alias(k) for k, c in flags.items()],
        F.when(flags["f6"], orig).alias("n6"), F.when(flags["f8"], dest).alias("d8"),
        F.when(flags["f9"], orig).alias("n9"), F.when(flags["f10"], orig).alias("n10"),
        F.when(flags["f10"], F.col("new_balance_orig")).alias("b10"),
        "is_fraud", "is_flagged_fraud",
        (F.col("amount").isNotNull() & (drop >= LARGE_OUTFLOW_MIN_DROP)).alias("f5"))
    sets = [["type"], ["bucket"], ["f6", "n6"], ["f8", "d8"], ["f9", "n9"],
            ["f10", "n10", "b10"], []]
    keys = ["type", "bucket", "f6", "n6", "f8", "d8", "f9", "n9", "f10", "n10", "b10"]
    answers = (base.groupingSets(sets, *keys)
               .agg(F.count("type").alias("type_count"), F.count(F.lit(1)).alias("rows"),
                    F.sum("is_fraud").alias("frauds"), F.sum("is_flagged_fraud").alias("flagged"),
                    F.count_if("f5").alias("outflows"), F.grouping_id().alias("gid"),
                    *[F.grouping(k).alias(f"g_{k}") for k in ("type", "bucket", "f6", "f8",
                                                              "f9", "f10")])
               .checkpoint())

    def rows(q: int, df: DataFrame, label=None, value=None) -> DataFrame:
        return df.select(F.lit(q).cast("int").alias("question"),
                         (label if label is not None else F.lit(None)).cast("string").alias("label"),
                         (value if value is not None else F.lit(None)).cast("double").alias("value"))

    def of_set(key: str) -> DataFrame:
        return answers.where(F.col(f"g_{key}") == 0)

    # A global aggregate over the grand-total row always yields one row, so an
    # empty ledger still reports null sums and a zero count.
    total = (answers.where(F.col("gid") == (1 << len(keys)) - 1)
             .agg(F.max("frauds").alias("frauds"), F.max("flagged").alias("flagged"),
                  F.coalesce(F.max("outflows"), F.lit(0)).alias("outflows")))
    busiest = (of_set("bucket").orderBy(F.desc("rows"), F.asc("bucket")).limit(1))
    largest = transfers.largest_transactions(txn)
    parts = [
        rows(1, of_set("type"), F.col("type"), F.col("type_count")),
        rows(2, largest, F.col("txn_id"), F.col("amount")),
        rows(3, total, value=F.col("frauds")),
        rows(4, total, value=F.col("flagged")),
        rows(5, total, value=F.col("outflows")),
        rows(6, of_set("f6").where("f6"), F.col("n6")),
        rows(7, busiest, F.col("bucket"), F.col("rows")),
        rows(8, of_set("f8").where("f8"), F.col("d8")),
        rows(9, of_set("f9").where("f9"), F.col("n9")),
        rows(10, of_set("f10").where("f10"), F.col("n10"), F.col("b10")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def transfer_question_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Answer the ten questions and write them as one parquet report table.

    The returned DataFrame reads the written report back, so it reflects what
    was stored.
    """
    out = new_output_dir(spark, "transfer_question_report")
    question_report(ledger(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def transfer_question_report_from_csv(spark: SparkSession, paths: str | list[str],
                                      report_path: str, rejects_path: str) -> DataFrame:
    """The report end to end from a CSV export: load, answer, write report and rejects.

    The files can order and quote their columns differently; broken records change no answer.
    """
    question_report(keep_rejects(read_transfer_records(spark, paths), rejects_path)).write.mode("overwrite").parquet(report_path)
    return spark.read.parquet(report_path)


TRANSACTIONS_BY_TYPE_SQL = """
SELECT type, count(type) AS total FROM money_transfers GROUP BY type
"""

LARGEST_TRANSACTIONS_SQL = """
SELECT * FROM money_transfers WHERE amount = (SELECT max(amount) FROM money_transfers)
"""

FRAUD_FLAG_TOTALS_SQL = """
SELECT CAST(sum(is_fraud) AS BIGINT) AS fraud_total,
       CAST(sum(is_flagged_fraud) AS BIGINT) AS flagged_total
FROM money_transfers
"""

LARGE_OUTFLOW_COUNT_SQL = """
SELECT count(*) AS n FROM money_transfers
WHERE amount IS NOT NULL AND old_balance_orig - new_balance_orig >= 50000
"""

SENDERS_ON_DAY_SEVEN_SQL = """
SELECT DISTINCT name_orig FROM money_transfers WHERE step > 145 AND step <= 168
"""

RECIPIENTS_WITH_BALANCE_DROP_SQL = """
SELECT DISTINCT name_dest FROM money_transfers WHERE new_balance_dest - old_balance_dest < 0
"""

SENDERS_IN_DAYS_15_TO_21_SQL = """
SELECT DISTINCT name_orig FROM money_transfers WHERE step BETWEEN 360 AND 504
"""

HIGH_BALANCE_SENDERS_SQL = """
SELECT DISTINCT name_orig, new_balance_orig FROM money_transfers WHERE new_balance_orig > 100000
"""

BUSIEST_HOUR_OF_CYCLE_SQL = """
SELECT CAST(step % 24 + 1 AS INTEGER) AS bucket, count(*) AS total
FROM money_transfers GROUP BY 1 ORDER BY total DESC, bucket LIMIT 1
"""

BUSIEST_DAY_SQL = """
SELECT CAST((step - 1) // 24 + 1 AS INTEGER) AS day, count(*) AS total
FROM money_transfers GROUP BY 1 ORDER BY total DESC, day LIMIT 1
"""

FRAUD_SHARE_BY_TYPE_SQL = """
SELECT type, count(*) AS transfers, CAST(sum(is_fraud) AS BIGINT) AS frauds,
       sum(is_fraud) / count(*) AS fraud_share
FROM money_transfers GROUP BY type
"""

FRAUD_BY_HOUR_OF_CYCLE_SQL = """
SELECT CAST(step % 24 + 1 AS INTEGER) AS bucket, count(*) AS transfers,
       CAST(sum(is_fraud) AS BIGINT) AS frauds, sum(is_fraud) / count(*) AS fraud_share
FROM money_transfers GROUP BY 1
"""

TRANSFER_VOLUME_BY_DAY_SQL = """
SELECT CAST((step - 1) // 24 + 1 AS INTEGER) AS day, count(*) AS transfers,
       sum(amount) AS amount_total, CAST(sum(is_fraud) AS BIGINT) AS frauds
FROM money_transfers GROUP BY 1
"""

DISTINCT_AMOUNT_PROFILES_SQL = """
SELECT DISTINCT type, amount, is_fraud FROM money_transfers
"""

TRANSFER_NULL_COUNTS_SQL = """
SELECT column_name, null_count FROM (
  SELECT count(*) - count(txn_id) AS txn_id, count(*) - count(step) AS step,
         count(*) - count(type) AS type, count(*) - count(amount) AS amount,
         count(*) - count(name_orig) AS name_orig,
         count(*) - count(old_balance_orig) AS old_balance_orig,
         count(*) - count(new_balance_orig) AS new_balance_orig,
         count(*) - count(name_dest) AS name_dest,
         count(*) - count(old_balance_dest) AS old_balance_dest,
         count(*) - count(new_balance_dest) AS new_balance_dest,
         count(*) - count(is_fraud) AS is_fraud,
         count(*) - count(is_flagged_fraud) AS is_flagged_fraud
  FROM money_transfers
) UNPIVOT (null_count FOR column_name IN (txn_id, step, type, amount, name_orig,
  old_balance_orig, new_balance_orig, name_dest, old_balance_dest, new_balance_dest,
  is_fraud, is_flagged_fraud))
"""

TRANSFER_QUESTION_REPORT_SQL = """
SELECT 1 AS question, type AS label, CAST(count(type) AS DOUBLE) AS value
FROM money_transfers GROUP BY type
UNION ALL
SELECT 2, CAST(txn_id AS VARCHAR), amount FROM money_transfers
WHERE amount = (SELECT max(amount) FROM money_transfers)
UNION ALL
SELECT 3, NULL, CAST(sum(is_fraud) AS DOUBLE) FROM money_transfers
UNION ALL
SELECT 4, NULL, CAST(sum(is_flagged_fraud) AS DOUBLE) FROM money_transfers
UNION ALL
SELECT 5, NULL, CAST(count(*) AS DOUBLE) FROM money_transfers
WHERE amount IS NOT NULL AND old_balance_orig - new_balance_orig >= 50000
UNION ALL
SELECT DISTINCT 6, name_orig, CAST(NULL AS DOUBLE) FROM money_transfers
WHERE step > 145 AND step <= 168
UNION ALL
SELECT * FROM (SELECT 7, CAST(step % 24 + 1 AS VARCHAR), CAST(count(*) AS DOUBLE)
  FROM money_transfers GROUP BY step % 24 + 1
  ORDER BY count(*) DESC, step % 24 + 1 LIMIT 1)
UNION ALL
SELECT DISTINCT 8, name_dest, CAST(NULL AS DOUBLE) FROM money_transfers
WHERE new_balance_dest - old_balance_dest < 0
UNION ALL
SELECT DISTINCT 9, name_orig, CAST(NULL AS DOUBLE) FROM money_transfers
WHERE step BETWEEN 360 AND 504
UNION ALL
SELECT DISTINCT 10, name_orig, new_balance_orig FROM money_transfers
WHERE new_balance_orig > 100000
"""

TRANSFERS_CASHED_OUT_SQL = """
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM money_transfers)
SELECT a.txn_id, a.name_dest AS account, a.amount AS received, count(*) AS cash_outs,
       sum(b.amount) AS cashed_out, min(b.step) AS first_step, a.is_fraud
FROM t a JOIN t b ON b.type = 'CASH_OUT' AND b.name_orig = a.name_dest
                 AND b.step BETWEEN a.step AND a.step + 24
WHERE a.type = 'TRANSFER' GROUP BY ALL
"""

TRANSFER_HISTORY_FEATURES_SQL = """
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM money_transfers),
s AS (SELECT a.txn_id, count(b.txn_id) FILTER (WHERE b.step >= a.step - 24) AS sent,
             coalesce(sum(b.amount) FILTER (WHERE b.step >= a.step - 24), 0) AS sent_amount,
             a.step - max(b.step) AS steps_since_sent, coalesce(bool_or(b.name_dest = a.name_dest), false) AS known
      FROM t a LEFT JOIN t b ON b.name_orig = a.name_orig AND b.step < a.step GROUP BY a.txn_id, a.step),
r AS (SELECT a.txn_id, count(b.txn_id) AS received
      FROM t a LEFT JOIN t b ON b.name_dest = a.name_dest AND b.step < a.step AND b.step >= a.step - 24 GROUP BY 1)
SELECT txn_id, sent, sent_amount, steps_since_sent, CASE WHEN name_dest IS NOT NULL THEN received END,
       CASE WHEN name_dest IS NOT NULL THEN known END
FROM t JOIN s USING (txn_id) JOIN r USING (txn_id)
"""
