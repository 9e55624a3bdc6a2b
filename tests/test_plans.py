"""Physical-plan properties the jobs rely on to scale."""

import os

from marketlab.operators import baskets as B
from marketlab.plans import ledger, rating_preparation
from tests.conftest import data_root


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def folder():
    return os.path.join(data_root(), "sf0.01")


def test_step_window_is_pushed_into_the_scan_and_pruned(spark):
    text = plan(ledger.senders_on_day_seven_job(spark, folder()))
    assert "PushedFilters: [IsNotNull(step), GreaterThan(step,145), LessThanOrEqual(step,168)]" in text
    assert "ReadSchema: struct<step:int,name_orig:string>" in text


def test_report_reads_the_ledger_in_one_grouped_pass(spark):
    df = ledger.question_report(ledger.ledger(spark, folder()))
    text = plan(df)
    # The grouped answers come from a checkpoint: no per-question shuffle of
    # names is left, and the only ledger scans are the largest-amount lookup and
    # its maximum (the plan text prints that subquery twice).
    assert "hashpartitioning(name_orig" not in text
    assert "hashpartitioning(type" not in text
    assert text.count("FileScan parquet") <= 3


def test_rule_antecedents_are_broadcast(spark):
    lines = rating_preparation.read_table(spark, folder(), "invoice_lines")
    baskets = B.distinct_baskets(lines)
    mined = B.mine_itemsets(baskets, 0.02)
    rules = B.rules_from_itemsets(mined.itemsets, mined.baskets, 0.03)
    text = plan(B.suggest(baskets, rules, "invoice_no"))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_block_assignment_has_no_whole_input_single_partition_step(spark):
    df = rating_preparation.block_ratings_by_marker_job(spark, folder())
    df.write.format("noop").mode("overwrite").save()
    text = plan(df)
    # Windows run per (file, bucket): the big shuffle is keyed by both.
    assert "hashpartitioning(file_name" in text and "_bucket" in text
