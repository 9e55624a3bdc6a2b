import pytest
from pyspark.sql import Row

from marketlab.operators import profiling, transfers as T
from marketlab.plans import ledger
from marketlab.sources.tables import MONEY_TRANSFERS
from tests.oracle import assert_same


def txn(spark, rows):
    """Small made-up ledgers: each dict fills some columns, the rest are null."""
    names = MONEY_TRANSFERS.fieldNames()
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, MONEY_TRANSFERS)


def values(df, col):
    return sorted(r[col] for r in df.collect())


def test_day_seven_literal_and_calendar(spark):
    df = txn(spark, [{"step": s, "name_orig": f"C{s}"} for s in (144, 145, 146, 168, 169)])
    assert values(T.senders_in_window(df), "name_orig") == ["C146", "C168"]
    assert values(T.senders_in_window(df, day=7), "name_orig") == ["C145", "C146", "C168"]


def test_days_15_to_21_literal_and_calendar(spark):
    df = txn(spark, [{"step": s, "name_orig": f"C{s}"} for s in (336, 337, 359, 360, 504, 505)])
    assert values(T.senders_in_period(df), "name_orig") == ["C360", "C504"]
    assert values(T.senders_in_period(df, days=(15, 21)), "name_orig") == \
        ["C337", "C359", "C360", "C504"]


def test_busiest_bucket_and_day(spark):
    df = txn(spark, [{"step": s} for s in (1, 25, 49, 50)])
    assert T.busiest_hour_of_cycle(df).collect() == [Row(bucket=2, total=3)]
    assert T.busiest_day(df).collect() == [Row(day=3, total=2)]


def test_busiest_tie_goes_to_lowest_bucket(spark):
    df = txn(spark, [{"step": s} for s in (5, 29, 3, 27)])
    assert T.busiest_hour_of_cycle(df).collect() == [Row(bucket=4, total=2)]


def test_large_outflow_uses_balance_change(spark):
    rows = [{"old_balance_orig": 49999.0, "new_balance_orig": 0.0, "amount": 1.0},
            {"old_balance_orig": 50000.0, "new_balance_orig": 0.0, "amount": 1.0},
            {"old_balance_orig": 60000.0, "new_balance_orig": 0.0, "amount": None},
            {"old_balance_orig": None, "new_balance_orig": 0.0, "amount": 5.0}]
    assert T.large_outflow_count(txn(spark, rows)).collect() == [Row(n=1)]


def test_largest_keeps_ties(spark):
    df = txn(spark, [{"txn_id": i, "amount": a} for i, a in enumerate([5.0, 9.0, 9.0, None])])
    assert values(T.largest_transactions(df), "txn_id") == [1, 2]


def test_largest_of_all_null_amounts_is_empty(spark):
    assert T.largest_transactions(txn(spark, [{"txn_id": 1}])).count() == 0


def test_type_counts_keep_null_group(spark):
    df = txn(spark, [{"type": "A"}, {"type": "A"}, {"type": None}])
    got = {r.type: r.total for r in T.transactions_by_type(df).collect()}
    assert got == {"A": 2, None: 0}


def test_fraud_totals_null_on_empty(spark):
    assert T.fraud_flag_totals(txn(spark, [])).collect() == [Row(fraud_total=None,
                                                                  flagged_total=None)]


def test_null_counts(spark):
    df = spark.createDataFrame([(1, None, float("nan")), (None, "", 2.0)], "A int, b string, c double")
    got = {r.column_name: r.null_count for r in profiling.null_counts(df).collect()}
    assert got == {"a": 1, "b": 1, "c": 0}


def test_question_report_has_all_questions(spark, sf001):
    got = {r.question for r in ledger.question_report(ledger.ledger(spark, sf001)).collect()}
    assert got == set(range(1, 11))


SQL_JOBS = [n[:-4].lower() for n in dir(ledger) if n.endswith("_SQL")]


@pytest.mark.parametrize("name", SQL_JOBS)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ledger_jobs_match_sql(spark, name, scale):
    from tests.conftest import data_root
    import os
    folder = os.path.join(data_root(), scale)
    job = getattr(ledger, f"{name}_job")
    assert_same(job(spark, folder), folder, getattr(ledger, f"{name.upper()}_SQL"))


def test_approx_senders_within_tolerance(spark, sf001):
    import duckdb
    import os
    approx = {r.day: r.senders for r in ledger.approx_senders_by_day_job(spark, sf001).collect()}
    exact = dict(duckdb.connect().execute(
        "SELECT CAST((step - 1) // 24 + 1 AS INT), count(DISTINCT name_orig) "
        f"FROM '{os.path.join(sf001, 'money_transfers.parquet')}' GROUP BY 1").fetchall())
    assert approx.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(approx[d] - n) <= max(0.05 * n, 2)


def test_report_of_empty_ledger(spark):
    got = sorted((r.question, r.value) for r in ledger.question_report(txn(spark, [])).collect())
    assert got == [(3, None), (4, None), (5, 0.0)]


@pytest.mark.parametrize("name", ["odd", "sf001"])
def test_cashed_out_transfers_match_sql(spark, request, name):
    folder = request.getfixturevalue(name)
    assert_same(ledger.transfers_cashed_out_job(spark, folder), folder, ledger.TRANSFERS_CASHED_OUT_SQL)


def test_cashed_out_window_ends_and_busy_account(spark):
    rows = [{"txn_id": 1, "type": "TRANSFER", "name_orig": "a", "name_dest": "x", "step": 10, "amount": 7.0, "is_fraud": 1},
            {"txn_id": 2, "type": "TRANSFER", "name_orig": "a", "name_dest": "x", "step": 9, "amount": None, "is_fraud": 0},
            {"txn_id": 3, "type": "TRANSFER", "name_orig": "a", "name_dest": None, "step": 9, "amount": 1.0, "is_fraud": 0},
            {"txn_id": 4, "type": "TRANSFER", "name_orig": "a", "name_dest": "y", "step": 10, "amount": 1.0, "is_fraud": 0},
            {"txn_id": 5, "type": "CASH_OUT", "name_orig": "y", "step": 35, "amount": 1.0, "is_fraud": 0}]
    rows += [{"txn_id": 100 + i, "type": "CASH_OUT", "name_orig": "x", "step": 34, "amount": None, "is_fraud": 0} for i in range(50)]
    found = T.transfers_cashed_out(txn(spark, rows + rows[:1])).collect()
    assert [tuple(r) for r in found] == [(1, "x", 7.0, 50, None, 34, 1)]
