"""Models measured on ratings and transfers made up for the test."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from marketlab.operators import recommend as rec
from marketlab.operators import tuning
from marketlab.operators.customers import cohort_retention
from marketlab.plans import customers, fraud_model, movie_service, raw_to_models
from marketlab.sources.tables import MONEY_TRANSFERS, read_table
from tests.oracle import assert_same

COLS = rec.Columns("u", "i", "r")


def auc(rows):
    frauds, others = (np.array([r.score for r in rows if r.is_fraud == k]) for k in (1, 0))
    return ((frauds[:, None] > others).sum() + 0.5 * (frauds[:, None] == others).sum()) / (len(frauds) * len(others))


def ledger_rows(spark, n=4000, frauds=True):
    """Thefts empty an account by a transfer; nulls and types that training never saw occur."""
    random, rows = np.random.default_rng(4), []
    for i in range(n):
        kind = random.choice(["PAYMENT", "TRANSFER", "CASH_OUT"])
        held, fraud = float(random.integers(1, 10_000)), int(frauds and kind == "TRANSFER" and random.random() < 0.1)
        amount = held if fraud else float(random.integers(0, int(held) + 1))
        late = i >= n // 2
        row = [i, 600 if late else 100, kind, amount, "C1", held, held - amount, "C2", 0.0, amount, fraud, 0]
        if i % 10 == 0 and not fraud:
            row[random.integers(2, 4)] = row[7] = row[8] = None
            row[2] = "NEW" if late and row[2] else row[2]
        rows.append(tuple(row))
    return spark.createDataFrame(rows + rows[:50], MONEY_TRANSFERS)


def test_fraud_is_learned_and_the_saved_model_scores_alike(spark, tmp_path):
    txn, out = ledger_rows(spark), str(tmp_path)
    scores = fraud_model.fraud_detection(txn, out).collect()
    assert len(scores) == 2000 and all(0 <= r.score <= 1 for r in scores)
    assert auc(scores) > 0.95
    loaded = fraud_model.FraudModel(PipelineModel.load(f"{out}/model"))
    again = {r.txn_id: r.score for r in loaded.score(txn.where("step > 504")).collect()}
    assert all(again[r.txn_id] == pytest.approx(r.score) for r in scores)
    quality = {r.detector: r for r in spark.read.parquet(f"{out}/quality").collect()}
    caught = sum(r.is_fraud for r in scores if r.score >= 0.5)
    assert quality["model"].recall == pytest.approx(caught / sum(r.is_fraud for r in scores))
    assert quality["flag"].precision is None and quality["flag"].recall == 0


def test_one_label_gives_one_score(spark, tmp_path):
    found = fraud_model.fraud_detection(ledger_rows(spark, 40, frauds=False), str(tmp_path))
    assert {r.score for r in found.collect()} == {0.0}


def test_fraud_on_the_ledger(spark, sf001):
    assert auc(fraud_model.fraud_detection_model_job(spark, sf001).collect()) > 0.7


def planted(spark, users=60, items=25):
    random = np.random.default_rng(1)
    truth = random.normal(size=(users, 2)) @ random.normal(size=(2, items)) + 3
    rows = [(u, i, float(truth[u, i])) for u in range(users) for i in range(items) if random.random() < 0.6]
    return spark.createDataFrame(rows + rows[:30] + [(999, 999, 1.0)], "u int, i int, r double")


def test_cross_validation_measures_rows_outside_their_fold(spark):
    ratings, base = planted(spark), rec.AlsSettings()
    found = tuning.cross_validate(ratings, COLS, base, ranks=(1, 2), regularisations=(0.01, 2.0)).collect()
    assert len(found) == 4 and len({r.scored_rows for r in found}) == 1 and found[0].scored_rows == ratings.count() - 1
    best = min(found, key=lambda r: r.rmse)
    assert [r.best for r in found].count(True) == 1 and best.best and best.regularisation == 0.01
    errors, rows = 0.0, 0
    dealt = ratings.withColumn("fold", tuning.fold_of(["u", "i", "r"], 3, base.seed))
    for fold in range(3):
        model = rec.fit(dealt.where(F.col("fold") != fold), COLS, rec.AlsSettings(rank=best.rank))
        scored = model.transform(dealt.where(F.col("fold") == fold)).collect()
        errors, rows = errors + sum((r.prediction - r.r) ** 2 for r in scored), rows + len(scored)
    assert (rows, (errors / rows) ** 0.5) == (best.scored_rows, pytest.approx(best.rmse, rel=1e-3))
    empty = tuning.cross_validate(ratings.limit(0), COLS, base, ranks=(1, 2), regularisations=(0.1, 0.2)).collect()
    assert [(r.rank, r.regularisation) for r in empty if r.best] == [(1, 0.2)] and empty[0].rmse is None


def test_slices_are_measured_on_the_same_rows(spark, sf001):
    found = movie_service.movie_slice_evaluation_job(spark, sf001).collect()
    ratings = movie_service.message_ratings(spark, sf001).count()
    assert [r.slice for r in found] == [0, 1, 2]
    assert len({(r.test_rows, r.scored_rows) for r in found}) == 1
    assert found[2].train_rows + found[2].test_rows == ratings
    assert [r.train_rows for r in found] == [found[2].train_rows * s // 3 for s in (1, 2, 3)]
    assert found[2].rmse < found[0].rmse
    nothing = movie_service.slice_evaluation(movie_service.message_ratings(spark, sf001).limit(0)).collect()
    assert [tuple(r) for r in nothing] == [(s, 0, 0, 0, None, None) for s in range(3)]


@pytest.mark.parametrize("name", ["odd", "sf001"])
def test_cohorts_match_sql(spark, request, name):
    folder = request.getfixturevalue(name)
    assert_same(customers.customer_cohort_retention_job(spark, folder), folder, customers.CUSTOMER_COHORT_RETENTION_SQL)


def test_cohorts_ignore_cancellations_and_time_zone(spark):
    lines = spark.sql("""select * from values (1L, 5, timestamp_micros(1293839999000000)), (1L, 5, timestamp_micros(1293840000000000)),
        (1L, -1, timestamp_micros(1300000000000000)), (null, 1, timestamp_micros(1293840000000000)) as t(customer_id, quantity, invoice_date)""")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        found = sorted((str(r.cohort_month), r.months_later, r.customers, r.share) for r in cohort_retention(lines).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == [("2010-12-01", 0, 1, 1.0), ("2010-12-01", 1, 1, 1.0)]


def test_stages_resume_where_they_stopped(spark, odd, tmp_path, monkeypatch):
    lines, titles = read_table(spark, odd, "rating_block_lines"), read_table(spark, odd, "movie_titles")
    monkeypatch.setattr(raw_to_models, "fit_saved", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        raw_to_models.raw_ratings_to_models(lines, titles, str(tmp_path), rows=100)
    monkeypatch.undo()
    monkeypatch.setattr(raw_to_models, "scan_block_lines", lambda *_: 1 / 0)
    family = raw_to_models.raw_ratings_to_models(lines, titles, str(tmp_path), rows=100)
    assert_same(family.summary(), odd, raw_to_models.RAW_RATINGS_TO_MODEL_FAMILY_SQL)
    assert len(family.models) == 3 and spark.read.parquet(f"{tmp_path}/rejects").columns == ["file_name", "line_no", "line"]


def test_no_ratings_give_no_models(spark, tmp_path):
    lines = spark.createDataFrame([("a", 0, "1:"), ("a", 1, "bad")], "file_name string, line_no long, line string")
    family = raw_to_models.raw_ratings_to_models(lines, spark.createDataFrame([("1,2000,x",)], "line string"), str(tmp_path))
    assert [tuple(r) for r in family.summary().collect()] == [(s, 0, 0, 0, 0) for s in range(3)] and not family.models
