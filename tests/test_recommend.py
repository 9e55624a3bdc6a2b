import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlab.operators import recommend as rec
from marketlab.plans.movie_service import MovieFamily

COLS = rec.Columns(user="user_id", item="item_id", rating="rating")


@pytest.fixture(scope="module")
def planted(spark):
    """A dense rank-2 rating matrix with 20% of its cells held out."""
    rnd = np.random.default_rng(5)
    users, items = rnd.normal(size=(40, 2)), rnd.normal(size=(25, 2))
    rows = [(u, i, float(users[u] @ items[i]) + 3.0) for u in range(40) for i in range(25)]
    df = spark.createDataFrame(rows, "user_id int, item_id int, rating double")
    split = rec.split_train_test(df, COLS, seed=11)
    train = split.where("part = 'train'").drop("part").cache()
    test = split.where("part = 'test'").drop("part").cache()
    model = rec.fit(train, COLS, rec.AlsSettings(rank=4, max_iter=10, reg=0.01, seed=1))
    return train, test, model


def test_split_is_disjoint_repeatable_and_partition_free(spark, planted):
    train, test, _ = planted
    df = train.unionByName(test)
    a = rec.split_train_test(df.repartition(1), COLS, seed=11)
    b = rec.split_train_test(df.repartition(7), COLS, seed=11)
    assert a.exceptAll(b).count() == 0 and a.count() == df.count()


def test_holdout_beats_the_mean(planted):
    train, test, model = planted
    mean = train.agg(F.avg("rating")).first()[0]
    scored = rec.score(model, test)
    r = rec.rmse(scored, COLS).first()
    base = scored.agg(F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2))).first()[0]
    assert r.scored_rows > 0 and r.rmse < base


def _factors(model):
    u = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    v = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    return u, v


def test_prediction_is_dot_product_and_top_k_is_brute_force(spark, planted):
    _, test, model = planted
    u, v = _factors(model)
    for r in rec.score(model, test).limit(20).collect():
        assert r.prediction == pytest.approx(float(u[r.user_id] @ v[r.item_id]), rel=1e-4, abs=1e-4)
    top = rec.top_items(model, COLS, 5)
    for uid in (0, 7, 39):
        got = [r.item_id for r in top.where(F.col("user_id") == uid).orderBy("rank").collect()]
        scores = sorted(((-(u[uid] @ v[i]), i) for i in v))
        assert got == [i for _, i in scores[:5]]
    ranks = top.groupBy("user_id").agg(F.collect_list("rank").alias("r")).collect()
    assert all(sorted(x.r) == [1, 2, 3, 4, 5] for x in ranks)


def test_item_blocks_leave_the_model_as_it_is(planted):
    train, _, model = planted
    assert model.itemFactors.rdd.getNumPartitions() < model.userFactors.rdd.getNumPartitions()
    u, v = _factors(model)
    for blocks in (1, 10):
        other = rec.fit(train, COLS, rec.AlsSettings(rank=4, max_iter=10, reg=0.01, seed=1, item_blocks=blocks))
        for have, want in zip(_factors(other), (u, v)):
            assert have.keys() == want.keys()
            assert all(have[k] == pytest.approx(want[k], rel=1e-3, abs=1e-3) for k in want)


def test_scores_equal_transform_without_moving_rows_to_items(spark, planted):
    _, test, model = planted
    rows = test.union(spark.createDataFrame([(0, 999, 1.0), (999, 0, 1.0)], test.schema))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = []
        for limit in (64 << 20, 0):
            scored = rec.score(model, rows, limit)
            assert sorted(scored.collect()) == sorted(model.transform(rows).collect())
            plans.append(scored._jdf.queryExecution().executedPlan().toString())
        assert ["BroadcastHashJoin" in plan for plan in plans] == [True, False]
        assert "BroadcastHashJoin" in rec.score(model, rows)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    for pair in ((None, 1), (1.0, None), (1.5, 1)):
        with pytest.raises(Exception, match="ids must be whole numbers"):
            rec.score(model, spark.createDataFrame([pair], "user_id double, item_id int")).collect()


def test_unknown_ids_give_no_rows(spark, planted):
    _, _, model = planted
    users = spark.createDataFrame([(0,), (0,), (999,)], "user_id int")
    got = rec.top_items(model, COLS, 3, users)
    assert {r.user_id for r in got.collect()} == {0} and got.count() == 3
    pairs = spark.createDataFrame([(0, 1), (0, 1), (999, 1)], "user_id int, item_id int")
    assert rec.predict_pairs(model, pairs, COLS).count() == 1


def test_top_unrated_excludes_history(spark, planted):
    train, _, model = planted
    users = spark.createDataFrame([(u,) for u in range(40)] + [(999,)], "user_id int")
    got = rec.top_unrated(model, train, users, COLS, 4)
    assert got.join(train, ["user_id", "item_id"], "left_semi").count() == 0
    u, v = _factors(model)
    rated = {(r.user_id, r.item_id) for r in train.collect()}
    for uid in (3, 21):
        want = sorted((-(u[uid] @ v[i]), i) for i in v if (uid, i) not in rated)[:4]
        have = [r.item_id for r in got.where(F.col("user_id") == uid).orderBy("rank").collect()]
        assert have == [i for _, i in want]


def test_top_unrated_does_not_depend_on_blocks(spark, planted):
    train, _, model = planted
    users = spark.createDataFrame([(u,) for u in range(40)] * 2 + [(None,)], "user_id int")
    # One user has rated everything, an item that the model does not know included.
    every = train.select("user_id", "item_id").union(
        spark.createDataFrame([(7, i) for i in [*range(25), 500]], "user_id int, item_id int"))
    u, v = _factors(model)
    rated = {tuple(r) for r in every.collect()}
    for sizes in ({}, {"block_users": 9, "block_items": 4}):
        have = {}
        for r in rec.top_unrated(model, every, users, COLS, 5, **sizes).orderBy("user_id", "rank").collect():
            have.setdefault(r.user_id, []).append(r.item_id)
            assert r.score == pytest.approx(u[r.user_id] @ v[r.item_id], abs=1e-4)
        want = {uid: [i for _, i in sorted((-(u[uid] @ v[i]), i) for i in v if (uid, i) not in rated)[:5]] for uid in u}
        assert have == {uid: items for uid, items in want.items() if items}


def test_top_users_are_brute_force(spark, planted):
    _, _, model = planted
    u, v = _factors(model)
    some = spark.createDataFrame([(3,), (3,), (11,), (999,)], "item_id int")
    for items, asked in ((None, set(v)), (some, {3, 11})):
        have = {}
        for r in rec.top_users(model, COLS, 6, items).orderBy("item_id", "rank").collect():
            have.setdefault(r.item_id, []).append(r.user_id)
        assert have == {i: [uid for _, uid in sorted((-(u[uid] @ v[i]), uid) for uid in u)[:6]] for i in asked}


def test_append_keeps_everything_and_casts_by_name(spark):
    existing = spark.createDataFrame([(1, 1, 2.0)], "user_id int, item_id int, rating double")
    batch = spark.createDataFrame([(3.5, 1, 1)], "rating float, item_id bigint, user_id bigint")
    got = sorted(tuple(r) for r in rec.append_ratings(existing, batch, COLS).collect())
    assert got == [(1, 1, 2.0, "existing"), (1, 1, 3.5, "new")]


def test_family_refit_changes_only_one_slice(spark):
    rnd = np.random.default_rng(2)
    rows = [(int(u), float(rnd.integers(1, 6)), int(m)) for u in range(30) for m in range(12)
            if rnd.random() < 0.7]
    df = spark.createDataFrame([(0, i, *r) for i, r in enumerate(rows)],
                               "partition int, offset bigint, user_id int, rating double, movie_id int")
    from marketlab.plans.movie_service import with_first_slice
    sliced = with_first_slice(df, "partition", "offset", bucket_size=16)
    catalog = spark.createDataFrame([(m, 2000, f"M{m}") for m in range(12)],
                                    "movie_id int, year int, title string")
    fam = MovieFamily.build(sliced, catalog)
    sizes = [fam.ratings(s).count() for s in (0, 1, 2)]
    audience = fam.audience(1, spark.createDataFrame([(4,), (4,), (99,)], "movie_id int"), 3).orderBy("rank").collect()
    assert [(r.movie_id, r.title, r["rank"]) for r in audience] == [(4, "M4", n) for n in (1, 2, 3)]
    n = len(rows)
    assert sizes == [n // 3, 2 * n // 3, n]
    batch = spark.createDataFrame([(777, 1, 5.0), (777, 2, 4.0)], "user_id int, movie_id int, rating double")
    new = fam.add_ratings(1, batch)
    assert new.models[0] is fam.models[0] and new.models[2] is fam.models[2]
    assert new.ratings(1).count() == sizes[1] + 2
    assert new.top_movies(1, spark.createDataFrame([(777,)], "user_id int"), 3).count() == 3
    with pytest.raises(ValueError):
        fam.ratings(3)


def test_joke_boot_summary_matches_sql(spark):
    import os
    from marketlab.plans import joke_service
    from tests.conftest import data_root
    from tests.oracle import assert_same
    folder = os.path.join(data_root(), "odd")
    assert_same(joke_service.joke_service_boot_job(spark, folder), folder,
                joke_service.JOKE_SERVICE_BOOT_SQL)


def test_family_fits_unfitted_slices_on_first_use(spark):
    from marketlab.plans.movie_service import with_first_slice
    rows = [(0, i, u, float(1 + (u + m) % 5), m) for i, (u, m) in
            enumerate((u, m) for u in range(12) for m in range(8))]
    df = spark.createDataFrame(rows, "partition int, offset bigint, user_id int, rating double, movie_id int")
    catalog = spark.createDataFrame([(m, 1990, f"M{m}") for m in range(8)],
                                    "movie_id int, year int, title string")
    fam = MovieFamily.build(with_first_slice(df, "partition", "offset"), catalog, fit_now=())
    assert fam.models == {}
    assert fam.predict(2, df.select("user_id", "movie_id")).count() == 96
    assert set(fam.models) == {2}
