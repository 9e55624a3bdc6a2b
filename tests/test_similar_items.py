import numpy as np
import pytest

from marketlab.operators.similar_items import item_products, similar_items
from marketlab.plans import movie_service
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["odd", "sf001"])
def test_similar_movies_match_sql(spark, request, name):
    folder = request.getfixturevalue(name)
    assert_same(movie_service.similar_movies_job(spark, folder), folder, movie_service.SIMILAR_MOVIES_SQL)


def test_products_do_not_depend_on_blocks(spark):
    """One user rates everything, one item is rated by everybody, and most cells are empty."""
    random = np.random.default_rng(2)
    table = np.where(random.random((3000, 23)) < 0.05, random.integers(-3, 6, (3000, 23)), np.nan)
    table[0], table[:, 7] = 2, 1
    rows = [(int(u), int(i), float(table[u, i])) for u, i in np.argwhere(~np.isnan(table))]
    ratings = spark.createDataFrame(rows, "user int, item int, rating double")
    known, values = (~np.isnan(table)).astype(int), np.nan_to_num(table)
    dot, common = values.T @ values, known.T @ known
    want = {(a, b): (dot[a, b], common[a, b]) for a in range(23) for b in range(a + 1, 23) if common[a, b]}
    for sizes in ((512, 2_000_000), (5, 700)):
        found = {(min(r.a, r.b), max(r.a, r.b)): (r.dot, r.common) for r in item_products(ratings, *sizes).collect()}
        assert found == want


def test_repeats_zeros_and_ties(spark):
    rows = [(1, 1, 5.0), (1, 1, 3.0), (1, 2, 4.0), (1, 3, 4.0), (1, 4, 0.0), (2, 5, 1.0)]
    found = similar_items(spark.createDataFrame(rows, "u int, i int, r double"), "u", "i", "r", k=1).collect()
    assert sorted((r.i, r.rank, r.similar_id, round(r.similarity, 9), r.common_users) for r in found) == [
        (1, 1, 2, 1.0, 1), (2, 1, 1, 1.0, 1), (3, 1, 1, 1.0, 1)]
