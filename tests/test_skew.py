"""Results stay exact when one key holds a large share of the rows."""

import random
from collections import Counter

from marketlab.operators import ratings as R
from marketlab.operators.baskets import popular_codes
from marketlab.operators.sequence import fill_forward


def test_trimming_with_a_hot_movie(spark):
    rnd = random.Random(11)
    # Made-up ratings: movie 1 holds a third of all rows.
    rows = [(rnd.randint(1, 60), 1 if i % 3 == 0 else rnd.randint(2, 40), float(rnd.randint(1, 5)))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "customer_id int, movie_id int, rating double").repartition(7)
    movies = Counter(m for _, m, _ in rows)
    customers = Counter(c for c, _, _ in rows)

    def quantile(counts):
        values = sorted(counts.values())
        pos = 0.8 * (len(values) - 1)
        lo = int(pos)
        hi = min(lo + 1, len(values) - 1)
        return round(values[lo] + (values[hi] - values[lo]) * (pos - lo))

    mt, ct = quantile(movies), quantile(customers)
    want = sorted(r for r in rows if movies[r[1]] >= mt and customers[r[0]] >= ct)
    got = sorted(tuple(r) for r in R.trim_sparse(df).collect())
    assert got == want


def test_fill_forward_with_one_huge_group(spark):
    rnd = random.Random(5)
    rows = [("big", p, rnd.choice([None] * 9 + [p])) for p in range(4000)]
    rows += [("small", p, p if p % 7 == 0 else None) for p in range(50)]
    df = spark.createDataFrame(rows, "g string, p bigint, v bigint").repartition(9)
    got = {(r.g, r.p): r.out for r in fill_forward(df, "g", "p", "v", "out", 128).collect()}
    last = {}
    for g, p, v in sorted(rows):
        last[g] = v if v is not None else last.get(g)
        assert got[(g, p)] == last[g]


def test_popular_codes_with_a_dominant_code(spark):
    # Made-up invoice lines: code "A" is on every invoice, often several times.
    rows = [(f"i{i}", "A") for i in range(500) for _ in range(3)]
    rows += [(f"i{i}", f"c{i % 25}") for i in range(500)]
    df = spark.createDataFrame(rows, "invoice_no string, stock_code string").repartition(5)
    got = {r.stock_code: r.est_invoices for r in popular_codes(df, 30).collect()}
    assert got["A"] == 500 and all(got[f"c{k}"] == 20 for k in range(25))
