"""Exact percentiles agree with a brute-force sort on every size and tie pattern."""

import random

import numpy as np
import pytest

from tradewind.operators.quantiles import exact_percentiles

PROBABILITIES = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]


@pytest.mark.parametrize(
    "n,distinct,accuracy",
    [(1, 1, 20000), (2, 2, 20000), (7, 3, 20000), (400, 400, 50), (3000, 40, 20000), (60000, 60000, 100), (60000, 9, 100)],
)
def test_matches_sorted_values(spark, n, distinct, accuracy):
    rng = random.Random(n * 31 + distinct)
    rows = [("a", float(rng.randrange(distinct)) / 4) for _ in range(n)]
    rows += [("b", float(rng.gauss(0, 1000))) for _ in range(n // 2 + 1)] + [("b", None)]
    df = spark.createDataFrame(rows, "k string, x double").repartition(5)
    got = {(r.key, r.p): (r.value, r.n) for r in exact_percentiles(df, "k", "x", PROBABILITIES, accuracy).collect()}
    for key in ("a", "b"):
        xs = np.array([x for k, x in rows if k == key and x is not None])
        for p in PROBABILITIES:
            value, count = got[(key, p)]
            assert count == len(xs)
            assert value == pytest.approx(float(np.percentile(xs, p * 100)), rel=1e-12, abs=1e-9)


def test_keys_without_values_have_no_rows(spark):
    df = spark.createDataFrame([("a", None), ("b", 1.0)], "k string, x double")
    got = exact_percentiles(df, "k", "x", [0.5]).collect()
    assert [(r.key, r.value) for r in got] == [("b", 1.0)]
