import math

import numpy as np
from pyspark.sql import functions as F

from tradewind.llm.topk_search import build_index, nearest_neighbours, search, usable_vectors


def brute_force(rows, every, k):
    usable = {i: [math.floor(256 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for q in (i for i in usable if i % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v, strict=False)), i) for i, v in usable.items() if i != q)
        found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return found


def test_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(5, 12))
    vectors = centres[rng.integers(0, 5, 700)] + rng.normal(size=(700, 12)) * 0.2
    vectors[100:350] = vectors[100]  # many equal scores
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    rows[3:9] = [(3, None), (4, [None] * 12), (5, [math.inf] * 12), (6, [math.nan] * 12), (7, []), (8, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("id", F.lit(1))
    expected = brute_force(rows, 50, 5)
    assert {tuple(r) for r in nearest_neighbours(df, F.col("id") % 50 == 0).collect()} == expected
    usable = usable_vectors(df, "vec_id", "embedding", 256)
    small_blocks = search(build_index(usable, 60), usable.where("id % 50 = 0"), 5)
    assert {tuple(r) for r in small_blocks.collect()} == expected


def test_few_or_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [0.5, 0.0]), (1, [0.5, 0.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest_neighbours(df, F.col("id") == 0).collect()] == [(0, 1, 1, 256 * 128)]
    assert nearest_neighbours(df.limit(0), F.col("id") == 0).count() == 0
    assert nearest_neighbours(df.limit(1), F.col("id") == 0).count() == 0
