import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tradewind.llm.lexical_search import best_in_block, build_index, search, search_documents
from tradewind.llm.tables import beside_each

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, queries, k=10):
    """Score every document for every query; ``docs`` and ``queries`` hold (id, text)."""
    counted = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, length = len(counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    items = {}
    for item, text in queries:
        if item is not None:
            items.setdefault(item, set()).update(terms(text))
    for item, wanted in items.items():
        scored = []
        for doc, c in counted:
            m = 100 - 90 + 90 * c.total() * n // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in wanted if c[t]
            )
            if score > 0:
                scored.append((-score, doc))
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1))


def test_equals_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["É", "über", "x y", "漢字", "A1"]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: rng.choice([" ", "-", "\n"]).join(w.upper() if rng.random() < 0.2 else w for w in rng.choices(words, weights, k=n))
    docs = [(i, text(rng.choice([0, 1, 5, 40, 300]))) for i in range(900)]
    docs += [(1000, None), (1001, "..."), *((2000 + i, docs[5][1]) for i in range(40)), (5, docs[5][1]), (3000, "w0 " * 30_000)]
    queries = [(i, text(12)) for i in range(30)] + [(40, None), (41, "nowhere"), (None, "w1"), (3, "w7 w8"), (42, docs[5][1])]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(5).selectExpr("*", "1 as item_id", "2 as block")
    items = spark.createDataFrame(queries, "item_id long, text string").selectExpr("*", "3 as doc_id")
    got = sorted(map(tuple, search_documents(table, items).collect()))
    assert got == sorted(brute_force(docs, queries))
    assert search_documents(table.limit(0), items).count() == 0
    assert search(build_index(table), items.limit(0)).count() == 0


def test_lists_of_a_block_are_read_in_any_mix():
    """Short and long lists together, over several windows of documents."""
    rng = np.random.default_rng(2)
    ids = rng.permutation(10_000)
    for _ in range(40):
        lists, scores = [], np.zeros(len(ids), np.int64)
        for size in rng.choice([0, 3, 50, 400, 5000, 9000], rng.integers(1, 12)):
            docs = np.sort(rng.choice(len(ids), size, replace=False))
            gains = rng.integers(1, 4 if size > 1000 else 30, size)
            lists.append((docs, gains))
            scores[docs] += gains
        expected = np.lexsort((ids, -scores))[:10]
        expected = expected[scores[expected] > 0]
        best, found = best_in_block(lists, ids, 10)
        assert best.tolist() == expected.tolist() and found.tolist() == scores[expected].tolist()


def test_a_large_index_is_dealt_evenly(spark):
    """However many blocks there are, a task holds a few of them."""
    index = build_index(spark.range(80_000, numPartitions=2).selectExpr("id as doc_id", "'a' as text"))
    numbers = [r.block for r in index.select("block").collect()]
    assert len(set(numbers)) == len(numbers) == 6
    beside = beside_each(spark.range(300).toDF("block"), spark.range(2).toDF("pack"), 300)
    tasks = beside.groupBy(F.spark_partition_id()).agg(F.countDistinct("block").alias("blocks"), F.count("*").alias("rows")).collect()
    assert max(r.blocks for r in tasks) <= 8
    assert sum(r.rows for r in tasks) == 600
