import random
from fractions import Fraction
from itertools import combinations

import numpy as np

from tests.llm.helpers import documents, words
from tradewind.llm.jaccard_join import bitmap_distance, full_bitmap, components, keep_one_per_group, signatures, similarity_groups


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def brute_force(rows, k, limit):
    sets = {}
    for i, text, _ in rows:
        w = words(lower(text))
        sets[i] = {tuple(w[j : j + k]) for j in range(max(1, len(w) - k + 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sets, 2):
        x, y = sets[a], sets[b]
        if x and y and len(x & y) >= limit * len(x | y):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {(i, len(s), find(i)) for i, s in sets.items()}


def collection(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghij") + rng.choice("klmnop") + rng.choice("qrstu") + rng.choice("vwxyz")
    passage = [word() for _ in range(40)]
    texts = [None, "", " \n", "One", "one", "ONE two", "one two", "É a b", "é a b", "same same same same same"]
    for _ in range(40):
        base = [word() for _ in range(rng.choice([4, 12, 60, 150]))] + (passage if rng.random() < 0.6 else [])
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [texts[-1]] * 3
    rng.shuffle(texts)
    return [(i + 7, t, "s") for i, t in enumerate(texts)]


def test_groups_equal_brute_force(spark):
    for seed, k, limit in ((1, 3, "0.9"), (2, 5, "0.8")):
        rows = collection(seed)
        got = {tuple(r) for r in similarity_groups(documents(spark, rows), k, limit).collect()}
        assert got == brute_force(rows, k, Fraction(limit))


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(4)
    universe = np.unique(rng.integers(1, 1 << 62, 4000).astype(np.uint64))
    for limit in (Fraction("0.8"), Fraction("0.9")):
        for _ in range(3000):
            size = int(rng.integers(1, 120))
            x = np.sort(rng.choice(universe, size, replace=False))
            # As many changes as the threshold allows, split between missing and added shingles.
            added = int(rng.integers(0, size))
            while added and size < limit * (size + added):
                added -= 1
            missing = int((1 - limit) * (size + added)) - added
            y = np.union1d(rng.choice(x, size - max(0, missing), replace=False), rng.choice(universe, added))
            both = len(np.intersect1d(x, y))
            if both < limit * len(np.union1d(x, y)):
                continue
            frequent = universe[rng.random(len(universe)) < rng.choice([0, 0.5, 0.9, 1])]
            assert len(np.intersect1d(signatures(x, frequent, limit), signatures(y, frequent, limit)))


def test_long_sets_share_signatures_only_if_similar():
    rng = np.random.default_rng(5)
    universe = np.unique(rng.integers(1, 1 << 62, 40_000).astype(np.uint64))
    none, limit = universe[:0], Fraction("0.9")
    for size in (1700, 1800, 1830, 1900, 2020, 2040, 5000):
        x = np.sort(rng.choice(universe, size, replace=False))
        shorter = np.sort(rng.choice(x, size - size // 10, replace=False))
        longer = np.union1d(x, universe[~np.isin(universe, x)][: size // 9])
        for y in (shorter, longer):
            assert len(np.intersect1d(signatures(x, none, limit), signatures(y, none, limit)))
    x, y = (np.sort(rng.choice(universe, 5000, replace=False)) for _ in range(2))
    assert len(np.intersect1d(x, y)) > 400 and len(np.intersect1d(signatures(x, none, limit), signatures(y, none, limit))) <= 5


def test_components_of_a_long_chain(spark):
    order = random.Random(0).sample(range(60), 60)
    links = spark.createDataFrame(list(zip(order, order[1:], strict=False)) + [(100, 101)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(1, 60)} | {(101, 100)}
    assert components(links.limit(0)).count() == 0


def test_one_document_stays_and_columns_are_kept(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = documents(spark, [(3, text, "a"), (2, text + " end", "b"), (5, None, "c"), (6, None, "c")], "1 as n").selectExpr("*", "2 as set_id", "3 as kept_id")
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 5, 6]
    assert keep_one_per_group(docs.limit(0)).count() == 0


def test_bitmaps_never_exceed_the_distance_of_the_sets():
    rng = np.random.default_rng(3)
    for n in (0, 1, 500, 1000, 5000):
        x = np.unique(rng.integers(0, 2**63, n, np.uint64))
        y = np.unique(np.concatenate([x[n // 10 :], rng.integers(0, 2**63, n // 3, np.uint64)]))
        assert bitmap_distance(full_bitmap(x), full_bitmap(y)) <= len(np.setxor1d(x, y))
    other = np.unique(rng.integers(0, 2**63, 5000, np.uint64))
    assert bitmap_distance(full_bitmap(x), full_bitmap(other)) > 0.2 * (len(x) + len(other))
