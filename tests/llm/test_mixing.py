import math

import pytest

from tests.llm.helpers import documents, words
from tradewind.llm.mixing import mix_documents, mix_report, share_targets, take_mix


def test_targets_are_capped_and_reshared():
    assert share_targets([100, 100, 100], (1,), 1.5, 2.0) == [150, 150, 150]
    targets = share_targets([10, 500, 490], (5, 2, 1), 1.5, 2.0)
    assert targets[0] == 20
    assert targets[1] == pytest.approx(1480 * 2 / 3) and targets[2] == pytest.approx(1480 / 3)
    assert share_targets([], (5, 2, 1), 1.5, 2.0) == [] and share_targets([0, 0], (5,), 1.5, 2.0) == [0, 0]


def test_taken_words_meet_targets(spark):
    rows = [(i, "w " * (1 + i * 37 % 211), None if i % 10 == 0 else "abc"[i % 3]) for i in range(3000)]
    docs = documents(spark, rows)
    got = mix_report(docs).collect()
    size = {i: len(words(t)) for i, t, _ in rows}
    source = {i: s for i, _, s in rows}
    assert sorted(r.doc_id for r in got) == sorted(size)
    assert all(r.size == size[r.doc_id] and r.taken in (0, r.size, 2 * r.size) for r in got)
    for name in ("a", "b", "c", None):
        own = [r for r in got if source[r.doc_id] == name]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2
    assert sorted(map(tuple, got)) == sorted(map(tuple, mix_report(docs.repartition(7)).collect()))


def test_rates_are_exponentially_tilted(spark):
    """Within a source below its cap, the log rate is proportional to the size."""
    docs = documents(spark, [(i, "w " * (1 + i % 90), "ab"[i % 2]) for i in range(600)])
    rows = mix_documents(docs, weights=(1, 9), budget=0.9).where("size > 0 and rate < 2").selectExpr(
        "row.source", "ln(rate) / size as tilt").collect()
    for name in "ab":
        tilts = [r.tilt for r in rows if r.source == name]
        assert max(tilts) == pytest.approx(min(tilts), abs=1e-9)


def test_rates_solve_the_balancing_problem(spark):
    """Plain bisection for the one tilt whose rates meet the target gives the same rates."""
    sizes = [1 + i * i % 97 for i in range(200)]
    got = mix_documents(documents(spark, [(i, "w " * n, "ab"[i % 2]) for i, n in enumerate(sizes)]), budget=1.2).collect()
    for name in "ab":
        own = [r for r in got if r.row.source == name]
        low, high = -10.0, 10.0
        for _ in range(200):
            tilt = (low + high) / 2
            rates = [min(2.0, math.exp(tilt * r.size)) for r in own]
            low, high = (low, tilt) if sum(r.size * x for r, x in zip(own, rates, strict=True)) > own[0].target else (tilt, high)
        assert [r.rate for r in own] == pytest.approx(rates, rel=1e-3)
        assert all(r.copies - r.rate < 1 and r.rate - r.copies < 1 for r in own)


def test_odd_documents(spark):
    docs = documents(spark, [(1, None, "a"), (2, "", None), (3, "one two", "a"), (3, "one two", "a")], "0 as size")
    docs = docs.selectExpr("*", "1 as sid", "2 as target", "3 as rate", "4 as name", "5 as id")
    taken = take_mix(docs)
    assert taken.columns == docs.columns
    assert {r.doc_id for r in taken.collect()} == {1, 2, 3}
    assert mix_report(docs.limit(0)).count() == 0
    assert mix_report(documents(spark, [(1, None, None)])).first().taken == 0
