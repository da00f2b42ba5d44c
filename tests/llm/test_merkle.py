import random
import zlib
from hashlib import sha256

import pytest

from tests.llm.helpers import documents
from tradewind.llm import merkle


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """All levels of a whole tree, leaves first."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([h(*levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def way_up(levels, i):
    """Siblings before and after place i on every level."""
    for level in levels[:-1]:
        run = i // 16 * 16
        yield level[run:i], level[i + 1 : run + 16]
        i //= 16


def brute_force(rows):
    """Rows are (doc_id, source, lang, n_chars, text)."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0], leaf(r))) for s in sources}
    trees = {s: tree([leaf(r) for r in groups[s]]) for s in sources}
    top = tree([trees[s][-1][0] for s in sources])
    for place, s in enumerate(sources):
        for i, row in enumerate(groups[s]):
            path = [*way_up(trees[s], i), *way_up(top, place)]
            changed = list(row)
            if zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[4] is not None:
                changed[4] = "".join(c.lower() if "A" <= c <= "Z" else c for c in row[4])
            node = leaf(changed)
            for before, after in path:
                node = h(*before, node, *after)
            proof = h(*(x for pair in path for side in pair for x in side))
            yield row[0], leaf(row), trees[s][-1][0], top[-1][0], proof, node, node == top[-1][0]


@pytest.mark.parametrize("height", [1, 3])
def test_equals_brute_force(spark, height):
    rng = random.Random(height)
    sources = [None, "", "b", "a", "é", "\U0001f600", "～", *(f"s{i}" for i in range(30))]
    rows = []
    for i in range(1200):
        source = "b" if i % 3 == 0 else rng.choice(sources)
        text = rng.choice([None, "", "Some Text", "lower é", "X" * 3000])
        rows.append((i * 7 - 50, source, rng.choice([None, "en"]), rng.choice([None, 3, 12]), text))
    rows += [rows[5], rows[5], (rows[6][0], *rows[6][1:4], "other")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(7)
    got = merkle.tamper_report(docs.selectExpr("*", "1 as pos", "'x' as node"), height)
    assert sorted(map(tuple, got.collect())) == sorted(brute_force(rows))


def test_small_tables(spark):
    one = documents(spark, [(5, "Text", None)], "cast(null as string) as lang").selectExpr("*", "4L as n_chars")
    (row,) = merkle.tamper_report(one).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.proof_sha256 == h()
    assert merkle.tamper_report(one.limit(0)).count() == 0
