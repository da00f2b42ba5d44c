import hashlib
import random
from collections import Counter

import numpy as np

from tests.llm.helpers import documents
from tradewind.llm import jobs, suffix_dedup
from tradewind.llm.suffix_dedup import common_prefixes, keep_unrepeated_text, remove_repeats, repeat_report, suffix_array


def brute_force(texts, length):
    raws = [(t or "").encode() for t in texts]
    seen = Counter(r[i : i + length] for r in raws for i in range(len(r) - length + 1))
    for raw in raws:
        gone = np.zeros(len(raw) + 1, bool)
        for i in range(len(raw) - length + 1):
            if seen[raw[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(raw, gone, strict=False) if not g)
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        yield len(raw), int(gone.sum()), runs, kept


def texts(seed):
    rng = random.Random(seed)
    noise = lambda n: "".join(rng.choices("abcdefgh é漢\x00\n", k=n))
    passages = [noise(n) for n in (370, 399, 450, 900)]
    out = [None, "", "short", "a" * 399, "b" * 401, "ab" * 700, passages[3], passages[3]]
    for _ in range(40):
        parts = [noise(rng.randrange(300)) for _ in range(3)]
        out.append(parts[0] + rng.choice(passages) + parts[1] + rng.choice(passages)[rng.randrange(60) :] + parts[2])
    return out


def test_equals_brute_force(spark, monkeypatch):
    for seed, shard in ((1, 2 << 20), (2, 3000), (3, 500)):
        monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", shard)
        given = texts(seed)
        got = {r.doc_id: r for r in repeat_report(documents(spark, [(i, t, None) for i, t in enumerate(given)])).collect()}
        assert len(got) == len(given)
        for i, (size, removed, runs, kept) in enumerate(brute_force(given, 400)):
            assert tuple(got[i])[:5] == (i, size, removed, runs, hashlib.sha256(kept).hexdigest()), i
            assert got[i].text == (given[i] if not removed else kept.decode(errors="ignore")), i


def test_texts_longer_than_a_piece(spark):
    rng = random.Random(5)
    some = lambda n: "".join(rng.choices("abcdefghijklmnop ", k=n))
    passage = some(1000)
    # One copy lies across the border between two pieces; the last text repeats itself far away.
    given = [some(suffix_dedup.PIECE - 500) + passage + some(5000), passage, some(900_000), passage[:600] + some(700_000) + passage[300:900]]
    got = {r.doc_id: r for r in repeat_report(documents(spark, [(i, t, None) for i, t in enumerate(given)])).collect()}
    assert [got[i].n_removed for i in range(4)] == [1000, 1000, 0, 1200]
    assert got[0].text == given[0].replace(passage, "") and got[3].text == given[3][600:-600]


def test_suffixes_are_sorted_with_their_common_prefixes():
    rng = random.Random(3)
    for _ in range(60):
        parts = [bytes(rng.choices(b"ab\x00", k=rng.randrange(1, 40))) for _ in range(rng.randrange(1, 6))]
        data = np.frombuffer(b"\0".join([*parts, b""]), np.uint8)
        sizes = [len(p) + 1 for p in parts]
        ends = np.repeat(np.cumsum(sizes) - 1, sizes)
        suffix = lambda i: [int(b) + 1 for b in data[i : ends[i]]] + [0, int(ends[i])]
        order = suffix_array(data, ends)
        assert order.tolist() == sorted(range(len(data)), key=suffix)
        before, prefix = common_prefixes(data, ends, order)
        for a, b in zip(order[:-1].tolist(), order[1:].tolist(), strict=True):
            x, y = suffix(a)[:-2], suffix(b)[:-2]
            assert before[b] == a
            assert prefix[b] == next((k for k, (p, q) in enumerate(zip(x, y, strict=False)) if p != q), min(len(x), len(y)))


def test_repeated_rows_and_clashing_columns(spark):
    rng = random.Random(1)
    text = "".join(rng.choices("abcdefgh", k=500))
    docs = documents(spark, [(1, text, "a"), (1, text, "a"), (2, text[:450] + "zz", "a"), (3, "other", None)], "1 as key")
    docs = docs.selectExpr("*", "2 as spans", "3 as kept", "4 as n_bytes")
    got = remove_repeats(docs).collect()
    assert sorted((r.row.doc_id, bytes(r.kept)) for r in got) == [(1, b""), (1, b""), (2, b"zz"), (3, b"other")]
    assert remove_repeats(docs.limit(0)).count() == 0
    left = keep_unrepeated_text(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in left.collect()) == [(1, ""), (1, ""), (2, "zz"), (3, "other")]


def test_repeated_passages_of_short_words(spark):
    rng = random.Random(4)
    some = lambda n: ["".join(rng.choices("abcdefgh漢", k=rng.randrange(3, 6))) for _ in range(n)]
    passage, shorter, tiny = some(51), some(50), list("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXY")
    given = []
    for shared in (passage, passage, shorter, shorter, tiny, tiny):
        given.append((some(7), shared, some(9)))
    rows = [(i, " ".join(a + b + c), None) for i, (a, b, c) in enumerate(given)]
    rows[1] = (1, rows[1][1].replace(" ", "\n"), None)
    assert max(len(" ".join(b).encode()) for _, b, _ in given) < 400
    left = {r.doc_id: r.text.split() for r in keep_unrepeated_text(documents(spark, rows), words=51).collect()}
    for i, (a, b, c) in enumerate(given):
        assert left[i] == (a + b + c if b is shorter else a + c), i


def test_report_can_cut_short_repeated_passages_too(spark):
    """Made-up texts that share 51 words of fewer than 400 bytes, or 50 words."""
    rng = random.Random(6)
    some = lambda n: " ".join("".join(rng.choices("abcdefgh漢", k=rng.randrange(3, 6))) for _ in range(n))
    passage, shorter = some(51), some(50)
    given = [f"{some(9)} {passage} {some(9)}", f"{passage} {some(70)}", f"{some(9)} {shorter} {some(9)}", f"{shorter} {some(9)}", None]
    got = {r.doc_id: r for r in repeat_report(documents(spark, [(i, t, None) for i, t in enumerate(given)]), words=51).collect()}
    for i, text in enumerate(given):
        whole = (text or "").encode()
        assert tuple(got[i])[1:5] == (len(whole), 0, 0, hashlib.sha256(whole).hexdigest()), i
        assert got[i].text == (text and text.replace(passage, "")), i


def test_job_cuts_short_repeated_passages_from_the_text(spark, scratch):
    """Made-up texts that share 51 words of fewer than 400 bytes."""
    passage = " ".join(f"w{i}" for i in range(51))
    documents(spark, [(1, f"one {passage} two", "a"), (2, f"{passage} three", "a")]).write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in jobs.cut_repeated_passages(spark, scratch).collect()}
    assert {i: r.text.split() for i, r in got.items()} == {1: ["one", "two"], 2: ["three"]}
    assert all((r.n_removed, r.n_spans) == (0, 0) for r in got.values())


def test_one_python_process_beside_a_task(spark):
    docs = documents(spark, [(1, "some text", "a")])
    plan = keep_unrepeated_text(docs, words=51)._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[0].count("ArrowEvalPython") == 1
