"""All addresses and numbers here are made up for the tests or kept free for documentation."""

import re
import time
from hashlib import sha256

import pytest

from tradewind.llm.pii import KINDS, _apart, labelled_examples, pattern_spans, personal_data_report, stretches, tagged_spans, train_tagger


def plain_spans(text):
    """The patterns as they are defined, each matched from the left."""
    digits = lambda s: [int(c) for c in s if c in "0123456789"]

    def luhn(s):
        total = 0
        for i, d in enumerate(reversed(digits(s))):
            d = d * 2 if i % 2 else d
            total += d - 9 if d > 9 else d
        return total % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(s)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    return [(k, *m.span()) for k, (p, fits) in rules.items() for m in re.finditer(p, text) if fits(m[0])]


def odd_texts():
    import random

    rng = random.Random(7)
    parts = [
        "a@b.c", "@", ".", "-", " ", "+", "x_y", "1.2.3.4", "256.1.1.1", "1", "007", "4242 4242-4242 4242", "4111111111111111", "+1 (212) 555-0134",
        "+49", "(", ")", "é", "😀", "\n", "٣", "a.b", "ab%c@d-e.f.g", "9" * 25, "1.2.3",
    ]
    return ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(4000)]


def test_patterns_match_from_the_left():
    for text in odd_texts():
        assert pattern_spans(text) == plain_spans(text), repr(text)


def test_long_runs_are_read_once():
    started = time.time()
    for piece in ("a", "1", "1.", "+1(", "a.", "@", "1 ", "x@y"):
        pattern_spans(piece * (600_000 // len(piece)))
        assert sum(last - first for _, _, first, last in stretches(piece * 100_000)) <= 100_000 * len(piece)
    assert time.time() - started < 60


@pytest.fixture(scope="module")
def model():
    return train_tagger(labelled_examples())


def test_field_finds_forms_it_was_not_shown(model):
    cases = {
        "Ring (415) 555-0111 tonight": ["(415) 555-0111"], "my new number: 0171 555 0144": ["0171 555 0144"],
        "mail joe [at] example [dot] edu now": ["joe [at] example [dot] edu"], "server 10[.]0[.]0[.]8 crashed": ["10[.]0[.]0[.]8"],
        "pay with 4012.8888.8888.1881 ok": ["4012.8888.8888.1881"], "born 1987, died 2001": [], "in 1914-1918 there were 3 wars": [],
        "cost 4,500 dollars": [], "order 5550134 shipped": [], "isbn 978-0-306-40615-7": [], "": [], "key AKIA9F41C7A01D93 here": [],
    }
    for text, found in zip(cases, tagged_spans(list(cases), model), strict=True):
        assert [text[a:b] for _, a, b in found] == cases[text], text


def test_held_out_examples(model):
    """Phrases with values that they were not trained with."""
    known = {text for text, _ in labelled_examples()}
    held = [x for x in labelled_examples(seed=9, repeats=9) if x[0] not in known]
    right = [got == wanted for got, (_, wanted) in zip(tagged_spans([t for t, _ in held], model), held, strict=True)]
    assert len(held) > 100 and sum(right) / len(right) > 0.95


def test_a_long_stretch_is_read_in_pieces(model):
    text = "7 words or 12, " * 9000 + "call (212) 555-0134 now"
    numbers = "call (212) 555-0134 now, " * 6000
    assert tagged_spans([text], model) == [[("phone", len(text) - 18, len(text) - 4)]]
    assert tagged_spans([numbers], model)[0] == [("phone", i * 25 + 5, i * 25 + 19) for i in range(6000)]


def test_spans_found_twice_count_once():
    known = [("card", 10, 20), ("ip", 12, 40), ("phone", 50, 60)]
    added = [("phone", 0, 10), ("phone", 0, 11), ("phone", 30, 35), ("ip", 40, 50), ("ip", 59, 70), ("ip", 60, 70)]
    assert _apart(added, known) == [added[0], added[3], added[5]] and _apart(added, []) == added


def test_report(spark):
    rows = [(i, t) for i, t in enumerate([None, "", "😀 a@b.org or +1 212 555 0134", "call (212) 555-0134 or a@b.org", *odd_texts()[:300]])]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string").selectExpr("*", "'x' as spans", "1 as n_ip")
    got = personal_data_report(docs).collect()
    assert len(got) == len(rows) + 1
    texts = dict(rows)
    for r in got:
        base = sorted(plain_spans(texts[r.doc_id] or ""), key=lambda x: (KINDS.index(x[0]), x[1]))
        listed = [":".join(map(str, x)) for x in base]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == x[0] for x in base) for k in KINDS]
        assert r.base_sha256 == sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(filter(None, r.spans.split(",")))
    assert {r.spans for r in got if r.doc_id == 3} == {"email:23:30,phone:5:19"}
    assert personal_data_report(docs.limit(0)).count() == 0
