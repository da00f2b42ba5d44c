from collections import Counter

from tests.llm.helpers import documents, words
from tradewind.llm.quality_rules import keep_good_documents, measure_quality, quality_verdicts

GOOD = " ".join(f"the word{'abcdefghij'[i % 10]}{'klmnopq'[i % 7]} of" for i in range(60)) + "\nand more"
TEXTS = [
    None, "", "   \n\t ", "one", "a b c a b c a b", "x x x x", "l\nl\n\nl\n l", "#tag 5% <b>|&$*", "é ü 漢字 😀",
    "spam " * 30_000, GOOD, GOOD, "a\x0bb\x0cc\rd\xa0e", " ".join(f"w{i}" for i in range(200)),
]


def expected(text):
    w = words(text)
    windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    often = Counter(windows)
    covered = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if words(x)]
    failed = len(w) < 50 or 100 * len(covered) > 50 * len(w)
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_counts_match_brute_force(spark):
    docs = documents(spark, [(i, t, None) for i, t in enumerate(TEXTS)])
    got = {r.doc_id: r for r in quality_verdicts(docs).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert tuple(got[i])[1:7] == expected(text), text and text[:40]
        assert not (got[i].kept and got[i].base_failed)
    assert got[10].kept and got[11].kept


def test_filter_keeps_rows_and_clashing_columns(spark):
    docs = documents(spark, [(1, GOOD, "a"), (1, GOOD, "a"), (2, "short", None)], "'x' as words")
    docs = docs.selectExpr("*", "1 as row", "2 as measures", "3 as passes", "4 as lines")
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert [tuple(r)[4:] for r in kept.collect()] == [(1, 2, 3, 4)] * 2
    assert keep_good_documents(docs.limit(0)).count() == 0


def test_no_user_function_and_no_shuffle(spark):
    plan = quality_verdicts(documents(spark, [(1, GOOD, None)]))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan


def test_long_books_are_kept(spark):
    book = "\n".join(f"the story of w{'abcdefghij'[i % 10]}{i} and x{i}" for i in range(20_000))
    docs = documents(spark, [(1, book, None)])
    assert [(r.n_words, r.kept) for r in quality_verdicts(docs).collect()] == [(120_000, True)]
    assert keep_good_documents(docs).count() == 1


def test_repeated_lines_count_by_their_length(spark):
    short, other = "read more here", "another line that is a good deal longer than the first of them"
    unlike = "\n".join(f"{i} the {'abcdefghij'[i % 10] * 5}{i}" for i in range(30))
    docs = documents(spark, [(1, f"{short}\n{GOOD.replace(chr(10), ' ')}\n{short}", None), (2, f"{unlike}\n" + f"{other}\n" * 8, None)])
    measured = {r.row.doc_id: r.measures for r in measure_quality(docs).collect()}
    assert measured[1].n_dup_lines == 1 and measured[2].n_dup_lines == 7
    assert measured[2].duplicate_line_ratio == 7 * len(other) / (len(unlike.replace("\n", "")) + 8 * len(other))
    assert {r.doc_id: r.kept for r in quality_verdicts(docs).collect()} == {1: True, 2: False}


def test_stop_words_count_only_in_listed_languages(spark):
    text = " ".join(f"слово{i} и ещё{i}" for i in range(60))
    for lang, kept in (("'ru'", True), ("'en'", False), ("'de-AT'", False), ("string(null)", False)):
        docs = documents(spark, [(1, text, None)], f"{lang} as lang")
        assert [r.kept for r in quality_verdicts(docs).collect()] == [kept], lang
        assert keep_good_documents(docs).count() == kept, lang
