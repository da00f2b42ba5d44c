import random

import numpy as np

from tradewind.llm.language_id import fit_temperature, identify_languages, term_frequencies, train

# Made-up words over four alphabets stand in for languages.
SOUNDS = {"aa": "ba be bo ma me", "bb": "ška žle čo ři na", "cc": "ле на то ка ре", "dd": "schu tze ung ber ge"}


def text(rng, lang, n):
    return " ".join("".join(rng.choices(SOUNDS[lang].split(), k=rng.randrange(1, 4))) for _ in range(n))


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(2)
    rows = []
    for i in range(800):
        lang = rng.choice(list(SOUNDS))
        rows.append((i, text(rng, lang, rng.randrange(3, 60)), None if i % 10 == 0 else lang, lang))
    rows += [(900, None, "aa", "und"), (901, "", "bb", "und"), (902, "12 + 3!", "aa", "und"), (903, text(rng, "cc", 300_000), None, "cc")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, truth string")
    got = {r.doc_id: r for r in identify_languages(docs, sample_size=400).collect()}
    truth = {r[0]: r[3] for r in rows}
    assert set(got) == set(truth)
    held = [r for r in got.values() if r.held_out]
    assert 150 < len(held) < 260
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in held]) > 0.98
    assert all(got[i].lang_pred == truth[i] for i in range(900, 904))
    assert all(0 <= r.score <= 1 for r in got.values())


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "abc", None), (2, None, "en")], "doc_id long, text string, lang string")
    assert {(r.doc_id, r.lang_pred, r.score) for r in identify_languages(docs).collect()} == {(1, "und", 0.0), (2, "und", 0.0)}
    assert identify_languages(docs.limit(0)).count() == 0


def test_penalty_leaves_weights_sparse_and_temperature_calibrates():
    examples = [(*term_frequencies(t), k) for k, t in enumerate(["aaa bbb", "ccc ddd"])] * 50
    weights, _ = train([(f, 100 * v, k) for f, v, k in examples], 2)
    assert 0 < np.count_nonzero(weights.any(1)) <= len(set(np.concatenate([e[0] for e in examples])))
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(4000, 3))
    labels = np.array([rng.choice(3, p=np.exp(x) / np.exp(x).sum()) for x in logits])
    assert 2.5 < fit_temperature(3 * logits, labels) < 3.6
