import random
import re
from collections import Counter

from tests.llm.helpers import documents
from tradewind.llm.license_texts import LICENSE_TEXTS
from tradewind.llm.licenses import BANDS, bands_needed, scan_licenses


def shingles(text):
    w = [x for x in re.split(r"[\W_]+", (text or "").lower()) if x]
    return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


def places(text):
    w = [x for x in re.split(r"[\W_]+", (text or "").lower()) if x]
    return Counter(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1)))


def belongs_to_other(text, license_id, template, templates, threshold):
    """Whether a similar template of another license explains all that the text holds of this one."""
    held, wanted = places(text), shingles(template)
    for other_id, other in templates:
        rival = shingles(other)
        if other_id == license_id or len(wanted & rival) < threshold * len(wanted) or wanted == rival:
            continue
        if wanted - rival:
            if not (wanted - rival) & held.keys():
                return True
        else:
            copies = sum(held[x] for x in wanted) / places(template).total()
            if copies - sum(held[x] for x in rival - wanted) / len(rival - wanted) < 0.5:
                return True
    return False


def expected(docs, templates, threshold=0.8):
    """Compare every document with every template."""
    found = {}
    for doc_id, text in docs:
        held = shingles(text)
        words = " " + " ".join(x for x in re.split(r"[\W_]+", (text or "").lower()) if x) + " "
        for license_id, template in templates:
            wanted = shingles(template)
            if not wanted:
                continue
            (one, *_) = wanted
            share = len(wanted & held) / len(wanted) if len(one) == 5 else float(f" {' '.join(one)} " in words)
            if share >= threshold and not belongs_to_other(text, license_id, template, templates, threshold):
                found[doc_id, license_id] = max(share, found.get((doc_id, license_id), 0))
    return found


def edited(rng, text, changes):
    w = text.split()
    for _ in range(changes):
        w[rng.randrange(len(w))] = "changed"
    return " ".join(w)


def test_matches_comparison_with_every_template(spark):
    rng = random.Random(5)
    filler = lambda n: " ".join(rng.choice("alpha beta gamma delta the of license software rights".split()) for _ in range(n))
    texts = [None, "", " \n", "MIT", "all rights reserved", "All  rights\nRESERVED!", "rights reserved", "all rights"]
    for _, template in LICENSE_TEXTS:
        for changes in (0, 0, 1, 2, 4):
            texts.append(f"{filler(rng.randrange(9))}\n# {edited(rng, template, changes)}\n{filler(rng.randrange(40))}")
    texts.append(filler(30_000) + " " + LICENSE_TEXTS[0][1] + " " + "all rights reserved " * 5_000)
    rows = list(enumerate(texts))
    # Columns with the names that the scan uses itself.
    docs = documents(spark, [(i, t, None) for i, t in rows], "1 as words").selectExpr("*", "2 as template", "3 as license_id")
    got = {(r.doc_id, r.license_id): r.containment for r in scan_licenses(docs).collect()}
    assert got == expected(rows, LICENSE_TEXTS)
    assert len(got) > 40


def test_similar_licenses_are_told_apart(spark):
    gnu = (
        "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License "
        "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    line = "This work is licensed under the GNU General Public License, version {}."
    bsd2 = next(text for name, text in LICENSE_TEXTS if name == "BSD-2-Clause")
    bsd3 = bsd2 + (
        " 3. Neither the name of the Example Institute nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission."
    )
    cases = [
        (gnu.format("program", "General", 1), set()),
        (gnu.format("program", "General", 2), {"GPL-2.0"}),
        (gnu.format("program", "General", 3), {"GPL-3.0"}),
        (gnu.format("library", "Lesser General", 2.1), {"LGPL-2.1"}),
        (gnu.format("program", "Lesser General", 3), {"LGPL-3.0"}),
        (gnu.format("program", "Affero General", 3), {"AGPL-3.0"}),
        (line.format(2), {"GPL-2.0"}),
        (line.format(3), {"GPL-3.0"}),
        (line.format(2) + " " + line.format(3), {"GPL-2.0", "GPL-3.0"}),
        (bsd2, {"BSD-2-Clause"}),
        (bsd3, {"BSD-3-Clause"}),
        (bsd3 + " Parts of it: " + bsd2, {"BSD-2-Clause", "BSD-3-Clause"}),
    ]
    got = scan_licenses(documents(spark, [(i, text, None) for i, (text, _) in enumerate(cases)])).collect()
    for i, (text, names) in enumerate(cases):
        assert {r.license_id for r in got if r.doc_id == i} == names, text


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    notice = "Released under the MIT License."
    docs = documents(spark, [(1, notice, "a"), (1, notice, "a"), (None, notice, None), (2, "nothing here", None)])
    assert [tuple(r) for r in scan_licenses(docs).collect()] == [(1, "MIT", 1.0)]
    assert scan_licenses(docs.limit(0)).count() == 0
    odd = spark.createDataFrame([("x", None), ("y", ""), (None, "nothing here")], "license_id string, text string")
    assert [tuple(r) for r in scan_licenses(docs, odd).collect()] == [(2, None, 1.0)]


def test_bands_and_plan(spark):
    assert bands_needed(0.5, 0.001) == 10 and (1 - 0.6) ** BANDS <= 0.001
    plan = scan_licenses(documents(spark, [(1, "a b", None)]))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Cartesian" not in plan
