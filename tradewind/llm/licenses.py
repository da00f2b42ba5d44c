"""License scan: which documents hold the text or the usual notice of a known license.

Templates are found with MinHash over overlapping windows of eight five-word shingles. Documents have a
window at every fourth word, templates at every word, so each window inside a copied passage has an equal
one in the template. A window has ``BANDS`` bands of one minimum each; a single value is selective
enough, since unrelated texts hardly share five words in a row. Templates of fewer shingles than
``LONG`` are looked up by each shingle. A document then matches if it really holds
at least ``threshold`` of the template's distinct shingles. Everything is built-in Spark expressions.

Texts of different licenses can differ in a word, such as a version, or one can hold the other. A passage
counts for the license that fits it best: a match must hold shingles that the similar template lacks. A
template that lies wholly inside another must occur more often than what the other has besides.

Case, punctuation and line breaks do not count, so notices in comments match too.

Defined results for odd input: a null or empty text matches nothing, nor does an empty template; a text
of fewer than five words is a single shingle; rows that share a ``doc_id`` count as one document and rows
without one are not reported; an empty table gives no rows; further columns are ignored.
"""

from __future__ import annotations

from math import ceil, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.license_texts import LICENSE_TEXTS
from tradewind.llm.tables import stored, with_small_side

SHINGLE, WINDOW, STRIDE = 5, 8, 4
# From so many shingles on, a template with a fifth of them changed keeps nine in a row or two shorter runs.
LONG = 11


def bands_needed(similarity: float, miss: float) -> int:
    """Bands of one value so that windows of this Jaccard similarity share none with probability ``miss`` at most."""
    return ceil(log(miss) / log(1 - similarity))


# An edited passage keeps a window with six of eight shingles, a similarity of 6 / 10.
BANDS = bands_needed(6 / 10, 0.001)


def known_licenses(spark: SparkSession) -> DataFrame:
    """The built-in templates: ``license_id, text``, several rows per license."""
    return spark.createDataFrame(LICENSE_TEXTS, "license_id string, text string")


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _run(first: int, length: int) -> Column:
    """Hash of the words from ``at + first``; past the end of the text it covers fewer words."""
    return F.xxhash64(*[F.get("words", F.col("at") + first + i) for i in range(length)])


def _windows(df: DataFrame, stride: int) -> DataFrame:
    """One row per window of a table with ``words``: its position ``at`` and shingles ``s0`` to ``s7``."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - SHINGLE, F.lit(0)), F.lit(stride))
    placed = df.where(F.size("words") > 0).withColumn("at", F.explode(starts))
    whole = lambda i: F.get("words", F.col("at") + i + SHINGLE - 1).isNotNull()
    first = _run(0, SHINGLE)
    later = {f"s{i}": F.when(whole(i), _run(i, SHINGLE)).otherwise(first) for i in range(1, WINDOW)}
    return placed.withColumns({"s0": first, **later})


def _bands() -> list[Column]:
    return [F.least(*[F.xxhash64(f"s{i}", F.lit(band)) for i in range(WINDOW)]) for band in range(BANDS)]


def _single_shingles(short: list[int]) -> list[Column]:
    """The shingles that start in a window's stride, and the runs as long as the ``short`` templates."""
    runs = [F.when(F.get("words", F.col("at") + i + n - 1).isNotNull(), _run(i, n)) for n in short for i in range(WINDOW)]
    return [F.col(f"s{i}") for i in range(STRIDE)] + runs


def _rivals(shingles: DataFrame, threshold: float) -> DataFrame:
    """Pairs of templates of different licenses where a text of the ``rival`` matches the ``template`` too.

    ``own`` are the shingles that only the template has, ``beyond`` those that only the rival has.
    """
    one = shingles.select("license_id", "template", "n", "held", F.explode("held").alias("shingle"))
    other = shingles.select(F.col("license_id").alias("other_id"), F.col("template").alias("rival"), F.col("held").alias("others"), F.explode("held").alias("shingle"))
    alike = one.join(other, "shingle").where(~F.col("license_id").eqNullSafe(F.col("other_id")))
    alike = alike.groupBy("template", "rival").agg(
        F.count("*").alias("common"), F.first("n").alias("n"),
        F.first(F.array_except("held", "others")).alias("own"), F.first(F.array_except("others", "held")).alias("beyond"),
    )
    return alike.where((F.col("common") / F.col("n") >= threshold) & (F.size("own") + F.size("beyond") > 0)).select("template", "rival", "own", "beyond")


def _times(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda total, c: total + c["times"])


def _better_fits(matches: DataFrame, found: DataFrame, rivals: DataFrame) -> DataFrame:
    """The ``matches`` (``doc_id, template``) whose passages all belong to a rival."""
    others = found.select("doc_id", F.col("template").alias("rival"), F.col("counts").alias("others"))
    pairs = matches.join(with_small_side(rivals, rivals.count()), "template").join(others, ["doc_id", "rival"], "left")
    holds_own = F.exists("counts", lambda c: F.array_contains("own", c["shingle"]))
    copies = _times(F.col("counts")) / F.col("n_places")
    rival_copies = _times(F.filter("others", lambda c: F.array_contains("beyond", c["shingle"]))) / F.size("beyond")
    belongs = F.when(F.size("own") > 0, ~holds_own).otherwise(copies - rival_copies < 0.5)
    return pairs.where(belongs).select("doc_id", "template").distinct()


def scan_licenses(docs: DataFrame, templates: DataFrame | None = None, threshold: float = 0.8) -> DataFrame:
    """``doc_id``, ``license_id`` and ``containment`` (the best of the license's templates) per license that fits a passage best.

    ``templates`` has the columns ``license_id`` and ``text``.
    """
    spark = docs.sparkSession
    templates = known_licenses(spark) if templates is None else templates
    named = templates.distinct().select("license_id", F.xxhash64("license_id", "text").alias("template"), _words(F.col("text")).alias("words"))
    known = _windows(named, stride=1)
    shingles = known.groupBy("license_id", "template").agg(F.collect_set("s0").alias("held"), F.max(F.size("words")).alias("n_words"), F.count("*").alias("n_places"))
    shingles = stored(shingles.withColumn("n", F.size("held")), "license-shingles")
    short = sorted(r.n_words for r in shingles.where(F.col("n_words") < SHINGLE).select("n_words").distinct().collect())

    long_keys = known.select("template", F.explode(F.array(*_bands())).alias("key"))
    long_keys = long_keys.join(shingles.where(F.col("n") >= LONG).select("template"), "template", "left_semi")
    short_keys = shingles.where(F.col("n") < LONG).select("template", F.explode("held").alias("key"))
    index = stored(long_keys.union(short_keys).distinct(), "license-index")

    texts = docs.select("doc_id", _words(F.col("text")).alias("words"))
    keys = _windows(texts, STRIDE).select("doc_id", F.explode(F.array(*_bands(), *_single_shingles(short))).alias("key"))
    candidates = keys.join(with_small_side(index, index.count()), "key").select("doc_id", "template").distinct()
    candidates = stored(candidates, "license-candidates")

    wanted = docs.select("doc_id", "text").join(with_small_side(candidates, candidates.count()), "doc_id")
    wanted = _windows(wanted.select("doc_id", "template", _words(F.col("text")).alias("words")), STRIDE)
    # Past the end of a text, a window repeats its first shingle.
    found = wanted.select("doc_id", "template", F.explode(F.array_distinct(F.array(*_single_shingles(short)))).alias("shingle"))
    contents = shingles.select("license_id", "template", "n", "n_places", F.explode("held").alias("shingle"))
    shared = found.join(with_small_side(contents, contents.count()), ["template", "shingle"])
    shared = shared.groupBy("doc_id", "license_id", "template", "n", "n_places", "shingle").agg(F.count("*").alias("times"))
    found = shared.groupBy("doc_id", "license_id", "template", "n", "n_places").agg(F.collect_list(F.struct("shingle", "times")).alias("counts"))
    found = stored(found.withColumn("containment", F.size("counts") / F.col("n")), "license-shares")
    matches = found.where(F.col("containment") >= threshold)
    rivals = stored(_rivals(shingles, threshold), "license-rivals")
    best = matches.join(_better_fits(matches, found, rivals), ["doc_id", "template"], "left_anti")
    return best.groupBy("doc_id", "license_id").agg(F.max("containment").alias("containment"))
