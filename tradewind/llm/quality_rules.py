"""Rule-based quality filter: a table of thresholds compiled into one Spark projection.

Each rule bounds one measure of the whole text. All measures are built-in Spark expressions, so
scan, measures and verdict run in one stage without a shuffle and without user functions.

Defined results for odd input: a null or empty text has no words, every measure is 0 and it is
rejected; a text in a language without listed stop words has no stop-word ratio, and that rule does not
apply to it, while a text without a language is held to it; repeated rows are judged alike, each by itself; further columns pass through untouched,
whatever their names; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.llm.tables import SPACE_CLASS, words_of

SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish, and the codes of these languages.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    "the of and to in is that for on with as are this be by or an was it not from at "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch "
    "le la les et des du en un une que qui dans pour est au sur par pas plus ne de "
    "el los las y del se por con su para como al lo o más"
).split()


@dataclass(frozen=True)
class Rule:
    """Keep a text only while ``low <= measure <= high``."""

    measure: str
    low: float = float("-inf")
    high: float = float("inf")


# Thresholds for web prose. Ratios are per word or per non-blank line; repeated lines count by their characters,
# so that a short line which occurs twice does not outweigh long paragraphs.
RULES = (
    Rule("n_words", low=50),
    Rule("repeated_word_ratio", high=0.5),
    Rule("mean_word_chars", low=3, high=15),
    Rule("symbol_ratio", high=0.1),
    Rule("stop_word_ratio", low=0.02),
    Rule("duplicate_line_ratio", high=0.3),
    Rule("bullet_line_ratio", high=0.9),
    Rule("ellipsis_line_ratio", high=0.3),
)


def _removed(text: Column, characters: str) -> Column:
    """How many of ``characters`` the text holds."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def _hashed_windows(words: Column) -> Column:
    """A 64-bit hash of every run of three words, in text order."""
    n = F.size(words)
    runs = F.arrays_zip(words.alias("a"), F.slice(words, F.lit(2), n).alias("b"), F.slice(words, F.lit(3), n).alias("c"))
    whole = F.slice(runs, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    return F.transform(whole, lambda w: F.xxhash64(w))


def _repeated_windows(hashes: Column) -> Column:
    """(hash, position) of all windows in hash order; empty unless some hash occurs twice."""
    placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), F.sort_array(placed)).otherwise(
        F.slice(placed, 1, 0)
    )


def _covered_words(sorted_windows: Column) -> Column:
    """Words inside windows whose hash equals that of a neighbour in hash order."""
    pairs = F.zip_with(
        sorted_windows,
        F.slice(sorted_windows, F.lit(2), F.size(sorted_windows)),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")),
    )
    starts = F.array_distinct(F.flatten(pairs))
    covered = F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))
    return F.size(F.array_distinct(covered)).cast("long")


def _total_length(lines: Column) -> Column:
    return F.length(F.array_join(lines, "")).cast("long")


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def measure_quality(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: ``row`` (all its columns), ``measures`` and ``passes`` (every rule holds).

    Repeated three-word windows are found by 64-bit hash and order, so a text of n words costs
    n log n and never compares all pairs of windows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    has_word = lambda line: line.rlike("[^\\x20\\x09-\\x0D]")
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    listed = F.coalesce(F.lower(F.regexp_extract(lang, "^[A-Za-z]*", 0)).isin("", *STOP_WORD_LANGUAGES), F.lit(True))
    split_up = (
        docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_col).alias("text"), listed.alias("listed"))
        .withColumn("words", words_of(text))
        .withColumn("lines", F.filter(F.split(text, "\n"), has_word))
        .withColumn("hashes", _hashed_windows(F.col("words")))
        .withColumn("windows", _repeated_windows(F.col("hashes")))
    )
    lines, words = F.col("lines"), F.col("words")
    n_lines = F.size(lines)
    stop_words = F.filter(words, lambda w: F.lower(w).isin(*dict.fromkeys(STOP_WORDS)))
    counted = split_up.select(
        "row",
        "listed",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        _removed(text, SYMBOLS).alias("n_symbols"),
        (n_lines - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _total_length(lines).alias("line_chars"),
        _total_length(F.array_distinct(lines)).alias("distinct_line_chars"),
        _covered_words(F.col("windows")).alias("n_repeat_words"),
        F.size(stop_words).cast("long").alias("n_stop_words"),
        n_lines.cast("long").alias("n_lines"),
        F.size(F.filter(lines, lambda x: x.rlike(f"^{SPACE_CLASS}*[-*•]"))).cast("long").alias("n_bullet_lines"),
        F.size(F.filter(lines, lambda x: x.rlike(f"(\\.\\.\\.|…){SPACE_CLASS}*$"))).cast("long").alias("n_ellipsis_lines"),
    )
    n_words, n_lines = F.col("n_words"), F.col("n_lines")
    measures = counted.select(
        "row",
        F.struct(
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            _ratio(F.col("n_repeat_words"), n_words).alias("repeated_word_ratio"),
            _ratio(F.col("word_chars"), n_words).alias("mean_word_chars"),
            _ratio(F.col("n_symbols"), n_words).alias("symbol_ratio"),
            F.when(F.col("listed"), _ratio(F.col("n_stop_words"), n_words)).alias("stop_word_ratio"),
            _ratio(F.col("line_chars") - F.col("distinct_line_chars"), F.col("line_chars")).alias("duplicate_line_ratio"),
            _ratio(F.col("n_bullet_lines"), n_lines).alias("bullet_line_ratio"),
            _ratio(F.col("n_ellipsis_lines"), n_lines).alias("ellipsis_line_ratio"),
        ).alias("measures"),
    )
    return measures.withColumn("passes", passes(rules))


def passes(rules: tuple[Rule, ...]) -> Column:
    """The threshold table as one boolean expression over ``measures``; rules on a missing measure do not apply."""
    bounds = [F.lit(True)]
    for rule in rules:
        value = F.col(f"measures.{rule.measure}")
        if rule.low != float("-inf"):
            bounds.append(F.coalesce(value >= rule.low, F.lit(True)))
        if rule.high != float("inf"):
            bounds.append(F.coalesce(value <= rule.high, F.lit(True)))
    return reduce(lambda a, b: a & b, bounds)


def keep_good_documents(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass every rule, with their columns as they came."""
    # A filter on the verdict alone would be pushed below the measures and compute each several times;
    # Spark leaves filters above a row number.
    judged = measure_quality(docs, text_col, rules).withColumn("number", F.monotonically_increasing_id())
    return judged.where("passes and number >= 0").select("row.*")


def quality_verdicts(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per document: its counts, whether it is too short or too repetitive, and the verdict."""
    m = "measures."
    failed = (F.col(m + "n_words") < 50) | (100 * F.col(m + "n_repeat_words") > 50 * F.col(m + "n_words"))
    return measure_quality(docs.select(*[c for c in docs.columns if c in ("doc_id", "text", "lang")]), rules=rules).select(
        F.col("row.doc_id").alias("doc_id"),
        *[F.col(m + c).alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"),
        (~failed & F.col("passes")).alias("kept"),
    )
