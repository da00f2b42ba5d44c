"""Ready-made runs of the corpus operators over a folder of tables: ``job(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm import (
    jaccard_join,
    language_id,
    lexical_search,
    licenses,
    merkle,
    mixing,
    packing,
    pii,
    quality_rules,
    sharding,
    suffix_dedup,
    topk_search,
    warc,
)
from tradewind.llm.tables import read_table


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that the environment names for tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language, learning from three quarters of the labelled ones."""
    return language_id.identify_languages(read_table(spark, tables_dir, "documents"))


def find_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold a known license's text or notice, with the license."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def cut_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut passages that occur more than once and list what is left of each document.

    The counts and the digest are about byte passages; the text also lacks shorter ones of over 50 words.
    """
    return suffix_dedup.repeat_report(read_table(spark, tables_dir, "documents"), words=51)


def find_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors by inner product for every fiftieth embedding."""
    return topk_search.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("id") % 50 == 0)


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose sets of three-word shingles have a Jaccard similarity of 0.9 or more."""
    return jaccard_join.similarity_groups(read_table(spark, tables_dir, "documents"), words=3, threshold="0.9")


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenize all documents and list where each piece lies in sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file()).drop("tokens")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether the rules keep it."""
    return quality_rules.quality_verdicts(read_table(spark, tables_dir, "documents"))


def shuffle_into_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shuffle all documents into 16 shards of equal row counts and list where each one went."""
    return sharding.shard_manifest(read_table(spark, tables_dir, "documents"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives and list what reading them back finds."""
    return warc.archive_round_trip(read_table(spark, tables_dir, "pages"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choose how often each document is taken so that every source meets its token target."""
    return mixing.mix_report(read_table(spark, tables_dir, "documents"))


def build_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest and Merkle proof of every document, checked against a copy with some changed texts."""
    return merkle.tamper_report(read_table(spark, tables_dir, "documents"))


def search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    return lexical_search.search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The addresses, card and phone numbers in every document."""
    return pii.personal_data_report(read_table(spark, tables_dir, "documents"))
