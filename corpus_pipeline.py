"""From crawled documents to packed training sequences, one written table per stage.

Every stage takes the documents its predecessor kept and returns a DataFrame that is written as
Parquet and read again for the next stage, so a stage can be resumed or inspected by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm import jaccard_join, mixing, packing, quality_rules, suffix_dedup
from tradewind.llm.jobs import tokenizer_file
from tradewind.llm.tables import read_table, stored


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return quality_rules.keep_good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group linked by a five-word shingle similarity of 0.8 or more."""
    return jaccard_join.keep_one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of over 50 words, or of 400 bytes or more, that occur elsewhere too; documents stay with the rest."""
    cut = suffix_dedup.keep_unrepeated_text(docs, words=51)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source meets its token target."""
    return mixing.take_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize and pack everything into sequences of at most 1024 tokens."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", filter_quality),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus-" + name.replace(" ", "-"))
    return docs
