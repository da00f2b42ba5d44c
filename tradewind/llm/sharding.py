"""Shuffle a collection uniformly into shards of equal row counts, as training loaders read them.

The shuffle is external and takes two passes. The first scatters the records over buckets small
enough for one task's memory by a seeded hash. The second permutes each bucket (Spark's ``shuffle``
function is an inside-out Fisher-Yates) and writes it. The written records, bucket after bucket, are
one random sequence; shards take its records in turn, so their counts differ by at most one.

Only the records' bytes and their own row numbers decide a bucket's size: copies of a record, equal
keys and hot sources spread evenly. Positions are read from the written table, so a lost executor
cannot change them. Defined results for odd input: null and empty texts are records like any other,
repeated rows each get a place of their own, an empty table gives empty shards, further columns are
kept whatever their names.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.llm.tables import stored

BUCKET_BYTES = 16 << 20


def shuffle_records(docs: DataFrame, text_col: str = "text", seed: int = 17, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The written shuffle: ``bucket``, ``position`` in it, and ``record`` with all columns of ``docs``."""
    text_bytes = F.coalesce(F.octet_length(text_col), F.lit(0)) + 1
    total = docs.agg(F.sum(text_bytes)).first()[0] or 0
    n_buckets = max(1, ceil(total / bucket_bytes))
    # The row number keeps repeated records apart; it only has to be unique, as it is drawn once.
    draw = F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    scattered = docs.select(
        F.pmod(draw, F.lit(n_buckets)).alias("bucket"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record"),
    ).repartition("bucket")
    permuted = scattered.groupBy("bucket").agg(F.shuffle(F.collect_list("record"), seed).alias("records"))
    return stored(permuted.select("bucket", F.posexplode("records").alias("position", "record")), "shuffled-records")


def deal_into_shards(shuffled: DataFrame, n_shards: int = 16) -> DataFrame:
    """Add ``shard`` and the gapless ``slot`` in it to a written shuffle.

    The join only carries the selected columns of the records; the other side has one row a bucket.
    """
    sizes = shuffled.groupBy("bucket").agg((F.max("position") + 1).alias("n"))
    before = sizes.select(
        "bucket", (F.sum("n").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("before")
    )
    place = F.col("before") + F.col("position")
    return (
        shuffled.join(before, "bucket")
        .withColumn("shard", F.pmod(place, F.lit(n_shards)).cast("int"))
        .withColumn("slot", F.floor(place / n_shards).cast("long"))
        .drop("before")
    )


def write_shards(dealt: DataFrame, path: str) -> None:
    """Write the records as one folder per shard, each file in slot order."""
    dealt.select("shard", "slot", "record.*").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_manifest(docs: DataFrame, n_shards: int = 16) -> DataFrame:
    """Where every document went, with the size and checksum of the text that was written there."""
    text = F.coalesce(F.col("record.text"), F.lit(""))
    written = shuffle_records(docs.select("doc_id", "text")).select(
        "bucket", "position", F.col("record.doc_id").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
    )
    return deal_into_shards(written, n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
