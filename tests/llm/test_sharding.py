import tempfile
import zlib
from collections import Counter

from tests.llm.helpers import documents
from tradewind.llm.sharding import deal_into_shards, shard_manifest, shuffle_records, write_shards


def test_every_record_gets_one_gapless_slot(spark):
    rows = [(i, None if i % 7 == 0 else "" if i % 7 == 1 else "é text " * (i % 50), "s") for i in range(999)]
    got = shard_manifest(documents(spark, rows)).collect()
    texts = {i: (t or "").encode() for i, t, _ in rows}
    assert sorted(r.doc_id for r in got) == sorted(texts)
    assert all(r.size == len(texts[r.doc_id]) + 1 and r.text_crc32 == zlib.crc32(texts[r.doc_id]) for r in got)
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(16)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_copies_and_clashing_columns_survive_many_buckets(spark):
    docs = documents(spark, [(1, "same text", None)] * 300, "7 as bucket").selectExpr("*", "8 as record", "9 as slot")
    dealt = deal_into_shards(shuffle_records(docs, bucket_bytes=200), 4)
    assert dealt.select("bucket").distinct().count() > 5
    assert Counter(r.shard for r in dealt.collect()) == {s: 75 for s in range(4)}
    assert dealt.select("record.*").distinct().collect() == docs.distinct().collect()
    assert shard_manifest(documents(spark, []).select("doc_id", "text")).count() == 0


def test_order_is_shuffled_and_shards_are_written(spark):
    dealt = deal_into_shards(shuffle_records(documents(spark, [(i, "x", "s") for i in range(400)])), 2)
    order = [r[0] for r in dealt.orderBy("slot", "shard").select("record.doc_id").collect()]
    assert order != sorted(order)
    neighbours = sum(abs(a - b) == 1 for a, b in zip(order, order[1:], strict=False))
    assert neighbours < 20
    path = tempfile.mkdtemp() + "/shards"
    write_shards(dealt, path)
    assert spark.read.parquet(path).groupBy("shard").count().count() == 2
