import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from tradewind.llm.tables import stored


def test_stages_keep_columns_and_take_effect(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "test-stage")
        assert docs.columns == columns, name
        if name != "source mixing":
            assert 0 < docs.count() <= left, name
            left = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    lengths = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert lengths.where("n > 1024").count() == 0 and packed.count() >= docs.count()


def test_every_stage_takes_an_empty_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name


def test_stages_drop_what_they_should_and_keep_the_rest(spark):
    """Made-up texts: clean ones, junk, near copies, and a passage of 60 words that two documents share."""
    rng = random.Random(8)
    common = "the of and to in is that it was for on with as be at by this had not are but from or have an they which one".split()
    rare = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randrange(4, 9))) for _ in range(3000)]
    some = lambda n: " ".join(rng.choice(common if rng.random() < 0.4 else rare) for _ in range(n))
    passage, copied = some(60), some(200)
    texts = {i: some(150) + "." for i in range(20)}
    texts |= {30: "## $$ | " * 80, 31: "buy now " * 100, 40: copied, 41: copied + " " + some(3), 42: copied}
    texts |= {50: some(90) + " " + passage, 51: passage + " " + some(90)}
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    stages, clean = dict(corpus_pipeline.STAGES), set(range(20))
    texts_of = lambda df: {r.doc_id: r.text for r in df.collect()}

    good = stored(stages["quality rules"](spark, docs, ""), "test-stage")
    assert set(texts_of(good)) == set(texts) - {30, 31}
    single = stored(stages["n-gram Jaccard join"](spark, good, ""), "test-stage")
    assert set(texts_of(single)) == clean | {40, 50, 51}
    cut = texts_of(stages["suffix-array dedup"](spark, single, ""))
    assert {i: t for i, t in cut.items() if i < 50} == {i: t for i, t in texts.items() if i in clean | {40}}
    assert passage not in cut[50] + cut[51] and len(cut[50].split()) == len(cut[51].split()) == 90
