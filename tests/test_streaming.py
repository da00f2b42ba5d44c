"""Streams give the batch result whatever the batching, and resume after a restart."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.comparing import data_dir
from tradewind.operators import staging
from tradewind.plans import marts, reports
from tradewind.sources.tables import RawTables
from tradewind.streaming import ingest


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files named so they sort in arrival order."""
    tmp = folder + "_tmp"
    df.repartition(parts).write.mode("overwrite").parquet(tmp)
    files = sorted(f for f in os.listdir(tmp) if f.endswith(".parquet"))
    return [os.path.join(tmp, f) for f in files]


def _arrive(files, source, upto):
    os.makedirs(source, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        target = os.path.join(source, f"batch-{i:03d}.parquet")
        if not os.path.exists(target):
            shutil.copy(f, target)


@pytest.fixture(scope="module")
def raw(spark):
    return RawTables(spark, data_dir("odd"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple(map(repr, row)))


def test_order_ingest_resumes_without_loss_or_repeats(spark, raw, scratch):
    orders = raw.orders
    files = _split(orders.unionAll(orders.limit(50)), os.path.join(scratch, "orders"), 5)
    source, table, ckpt = (os.path.join(scratch, x) for x in ("src", "table", "ckpt"))
    _arrive(files, source, 2)
    ingest.start_order_ingest(spark, source, table, ckpt, max_files_per_trigger=1)
    partial = spark.read.parquet(table).count()
    _arrive(files, source, 5)
    ingest.start_order_ingest(spark, source, table, ckpt, max_files_per_trigger=2)
    ingest.start_order_ingest(spark, source, table, ckpt)
    result = spark.read.parquet(table)
    expected = staging.stg_orders(orders)
    assert 0 < partial < result.count()
    assert result.count() == expected.count()
    assert result.exceptAll(expected).count() == 0 and expected.exceptAll(result).count() == 0


def test_payment_totals_ignore_repeats_across_batches(spark, raw, scratch):
    payments = raw.order_payments
    files = _split(payments.unionAll(payments), os.path.join(scratch, "payments"), 4)
    source, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    _arrive(files, source, 1)
    ingest.start_payment_totals(spark, source, out, ckpt, max_files_per_trigger=1)
    _arrive(files, source, 4)
    ingest.start_payment_totals(spark, source, out, ckpt, max_files_per_trigger=1)
    expected = (
        staging.stg_order_payments(payments)
        .groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("total_value"))
    )
    assert _rows(spark.read.parquet(out)) == _rows(expected)


def test_delay_by_state_stream_equals_batch(spark, raw, scratch):
    files = _split(raw.orders, os.path.join(scratch, "orders"), 3)
    source, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    customers = staging.stg_customers(raw.customers)
    _arrive(files, source, 2)
    ingest.start_delay_by_state(spark, source, customers, out, ckpt, max_files_per_trigger=1)
    _arrive(files, source, 3)
    ingest.start_delay_by_state(spark, source, customers, out, ckpt)
    delivery = marts.mart_delivery_analysis(
        marts.mart_orders(
            staging.stg_orders(raw.orders), customers, raw.order_payments, raw.order_items
        ),
        staging.stg_order_items(raw.order_items),
        staging.stg_sellers(raw.sellers),
    )
    batch = reports.delay_by_state(delivery).drop("rank")
    assert _rows(spark.read.parquet(out)) == _rows(batch)


def test_stopping_mid_stream_then_restarting_loses_and_repeats_nothing(spark, raw, scratch):
    import time

    payments = raw.order_payments
    files = _split(payments.unionAll(payments), os.path.join(scratch, "payments"), 6)
    source, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    _arrive(files, source, 6)
    query = ingest.start_payment_totals(
        spark, source, out, ckpt, max_files_per_trigger=1, wait=False
    )
    # Stop wherever the stream happens to be, possibly inside a batch.
    deadline = time.time() + 60
    while query.isActive and (query.lastProgress is None or query.lastProgress["batchId"] < 1):
        if time.time() > deadline:
            break
        time.sleep(0.05)
    query.stop()
    ingest.start_payment_totals(spark, source, out, ckpt, max_files_per_trigger=2)
    expected = (
        staging.stg_order_payments(payments)
        .groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("total_value"))
    )
    assert _rows(spark.read.parquet(out)) == _rows(expected)
