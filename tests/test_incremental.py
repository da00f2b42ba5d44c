"""Marts kept up to date load by load equal marts built from all rows at once."""

import os

import pytest
from pyspark.sql import functions as F

from tests.comparing import data_dir
from tests.fixtures import edge_rows, frames, money, ts
from tradewind import jobs
from tradewind.plans import incremental
from tradewind.sources.schemas import RAW_SCHEMAS
from tradewind.sources.tables import RawTables

MARTS = ("mart_orders", "mart_rfm", "mart_customer_segments", "mart_delivery_analysis")


def assert_marts_equal(spark, warehouse, tables):
    for name in MARTS:
        stored, expected = incremental.read_mart(spark, warehouse, name), getattr(jobs, name)(spark, tables)
        assert stored.dtypes == expected.dtypes
        assert sorted(map(str, stored.collect())) == sorted(map(str, expected.collect())), name


def test_loads_add_up_to_all_rows(spark, scratch):
    tables = data_dir("odd")
    raw = {name: RawTables(spark, tables).table(name) for name in RAW_SCHEMAS}
    part = lambda df: F.pmod(F.xxhash64(*df.columns), F.lit(3))
    incremental.apply_load(spark, scratch, "1", {name: df.where(part(df) > 0) for name, df in raw.items()})
    second = {name: df.where(part(df) < 2) for name, df in raw.items()}
    incremental.apply_load(spark, scratch, "2", second)
    assert_marts_equal(spark, scratch, tables)
    incremental.apply_load(spark, scratch, "2-again", second)
    incremental.apply_load(spark, scratch, "nothing", {name: df.limit(0) for name, df in raw.items()})
    assert_marts_equal(spark, scratch, tables)


def test_only_months_of_touched_orders_are_written(spark, scratch):
    """Ids and amounts are made up: a late payment for o2, bought in January 2018."""
    raw = frames(spark, edge_rows())
    incremental.apply_load(spark, scratch, "a", raw)
    files = lambda: {r[0] for r in spark.read.parquet(f"{scratch}/marts/mart_orders.parquet").select(F.input_file_name()).distinct().collect()}
    before = files()
    payment = spark.createDataFrame([("o2", 2, "voucher", 1, money("7.00"))], RAW_SCHEMAS["raw_order_payments"])
    got = incremental.apply_load(spark, scratch, "b", {n: df.limit(0) for n, df in raw.items()} | {"raw_order_payments": payment})
    assert {r.order_id: r.total_payment for r in got.collect()}["o2"] == money("457.00")
    assert {f.split("purchase_month=")[1][:7] for f in before ^ files()} == {"2018-01"}


def test_a_stopped_load_is_finished_by_applying_it_again(spark, scratch, monkeypatch):
    rows = edge_rows()
    raw = frames(spark, rows)
    later = frames(spark, {n: [] for n in rows} | {"raw_orders": [("o7", "c7", "delivered", ts("2018-08-01 08:00"), None, None, ts("2018-08-09 10:00"), ts("2018-08-20 00:00"))]})
    incremental.apply_load(spark, scratch, "a", raw)
    with monkeypatch.context() as patched:
        patched.setattr(incremental.marts, "mart_rfm", lambda mart: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental.apply_load(spark, scratch, "b", later)
    with pytest.raises(ValueError, match="finish these loads first"):
        incremental.apply_load(spark, scratch, "c", later)
    incremental.apply_load(spark, scratch, "b", later)
    whole = f"{scratch}/whole"
    for name, df in raw.items():
        df.union(later[name]).write.parquet(f"{whole}/{name}.parquet")
    assert_marts_equal(spark, scratch, whole)


def test_the_first_load_writes_the_marts_once_and_can_be_repeated_after_a_stop(spark, scratch, monkeypatch):
    """All rows are made up."""
    raw = frames(spark, edge_rows())
    with monkeypatch.context() as patched:
        patched.setattr(incremental.marts, "mart_rfm", lambda mart: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental.apply_load(spark, scratch, "a", raw)
    incremental.apply_load(spark, scratch, "a", raw)
    assert sorted(os.listdir(f"{scratch}/loads")) == ["begun", "done"]
    for name, df in raw.items():
        df.write.parquet(f"{scratch}/whole/{name}.parquet")
    assert_marts_equal(spark, scratch, f"{scratch}/whole")
