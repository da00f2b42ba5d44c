"""Overdue alerts: hand-made orders, and the same result however real rows arrive."""

import os
import time

from tests.comparing import assert_same_rows, data_dir
from tests.fixtures import ts
from tradewind import sqltext
from tradewind.sources.schemas import RAW_ORDERS
from tradewind.sources.tables import RawTables
from tradewind.streaming import alerts


def _arrive(df, source):
    """Append ``df`` to the streamed folder as one file, newer than all before it."""
    df.coalesce(1).write.mode("append").parquet(source)
    time.sleep(0.05)


def _order(order, status, ordered, delivered, estimate):
    return (order, "c", status, ts(ordered), None, None, ts(delivered), ts(estimate))


def test_reports_come_with_the_clock_and_are_withdrawn(spark, scratch):
    source, table, checkpoint = (os.path.join(scratch, x) for x in ("src", "table", "checkpoint"))

    def after(*rows):
        _arrive(spark.createDataFrame(rows, RAW_ORDERS), source)
        alerts.start_overdue_alerts(spark, source, table, checkpoint)
        found = alerts.standing_alerts(spark.read.parquet(table)).collect()
        return {r.order_id: (r.estimated_delivery_at, r.delivered_at) for r in found}

    estimate = "2018-01-10 00:00"
    first = after(
        _order("silent", "shipped", "2018-01-01 10:00", None, estimate),
        _order("proved", "shipped", "2018-01-01 10:00", None, estimate),
        _order("moved", "shipped", "2018-01-01 10:00", None, estimate),
        _order("off", "canceled", "2018-01-01 10:00", None, estimate),
        _order("spelt", "Canceled", "2018-01-01 10:00", None, estimate),
        _order("open", None, "2018-01-01 10:00", None, None),
        # The clock stands exactly at the estimate, which is not yet later.
        _order(None, "created", "2018-01-10 00:00", None, "2018-01-02 00:00"),
    )
    assert first == {}
    # One later order moves the clock; no further row of the others is needed.
    second = after(_order("new", "created", "2018-01-10 00:01", None, "2018-02-01 00:00"))
    assert second == {name: (ts(estimate), None) for name in ("silent", "proved", "moved", "spelt")}
    # Rows older than the clock still count.
    third = after(
        _order("silent", "delivered", "2018-01-01 10:00", "2018-01-12 09:30", estimate),
        _order("proved", "delivered", "2018-01-01 10:00", estimate, estimate),
        _order("moved", "shipped", "2018-01-01 10:00", None, "2018-01-20 00:00"),
        _order("late row", "shipped", "2017-12-01 10:00", None, "2018-01-05 00:00"),
    )
    assert third == {
        "silent": (ts(estimate), ts("2018-01-12 09:30")),
        "spelt": (ts(estimate), None),
        "late row": (ts("2018-01-05 00:00"), None),
    }
    fourth = after(_order("last", "created", "2018-01-21 00:00", None, None))
    assert fourth == {**third, "moved": (ts("2018-01-20 00:00"), None)}


def test_order_of_arrival_repeats_and_restarts_change_nothing(spark, scratch):
    source, table, checkpoint = (os.path.join(scratch, x) for x in ("src", "table", "checkpoint"))
    orders = RawTables(spark, data_dir("odd")).orders
    newest, oldest = orders.where("order_purchase_timestamp >= '2018-03-01'"), orders.where("order_purchase_timestamp < '2018-03-01'")
    for part in (newest, oldest, orders.where("order_purchase_timestamp is null"), newest):
        _arrive(part, source)
        alerts.start_overdue_alerts(spark, source, table, checkpoint, max_files_per_trigger=1)
    found = alerts.standing_alerts(spark.read.parquet(table))
    assert assert_same_rows(found, data_dir("odd"), sqltext.statement("overdue_order_alerts")) > 0


def test_orders_that_share_a_group_are_reported_each_at_its_own_estimate(spark, scratch):
    source, table, checkpoint = (os.path.join(scratch, x) for x in ("src", "table", "checkpoint"))
    days = ("2018-01-05 00:00", "2018-01-07 00:00", "2018-03-01 00:00")
    orders = [_order(day, "shipped", "2018-01-01 10:00", None, day) for day in days]
    for clock, passed in (("2018-01-06 00:00", 1), ("2018-01-08 00:00", 2)):
        _arrive(spark.createDataFrame([*orders, _order(None, "created", clock, None, None)], RAW_ORDERS), source)
        alerts.start_overdue_alerts(spark, source, table, checkpoint, groups=1)
        changes = spark.read.parquet(table)
        # One change an order: rows that come again report nothing anew.
        assert sorted((r.order_id, r.change) for r in changes.collect()) == [(day, 1) for day in days[:passed]]
        orders = orders[:1]
