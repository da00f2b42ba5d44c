"""Repeated loads and partitioning change no result."""

import pytest

from tests.comparing import data_dir
from tradewind import jobs
from tradewind.operators import staging
from tradewind.plans import marts
from tradewind.sources.tables import RawTables


class Doubled(RawTables):
    """Raw tables loaded twice over, as a rerun of an appending loader would leave them."""

    def table(self, name):
        df = super().table(name)
        return df.unionAll(df).repartition(3)


def _marts(raw):
    orders = marts.mart_orders(
        staging.stg_orders(raw.orders),
        staging.stg_customers(raw.customers),
        raw.order_payments,
        raw.order_items,
    )
    rfm = marts.mart_rfm(orders)
    return {
        "mart_orders": orders,
        "mart_rfm": rfm,
        "mart_customer_segments": marts.mart_customer_segments(rfm),
        "mart_delivery_analysis": marts.mart_delivery_analysis(
            orders, staging.stg_order_items(raw.order_items), staging.stg_sellers(raw.sellers)
        ),
    }


def _same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_repeated_raw_rows_change_no_mart(spark):
    folder = data_dir("odd")
    once, twice = _marts(RawTables(spark, folder)), _marts(Doubled(spark, folder))
    for name in once:
        assert _same(once[name], twice[name]), name


@pytest.mark.parametrize("name", ["seller_scorecard", "delay_by_seller", "category_sales", "rfm_exploratory"])
def test_results_do_not_depend_on_partitioning(spark, name):
    folder = data_dir("odd")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = getattr(jobs, name)(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = getattr(jobs, name)(spark, folder).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))


def test_rfm_frequencies_sum_to_kept_orders(spark):
    raw = RawTables(spark, data_dir("odd"))
    m = _marts(raw)
    kept = m["mart_orders"].where(marts.delivered_with_time(m["mart_orders"])).where("order_id is not null")
    total = m["mart_rfm"].groupBy().sum("frequency").collect()[0][0]
    assert total == kept.count()
