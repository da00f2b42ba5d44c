"""The eight edge orders pin the semantics of the order, RFM, segment and delivery marts."""

from decimal import Decimal

import pytest

from tests.fixtures import edge_rows, frames
from tradewind.operators import staging
from tradewind.plans import exploration, marts


@pytest.fixture(scope="module")
def raw(spark):
    return frames(spark, edge_rows(copies_of_o1=6))


@pytest.fixture(scope="module")
def mart(raw):
    return marts.mart_orders(
        staging.stg_orders(raw["raw_orders"]),
        staging.stg_customers(raw["raw_customers"]),
        raw["raw_order_payments"],
        raw["raw_order_items"],
    )


def test_order_mart_has_one_row_per_order(mart):
    rows = {r.order_id: r for r in mart.collect()}
    assert len(rows) == 8 and mart.count() == 8
    assert {o for o, r in rows.items() if r.is_delayed} == {"o1", "o4"}
    o1 = rows["o1"]
    assert (o1.total_payment, o1.payment_count, o1.payment_type) == (Decimal("50.00"), 2, "voucher")
    assert (o1.item_count, o1.total_price, o1.total_freight) == (2, Decimal("40.00"), Decimal("10.00"))
    assert rows["o4"].total_payment is None and rows["o4"].payment_count is None
    assert rows["o4"].item_count is None
    assert rows["o8"].customer_unique_id is None
    assert all(r.is_delayed is not None for r in rows.values())


def test_rfm_and_segments(mart):
    rfm = marts.mart_rfm(mart)
    got = {r.customer_unique_id: (r.recency, r.frequency, r.monetary) for r in rfm.collect()}
    assert got == {
        "u1": (1, 2, Decimal("500.00")),
        "u2": (180, 1, Decimal("80.00")),
        "u3": (181, 1, None),
        "u4": (365, 1, Decimal("499.99")),
        "u5": (366, 1, Decimal("20.00")),
    }
    segments = {r.customer_unique_id: r.segment for r in marts.mart_customer_segments(rfm).collect()}
    assert segments == {
        "u1": "VIP Customers",
        "u2": "Active Customers",
        "u3": "At-Risk Customers",
        "u4": "At-Risk Customers",
        "u5": "Lost Customers",
    }


def test_anchor_ignores_other_statuses(mart):
    anchor = marts.anchor_table(mart).collect()[0].anchor
    assert str(anchor) == "2018-09-01 10:00:00"


def test_true_totals_count_equal_payments(raw):
    mart = marts.mart_orders(
        staging.stg_orders(raw["raw_orders"]),
        staging.stg_customers(raw["raw_customers"]),
        staging.stg_order_payments(raw["raw_order_payments"]),
        raw["raw_order_items"],
        distinct_sums=False,
    )
    got = {r.customer_unique_id: r.monetary for r in marts.mart_rfm(mart).collect()}
    assert got["u1"] == Decimal("550.00")


def test_delivery_mart(raw, mart):
    delivery = marts.mart_delivery_analysis(
        mart,
        staging.stg_order_items(raw["raw_order_items"]),
        staging.stg_sellers(raw["raw_sellers"]),
    )
    rows = sorted(
        (r.order_id, r.seller_id, r.is_delayed, r.actual_delivery_days, r.estimated_delivery_days, r.delay_days)
        for r in delivery.collect()
    )
    assert rows == [
        ("o1", "s1", True, 5, 5, 0),
        ("o1", "s1", True, 5, 5, 0),
        ("o2", None, False, 5, 10, -5),
        ("o4", None, True, 16, 11, 5),
        ("o5", None, False, 9, 9, 0),
        ("o6", None, False, 4, 10, -6),
    ]


def test_exploratory_rfm_reads_raw_rows(spark):
    raw = frames(spark, edge_rows(copies_of_o1=1))
    rfm = exploration.rfm_exploratory(
        raw["raw_orders"], raw["raw_customers"], raw["raw_order_payments"]
    )
    got = {r.customer_unique_id: (r.recency, r.frequency, r.monetary) for r in rfm.collect()}
    assert got == {
        "u1": (1, 2, Decimal("550.00")),
        "u2": (179, 1, Decimal("80.00")),
        "u4": (365, 1, Decimal("499.99")),
        "u5": (366, 1, Decimal("20.00")),
        "u6": (31, 1, Decimal("30.00")),
    }


def test_salted_seller_join_equals_plain_join(spark):
    from tests.comparing import data_dir
    from tradewind.sources.tables import RawTables

    raw = RawTables(spark, data_dir("odd"))
    mart = marts.mart_orders(
        staging.stg_orders(raw.orders), staging.stg_customers(raw.customers),
        raw.order_payments, raw.order_items,
    )
    items, sellers = staging.stg_order_items(raw.order_items), staging.stg_sellers(raw.sellers)
    plain = marts.mart_delivery_analysis(mart, items, sellers)
    salted = marts.mart_delivery_analysis(mart, items, sellers, seller_salt_buckets=7)
    assert plain.count() == salted.count()
    assert plain.exceptAll(salted).count() == 0 and salted.exceptAll(plain).count() == 0
