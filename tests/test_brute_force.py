"""Rollups and RFM against plain-Python versions on generated rows (with nulls and repeats)."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tradewind.operators import rollups, staging
from tradewind.plans import marts
from tradewind.sources.schemas import RAW_ORDER_ITEMS, RAW_ORDER_PAYMENTS, RAW_ORDERS

ids = st.sampled_from(["a", "b", "c", None])
money = st.one_of(st.none(), st.sampled_from([Decimal("0.00"), Decimal("10.00"), Decimal("10.50"), Decimal("99.99")]))
payment_rows = st.lists(
    st.tuples(ids, st.one_of(st.none(), st.integers(1, 3)), st.sampled_from(["boleto", "voucher", "credit_card", None]),
              st.just(1), money),
    max_size=12,
)
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _by_order(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    return groups


@SLOW
@given(payment_rows)
def test_payment_rollup(spark, rows):
    df = spark.createDataFrame(rows, RAW_ORDER_PAYMENTS)
    got = {r.order_id: (r.total_payment, r.payment_count, r.payment_type) for r in rollups.payment_rollup(df).collect()}
    expected = {}
    for order, group in _by_order(rows).items():
        values = {r[4] for r in group if r[4] is not None}
        seqs = {r[1] for r in group if r[1] is not None}
        types = [r[2] for r in group if r[2] is not None]
        expected[order] = (sum(values) if values else None, len(seqs), max(types) if types else None)
    assert got == expected


item_rows = st.lists(
    st.tuples(ids, st.one_of(st.none(), st.integers(1, 3)), st.just("p"), st.just("s"), st.none(), money, money),
    max_size=12,
)


@SLOW
@given(item_rows)
def test_item_rollup(spark, rows):
    df = spark.createDataFrame(rows, RAW_ORDER_ITEMS)
    got = {r.order_id: (r.item_count, r.total_price, r.total_freight) for r in rollups.item_rollup(df).collect()}
    expected = {}
    for order, group in _by_order(rows).items():
        items = {r[1] for r in group if r[1] is not None}
        prices = {r[5] for r in group if r[5] is not None}
        freights = {r[6] for r in group if r[6] is not None}
        expected[order] = (len(items), sum(prices) if prices else None, sum(freights) if freights else None)
    assert got == expected


BASE = dt.datetime(2018, 1, 1)
order_rows = st.lists(
    st.tuples(
        st.sampled_from(["o1", "o2", "o3", "o4", None]),
        st.sampled_from(["c1", "c2", None]),
        st.sampled_from(["delivered", "Delivered", "canceled", None]),
        st.integers(0, 400).map(lambda d: BASE + dt.timedelta(days=d, hours=d % 24)),
        st.none(),
        st.none(),
        st.one_of(st.none(), st.integers(0, 30).map(lambda d: BASE + dt.timedelta(days=d + 200))),
        st.none(),
    ),
    min_size=1,
    max_size=10,
)


@SLOW
@given(order_rows)
def test_rfm_over_orders_without_customers_or_payments(spark, rows):
    orders = spark.createDataFrame(rows, RAW_ORDERS)
    customers = spark.createDataFrame([], "customer_id string, customer_unique_id string, zip_code string, city string, state string")
    empty_payments = spark.createDataFrame([], RAW_ORDER_PAYMENTS)
    empty_items = spark.createDataFrame([], RAW_ORDER_ITEMS)
    mart = marts.mart_orders(staging.stg_orders(orders), customers, empty_payments, empty_items)
    got = [(r.customer_unique_id, r.recency, r.frequency, r.monetary) for r in marts.mart_rfm(mart).collect()]
    kept = [r for r in set(rows) if r[2] == "delivered" and r[6] is not None]
    if not kept:
        assert got == []
        return
    anchor = max(r[3] for r in kept) + dt.timedelta(days=1)
    last = max(r[3] for r in kept)
    frequency = sum(1 for r in kept if r[0] is not None)
    assert got == [(None, (anchor.date() - last.date()).days, frequency, None)]


@SLOW
@given(st.lists(st.tuples(st.text(alphabet="abcdef", min_size=1, max_size=3), st.integers(0, 5)), max_size=15, unique_by=lambda r: r[0]))
def test_rank_descending(spark, rows):
    from tradewind.plans.reports import rank_descending

    df = spark.createDataFrame(rows, "k string, v bigint")
    got = {r.k: r.rank for r in rank_descending(df, "v").collect()}
    assert got == {k: 1 + sum(1 for _, w in rows if w > v) for k, v in rows}
