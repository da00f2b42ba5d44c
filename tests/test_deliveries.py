"""Distances, open orders, survival and lateness on small made-up orders."""

import datetime as dt
import math

import pytest

from tests.fixtures import ts
from tradewind.plans import lateness, routes, workload

ORDER = (
    "order_id string, customer_id string, order_status string, ordered_at timestamp_ntz, approved_at timestamp_ntz, "
    "shipped_at timestamp_ntz, delivered_at timestamp_ntz, estimated_delivery_at timestamp_ntz"
)
ITEM = "order_id string, order_item_id int, seller_id string"
CUSTOMER = "customer_id string, zip_code string, state string"


def orders(spark, rows):
    """Rows of (order, customer, status, ordered, shipped, delivered)."""
    return spark.createDataFrame([(o, c, s, ts(a), None, ts(b), ts(d), None) for o, c, s, a, b, d in rows], ORDER)


def test_distance_between_zip_prefixes(spark):
    point = "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double"
    first = spark.createDataFrame([("01000", 0.0, 0.0), ("01000", 0.0, 0.0), ("02000", 0.0, 89.0), (None, 5.0, 5.0)], point)
    second = spark.createDataFrame([("02000", 0.0, 91.0), ("02000", None, None), ("03000", None, 1.0)], point)
    placed = orders(spark, [("o1", "c1", "delivered", "2018-01-01 23:00", None, "2018-01-03 01:00"), ("o2", "c2", "shipped", "2018-01-01 23:00", None, None)])
    customers = spark.createDataFrame([("c1", "02000", "RJ"), ("c2", "02000", "RJ")], CUSTOMER)
    items = spark.createDataFrame([("o1", 1, "near"), ("o1", 2, "far"), ("o1", 2, "far"), ("o1", 3, "lost"), ("o1", 4, None), ("o2", 1, "far")], ITEM)
    sellers = spark.createDataFrame([("near", "02000", "RJ"), ("far", "01000", "SP"), ("lost", "03000", "SP")], "seller_id string, zip_code string, state string")
    got = routes.seller_state_distance(placed, customers, items, sellers, routes.zip_centroids(first, second)).collect()
    distance = {r.order_item_id: r.distance_km for r in got}
    assert len(got) == 4 and all(r.delivery_days == 2 for r in got)
    assert distance[1] == 0 and distance[2] == pytest.approx(6371 * math.pi / 2)
    assert distance[3] is None and distance[4] is None


def test_most_open_orders(spark):
    rows = [
        ("o1", None, "delivered", "2018-01-01 10:00", "2018-01-03 10:00", None),
        ("o2", None, "delivered", "2018-01-02 10:00", "2018-01-02 12:00", None),
        # Comes in at the very moment at which o2 is handed over.
        ("o3", None, "shipped", "2018-01-02 12:00", None, None),
        ("o4", None, "canceled", "2018-01-02 11:00", None, None),
        ("o5", None, "delivered", "2018-01-02 11:00", "2018-01-02 11:00", None),
        ("o6", None, None, "2018-01-05 10:00", None, None),
        ("o7", None, "created", None, None, None),
    ]
    items = [(o, 1, "s1") for o, *_ in rows] + [("o1", 2, "s1"), ("o6", 1, "s2"), ("o5", 1, "s3"), ("o1", 3, None)]
    got = workload.seller_open_orders(orders(spark, rows + rows[:1]), spark.createDataFrame(items, ITEM)).collect()
    assert {tuple(r) for r in got} == {
        ("s1", 2, dt.datetime(2018, 1, 2, 10), 2), ("s2", 1, dt.datetime(2018, 1, 5, 10), 1),
    }


def test_survival_counts_orders_under_way(spark):
    rows = [
        ("o1", "c", "delivered", "2018-01-01 10:00", None, "2018-01-03 10:00"),
        ("o2", "c", "delivered", "2018-01-01 10:00", None, "2018-01-05 10:00"),
        ("o3", "c", "shipped", "2018-01-04 10:00", None, None),
        ("o4", "c", "delivered", "2018-01-06 10:00", None, "2018-01-20 10:00"),
        ("o5", "c", "unavailable", "2018-01-01 10:00", None, None),
    ]
    # Seen from 7 January, o3 has lasted three days and o4 one.
    customers = spark.createDataFrame([("c", "1", "SP")], CUSTOMER)
    got = sorted(map(tuple, workload.delivery_survival(orders(spark, rows), customers).collect()))
    assert got == [("SP", 2, 3, 1, pytest.approx(2 / 3)), ("SP", 4, 1, 1, 0.0)]


def facts(spark, n, delivered=True):
    """Orders promised within 5 to 24 days that take 10, or 16 for each fourth; one a day."""
    rows = []
    for i in range(n):
        at = dt.datetime(2017, 1, 1) + dt.timedelta(days=i % 600)
        took = dt.timedelta(days=16 if i % 4 == 0 else 10)
        rows.append((f"o{i}", at, at + dt.timedelta(days=5 + i % 20), at + took if delivered or i % 600 < 400 else None, "SP", 1, 10.0, 1.0, None, "SP"))
    schema = (
        "order_id string, ordered_at timestamp_ntz, estimated_delivery_at timestamp_ntz, delivered_at timestamp_ntz, customer_state string, "
        "items long, price double, freight double, weight double, seller_state string"
    )
    return spark.createDataFrame(rows, schema)


def test_risk_of_late_delivery(spark):
    split = dt.datetime(2018, 2, 5)
    rows = facts(spark, 2400)
    risk = {r.order_id: r.risk for r in lateness.late_delivery_risk(rows, split).collect()}
    scored = [r for r in rows.collect() if r.ordered_at >= split]
    assert set(risk) == {r.order_id for r in scored}
    late = [r.delivered_at > r.estimated_delivery_at for r in scored]
    assert sum(risk.values()) / len(risk) == pytest.approx(sum(late) / len(late), abs=0.05)
    tight, ample = ([risk[r.order_id] for r in scored if (r.estimated_delivery_at - r.ordered_at).days == d] for d in (6, 23))
    assert min(tight) > 0.8 and max(ample) < 0.2
    # What happens to an order after its purchase has no say in its risk.
    later = {r.order_id: r.risk for r in lateness.late_delivery_risk(facts(spark, 2400, delivered=False), split).collect()}
    assert later == pytest.approx(risk, abs=1e-6)
    assert {r.risk for r in lateness.late_delivery_risk(rows, dt.datetime(2016, 1, 1)).collect()} == {0.5}
    assert lateness.late_delivery_risk(rows, dt.datetime(2020, 1, 1)).count() == 0
