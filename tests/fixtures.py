"""Small raw tables built in the tests, with the edge cases the models must get right.

Every id, time and amount here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tradewind.sources.schemas import RAW_SCHEMAS


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


def money(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


# order, person, status, ordered, delivered, estimate, payments, items (seller, price, freight)
EDGE_ORDERS = [
    ("o1", "u1", "delivered", "2018-08-31 10:00", "2018-09-05 15:00", "2018-09-05 00:00",
     [("credit_card", "50.00"), ("voucher", "50.00")], [("s1", "40.00", "10.00"), ("s1", "40.00", "10.00")]),
    ("o2", "u1", "delivered", "2018-01-10 09:00", "2018-01-15 09:00", "2018-01-20 00:00",
     [("boleto", "450.00")], [("s2", "440.00", "10.00")]),
    ("o3", "u2", "delivered", "2018-03-05 23:00", "2018-03-06 01:00", None,
     [("credit_card", "80.00")], []),
    ("o4", "u3", "delivered", "2018-03-04 08:00", "2018-03-20 12:00", "2018-03-15 00:00", [], []),
    ("o5", "u4", "delivered", "2017-09-01 08:00", "2017-09-10 00:00", "2017-09-10 00:00",
     [("credit_card", "499.99")], []),
    ("o6", "u5", "delivered", "2017-08-31 08:00", "2017-09-04 08:00", "2017-09-10 00:00",
     [("boleto", "20.00")], []),
    ("o7", "u6", "delivered", "2018-08-01 08:00", None, "2018-08-20 00:00", [("boleto", "30.00")], []),
    ("o8", None, "canceled", "2018-10-01 08:00", None, "2018-10-20 00:00", [], []),
]


def edge_rows(copies_of_o1: int = 6) -> dict[str, list[tuple]]:
    """Raw rows of the edge orders; o1 and its child rows are loaded ``copies_of_o1`` times."""
    rows: dict[str, list[tuple]] = {name: [] for name in RAW_SCHEMAS}
    for order, person, status, ordered, delivered, estimate, payments, items in EDGE_ORDERS:
        copies = copies_of_o1 if order == "o1" else 1
        customer = "c" + order[1:]
        for _ in range(copies):
            rows["raw_orders"].append(
                (order, customer, status, ts(ordered), None, None, ts(delivered), ts(estimate))
            )
            for seq, (ptype, value) in enumerate(payments, start=1):
                rows["raw_order_payments"].append((order, seq, ptype, 1, money(value)))
            for n, (seller, price, freight) in enumerate(items, start=1):
                rows["raw_order_items"].append(
                    (order, n, "p1", seller, None, money(price), money(freight))
                )
        if person is not None:
            rows["raw_customers"].append((customer, person, "01037", "city", "SP"))
    rows["raw_sellers"].append(("s1", "02000", "city", "RJ"))
    return rows


def frames(spark, rows: dict[str, list[tuple]]):
    return {name: spark.createDataFrame(rows[name], RAW_SCHEMAS[name]) for name in RAW_SCHEMAS}
