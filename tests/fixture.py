"""A four-order marketplace small enough to work out every mart by hand.

The ids, places and amounts are made up for the tests.
"""

import datetime as dt
from decimal import Decimal as D

from vitrine.schemas import FEED_BY_NAME


def ts(*parts):
    return dt.datetime(*parts)


ROWS = {
    "product_categories": [("casa", "home")],
    "customers": [
        ("c1", "u1", "01037", "sao paulo", "SP"),
        ("c2", "u1", "01037", "sao paulo", "SP"),
        ("c3", "u2", "20000", "rio de janeiro", "RJ"),
        ("c4", "u3", "01037", "sao paulo", "SP"),
    ],
    "sellers": [("s1", "01037", "sao paulo", "SP")],
    "geolocation": [("01037", D("-23.5"), D("-46.6"), "sao paulo", "SP")],
    "products": [
        ("p1", "casa", 10, 100, 1, 500, 10, 10, 10),
        ("p2", "novo", 10, 100, 1, 500, 10, 10, 10),
        ("p3", None, None, None, None, 500, 10, 10, 10),
    ],
    "order_headers": [
        ("o1", "c1", "delivered", ts(2017, 1, 10, 12), ts(2017, 1, 10, 13), ts(2017, 1, 11), ts(2017, 1, 15), ts(2017, 1, 20)),
        ("o2", "c2", "delivered", ts(2018, 2, 4), ts(2018, 2, 4, 1), ts(2018, 2, 5), ts(2018, 2, 24), ts(2018, 2, 14)),
        ("o3", "c3", "delivered", ts(2017, 1, 31), ts(2017, 1, 31, 1), ts(2017, 2, 1), None, ts(2017, 2, 10)),
        ("o4", "c4", "canceled", ts(2017, 1, 20), ts(2017, 1, 20, 1), ts(2017, 1, 21), None, ts(2017, 1, 30)),
    ],
    "order_items": [
        ("o1", 1, "p1", "s1", ts(2017, 1, 12), D("100.00"), D("10.00")),
        ("o1", 2, "p2", "s1", ts(2017, 1, 12), D("50.00"), D("5.00")),
        ("o2", 1, "p1", "s1", ts(2018, 2, 6), D("80.00"), D("8.00")),
        ("o3", 1, "p3", "s1", ts(2017, 2, 2), D("20.00"), D("30.00")),
    ],
    "order_payments": [
        ("o1", 1, "credit_card", 3, D("300.00")),
        ("o1", 2, "voucher", 1, D("30.00")),
        ("o2", 1, "boleto", 1, D("88.00")),
    ],
    "order_reviews": [
        ("r1", "o1", 5, None, "otimo", ts(2017, 1, 16), ts(2017, 1, 17)),
        ("r2", "o2", 2, None, None, ts(2018, 2, 25), ts(2018, 2, 26)),
        ("r3", "o2", 3, None, None, ts(2018, 2, 26), None),
        ("r4", "o3", 1, "ruim", "nao chegou", ts(2017, 2, 11), ts(2017, 2, 12)),
    ],
}


def feeds(spark, rows=None):
    rows = rows or ROWS
    return {name: spark.createDataFrame(rows.get(name, []), FEED_BY_NAME[name].schema) for name in FEED_BY_NAME}
