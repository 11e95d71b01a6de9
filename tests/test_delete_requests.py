"""Delete requests on stored tables (made-up rows)."""

import tempfile

from fixture import feeds
from vitrine.plans.delete_requests import DeleteRequest, apply_delete_requests
from vitrine.plans.refresh import full_refresh_of
from vitrine.plans.store import TableStore


def test_requests_run_in_order_and_refused_ones_change_nothing(spark):
    dest = tempfile.mkdtemp(prefix="requests-")
    full_refresh_of(spark, feeds(spark), dest)
    store = TableStore(spark, dest)

    def rows(table, column, *values):
        return DeleteRequest(table, lambda now: spark.createDataFrame([(v,) for v in values], f"{column} string"))

    requests = [
        rows("customers", "customer_id", "c1", "c4"),  # both have orders
        rows("order_headers", "order_id", "o1", "o4"),  # o1 has a review
        rows("order_reviews", "review_id", "r1", "r1", "unknown"),
        rows("order_headers", "order_id", "o1", "o4"),
        rows("customers", "customer_id", "c1", "c4"),
        rows("sellers", "seller_id", "s1"),
        DeleteRequest("products", lambda now: now["products"].join(now["order_items"], "product_id", "left_anti")),
        rows("product_categories", "product_category_name", "casa"),
        rows("sellers", "seller_id", "unknown"),
    ]
    got = [tuple(r) for r in apply_delete_requests(spark, dest, requests).collect()]
    assert got == [
        (1, "customers", 2, True, 0, 0),
        (2, "order_headers", 2, True, 0, 0),
        (3, "order_reviews", 1, False, 1, 0),
        (4, "order_headers", 2, False, 2, 4),
        (5, "customers", 2, False, 2, 0),
        (6, "sellers", 1, True, 0, 0),
        (7, "products", 1, False, 1, 0),
        (8, "product_categories", 1, False, 1, 0),
        (9, "sellers", 0, False, 0, 0),
    ]
    assert sorted(r.order_id for r in store.read("order_headers").collect()) == ["o2", "o3"]
    assert {r.product_id: r.product_category_name for r in store.read("products").collect()} == {"p1": None, "p3": None}
