"""A delivery added to stored tables gives the tables of a full refresh (made-up rows)."""

import tempfile
from decimal import Decimal as D

import pytest

from fixture import ROWS, feeds, ts
from vitrine.plans.incremental import _merge, incremental_refresh
from vitrine.plans.refresh import MART_NAMES, QUARANTINE, full_refresh_of
from vitrine.plans.store import TableStore
from vitrine.schemas import CUSTOMERS, FEED_NAMES

EARLIER = {name: list(rows) for name, rows in ROWS.items()} | {
    "order_headers": [
        *ROWS["order_headers"],
        ("o5", "c5", "delivered", ts(2018, 3, 1, 10, 0, 0, 123456), None, None, ts(2018, 3, 4), ts(2018, 3, 9)),  # waits for c5
    ],
    "order_items": [
        *ROWS["order_items"],
        ("o5", 1, "p1", "s1", ts(2018, 3, 2, 0, 0, 0, 654321), D("10.00"), D("1.00")),  # waits for o5
        ("o2", 2, "p9", "s1", None, D("5.00"), None),  # waits for p9
    ],
    "order_payments": [*ROWS["order_payments"], ("o6", 1, "boleto", 1, D("7.00"))],
}
DELIVERY = {
    "product_categories": [("novo", "new")],  # known so far only from a product
    "customers": [("c5", "u2", "20000", "rio de janeiro", "RJ"), ("c4", "u3", "01037", "a earlier spelling", "SP"), (None, "u9", None, None, None)],
    "products": [("p9", "raro", None, None, None, None, None, None, None)],
    "order_headers": [
        ("o6", "c4", "delivered", ts(2018, 3, 31), None, None, ts(2018, 4, 2), ts(2018, 4, 9)),
        ("o2", "c2", "canceled", ts(2018, 2, 4), None, None, None, ts(2018, 2, 14)),  # replaces the stored row
        ("o3", "c0", "delivered", ts(2017, 1, 31), None, None, None, ts(2017, 2, 10)),  # replaces it, but c0 is unknown
    ],
    "order_reviews": [("r9", "o6", 4, None, None, ts(2018, 4, 3), None), ("r9", "o6", 4, None, None, ts(2018, 4, 3), None)],
}


def contents(spark, dest):
    store = TableStore(spark, dest)
    return {name: sorted(map(repr, store.read(name).collect())) for name in (*FEED_NAMES, *MART_NAMES, QUARANTINE)}


@pytest.fixture(scope="module")
def wanted(spark):
    dest = tempfile.mkdtemp(prefix="all-")
    full_refresh_of(spark, feeds(spark, {n: EARLIER.get(n, []) + DELIVERY.get(n, []) for n in FEED_NAMES}), dest)
    return contents(spark, dest)


def test_delivery_gives_the_tables_of_a_full_refresh(spark, wanted):
    dest = tempfile.mkdtemp(prefix="incremental-")
    full_refresh_of(spark, feeds(spark, EARLIER), dest)
    delivery = {name: df for name, df in feeds(spark, DELIVERY).items() if name in DELIVERY}
    counts = {r.table_name: (r.rows_before, r.rows_after) for r in incremental_refresh(spark, dest, delivery).collect()}
    got = contents(spark, dest)
    for name in wanted:
        assert got[name] == wanted[name], name
    assert counts["order_headers"] == (4, 5) and counts["products"] == (3, 4)

    before = TableStore(spark, dest).current()
    incremental_refresh(spark, dest, delivery)
    after = TableStore(spark, dest).current()
    assert {n for n in before if before[n].path != after[n].path} <= {QUARANTINE}  # no other table was written again
    assert contents(spark, dest) == wanted


def test_failed_delivery_changes_nothing(spark):
    dest = tempfile.mkdtemp(prefix="incremental-")
    full_refresh_of(spark, feeds(spark, EARLIER), dest)
    before = TableStore(spark, dest).current()
    with pytest.raises(Exception):
        broken = feeds(spark, DELIVERY)["customers"].selectExpr("raise_error('broken file') AS customer_id", "* EXCEPT (customer_id)")
        incremental_refresh(spark, dest, {"customers": broken})
    assert TableStore(spark, dest).current() == before


def test_stored_rows_are_not_shuffled_to_take_in_a_delivery(spark):
    stored = feeds(spark, ROWS)["customers"]
    delivered = feeds(spark, DELIVERY)["customers"].where("customer_id IS NOT NULL")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the tables were large
    try:
        merged = _merge(stored, stored.limit(0).selectExpr("*", "'' AS reason"), delivered, CUSTOMERS, {})
        plan = merged.table._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Exchange hashpartitioning" not in plan
    assert {"c4", "c5"} <= {r.customer_id for r in merged.table.collect()}
