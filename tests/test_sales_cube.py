"""The sales cube on a few orders with totals worked out by hand."""

from vitrine.reports.sales import sales_cube


def test_people_and_orders_count_once(spark):
    orders = [("o1", "ana", "SP", "card"), ("o2", "ana", "RJ", None), ("o3", "rui", "SP", "card")]
    enriched = spark.createDataFrame(
        [(*o, "delivered") for o in orders],
        "order_id string, customer_unique_id string, customer_state string, payment_type string, order_status string",
    ).selectExpr("*", "timestamp_ntz'2018-01-05 10:00:00' AS order_purchase_timestamp")
    items = spark.createDataFrame(
        [("o1", "p1", 1), ("o1", "p1", 1), ("o1", "p2", 5), ("o2", "p1", 1), ("o3", "p2", None)],
        "order_id string, product_id string, price int",
    ).selectExpr("order_id", "product_id", "CAST(price AS decimal(10, 2)) AS price")
    products = spark.createDataFrame([("p1", "toys"), ("p2", "books")], "product_id string, category_english string")
    rows = sales_cube(items, enriched, products).collect()
    found = {(r.filters, r.customer_state, r.category, r.payment_type): (r.orders, r.people, r.items, r.revenue) for r in rows}
    assert len(found) == len(rows)
    assert len({r.filters for r in rows}) == 16
    assert found["", None, None, None] == (3, 2, 5, 8)
    assert found["month", None, None, None] == (3, 2, 5, 8)
    assert found["category", None, "toys", None] == (2, 1, 3, 3)
    assert found["category", None, "books", None] == (2, 2, 2, 5)
    assert found["customer_state", "SP", None, None] == (2, 2, 4, 7)
    assert found["payment_type", None, None, None] == (1, 1, 1, 1)
    assert found["customer_state,category", "SP", "books", None] == (2, 2, 2, 5)
    assert sales_cube(items.limit(0), enriched, products).collect() == []


def test_rows_are_not_shuffled_once_for_each_set(spark):
    orders = "order_id string, customer_unique_id string, customer_state string, payment_type string, order_status string"
    enriched = spark.createDataFrame([], orders + ", order_purchase_timestamp timestamp_ntz")
    items = spark.createDataFrame([], "order_id string, product_id string, price decimal(10, 2)")
    cube = sales_cube(items, enriched, spark.createDataFrame([], "product_id string, category_english string"))
    plan = cube._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan and plan.index("Generate") < plan.index("RepartitionByExpression")
