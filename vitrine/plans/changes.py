"""Writing jobs that change stored raw tables: order deletions, category retirement and insert-if-absent merges.

Each reads the current tables of a `TableStore`, computes the new versions with DataFrame operations and commits
them together, so readers see either the old tables or all the new ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators.dedupe import merge_new_keys
from vitrine.operators.deletes import ORDER_TABLES, delete_orders, delete_reviews, retire_categories
from vitrine.plans.store import TableStore
from vitrine.session import stored_keys

CHANGE_SCHEMA = "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint"


def apply_order_deletions(spark: SparkSession, store_root: str, review_ids: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Delete the requested reviews, then the requested orders with their items and payments; commit the four
    tables and return per-table counts. A restricted batch raises before anything is written."""
    store = TableStore(spark, store_root)
    before = {name: store.current()[name] for name in ORDER_TABLES}
    tables = {name: store.read(name) for name in ORDER_TABLES}
    review_ids, _ = stored_keys(review_ids.select("review_id").distinct())
    order_ids, _ = stored_keys(order_ids.select("order_id").distinct())
    tables["order_reviews"] = delete_reviews(tables["order_reviews"], review_ids)
    tables = delete_orders(tables, order_ids)
    run = store.begin()
    for name in ORDER_TABLES:
        run.write(name, tables[name])
    after = run.commit(list(ORDER_TABLES))
    rows = [(n, before[n].rows, before[n].rows - after[n].rows, after[n].rows) for n in ORDER_TABLES]
    return spark.createDataFrame(rows, CHANGE_SCHEMA)


def retire_categories_in_store(spark: SparkSession, store_root: str, names: DataFrame) -> DataFrame:
    """Delete the named categories from the stored lookup and set them to NULL on stored products; returns
    the stored products after the change."""
    store = TableStore(spark, store_root)
    lookup, products = retire_categories(store.read("product_categories"), store.read("products"), names)
    run = store.begin()
    run.write("product_categories", lookup)
    run.write("products", products)
    run.commit(["product_categories", "products"])
    return store.read("products")


def merge_into_store(spark: SparkSession, store_root: str, table: str, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Insert the batch rows whose key is not yet in stored `table` (existing rows win); returns the new table."""
    store = TableStore(spark, store_root)
    merged = merge_new_keys(store.read(table), batch, key)
    run = store.begin()
    run.write(table, merged)
    run.commit([table])
    return store.read(table)
