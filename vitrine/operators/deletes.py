"""Deleting parent rows with the declared reference actions.

Deleting orders cascades to their items and payments, is restricted by their reviews (any review still pointing
at a requested order refuses the whole batch), and leaves customers and products alone. Deleting categories sets
the category of their products to NULL. Requests are DataFrames of keys, so a batch of any size is applied with
anti- and semi-joins; only the verdict of the restriction check (one number) reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_TABLES = ("order_headers", "order_items", "order_payments", "order_reviews")


class DeleteRefused(Exception):
    """A requested parent row is still referenced through a restricting reference; nothing was changed."""


def delete_reviews(reviews: DataFrame, review_ids: DataFrame) -> DataFrame:
    """Reviews without the requested ids."""
    return reviews.join(review_ids.select("review_id").distinct(), "review_id", "left_anti")


def restricted_orders(reviews: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Requested orders that a review still references."""
    return order_ids.select("order_id").distinct().join(reviews.select("order_id"), "order_id", "left_semi")


def delete_orders(tables: dict[str, DataFrame], order_ids: DataFrame) -> dict[str, DataFrame]:
    """The order tables after deleting `order_ids`, with items and payments cascaded.

    Raises DeleteRefused when any requested order still has a review, so a batch is applied whole or not at all.
    """
    blockers = restricted_orders(tables["order_reviews"], order_ids).limit(1).count()
    if blockers:
        raise DeleteRefused("a review still references a requested order; the batch was refused")
    keys = order_ids.select("order_id").distinct()
    out = dict(tables)
    for name in ("order_headers", "order_items", "order_payments"):
        out[name] = tables[name].join(keys, "order_id", "left_anti")
    return out


def retire_categories(categories: DataFrame, products: DataFrame, names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lookup without the named categories, products with those categories set to NULL)."""
    gone = names.select("product_category_name").distinct().withColumn("_retired", F.lit(True))
    lookup = categories.join(gone.select("product_category_name"), "product_category_name", "left_anti")
    marked = products.join(gone, "product_category_name", "left")
    updated = marked.withColumn(
        "product_category_name", F.when(F.col("_retired"), F.lit(None).cast("string")).otherwise(F.col("product_category_name"))
    ).select(*products.columns)
    return lookup, updated
