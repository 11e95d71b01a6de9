"""Category performance: per English category, orders, people, revenue, prices, GMV, delivery days and scores.

Items count once each here (no payment or review fan-out), so revenue here will not reconcile with the monthly
marts. Delivery days and scores are order attributes weighted per item.

The aggregation runs in two levels: items are first reduced per (category, order), which collapses the hot
categories on the map side, and the category totals are then summed from those partials; only the people need a
distinct count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.exact import MICROS_PER_DAY, micros_between, round_ratio
from vitrine.marts.enriched import delivered
from vitrine.marts.periodic import TOTAL_TYPE

UNKNOWN = "Unknown"


def category_of(col: str = "category_english"):
    """English category name, or 'Unknown' for a missing or untranslated one."""
    return F.coalesce(F.col(col), F.lit(UNKNOWN))


def delivered_items(items: DataFrame, enriched: DataFrame, products: DataFrame) -> DataFrame:
    """Loaded items of delivered orders with the order's attributes and the item's category."""
    orders = delivered(enriched).select(
        "order_id",
        "customer_unique_id",
        "customer_state",
        "order_purchase_timestamp",
        "delivery_days_actual",
        micros_between(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")).alias(
            "_delivery_micros"
        ),
        "delivery_days_estimated",
        "review_score",
    )
    cats = products.select("product_id", category_of().alias("category"))
    # By order last: what is then summed per order needs no further shuffle.
    return items.join(cats, "product_id").join(orders, "order_id")


def category_performance(items: DataFrame, enriched: DataFrame, products: DataFrame) -> DataFrame:
    """One row per category (English name, else 'Unknown')."""
    price, freight = F.col("price"), F.col("freight_value")
    micros = F.col("_delivery_micros").cast(T.DecimalType(20, 0))
    score = F.col("review_score")
    per_order = (
        delivered_items(items, enriched, products)
        .groupBy("category", "order_id")
        .agg(
            F.first("customer_unique_id").alias("customer_unique_id"),
            F.count(F.lit(1)).alias("_items"),
            F.sum(price).alias("_revenue"),
            F.count(price).alias("_priced"),
            F.sum(price + freight).alias("_gmv"),
            F.sum(micros).alias("_micros"),
            F.count(micros).alias("_timed"),
            F.sum(score).alias("_score"),
            F.count(score).alias("_scored"),
        )
    )
    totals = per_order.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_unique_id").alias("customers"),
        F.sum("_revenue").cast(TOTAL_TYPE).alias("revenue"),
        F.sum("_priced").alias("_priced"),
        F.sum("_gmv").cast(TOTAL_TYPE).alias("total_gmv"),
        F.sum("_micros").alias("_micros"),
        F.sum("_timed").alias("_timed"),
        F.sum("_score").alias("_score"),
        F.sum("_scored").alias("_scored"),
        F.sum("_items").alias("items_sold"),
    )
    return totals.select(
        "category",
        "orders",
        "customers",
        "revenue",
        round_ratio(F.col("revenue"), F.col("_priced"), 2, T.DecimalType(14, 2), scale=2).alias("avg_item_price"),
        "total_gmv",
        round_ratio(
            F.col("_micros"), F.col("_timed").cast(T.DecimalType(38, 0)) * MICROS_PER_DAY, 1, T.DecimalType(14, 1)
        ).alias("avg_delivery_days"),
        round_ratio(F.col("_score"), F.col("_scored"), 2, T.DecimalType(14, 2)).alias("avg_review_score"),
        F.col("items_sold").cast("long").alias("items_sold"),
    )
