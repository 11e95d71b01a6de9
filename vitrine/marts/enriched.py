"""One wide row per order, and products with their English category name.

`orders_enriched` reproduces a join-then-sum: items, payments and reviews are all joined to the order before the
money is summed, so an order with P payments and R reviews has its item sums and count multiplied by
max(P,1)·max(R,1). Instead of materialising that fan-out, each child table is aggregated per order first (partial
aggregation before the shuffle, and a result co-partitioned by order_id) and the factor is applied afterwards.
`count_items_once=True` gives the per-item figures without the factor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.exact import micros_between, to_micros_days
from vitrine.schemas import DELIVERED

SUM_TYPE = T.DecimalType(20, 2)

ORDERS_ENRICHED_COLUMNS = [
    "order_id",
    "customer_id",
    "customer_unique_id",
    "customer_city",
    "customer_state",
    "order_status",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "delivery_days_actual",
    "delivery_days_estimated",
    "order_value",
    "freight_value",
    "order_total_value",
    "items_count",
    "payment_type",
    "payment_installments",
    "review_score",
    "review_date",
]


def _item_sums(items: DataFrame) -> DataFrame:
    price, freight = F.col("price"), F.col("freight_value")
    return items.groupBy("order_id").agg(
        F.sum(price).alias("_price"),
        F.sum(freight).alias("_freight"),
        F.sum(price + freight).alias("_total"),
        F.count(F.lit(1)).alias("_items"),
    )


def _payment_summary(payments: DataFrame) -> DataFrame:
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_payments"),
        F.max("payment_type").alias("payment_type"),
        F.max("payment_installments").alias("payment_installments"),
    )


def _review_summary(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_reviews"),
        F.max("review_score").alias("review_score"),
        F.max("review_creation_date").alias("review_date"),
    )


def orders_enriched(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    count_items_once: bool = False,
    require_customer: bool = False,
) -> DataFrame:
    """One row per order of any status with customer, money, delivery times, payment and review.

    With `require_customer`, orders without a customer row are dropped by an inner join: pass orders whose
    customer reference is not yet checked, and the join both checks it and adds the customer, in one shuffle.
    """
    cust = customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state")
    base = orders.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ).join(cust, "customer_id", "inner" if require_customer else "left")
    joined = (
        base.join(_item_sums(items), "order_id", "left")
        .join(_payment_summary(payments), "order_id", "left")
        .join(_review_summary(reviews), "order_id", "left")
    )
    if count_items_once:
        factor = F.lit(1).cast("long")
    else:
        factor = F.coalesce(F.col("_payments"), F.lit(1)) * F.coalesce(F.col("_reviews"), F.lit(1))
    fan = factor.cast(T.DecimalType(20, 0))
    purchase = F.col("order_purchase_timestamp")
    return joined.select(
        "order_id",
        "customer_id",
        "customer_unique_id",
        "customer_city",
        "customer_state",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        to_micros_days(micros_between(purchase, F.col("order_delivered_customer_date"))).alias(
            "delivery_days_actual"
        ),
        to_micros_days(micros_between(purchase, F.col("order_estimated_delivery_date"))).alias(
            "delivery_days_estimated"
        ),
        (F.col("_price") * fan).cast(SUM_TYPE).alias("order_value"),
        (F.col("_freight") * fan).cast(SUM_TYPE).alias("freight_value"),
        (F.col("_total") * fan).cast(SUM_TYPE).alias("order_total_value"),
        (F.coalesce(F.col("_items"), F.lit(0)) * factor).cast("long").alias("items_count"),
        "payment_type",
        F.col("payment_installments").cast("int").alias("payment_installments"),
        F.col("review_score").cast("int").alias("review_score"),
        "review_date",
    )


def delivered(enriched: DataFrame) -> DataFrame:
    """Orders whose status is exactly 'delivered'."""
    return enriched.where(F.col("order_status") == DELIVERED)


def products_enriched(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products with `category_english`, NULL for a NULL, missing or untranslated category.

    The lookup holds one row per category name, so the left join never repeats a product; it is small, and AQE
    broadcasts it when its measured size is under the broadcast threshold.
    """
    lookup = categories.select(
        "product_category_name", F.col("product_category_name_english").alias("category_english")
    )
    return products.join(lookup, "product_category_name", "left").select(*products.columns, "category_english")
