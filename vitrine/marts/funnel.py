"""Monthly order funnel over every status.

The stages are independent conditions, not nested steps, so a step rate can exceed 100.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.exact import round_ratio
from vitrine.functions.periods import month_start
from vitrine.schemas import DELIVERED, NOT_APPROVED_STATUSES

RATE = T.DecimalType(10, 1)


def funnel_counts(orders: DataFrame) -> DataFrame:
    """Per purchase month: created, approved, shipped, delivered and completed order counts."""
    status = F.col("order_status")
    approved = status.isNotNull() & ~status.isin(*NOT_APPROVED_STATUSES)
    return orders.groupBy(month_start(F.col("order_purchase_timestamp")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders_created"),
        F.count_if(approved).alias("orders_approved"),
        F.count_if(F.col("order_delivered_carrier_date").isNotNull()).alias("orders_shipped"),
        F.count_if(F.col("order_delivered_customer_date").isNotNull()).alias("orders_delivered"),
        F.count_if(status == DELIVERED).alias("orders_completed"),
    )


def order_funnel(orders: DataFrame) -> DataFrame:
    """Funnel counts with step rates (1 place, NULL on a zero denominator)."""
    def rate(num: str, den: str):
        return round_ratio(F.col(num), F.col(den), 1, RATE, factor=100)

    return funnel_counts(orders).select(
        "month",
        "orders_created",
        "orders_approved",
        "orders_shipped",
        "orders_delivered",
        "orders_completed",
        rate("orders_approved", "orders_created").alias("approval_rate"),
        rate("orders_shipped", "orders_approved").alias("shipping_rate"),
        rate("orders_delivered", "orders_shipped").alias("delivery_rate"),
        rate("orders_completed", "orders_created").alias("completion_rate"),
    )
