"""Unit economics: revenue, freight cost and contribution margin per purchase month and customer state.

Freight is a cost here, while the sales marts count it as revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.exact import round_ratio
from vitrine.functions.periods import month_start
from vitrine.marts.enriched import delivered
from vitrine.marts.periodic import TOTAL_TYPE

PER_ORDER = T.DecimalType(24, 2)


def unit_economics(enriched: DataFrame) -> DataFrame:
    """One row per (purchase month, customer state as stored) over delivered orders."""
    value, freight = F.col("order_value"), F.col("freight_value")
    margin = value - freight
    sums = (
        delivered(enriched)
        .groupBy(month_start(F.col("order_purchase_timestamp")).alias("month"), "customer_state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(value).cast(TOTAL_TYPE).alias("revenue"),
            F.count(value).alias("_valued"),
            F.sum(freight).cast(TOTAL_TYPE).alias("delivery_cost"),
            F.count(freight).alias("_freighted"),
            F.sum(margin).cast(TOTAL_TYPE).alias("contribution_margin"),
            F.count(margin).alias("_margined"),
        )
    )
    revenue = F.col("revenue")
    return sums.select(
        "month",
        "customer_state",
        "orders",
        "revenue",
        "delivery_cost",
        "contribution_margin",
        round_ratio(revenue, F.col("_valued"), 2, PER_ORDER, scale=2).alias("avg_revenue_per_order"),
        round_ratio(F.col("delivery_cost"), F.col("_freighted"), 2, PER_ORDER, scale=2).alias(
            "avg_delivery_cost_per_order"
        ),
        round_ratio(F.col("contribution_margin"), F.col("_margined"), 2, PER_ORDER, scale=2).alias(
            "avg_margin_per_order"
        ),
        round_ratio(revenue - F.col("delivery_cost"), revenue, 1, T.DecimalType(10, 1), scale=2, factor=100).alias(
            "margin_pct"
        ),
    )
