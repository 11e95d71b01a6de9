"""Daily, weekly and monthly sales of delivered orders.

`orders_enriched` holds one row per order, so order counts are row counts and need no distinct aggregate; the only
distinct counts are of buyers. Periods come from the wall-clock purchase time and never involve a time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.exact import mean_of
from vitrine.functions.periods import day_of, month_start, week_start
from vitrine.marts.enriched import delivered

TOTAL_TYPE = T.DecimalType(30, 2)


def _sum(col: str) -> Column:
    return F.sum(col).cast(TOTAL_TYPE)


def _mean_total() -> Column:
    """Unrounded mean of the non-NULL order totals."""
    total = F.col("order_total_value")
    return mean_of(F.sum(total), F.count(total)).alias("avg_order_value")


def daily_metrics(enriched: DataFrame) -> DataFrame:
    """One row per purchase date with delivered orders."""
    return (
        delivered(enriched)
        .groupBy(day_of(F.col("order_purchase_timestamp")).alias("date"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_distinct("customer_id").alias("active_customers"),
            _sum("order_total_value").alias("gmv"),
            _mean_total(),
            _sum("order_value").alias("revenue"),
            _sum("freight_value").alias("freight_revenue"),
        )
    )


def weekly_metrics(enriched: DataFrame) -> DataFrame:
    """One row per week (starting Monday) with delivered orders."""
    return (
        delivered(enriched)
        .groupBy(week_start(F.col("order_purchase_timestamp")).alias("week"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_distinct("customer_id").alias("active_customers"),
            _sum("order_total_value").alias("gmv"),
            _mean_total(),
        )
    )


def monthly_metrics(enriched: DataFrame) -> DataFrame:
    """One row per purchase month with delivered orders; buyers are counted as records and as people."""
    return (
        delivered(enriched)
        .groupBy(month_start(F.col("order_purchase_timestamp")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_distinct("customer_id").alias("active_customers"),
            F.count_distinct("customer_unique_id").alias("unique_customers"),
            _sum("order_total_value").alias("gmv"),
            _mean_total(),
            _sum("order_value").alias("revenue"),
            _sum("freight_value").alias("freight_revenue"),
        )
    )
