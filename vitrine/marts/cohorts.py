"""Customer cohorts by first-purchase month, and their monthly activity.

People are `customer_unique_id`; a person may own several customer records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.exact import round_ratio
from vitrine.functions.periods import month_start, months_between
from vitrine.marts.enriched import delivered
from vitrine.marts.periodic import TOTAL_TYPE


def customer_cohorts(enriched: DataFrame) -> DataFrame:
    """One row per person with a delivered order: cohort month, first purchase, order count and total spend.

    Orders are unique in `orders_enriched`, so the order count is a row count.
    """
    first = F.min("order_purchase_timestamp")
    return (
        delivered(enriched)
        .groupBy("customer_unique_id")
        .agg(
            first.alias("first_order_date"),
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("order_total_value").cast(TOTAL_TYPE).alias("total_spent"),
        )
        .select(
            "customer_unique_id",
            month_start(F.col("first_order_date")).alias("cohort_month"),
            "first_order_date",
            "total_orders",
            "total_spent",
        )
    )


def person_months(enriched: DataFrame) -> DataFrame:
    """Distinct (person, purchase month) pairs of delivered orders."""
    return (
        delivered(enriched)
        .select("customer_unique_id", month_start(F.col("order_purchase_timestamp")).alias("activity_month"))
        .distinct()
    )


def cohort_activity(enriched: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Active people per (cohort month, activity month), with cohort size and retention percentage.

    `month_number` keeps only the month field of the elapsed interval, so month 12 reads 0 and 13 reads 1;
    `months_since_first` is the full count of months.
    """
    people = cohorts.select("customer_unique_id", "cohort_month")
    active = (
        person_months(enriched)
        .join(people, "customer_unique_id")
        .groupBy("cohort_month", "activity_month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = months_between(F.col("cohort_month"), F.col("activity_month"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "activity_month",
        (since % 12).cast("int").alias("month_number"),
        since.alias("months_since_first"),
        "active_customers",
        "cohort_size",
        round_ratio(F.col("active_customers"), F.col("cohort_size"), 1, T.DecimalType(10, 1), factor=100).alias(
            "retention_pct"
        ),
    )
