"""Customer reports: repeat buying, order-count distribution, retention, first category, second orders, LTV.

Every ratio is an exact sum divided once, so the result does not depend on how partial sums were grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.exact import MICROS_PER_DAY, attach_totals, mean_of, micros_between, ratio_pct
from vitrine.functions.periods import month_start, months_between
from vitrine.marts.category import category_of
from vitrine.marts.enriched import delivered
from vitrine.marts.periodic import TOTAL_TYPE


def repeat_rate(cohorts: DataFrame) -> DataFrame:
    """One row: people, people with two or more delivered orders, and their percentage."""
    return cohorts.agg(
        F.count(F.lit(1)).alias("people"),
        F.count_if(F.col("total_orders") >= 2).alias("repeat_people"),
    ).select("people", "repeat_people", ratio_pct(F.col("repeat_people"), F.col("people")).alias("repeat_pct"))


def order_count_distribution(cohorts: DataFrame) -> DataFrame:
    """People and their share for each number of delivered orders."""
    counts = cohorts.groupBy("total_orders").agg(F.count(F.lit(1)).alias("people"))
    total = cohorts.agg(F.count(F.lit(1)).alias("_all"))  # one row
    return attach_totals(counts, total).select(
        "total_orders", "people", ratio_pct(F.col("people"), F.col("_all")).alias("share_pct")
    )


def retention_curve(cohorts: DataFrame, activity: DataFrame) -> DataFrame:
    """Retention by months since first purchase, pooled over the cohorts old enough to reach each month.

    The grid of (cohort, offset) has one row per cohort month and offset, so it is bounded by the number of months
    squared, whatever the number of people.
    """
    last = activity.agg(F.max("activity_month").alias("_last"))  # one row
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = attach_totals(sizes, last).select(
        "cohort_month",
        "cohort_size",
        F.explode(F.sequence(F.lit(0), months_between(F.col("cohort_month"), F.col("_last")))).alias("month_offset"),
    )
    active = activity.select(
        "cohort_month", F.col("months_since_first").alias("month_offset"), "active_customers"
    )
    pooled = (
        grid.join(active, ["cohort_month", "month_offset"], "left")
        .groupBy("month_offset")
        .agg(
            F.count(F.lit(1)).alias("cohorts"),
            F.sum("cohort_size").alias("cohort_people"),
            F.coalesce(F.sum("active_customers"), F.lit(0)).cast("long").alias("active_people"),
        )
    )
    return pooled.select(
        F.col("month_offset").cast("int").alias("month_offset"),
        "cohorts",
        F.col("cohort_people").cast("long").alias("cohort_people"),
        "active_people",
        ratio_pct(F.col("active_people"), F.col("cohort_people")).alias("retention_pct"),
    )


def first_items(items: DataFrame, enriched: DataFrame, products: DataFrame) -> DataFrame:
    """Each person's first item among delivered orders: lowest (purchase time, order id, item id), with category.

    Chosen by a grouped minimum, which is reduced on the map side even for a person with very many orders.
    """
    orders = delivered(enriched).select("order_id", "customer_unique_id", "order_purchase_timestamp")
    cats = products.select("product_id", category_of().alias("category"))
    lines = items.select("order_id", "order_item_id", "product_id").join(orders, "order_id").join(cats, "product_id")
    first = F.min(F.struct("order_purchase_timestamp", "order_id", "order_item_id", "category"))
    return lines.groupBy("customer_unique_id").agg(first.alias("_first")).select(
        "customer_unique_id", F.col("_first.category").alias("first_category")
    )


def first_category_repeat(
    items: DataFrame, enriched: DataFrame, products: DataFrame, cohorts: DataFrame, min_customers: int = 0
) -> DataFrame:
    """Repeat behaviour by the category of each person's first purchase.

    `min_customers` keeps only categories with at least that many people, to hide rates built on a handful.
    """
    joined = first_items(items, enriched, products).join(cohorts, "customer_unique_id")
    sums = joined.groupBy("first_category").agg(
        F.count(F.lit(1)).alias("people"),
        F.sum("total_spent").alias("_spent"),
        F.sum("total_orders").alias("_orders"),
        F.count_if(F.col("total_orders") >= 2).alias("_repeat"),
    )
    return sums.where(F.col("people") >= min_customers).select(
        "first_category",
        "people",
        mean_of(F.col("_spent"), F.col("_orders")).alias("avg_order_value"),
        mean_of(F.col("_orders"), F.col("people")).alias("avg_orders"),
        ratio_pct(F.col("_repeat"), F.col("people")).alias("repeat_pct"),
    )


def time_to_second_order(enriched: DataFrame) -> DataFrame:
    """Each repeat buyer's first and second delivered orders by (purchase time, order id), and the days between.

    Two grouped minimums (the second after removing the first) instead of a rank window, so a person with a very
    large number of orders is reduced on the map side rather than sorted in one task.
    """
    orders = delivered(enriched).select(
        "customer_unique_id", F.struct("order_purchase_timestamp", "order_id").alias("_o")
    )
    first = orders.groupBy("customer_unique_id").agg(F.min("_o").alias("_first"))
    second = (
        orders.join(first, "customer_unique_id")
        .where(F.col("_o") != F.col("_first"))
        .groupBy("customer_unique_id")
        .agg(F.min("_o").alias("_second"), F.first("_first").alias("_first"))
    )
    return second.select(
        "customer_unique_id",
        F.col("_first.order_id").alias("first_order_id"),
        F.col("_second.order_id").alias("second_order_id"),
        (
            micros_between(F.col("_first.order_purchase_timestamp"), F.col("_second.order_purchase_timestamp"))
            .cast("double")
            / float(MICROS_PER_DAY)
        ).alias("days_between"),
    )


def cohort_ltv_curve(enriched: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Cumulative spend per cohort person by months since the cohort month.

    Spend is first summed per (cohort, month offset) -- a table bounded by months squared -- and accumulated over
    a dense grid of offsets with a running window per cohort.
    """
    orders = delivered(enriched).select(
        "customer_unique_id", month_start(F.col("order_purchase_timestamp")).alias("_month"), "order_total_value"
    )
    people = cohorts.select("customer_unique_id", "cohort_month")
    spend = (
        orders.join(people, "customer_unique_id")
        .groupBy("cohort_month", months_between(F.col("cohort_month"), F.col("_month")).alias("month_offset"))
        .agg(F.sum("order_total_value").alias("_spend"))
    )
    last = orders.agg(F.max("_month").alias("_last"))  # one row
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = attach_totals(sizes, last).select(
        "cohort_month",
        "cohort_size",
        F.explode(F.sequence(F.lit(0), months_between(F.col("cohort_month"), F.col("_last")))).alias("month_offset"),
    )
    running = Window.partitionBy("cohort_month").orderBy("month_offset").rowsBetween(Window.unboundedPreceding, 0)
    curve = grid.join(spend, ["cohort_month", "month_offset"], "left").withColumn(
        "cumulative_spend", F.coalesce(F.sum("_spend").over(running), F.lit(0)).cast(TOTAL_TYPE)
    )
    return curve.select(
        "cohort_month",
        F.col("month_offset").cast("int").alias("month_offset"),
        "cohort_size",
        "cumulative_spend",
        mean_of(F.col("cumulative_spend"), F.col("cohort_size")).alias("ltv_per_person"),
    )


def customer_identity_map(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per person: customer records, orders of any status, distinct zip prefixes and distinct states."""
    per_record = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_orders"))
    return (
        customers.join(per_record, "customer_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            F.count(F.lit(1)).alias("customer_records"),
            F.coalesce(F.sum("_orders"), F.lit(0)).cast("long").alias("orders"),
            F.count_distinct("customer_zip_code_prefix").alias("zip_codes"),
            F.count_distinct("customer_state").alias("states"),
        )
    )
