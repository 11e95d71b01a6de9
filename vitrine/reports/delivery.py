"""Delivery and review reports: delivery KPIs, ratings by delivery time, per-state and per-lane performance,
review answer times and lifecycle anomalies.

Durations are summed as integer microseconds and divided once, so means are exact up to the final division.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.exact import MICROS_PER_DAY, mean_days, mean_of, micros_between, ratio_pct
from vitrine.functions.periods import month_start
from vitrine.marts.enriched import delivered
from vitrine.marts.satisfaction import on_time
from vitrine.schemas import DELIVERED

MICROS_PER_HOUR = 3_600_000_000
POSITIVE_SCORE = 4

# Delivery-time buckets in days: (label, upper bound inclusive); the last bucket has no upper bound.
DELIVERY_BUCKETS = (("0-7", 7), ("8-14", 14), ("15-21", 21), ("22-30", 30), ("30+", None))

# ASCII white space: space, tab, line feed, carriage return, form feed and vertical tab.
NON_BLANK = "[^ \\t\\n\\r\\f\\x0B]"


def _delivery_micros() -> Column:
    return micros_between(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"))


def delivery_kpis(enriched: DataFrame) -> DataFrame:
    """One row over delivered orders: mean freight, freight share of order totals, on-time rate, mean days."""
    freight, total = F.col("freight_value"), F.col("order_total_value")
    both = freight.isNotNull() & total.isNotNull()
    micros = _delivery_micros().cast("decimal(20,0)")
    sums = delivered(enriched).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(freight).alias("_freight"),
        F.count(freight).alias("_freighted"),
        F.sum(F.when(both, freight)).alias("_share_freight"),
        F.sum(F.when(both, total)).alias("_share_total"),
        F.count_if(on_time()).alias("_on_time"),
        F.sum(micros).alias("_micros"),
        F.count(micros).alias("_timed"),
    )
    return sums.select(
        "orders",
        mean_of(F.col("_freight"), F.col("_freighted")).alias("mean_freight"),
        ratio_pct(F.col("_share_freight"), F.col("_share_total")).alias("freight_share_pct"),
        ratio_pct(F.col("_on_time"), F.col("orders")).alias("on_time_pct"),
        mean_days(F.col("_micros"), F.col("_timed")).alias("mean_delivery_days"),
    )


def _rated_delivered(enriched: DataFrame) -> DataFrame:
    """Delivered orders with both a delivery time and a review score."""
    return delivered(enriched).where(
        F.col("order_delivered_customer_date").isNotNull() & F.col("review_score").isNotNull()
    )


def delivery_bucket(micros: Column) -> Column:
    """Label of the delivery-time bucket of a duration in microseconds (negative durations fall in the first)."""
    expr = None
    for label, upper in DELIVERY_BUCKETS:
        if upper is None:
            expr = expr.otherwise(F.lit(label))
        else:
            cond = micros <= F.lit(upper * MICROS_PER_DAY)
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def rating_by_delivery_bucket(enriched: DataFrame) -> DataFrame:
    """Mean review score and share of positive reviews per delivery-time bucket."""
    score = F.col("review_score")
    sums = (
        _rated_delivered(enriched)
        .groupBy(delivery_bucket(_delivery_micros()).alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(score).alias("_score"),
            F.count_if(score >= POSITIVE_SCORE).alias("_positive"),
        )
    )
    return sums.select(
        "bucket",
        "orders",
        mean_of(F.col("_score"), F.col("orders")).alias("avg_score"),
        ratio_pct(F.col("_positive"), F.col("orders")).alias("positive_pct"),
    )


def rating_delivery_slope(enriched: DataFrame) -> DataFrame:
    """Least-squares change in review score per extra week of delivery, with the intercept.

    Both are NULL when fewer than two distinct delivery times exist.
    """
    weeks = F.col("delivery_days_actual") / 7.0
    score = F.col("review_score").cast("double")
    return (
        _rated_delivered(enriched)
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.regr_slope(score, weeks).alias("slope_per_week"),
            F.regr_intercept(score, weeks).alias("intercept"),
            (F.min(weeks) < F.max(weeks)).alias("_differ"),
        )
        .select(
            "orders",
            F.when(F.col("_differ"), F.col("slope_per_week")).alias("slope_per_week"),
            F.when(F.col("_differ"), F.col("intercept")).alias("intercept"),
        )
    )


def delivery_performance_by_state(enriched: DataFrame) -> DataFrame:
    """Per customer state: delivered orders, mean delivery days, on-time rate and mean freight."""
    micros = _delivery_micros().cast("decimal(20,0)")
    freight = F.col("freight_value")
    sums = (
        delivered(enriched)
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(micros).alias("_micros"),
            F.count(micros).alias("_timed"),
            F.count_if(on_time()).alias("_on_time"),
            F.sum(freight).alias("_freight"),
            F.count(freight).alias("_freighted"),
        )
    )
    return sums.select(
        "customer_state",
        "orders",
        mean_days(F.col("_micros"), F.col("_timed")).alias("avg_delivery_days"),
        ratio_pct(F.col("_on_time"), F.col("orders")).alias("on_time_pct"),
        mean_of(F.col("_freight"), F.col("_freighted")).alias("avg_freight"),
    )


def shipping_lanes(items: DataFrame, enriched: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per lane (seller state, customer state): items, orders, mean item freight and mean delivery days per item."""
    orders = delivered(enriched).select("order_id", "customer_state", _delivery_micros().alias("_order_micros"))
    states = sellers.select("seller_id", "seller_state")
    lines = items.select("order_id", "seller_id", "freight_value").join(orders, "order_id").join(
        states, "seller_id", "left"
    )
    micros = F.col("_order_micros").cast("decimal(20,0)")
    per_order = lines.groupBy("seller_state", "customer_state", "order_id").agg(
        F.count(F.lit(1)).alias("_items"),
        F.sum("freight_value").alias("_freight"),
        F.count("freight_value").alias("_freighted"),
        F.sum(micros).alias("_micros"),
        F.count(micros).alias("_timed"),
    )
    sums = per_order.groupBy("seller_state", "customer_state").agg(
        F.sum("_items").cast("long").alias("items"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("_freight").alias("_freight"),
        F.sum("_freighted").alias("_freighted"),
        F.sum("_micros").alias("_micros"),
        F.sum("_timed").alias("_timed"),
    )
    return sums.select(
        "seller_state",
        "customer_state",
        "items",
        "orders",
        mean_of(F.col("_freight"), F.col("_freighted")).alias("avg_freight"),
        mean_days(F.col("_micros"), F.col("_timed")).alias("avg_delivery_days"),
    )


def review_response_times(reviews: DataFrame) -> DataFrame:
    """Per month of review creation: reviews, answered, mean hours to answer and share with a written comment."""
    answer = micros_between(F.col("review_creation_date"), F.col("review_answer_timestamp")).cast("decimal(20,0)")
    sums = reviews.groupBy(month_start(F.col("review_creation_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("review_answer_timestamp").alias("answered"),
        F.sum(answer).alias("_micros"),
        F.count(answer).alias("_timed"),
        F.count_if(F.coalesce(F.col("review_comment_message").rlike(NON_BLANK), F.lit(False))).alias("_commented"),
    )
    return sums.select(
        "month",
        "reviews",
        "answered",
        F.when(F.col("_timed") != 0, F.col("_micros").cast("double") / (F.col("_timed").cast("double") * float(MICROS_PER_HOUR))).alias(
            "avg_answer_hours"
        ),
        ratio_pct(F.col("_commented"), F.col("reviews")).alias("comment_pct"),
    )


# Lifecycle rules, named as reported: (name, condition). A comparison with a NULL time breaks nothing.
def _anomaly_rules() -> list[tuple[str, Column]]:
    purchase, approved = F.col("order_purchase_timestamp"), F.col("order_approved_at")
    carrier, customer = F.col("order_delivered_carrier_date"), F.col("order_delivered_customer_date")
    status = F.col("order_status")
    return [
        ("approved_before_purchase", approved < purchase),
        ("carrier_before_approved", carrier < approved),
        ("delivered_before_carrier", customer < carrier),
        ("delivered_without_date", (status == DELIVERED) & customer.isNull()),
        ("date_without_delivered", customer.isNotNull() & ~F.coalesce(status == DELIVERED, F.lit(False))),
    ]


def order_timestamp_anomalies(orders: DataFrame) -> DataFrame:
    """Orders whose lifecycle times contradict each other or their status, with the broken rules sorted."""
    broken = F.array_sort(
        F.filter(
            F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in _anomaly_rules()]),
            lambda x: x.isNotNull(),
        )
    )
    return (
        orders.select("order_id", "order_status", broken.alias("_broken"))
        .where(F.size("_broken") > 0)
        .select("order_id", "order_status", F.concat_ws(",", "_broken").alias("anomalies"))
    )


def delivery_estimate_error(enriched: DataFrame) -> DataFrame:
    """Per (purchase month, customer state): how far deliveries landed from their estimate.

    Over delivered orders with a delivery time: orders, mean error in days (delivery minus estimate, negative when
    early), the latest arrival after the estimate in days, and the share delivered after the estimate.
    """
    error = micros_between(F.col("order_estimated_delivery_date"), F.col("order_delivered_customer_date"))
    sums = (
        delivered(enriched)
        .where(F.col("order_delivered_customer_date").isNotNull())
        .groupBy(month_start(F.col("order_purchase_timestamp")).alias("month"), "customer_state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(error.cast("decimal(20,0)")).alias("_error"),
            F.max(error).alias("_latest"),
            F.count_if(error > 0).alias("_late"),
        )
    )
    return sums.select(
        "month",
        "customer_state",
        "orders",
        mean_days(F.col("_error"), F.col("orders")).alias("mean_error_days"),
        (F.col("_latest").cast("double") / float(MICROS_PER_DAY)).alias("max_error_days"),
        ratio_pct(F.col("_late"), F.col("orders")).alias("late_pct"),
    )


def seller_shipping_sla(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller and purchase month: items, items whose order reached the carrier after the item's shipping limit,
    and their share; items of orders not yet handed to a carrier, or without a limit, are not judged.

    `orders` must be the loaded orders the items belong to. The counts are combined per (seller, month) on the map
    side, so a seller with a large share of items adds one partial row per task.
    """
    shipped = orders.select(
        "order_id", "order_delivered_carrier_date", month_start(F.col("order_purchase_timestamp")).alias("month")
    )
    judged = (
        items.select("order_id", "seller_id", "shipping_limit_date")
        .join(shipped, "order_id")
        .where(F.col("order_delivered_carrier_date").isNotNull() & F.col("shipping_limit_date").isNotNull())
    )
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    sums = judged.groupBy("seller_id", "month").agg(
        F.count(F.lit(1)).alias("items"), F.count_if(late).alias("late_items")
    )
    return sums.select("seller_id", "month", "items", "late_items", ratio_pct(F.col("late_items"), F.col("items")).alias("late_pct"))
