"""Monthly review satisfaction: mean score, promoter/passive/detractor counts, NPS, on-time versus delayed scores.

An order is on time when its delivery took no longer than estimated, compared on exact instants; a delivered order
with no delivery or estimate time counts as delayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.exact import round_ratio
from vitrine.functions.periods import month_start
from vitrine.marts.enriched import delivered

SCORE = T.DecimalType(10, 2)


def on_time() -> Column:
    """Delivered no later than estimated; FALSE when either duration is NULL."""
    actual, estimated = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    return F.coalesce(actual <= estimated, F.lit(False))


def satisfaction_metrics(enriched: DataFrame) -> DataFrame:
    """One row per purchase month over delivered orders that have a review score."""
    score = F.col("review_score")
    timely = on_time()
    sums = (
        delivered(enriched)
        .where(score.isNotNull())
        .groupBy(month_start(F.col("order_purchase_timestamp")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("reviews_total"),
            F.sum(score).alias("_score"),
            F.count_if(score >= 4).alias("promoters"),
            F.count_if(score == 3).alias("passives"),
            F.count_if(score <= 2).alias("detractors"),
            F.sum(F.when(timely, score)).alias("_on_time_score"),
            F.count_if(timely).alias("_on_time"),
            F.sum(F.when(~timely, score)).alias("_delayed_score"),
            F.count_if(~timely).alias("_delayed"),
        )
    )
    return sums.select(
        "month",
        "reviews_total",
        round_ratio(F.col("_score"), F.col("reviews_total"), 2, SCORE).alias("avg_score"),
        "promoters",
        "passives",
        "detractors",
        round_ratio(
            F.col("promoters") - F.col("detractors"), F.col("reviews_total"), 1, T.DecimalType(10, 1), factor=100
        ).alias("nps"),
        round_ratio(F.col("_on_time_score"), F.col("_on_time"), 2, SCORE).alias("avg_score_on_time"),
        round_ratio(F.col("_delayed_score"), F.col("_delayed"), 2, SCORE).alias("avg_score_delayed"),
    )
