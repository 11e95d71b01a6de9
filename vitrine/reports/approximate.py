"""Approximate monitoring queries: distinct people, delivery-time percentiles, top products and RFM cut points.

Each trades exactness for a bounded aggregation buffer per group: HyperLogLog sketches for distinct counts and
quantile summaries for percentiles, so the cost no longer depends on the number of distinct values per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.exact import attach_totals
from vitrine.functions.periods import month_start
from vitrine.marts.category import delivered_items
from vitrine.marts.enriched import delivered
from vitrine.marts.rfm import rfm_measures, segment_of

# log2 of the HyperLogLog sketch size: 2^16 buckets give a relative standard error near 0.4%, so estimates are
# within 2% with a wide margin; small groups stay in the sketch's exact list mode.
SKETCH_LG_K = 16
# Accuracy parameter of the quantile summaries: relative rank error about 1 / 10,000.
PERCENTILE_ACCURACY = 10_000
QUINTILE_CUTS = [0.2, 0.4, 0.6, 0.8]
# More days than any recency, so that one number orders people by frequency first and recency second.
RECENCY_SPAN = 10_000_000


def approx_people() -> Column:
    """Estimated distinct non-NULL people of a group, from a mergeable HyperLogLog sketch."""
    sketch = F.hll_sketch_agg(F.col("customer_unique_id"), SKETCH_LG_K)
    return F.hll_sketch_estimate(sketch).cast("double").alias("approx_people")


def approx_monthly_people(enriched: DataFrame) -> DataFrame:
    """Per purchase month of delivered orders: exact order count and estimated distinct people."""
    return (
        delivered(enriched)
        .groupBy(month_start(F.col("order_purchase_timestamp")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            approx_people(),
        )
    )


def approx_category_buyers(items: DataFrame, enriched: DataFrame, products: DataFrame) -> DataFrame:
    """Per category of delivered items: exact item count and estimated distinct buyers."""
    return (
        delivered_items(items, enriched, products)
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("items"),
            approx_people(),
        )
    )


def approx_delivery_percentiles(enriched: DataFrame) -> DataFrame:
    """Per purchase month: delivered orders with a delivery time, and estimated median and 90th percentile days."""
    days = F.col("delivery_days_actual")
    cuts = F.percentile_approx(days, [0.5, 0.9], PERCENTILE_ACCURACY)
    return (
        delivered(enriched)
        .where(days.isNotNull())
        .groupBy(month_start(F.col("order_purchase_timestamp")).alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), cuts.alias("_p"))
        .select("month", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))
    )


def approx_top_products(items: DataFrame, k: int = 10) -> DataFrame:
    """The `k` most sold products by item count, ranked; ties by product id.

    Counting per product is a map-side-combined aggregation whose result has one row per product, and the top `k`
    are taken per partition before the final merge, so no step holds more than `k` rows per task beyond the counts.
    """
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    top = counts.orderBy(F.col("_n").desc(), F.col("product_id").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("_n").desc(), F.col("product_id").asc())).cast("int").alias("rank"),
        "product_id",
        F.col("_n").cast("double").alias("approx_items"),
    )


def _score_from_cuts(value: Column, cuts: Column, descending: bool) -> Column:
    """1-5 score: 1 + the number of cut points the value exceeds (or falls below, when lower is better)."""
    passed = F.filter(cuts, lambda c: (value < c) if descending else (value > c))
    score = F.size(passed) + 1
    return F.when(value.isNull(), F.lit(5 if not descending else 1)).otherwise(score).cast("int")


def approx_rfm_segments(enriched: DataFrame) -> DataFrame:
    """RFM scores from approximate quintile cut points of recency, frequency and spend, and the rule segment.

    One pass computes the twelve cut points; every person is then scored against them with no sort at all, which
    replaces three global sorts by one aggregation. Tied values share a score, unlike exact quintiles. Most people have
    one order, so frequency is cut together with recency: of two people with equally many orders, the later buyer is ahead.
    """
    measures = rfm_measures(enriched)
    habit = F.col("frequency") * RECENCY_SPAN - F.col("recency_days")
    cuts = measures.agg(
        F.percentile_approx("recency_days", QUINTILE_CUTS, PERCENTILE_ACCURACY).alias("_r"),
        F.percentile_approx(habit, QUINTILE_CUTS, PERCENTILE_ACCURACY).alias("_f"),
        F.percentile_approx("monetary", QUINTILE_CUTS, PERCENTILE_ACCURACY).alias("_m"),
    )
    scored = attach_totals(measures, cuts).select(
        "customer_unique_id",
        "recency_days",
        "frequency",
        "monetary",
        _score_from_cuts(F.col("recency_days"), F.col("_r"), descending=True).alias("r_score"),
        _score_from_cuts(habit, F.col("_f"), descending=False).alias("f_score"),
        _score_from_cuts(F.col("monetary"), F.col("_m"), descending=False).alias("m_score"),
    )
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return scored.select(
        "*",
        F.concat(r.cast("string"), f.cast("string"), m.cast("string")).alias("rfm_score"),
        segment_of(r, f, m).alias("segment"),
    )
