"""Reports on RFM segments: segment summary, win-back audience and reactivation potential."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.exact import attach_totals, mean_of, ratio_pct
from vitrine.marts.category import category_of
from vitrine.marts.enriched import delivered
from vitrine.marts.periodic import TOTAL_TYPE

AT_RISK = "At Risk"
WINBACK_MIN_DAYS = 60
REACTIVATION_RATES = (0.10, 0.20)


def rfm_summary(rfm: DataFrame) -> DataFrame:
    """Per segment: people, share of people, share of spend and mean lifetime value (unrounded)."""
    per_segment = rfm.groupBy("segment").agg(
        F.count(F.lit(1)).alias("people"),
        F.sum("monetary").alias("_spend"),
        F.count("monetary").alias("_spenders"),
    )
    totals = rfm.agg(F.count(F.lit(1)).alias("_all"), F.sum("monetary").alias("_all_spend"))
    return attach_totals(per_segment, totals).select(
        "segment",
        "people",
        ratio_pct(F.col("people"), F.col("_all")).alias("people_pct"),
        ratio_pct(F.col("_spend"), F.col("_all_spend")).alias("spend_pct"),
        mean_of(F.col("_spend"), F.col("_spenders")).alias("mean_ltv"),
    )


def winback_audience(
    rfm: DataFrame, items: DataFrame, enriched: DataFrame, products: DataFrame, min_days: int = WINBACK_MIN_DAYS
) -> DataFrame:
    """'At Risk' people inactive for at least `min_days`, with the category they spent most on (ties by name)."""
    audience = rfm.where((F.col("segment") == AT_RISK) & (F.col("recency_days") >= min_days)).select(
        "customer_unique_id", "recency_days", "monetary"
    )
    orders = delivered(enriched).select("order_id", "customer_unique_id").join(
        audience.select("customer_unique_id"), "customer_unique_id", "left_semi"
    )
    cats = products.select("product_id", category_of().alias("category"))
    spend = (
        items.select("order_id", "product_id", "price")
        .join(orders, "order_id")
        .join(cats, "product_id")
        .groupBy("customer_unique_id", "category")
        .agg(F.sum("price").cast(TOTAL_TYPE).alias("_spend"))
    )
    best = F.min(F.struct(F.col("_spend").isNull(), -F.col("_spend"), F.col("category"), F.col("_spend")))
    top = spend.groupBy("customer_unique_id").agg(best.alias("_top"))
    return audience.join(top, "customer_unique_id", "left").select(
        "customer_unique_id",
        "recency_days",
        "monetary",
        F.col("_top.category").alias("top_category"),
        F.col("_top._spend").cast(TOTAL_TYPE).alias("top_category_spend"),
    )


def reactivation_uplift(rfm: DataFrame, kpis: DataFrame, rates: tuple[float, ...] = REACTIVATION_RATES) -> DataFrame:
    """Revenue if a share of 'At Risk' people buy again at the mean order value, in money and as a share of GMV."""
    at_risk = rfm.agg(F.count_if(F.col("segment") == AT_RISK).alias("at_risk_people"))
    base = attach_totals(at_risk, kpis.select("avg_order_value", "gmv"))
    rate_col = F.explode(F.array(*[F.lit(float(r)) for r in rates])).alias("rate")
    uplift = F.col("at_risk_people").cast("double") * F.col("rate") * F.col("avg_order_value")
    return base.select("at_risk_people", "avg_order_value", "gmv", rate_col).select(
        "rate",
        "at_risk_people",
        uplift.alias("uplift"),
        ratio_pct(uplift, F.col("gmv")).alias("uplift_pct_of_gmv"),
    )
