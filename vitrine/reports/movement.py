"""How people move from month to month: between RFM segments, and in and out of the group of buyers.

Both start from one row per person and month with a purchase, so a person with very many orders is summed before any window
and has no more rows than there are months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vitrine.functions.exact import attach_totals
from vitrine.functions.periods import add_months_ntz, day_of, month_start, months_between
from vitrine.marts.enriched import delivered
from vitrine.marts.periodic import TOTAL_TYPE
from vitrine.marts.rfm import score_quintiles, segment_of


def _by_person() -> WindowSpec:
    """The months of each person in order."""
    return Window.partitionBy("customer_unique_id").orderBy("month")


def _buying_months(enriched: DataFrame) -> DataFrame:
    """Per person and month with a delivered order: `orders`, `spent` and `last_day`."""
    bought = F.col("order_purchase_timestamp")
    return (
        delivered(enriched)
        .where(bought.isNotNull())
        .groupBy("customer_unique_id", month_start(bought).alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total_value").alias("spent"), F.max(day_of(bought)).alias("last_day"))
    )


def measures_by_month(enriched: DataFrame) -> DataFrame:
    """The RFM measures of everyone who had bought by the end of each month in which anyone bought."""
    months = _buying_months(enriched)
    so_far = months.select(
        "customer_unique_id",
        "month",
        "last_day",
        F.lead("month").over(_by_person()).alias("until"),
        F.sum("orders").over(_by_person()).alias("frequency"),
        F.sum("spent").over(_by_person()).alias("monetary"),
    )
    # One row with all months, which the calendar bounds, and the latest purchase in each.
    latest = months.groupBy("month").agg(F.max("last_day").alias("latest"))
    calendar = latest.agg(F.array_sort(F.collect_list(F.struct("month", "latest"))).alias("calendar"))
    lasts = lambda m: (m["month"] >= F.col("month")) & (F.col("until").isNull() | (m["month"] < F.col("until")))
    each = attach_totals(so_far, calendar).withColumn("at", F.explode(F.filter("calendar", lasts)))
    return each.select(
        F.col("at.month").alias("month"),
        "customer_unique_id",
        F.datediff("at.latest", "last_day").alias("recency_days"),
        "frequency",
        F.round("monetary", 2).cast(TOTAL_TYPE).alias("monetary"),
    )


def segment_migration(enriched: DataFrame) -> DataFrame:
    """People by segment of a month and of the month before it that had purchases (NULL for those who hadn't bought by then)."""
    scored = score_quintiles(measures_by_month(enriched), within="month")
    segments = scored.select("customer_unique_id", "month", segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score")).alias("segment"))
    moved = segments.select("month", F.lag("segment").over(_by_person()).alias("previous_segment"), "segment")
    return moved.groupBy("month", "previous_segment", "segment").agg(F.count(F.lit(1)).alias("people"))


def buyer_movement(enriched: DataFrame) -> DataFrame:
    """People and their spending per month: new, retained, reactivated, and lost since the month before."""
    months = _buying_months(enriched)
    before, after = F.lag("month").over(_by_person()), F.lead("month").over(_by_person())
    kind = F.when(before.isNull(), "new").when(months_between(before, F.col("month")) == 1, "retained").otherwise("reactivated")
    leaves = after.isNull() | (months_between(F.col("month"), after) > 1)
    placed = months.select("month", "spent", kind.alias("movement"), leaves.alias("leaves"))
    lost = placed.where("leaves").select(add_months_ntz(F.col("month"), F.lit(1)).alias("month"), "spent", F.lit("lost").alias("movement"))
    known = attach_totals(lost, months.agg(F.max("month").alias("last"))).where(F.col("month") <= F.col("last"))
    rows = placed.select("month", "spent", "movement").union(known.select("month", "spent", "movement"))
    return rows.groupBy("month", "movement").agg(F.count(F.lit(1)).alias("people"), F.sum("spent").cast(TOTAL_TYPE).alias("gmv"))
