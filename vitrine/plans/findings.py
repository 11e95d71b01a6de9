"""The headline findings in one table, computed from the stored marts and raw tables.

Each report is a function of stored tables, so nothing is derived from the feeds again. Its rows become one row per measure,
which lets a dashboard read findings of any shape from one place.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.plans.store import TableStore
from vitrine.reports import customers, delivery, sales, segments

FINDINGS = "findings"
Read = Callable[[str], DataFrame]

# Every report with its key columns that are not text.
REPORTS: dict[str, tuple[Callable[[Read], DataFrame], tuple[str, ...]]] = {
    "repeat_rate": (lambda read: customers.repeat_rate(read("customer_cohorts")), ()),
    "order_count_distribution": (lambda read: customers.order_count_distribution(read("customer_cohorts")), ("total_orders",)),
    "retention_curve": (
        lambda read: customers.retention_curve(read("customer_cohorts"), read("cohort_activity")),
        ("month_offset",),
    ),
    "rfm_summary": (lambda read: segments.rfm_summary(read("rfm_segments")), ()),
    "first_category_repeat": (
        lambda read: customers.first_category_repeat(
            read("order_items"), read("orders_enriched"), read("products_enriched"), read("customer_cohorts")
        ),
        (),
    ),
    "overall_funnel": (lambda read: sales.overall_funnel(read("order_funnel")), ()),
    "top_categories": (lambda read: sales.top_categories(read("category_performance")), ("rank",)),
    "top_states": (lambda read: sales.top_states(read("unit_economics")), ("rank",)),
    "delivery_kpis": (lambda read: delivery.delivery_kpis(read("orders_enriched")), ()),
    "rating_by_delivery_bucket": (lambda read: delivery.rating_by_delivery_bucket(read("orders_enriched")), ()),
    "rating_delivery_slope": (lambda read: delivery.rating_delivery_slope(read("orders_enriched")), ()),
    "executive_kpis": (lambda read: sales.executive_kpis(read("orders_enriched")), ()),
}


def as_findings(name: str, report: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """One row per row and measure of a report: `report`, `item`, `measure` and `value`.

    `item` joins the report's text and key columns by `|`, with NULL written out; every other column is a measure.
    """
    is_item = {f.name: f.name in key or isinstance(f.dataType, T.StringType) for f in report.schema.fields}
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c, named in is_item.items() if named]
    measures = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c, named in is_item.items() if not named]
    rows = report.select(F.lit(name).alias("report"), F.concat_ws("|", *parts).alias("item"), F.explode(F.array(*measures)).alias("m"))
    return rows.select("report", "item", "m.*")


def publish_findings(spark: SparkSession, dest: str) -> DataFrame:
    """Compute all reports from the store at `dest`, replace its findings table and return it."""
    store = TableStore(spark, dest)
    findings = [as_findings(name, report(store.read), key) for name, (report, key) in REPORTS.items()]
    run = store.begin()
    run.write(FINDINGS, reduce(DataFrame.unionByName, findings))
    run.commit([FINDINGS])
    return store.read(FINDINGS)
