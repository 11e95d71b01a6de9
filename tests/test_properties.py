"""Properties that hold between marts on real feeds."""

import os

import pytest
from pyspark.sql import functions as F

from compare import data_root
from vitrine import jobs, marts


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feeds_dir(request):
    return os.path.join(data_root(), request.param)


def test_cohort_sizes_sum_to_people_and_first_month_is_complete(spark, feeds_dir):
    cohorts = jobs.customer_cohorts(spark, feeds_dir)
    activity = jobs.cohort_activity(spark, feeds_dir)
    sizes = activity.select("cohort_month", "cohort_size").distinct().agg(F.sum("cohort_size")).first()[0]
    assert sizes == cohorts.count()
    first = activity.where("months_since_first = 0").collect()
    assert first and all(float(r.retention_pct) == 100.0 for r in first)
    assert activity.where("month_number != months_since_first % 12").count() == 0


def test_nps_classes_sum_to_reviews(spark, feeds_dir):
    sat = jobs.satisfaction_metrics(spark, feeds_dir)
    assert sat.where("promoters + passives + detractors != reviews_total").count() == 0


def test_quintiles_are_balanced(spark, feeds_dir):
    rfm = jobs.rfm_segments(spark, feeds_dir)
    for score in ("r_score", "f_score", "m_score"):
        sizes = [r["count"] for r in rfm.groupBy(score).count().collect()]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_items_once_revenue_matches_category_revenue(spark, feeds_dir):
    raw = jobs.load(spark, feeds_dir)
    once = marts.orders_enriched(
        raw["order_headers"], raw["customers"], raw["order_items"], raw["order_payments"], raw["order_reviews"],
        count_items_once=True,
    )
    monthly = marts.monthly_metrics(once).agg(F.sum("revenue")).first()[0]
    category = jobs.category_performance(spark, feeds_dir).agg(F.sum("revenue")).first()[0]
    assert monthly == category


def test_periods_agree_on_gmv(spark, feeds_dir):
    totals = [
        getattr(jobs, name)(spark, feeds_dir).agg(F.sum("gmv")).first()[0]
        for name in ("daily_metrics", "weekly_metrics", "monthly_metrics")
    ]
    assert totals[0] == totals[1] == totals[2]
