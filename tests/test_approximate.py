"""Approximate queries against exact counterparts computed by brute force, within their stated tolerances."""

import os

import pytest
from pyspark.sql import functions as F

from compare import data_root
from vitrine import jobs
from vitrine.functions.periods import month_start
from vitrine.marts.category import delivered_items
from vitrine.marts.enriched import delivered

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_monthly_people_within_two_percent(spark, folder):
    d = os.path.join(data_root(), folder)
    exact = {
        r.month: r.n
        for r in delivered(jobs.orders_enriched(spark, d))
        .groupBy(month_start(F.col("order_purchase_timestamp")).alias("month"))
        .agg(F.count_distinct("customer_unique_id").alias("n"))
        .collect()
    }
    approx = {r.month: r.approx_people for r in jobs.approx_monthly_people(spark, d).collect()}
    assert set(approx) == set(exact)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.02 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_category_buyers_within_two_percent(spark, folder):
    d = os.path.join(data_root(), folder)
    raw = jobs.load(spark, d)
    items = delivered_items(raw["order_items"], jobs.orders_enriched(spark, d), jobs.products_enriched(spark, d))
    exact = {r.category: (r.items, r.n) for r in items.groupBy("category").agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("customer_unique_id").alias("n")).collect()}
    for r in jobs.approx_category_buyers(spark, d).collect():
        items_exact, people = exact[r.category]
        assert r["items"] == items_exact
        assert abs(r.approx_people - people) <= 0.02 * people


@pytest.mark.parametrize("folder", FOLDERS)
def test_delivery_percentiles_pass_rank_or_value_check(spark, folder):
    d = os.path.join(data_root(), folder)
    enriched = delivered(jobs.orders_enriched(spark, d)).where(F.col("delivery_days_actual").isNotNull())
    values = {}
    for r in enriched.select(month_start(F.col("order_purchase_timestamp")).alias("m"), "delivery_days_actual").collect():
        values.setdefault(r.m, []).append(r.delivery_days_actual)
    for r in jobs.approx_delivery_percentiles(spark, d).collect():
        xs = sorted(values[r.month])
        assert r.n == len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            share = sum(1 for x in xs if x <= v) / len(xs)
            nearest_rank = next(x for i, x in enumerate(xs) if (i + 1) / len(xs) >= q)
            assert abs(share - q) <= 0.01 or abs(v - nearest_rank) <= 0.05 * abs(nearest_rank)


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_products_match_exact_counts(spark, folder):
    d = os.path.join(data_root(), folder)
    counts = {r.product_id: r["count"] for r in jobs.load(spark, d)["order_items"].groupBy("product_id").count().collect()}
    top = jobs.approx_top_products(spark, d).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, min(10, len(counts)) + 1))
    tenth = sorted(counts.values(), reverse=True)[len(top) - 1]
    for r in top:
        assert abs(r.approx_items - counts[r.product_id]) <= 0.02 * counts[r.product_id]
        assert counts[r.product_id] >= tenth * 0.98


def test_approximate_rfm_scores_follow_their_cut_points(spark):
    d = os.path.join(data_root(), "sf0.01")
    rows = jobs.approx_rfm_segments(spark, d).collect()
    assert len(rows) == jobs.rfm_segments(spark, d).count()
    assert {r.r_score for r in rows} <= {1, 2, 3, 4, 5}
    by_recency = sorted(rows, key=lambda r: r.recency_days)
    assert all(a.r_score >= b.r_score for a, b in zip(by_recency, by_recency[1:]))
    by_spend = sorted((r for r in rows if r.monetary is not None), key=lambda r: r.monetary)
    assert all(a.m_score <= b.m_score for a, b in zip(by_spend, by_spend[1:]))
