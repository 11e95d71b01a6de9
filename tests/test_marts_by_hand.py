"""The marts on a four-order fixture, against values worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from fixture import feeds
from vitrine import marts
from vitrine.plans.raw_layer import raw_layer


@pytest.fixture(scope="module")
def raw(spark):
    return raw_layer(feeds(spark))


@pytest.fixture(scope="module")
def enriched(raw):
    return marts.orders_enriched(
        raw["order_headers"], raw["customers"], raw["order_items"], raw["order_payments"], raw["order_reviews"]
    )


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_orders_enriched_multiplies_by_payments_and_reviews(enriched):
    rows = by(enriched, "order_id")
    assert (rows["o1"].order_value, rows["o1"].freight_value, rows["o1"].order_total_value, rows["o1"].items_count) == (
        D("300.00"), D("30.00"), D("330.00"), 4)
    assert (rows["o2"].order_total_value, rows["o2"].items_count) == (D("176.00"), 2)
    assert (rows["o3"].order_total_value, rows["o3"].items_count) == (D("50.00"), 1)
    assert (rows["o4"].order_value, rows["o4"].order_total_value, rows["o4"].items_count) == (None, None, 0)
    assert rows["o1"].payment_type == "voucher" and rows["o1"].payment_installments == 3
    assert rows["o1"].delivery_days_actual == 4.5 and rows["o1"].delivery_days_estimated == 9.5
    assert rows["o2"].review_score == 3


def test_items_once_drops_the_factor(raw):
    once = marts.orders_enriched(
        raw["order_headers"], raw["customers"], raw["order_items"], raw["order_payments"], raw["order_reviews"],
        count_items_once=True,
    )
    rows = by(once, "order_id")
    assert [rows[o].order_total_value for o in ("o1", "o2", "o3", "o4")] == [D("165.00"), D("88.00"), D("50.00"), None]


def test_products_enriched(raw):
    rows = by(marts.products_enriched(raw["products"], raw["product_categories"]), "product_id")
    assert (rows["p1"].category_english, rows["p2"].category_english, rows["p3"].category_english) == ("home", None, None)


def test_monthly_metrics(enriched):
    rows = by(marts.monthly_metrics(enriched), "month")
    jan, feb = rows[dt.datetime(2017, 1, 1)], rows[dt.datetime(2018, 2, 1)]
    assert (jan.orders, jan.gmv, jan.avg_order_value, jan.revenue, jan.freight_revenue) == (2, D("380.00"), 190.0, D("320.00"), D("60.00"))
    assert (feb.orders, feb.gmv, feb.avg_order_value, feb.revenue, feb.freight_revenue) == (1, D("176.00"), 176.0, D("160.00"), D("16.00"))


def test_daily_and_weekly_gmv_agree_with_monthly(enriched):
    total = lambda df: sum(r.gmv for r in df.collect())
    assert total(marts.daily_metrics(enriched)) == total(marts.weekly_metrics(enriched)) == total(marts.monthly_metrics(enriched))
    weeks = sorted(r.week for r in marts.weekly_metrics(enriched).collect())
    assert weeks == [dt.datetime(2017, 1, 9), dt.datetime(2017, 1, 30), dt.datetime(2018, 1, 29)]


def test_cohorts_and_activity_wrap_month_number(enriched):
    cohorts = marts.customer_cohorts(enriched)
    rows = by(cohorts, "customer_unique_id")
    assert set(rows) == {"u1", "u2"}
    assert (rows["u1"].total_orders, rows["u1"].total_spent) == (2, D("506.00"))
    activity = by(marts.cohort_activity(enriched, cohorts), "activity_month")
    first, later = activity[dt.datetime(2017, 1, 1)], activity[dt.datetime(2018, 2, 1)]
    assert (first.month_number, first.retention_pct, first.cohort_size) == (0, D("100.0"), 2)
    assert (later.month_number, later.months_since_first, later.retention_pct) == (1, 13, D("50.0"))


def test_order_funnel_rates_can_exceed_100(raw):
    rows = by(marts.order_funnel(raw["order_headers"]), "month")
    jan = rows[dt.datetime(2017, 1, 1)]
    counts = (jan.orders_created, jan.orders_approved, jan.orders_shipped, jan.orders_delivered, jan.orders_completed)
    assert counts == (3, 2, 3, 1, 2)
    assert (jan.approval_rate, jan.shipping_rate, jan.delivery_rate, jan.completion_rate) == (
        D("66.7"), D("150.0"), D("33.3"), D("66.7"))


def test_category_performance(raw, enriched):
    perf = marts.category_performance(raw["order_items"], enriched, marts.products_enriched(raw["products"], raw["product_categories"]))
    rows = by(perf, "category")
    home, unknown = rows["home"], rows["Unknown"]
    assert (home.orders, home.customers, home.revenue, home.avg_item_price, home.total_gmv) == (2, 1, D("180.00"), D("90.00"), D("198.00"))
    assert (home.avg_delivery_days, home.avg_review_score, home.items_sold) == (D("12.3"), D("4.00"), 2)
    assert (unknown.orders, unknown.customers, unknown.revenue, unknown.avg_item_price, unknown.total_gmv) == (2, 2, D("70.00"), D("35.00"), D("105.00"))
    assert (unknown.avg_delivery_days, unknown.avg_review_score) == (D("4.5"), D("3.00"))


def test_unit_economics_margins(enriched):
    rows = {(r.month, r.customer_state): r for r in marts.unit_economics(enriched).collect()}
    assert (rows[(dt.datetime(2017, 1, 1), "SP")].contribution_margin, rows[(dt.datetime(2017, 1, 1), "SP")].margin_pct) == (D("270.00"), D("90.0"))
    assert (rows[(dt.datetime(2017, 1, 1), "RJ")].contribution_margin, rows[(dt.datetime(2017, 1, 1), "RJ")].margin_pct) == (D("-10.00"), D("-50.0"))
    assert rows[(dt.datetime(2018, 2, 1), "SP")].margin_pct == D("90.0")


def test_satisfaction_metrics(enriched):
    rows = by(marts.satisfaction_metrics(enriched), "month")
    jan, feb = rows[dt.datetime(2017, 1, 1)], rows[dt.datetime(2018, 2, 1)]
    assert (jan.reviews_total, jan.avg_score, jan.nps, jan.avg_score_on_time, jan.avg_score_delayed) == (2, D("3.00"), D("0.0"), D("5.00"), D("1.00"))
    assert (feb.passives, feb.avg_score, feb.nps, feb.avg_score_on_time, feb.avg_score_delayed) == (1, D("3.00"), D("0.0"), None, D("3.00"))


def test_review_words(spark):
    from vitrine.reports.reviews import review_word_scores

    rows = [(5, "N\u00e3o", "nao, NA\u0303O! bom2bom"), (2, None, "bom"), (None, "bom", None), (1, None, None), (4, "", "42 ...")]
    reviews = spark.createDataFrame(rows, "review_score int, review_comment_title string, review_comment_message string")
    assert {tuple(r) for r in review_word_scores(reviews).collect()} == {("nao", 1, 5.0, 0.0), ("bom", 2, 3.5, 50.0)}


def test_profile_of_empty_feeds(spark):
    from vitrine.operators.integrity import feed_column_profile
    from vitrine.schemas import FEEDS

    rows = feed_column_profile({s.name: spark.createDataFrame([], s.schema) for s in FEEDS}).collect()
    assert {(r.table_name, r.column_name) for r in rows} == {(s.name, c) for s in FEEDS for c in s.columns}
    assert all(r.rows == r.nulls == r.distinct_values == (r.blanks or 0) == 0 for r in rows)
