"""Named jobs: one function per query, each taking (spark, feeds_dir) and returning a DataFrame.

`feeds_dir` is a folder holding the nine feeds as `<name>.parquet`. Each job reads the feeds with their declared
schemas, builds the raw layer lazily and derives its result, so Catalyst sees the whole plan from the Parquet scans
to the result and prunes every feed to the columns the job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine import marts
from vitrine.marts import rfm
from vitrine.models import forecast, predict
from vitrine.operators import dedupe, geo, integrity
from vitrine.plans import raw_layer as raw_layer_module
from vitrine.plans import findings, refresh
from vitrine.plans.raw_layer import RawLayer, raw_layer
from vitrine.reports import approximate, customers, delivery, movement, reviews, sales, segments, sites
from vitrine.schemas import FEED_BY_NAME
from vitrine.session import cut_lineage, fresh_folder
from vitrine.streaming import feeds as streams
from vitrine.sources.feeds import LazyFeeds


def load(spark: SparkSession, feeds_dir: str) -> RawLayer:
    """The raw layer of the feeds in `feeds_dir` (lazy), with the files that are there now."""
    return raw_layer(LazyFeeds(spark, feeds_dir))


def _enriched(raw: RawLayer, count_items_once: bool = False) -> DataFrame:
    # Items, payments and reviews are left-joined to the loaded orders here, so their check against the orders
    # table is implied by the join and skipped; likewise the orders' check against customers is the inner join.
    return marts.orders_enriched(
        raw.joined_child("order_headers", "customers"),
        raw["customers"],
        _items(raw),
        raw.joined_child("order_payments", "order_headers"),
        raw.joined_child("order_reviews", "order_headers"),
        count_items_once=count_items_once,
        require_customer=True,
    )


def _items(raw: RawLayer) -> DataFrame:
    """Loaded items for plans that join them to loaded orders (the join implies their order check)."""
    return raw.joined_child("order_items", "order_headers")


def _products(raw: RawLayer) -> DataFrame:
    return marts.products_enriched(raw["products"], raw["product_categories"])


# Marts


def orders_enriched(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One wide row per loaded order: customer, money (with the payment and review fan-out), times, payment, review."""
    return _enriched(load(spark, feeds_dir))


def orders_enriched_items_once(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """orders_enriched with money and item counts taken once per item."""
    return _enriched(load(spark, feeds_dir), count_items_once=True)


def products_enriched(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Loaded products with the English name of their category."""
    return _products(load(spark, feeds_dir))


def daily_metrics(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Orders, buyers, GMV, mean order value, revenue and freight revenue per purchase day (delivered orders)."""
    return marts.daily_metrics(_enriched(load(spark, feeds_dir)))


def weekly_metrics(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Orders, buyers, GMV and mean order value per Monday-start week (delivered orders)."""
    return marts.weekly_metrics(_enriched(load(spark, feeds_dir)))


def monthly_metrics(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Orders, buyers, people, GMV, mean order value, revenue and freight revenue per purchase month."""
    return marts.monthly_metrics(_enriched(load(spark, feeds_dir)))


def customer_cohorts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each person's cohort month, first purchase, delivered order count and total spend."""
    return marts.customer_cohorts(_enriched(load(spark, feeds_dir)))


def cohort_activity(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Active people per cohort and activity month, with cohort size and retention percentage."""
    enriched = _enriched(load(spark, feeds_dir))
    return marts.cohort_activity(enriched, marts.customer_cohorts(enriched))


def order_funnel(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly created, approved, shipped, delivered and completed orders with step rates."""
    return marts.order_funnel(load(spark, feeds_dir)["order_headers"])


def rfm_segments(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Recency, frequency and spend quintile scores and rule segment per person."""
    return marts.rfm_segments(_enriched(load(spark, feeds_dir)))


def category_performance(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Orders, people, revenue, prices, GMV, delivery days, scores and items per English category."""
    raw = load(spark, feeds_dir)
    return marts.category_performance(_items(raw), _enriched(raw), _products(raw))


def unit_economics(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Revenue, freight cost and contribution margin per purchase month and customer state."""
    return marts.unit_economics(_enriched(load(spark, feeds_dir)))


def satisfaction_metrics(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly review score, NPS classes and scores of on-time versus delayed orders."""
    return marts.satisfaction_metrics(_enriched(load(spark, feeds_dir)))


# Feed checks and single-feed deduplication (these read the feeds as delivered, before any load step)


def _feeds(spark: SparkSession, feeds_dir: str):
    return load(spark, feeds_dir).feeds


def constraint_violation_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Key, NOT NULL and score-range violations per feed, before loading."""
    return integrity.constraint_violation_counts(_feeds(spark, feeds_dir))


def orphan_references(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Child rows whose reference matches no parent, for each declared reference."""
    return integrity.orphan_references(_feeds(spark, feeds_dir))


def type_violations(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Feed values longer than declared or outside their numeric range, with an example."""
    return integrity.type_violations(_feeds(spark, feeds_dir))


def feed_column_profile(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rows, NULLs, distinct values and blank strings for every feed column."""
    return integrity.feed_column_profile(_feeds(spark, feeds_dir))


def geolocation_distinct(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The geolocation feed without exact copies."""
    return geo.geolocation_distinct(_feeds(spark, feeds_dir)["geolocation"])


def zip_centroids(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Mean coordinate and point count per zip prefix."""
    return geo.zip_centroids(geo.geolocation_distinct(_feeds(spark, feeds_dir)["geolocation"]))


def _dedupe_feed(spark: SparkSession, feeds_dir: str, name: str) -> DataFrame:
    return dedupe.dedupe_by_key(_feeds(spark, feeds_dir)[name], FEED_BY_NAME[name])


def dedupe_order_headers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One order row per order_id by the fixed smallest-row rule."""
    return _dedupe_feed(spark, feeds_dir, "order_headers")


def dedupe_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One customer row per customer_id by the fixed smallest-row rule."""
    return _dedupe_feed(spark, feeds_dir, "customers")


def dedupe_order_items(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One item row per (order_id, order_item_id) by the fixed smallest-row rule."""
    return _dedupe_feed(spark, feeds_dir, "order_items")


def dedupe_order_reviews(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One review row per review_id by the fixed smallest-row rule."""
    return _dedupe_feed(spark, feeds_dir, "order_reviews")


def backfill_categories(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The category lookup completed with every category products name."""
    feeds = _feeds(spark, feeds_dir)
    lookup = dedupe.dedupe_by_key(feeds["product_categories"], FEED_BY_NAME["product_categories"])
    return raw_layer_module.backfill_categories(lookup, feeds["products"])


# Reports


def _cohorts(raw: RawLayer) -> DataFrame:
    return marts.customer_cohorts(_enriched(raw))


def repeat_rate(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """People, people with two or more delivered orders, and their percentage."""
    return customers.repeat_rate(_cohorts(load(spark, feeds_dir)))


def order_count_distribution(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """People and share per number of delivered orders."""
    return customers.order_count_distribution(_cohorts(load(spark, feeds_dir)))


def retention_curve(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Retention by months since first purchase, pooled over cohorts old enough."""
    enriched = _enriched(load(spark, feeds_dir))
    cohorts = marts.customer_cohorts(enriched)
    return customers.retention_curve(cohorts, marts.cohort_activity(enriched, cohorts))


def first_category_repeat(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Repeat behaviour by the category of each person's first purchase."""
    raw = load(spark, feeds_dir)
    enriched = cut_lineage(_enriched(raw))  # read three times
    return customers.first_category_repeat(
        _items(raw), enriched, _products(raw), marts.customer_cohorts(enriched)
    )


def time_to_second_order(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Days from each repeat buyer's first to second delivered order."""
    return customers.time_to_second_order(_enriched(load(spark, feeds_dir)))


def cohort_ltv_curve(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Cumulative spend per cohort person by months since the cohort month."""
    enriched = cut_lineage(_enriched(load(spark, feeds_dir)))  # read three times
    return customers.cohort_ltv_curve(enriched, marts.customer_cohorts(enriched))


def customer_identity_map(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each person's customer records, orders, zip prefixes and states."""
    raw = load(spark, feeds_dir)
    return customers.customer_identity_map(raw["customers"], raw["order_headers"])


def rfm_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """People, shares of people and spend, and mean lifetime value per RFM segment."""
    return segments.rfm_summary(rfm_segments(spark, feeds_dir))


def segment_migration(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """People who moved from one RFM segment to another, or stayed, from month to month."""
    return movement.segment_migration(_enriched(load(spark, feeds_dir)))


def buyer_movement(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each month's new, retained, reactivated and lost buyers, with their spending."""
    return movement.buyer_movement(_enriched(load(spark, feeds_dir)))


def winback_audience(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """At Risk people inactive for 60 days or more, with their top category by spend."""
    raw = load(spark, feeds_dir)
    enriched = _enriched(raw)
    return segments.winback_audience(marts.rfm_segments(enriched), _items(raw), enriched, _products(raw))


def reactivation_uplift(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Revenue if 10% or 20% of At Risk people buy again at the mean order value."""
    enriched = _enriched(load(spark, feeds_dir))
    return segments.reactivation_uplift(marts.rfm_segments(enriched), sales.executive_kpis(enriched))


def executive_kpis(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Headline delivered orders, people, GMV, mean order value and mean review score."""
    return sales.executive_kpis(_enriched(load(spark, feeds_dir)))


def overall_funnel(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Whole-period funnel stages as shares of created orders, with step losses."""
    return sales.overall_funnel(marts.order_funnel(load(spark, feeds_dir)["order_headers"]))


def top_categories(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Top three categories by orders, revenue, mean item price and mean review score."""
    return sales.top_categories(category_performance(spark, feeds_dir))


def category_sales_trend(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Delivered orders, items and item revenue per month and category."""
    raw = load(spark, feeds_dir)
    return sales.category_sales_trend(_items(raw), _enriched(raw), _products(raw))


def sales_cube(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales totals for every choice of month, customer state, category and payment type, for dashboards with filters."""
    raw = load(spark, feeds_dir)
    return sales.sales_cube(_items(raw), _enriched(raw), _products(raw))


def cross_sell_pairs(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Delivered orders holding each unordered pair of distinct categories."""
    raw = load(spark, feeds_dir)
    return sales.cross_sell_pairs(_items(raw), _enriched(raw), _products(raw))


def top_states(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The three customer states with most delivered orders, with revenue and share."""
    return sales.top_states(unit_economics(spark, feeds_dir))


def distribution_centre_sites(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The site closest to the delivered orders of each of the three leading states."""
    raw = load(spark, feeds_dir)
    enriched = cut_lineage(_enriched(raw))
    leading = sales.top_states(marts.unit_economics(enriched))
    centroids = geo.zip_centroids(geo.geolocation_distinct(raw.feeds["geolocation"]))
    return sites.distribution_centre_sites(leading, enriched, raw["customers"], centroids)


def weekly_gmv_moving_average(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Four-week trailing mean of weekly GMV, absent weeks counting zero."""
    return sales.weekly_gmv_moving_average(weekly_metrics(spark, feeds_dir))


def monthly_gmv_growth(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Month-over-month GMV change of delivered orders."""
    return sales.monthly_gmv_growth(monthly_metrics(spark, feeds_dir))


def payment_mix_monthly(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Payments, orders, value and mean instalments per month and payment type."""
    raw = load(spark, feeds_dir)
    return sales.payment_mix_monthly(raw.joined_child("order_payments", "order_headers"), raw["order_headers"])


def installment_distribution(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Credit card payments and value per instalment count, with shares."""
    return sales.installment_distribution(load(spark, feeds_dir)["order_payments"])


def seller_scorecard(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Delivered orders, items, revenue, freight, on-time rate and mean score per seller."""
    raw = load(spark, feeds_dir)
    return sales.seller_scorecard(_items(raw), _enriched(raw), raw["sellers"])


def delivery_kpis(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Mean freight, freight share, on-time rate and mean delivery days of delivered orders."""
    return delivery.delivery_kpis(_enriched(load(spark, feeds_dir)))


def rating_by_delivery_bucket(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Mean score and positive share per delivery-time bucket."""
    return delivery.rating_by_delivery_bucket(_enriched(load(spark, feeds_dir)))


def rating_delivery_slope(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Least-squares change in review score per extra week of delivery."""
    return delivery.rating_delivery_slope(_enriched(load(spark, feeds_dir)))


def delivery_performance_by_state(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Delivered orders, mean delivery days, on-time rate and mean freight per state."""
    return delivery.delivery_performance_by_state(_enriched(load(spark, feeds_dir)))


def shipping_lanes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Items, orders, mean freight and mean delivery days per seller-to-customer state lane."""
    raw = load(spark, feeds_dir)
    return delivery.shipping_lanes(_items(raw), _enriched(raw), raw["sellers"])


def review_response_times(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly reviews, answers, mean hours to answer and share with a written comment."""
    return delivery.review_response_times(load(spark, feeds_dir)["order_reviews"])


def review_word_scores(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per word of the review comments: reviews that contain it, their mean score and share of low scores."""
    return reviews.review_word_scores(load(spark, feeds_dir)["order_reviews"])


def order_timestamp_anomalies(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Orders whose lifecycle times contradict each other or their status."""
    return delivery.order_timestamp_anomalies(load(spark, feeds_dir)["order_headers"])


# Writing jobs. Each run writes into a fresh folder under the session's shared work folder.


def load_raw_layer(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Load the nine feeds into raw tables in a fresh store; per-feed read, rejected and loaded counts."""
    return refresh.load_raw_layer(spark, feeds_dir, fresh_folder(spark, "raw-layer"))


def build_marts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Load the raw layer, then rebuild and store the twelve marts; per-mart counts and control sums."""
    dest = fresh_folder(spark, "marts")
    refresh.load_raw_layer(spark, feeds_dir, dest)
    return refresh.build_marts(spark, dest)


def full_refresh(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Raw tables and marts written in one commit; row count of every written table."""
    return refresh.full_refresh(spark, feeds_dir, fresh_folder(spark, "refresh"))


def findings_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Raw tables and marts stored, then all headline findings computed from them, one row per report row and measure."""
    dest = fresh_folder(spark, "findings")
    refresh.full_refresh(spark, feeds_dir, dest)
    return findings.publish_findings(spark, dest)


# Approximate monitoring


def approx_monthly_people(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Delivered orders and estimated distinct people per month."""
    return approximate.approx_monthly_people(_enriched(load(spark, feeds_dir)))


def approx_category_buyers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Delivered items and estimated distinct buyers per category."""
    raw = load(spark, feeds_dir)
    return approximate.approx_category_buyers(_items(raw), _enriched(raw), _products(raw))


def approx_delivery_percentiles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Estimated median and 90th-percentile delivery days per month."""
    return approximate.approx_delivery_percentiles(_enriched(load(spark, feeds_dir)))


def approx_top_products(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ten most sold products by item count."""
    return approximate.approx_top_products(load(spark, feeds_dir)["order_items"])


def approx_rfm_segments(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """RFM scores from approximate quintile cut points, and the rule segment."""
    return approximate.approx_rfm_segments(_enriched(load(spark, feeds_dir)))


# Streams. Each processes the feed files present in `feeds_dir` as a stream and returns the current result; its
# logs and checkpoints go to a fresh folder under the shared work folder.


def stream_order_dedupe(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Deduplicated orders kept current by a stream over the order feed."""
    return streams.stream_order_dedupe(spark, feeds_dir, fresh_folder(spark, "stream-orders"))


def stream_order_funnel(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly funnel counts kept current over the streamed, deduplicated orders."""
    return streams.stream_order_funnel(spark, feeds_dir, fresh_folder(spark, "stream-funnel"))


def stream_late_delivery_alerts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Late-delivery alerts, emitted and retracted as order versions stream in."""
    return streams.stream_late_delivery_alerts(spark, feeds_dir, fresh_folder(spark, "stream-late"))


def stream_daily_item_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Daily item sales of delivered orders kept current as items stream in."""
    orders = load(spark, feeds_dir)["order_headers"]
    return streams.stream_daily_item_sales(spark, feeds_dir, fresh_folder(spark, "stream-daily-items"), orders)


def stream_seller_hourly_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Hourly items and revenue per seller kept current as items stream in."""
    orders = load(spark, feeds_dir)["order_headers"]
    return streams.stream_seller_hourly_sales(spark, feeds_dir, fresh_folder(spark, "stream-seller-hours"), orders)


def stream_review_scores_daily(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Daily review counts and mean score kept current as reviews stream in."""
    return streams.stream_review_scores_daily(spark, feeds_dir, fresh_folder(spark, "stream-reviews"))


def stream_raw_ingest(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The nine feeds loaded continuously; rows per raw table once all rows are merged."""
    tables = streams.stream_raw_ingest(spark, feeds_dir, fresh_folder(spark, "stream-ingest"))
    return streams.ingest_counts(spark, tables)


# Models


def review_score_model(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Review scores predicted for recent delivered orders by a model trained on earlier ones."""
    return predict.review_score_model(_enriched(load(spark, feeds_dir), count_items_once=True))


def weekly_category_items(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Delivered items per category and week of purchase."""
    raw = load(spark, feeds_dir)
    return forecast.weekly_category_items(_items(raw), _enriched(raw), _products(raw))


def category_demand_forecast(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Items per category in each of the last eight weeks as predicted from all weeks before, beside those sold."""
    return forecast.category_demand_forecast(weekly_category_items(spark, feeds_dir))


def late_delivery_risk(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Probability, from purchase-time facts, that each order arrives after its estimate."""
    return predict.late_delivery_risk(_enriched(load(spark, feeds_dir), count_items_once=True))


def repeat_purchase_propensity(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Chance that each one-time buyer places a second order."""
    raw = load(spark, feeds_dir)
    enriched = cut_lineage(_enriched(raw))  # read by the training and again by the scoring
    return predict.repeat_purchase_propensity(enriched, _items(raw), _products(raw))


def rfm_kmeans_clusters(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """K-means clusters of people on recency, frequency and spend."""
    return predict.rfm_kmeans_clusters(rfm.rfm_measures(_enriched(load(spark, feeds_dir))))


def payment_reconciliation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Orders whose paid total differs from their item plus freight total."""
    raw = load(spark, feeds_dir)
    payments = raw.joined_child("order_payments", "order_headers")
    return sales.payment_reconciliation(payments, _items(raw), raw["order_headers"])


def delivery_estimate_error(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Delivery minus estimate, in days, per purchase month and customer state."""
    return delivery.delivery_estimate_error(_enriched(load(spark, feeds_dir)))


def geolocation_outliers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Distinct geolocation points outside the country's bounding box."""
    return geo.geolocation_outliers(geo.geolocation_distinct(_feeds(spark, feeds_dir)["geolocation"]))


def seller_cohort_retention(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sellers by first-sale month, and the share of each cohort selling in later months."""
    raw = load(spark, feeds_dir)
    return sales.seller_cohort_retention(_items(raw), _enriched(raw))


def city_spelling_variants(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Cities written in more than one way across loaded customer and seller records."""
    raw = load(spark, feeds_dir)
    return geo.city_spelling_variants(raw["customers"], raw["sellers"])


def seller_shipping_sla(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Items handed to the carrier after their shipping limit, per seller and purchase month."""
    raw = load(spark, feeds_dir)
    return delivery.seller_shipping_sla(_items(raw), raw["order_headers"])
