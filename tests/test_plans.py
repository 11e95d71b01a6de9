"""Plan properties: results do not depend on the session time zone or partitioning; no Python runs in the marts;
no window without partitions runs over orders or people; filters and column pruning reach the Parquet scans."""

import os

import pytest

from compare import data_root
from vitrine import jobs, marts

FOLDER = "sf0.001"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("name", ["daily_metrics", "weekly_metrics", "cohort_activity", "satisfaction_metrics"])
def test_results_do_not_depend_on_the_session_time_zone(spark, name):
    feeds_dir = os.path.join(data_root(), FOLDER)
    utc = rows(getattr(jobs, name)(spark, feeds_dir))
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        local = rows(getattr(jobs, name)(spark, feeds_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == local


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["orders_enriched", "monthly_metrics", "rfm_segments", "category_performance", "cross_sell_pairs"])
def test_no_python_and_no_single_partition_window(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, os.path.join(data_root(), FOLDER)))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ntile" not in plan
    # A window without partitions may only run over the table of per-partition row counts used for ranking.
    for line in plan.splitlines():
        if "Window [" in line and ", [], [" in line:
            assert "_part" in line, line


def test_key_filters_reach_the_parquet_scans(spark):
    feeds_dir = os.path.join(data_root(), FOLDER)
    plan = plan_text(jobs.review_response_times(spark, feeds_dir))
    assert "PushedFilters: [IsNotNull(review_id), IsNotNull(order_id)" in plan
    plan = plan_text(jobs.installment_distribution(spark, feeds_dir))
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(payment_sequential)" in plan


def test_scans_read_only_the_columns_a_job_needs(spark):
    plan = plan_text(jobs.zip_centroids(spark, os.path.join(data_root(), FOLDER)))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 1 and "geolocation.parquet" in scans[0]


def test_deduplication_combines_on_the_map_side(spark):
    plan = plan_text(jobs.dedupe_order_items(spark, os.path.join(data_root(), FOLDER)))
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(order_id" in line)
    # The partial minimum sits below the shuffle, so each key reaches the exchange at most once per task.
    assert any("partial_min" in line for line in lines[exchange + 1:])
    assert not any("Window" in line for line in lines)
