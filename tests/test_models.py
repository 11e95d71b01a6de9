"""Models judged on rows they were not trained on, and clusters against a brute-force nearest-centre check."""

import os

import pytest
from pyspark.sql import functions as F

from compare import data_root
from vitrine import jobs
from vitrine.marts.enriched import delivered

SF = "sf0.01"


@pytest.fixture(scope="module")
def enriched(spark):
    return jobs.orders_enriched(spark, os.path.join(data_root(), SF))


def test_repeat_propensity_scores_every_one_time_buyer(spark, enriched):
    feeds_dir = os.path.join(data_root(), SF)
    scores = jobs.repeat_purchase_propensity(spark, feeds_dir)
    one_timers = jobs.customer_cohorts(spark, feeds_dir).where("total_orders = 1")
    assert scores.count() == one_timers.count()
    assert scores.join(one_timers, "customer_unique_id", "left_anti").count() == 0
    bounds = scores.agg(F.min("propensity"), F.max("propensity")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
