"""Demand forecasts beat the mean of the history and see nothing of the weeks that they predict."""

import datetime as dt
import os

import pytest

from compare import data_root
from vitrine import jobs
from vitrine.models.forecast import category_demand_forecast


def weekly(spark, sales):
    """Made-up sales: {category: items per week, oldest first}."""
    monday = dt.datetime(2017, 1, 2)
    rows = [(c, monday + dt.timedelta(weeks=i), n) for c, items in sales.items() for i, n in enumerate(items) if n]
    return spark.createDataFrame(rows, "category string, week timestamp_ntz, items long")


def predictions(df):
    return {(r.category, r.week): pytest.approx(r.predicted_items) for r in df.collect()}


def test_only_the_history_counts(spark):
    history = {"a": [10 + i for i in range(40)], "b": [5] * 20 + [0] * 20}
    first = weekly(spark, {c: [*h, *[7] * 8] for c, h in history.items()})
    second = weekly(spark, {**{c: [*h, *[0] * 7, 900] for c, h in history.items()}, "new": [0] * 47 + [3]})
    got = predictions(category_demand_forecast(first))
    assert len(got) == 16 and got == predictions(category_demand_forecast(second))
    rising = sorted((r.week, r.predicted_items) for r in category_demand_forecast(first).collect() if r.category == "a")
    assert all(40 < n < 70 for _, n in rising)


def test_short_histories(spark):
    assert category_demand_forecast(weekly(spark, {})).collect() == []
    assert category_demand_forecast(weekly(spark, {"a": [3] * 8})).collect() == []
    assert all(r.predicted_items == pytest.approx(3, rel=0.1) for r in category_demand_forecast(weekly(spark, {"a": [3] * 9})).collect())


def test_forecast_beats_the_mean_of_the_history(spark):
    folder = os.path.join(data_root(), "sf0.1")
    rows = jobs.category_demand_forecast(spark, folder).collect()
    start = min(r.week for r in rows)
    sold = {(r.category, r.week): r.items for r in jobs.weekly_category_items(spark, folder).collect()}
    weeks = (start - min(week for _, week in sold)).days // 7
    means = {}
    for (category, week), n in sold.items():
        if week < start:
            means[category] = means.get(category, 0) + n / weeks
    error = sum((r.predicted_items - r.actual_items) ** 2 for r in rows)
    assert len(rows) == 8 * len(means) and all(r.predicted_items >= 0 for r in rows)
    assert error <= 0.5 * sum((means[r.category] - r.actual_items) ** 2 for r in rows)
