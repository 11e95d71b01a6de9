"""Weekly demand per category, some weeks ahead.

Single categories sell too few items a week for a trend of their own, so trend and season are fitted to all sales together and
each category gets its recent share. Weeks count half for every `HALF_LIFE` weeks that they lie back.

Only totals per week reach the driver, a table that the calendar bounds.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.exact import attach_totals
from vitrine.functions.periods import week_start
from vitrine.marts.category import delivered_items
from vitrine.session import cut_lineage

WEEKS_AHEAD = 8
HALF_LIFE = 40
WEEKS_A_YEAR = 365.25 / 7
PENALTY = np.diag([0.0, 0.1, 8.0, 8.0])  # on trend and season, so that a few weeks give little more than a level


def _features(ages: np.ndarray) -> np.ndarray:
    """Level, trend and yearly season of weeks, by their distance to the first forecast week."""
    angle = 2 * np.pi * ages / WEEKS_A_YEAR
    return np.stack([np.ones(len(ages)), ages / WEEKS_A_YEAR, np.sin(angle), np.cos(angle)], axis=1)


def forecast_totals(ages: np.ndarray, items: np.ndarray, ahead: int = WEEKS_AHEAD) -> np.ndarray:
    """Items of all categories in each of the next weeks, from those of `ages` (-1 is the last week of the history).

    A season is only looked for in a year or more.
    """
    used = slice(4 if len(ages) >= WEEKS_A_YEAR else 2)
    features, weights = _features(ages)[:, used], 0.5 ** (-ages / HALF_LIFE)
    known = features.T @ (features * weights[:, None]) + PENALTY[used, used]
    return np.maximum(_features(np.arange(ahead))[:, used] @ np.linalg.solve(known, features.T @ (items * weights)), 0)


def weekly_category_items(items: DataFrame, enriched: DataFrame, products: DataFrame) -> DataFrame:
    """Delivered items per category and week of purchase."""
    sold = delivered_items(items, enriched, products).where(F.col("order_purchase_timestamp").isNotNull())
    return sold.groupBy("category", week_start(F.col("order_purchase_timestamp")).alias("week")).agg(F.count(F.lit(1)).alias("items"))


def category_demand_forecast(weekly: DataFrame) -> DataFrame:
    """Predicted and actual items of every category in the last eight weeks of `weekly`, learned from the weeks before them.

    Weeks in which a category sold nothing may be missing. Categories without any sale in the history have no rows.
    """
    weekly = cut_lineage(weekly.select("category", "week", "items"))
    last = weekly.agg(F.max("week")).first()[0]
    schema = "category string, week timestamp_ntz, predicted_items double, actual_items bigint"
    if last is None:
        return weekly.sparkSession.createDataFrame([], schema)
    start = last - dt.timedelta(weeks=WEEKS_AHEAD - 1)
    history = weekly.where(F.col("week") < F.lit(start))
    sold = {(row.week - start).days // 7: row.n for row in history.groupBy("week").agg(F.sum("items").alias("n")).collect()}
    if not sold:
        return weekly.sparkSession.createDataFrame([], schema)
    ages = np.arange(min(sold), 0)
    totals = forecast_totals(ages, np.array([sold.get(age, 0) for age in ages.tolist()], dtype=float))
    ahead = [(start + dt.timedelta(weeks=i), total) for i, total in enumerate(totals.tolist())]
    weeks = F.explode(F.array(*[F.struct(F.lit(week).cast("timestamp_ntz").alias("week"), F.lit(total).alias("total")) for week, total in ahead]))

    recent = F.sum(F.col("items") * F.pow(F.lit(0.5), F.datediff(F.lit(start), "week") / (7 * HALF_LIFE))).alias("recent")
    shares = attach_totals(history.groupBy("category").agg(recent), history.agg(recent.alias("of")))
    predicted = shares.select("category", weeks.alias("ahead"), (F.col("recent") / F.col("of")).alias("share"))
    predicted = predicted.select("category", "ahead.week", (F.col("share") * F.col("ahead.total")).alias("predicted_items"))
    return predicted.join(weekly, ["category", "week"], "left").select(
        "category", "week", "predicted_items", F.coalesce("items", F.lit(0)).cast("long").alias("actual_items")
    )
