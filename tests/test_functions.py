"""Exact rounding, periods, the distributed rank and n-tiles."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions import global_rank, month_start, months_between, ntile_from_rank, round_ratio, week_start
from vitrine.functions.ids import long_ids, short_ids
from vitrine.functions.ranking import rank_within


def test_round_ratio_halves_away_from_zero(spark):
    rows = [(1, 8), (-1, 8), (201, 200), (2, 3), (-2, 3), (5, 0), (None, 3)]
    df = spark.createDataFrame(rows, "a long, b long")
    out = df.select(round_ratio(F.col("a"), F.col("b"), 2, T.DecimalType(10, 2)).alias("r")).collect()
    assert [r.r for r in out] == [
        Decimal("0.13"),
        Decimal("-0.13"),
        Decimal("1.01"),
        Decimal("0.67"),
        Decimal("-0.67"),
        None,
        None,
    ]


def test_round_ratio_of_money_is_exact(spark):
    # 100.00 / 20001 is 0.0049997..., which a six-digit intermediate would round up to 0.01
    df = spark.createDataFrame([(Decimal("100.00"), 20001)], "v decimal(10,2), n long")
    out = df.select(round_ratio(F.col("v"), F.col("n"), 2, T.DecimalType(14, 2), scale=2).alias("r")).first()
    assert out.r == Decimal("0.00")


def test_periods_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([(dt.datetime(2017, 10, 15, 0, 30),)], "ts timestamp_ntz")
        row = df.select(month_start(F.col("ts")).alias("m"), week_start(F.col("ts")).alias("w")).first()
        assert row.m == dt.datetime(2017, 10, 1)
        assert row.w == dt.datetime(2017, 10, 9)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_months_between_counts_calendar_months(spark):
    df = spark.createDataFrame([(dt.datetime(2017, 1, 1), dt.datetime(2018, 2, 1))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(months_between(F.col("a"), F.col("b")).alias("m")).first().m == 13


@pytest.mark.parametrize("n", [1, 2, 4, 5, 6, 7, 11, 59])
def test_distributed_ntile_equals_window_ntile(spark, n):
    rows = [(i % 3, f"id{i:03d}") for i in range(n)]
    df = spark.createDataFrame(rows, "x int, id string").repartition(3)
    order = [F.col("x").desc(), F.col("id")]
    ours = global_rank(df, order, "k", "n").withColumn("tile", ntile_from_rank(F.col("k"), F.col("n"), 5))
    reference = df.withColumn("ref", F.ntile(5).over(Window.orderBy(*order)))
    joined = ours.join(reference, ["x", "id"])
    assert joined.count() == n
    assert joined.where("tile != ref").count() == 0
    sizes = [r["count"] for r in ours.groupBy("tile").count().collect()]
    assert max(sizes) - min(sizes) <= 1


def test_hour_start_ignores_session_zone(spark):
    from vitrine.functions import hour_start

    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        # 2017-10-15 00:30 does not exist in that zone (clocks jumped forward); as a wall-clock value it still does.
        df = spark.createDataFrame([(dt.datetime(2017, 10, 15, 0, 30),), (dt.datetime(2018, 2, 17, 23, 59),)], "ts timestamp_ntz")
        hours = [r.h for r in df.select(hour_start(F.col("ts")).alias("h")).collect()]
        assert hours == [dt.datetime(2017, 10, 15, 0, 0), dt.datetime(2018, 2, 17, 23, 0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_ranked_rows_stay_in_place(spark):
    rows = spark.createDataFrame([("a", 3), ("a", 1), ("b", 2)], "month string, v int")
    ranked = rank_within(rows, "month", [F.col("v")], "rank", "total")
    assert sorted((r.month, r.v, r.rank, r.total) for r in ranked.collect()) == [("a", 1, 1, 2), ("a", 3, 2, 2), ("b", 2, 1, 1)]
    plan = ranked._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert "rightHint=(strategy=broadcast)" in next(line for line in plan if "Join" in line)


def test_short_ids_are_equal_when_the_ids_are(spark):
    digits = "0123456789abcdef" * 2
    ids = [digits, digits.upper(), digits[:31], digits[:30], "c1", "c1 ", "", " " * 16, "ä" * 32, "0123456789abcdef", None]
    df = spark.createDataFrame([(i, 1, "x") for i in ids], "order_id string, order_item_id int, city string")
    short = short_ids(df)
    assert dict(short.dtypes) == {"order_id": "binary", "order_item_id": "int", "city": "string"}
    assert len(short.where(F.octet_length("order_id") == 16).collect()) == 1
    assert short.distinct().count() == len(ids)
    assert [r.order_id for r in long_ids(short).collect()] == ids
    assert long_ids(short).schema == df.schema
