"""Streams fed in several arrivals, stopped and restarted, end equal to the batch results."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import data_root, diff, duck_connection
from vitrine import jobs, sql_text
from vitrine.sources.feeds import read_feed
from vitrine.streaming import feeds as streams


def split_feed(spark, feeds_dir, name, target, parts=3):
    """Write feed `name` as `parts` arrival files, later-version rows first, so kept rows arrive after others."""
    rows = read_feed(spark, feeds_dir, name).withColumn("_part", (F.abs(F.hash(*read_feed(spark, feeds_dir, name).columns)) % parts))
    for i in range(parts):
        rows.where(F.col("_part") == parts - 1 - i).drop("_part").coalesce(1).write.parquet(f"{target}/{name}-{i}.parquet.d")
    return [f"{target}/{name}-{i}.parquet.d" for i in range(parts)]


def arrive(spark, staged, source_dir, index, name):
    """Move one staged arrival into the watched folder as a new file."""
    df = spark.read.parquet(staged[index])
    df.coalesce(1).write.parquet(f"{source_dir}/batch{index}")
    part = [f for f in os.listdir(f"{source_dir}/batch{index}") if f.endswith(".parquet")][0]
    os.link(f"{source_dir}/batch{index}/{part}", f"{source_dir}/{name}-{index}.parquet")


@pytest.fixture()
def folders():
    return tempfile.mkdtemp(prefix="arrivals-"), tempfile.mkdtemp(prefix="stream-work-"), tempfile.mkdtemp(prefix="staged-")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_order_streams_survive_restart(spark, folders, folder):
    feeds_dir = os.path.join(data_root(), folder)
    source, work, staged_dir = folders
    staged = split_feed(spark, feeds_dir, "order_headers", staged_dir)
    con = duck_connection(feeds_dir)
    arrive(spark, staged, source, 0, "order_headers")
    arrive(spark, staged, source, 1, "order_headers")
    streams.stream_order_funnel(spark, source, work, files_per_batch=1)
    arrive(spark, staged, source, 2, "order_headers")
    funnel = streams.stream_order_funnel(spark, source, work, files_per_batch=1)
    assert not diff(funnel.select("month", *streams.FUNNEL_COUNTS), con, sql_text.statement("stream_order_funnel"))
    alerts = streams.stream_late_delivery_alerts(spark, source, tempfile.mkdtemp(prefix="alerts-"), files_per_batch=1)
    assert not diff(alerts, con, sql_text.statement("stream_late_delivery_alerts"))


def test_review_stream_in_arrivals(spark, folders):
    feeds_dir = os.path.join(data_root(), "odd")
    source, work, staged_dir = folders
    staged = split_feed(spark, feeds_dir, "order_reviews", staged_dir)
    for i in range(3):
        arrive(spark, staged, source, i, "order_reviews")
    result = streams.stream_review_scores_daily(spark, source, work, files_per_batch=1)
    assert not diff(result, duck_connection(feeds_dir), sql_text.statement("stream_review_scores_daily"))


def test_item_streams_in_arrivals(spark, folders):
    feeds_dir = os.path.join(data_root(), "odd")
    source, work, staged_dir = folders
    staged = split_feed(spark, feeds_dir, "order_items", staged_dir)
    for i in range(3):
        arrive(spark, staged, source, i, "order_items")
    orders = jobs.load(spark, feeds_dir)["order_headers"]
    con = duck_connection(feeds_dir)
    daily = streams.stream_daily_item_sales(spark, source, work, orders, files_per_batch=1)
    assert not diff(daily, con, sql_text.statement("stream_daily_item_sales"))
    hourly = streams.stream_seller_hourly_sales(spark, source, tempfile.mkdtemp(prefix="hours-"), orders, files_per_batch=1)
    assert not diff(hourly, con, sql_text.statement("stream_seller_hourly_sales"))


def test_streams_read_through_snapshots(spark, folders, monkeypatch):
    from vitrine.streaming import keyed_log

    monkeypatch.setattr(keyed_log, "SNAPSHOT_EVERY", 2)
    feeds_dir = os.path.join(data_root(), "odd")
    source, work, staged_dir = folders
    staged = split_feed(spark, feeds_dir, "order_headers", staged_dir, parts=5)
    for i in range(5):
        arrive(spark, staged, source, i, "order_headers")
    dedupe = streams.stream_order_dedupe(spark, source, work, files_per_batch=1)
    assert os.path.isdir(os.path.join(work, "tables", "order_headers", "snapshots"))
    assert not diff(dedupe, duck_connection(feeds_dir), sql_text.statement("stream_order_dedupe"))


def test_ingest_quarantines_every_rejected_row_of_every_feed(spark, folders):
    from vitrine.plans.raw_layer import raw_layer
    from vitrine.schemas import FEED_NAMES
    from vitrine.sources.feeds import read_feeds

    feeds_dir = os.path.join(data_root(), "odd")
    _, work, _ = folders
    streams.stream_raw_ingest(spark, feeds_dir, work)
    quarantined = {r.table_name: r["count"] for r in streams.ingested_quarantine(spark, work).groupBy("table_name").count().collect()}
    loaded_at_once = raw_layer(read_feeds(spark, feeds_dir))
    expected = {name: loaded_at_once.rejected(name).count() for name in FEED_NAMES}
    assert {n: c for n, c in expected.items() if c} == quarantined
    assert sum(expected.values()) > 0


def test_streams_read_feeds_stored_as_folders(spark, folders):
    feeds_dir = os.path.join(data_root(), "odd")
    source, work, _ = folders
    reviews = spark.read.parquet(f"{feeds_dir}/order_reviews.parquet")
    first, second = reviews.randomSplit([0.5, 0.5], seed=1)
    first.repartition(3).write.parquet(f"{source}/order_reviews.parquet")
    streams.stream_review_scores_daily(spark, source, work)
    second.repartition(2).write.mode("append").parquet(f"{source}/order_reviews.parquet")
    result = streams.stream_review_scores_daily(spark, source, work)
    assert not diff(result, duck_connection(feeds_dir), sql_text.statement("stream_review_scores_daily"))


def test_incomplete_attempts_are_not_read(spark, folders):
    from vitrine.streaming.keyed_log import AppendLog

    rows = spark.range(10)
    log = AppendLog(spark, f"{folders[1]}/log", rows.schema)
    log.append(rows, 0)
    partial = f"{folders[1]}/log/batch=0/attempt=0"
    rows.limit(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(partial)
    assert log.rows().count() == 10


def test_jobs_see_files_that_arrive_later(spark, folders):
    source = folders[0]
    reviews = spark.read.parquet(os.path.join(data_root(), "sf0.001", "order_reviews.parquet")).dropDuplicates(["review_id"])
    reviews.limit(20).write.parquet(f"{source}/order_reviews.parquet")
    before = jobs.dedupe_order_reviews(spark, source).count()
    reviews.write.mode("append").parquet(f"{source}/order_reviews.parquet")
    assert jobs.dedupe_order_reviews(spark, source).count() > before
