"""Read the marketplace feeds with their declared schemas.

A feed is stored as `<feeds_dir>/<name>.parquet` (a file or a directory of part files). The declared schema is
always supplied, so nothing is inferred and Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.schemas import FEED_BY_NAME, FEEDS


def feed_path(feeds_dir: str, name: str) -> str:
    return f"{feeds_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, feeds_dir: str, name: str) -> DataFrame:
    """One feed as a DataFrame with its declared schema."""
    spec = FEED_BY_NAME[name]
    return spark.read.schema(spec.schema).parquet(feed_path(feeds_dir, name))


def read_feeds(spark: SparkSession, feeds_dir: str) -> dict[str, DataFrame]:
    """All nine feeds, keyed by feed name."""
    return {spec.name: read_feed(spark, feeds_dir, spec.name) for spec in FEEDS}


class LazyFeeds(dict):
    """Mapping of feed name to DataFrame that reads a feed only when it is first asked for."""

    def __init__(self, spark: SparkSession, feeds_dir: str):
        super().__init__()
        self.spark = spark
        self.feeds_dir = feeds_dir

    def __missing__(self, name: str) -> DataFrame:
        df = read_feed(self.spark, self.feeds_dir, name)
        self[name] = df
        return df
