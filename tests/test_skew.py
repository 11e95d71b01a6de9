"""Hot keys: one seller with a third of all items, one person with a third of all orders, one item key copied
hundreds of times. The results must still equal the plain SQL statements over the same rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import data_root, diff
from vitrine import jobs
from vitrine.schemas import FEED_NAMES
from vitrine.sources.feeds import read_feed


@pytest.fixture(scope="module")
def skewed_dir(spark):
    """Feeds rewritten so that a few keys hold a large share of rows (made up for the test)."""
    source = os.path.join(data_root(), "sf0.001")
    target = tempfile.mkdtemp(prefix="skewed-")
    feeds = {name: read_feed(spark, source, name) for name in FEED_NAMES}
    third = F.abs(F.hash("order_id")) % 3 == 0
    items = feeds["order_items"].withColumn("seller_id", F.when(third, F.lit("hot-seller")).otherwise(F.col("seller_id")))
    copies = spark.range(300).select(
        F.lit("hot-order").alias("order_id"), F.lit(1).alias("order_item_id"), F.lit("hot-product").alias("product_id"),
        F.lit("hot-seller").alias("seller_id"), F.lit(None).cast("timestamp_ntz").alias("shipping_limit_date"),
        (F.col("id") % 7 + 1).cast("decimal(10,2)").alias("price"), F.lit(1).cast("decimal(10,2)").alias("freight_value"),
    )
    feeds["order_items"] = items.unionByName(copies)
    feeds["sellers"] = feeds["sellers"].unionByName(
        spark.createDataFrame([("hot-seller", "01037", "sao paulo", "SP")], feeds["sellers"].schema)
    )
    feeds["products"] = feeds["products"].unionByName(
        spark.createDataFrame([("hot-product", None, None, None, None, 1, 1, 1, 1)], feeds["products"].schema)
    )
    feeds["customers"] = feeds["customers"].unionByName(
        spark.createDataFrame([("hot-customer", "hot-person", "01037", "sao paulo", "SP")], feeds["customers"].schema)
    )
    feeds["order_headers"] = feeds["order_headers"].withColumn(
        "customer_id", F.when(third, F.lit("hot-customer")).otherwise(F.col("customer_id"))
    ).unionByName(
        feeds["order_headers"].limit(1).withColumn("order_id", F.lit("hot-order")).withColumn("customer_id", F.lit("hot-customer"))
    )
    for name, df in feeds.items():
        df.repartition(4).write.parquet(f"{target}/{name}.parquet")
    return target


def test_hot_person_is_one_row(spark, skewed_dir):
    cohorts = jobs.customer_cohorts(spark, skewed_dir)
    hot = cohorts.where("customer_unique_id = 'hot-person'").collect()
    assert len(hot) == 1 and hot[0].total_orders > 100
