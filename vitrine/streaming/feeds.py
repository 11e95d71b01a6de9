"""Streaming versions of the order, item and review jobs, and a continuous raw-layer ingest.

Every stream reads a feed folder with Structured Streaming, deduplicates rows per key through a `KeyedLog` (the
same smallest-row rule as the batch load), and keeps derived tables current as logs of signed changes: a replaced
row is retracted and its replacement added, so late or corrected rows land in their own period whenever they
arrive. The final tables are sums over those logs.

Each function processes what has arrived and returns the current result; calling it again with the same `work_dir`
continues from the streaming checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.exact import MICROS_PER_DAY, mean_of, micros_between
from vitrine.functions.periods import day_of, hour_start
from vitrine.marts.funnel import funnel_counts
from vitrine.operators.validation import split_valid
from vitrine.plans.raw_layer import REFERENCES_BY_CHILD, backfill_categories, check_references, row_counts
from vitrine.schemas import DELIVERED, FEED_BY_NAME, FEED_NAMES, ORDER_ITEMS, ORDER_REVIEWS, ORDERS, FeedSpec
from vitrine.session import cut_lineage
from vitrine.streaming import keyed_log
from vitrine.streaming.keyed_log import AppendLog, KeyedLog, run_until_caught_up, start_catching_up, watch_feed

TOTAL_TYPE = T.DecimalType(30, 2)


def _keyed_log(spark: SparkSession, work_dir: str, spec: FeedSpec) -> KeyedLog:
    key = list(spec.key) or spec.columns
    order = spec.non_key_columns if spec.key else []
    return KeyedLog(spark, f"{work_dir}/tables/{spec.name}", spec.schema, key, order, keyed_log.SNAPSHOT_EVERY)


def _signed(replaced: DataFrame, kept: DataFrame) -> DataFrame:
    """Replaced rows with sign -1 and kept rows with sign +1."""
    return replaced.withColumn("_sign", F.lit(-1)).unionByName(kept.withColumn("_sign", F.lit(1)))


def _dedupe_stream(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    spec: FeedSpec,
    on_change: Callable[[DataFrame, DataFrame, int], None] | None = None,
    files_per_batch: int | None = None,
) -> KeyedLog:
    """Run the deduplicating stream of one feed; `on_change(replaced, kept, batch_id)` sees each batch's changes."""
    table = _keyed_log(spark, work_dir, spec)

    def handle(batch: DataFrame, batch_id: int) -> None:
        replaced, kept = table.merge(batch, batch_id)
        if on_change is not None:
            on_change(replaced, kept, batch_id)

    stream = watch_feed(spark, source_dir, spec.name, spec.schema, files_per_batch)
    run_until_caught_up(stream, f"{work_dir}/checkpoints/{spec.name}", handle)
    return table


def stream_order_dedupe(spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The deduplicated orders table, one row per order_id, kept current as order rows arrive."""
    return _dedupe_stream(spark, source_dir, work_dir, ORDERS, files_per_batch=files_per_batch).current()


FUNNEL_COUNTS = ["orders_created", "orders_approved", "orders_shipped", "orders_delivered", "orders_completed"]


def stream_order_funnel(spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Monthly funnel counts over the deduplicated order stream; a replaced order version is retracted."""
    schema = T.StructType([T.StructField("month", T.TimestampNTZType())] + [T.StructField(c, T.LongType()) for c in FUNNEL_COUNTS])
    deltas = AppendLog(spark, f"{work_dir}/funnel_changes", schema)

    def on_change(replaced: DataFrame, kept: DataFrame, batch_id: int) -> None:
        minus = funnel_counts(replaced).select("month", *[(-F.col(c)).alias(c) for c in FUNNEL_COUNTS])
        deltas.append(minus.unionByName(funnel_counts(kept)), batch_id)

    _dedupe_stream(spark, source_dir, work_dir, ORDERS, on_change, files_per_batch)
    sums = deltas.rows().groupBy("month").agg(*[F.sum(c).cast("long").alias(c) for c in FUNNEL_COUNTS])
    return sums.where(F.col("orders_created") > 0)


def _late() -> Column:
    return (F.col("order_status") == DELIVERED) & (
        F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    )


def stream_late_delivery_alerts(
    spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Delivered orders that arrived after their estimate, over the deduplicated order stream.

    An alert is emitted when an order's kept version qualifies, and retracted when a later kept version no
    longer does; the current alerts are the latest state per order.
    """
    schema = T.StructType(
        [
            T.StructField("order_id", T.StringType()),
            T.StructField("customer_id", T.StringType()),
            T.StructField("days_late", T.DoubleType()),
            T.StructField("active", T.BooleanType()),
        ]
    )
    alerts = KeyedLog(spark, f"{work_dir}/alerts", schema, ["order_id"], [], keyed_log.SNAPSHOT_EVERY)

    def on_change(replaced: DataFrame, kept: DataFrame, batch_id: int) -> None:
        late = F.coalesce(_late(), F.lit(False))
        days = micros_between(F.col("order_estimated_delivery_date"), F.col("order_delivered_customer_date"))
        now = kept.select(
            "order_id", "customer_id", (days.cast("double") / float(MICROS_PER_DAY)).alias("days_late"), late.alias("active")
        )
        was_late = replaced.where(F.coalesce(_late(), F.lit(False))).select("order_id")
        # An alert row for every order that qualifies now, or qualified before and must be retracted.
        changes = now.where("active").unionByName(now.where(~F.col("active")).join(was_late, "order_id", "left_semi"))
        alerts.log.append(changes, batch_id)

    _dedupe_stream(spark, source_dir, work_dir, ORDERS, on_change, files_per_batch)
    return alerts.current().where("active").select("order_id", "customer_id", "days_late")


def _static_orders(spark: SparkSession, orders: DataFrame) -> DataFrame:
    """The loaded orders a stream joins against, materialised once so micro-batches do not recompute them."""
    return cut_lineage(orders.select("order_id", "order_status", "order_purchase_timestamp"))


def stream_daily_item_sales(
    spark: SparkSession, source_dir: str, work_dir: str, orders: DataFrame, files_per_batch: int | None = None
) -> DataFrame:
    """Daily items, orders, revenue and freight of delivered orders, kept current as item rows arrive.

    `orders` is the loaded orders table, static for the stream. Per-(date, order) sums are logged as signed
    changes, so the distinct order count stays exact when an item version is replaced.
    """
    static = _static_orders(spark, orders).where(F.col("order_status") == DELIVERED)
    schema = T.StructType(
        [
            T.StructField("date", T.DateType()),
            T.StructField("order_id", T.StringType()),
            T.StructField("items", T.LongType()),
            T.StructField("revenue", T.DecimalType(30, 2)),
            T.StructField("priced", T.LongType()),
            T.StructField("freight", T.DecimalType(30, 2)),
            T.StructField("freighted", T.LongType()),
        ]
    )
    deltas = AppendLog(spark, f"{work_dir}/daily_item_changes", schema)

    def on_change(replaced: DataFrame, kept: DataFrame, batch_id: int) -> None:
        rows = _signed(replaced, kept).join(static, "order_id")
        sign = F.col("_sign")
        deltas.append(
            rows.groupBy(day_of(F.col("order_purchase_timestamp")).alias("date"), "order_id").agg(
                F.sum(sign).cast("long").alias("items"),
                F.sum(F.col("price") * sign).cast(TOTAL_TYPE).alias("revenue"),
                F.sum(F.when(F.col("price").isNotNull(), sign)).cast("long").alias("priced"),
                F.sum(F.col("freight_value") * sign).cast(TOTAL_TYPE).alias("freight"),
                F.sum(F.when(F.col("freight_value").isNotNull(), sign)).cast("long").alias("freighted"),
            ),
            batch_id,
        )

    _dedupe_stream(spark, source_dir, work_dir, ORDER_ITEMS, on_change, files_per_batch)
    per_order = (
        deltas.rows()
        .groupBy("date", "order_id")
        .agg(*[F.sum(c).alias(c) for c in ("items", "revenue", "priced", "freight", "freighted")])
        .where(F.col("items") > 0)
    )
    return per_order.groupBy("date").agg(
        F.sum("items").cast("long").alias("items"),
        F.count(F.lit(1)).alias("orders"),
        F.when(F.sum("priced") > 0, F.sum("revenue")).cast(TOTAL_TYPE).alias("revenue"),
        F.when(F.sum("freighted") > 0, F.sum("freight")).cast(TOTAL_TYPE).alias("freight"),
    )


def stream_seller_hourly_sales(
    spark: SparkSession, source_dir: str, work_dir: str, orders: DataFrame, files_per_batch: int | None = None
) -> DataFrame:
    """Items and revenue per (seller, purchase hour), kept current as item rows arrive; `orders` is static.

    Changes are summed per (seller, hour) inside each batch before they are logged, so a seller with a large share
    of all items is combined on the map side.
    """
    static = _static_orders(spark, orders)
    schema = T.StructType(
        [
            T.StructField("seller_id", T.StringType()),
            T.StructField("hour", T.TimestampNTZType()),
            T.StructField("items", T.LongType()),
            T.StructField("revenue", T.DecimalType(30, 2)),
            T.StructField("priced", T.LongType()),
        ]
    )
    deltas = AppendLog(spark, f"{work_dir}/seller_hour_changes", schema)

    def on_change(replaced: DataFrame, kept: DataFrame, batch_id: int) -> None:
        rows = _signed(replaced, kept).join(static, "order_id")
        sign = F.col("_sign")
        deltas.append(
            rows.groupBy("seller_id", hour_start(F.col("order_purchase_timestamp")).alias("hour")).agg(
                F.sum(sign).cast("long").alias("items"),
                F.sum(F.col("price") * sign).cast(TOTAL_TYPE).alias("revenue"),
                F.sum(F.when(F.col("price").isNotNull(), sign)).cast("long").alias("priced"),
            ),
            batch_id,
        )

    _dedupe_stream(spark, source_dir, work_dir, ORDER_ITEMS, on_change, files_per_batch)
    sums = deltas.rows().groupBy("seller_id", "hour").agg(
        F.sum("items").cast("long").alias("items"), F.sum("revenue").alias("_revenue"), F.sum("priced").alias("_priced")
    )
    return sums.where(F.col("items") > 0).select(
        "seller_id", "hour", "items", F.when(F.col("_priced") > 0, F.col("_revenue")).cast(TOTAL_TYPE).alias("revenue")
    )


def stream_review_scores_daily(
    spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Per review creation date: reviews, scored reviews, mean score and low scores, as reviews arrive."""
    schema = T.StructType(
        [
            T.StructField("date", T.DateType()),
            T.StructField("reviews", T.LongType()),
            T.StructField("scored", T.LongType()),
            T.StructField("score_sum", T.LongType()),
            T.StructField("low_scores", T.LongType()),
        ]
    )
    deltas = AppendLog(spark, f"{work_dir}/review_day_changes", schema)

    def on_change(replaced: DataFrame, kept: DataFrame, batch_id: int) -> None:
        score, sign = F.col("review_score"), F.col("_sign")
        valid = score.between(1, 5)
        deltas.append(
            _signed(replaced, kept)
            .groupBy(day_of(F.col("review_creation_date")).alias("date"))
            .agg(
                F.sum(sign).cast("long").alias("reviews"),
                F.sum(F.when(valid, sign).otherwise(0)).cast("long").alias("scored"),
                F.sum(F.when(valid, score * sign).otherwise(0)).cast("long").alias("score_sum"),
                F.sum(F.when(score.isin(1, 2), sign).otherwise(0)).cast("long").alias("low_scores"),
            ),
            batch_id,
        )

    _dedupe_stream(spark, source_dir, work_dir, ORDER_REVIEWS, on_change, files_per_batch)
    sums = deltas.rows().groupBy("date").agg(*[F.sum(c).cast("long").alias(c) for c in ("reviews", "scored", "score_sum", "low_scores")])
    return sums.where(F.col("reviews") > 0).select(
        "date", "reviews", "scored", mean_of(F.col("score_sum"), F.col("scored")).alias("avg_score"), "low_scores"
    )


QUARANTINE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("table_name", "reason", "row")])


def _quarantine_log(spark: SparkSession, work_dir: str, name: str) -> AppendLog:
    """Rejected rows of one feed; each feed has its own log because every stream numbers its batches from 0."""
    return AppendLog(spark, f"{work_dir}/quarantine/{name}", QUARANTINE_SCHEMA)


def stream_raw_ingest(
    spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int | None = None
) -> dict[str, DataFrame]:
    """Load the nine feeds continuously; returns the raw tables as they stand once every arrived row is merged.

    The nine feed streams run at the same time. Row rules are applied as rows arrive (rejected rows go to a
    quarantine log per feed with their reason, see `ingested_quarantine`) and rows are merged per key as they arrive. References are checked when the tables are
    read, parents first, because a child may arrive before its parent; the category lookup is completed from every
    category a valid product row has named.
    """
    logs, named = _ingest_logs(spark, work_dir)
    running = []
    for name in FEED_NAMES:
        spec = FEED_BY_NAME[name]
        table = logs[name]
        quarantine = _quarantine_log(spark, work_dir, name)

        def handle(
            batch: DataFrame, batch_id: int, spec: FeedSpec = spec, table: KeyedLog = table, quarantine: AppendLog = quarantine
        ) -> None:
            passed, rejected = split_valid(batch, spec)
            quarantine.append(_rejected(rejected, spec), batch_id)
            if spec.name == "products":
                named.append(passed.select("product_category_name").where(F.col("product_category_name").isNotNull()).distinct(), batch_id)
            table.merge(passed, batch_id)

        stream = watch_feed(spark, source_dir, name, spec.schema, files_per_batch)
        running.append(start_catching_up(stream, f"{work_dir}/checkpoints/{name}", handle))
    # The nine streams write disjoint logs, so they run side by side.
    for query in running:
        query.awaitTermination()
    return ingested_tables(logs, named)[0]


def _ingest_logs(spark: SparkSession, work_dir: str) -> tuple[dict[str, KeyedLog], AppendLog]:
    """The log of each feed, and that of the categories which products named."""
    schema = T.StructType([T.StructField("product_category_name", T.StringType())])
    logs = {name: _keyed_log(spark, work_dir, FEED_BY_NAME[name]) for name in FEED_NAMES}
    return logs, AppendLog(spark, f"{work_dir}/named_categories", schema)


def _rejected(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """`rows` with their `reason` in the quarantine's columns."""
    return rows.select(F.lit(spec.name).alias("table_name"), "reason", F.to_json(F.struct(*spec.columns)).alias("row"))


def ingested_quarantine(spark: SparkSession, work_dir: str) -> DataFrame:
    """Every row the ingest rejected, with its feed, reason and the row as JSON.

    Rows that break a row rule stay rejected. Rows without a parent are those that lack one now: they leave the quarantine
    when the parent arrives.
    """
    out = reduce(DataFrame.unionByName, [_quarantine_log(spark, work_dir, name).rows().drop("batch") for name in FEED_NAMES])
    orphans = ingested_tables(*_ingest_logs(spark, work_dir))[1]
    return reduce(DataFrame.unionByName, [_rejected(rows, FEED_BY_NAME[name]) for name, rows in orphans.items()], out)


def ingested_tables(logs: dict[str, KeyedLog], named: AppendLog) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """(raw tables, rows without a parent per child table) from the current rows of each log, the lookup completed."""
    tables: dict[str, DataFrame] = {}
    orphans: dict[str, DataFrame] = {}
    for name in FEED_NAMES:
        current = logs[name].current()
        if name == "product_categories":
            current = backfill_categories(current, named.rows().select("product_category_name"))
        if name in REFERENCES_BY_CHILD:
            refs = [(column, tables[parent].select(pcol)) for column, parent, pcol in REFERENCES_BY_CHILD[name]]
            current, orphans[name] = check_references(current, refs)
        tables[name] = current
    return tables, orphans


def ingest_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows_loaded) per raw table."""
    return row_counts(tables).withColumnRenamed("row_count", "rows_loaded")
