"""Writing jobs: load the raw layer, rebuild the marts, and the full refresh that does both.

All three write through a `TableStore`, so the previous tables stay current until every table of the run is
written, and a run that stopped can be resumed: tables it finished are kept and only the rest are written.

The load writes parents before children and checks each child's references against the *written* parent tables,
so no table is recomputed from the feeds for its children. Whole rows are only shuffled into the files' order: repeated
keys and missing parents are found from the key columns alone, and they are few.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine import marts
from vitrine.functions.ids import long_ids, short_ids
from vitrine.operators.dedupe import dedupe_repeated_keys
from vitrine.operators.validation import split_valid
from vitrine.plans.raw_layer import REFERENCES_BY_CHILD, backfill_categories, missing_parents, row_counts, split_orphans
from vitrine.plans.store import StoredTable, StoreRun, TableStore
from vitrine.schemas import FEED_BY_NAME, FEED_NAMES, PRODUCT_CATEGORIES, FeedSpec
from vitrine.session import fresh_folder, work_root
from vitrine.sources.csv import read_csv_text, typed_rows
from vitrine.sources.feeds import LazyFeeds

QUARANTINE = "quarantine"
QUARANTINE_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# File layout of stored tables: each file holds a range of the columns that readers look up.
RAW_SORT = {
    "customers": ["customer_unique_id", "customer_id"],
    "geolocation": ["geolocation_zip_code_prefix", "geolocation_lat"],
    "order_headers": ["order_purchase_timestamp", "order_id"],
    "order_items": ["order_id"],
    "order_payments": ["order_id"],
    "order_reviews": ["order_id"],
    "products": ["product_id"],
}
MART_SORT = {
    "orders_enriched": ["order_purchase_timestamp", "order_id"],
    "customer_cohorts": ["cohort_month", "customer_unique_id"],
    "rfm_segments": ["segment", "customer_unique_id"],
    "category_performance": ["category"],
}
MART_NAMES = (
    "orders_enriched",
    "products_enriched",
    "daily_metrics",
    "weekly_metrics",
    "monthly_metrics",
    "customer_cohorts",
    "cohort_activity",
    "order_funnel",
    "rfm_segments",
    "category_performance",
    "unit_economics",
    "satisfaction_metrics",
)
# Column whose sum is each mart's control total.
CONTROL_COLUMNS = {
    "orders_enriched": "order_total_value",
    "daily_metrics": "gmv",
    "weekly_metrics": "gmv",
    "monthly_metrics": "gmv",
    "customer_cohorts": "total_spent",
    "category_performance": "total_gmv",
    "unit_economics": "revenue",
    "rfm_segments": "monetary",
}


def reason_rows(df: DataFrame, name: str) -> DataFrame:
    """Rejected rows in one shape for every feed: feed name, reason and the row as JSON."""
    row = F.to_json(F.struct(*[c for c in df.columns if c != "reason"]), {"timestampNTZFormat": QUARANTINE_TIME})
    return df.select(F.lit(name).alias("table_name"), "reason", row.alias("row"))


def waiting_rows(quarantine: DataFrame, spec: FeedSpec) -> DataFrame:
    """The quarantined rows of a feed that only lack a parent, with their declared types and `reason`."""
    held = quarantine.where((F.col("table_name") == spec.name) & F.col("reason").startswith("missing_"))
    row = F.from_json("row", spec.schema, {"timestampNTZFormat": QUARANTINE_TIME})
    return held.select(row.alias("row"), "reason").select("row.*", "reason")


# Raw tables in load order, grouped so that each group only depends on tables of earlier groups.
RAW_LEVELS = (
    ("product_categories", "customers", "sellers", "geolocation", "products"),
    ("order_headers",),
    ("order_items", "order_payments", "order_reviews"),
)
WRITERS = 4


def write_together(jobs: dict[str, Callable[[], StoredTable]]) -> dict[str, StoredTable]:
    """Run independent table writes at the same time from driver threads, so small tables share the cluster."""
    if len(jobs) <= 1:
        return {name: job() for name, job in jobs.items()}
    with ThreadPoolExecutor(max_workers=min(WRITERS, len(jobs))) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        return {name: future.result() for name, future in futures.items()}


def write_raw_layer(
    run: StoreRun, feeds: dict[str, DataFrame], unreadable: dict[str, DataFrame] | None = None
) -> dict[str, StoredTable]:
    """Validate, deduplicate, complete and reference-check the nine feeds, writing each raw table into `run`, then
    one quarantine table with every rejected row. Tables the run already finished are kept; tables of one level
    are written at the same time. `unreadable` holds rows per feed that were rejected before, in the quarantine's columns."""
    work_root(run.spark)  # settle the checkpoint folder before threads checkpoint into it
    done = run.finished()
    written: dict[str, DataFrame] = {}
    rejects: dict[str, list[DataFrame]] = {}

    def write(name: str) -> StoredTable:
        if name in done and QUARANTINE in done:
            return done[name]
        spec = FEED_BY_NAME[name]
        passed, first_rejects = split_valid(feeds[name], spec)
        rejects[name] = [reason_rows(first_rejects, name)]
        if unreadable is not None:
            rejects[name].append(unreadable[name])
        if name in done and name not in REFERENCES_BY_CHILD:
            return done[name]
        kept = dedupe_repeated_keys(passed, spec)
        if name == PRODUCT_CATEGORIES.name:
            kept = backfill_categories(kept, split_valid(feeds["products"], FEED_BY_NAME["products"])[0])
        if name in REFERENCES_BY_CHILD:
            refs = [(column, written[parent].select(pcol)) for column, parent, pcol in REFERENCES_BY_CHILD[name]]
            kept, orphans = split_orphans(kept, missing_parents(passed, refs))
            rejects[name].append(reason_rows(orphans, name))
        return done[name] if name in done else run.write(name, kept, RAW_SORT.get(name))

    for level in RAW_LEVELS:
        done.update(write_together({name: (lambda n=name: write(n)) for name in level}))
        for name in level:
            written[name] = run.spark.read.parquet(done[name].path)
    if QUARANTINE not in done:
        all_rejects = [df for name in FEED_NAMES for df in rejects[name]]
        done[QUARANTINE] = run.write(QUARANTINE, reduce(DataFrame.unionByName, all_rejects))
    return done


def load_inputs(job: str, feeds: dict[str, DataFrame]) -> str:
    """Names a job together with the files that it reads, so that a stopped run is only resumed by the same work."""
    files = sorted(path for name in FEED_NAMES for path in feeds[name].inputFiles())
    return sha256("\n".join([job, *files]).encode()).hexdigest()[:16]


def load_summary(spark: SparkSession, feeds: dict[str, DataFrame], tables: dict[str, StoredTable]) -> DataFrame:
    """Per feed: rows read, rows rejected (quarantined) and rows loaded."""
    rejected = dict(
        (r.table_name, r.n)
        for r in spark.read.parquet(tables[QUARANTINE].path).groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    read = dict(row_counts({name: feeds[name] for name in FEED_NAMES}).collect())
    rows = [(name, read[name], rejected.get(name, 0), tables[name].rows) for name in FEED_NAMES]
    schema = "table_name string, rows_read bigint, rows_rejected bigint, rows_loaded bigint"
    return spark.createDataFrame(rows, schema)


def load_raw_layer(spark: SparkSession, feeds_dir: str, dest: str, resume: bool = False) -> DataFrame:
    """Load the feeds in `feeds_dir` into the raw tables of the store at `dest`; returns per-feed counts.

    With `resume`, an earlier run on the same files that stopped before committing is finished instead of starting over.
    """
    feeds = LazyFeeds(spark, feeds_dir)
    run = TableStore(spark, dest).begin(load_inputs("load", feeds), resume=resume)
    write_raw_layer(run, feeds)
    tables = run.commit(list(FEED_NAMES) + [QUARANTINE])
    return load_summary(spark, feeds, tables)


def load_csv_feeds(spark: SparkSession, csv_dir: str, dest: str) -> DataFrame:
    """As `load_raw_layer`, for feeds stored as CSV: `<name>.csv` in `csv_dir`, each a file or a folder of files.

    Each file is parsed once. Rows with too few or too many fields, or with one that does not fit its declared type, go to the
    quarantine as `malformed`.
    """
    run = TableStore(spark, dest).begin()
    parsed, feeds, unreadable = {}, {}, {}
    for name in FEED_NAMES:
        spec = FEED_BY_NAME[name]
        text = read_csv_text(spark, f"{csv_dir}/{name}.csv", spec, malformed="_malformed")
        rows, folder = typed_rows(text, spec, "_malformed"), fresh_folder(spark, f"parsed-{name}")
        rows.write.parquet(folder)
        parsed[name] = spark.read.schema(rows.schema).parquet(folder)
        feeds[name] = parsed[name].where("unreadable IS NULL").drop("unreadable")
        bad = parsed[name].where("unreadable IS NOT NULL")
        unreadable[name] = bad.select(F.lit(name).alias("table_name"), F.lit("malformed").alias("reason"), F.col("unreadable").alias("row"))
    write_raw_layer(run, feeds, unreadable)
    return load_summary(spark, parsed, run.commit(list(FEED_NAMES) + [QUARANTINE]))


def raw_tables_of(read: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
    """The nine raw tables, each obtained with `read(name)` (from a store or from a run)."""
    return {name: read(name) for name in FEED_NAMES}


def mart_frames(raw: dict[str, DataFrame]) -> dict[str, Callable[[dict[str, DataFrame]], DataFrame]]:
    """Builders of the twelve marts from raw tables, keyed by mart name, in dependency order.

    Each builder takes the marts already stored (so later marts read the stored enriched tables). Ids are joined and counted in
    their short form; RFM scores break ties by the text of the id and keep it."""
    short = lambda tables, *names: [short_ids(tables[name]) for name in names]
    of_orders = lambda mart: lambda m: long_ids(mart(*short(m, "orders_enriched")))
    return {
        "orders_enriched": lambda m: long_ids(
            marts.orders_enriched(*short(raw, "order_headers", "customers", "order_items", "order_payments", "order_reviews"))
        ),
        "products_enriched": lambda m: marts.products_enriched(raw["products"], raw["product_categories"]),
        "daily_metrics": of_orders(marts.daily_metrics),
        "weekly_metrics": of_orders(marts.weekly_metrics),
        "monthly_metrics": of_orders(marts.monthly_metrics),
        "customer_cohorts": of_orders(marts.customer_cohorts),
        "cohort_activity": lambda m: marts.cohort_activity(*short(m, "orders_enriched", "customer_cohorts")),
        "order_funnel": lambda m: marts.order_funnel(raw["order_headers"]),
        "rfm_segments": lambda m: marts.rfm_segments(m["orders_enriched"]),
        "category_performance": lambda m: marts.category_performance(
            *short(raw, "order_items"), *short(m, "orders_enriched", "products_enriched")
        ),
        "unit_economics": lambda m: marts.unit_economics(m["orders_enriched"]),
        "satisfaction_metrics": lambda m: marts.satisfaction_metrics(m["orders_enriched"]),
    }


# Marts grouped so that each group only reads marts of earlier groups.
MART_LEVELS = (
    ("orders_enriched", "products_enriched", "order_funnel"),
    (
        "daily_metrics",
        "weekly_metrics",
        "monthly_metrics",
        "customer_cohorts",
        "rfm_segments",
        "category_performance",
        "unit_economics",
        "satisfaction_metrics",
    ),
    ("cohort_activity",),
)


def write_marts(run: StoreRun, raw: dict[str, DataFrame]) -> dict[str, StoredTable]:
    """Build and write the twelve marts into `run` level by level; later marts read the stored earlier ones, and
    the marts of one level are written at the same time."""
    work_root(run.spark)  # settle the checkpoint folder before threads checkpoint into it
    done = run.finished()
    stored: dict[str, DataFrame] = {}
    builders = mart_frames(raw)
    for level in MART_LEVELS:
        todo = {
            name: (lambda n=name: run.write(n, builders[n](stored), MART_SORT.get(n))) for name in level if name not in done
        }
        done.update(write_together(todo))
        for name in level:
            stored[name] = run.spark.read.parquet(done[name].path)
    return done


def mart_summary(spark: SparkSession, tables: dict[str, StoredTable]) -> DataFrame:
    """Per mart: row count and control sum, read back from the stored tables."""
    frames = []
    for name in MART_NAMES:
        df = spark.read.parquet(tables[name].path)
        column = CONTROL_COLUMNS.get(name)
        total = F.sum(column).cast(T.DecimalType(38, 2)) if column else F.lit(None).cast(T.DecimalType(38, 2))
        frames.append(df.agg(F.lit(name).alias("mart"), F.count(F.lit(1)).alias("row_count"), total.alias("control_sum")))
    return reduce(DataFrame.unionByName, frames)


def build_marts(spark: SparkSession, dest: str, resume: bool = False) -> DataFrame:
    """Rebuild the twelve marts from the raw tables current in the store at `dest`; returns counts and totals."""
    store = TableStore(spark, dest)
    raw = raw_tables_of(store.read)
    run = store.begin(load_inputs("marts", raw), resume=resume)
    write_marts(run, raw)
    tables = run.commit(list(MART_NAMES))
    return mart_summary(spark, tables)


def full_refresh(spark: SparkSession, feeds_dir: str, dest: str, resume: bool = False) -> DataFrame:
    """As `full_refresh_of`, for the feeds in `feeds_dir`."""
    return full_refresh_of(spark, LazyFeeds(spark, feeds_dir), dest, resume)


def full_refresh_of(spark: SparkSession, feeds: dict[str, DataFrame], dest: str, resume: bool = False) -> DataFrame:
    """Load the raw layer and rebuild the marts in one run with one commit; returns (table, layer, rows).

    If any step fails, the previous raw tables and marts all stay current.
    """
    run = TableStore(spark, dest).begin(load_inputs("refresh", feeds), resume=resume)
    write_raw_layer(run, feeds)
    raw = raw_tables_of(run.read)
    write_marts(run, raw)
    names = list(FEED_NAMES) + [QUARANTINE] + list(MART_NAMES)
    tables = run.commit(names)
    rows = [(n, "raw", tables[n].rows) for n in FEED_NAMES] + [(n, "mart", tables[n].rows) for n in MART_NAMES]
    return spark.createDataFrame(rows, "table_name string, layer string, row_count bigint")
