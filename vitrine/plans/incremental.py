"""Adds a new delivery of feed rows to stored raw tables and marts, with the result of a full refresh on all rows.

A delivery is small next to what is stored, so the job follows its changes instead of loading everything again:

1. Per feed, the delivered rows compete with the stored rows of the same keys only. Rows that lack a parent wait in the
   quarantine; those whose parent arrives are checked again, as are loaded rows whose parent goes.
2. The rows that each raw table gains and loses name the orders to compute anew.
3. The old and new rows of these orders name the days, weeks, months, people and cohorts whose mart rows can differ. Only
   these are computed from the stored orders; all other rows are taken over.

RFM scores rank all people against each other, and every delivery sells in most categories, so these two marts are rebuilt from
the stored ones. Tables without any change keep their files. Everything becomes current in one commit: a run that fails or
stops leaves the tables as they were and can be repeated, and a delivery that was added before changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import marts
from vitrine.functions.periods import day_of, month_start, week_start
from vitrine.operators.dedupe import dedupe_by_key
from vitrine.operators.deletes import ORDER_TABLES
from vitrine.operators.validation import split_valid
from vitrine.plans.raw_layer import REFERENCES_BY_CHILD, check_references
from vitrine.plans.refresh import MART_NAMES, MART_SORT, QUARANTINE, RAW_SORT, reason_rows, waiting_rows, write_together
from vitrine.plans.store import StoreRun, TableStore
from vitrine.schemas import FEED_BY_NAME, FEED_NAMES, PRODUCT_CATEGORIES, FeedSpec
from vitrine.session import cut_lineage, stored_keys

SUMMARY = "table_name string, layer string, rows_before bigint, rows_after bigint"


@dataclass
class _Merged:
    """A raw table with a delivery in it, and the rows that it gained, lost and keeps waiting for their parents."""

    table: DataFrame
    new: DataFrame
    gone: DataFrame
    waiting: DataFrame

    def changed(self, column: str) -> DataFrame:
        """The values of a column in all rows that came or went."""
        return self.new.select(column).union(self.gone.select(column)).distinct()

    def moved(self, key: str) -> DataFrame:
        """The keys that are in the table now and were not before, or the other way round."""
        new, gone = self.new.select(key), self.gone.select(key)
        return new.join(gone, key, "left_anti").union(gone.join(new, key, "left_anti"))


def _near(df: DataFrame, columns: list[str], keys: DataFrame) -> DataFrame:
    """Rows of `df` whose `columns` are among the rows of `keys`, and very few others.

    Only hashes of the keys are sent to the tasks, so the rows of `df` need no shuffle unless the keys are very many.
    """
    hashes, _ = stored_keys(keys.select(F.xxhash64(*keys.columns).alias("_hash")).distinct())
    return df.join(hashes, F.xxhash64(*columns) == F.col("_hash"), "left_semi")


def _merge(
    stored: DataFrame, waiting: DataFrame, delivered: DataFrame, spec: FeedSpec, parents: dict[str, tuple[DataFrame, DataFrame | None]]
) -> _Merged:
    """`stored` with the valid rows `delivered`. `parents` has, for each reference, the parent's keys and those that moved."""
    key, columns = list(spec.key), list(spec.columns)
    fresh = cut_lineage(dedupe_by_key(delivered, spec))
    if not key:
        new = cut_lineage(fresh.subtract(_near(stored, columns, fresh)))
        return _Merged(stored.union(new), new, stored.limit(0), waiting)
    known = stored.select(*columns, F.lit(True).alias("_loaded")).union(waiting.select(*columns, F.lit(False)))
    # Known rows that a delivered row or a parent may change. A row that is among them in vain stays as it is.
    reached = [_near(known, key, fresh.select(*key))]
    reached += [_near(known, [column], moved) for column, (_, moved) in parents.items() if moved is not None]
    reached = cut_lineage(reduce(DataFrame.union, reached))
    rows = cut_lineage(dedupe_by_key(fresh.union(reached.select(*columns)), spec))
    # The delivery is the small side everywhere: parents are first cut down to the keys that it names.
    refs = [(c, _near(keys, keys.columns, rows.select(c))) for c, (keys, _) in parents.items()]
    kept, orphans = check_references(rows, refs) if refs else (rows, waiting.limit(0))
    before = reached.where("_loaded").select(*columns)
    new, gone = cut_lineage(kept.subtract(before)), cut_lineage(before.subtract(kept))
    table = stored.join(stored_keys(gone.select(*key))[0], key, "left_anti").select(*columns).union(new)
    left = waiting.join(reached.where("NOT _loaded").select(*key), key, "left_anti").select(*waiting.columns)
    return _Merged(table, new, gone, cut_lineage(left.union(orphans)))


def _merge_feeds(store: TableStore, delivery: dict[str, DataFrame]) -> tuple[dict[str, _Merged], DataFrame]:
    """The raw tables that the delivery changes, parents first, and the quarantine."""
    quarantine = store.read(QUARANTINE)
    merged: dict[str, _Merged] = {}
    rejects, held = [], []
    for name in FEED_NAMES:
        spec, stored = FEED_BY_NAME[name], store.read(name)
        waiting = waiting_rows(quarantine, spec)
        parents = {}
        for column, parent, key in REFERENCES_BY_CHILD.get(name, []):
            known = merged.get(parent)
            keys = known.table if known else store.read(parent)
            parents[column] = keys.select(key), known.moved(key) if known else None
        delivered = delivery.get(name, stored.limit(0))
        passed, rejected = split_valid(delivered.select(*spec.columns), spec)
        if name == PRODUCT_CATEGORIES.name and "products" in delivery:
            named = split_valid(delivery["products"], FEED_BY_NAME["products"])[0].select("product_category_name").dropna()
            passed = passed.union(named.withColumn("product_category_name_english", F.lit(None).cast("string")))
        if name in delivery or "products" in delivery and name == PRODUCT_CATEGORIES.name or any(m is not None for _, m in parents.values()):
            result = _merge(stored, waiting, passed, spec, parents)
            waiting = result.waiting
            if not (result.new.isEmpty() and result.gone.isEmpty()):
                merged[name] = result
        held.append(reason_rows(waiting, name))
        rejects.append(reason_rows(rejected, name))
    broken = quarantine.where(~F.col("reason").startswith("missing_"))
    rejected = reduce(DataFrame.union, rejects).subtract(broken)
    return merged, reduce(DataFrame.union, [broken, rejected, *held])


def _within(df: DataFrame, scope: Column, values: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of `df` whose `scope` is one of `values` (one column; NULL is a value), or the others with `left_anti`."""
    return df.join(values.toDF("_scope"), scope.eqNullSafe(F.col("_scope")), how)


def _values(df: DataFrame) -> DataFrame:
    """The distinct rows of `df`, stored for several joins; unless they are very many, tables joined to them need no shuffle."""
    return stored_keys(df.distinct())[0]


class _MartChanges:
    """Writes the marts that the changes of the raw tables reach; later ones read the stored earlier ones."""

    def __init__(self, store: TableStore, run: StoreRun, merged: dict[str, _Merged]):
        self.store, self.run, self.merged = store, run, merged

    def table(self, name: str) -> DataFrame:
        """A raw table or mart as it is with the delivery."""
        return self.run.read(name) if name in self.run.finished() else self.store.read(name)

    def replaced(self, name: str, column: str, values: DataFrame, fresh: DataFrame) -> DataFrame:
        """The stored mart with `fresh` in place of the rows whose `column` is in `values`."""
        return _within(self.store.read(name), F.col(column), values, "left_anti").unionByName(fresh)

    def write(self, frames: dict[str, DataFrame]) -> None:
        write_together({name: (lambda n=name, df=df: self.run.write(n, df, MART_SORT.get(n))) for name, df in frames.items()})

    def products(self) -> DataFrame | None:
        """The products that changed, or whose category did."""
        merged, changed = self.merged, []
        if "products" in merged:
            changed.append(merged["products"].changed("product_id"))
        if "product_categories" in merged:
            categories = _values(merged["product_categories"].changed("product_category_name"))
            changed.append(self.table("products").join(categories, "product_category_name", "left_semi").select("product_id"))
        return _values(reduce(DataFrame.union, changed)) if changed else None

    def orders(self) -> DataFrame | None:
        """The orders that changed, or whose items, payments, reviews or customer did."""
        changed = [self.merged[name].changed("order_id") for name in ORDER_TABLES if name in self.merged]
        if "customers" in self.merged:
            records = _values(self.merged["customers"].changed("customer_id"))
            changed.append(self.table("order_headers").join(records, "customer_id", "left_semi").select("order_id"))
        return _values(reduce(DataFrame.union, changed)) if changed else None

    def enriched_orders(self, ids: DataFrame) -> DataFrame:
        part = {name: self.table(name).join(ids, "order_id", "left_semi") for name in ORDER_TABLES}
        customers = _near(self.table("customers"), ["customer_id"], part["order_headers"].select("customer_id"))
        return cut_lineage(marts.orders_enriched(part["order_headers"], customers, *[part[name] for name in ORDER_TABLES[1:]]))

    def refresh(self) -> None:
        products, orders, first = self.products(), self.orders(), {}
        if products is not None:
            rows = marts.products_enriched(_within(self.table("products"), F.col("product_id"), products), self.table("product_categories"))
            first["products_enriched"] = self.replaced("products_enriched", "product_id", products, rows)
        if "order_headers" in self.merged:
            purchased = month_start(F.col("order_purchase_timestamp"))
            months = _values(self.merged["order_headers"].changed("order_purchase_timestamp").select(purchased))
            rows = marts.order_funnel(_within(self.table("order_headers"), purchased, months))
            first["order_funnel"] = self.replaced("order_funnel", "month", months, rows)
        if orders is not None:
            fresh = self.enriched_orders(orders)
            past = self.store.read("orders_enriched").join(orders, "order_id", "left_semi").select(*fresh.columns)
            touched = cut_lineage(marts.delivered(past.union(fresh)).select("order_purchase_timestamp", "customer_unique_id"))
            first["orders_enriched"] = self.replaced("orders_enriched", "order_id", orders, fresh)
        self.write(first)

        enriched, second = self.table("orders_enriched"), {}
        if orders is not None:
            time = F.col("order_purchase_timestamp")
            scopes = {
                "daily_metrics": ("date", day_of(time)),
                "weekly_metrics": ("week", week_start(time)),
                "monthly_metrics": ("month", month_start(time)),
                "unit_economics": ("month", month_start(time)),
                "satisfaction_metrics": ("month", month_start(time)),
                "customer_cohorts": ("customer_unique_id", F.col("customer_unique_id")),
            }
            for name, (column, scope) in scopes.items():
                values = _values(touched.select(scope))
                rows = getattr(marts, name)(_within(enriched, scope, values))
                second[name] = self.replaced(name, column, values, rows)
            second["rfm_segments"] = marts.rfm_segments(enriched)
        if first:
            second["category_performance"] = marts.category_performance(self.table("order_items"), enriched, self.table("products_enriched"))
        self.write(second)

        if orders is not None:
            cohorts, people = self.table("customer_cohorts"), _values(touched.select("customer_unique_id"))
            both = self.store.read("customer_cohorts").union(cohorts)
            months = _values(_within(both, F.col("customer_unique_id"), people).select("cohort_month"))
            rows = marts.cohort_activity(enriched, _within(cohorts, F.col("cohort_month"), months))
            self.write({"cohort_activity": self.replaced("cohort_activity", "cohort_month", months, rows)})


def incremental_refresh(spark: SparkSession, dest: str, delivery: dict[str, DataFrame]) -> DataFrame:
    """Add the feed rows of `delivery` (by feed name; feeds may be missing) to the tables of the store at `dest`.

    The store must hold a full refresh. Returns the row counts of the raw tables and marts before and after.
    """
    store = TableStore(spark, dest)
    before = store.current()
    run = store.begin()
    merged, quarantine = _merge_feeds(store, delivery)
    tables = {name: (result.table, RAW_SORT.get(name)) for name, result in merged.items()} | {QUARANTINE: (quarantine, None)}
    write_together({name: (lambda n=name, t=table: run.write(n, *t)) for name, table in tables.items()})
    _MartChanges(store, run, merged).refresh()
    after = run.commit(list(run.finished()))
    layers = [("raw", name) for name in FEED_NAMES] + [("mart", name) for name in MART_NAMES]
    return spark.createDataFrame([(name, layer, before[name].rows, after[name].rows) for layer, name in layers], SUMMARY)
