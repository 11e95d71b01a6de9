"""The raw layer: the nine feeds validated, deduplicated, completed and checked for references.

Per feed, in load order:

1. reject rows that break a row rule (NULL key or NOT NULL column, over-long string, score outside 1-5);
2. drop exact copies, and 3. keep one row per key, the smallest by the non-key columns (NULLs last);
4. add every category named by a product that passed (1) and missing from the lookup, with no English name;
5. parents before children, reject rows whose non-NULL reference is absent from the loaded parent.

`raw_layer` builds all of this lazily; nothing is computed until a mart or a writer asks for rows, and Catalyst
prunes each feed to the columns the asking query needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.ids import long_ids, short_ids
from vitrine.operators.dedupe import dedupe_by_key
from vitrine.operators.validation import split_valid
from vitrine.schemas import FEED_BY_NAME, FEED_NAMES, PRODUCT_CATEGORIES
from vitrine.session import stored_keys

# References checked at load time: (child, child column, parent, parent column). Product categories are not checked
# because step 4 completes the lookup with every category products use.
LOAD_REFERENCES = (
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_payments", "order_id", "order_headers", "order_id"),
    ("order_reviews", "order_id", "order_headers", "order_id"),
)
REFERENCES_BY_CHILD: dict[str, list[tuple[str, str, str]]] = {}
for _child, _column, _parent, _parent_column in LOAD_REFERENCES:
    REFERENCES_BY_CHILD.setdefault(_child, []).append((_column, _parent, _parent_column))


class RawLayer:
    """Lazily evaluated result of a load: the loaded tables and the rows each step rejected.

    A table's plan is built on first use and kept, so a job that needs only the orders never analyses the items.
    """

    def __init__(self, feeds: dict[str, DataFrame]):
        self.feeds = feeds
        self._passed: dict[str, DataFrame] = {}
        self._first_rejects: dict[str, DataFrame] = {}
        self._deduped: dict[str, DataFrame] = {}
        self._tables: dict[str, DataFrame] = {}
        self._orphans: dict[str, DataFrame] = {}

    def _validated(self, name: str) -> DataFrame:
        if name not in self._passed:
            self._passed[name], self._first_rejects[name] = split_valid(self.feeds[name], FEED_BY_NAME[name])
        return self._passed[name]

    def _unique(self, name: str) -> DataFrame:
        if name not in self._deduped:
            self._deduped[name] = dedupe_by_key(self._validated(name), FEED_BY_NAME[name])
        return self._deduped[name]

    def joined_child(self, name: str, parent: str) -> DataFrame:
        """Child table `name` checked against every parent except `parent`.

        Only for plans that inner- or left-join the child to the loaded `parent` table: such a join drops the rows
        the skipped check would reject, so the result is the same while the parent is not rebuilt for the check.
        """
        memo = f"{name}|without|{parent}"
        if memo not in self._tables:
            refs = [
                (column, self.table(p).select(pcol))
                for column, p, pcol in REFERENCES_BY_CHILD.get(name, [])
                if p != parent
            ]
            unique = self._unique(name)
            self._tables[memo] = check_references(unique, refs)[0] if refs else unique
        return self._tables[memo]

    def table(self, name: str) -> DataFrame:
        """The loaded raw table `name`."""
        if name not in self._tables:
            if name == PRODUCT_CATEGORIES.name:
                self._tables[name] = backfill_categories(self._unique(name), self._validated("products"))
            elif name in REFERENCES_BY_CHILD:
                refs = [
                    (column, self.table(parent).select(parent_column))
                    for column, parent, parent_column in REFERENCES_BY_CHILD[name]
                ]
                self._tables[name], self._orphans[name] = check_references(self._unique(name), refs)
            else:
                self._tables[name] = self._unique(name)
        return self._tables[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)

    @property
    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in FEED_NAMES}

    def rejected(self, name: str) -> DataFrame:
        """Rows of feed `name` rejected by a row rule or a missing parent, with a `reason` column."""
        self.table(name)
        self._validated(name)
        bad = self._first_rejects[name]
        if name in self._orphans:
            bad = bad.unionByName(self._orphans[name])
        return bad


def backfill_categories(categories: DataFrame, product_rows: DataFrame) -> DataFrame:
    """The lookup plus one row, with a NULL English name, per category that products name but the lookup lacks.

    `categories` must already hold one row per name. Names compare exactly; lookup rows are never changed.
    """
    used = product_rows.select("product_category_name").where(F.col("product_category_name").isNotNull()).distinct()
    missing = used.join(categories.select("product_category_name"), "product_category_name", "left_anti")
    added = missing.withColumn("product_category_name_english", F.lit(None).cast("string"))
    return categories.unionByName(added)


def check_references(child: DataFrame, refs: list[tuple[str, DataFrame]]) -> tuple[DataFrame, DataFrame]:
    """Split `child` into rows whose every non-NULL reference has a parent, and the rest with a reason.

    Parents are loaded tables, unique on their key, so each contributes its key with a marker through a left join
    without repeating a child row, and the split takes one pass; a filter on the markers lets Catalyst plan the kept
    side as inner joins.
    """
    tagged = child
    markers = []
    for i, (column, parent_keys) in enumerate(refs):
        marker = f"_has_parent_{i}"
        keys = parent_keys.select(F.col(parent_keys.columns[0]).alias(column))
        tagged = tagged.join(keys.withColumn(marker, F.lit(True)), column, "left")
        markers.append((column, marker))
    ok = None
    reason = None
    for column, marker in reversed(markers):
        has = F.col(marker).isNotNull() | F.col(column).isNull()
        ok = has if ok is None else (has & ok)
        reason = F.when(~has, F.lit(f"missing_{column}")) if reason is None else F.when(~has, F.lit(f"missing_{column}")).otherwise(reason)
    cols = child.columns
    kept = tagged.where(ok).select(*cols)
    orphans = tagged.where(~ok).select(*cols, reason.alias("reason"))
    return kept, orphans


def missing_parents(child: DataFrame, refs: list[tuple[str, DataFrame]]) -> list[tuple[str, DataFrame]]:
    """For each reference of `child`, the values without a parent; only the referencing columns are shuffled."""
    missing = []
    for column, parent_keys in refs:
        used = short_ids(child.select(column).where(F.col(column).isNotNull())).distinct()
        absent = used.join(short_ids(parent_keys.toDF(column)), column, "left_anti")
        missing.append((column, stored_keys(long_ids(absent))[0]))
    return missing


def split_orphans(child: DataFrame, missing: list[tuple[str, DataFrame]]) -> tuple[DataFrame, DataFrame]:
    """As `check_references`, given the values that lack a parent."""
    tagged, reasons = child, []
    for i, (column, values) in enumerate(missing):
        tagged = tagged.join(values.withColumn(f"_missing_{i}", F.lit(f"missing_{column}")), column, "left")
        reasons.append(F.col(f"_missing_{i}"))
    reason = F.coalesce(*reasons)
    return tagged.where(reason.isNull()).select(*child.columns), tagged.where(reason.isNotNull()).select(*child.columns, reason.alias("reason"))


def raw_layer(feeds: dict[str, DataFrame]) -> RawLayer:
    """The raw layer of the nine feeds; tables are built on first use (lazy)."""
    return RawLayer(feeds)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for every given table, empty tables included, in one union of global counts."""
    frames = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, df in tables.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
