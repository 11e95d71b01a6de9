"""Deletes customers, products, sellers, orders, reviews and categories from stored raw tables on request.

A request names rows of one table. It is refused as a whole while rows that may not lose their parent still point at one of
them; otherwise rows that go with their parent are deleted too, and optional references are emptied. All of this follows
the declared references, so it holds for every table.

Requests run in order, each on what the ones before left, and the tables become current together after the last one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.plans.store import TableStore
from vitrine.schemas import FEED_BY_NAME, FEED_NAMES, FOREIGN_KEYS
from vitrine.session import stored_keys

RESULT = "request int, table_name string, requested bigint, refused boolean, deleted bigint, cascaded bigint"


@dataclass(frozen=True)
class DeleteRequest:
    """Rows to delete from `table`: `keys` gets the tables as they are by then and returns the key column of these rows."""

    table: str
    keys: Callable[[dict[str, DataFrame]], DataFrame]


def delete_rows(tables: dict[str, DataFrame], table: str, keys: DataFrame) -> tuple[dict[str, DataFrame], int] | None:
    """The tables that change when the rows with these keys go, and how many rows of other tables go with them.

    None if a reference forbids it. `keys` has the key column of `table`, without repeats.
    """
    key = FEED_BY_NAME[table].key[0]
    references = [(ref, keys.select(F.col(key).alias(ref.column))) for ref in FOREIGN_KEYS if ref.parent == table]
    for ref, named in references:
        if ref.on_delete == "restrict" and not tables[ref.child].join(named, ref.column, "left_semi").isEmpty():
            return None
    changed, cascaded = {table: tables[table].join(keys, key, "left_anti")}, 0
    for ref, named in references:
        child = tables[ref.child]
        if ref.on_delete == "cascade":  # to tables that no other one references
            cascaded += child.join(named, ref.column, "left_semi").count()
            changed[ref.child] = child.join(named, ref.column, "left_anti")
        elif ref.on_delete == "set_null":
            marked = child.join(named.withColumn("_gone", F.lit(True)), ref.column, "left")
            changed[ref.child] = marked.withColumn(ref.column, F.when(F.col("_gone").isNull(), F.col(ref.column)))
    return {name: df.select(*tables[name].columns) for name, df in changed.items()}, cascaded


def apply_delete_requests(spark: SparkSession, dest: str, requests: Sequence[DeleteRequest]) -> DataFrame:
    """Run the requests on the raw tables of the store at `dest`; returns one row per request with what became of it.

    `requested` counts the rows that exist. Marts are left as they are until they are built again.
    """
    store = TableStore(spark, dest)
    tables = {name: store.read(name) for name in FEED_NAMES}
    changed, results = set(), []
    for number, request in enumerate(requests, 1):
        key = FEED_BY_NAME[request.table].key[0]
        named = request.keys(tables).select(key).distinct()
        keys, _ = stored_keys(tables[request.table].select(key).join(named, key, "left_semi"))
        requested = keys.count()
        outcome = delete_rows(tables, request.table, keys)
        if outcome is not None and requested:
            tables |= outcome[0]
            changed |= set(outcome[0])
        cascaded = outcome[1] if outcome else 0
        results.append((number, request.table, requested, outcome is None, requested if outcome else 0, cascaded))
    if changed:
        run = store.begin()
        for name in sorted(changed):
            run.write(name, tables[name])
        run.commit(sorted(changed))
    return spark.createDataFrame(results, RESULT)
