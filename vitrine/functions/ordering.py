"""Deterministic choice of one row per key.

Feeds hold exact copies and conflicting versions of keyed rows. The kept row is the smallest by the given columns,
strings in binary order and NULLs after every value. It is chosen with a grouped `min` over a struct sort key, so the
choice is made by partial aggregation before the shuffle: a key holding a third of all rows is reduced on the map
side instead of landing whole in one task, as a `row_number` window would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_last_key(columns: Sequence[str]) -> list[Column]:
    """Struct fields that sort like `ORDER BY c1 NULLS LAST, c2 NULLS LAST, ...`."""
    fields: list[Column] = []
    for i, c in enumerate(columns):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(f"_v{i}"))
    return fields


def smallest_row_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per `key`: the row smallest by `order` (NULLs last); keeps the columns of `df` in their order.

    Columns of `df` not in `key` or `order` are carried along and break any remaining tie, so equal rows collapse.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    sort_fields = nulls_last_key(list(order) + rest)
    best = F.min(F.struct(*sort_fields)).alias("_best")
    picked = df.groupBy(*key).agg(best)
    names = list(order) + rest
    out = picked.select(*key, *[F.col(f"_best._v{i}").alias(c) for i, c in enumerate(names)])
    return out.select(*df.columns)
