"""Deduplication of feeds: exact copies, one row per key, and insert-if-absent merges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.ordering import smallest_row_per_key
from vitrine.schemas import FeedSpec
from vitrine.session import stored_keys


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Identical rows collapse to one; NULLs compare equal. The only deduplication a keyless feed gets."""
    return df.distinct()


def dedupe_by_key(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row per key of `spec`: the row smallest by its non-key columns in schema order, NULLs last.

    Exact copies collapse as a consequence. The choice does not depend on arrival order, so a rerun or a restart
    keeps the same rows.
    """
    if not spec.key:
        return drop_exact_duplicates(df)
    return smallest_row_per_key(df, spec.key, spec.non_key_columns)


def dedupe_repeated_keys(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """The rows of `dedupe_by_key`, for a writing job on a feed in which most keys stand once.

    Hashes of the keys tell which rows may have to compete; only these are shuffled. Two keys with one hash compete in vain,
    which changes nothing. If many keys repeat, all rows are compared at once.
    """
    key_hash = F.xxhash64(*(spec.key or spec.columns))
    repeated = df.groupBy(key_hash.alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    hashes, few = stored_keys(repeated)
    if not few:
        return dedupe_by_key(df, spec)
    single = df.join(hashes, key_hash == F.col("_hash"), "left_anti")
    return single.union(dedupe_by_key(df.join(hashes, key_hash == F.col("_hash"), "left_semi"), spec))


def keep_first_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per `key`, the smallest by the other columns in schema order (NULLs last)."""
    return smallest_row_per_key(df, key, [c for c in df.columns if c not in key])


def merge_new_keys(existing: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Insert-if-absent: every existing row unchanged, plus one batch row for each key not yet present.

    Both inputs are reduced to one row per key first (smallest by the other columns), so merging the same batch
    twice changes nothing.
    """
    existing = keep_first_per_key(existing, key)
    fresh = keep_first_per_key(batch, key).join(existing.select(*key), list(key), "left_anti")
    return existing.unionByName(fresh)
