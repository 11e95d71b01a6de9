"""Exact global ranks and n-tiles without a single-partition window.

`ntile(5).over(Window.orderBy(...))` moves every row into one task. Here the rows are range-partitioned and sorted
by the full order (Spark's distributed sort) and each row is tagged with its partition and its position inside it.
The tagged rows are checkpointed, so the two passes that follow read the same stored rows: one counts rows per
partition -- a table bounded by the number of partitions, so safe to broadcast -- and the other turns each position
into the global rank. The order must be total (end it with a unique column) so ranks are reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import cut_lineage

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str, total_col: str | None = None) -> DataFrame:
    """Add `rank_col` = 1-based row number of each row under `order`, computed across all partitions.

    With `total_col`, also add the total row count, which n-tiles need.
    """
    tagged = cut_lineage(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.shiftright("_mid", _POSITION_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(running) - F.col("_n")).alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias("_grand"),
    )
    ranked = tagged.join(F.broadcast(offsets), "_part").withColumn(
        rank_col, (F.col("_offset") + F.col("_pos") + 1).cast("long")
    )
    if total_col:
        ranked = ranked.withColumn(total_col, F.col("_grand").cast("long"))
    return ranked.drop("_mid", "_part", "_pos", "_offset", "_grand")


def rank_within(df: DataFrame, group: str, order: Sequence[Column], rank_col: str, total_col: str) -> DataFrame:
    """As `global_rank`, with ranks and row counts per value of `group`; a group of any size is spread over many tasks.

    `group` must have few values, such as months: one row for each is sent to all tasks, and the ranked rows stay in place.
    """
    ranked = global_rank(df, [F.col(group), *order], rank_col)
    groups = ranked.groupBy(group).agg(F.min(rank_col).alias("_first"), F.count(rank_col).alias(total_col))
    return ranked.join(F.broadcast(groups), group).withColumn(rank_col, F.col(rank_col) - F.col("_first") + 1).drop("_first")


def ntile_from_rank(rank: Column, total: Column, buckets: int) -> Column:
    """The `ntile(buckets)` of the row with 1-based `rank` among `total` rows.

    With total = buckets·q + e, the first e tiles hold q + 1 rows and the others q, as SQL's NTILE does.
    """
    q = F.floor(total / buckets).cast("long")
    e = (total % buckets).cast("long")
    big = e * (q + 1)
    in_big = F.floor((rank - 1) / (q + 1)) + 1
    in_small = e + F.floor((rank - 1 - big) / F.greatest(q, F.lit(1))) + 1
    return F.when(rank <= big, in_big).otherwise(in_small).cast("int")
