"""Integrity checks over raw feeds: constraint violations, orphan references, type violations and column profiles.

Each check is one aggregation per feed, and the per-feed results are unioned into one report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.operators.validation import null_key, null_required, score_out_of_range
from vitrine.schemas import FEED_BY_NAME, FEED_NAMES, FOREIGN_KEYS, NUMERIC_LIMITS

DUPLICATE_KEY, NULL_KEY, NOT_NULL, SCORE_RANGE = "duplicate_key", "null_key", "not_null", "score_range"
TOO_LONG, OUT_OF_RANGE = "too_long", "out_of_range"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def constraint_violation_counts(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per (feed, rule): rows breaking key uniqueness, a NULL key, a NOT NULL column or the score range.

    duplicate_key = rows with a complete key minus distinct complete keys, so exact copies count.
    """
    frames = []
    for name in FEED_NAMES:
        spec, df = FEED_BY_NAME[name], feeds[name]
        rules = []
        aggs = []
        if spec.key:
            complete = ~null_key(spec)
            aggs += [
                F.count_if(complete).alias("_complete"),
                F.count_distinct(*[F.col(c) for c in spec.key]).alias("_distinct"),
                F.count_if(null_key(spec)).alias(NULL_KEY),
            ]
            rules += [DUPLICATE_KEY, NULL_KEY]
        if [c for c in spec.not_null if c not in spec.key]:
            aggs.append(F.count_if(null_required(spec)).alias(NOT_NULL))
            rules.append(NOT_NULL)
        if "review_score" in spec.columns:
            aggs.append(F.count_if(score_out_of_range(spec)).alias(SCORE_RANGE))
            rules.append(SCORE_RANGE)
        if not aggs:
            continue
        counts = df.agg(*aggs)
        if spec.key:
            counts = counts.withColumn(DUPLICATE_KEY, F.col("_complete") - F.col("_distinct"))
        stacked = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations")) for r in rules])
            ).alias("_r")
        )
        frames.append(stacked.select(F.lit(name).alias("table_name"), "_r.rule", "_r.violations"))
    return _union(frames)


def orphan_references(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per declared reference: distinct child rows whose non-NULL reference matches no parent key, and the
    distinct missing values. Feeds are taken after exact copies are dropped."""
    frames = []
    for fk in FOREIGN_KEYS:
        # Orphans are few, so they are found first and only they are reduced to distinct rows.
        parent_keys = feeds[fk.parent].select(F.col(fk.parent_column).alias(fk.column))
        orphans = feeds[fk.child].where(F.col(fk.column).isNotNull()).join(parent_keys, fk.column, "left_anti").distinct()
        counts = orphans.agg(
            F.count(F.lit(1)).alias("orphan_rows"), F.count_distinct(fk.column).alias("missing_keys")
        )
        frames.append(
            counts.select(
                F.lit(fk.child).alias("child_table"),
                F.lit(fk.column).alias("child_column"),
                F.lit(fk.parent).alias("parent_table"),
                "orphan_rows",
                "missing_keys",
            )
        )
    return _union(frames)


def type_violations(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per (feed, column, kind): rows whose value breaks its declared length or numeric range, and the smallest
    violating value as text. Only combinations with at least one violation appear."""
    frames = []
    for name in FEED_NAMES:
        spec, df = FEED_BY_NAME[name], feeds[name]
        checks = []
        for column, limit in spec.max_length.items():
            checks.append((column, TOO_LONG, F.length(column) > limit))
        for column in spec.columns:
            if column in NUMERIC_LIMITS:
                checks.append((column, OUT_OF_RANGE, F.abs(F.col(column)) >= NUMERIC_LIMITS[column]))
        if not checks:
            continue
        tagged = F.array(
            *[
                F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(c).alias("c"), F.lit(k).alias("k"), F.col(c).cast("string").alias("v")))
                for c, k, cond in checks
            ]
        )
        broken = df.select(F.explode(F.filter(tagged, lambda x: x.isNotNull())).alias("_b"))
        frames.append(
            broken.groupBy(F.col("_b.c").alias("column_name"), F.col("_b.k").alias("kind"))
            .agg(F.count(F.lit(1)).alias("violations"), F.min("_b.v").alias("example"))
            .select(F.lit(name).alias("table_name"), "column_name", "kind", "violations", "example")
        )
    return _union(frames)


# ASCII white space: space, tab, line feed, carriage return, form feed and vertical tab.
BLANK = "^[ \\t\\n\\r\\f\\x0B]*$"


def feed_column_profile(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per (feed, column): rows, NULLs, distinct non-NULL values and blank strings (NULL for other types).

    Each feed is turned into (column, value) pairs and counted per distinct value first, so a value repeated
    across a third of the rows is combined on the map side; the column totals are then summed from those counts.
    Long values are counted by their digest. Columns of an empty feed have zeros.
    """
    frames = []
    for name in FEED_NAMES:
        spec, df = FEED_BY_NAME[name], feeds[name]
        cells = []
        for field in spec.schema.fields:
            text = F.col(field.name).cast("string")
            short = F.when(F.length(text) > 64, F.concat(F.lit("#"), F.sha2(text, 256))).otherwise(text)
            blank = F.coalesce(text.rlike(BLANK), F.lit(False))
            cells.append(F.struct(F.lit(field.name).alias("column_name"), short.alias("v"), blank.alias("blank")))
        long = df.select(F.explode(F.array(*cells)).alias("_c")).select("_c.*")
        per_value = long.groupBy("column_name", "v", "blank").agg(F.count(F.lit(1)).alias("n"))
        per_column = per_value.groupBy("column_name").agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(F.col("v").isNull(), F.col("n"))).alias("nulls"),
            F.count("v").alias("distinct_values"),
            F.sum(F.when(F.col("blank"), F.col("n"))).alias("blanks"),
        )
        declared = [(name, field.name, isinstance(field.dataType, T.StringType)) for field in spec.schema.fields]
        columns = df.sparkSession.createDataFrame(declared, "table_name string, column_name string, is_text boolean")
        count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
        frames.append(
            columns.join(per_column, "column_name", "left").select(
                "table_name",
                "column_name",
                *[count(c).alias(c) for c in ("rows", "nulls", "distinct_values")],
                F.when(F.col("is_text"), count("blanks")).alias("blanks"),
            )
        )
    return _union(frames)
