"""Row rules checked before a feed is loaded: keys and NOT NULL columns, declared lengths and the score range.

Each rule is a Column expression, so one pass over a feed tags every row with the first rule it breaks. Lengths are
counted in Unicode code points, as `length` does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.schemas import SCORE_MAX, SCORE_MIN, FeedSpec

NULL_KEY, NOT_NULL, SCORE_RANGE, TOO_LONG = "null_key", "not_null", "score_range", "too_long"


def null_key(spec: FeedSpec) -> Column:
    """A key column is NULL."""
    if not spec.key:
        return F.lit(False)
    return F.greatest(*[F.col(c).isNull() for c in spec.key]) if len(spec.key) > 1 else F.col(spec.key[0]).isNull()


def null_required(spec: FeedSpec) -> Column:
    """A declared NOT NULL column outside the key is NULL."""
    cols = [c for c in spec.not_null if c not in spec.key]
    if not cols:
        return F.lit(False)
    return F.greatest(*[F.col(c).isNull() for c in cols]) if len(cols) > 1 else F.col(cols[0]).isNull()


def score_out_of_range(spec: FeedSpec) -> Column:
    """A non-NULL review score outside the allowed range (NULL passes)."""
    if "review_score" not in spec.columns:
        return F.lit(False)
    score = F.col("review_score")
    return F.coalesce(~score.between(SCORE_MIN, SCORE_MAX), F.lit(False))


def too_long(spec: FeedSpec) -> Column:
    """A non-NULL string longer than its declared maximum."""
    checks = [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in spec.max_length.items()]
    if not checks:
        return F.lit(False)
    return F.greatest(*checks) if len(checks) > 1 else checks[0]


def rejection_reason(spec: FeedSpec) -> Column:
    """Name of the first rule the row breaks, or NULL when it may be loaded."""
    return (
        F.when(null_key(spec), F.lit(NULL_KEY))
        .when(null_required(spec), F.lit(NOT_NULL))
        .when(score_out_of_range(spec), F.lit(SCORE_RANGE))
        .when(too_long(spec), F.lit(TOO_LONG))
    )


def passes(spec: FeedSpec) -> Column:
    """The row breaks no rule, as a conjunction of simple predicates that Catalyst can push into the scan."""
    conditions = [F.col(c).isNotNull() for c in spec.required]
    if "review_score" in spec.columns:
        conditions.append(F.col("review_score").isNull() | F.col("review_score").between(SCORE_MIN, SCORE_MAX))
    conditions += [F.col(c).isNull() | (F.length(c) <= n) for c, n in spec.max_length.items()]
    if not conditions:
        return F.lit(True)
    condition = conditions[0]
    for c in conditions[1:]:
        condition = condition & c
    return condition


def split_valid(df: DataFrame, spec: FeedSpec) -> tuple[DataFrame, DataFrame]:
    """(rows that pass every rule, rejected rows with a `reason` column)."""
    passed = df.where(passes(spec))
    rejected = df.where(~passes(spec)).withColumn("reason", rejection_reason(spec))
    return passed, rejected
