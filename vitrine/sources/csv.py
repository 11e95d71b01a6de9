"""Read feeds delivered as CSV files and give them their declared types.

Columns bind by position: the files' header row is skipped and the declared column names are used. Every field is
read as text first, so a value that does not fit its declared type is reported as a violation instead of silently
becoming NULL. Quoted fields may span lines and contain quotes (doubled), commas and carriage returns; an unquoted
empty field is NULL and a quoted empty field is an empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.schemas import FeedSpec

# Stands for NULL while parsing; chosen so it cannot occur in a feed, which keeps quoted empty strings empty.
NULL_MARKER = "\u0000\u0001null\u0001\u0000"
TIMESTAMP = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def read_csv_text(spark: SparkSession, path: str, spec: FeedSpec, malformed: str | None = None) -> DataFrame:
    """The CSV files at `path` as text columns named and ordered as `spec` declares.

    A row with too few or too many fields fails the read. With `malformed`, it is kept instead, with its raw text in a column of
    that name, which is NULL for all other rows. Any field may hold line breaks, so a file is read by one task: deliver large
    feeds in many files.
    """
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in (*spec.columns, *([malformed] if malformed else []))])
    reader = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", "")
        .option("mode", "PERMISSIVE" if malformed else "FAILFAST")
    )
    return (reader.option("columnNameOfCorruptRecord", malformed) if malformed else reader).csv(path)


def _typed(text: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, T.TimestampNTZType):
        return F.when(text.rlike(TIMESTAMP), text.try_cast(data_type))
    return text.try_cast(data_type)


def enforce_types(text: DataFrame, spec: FeedSpec) -> tuple[DataFrame, DataFrame]:
    """(rows converted to the declared types, violations) from text columns.

    A violation is a non-NULL text that does not convert; violations are (column_name, value) rows, one per
    failing field. Typed rows keep every row, with NULL where a value failed.
    """
    typed = text.select(*[_typed(F.col(f.name), f.dataType).alias(f.name) for f in spec.schema.fields])
    checks = F.array(
        *[
            F.when(
                F.col(f.name).isNotNull() & _typed(F.col(f.name), f.dataType).isNull(),
                F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("value")),
            )
            for f in spec.schema.fields
        ]
    )
    violations = text.select(F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("_v")).select("_v.*")
    return typed, violations


def read_feed_csv(spark: SparkSession, path: str, spec: FeedSpec) -> DataFrame:
    """The CSV feed at `path` with its declared types; raises when any value does not fit its type."""
    typed, violations = enforce_types(read_csv_text(spark, path, spec), spec)
    bad = violations.limit(1).collect()
    if bad:
        raise ValueError(f"{spec.name}: value {bad[0].value!r} does not fit column {bad[0].column_name}")
    return typed


def typed_rows(text: DataFrame, spec: FeedSpec, malformed: str) -> DataFrame:
    """Every row with its declared types and `unreadable`, which is NULL for sound rows.

    For a row with a field that does not convert it is the row as JSON; for one in the column `malformed`, its raw text.
    """
    typed = {f.name: _typed(F.col(f.name), f.dataType) for f in spec.schema.fields}
    failed = F.array(*[F.col(name).isNotNull() & value.isNull() for name, value in typed.items()])
    unreadable = F.coalesce(F.col(malformed), F.when(F.array_contains(failed, True), F.to_json(F.struct(*spec.columns))))
    return text.select(*[value.alias(name) for name, value in typed.items()], unreadable.alias("unreadable"))
