"""Ids in half their bytes, for tables on their way between tasks.

The marketplace's ids are 32 hexadecimal digits, and most of what a wide join or sort sends consists of them. As 16 bytes they
compare equal exactly when the ids do. An id in any other form keeps its text and gets an ending that makes it longer than that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ENDING = " " * 17


def short_id(text: Column) -> Column:
    """The id as bytes."""
    packed = F.unhex(text)
    is_hex = (F.length(text) == 32) & (F.lower(F.hex(packed)) == text)
    return F.when(is_hex, packed).otherwise(F.concat(text, F.lit(_ENDING)).cast("binary"))


def long_id(packed: Column) -> Column:
    """The id that `short_id` was given."""
    text = F.substring(packed, 1, F.octet_length(packed) - len(_ENDING)).cast("string")
    return F.when(F.octet_length(packed) == 16, F.lower(F.hex(packed))).otherwise(text)


def _replace(df: DataFrame, kind: str, change) -> DataFrame:
    changed = {name: change(F.col(name)) for name, t in df.dtypes if t == kind and name.endswith("_id")}
    return df.withColumns(changed) if changed else df


def short_ids(df: DataFrame) -> DataFrame:
    """`df` with the text in its columns named `*_id` as by `short_id`."""
    return _replace(df, "string", short_id)


def long_ids(df: DataFrame) -> DataFrame:
    """`df` with the ids that `short_ids` was given."""
    return _replace(df, "binary", long_id)
