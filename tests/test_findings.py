"""The findings table equals the reports stated in SQL, and stored tables can be looked up without reading all files."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from vitrine import sql_text
from vitrine.plans.store import TableStore


def by_sql(con, name, key):
    """One report from its SQL statement, as {(report, item, measure): value}."""
    result = con.execute(sql_text.statement(name))
    columns = [(c[0], str(c[1])) for c in result.description]
    found = {}
    for row in result.fetchall():
        is_item = [c in key or kind in ("VARCHAR", "STRING") for c, kind in columns]
        item = "|".join("NULL" if v is None else str(v) for v, named in zip(row, is_item) if named)
        for (column, _), value, named in zip(columns, row, is_item):
            if not named:
                found[name, item, column] = None if value is None else pytest.approx(float(value), rel=1e-9, abs=1e-9)
    return found


def test_files_hold_separate_ranges(spark):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        store = TableStore(spark, tempfile.mkdtemp(prefix="ranges-"))
        run = store.begin()
        run.write("people", spark.range(1000).select((F.col("id") * 37 % 1000).alias("person")), ["person"])
    finally:
        spark.conf.set(coalesce, "true")
    files = run.read("people").groupBy("_metadata.file_path").agg(F.min("person").alias("low"), F.max("person").alias("high"))
    ranges = sorted((r.low, r.high) for r in files.collect())
    assert len(ranges) > 4 and all(high < low for (_, high), (low, _) in zip(ranges, ranges[1:]))
