"""Loading and integrity on small hand-built feeds with one fault each (made-up ids and values)."""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from fixture import ROWS, feeds, ts
from vitrine.operators import integrity
from vitrine.operators.dedupe import dedupe_by_key, dedupe_repeated_keys
from vitrine.operators.deletes import DeleteRefused, delete_orders, delete_reviews, retire_categories
from vitrine.plans.raw_layer import missing_parents, raw_layer, split_orphans
from vitrine.plans.refresh import QUARANTINE, full_refresh, load_csv_feeds, load_inputs, load_raw_layer
from vitrine.plans.store import TableStore
from vitrine.schemas import FEED_BY_NAME, FEED_NAMES
from vitrine.sources.csv import enforce_types, read_csv_text
from vitrine.sources.feeds import LazyFeeds


def with_rows(**extra):
    rows = {k: list(v) for k, v in ROWS.items()}
    for name, more in extra.items():
        rows[name] = rows.get(name, []) + more
    return rows


def test_review_on_two_orders_stays_with_the_smaller_order(spark):
    rows = with_rows(order_reviews=[("r1", "o0", 4, None, None, ts(2017, 1, 16), None)])
    rows["order_headers"].append(("o0", "c1", "delivered", ts(2017, 1, 1), None, None, None, ts(2017, 1, 9)))
    raw = raw_layer(feeds(spark, rows))
    kept = {r.review_id: r.order_id for r in raw["order_reviews"].collect()}
    assert kept["r1"] == "o0"


def test_scores_outside_range_are_rejected_and_null_passes(spark):
    rows = with_rows(order_reviews=[
        ("r5", "o1", 0, None, None, ts(2017, 1, 16), None),
        ("r6", "o1", 6, None, None, ts(2017, 1, 16), None),
        ("r7", "o1", None, None, None, ts(2017, 1, 16), None),
    ])
    f = feeds(spark, rows)
    counts = {(r.table_name, r.rule): r.violations for r in integrity.constraint_violation_counts(f).collect()}
    assert counts[("order_reviews", "score_range")] == 2
    raw = raw_layer(f)
    assert {r.review_id for r in raw["order_reviews"].collect()} >= {"r7"}
    reasons = {r.reason for r in raw.rejected("order_reviews").collect()}
    assert reasons == {"score_range"}


def test_geolocation_keeps_distinct_points(spark):
    rows = with_rows(geolocation=[
        ("01037", D("-23.5"), D("-46.6"), "sao paulo", "SP"),
        ("01037", D("-23.6"), D("-46.6"), "sao paulo", "SP"),
    ])
    assert raw_layer(feeds(spark, rows))["geolocation"].count() == 2


def test_unknown_seller_is_an_orphan_and_is_not_loaded(spark):
    rows = with_rows(order_items=[("o2", 2, "p1", "s9", ts(2018, 2, 6), D("1.00"), D("1.00"))])
    f = feeds(spark, rows)
    orphans = {(r.child_table, r.child_column): r.orphan_rows for r in integrity.orphan_references(f).collect()}
    assert orphans[("order_items", "seller_id")] == 1
    assert orphans[("products", "product_category_name")] == 1  # p2's category is missing from the lookup
    raw = raw_layer(f)
    assert raw["order_items"].where("seller_id = 's9'").count() == 0
    assert [r.reason for r in raw.rejected("order_items").collect()] == ["missing_seller_id"]


def test_missing_category_is_backfilled_without_english_name(spark):
    raw = raw_layer(feeds(spark))
    lookup = {r.product_category_name: r.product_category_name_english for r in raw["product_categories"].collect()}
    assert lookup == {"casa": "home", "novo": None}


def test_over_long_values_are_reported(spark):
    rows = with_rows(customers=[("c9", "u9", "01037", "x" * 51, "BRA")])
    f = feeds(spark, rows)
    found = {(r.table_name, r.column_name, r.kind): r.violations for r in integrity.type_violations(f).collect()}
    assert found[("customers", "customer_city", "too_long")] == 1
    assert found[("customers", "customer_state", "too_long")] == 1
    assert raw_layer(f)["customers"].where("customer_id = 'c9'").count() == 0


def test_csv_text_is_bound_by_position_and_typed(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up review rows: a quoted message with a newline, a comma and a doubled quote; a quoted empty title;
    # a bare empty field (NULL); and a score that is not an integer.
    lines = [
        "a,b,c,d,e,f,g",
        'r1,o1,5,"","line one\nline ""two"", end",2017-01-16 00:00:00.000000,',
        'r2,o2,1.5,,,2017-01-17 00:00:00.000000,2017-01-18 10:30:00.250000',
    ]
    with open(os.path.join(folder, "reviews.csv"), "w", newline="") as out:
        out.write("\n".join(lines) + "\n")
    typed, violations = enforce_types(read_csv_text(spark, folder, FEED_BY_NAME["order_reviews"]), FEED_BY_NAME["order_reviews"])
    rows = {r.review_id: r for r in typed.collect()}
    assert rows["r1"].review_comment_title == ""
    assert rows["r1"].review_comment_message == 'line one\nline "two", end'
    assert rows["r1"].review_answer_timestamp is None
    assert rows["r2"].review_comment_title is None
    assert rows["r2"].review_answer_timestamp == dt.datetime(2017, 1, 18, 10, 30, 0, 250000)
    assert [(v.column_name, v.value) for v in violations.collect()] == [("review_score", "1.5")]


def test_deleting_a_reviewed_order_is_refused_and_cascades_once_reviews_are_gone(spark):
    raw = raw_layer(feeds(spark))
    tables = {n: raw[n] for n in ("order_headers", "order_items", "order_payments", "order_reviews")}
    request = spark.createDataFrame([("o1",)], "order_id string")
    with pytest.raises(DeleteRefused):
        delete_orders(tables, request)
    tables["order_reviews"] = delete_reviews(tables["order_reviews"], spark.createDataFrame([("r1",)], "review_id string"))
    after = delete_orders(tables, request)
    assert after["order_headers"].where("order_id = 'o1'").count() == 0
    assert after["order_items"].where("order_id = 'o1'").count() == 0
    assert after["order_payments"].where("order_id = 'o1'").count() == 0
    assert after["order_items"].count() == 2


def test_retiring_a_category_keeps_its_products(spark):
    raw = raw_layer(feeds(spark))
    lookup, products = retire_categories(raw["product_categories"], raw["products"], spark.createDataFrame([("casa",)], "product_category_name string"))
    assert [r.product_category_name for r in lookup.collect()] == ["novo"]
    assert {r.product_id: r.product_category_name for r in products.collect()}["p1"] is None
    assert products.count() == 3


def _write_feeds(spark, rows):
    folder = tempfile.mkdtemp(prefix="feeds-")
    for name, df in feeds(spark, rows).items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_rerun_gives_the_same_tables_and_a_failure_keeps_them(spark):
    feeds_dir = _write_feeds(spark, ROWS)
    dest = tempfile.mkdtemp(prefix="store-")
    first = {r.table_name: r.row_count for r in full_refresh(spark, feeds_dir, dest).collect()}
    store = TableStore(spark, dest)
    before = {n: sorted(map(tuple, store.read(n).collect())) for n in ("order_items", "rfm_segments", "monthly_metrics")}
    second = {r.table_name: r.row_count for r in full_refresh(spark, feeds_dir, dest).collect()}
    assert first == second
    assert {n: sorted(map(tuple, store.read(n).collect())) for n in before} == before
    current = store.current()
    with pytest.raises(Exception):
        load_raw_layer(spark, feeds_dir + "-missing", dest)
    assert store.current() == current


def test_quarantine_holds_rejected_rows_with_reasons(spark):
    rows = with_rows(customers=[(None, "u9", "01037", "x", "SP")], order_items=[("o2", 2, "p1", "s9", None, D("1.00"), None)])
    feeds_dir = _write_feeds(spark, rows)
    dest = tempfile.mkdtemp(prefix="store-")
    summary = {r.table_name: r for r in load_raw_layer(spark, feeds_dir, dest).collect()}
    assert summary["customers"].rows_rejected == 1 and summary["order_items"].rows_rejected == 1
    reasons = sorted((r.table_name, r.reason) for r in TableStore(spark, dest).read(QUARANTINE).collect())
    assert reasons == [("customers", "null_key"), ("order_items", "missing_seller_id")]


def test_resumed_load_keeps_finished_tables_and_rewrites_the_partial_one(spark):
    from vitrine.plans.raw_layer import raw_layer as build
    feeds_dir = _write_feeds(spark, ROWS)
    dest = tempfile.mkdtemp(prefix="store-")
    run = TableStore(spark, dest).begin(load_inputs("load", LazyFeeds(spark, feeds_dir)))
    layer = build(LazyFeeds(spark, feeds_dir))
    first = run.write("customers", layer["customers"])
    # A half-written table: files without the job-commit marker, as a stopped write leaves them.
    layer["products"].limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{dest}/data/{run.run_id}/products-partial"
    )
    load_raw_layer(spark, feeds_dir, dest, resume=True)
    current = TableStore(spark, dest).current()
    assert current["customers"].path.removeprefix("file:") == first.path.removeprefix("file:")
    assert not current["products"].path.endswith("products-partial")
    fresh = tempfile.mkdtemp(prefix="store-")
    load_raw_layer(spark, feeds_dir, fresh)
    for name in ("customers", "products", "order_items", "product_categories"):
        assert sorted(map(tuple, TableStore(spark, dest).read(name).collect())) == sorted(
            map(tuple, TableStore(spark, fresh).read(name).collect())
        )


def test_stopped_load_of_other_feeds_is_not_resumed(spark):
    feeds_dir, other_dir = _write_feeds(spark, ROWS), _write_feeds(spark, with_rows(sellers=[("s2", None, None, None)]))
    dest = tempfile.mkdtemp(prefix="store-")
    run = TableStore(spark, dest).begin(load_inputs("load", LazyFeeds(spark, other_dir)))
    run.write("sellers", LazyFeeds(spark, other_dir)["sellers"])
    load_raw_layer(spark, feeds_dir, dest, resume=True)
    assert [r.seller_id for r in TableStore(spark, dest).read("sellers").collect()] == ["s1"]


def test_malformed_csv_rows_are_quarantined(spark):
    folder, dest = tempfile.mkdtemp(prefix="csv-"), tempfile.mkdtemp(prefix="store-")
    # Made-up sellers: a line break in a city, a row with a field too few, one too many, and a sound row.
    lines = {"sellers": ['s1,01037,"sao\npaulo",SP', "s2,01037,short", "s3,01037,long,SP,more", "s4,,,"]}
    for name in FEED_NAMES:
        with open(os.path.join(folder, f"{name}.csv"), "w") as out:
            out.write("\n".join([",".join(FEED_BY_NAME[name].columns), *lines.get(name, [])]) + "\n")
    counts = {r.table_name: tuple(r)[1:] for r in load_csv_feeds(spark, folder, dest).collect()}
    assert counts["sellers"] == (4, 2, 2)
    store = TableStore(spark, dest)
    assert {r.seller_id: r.seller_city for r in store.read("sellers").collect()} == {"s1": "sao\npaulo", "s4": None}
    held = sorted((r.reason, r.row.strip()) for r in store.read(QUARANTINE).collect())
    assert held == [("malformed", "s2,01037,short"), ("malformed", "s3,01037,long,SP,more")]


def test_place_names_fold_case_accents_and_padding(spark):
    from vitrine.operators.geo import normalised_place

    # Made-up spellings of one city: composed accents, decomposed accents, upper case, trailing space.
    names = ["S\u00e3o Paulo", "Sa\u0303o Paulo", "SAO PAULO", "sao paulo ", "Ribeir\u00e3o Preto"]
    df = spark.createDataFrame([(n,) for n in names], "city string")
    folded = [r.n for r in df.select(normalised_place("city").alias("n")).collect()]
    assert folded == ["sao paulo", "sao paulo", "sao paulo", "sao paulo", "ribeirao preto"]


def test_load_shuffles_only_keys_that_repeat_or_lack_a_parent(spark):
    rows = [("a", 1, "x"), ("a", 1, "x"), ("a", 1, "b"), ("a", 2, None), ("b", 1, "x"), ("c", 1, "x"), ("c", 1, None)]
    payments = spark.createDataFrame(rows, "order_id string, payment_sequential int, payment_type string")
    payments = payments.select("*", F.lit(1).alias("payment_installments"), F.lit(2).cast("decimal(10,2)").alias("payment_value"))
    spec = FEED_BY_NAME["order_payments"]
    unique = dedupe_repeated_keys(payments, spec)
    assert sorted(unique.collect(), key=str) == sorted(dedupe_by_key(payments, spec).collect(), key=str)
    orders = spark.createDataFrame([("a",), ("b",)], "order_id string")
    kept, orphans = split_orphans(payments, missing_parents(payments, [("order_id", orders)]))
    assert sorted(r.order_id for r in kept.collect()) == ["a", "a", "a", "a", "b"]
    assert [(r.order_id, r.reason) for r in orphans.collect()] == [("c", "missing_order_id")] * 2
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables of any size
    try:
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "hashpartitioning" not in plan and "SortMergeJoin" not in plan
