import hashlib
import os
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitrine.llm import jobs
from vitrine.llm.personal_data import KINDS, find_personal_data, personal_values

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_search(text):
    """The spans by Python's own search with the plain patterns."""
    found = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            fits = {
                "email": lambda: True,
                "ip": lambda: all(int(part) <= 255 for part in match[0].split(".")),
                "card": lambda: 12 <= len(digits) <= 19 and luhn(digits),
                "phone": lambda: 9 <= len(digits) <= 15,
            }
            if fits[kind]():
                found.append((match.start(), order, match.end()))
    return sorted(found)


def spans_of(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").repartition(1)
    found = rows.select("i", personal_values(F.coalesce("text", F.lit(""))).alias("v")).collect()
    return {r.i: [(v.start, v.kind, v.end) for v in r.v] for r in found}


def test_equals_plain_search(corpus_spark):
    texts = [  # made up for the test
        None,
        "",
        "🙂 a.b@mail.example.com_c@d.e and x@y, a@b.c.d@e.f",
        "10.0.0.1 1.2.3.4.5.6.7.8 300.1.1.1 0010.1.1.255 1.2.3",
        "4111 1111 1111 1111 and 4111-1111-1111-1112, +1 (499) 555-6503 +49 30 123456789012345",
        "1 " * 50_000,
        "a" * 100_000,
        "1" * 100_000,
        "+1" * 20_000,
        "a@b.c " * 2000,
    ]
    assert spans_of(corpus_spark, texts) == {i: plain_search(text) for i, text in enumerate(texts)}


@settings(deadline=None, max_examples=4, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet="a.B@1+4- ()_é🙂0", max_size=80), min_size=150, max_size=300))
def test_equals_plain_search_on_random_texts(corpus_spark, texts):
    assert spans_of(corpus_spark, texts) == {i: plain_search(text) for i, text in enumerate(texts)}


def test_words_that_reveal_a_value_are_removed(corpus_spark):
    rows = [(i, "Call Ambrosia today on +44 20 7946 0000 or write", "x") for i in range(4)]  # made up for the test
    rows += [(10 + i, "You may call today, or write a letter", "x") for i in range(30)]
    rows += [(50, None, "x"), (51, "Ambrosia's mail: a@b.example", "x"), (51, "Ambrosia's mail: a@b.example", "x")]
    docs = corpus_spark.createDataFrame(rows, "doc_id long, text string, row string")
    found = find_personal_data(docs, min_disclosure=0.7)
    assert found.columns == [*docs.columns, "personal"]
    texts = {r.doc_id: r.personal.text for r in found.collect()}
    assert texts[0] == "Call [TERM] today on [PHONE] or write"
    assert texts[10] == rows[4][1] and texts[50] == ""
    assert texts[51] == "Ambrosia's mail: [EMAIL]"
    assert found.count() == len(rows)


def test_revealing_words_are_found_far_from_the_value(corpus_spark):
    between = "and so on " * 50
    rows = [(i, f"Ambrosia {between}+44 20 7946 0000 {between}AMBROSIA") for i in range(4)]  # made up for the test
    rows += [(10 + i, "You may call today, and so on") for i in range(30)]
    texts = {r.doc_id: r.personal.text for r in find_personal_data(corpus_spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert texts[0] == f"[TERM] {between}[PHONE] {between}[TERM]"
    assert texts[10] == rows[4][1]


def test_texts_without_revealing_words_are_not_shuffled(corpus_spark):
    rows = [(i, f"Ambrosia on +44 20 7946 000{i}") for i in range(4)]  # made up for the test
    threshold = corpus_spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    corpus_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the tables were large
    try:
        found = find_personal_data(corpus_spark.createDataFrame(rows, "doc_id long, text string"))
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        corpus_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert any("BroadcastHashJoin" in line and "LeftAnti" in line for line in plan.splitlines())


def test_empty_table(corpus_spark):
    assert find_personal_data(corpus_spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_job_equals_plain_search(corpus_spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = {r.doc_id: r.text for r in corpus_spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for row in jobs.documents_with_personal_data(corpus_spark, folder).collect():
        spans = plain_search(texts.pop(row.doc_id))
        joined = [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(joined).encode()).hexdigest()
        assert [s for s in row.spans.split(",") if s and s[:4] != "term"] == joined
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [[k for _, k, _ in spans].count(i) for i in range(4)]
    assert not texts
