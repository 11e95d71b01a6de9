import os

import pytest
from pyspark.sql import functions as F

from vitrine.llm import jobs
from vitrine.llm.line_dedup import drop_repeated_lines

ROWS = [
    (1, "Legal notice\nfirst"),
    (2, "  LEGAL NOTICE \nsecond\nsecond"),
    (3, "legal notice"),
    (4, None),
    (5, ""),
    (6, "Ünique\n\nlegal notice\t"),
    (6, "Ünique\n\nlegal notice\t"),
    (None, "no id\nlegal notice"),
]


def expected(rows, min_documents):
    """The same by counting all lines in Python."""
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))
    counts = {}
    for _, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            counts[k] = counts.get(k, 0) + 1
    drop = lambda line: key(line) != "" and counts[key(line)] >= min_documents
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        left = [line for line in lines if not drop(line)]
        out.append((doc_id, "\n".join(left), len(lines), len(lines) - len(left)))
    return sorted(out, key=str)


def results(df):
    return sorted(map(tuple, df.select("doc_id", "line_dedup.*").collect()), key=str)


@pytest.mark.parametrize("broadcast_lines", [0, 1000])
@pytest.mark.parametrize("min_documents", [2, 6, 7, 99])
def test_equals_counting_every_line(corpus_spark, min_documents, broadcast_lines):
    docs = corpus_spark.createDataFrame(ROWS, "doc_id long, text string")
    left = drop_repeated_lines(docs, min_documents=min_documents, broadcast_lines=broadcast_lines)
    assert results(left) == expected(ROWS, min_documents)


@pytest.mark.parametrize("broadcast_lines", [0, 1000])
def test_first_occurrence_can_stay(corpus_spark, broadcast_lines):
    docs = corpus_spark.createDataFrame([(3, "x\na"), (1, "b\nx\nx"), (2, "x")], "doc_id long, text string")
    left = drop_repeated_lines(docs, min_documents=3, keep_first=True, broadcast_lines=broadcast_lines)
    assert results(left) == [(1, "b\nx", 3, 1), (2, "", 1, 1), (3, "a", 2, 1)]


def test_empty_table_and_clashing_columns(corpus_spark):
    docs = corpus_spark.createDataFrame([], "doc_id long, text string, line string, n long, row string")
    assert drop_repeated_lines(docs).columns == [*docs.columns, "line_dedup"]
    assert drop_repeated_lines(docs).count() == 0


def test_job_equals_counting_every_line(corpus_spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = [tuple(r) for r in corpus_spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    want = corpus_spark.createDataFrame(expected(rows, 10), "doc_id long, text string, n_lines long, n_dropped long")
    want = want.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256))
    got = jobs.documents_without_repeated_lines(corpus_spark, folder)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
