import os
import random

import numpy as np
from pyspark.sql import functions as F

from vitrine.llm import jobs
from vitrine.llm.toxicity import expected_severity, fit_severity, some_labels


def test_severity_grows_with_the_grade(corpus_spark):
    rng, rows = random.Random(4), []
    for i in range(1200):  # made up for the test: "bad" words stand for insults
        grade = rng.choice([0, 0, 0, 1, 2, 3])
        words = [f"w{rng.randrange(400)}" for _ in range(40)] + [f"bad{rng.randrange(4)}{k}" for k in range(2 * grade)]
        rng.shuffle(words)
        rows.append((i, " ".join(words), grade))
    rows += [(5000, None, 1), (5001, "text", None)]
    docs = corpus_spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = fit_severity(docs.where("doc_id % 4 > 0"))
    held_out = docs.where("doc_id % 4 = 0").withColumn("severity", expected_severity(F.col("text"), model)).toPandas()
    means = held_out.groupby("grade")["severity"].mean()
    assert means.is_monotonic_increasing and means[0] < 0.5 and means[3] > 2
    assert np.mean(np.abs(held_out["severity"] - held_out["grade"]).dropna()) < 0.5


def test_no_labels(corpus_spark):
    docs = corpus_spark.createDataFrame([], "text string, grade int")
    texts = corpus_spark.createDataFrame([("a",), (None,)], "text string")
    severity = texts.select(expected_severity(F.col("text"), fit_severity(docs)).alias("s"))
    assert [r.s for r in severity.collect()] == [0, 0]


def test_job_finds_labelled_documents(corpus_spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {r.doc_id: r.toxic for r in corpus_spark.read.parquet(f"{folder}/labels.parquet").collect()}
    found = [(r.toxic, labels[r.doc_id]) for r in jobs.document_toxicity(corpus_spark, folder).collect() if r.doc_id in labels]
    assert np.mean([toxic for toxic, label in found if label == 1]) > 0.9
    assert np.mean([toxic for toxic, label in found if label == 0]) < 0.01


def test_labels_held_out_are_found(corpus_spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = corpus_spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = corpus_spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("toxic").alias("grade"))
    model = fit_severity(docs.join(some_labels(labels.where("doc_id % 4 > 0"), most_texts=3000), "doc_id"))
    held_out = docs.join(labels.where("doc_id % 4 = 0"), "doc_id")
    found = held_out.select("grade", (expected_severity(F.col("text"), model) >= 0.5).alias("toxic")).toPandas()
    assert found[found.grade == 1].toxic.mean() > 0.8 and found[found.grade == 0].toxic.mean() < 0.02
