"""Corpus jobs: each takes (spark, data_dir), reads whole tables of that folder and returns one operator's results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (
    byte_bpe,
    decontamination,
    fingerprints,
    html_text,
    language_id,
    line_dedup,
    near_duplicates,
    nearest_vectors,
    personal_data,
    token_alignment,
    toxicity,
    warc,
)
from vitrine.session import fresh_folder


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once lines found in ten or more documents are removed everywhere."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    left = line_dedup.drop_repeated_lines(docs, min_documents=10, min_length=1)
    return left.select(
        "doc_id", "line_dedup.n_lines", "line_dedup.n_dropped", F.sha2("line_dedup.text", 256).alias("kept_sha256")
    )


def documents_as_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the token ids and the decoded bytes of each document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    ranks = byte_bpe.read_ranks(spark, byte_bpe.default_ranks_path())
    tokens = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks)
    return tokens.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, without menus, adverts and other boilerplate, and its length in characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    texts = pages.select("page_id", "url", html_text.extract_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives in a new folder under the checkpoint folder, and list the records read back."""
    folder = fresh_folder(spark, "warc")
    warc.write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    records = warc.read_archives(spark, folder).withColumnRenamed("key", "page_id")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def language_model(spark: SparkSession, labelled: DataFrame) -> language_id.LanguageModel:
    """A model of the languages that `labelled` has texts and labels for, over the pieces of the public vocabulary."""
    pieces = language_id.letter_pieces(byte_bpe.read_ranks(spark, byte_bpe.default_ranks_path()))
    return language_id.fit_languages(labelled, pieces)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a fifth of them, chosen by a checksum of the id, is held out from the fitting."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_model(spark, docs.where(~held_out).select("text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify_language(F.col("text"), model).alias("f"))
    return found.select("doc_id", "held_out", F.col("f.language").alias("lang_pred"), F.col("f.score").alias("score"))


def documents_with_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: numbers by kind, a digest of their places, and the places of all that is removed."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    spans = F.col("personal.spans")
    names = F.array(*[F.lit(kind) for kind in personal_data.KINDS])
    is_base = lambda span: span.kind < personal_data.KINDS.index("term")
    place = lambda span: F.concat_ws(":", F.element_at(names, span.kind + 1), span.start, span.end)
    number = lambda kind: F.size(F.filter(spans, lambda span: span.kind == personal_data.KINDS.index(kind))).cast("long")
    counts = [number(kind).alias(f"n_{kind}") for kind in personal_data.KINDS[:-1]]
    return personal_data.find_personal_data(docs).select(
        "doc_id",
        *counts,
        F.sha2(F.array_join(F.transform(F.filter(spans, is_base), place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform(spans, place), ",").alias("spans"),
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: shingles of three words, of which similar texts share 85 %."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates.near_duplicate_groups(docs, similarity=0.85, shingle_words=3)


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains, word for word or nearly so."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return decontamination.find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document, from the labelled ones, and whether it is toxic rather than not.

    The labels know two grades, so the severity lies between 0 and 1.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("grade"))
    model = toxicity.fit_severity(docs.join(toxicity.some_labels(labels), "doc_id"))
    graded = docs.select("doc_id", toxicity.expected_severity(F.col("text"), model).alias("severity"))
    return graded.withColumn("toxic", F.col("severity") >= 0.5)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth vector."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors.nearest_vectors(vectors, F.col("vec_id") % 20 == 0)


def documents_by_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document in hexadecimal, and its group of documents with close fingerprints."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    groups = fingerprints.fingerprint_groups(docs)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers correspond in every document, and how common these links are in all."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    vocabularies = token_alignment.read_vocabularies(spark)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = token_alignment.align_tokenizers(docs, vocabularies).select("doc_id", "n_a", "n_b", digest.alias("groups_sha256"), "links")
    folder = fresh_folder(spark, "token-links")
    aligned.write.parquet(folder)
    weighed = token_alignment.weigh_links(spark.read.schema(aligned.schema).parquet(folder), vocabularies)
    groups = F.col("n_links").alias("n_groups")  # each group ends with one link
    return weighed.select("doc_id", "n_a", "n_b", groups, "n_links", "n_best", "count_sum", "groups_sha256")
