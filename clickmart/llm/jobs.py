"""The corpus operators applied to stored tables.

Each job takes the session and the folder of the tables, reads every row of
its table and returns one row per document, page, vector or piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm import (
    embeddings,
    exact_dedup,
    infill,
    lexical,
    licenses,
    mixing,
    packing,
    secrets,
    simhash,
    suffixes,
    token_files,
    toxicity,
    warc,
)
from clickmart.llm.tokens import tokenizer_file
from clickmart.sources.scratch import Scratch

TOXIC_FROM = 0.3


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels are kept for judging a model."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.label_exact_duplicates(table(spark, root, "documents"))


def toxicity_model(spark: SparkSession, root: str, docs: DataFrame) -> toxicity.ToxicityModel:
    """Fitted on the labels of ``docs`` that aren't held out."""
    labels = table(spark, root, "labels").filter(~held_out(F.col("doc_id")))
    return toxicity.fit(docs, labels)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score with its evidence."""
    docs = table(spark, root, "documents")
    scores = toxicity.score_toxicity(docs, toxicity_model(spark, root, docs))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
                         "terms", "examples")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, root, "documents"), tokenizer_file())


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash and its group of near duplicates."""
    return simhash.label_near_duplicates(table(spark, root, "documents"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """The documents, repeated so that large sources weigh less and small ones more.

    ``copy`` numbers a document's copies; its name gets underscores if it is taken.
    """
    docs = table(spark, root, "documents")
    taken, number = {c.lower() for c in docs.columns}, "copy"
    while number in taken:
        number += "_"
    return mixing.mix_sources(docs, mixing.tempered_weights(docs), copy_col=number)


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive the pages, read the archives back and report every record."""
    path = Scratch(spark, "warc").new_path()
    pages = table(spark, root, "pages")
    warc.write_warc(pages, path)
    records = warc.read_warc(spark, path)
    kind = pages.schema["page_id"].dataType
    page = lambda c: F.regexp_extract(c, "^<urn:page:(.+)>$", 1)
    number = lambda c: F.when(page(c) != "", page(c)).cast(kind)
    return records.select(
        number("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("bigint"), "payload_length")
        .alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"))


def close_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every vector with its links to close vectors of its label."""
    return embeddings.label_close_vectors(table(spark, root, "embeddings"), cosine=0.93)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document with what remains once strings of 200 repeated bytes are cut."""
    found = suffixes.find_repeats(table(spark, root, "documents"), length=200)
    return found.select("doc_id", "n_bytes", "n_removed",
                        F.size("spans").cast("bigint").alias("n_spans"), "kept_sha256", "spans")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the secrets found in it."""
    docs = table(spark, root, "documents")
    model = secrets.train(secrets.random_samples(spark)
                          .unionByName(secrets.identifier_samples(docs)))
    found = secrets.find_secrets(docs, model)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    fixed = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in secrets.KINDS],
        F.sha2(secrets.span_text(fixed).cast("binary"), 256).alias("base_sha256"),
        secrets.span_text(F.col("spans")).alias("spans"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents with its family."""
    docs = table(spark, root, "documents")
    return licenses.find_licenses(docs, licenses.train(licenses.labelled_sample(docs)))


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents' token ids to binary files and list what the files hold."""
    path = Scratch(spark, "token-files").new_path()
    docs = table(spark, root, "documents")
    token_files.write_token_files(docs, path, tokenizer_file())
    listed = token_files.list_documents(spark, path)
    return listed.select(F.col("id").cast(docs.schema["doc_id"].dataType).alias("doc_id"),
                         "start", "n_tokens", "ids_crc32")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical.search(table(spark, root, "documents"), table(spark, root, "benchmark"))


def infill_examples(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fill-in-the-middle form, with digests of it and of the text rebuilt."""
    found = infill.fill_in_middle(table(spark, root, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"),
        digest(infill.restored_text(F.col("output"), F.col("form"))).alias("restored_sha256"))
