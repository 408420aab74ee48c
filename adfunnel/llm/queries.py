"""The corpus operators over a folder of ``<table>.parquet`` files, one function per job."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm import (
    centroids,
    decontamination,
    embedding_dedup,
    fill_middle,
    fluency,
    html_extract,
    language_id,
    licenses,
    line_dedup,
    mixing,
    simhash,
    surrogates,
    token_shards,
)
from adfunnel.llm.tables import read_corpus
from adfunnel.session import scratch_path


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint in hexadecimal digits and the group it belongs to."""
    found = simhash.near_duplicates(read_corpus(spark, tables_dir, "documents"), shingle_words=4, max_distance=4)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return found.select("doc_id", digits, "component_id")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document says about licences: places, labels and parsed licence expressions."""
    return licenses.scan_licenses(read_corpus(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into the mix of sources by target weights."""
    return mixing.words_taken(mixing.plan_mix(read_corpus(spark, tables_dir, "documents")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items, up to a fifth of their words edited, occur in which documents."""
    docs, benchmark = read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark")
    return decontamination.find_leaks(docs, benchmark).drop("row_key")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learnt from four fifths of the documents; the rest are held out."""
    docs = read_corpus(spark, tables_dir, "documents")
    learnt_from = docs.where(docs["doc_id"].isNotNull() & ~language_id.held_out(docs["doc_id"])).select("doc_id", "text", "lang")
    found = language_id.identify(docs, language_id.train(learnt_from))
    return found.select("doc_id", language_id.held_out(found["doc_id"]).alias("held_out"), "lang_pred", "score")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return html_extract.main_text(read_corpus(spark, tables_dir, "pages"))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many near-duplicates every embedding has, and the group it belongs to."""
    return embedding_dedup.near_duplicates(read_corpus(spark, tables_dir, "embeddings"))


def personal_data_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text with surrogates for personal data, and how many there are.

    The key is the session's ``spark.adfunnel.surrogate.key``; without it every call draws a secret of its own.
    """
    key = spark.conf.get("spark.adfunnel.surrogate.key", None) or secrets.token_hex(32)
    found = surrogates.replace_personal_data(read_corpus(spark, tables_dir, "documents"), key)
    return found.select("doc_id", "text", "n_replaced")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that repeat an earlier one, or nearly do, and how many went."""
    found = line_dedup.clean_lines(read_corpus(spark, tables_dir, "documents"))
    return found.select("doc_id", "text", "n_removed")


def document_fluency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the words of every document fit those around them, learnt from all documents."""
    docs = read_corpus(spark, tables_dir, "documents")
    return fluency.score(docs, fluency.train(docs))


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle form and of the text rebuilt from it."""
    made = fill_middle.split_outputs(fill_middle.fill_in_middle(read_corpus(spark, tables_dir, "documents")))
    return made.select(
        "doc_id",
        "n",
        "form",
        F.char_length("prefix").cast("bigint").alias("prefix_chars"),
        F.char_length("middle").cast("bigint").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restored(), 256).alias("restored_sha256"),
    )


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding of 64 dimensions, and how tight the clusters are."""
    return centroids.cluster_embeddings(read_corpus(spark, tables_dir, "embeddings"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens stand in the encoded corpus, and a checksum of them, read from its shards.

    The tokenizer's file is looked up in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = scratch_path(spark, "token-shards")
    token_shards.write_shards(read_corpus(spark, tables_dir, "documents"), path, "$TOKENIZER_DIR/byte_bpe_50k.json")
    return token_shards.read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
