"""From raw documents to a mixed training corpus, one operator after another.

Each stage takes and returns documents; ``run`` writes a stage's result to the session's shared
checkpoint folder and reads it back for the next, so a lost executor costs a stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfunnel.llm.decontamination import drop_leaks
from adfunnel.llm.language_id import drop_unidentified
from adfunnel.llm.line_dedup import drop_repeated_lines
from adfunnel.llm.mixing import mix_sources
from adfunnel.llm.simhash import drop_near_duplicates
from adfunnel.llm.tables import read_corpus
from adfunnel.session import scratch_path


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in no language, such as empty ones and bare numbers, go."""
    return drop_unidentified(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lines that an earlier line matches go; every document stays."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group within 4 bits of SimHash distance stays."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return drop_leaks(docs, read_corpus(spark, tables_dir, "benchmark"))


def mix_by_weight(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents drawn by their source's weight, in output shards."""
    return mix_sources(docs)


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", mix_by_weight),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
