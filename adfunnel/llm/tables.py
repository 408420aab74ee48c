"""Shared steps of the corpus operators: reading tables, and naming rows that have no sound key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.session import prepare_session

ROW_KEY = "__row_key"


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare_session(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def row_key(df: DataFrame) -> Column:
    """A key from a row's whole content, for tables whose ids may be null or repeated.

    It stays the same when a lost task runs again. Fully equal rows share it.
    """
    return F.xxhash64(*[F.coalesce(F.to_json(F.struct(df[f"`{n}`"])), F.lit("")) if t.startswith(("map", "variant")) else df[f"`{n}`"] for n, t in df.dtypes], F.lit(len(df.columns)))


def keep_rows(df: DataFrame, keepers: DataFrame) -> DataFrame:
    """The rows of ``df`` named by ``keepers (row_key, copies)``, each once.

    Only rows that the table repeats in full are compared with each other; the others pass through
    the join without another shuffle of their texts.
    """
    named = df.withColumn(ROW_KEY, row_key(df)).join(
        keepers.select(F.col("row_key").alias(ROW_KEY), F.col("copies").alias("__copies")), ROW_KEY
    )
    once = named.where("__copies = 1").select(*[named[f"`{c}`"] for c in df.columns])
    repeated = named.where("__copies > 1").dropDuplicates([ROW_KEY])
    return once.unionByName(repeated.select(*[repeated[f"`{c}`"] for c in df.columns]))
