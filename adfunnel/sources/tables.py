"""Published tables: each write is a new immutable version, the newest one is current.

A job that "replaces the report" writes ``<path>/version=<stamp>`` and then
appends one row to ``<path>/_versions``. Readers take the newest committed
version, so a job that dies half-way leaves the previous version current, and
nothing is ever deleted or overwritten in place (old versions can be expired
by the operator's retention policy). Reading ``<path>`` itself with
``spark.read.parquet`` shows every version under a ``version`` column.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSIONS = "_versions"


def new_version() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def publish_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the new current version of the table at ``path``; return it."""
    spark = df.sparkSession
    version = new_version()
    vpath = os.path.join(path, f"version={version}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(vpath)
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").parquet(
        os.path.join(path, VERSIONS)
    )
    return spark.read.parquet(vpath)


def current_version(spark: SparkSession, path: str) -> str | None:
    """The newest committed version of the table, or ``None`` if it has none."""
    log = os.path.join(path, VERSIONS)
    try:
        row = spark.read.parquet(log).agg(F.max("version")).first()
    except Exception as e:  # no log yet: the table was never published
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return None
        raise
    return row[0] if row else None


def read_published(spark: SparkSession, path: str) -> DataFrame:
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no published version under {path}")
    return spark.read.parquet(os.path.join(path, f"version={version}"))
