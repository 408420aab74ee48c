"""Merging load batches into a current-state table keyed by id.

Each micro-batch is merged by key: among the old row and the batch's rows of
a key the latest version by ``loaded_at`` wins, in one shuffle of both. Target
rows whose key the batch does not touch have no rival and stay as they are.

The table is stored partitioned by the month of an event date column
(``month_of``). Loads bring mostly recent events, so a batch rewrites only
the months its own rows fall in, plus any month that still holds an older
version of one of its ids (found from the id column alone); every other
month stays as it was written. Each batch's rewritten months go to a
manifest committed with its output under the batch id, and the current
table is, month by month, the newest committed version. A restart resumes
from the last committed batch and applies nothing twice. Without
``month_of`` every batch rewrites the one partition, i.e. the whole table.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.functions.expressions import year_month
from adfunnel.operators.dedup import latest_record
from adfunnel.streaming.batch_log import BatchLog

TARGET = "current"
MANIFEST = "current_months"
PART = "part_month"
_MANIFEST_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField(PART, T.StringType())]
)


def merge_by_key(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """``target``, which holds one row per key, with ``batch`` merged in: updates for touched keys, inserts for new ones."""
    return latest_record(target.unionByName(batch), key)


def _with_part(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(PART, T.StringType())])


def _in_months(months: list[str | None]):
    """Partition filter for a list of months, the null month included."""
    named = [m for m in months if m is not None]
    cond = F.col(PART).isin(named) if named else F.lit(False)
    return cond | F.col(PART).isNull() if None in months else cond


def _current(log: BatchLog, schema: T.StructType) -> DataFrame:
    """Month by month, the newest committed version; columns of ``schema`` plus the month."""
    full = _with_part(schema)
    spark = log.spark
    manifest = log.appended(MANIFEST, _MANIFEST_SCHEMA)
    # At most one row per month of the data's span.
    newest = manifest.groupBy(PART).agg(F.max("batch_id").alias("batch_id")).collect()
    if not newest:
        return spark.createDataFrame([], full)
    paths = log.committed(TARGET)
    by_batch: dict[int, list[str | None]] = {}
    for r in newest:
        by_batch.setdefault(int(r["batch_id"]), []).append(r[PART])
    parts = [
        spark.read.schema(full).parquet(paths[b]).filter(_in_months(months))
        for b, months in sorted(by_batch.items())
    ]
    return functools.reduce(DataFrame.unionByName, parts)


def merge_batch(
    log: BatchLog,
    batch_df: DataFrame,
    batch_id: int,
    key: str,
    schema: T.StructType,
    month_of: str | None = None,
) -> None:
    """Merge one load batch into the table under ``log`` and commit it as ``batch_id``."""
    if log.is_committed(batch_id):
        return
    month = year_month(month_of) if month_of else F.lit(None).cast("string")
    batch = batch_df.select(*schema.fieldNames()).withColumn(PART, month)
    target = _current(log, schema)
    moved = target.select(key, PART).join(batch.select(key), key, "left_semi").select(PART)
    # The months to rewrite: bounded by the months of the data's span.
    months = [r[0] for r in batch.select(PART).unionByName(moved).distinct().collect()]
    merged = merge_by_key(target.filter(_in_months(months)), batch, key)
    path = log.new_path(TARGET, batch_id)
    merged.write.partitionBy(PART).parquet(path)
    manifest_path = log.new_path(MANIFEST, batch_id)
    log.spark.createDataFrame(
        [(int(batch_id), m) for m in months], _MANIFEST_SCHEMA
    ).coalesce(1).write.parquet(manifest_path)
    log.commit(batch_id, {TARGET: path, MANIFEST: manifest_path})


def upsert_stream(
    spark: SparkSession,
    batches: DataFrame,
    key: str,
    schema: T.StructType,
    state_root: str,
    checkpoint: str,
    month_of: str | None = None,
    trigger_available_now: bool = True,
):
    """Start a streaming query that merges every micro-batch of ``batches`` into the
    table under ``state_root``, partitioned by the month of ``month_of``. Returns the
    started query."""
    log = BatchLog(spark, state_root)
    w = batches.writeStream.foreachBatch(
        lambda df, bid: merge_batch(log, df, bid, key, schema, month_of)
    ).option("checkpointLocation", checkpoint)
    if trigger_available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def current_table(spark: SparkSession, state_root: str, schema: T.StructType) -> DataFrame:
    return _current(BatchLog(spark, state_root), schema).drop(PART)
