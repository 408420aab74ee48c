"""Restartable ingest of uploaded archives.

Uploads are read as a stream; each micro-batch parses its archives once
(``sources.archives``) and appends the typed ads, leads and purchases rows
and the rejects to four tables, committed together under the batch id. A
batch id that was committed is skipped when Structured Streaming replays it
after a restart, and an uncommitted attempt is never read, so every archive
lands exactly once. The stream's own checkpoint records which uploads were
taken, so a restart skips them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.sources import archives as arc
from adfunnel.streaming.batch_log import BatchLog

TABLES = {
    "ads": arc.ADS_COLUMNS,
    "leads": arc.LEADS_COLUMNS,
    "purchases": arc.PURCHASES_COLUMNS,
    "rejects": arc.REJECT_COLUMNS,
}
_KIND = {"ads": "ads", "leads": "leads", "purchases": "purchases", "rejects": "reject"}


def table_schema(table: str) -> T.StructType:
    return T.StructType([arc.PARSED_SCHEMA[c] for c in TABLES[table]])


def _step(log: BatchLog, batch: DataFrame, batch_id: int) -> None:
    if log.is_committed(batch_id):
        return
    # Parse once; the checkpoint keeps a lost executor from re-running the parser four times.
    parsed = arc.parse_archives(batch).checkpoint(eager=True)
    path = log.new_path("archives", batch_id)
    batch.select("archive_id").distinct().write.parquet(path)
    outputs = {"archives": path}
    for table, cols in TABLES.items():
        path = log.new_path(table, batch_id)
        parsed.filter(F.col("kind") == _KIND[table]).select(*cols).write.parquet(path)
        outputs[table] = path
    log.commit(batch_id, outputs)


def start(
    spark: SparkSession,
    uploads: DataFrame,
    state_root: str,
    checkpoint: str,
    trigger_available_now: bool = True,
):
    """Start the ingest of a stream of uploads (``archive_id``, ``content``, ...)."""
    log = BatchLog(spark, state_root)
    w = uploads.writeStream.foreachBatch(lambda df, bid: _step(log, df, bid)).option(
        "checkpointLocation", checkpoint
    )
    if trigger_available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def ingested(spark: SparkSession, state_root: str, table: str) -> DataFrame:
    return BatchLog(spark, state_root).appended(table, table_schema(table))


def ingest_summary(spark: SparkSession, state_root: str) -> DataFrame:
    """Per ingested archive: accepted lines of the three members and rejected lines.

    An unreadable archive counts one rejected line and nothing else.
    """
    seen = BatchLog(spark, state_root).appended(
        "archives", T.StructType([arc.PARSED_SCHEMA["archive_id"]])
    )
    counts = [
        ingested(spark, state_root, t).groupBy("archive_id").agg(F.count("*").alias(f"n_{name}"))
        for t, name in (("ads", "ads"), ("leads", "leads"), ("purchases", "purchases"), ("rejects", "rejected"))
    ]
    out = seen.distinct()
    for c in counts:
        out = out.join(c, "archive_id", "left")
    return out.select(
        "archive_id",
        *[F.coalesce(F.col(f"n_{n}"), F.lit(0)).cast("bigint").alias(f"n_{n}") for n in ("ads", "leads", "purchases", "rejected")],
    )
