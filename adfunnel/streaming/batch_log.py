"""Exactly-once outputs for ``foreachBatch`` sinks.

Structured Streaming replays a micro-batch after a failure or restart with
the same batch id. Each batch here writes its outputs to fresh
``<root>/<table>/batch_id=<id>/attempt=<uuid>`` folders and then appends one
commit record per output to ``<root>/_commits``. A batch id that already has
commit records is skipped on replay; an attempt that died before committing
is never read. Nothing is overwritten or deleted.

Append-only tables grow by one output per batch; :meth:`BatchLog.compact`
writes their union as one compacted output, committed under the batch it
follows, and reads then take the newest compacted output plus the batches
after it, so a long-running stream does not scan one folder per batch.
"""

from __future__ import annotations

import functools
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = "batch_id long, table string, path string"
_COMPACTED = "__compacted"


class BatchLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.log_path = os.path.join(root, "_commits")

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_path)
        except Exception as e:
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return None
            raise

    def is_committed(self, batch_id: int) -> bool:
        log = self._log()
        return log is not None and log.filter(F.col("batch_id") == batch_id).limit(1).count() > 0

    def new_path(self, table: str, batch_id: int) -> str:
        return os.path.join(self.root, table, f"batch_id={batch_id}", f"attempt={uuid.uuid4().hex}")

    def commit(self, batch_id: int, outputs: dict[str, str]) -> None:
        rows = [(int(batch_id), t, p) for t, p in outputs.items()]
        self.spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.log_path
        )

    def committed(self, table: str) -> dict[int, str]:
        """Batch id -> committed output path of ``table`` (one row per batch: metadata)."""
        log = self._log()
        if log is None:
            return {}
        rows = log.filter(F.col("table") == table).select("batch_id", "path").collect()
        return {int(r["batch_id"]): r["path"] for r in rows}

    def _paths(self, table: str, latest_only: bool = False) -> list[str]:
        log = self._log()
        if log is None:
            return []
        # One row per committed batch: metadata, not data.
        found = log.filter(F.col("table").isin(table, table + _COMPACTED)).orderBy("batch_id").collect()
        rows = [r for r in found if r["table"] == table]
        if latest_only:
            return [r["path"] for r in rows[-1:]]
        newest = [r for r in found if r["table"] != table][-1:]
        return [r["path"] for r in newest + [r for r in rows if not newest or r["batch_id"] > newest[0]["batch_id"]]]

    def compact(
        self, table: str, schema: T.StructType, batch_id: int, partition_col: str | None = None
    ) -> None:
        """Write everything committed for ``table`` so far as one output and commit it
        under ``batch_id`` (which must be committed already)."""
        if partition_col is None:
            df = self.appended(table, schema)
        else:
            df = self.appended_partitioned(table, schema)
        path = self.new_path(table + _COMPACTED, batch_id)
        writer = df.write if partition_col is None else df.write.partitionBy(partition_col)
        writer.parquet(path)
        self.commit(batch_id, {table + _COMPACTED: path})

    def appended(self, table: str, schema: T.StructType, *fresh: str) -> DataFrame:
        """Union of every committed batch output of ``table``, and of ``fresh`` ones not committed yet."""
        paths = [*self._paths(table), *fresh]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def appended_partitioned(self, table: str, schema: T.StructType, *fresh: str) -> DataFrame:
        """The same for a table written with ``partitionBy``.

        One scan reads the partition folders of all outputs, so a join with them is planned once and not
        once per batch; only a compacted output has a scan of its own. An output without rows has no
        partition folder.
        """
        outputs: dict[str, list[str]] = {}
        for path in [*self._paths(table), *fresh]:
            folder, batch, attempt = path.rsplit("/", 2)
            outputs.setdefault(folder, []).append(f"{batch}/{attempt}")
        parts = []
        for folder, found in outputs.items():
            try:
                rows = self.spark.read.schema(schema).option("basePath", folder).parquet(f"{folder}/{{{','.join(found)}}}/*=*")
            except AnalysisException as e:
                if e.getCondition() != "PATH_NOT_FOUND":
                    raise
            else:
                parts.append(rows.select(*schema.fieldNames()))
        return functools.reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], schema)

    def appended_parts(
        self, table: str, schema: T.StructType, part_col: str, values: list[str]
    ) -> DataFrame:
        """Committed outputs of a table written with ``partitionBy(part_col)``, only the
        partitions in ``values``; the filter prunes folders before any file is opened."""
        if not values:
            return self.spark.createDataFrame([], schema)
        return self.appended_partitioned(table, schema).filter(F.col(part_col).isin(values))

    def latest(self, table: str, schema: T.StructType) -> DataFrame:
        """The output of ``table`` from the newest committed batch (a full snapshot)."""
        paths = self._paths(table, latest_only=True)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
