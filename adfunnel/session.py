"""Session helpers: recommended settings, table loading and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from adfunnel.schemas import TABLE_SCHEMAS

# Settings the jobs are written for. Adaptive execution picks broadcast joins
# from measured shuffle sizes, splits skewed join partitions and coalesces
# small partitions; the time zone pins how timestamps print.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str = "adfunnel",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or get a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare_session(spark: SparkSession) -> None:
    """Give a session made elsewhere the settings that the jobs rely on.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; only a local session, whose
    executors share the driver's disk, gets a temporary one.
    """
    for key in ("spark.sql.adaptive.enabled", "spark.sql.session.timeZone"):
        spark.conf.set(key, RECOMMENDED_CONF[key])
    sc = spark.sparkContext
    if sc.master.split("[")[0] == "local" and not (sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="adfunnel-"))
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    prepare_session(spark)
    path = os.path.join(tables_dir, f"{name}.parquet")
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> tuple[DataFrame, ...]:
    return tuple(read_table(spark, tables_dir, n) for n in names)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming state there, never to a
    machine-local temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` only where none is set."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        sc.setCheckpointDir(fallback)
        root = fallback
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's output."""
    return os.path.join(checkpoint_root(spark), "adfunnel", f"{purpose}-{uuid.uuid4().hex}")
