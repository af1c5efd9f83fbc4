"""Session settings, checkpointing and output locations.

The library never picks a machine-local folder on its own: checkpoints go to
the cluster's ``spark.checkpoint.dir`` and written tables go to
``fundspark.warehouse.dir``. When either is unset, a folder under
``spark.sql.warehouse.dir`` (a shared file system on a cluster) is used.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "fundspark.warehouse.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings for running the jobs at scale: adaptive execution re-plans joins
# and partition counts from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str | None = None, app_name: str = "fundspark", **conf: str) -> SparkSession:
    """A session with the recommended settings plus any overrides in ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k.replace("__", "."), v)
    return builder.getOrCreate()


def _base_dir(spark: SparkSession) -> str:
    base = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/")
    context = spark.sparkContext
    if not context.master.startswith("local") and not context.getConf().contains("spark.sql.warehouse.dir"):
        raise ValueError(f"name shared folders in {WAREHOUSE_CONF} and {CHECKPOINT_CONF}: the default warehouse is local to each machine")
    return base


def warehouse_dir(spark: SparkSession, override: str | None = None) -> str:
    """Folder that written tables and reports go to."""
    if override:
        return override.rstrip("/")
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{_base_dir(spark)}/fundspark"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder, falling back to one under the warehouse."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    target = configured or f"{_base_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint folder and read it back.

    Used where one computed result feeds two branches that must agree
    exactly (global numbering), and to cut long lineages. The data is
    computed once (unlike an RDD checkpoint, which recomputes unless
    cached), and lost executors cannot lose it.
    """
    path = run_folder(df.sparkSession, "materialized")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


_staged: ContextVar[list[str] | None] = ContextVar("staged", default=None)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the checkpoint folder for one run's staging data."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    held = _staged.get()
    if held is not None:
        held.append(path)
    return path


@contextmanager
def temporary_staging(spark: SparkSession) -> Iterator[None]:
    """Delete the staging folders made inside the block when it ends.

    For jobs that store their result: what they return no longer needs the
    staged data. Staging of lazy results stays until the application's
    checkpoint folder is cleared.
    """
    held: list[str] = []
    token = _staged.set(held)
    try:
        yield
    finally:
        _staged.reset(token)
        for path in held:
            target = spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def list_folder(spark: SparkSession, path: str) -> list[str] | None:
    """Names in a folder of any file system that Spark reads; None if there is no such folder."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in files.listStatus(target)) if files.exists(target) else None
