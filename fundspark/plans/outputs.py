"""Writing tables and reports.

Every run writes a table to a new version folder under the table's path, so
a result that was returned earlier stays readable and an interrupted write
changes nothing. The newest complete version is the current table. Jobs read
their own output back, so what they return is the stored table: later steps
start from it instead of recomputing the lineage, and a lost executor cannot
lose it.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fundspark.plans.tables import FundTables
from fundspark.session import list_folder, warehouse_dir


def output_root(spark: SparkSession, source: str | FundTables, out_dir: str | None = None) -> str:
    """Where a job over a source folder, or over tables made from it, writes.

    By default each source path has its own folder in the warehouse, named
    after the source folder and its full path. Dated deliveries that belong
    to one warehouse are given the same ``out_dir``.
    """
    if out_dir:
        return out_dir.rstrip("/")
    source = (source.source_dir if isinstance(source, FundTables) else source).rstrip("/")
    digest = hashlib.sha256(source.encode()).hexdigest()[:8]
    return f"{warehouse_dir(spark)}/{os.path.basename(source) or 'default'}-{digest}"


def new_version(path: str) -> str:
    """A folder for the next version of the table at ``path``; names sort by time."""
    return f"{path}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version; None if the table was never written."""
    for name in reversed(list_folder(spark, path) or []):
        if name.startswith("v") and "_SUCCESS" in (list_folder(spark, f"{path}/{name}") or []):
            return f"{path}/{name}"
    return None


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the new version of the table at ``path`` and return the stored table."""
    version = new_version(path)
    df.write.parquet(version)
    return df.sparkSession.read.parquet(version)


def publish_counted(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write ``df`` to the new folder ``path``; return the stored table and its number of rows.

    The count is an observed metric of the write job itself, so it costs
    no second pass over the data.
    """
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return df.sparkSession.read.parquet(path), int(obs.get["rows"])


def publish_json(df: DataFrame, path: str) -> tuple[str, int]:
    """Write ``df`` as the new version at ``path``, as JSON lines with explicit nulls.

    Returns the version's folder and the number of rows (observed during the write).
    """
    obs = Observation()
    path = new_version(path)
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.option("ignoreNullFields", False).json(path)
    return path, int(obs.get["rows"])


def run_concurrently(tasks: dict[str, Callable[[], object]], max_workers: int = 8) -> dict[str, object]:
    """Run independent Spark actions from several driver threads at once.

    Spark schedules jobs submitted from different threads side by side, so
    many small, independent writes (warehouse tables, dashboard datasets)
    overlap instead of queueing one after the other. Results keep the
    order of ``tasks``; the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(copy_context().run, task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
