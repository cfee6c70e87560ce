"""Intermediate results, persisted to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kinerank.session import default_settings
from kinerank.sources.paths import resolve_hadoop_path

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Per-thread stack of open scopes, innermost last. Each scope lists the folders created in it.
_scopes: dict[int, list[list[str]]] = {}


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, truncating its lineage so that multiple consumers can reuse it."""
    _checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, *partition_by: str) -> DataFrame:
    """Like ``materialize``, but write Parquet so that the planner has accurate size statistics.

    A join can then broadcast the table, if it is under the session's threshold, without first
    shuffling the other side, and reads benefit from column pruning. Upstream shuffle files are
    released as soon as the write completes. Filters on ``partition_by`` use partition pruning.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, "table")
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.partitionBy(*partition_by).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the session's checkpoint directory."""
    folder = f"{_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    if scopes := _scopes.get(threading.get_ident()):
        scopes[-1].append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders that the current thread created within the block.

    Results needed afterwards must be written elsewhere or checkpointed with ``materialize``.
    """
    scopes = _scopes.setdefault(threading.get_ident(), [])
    scopes.append([])
    try:
        yield
    finally:
        for folder in scopes.pop():
            file_system, path = resolve_hadoop_path(spark, folder)
            file_system.delete(path, True)


def _checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured_dir or _create_temp_dir(sc.master))
    return sc.getCheckpointDir()


def _create_temp_dir(master: str) -> str:
    if master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    folder = tempfile.mkdtemp(prefix="kinerank-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{folder}"
