"""Spark session builders for the CLI and local mode.

The library itself works with any session and never overrides its existing configuration.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.app.name": "kinerank",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Most jobs start with the same stages, so reuse compiled code through the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression slows down plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_default_session() -> SparkSession:
    """Return the session configured by ``spark-submit``, falling back to a local session."""
    if "PYSPARK_GATEWAY_PORT" not in os.environ:
        return get_local_session()
    return SparkSession.builder.config(map=_SPARK_CONF).getOrCreate()


def get_local_session(cores: int | None = None, memory: str = "6g") -> SparkSession:
    """Return a local session, tuned so that small tables still use every core."""
    cores = cores or os.cpu_count() or 1
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.ui.showConsoleProgress": "false",
    }
    return SparkSession.builder.config(map=_SPARK_CONF | local_conf).getOrCreate()


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping keys that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
