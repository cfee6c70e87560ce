"""Base class for streaming jobs: output directory, checkpointing and exactly-once updates."""

from __future__ import annotations

import hashlib
import json
import threading
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kinerank.catalog import Catalog
from kinerank.session import default_settings
from kinerank.sources.partitioned import BatchTable
from kinerank.sources.paths import exists, list_names, touch

# State is never evicted, so keep it on disk and checkpoint only each batch's changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each stateful operator preallocates megabytes of disk per partition, even when empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Spark rejects chained stateful operators because a watermark could drop rows between them.
    # These jobs use no watermarks, so the check is safe to disable.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}
_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``folder``.

    Output tables are partitioned by micro-batch ID, so a batch that Spark replays after a restart
    overwrites its earlier attempt.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job, passing keyword arguments to ``DataStreamWriter.trigger``."""
        has_tables = exists(self.spark, f"{self.folder}/tables")
        if has_tables and not exists(self.spark, f"{self.folder}/checkpoint"):
            raise ValueError(
                f"{self.folder} has tables but no checkpoint; start a new folder."
            )
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.absorb)
        )
        with _START_LOCK, default_settings(self.spark, _STATE_STORE_CONF):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for the batches processed so far."""

    def pinned(self, catalog: Catalog) -> Catalog:
        """Return the catalog, raising ``ValueError`` if it differs from the one used by earlier runs.

        Aggregates are stored in catalog order, so another catalog would silently misalign attributes.
        """
        entries = [
            (entry.alias, entry.name, entry.better_when) for entry in catalog.attributes
        ]
        digest = hashlib.sha256(json.dumps(entries).encode()).hexdigest()
        stored_digests = list_names(self.spark, f"{self.folder}/catalog")
        if not stored_digests:
            touch(self.spark, f"{self.folder}/catalog/{digest}")
        elif stored_digests != [digest]:
            raise ValueError(
                f"{self.folder} was built with another catalog; start a new folder."
            )
        return catalog

    def table(
        self,
        name: str,
        schema: str,
        key: Sequence[str] = (),
        kind: type[BatchTable] = BatchTable,
    ) -> BatchTable:
        """Return a handle to one of the job's output tables."""
        return kind(self.spark, f"{self.folder}/tables/{name}", schema, key)
