"""Patient processing log, stored as a Spark table bucketed by patient."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinerank.sources.paths import absolute_path, list_partition_values
from kinerank.tasks import get_shuffle_partitions, create_local_dataframe


class Ledger:
    """Append-only log of entries by patient and ``run``, with the extra columns in ``details_ddl``.

    A null ``processed_at`` means the run has started processing the patient. A run's result for a
    patient is a single row, so it is recorded atomically.

    The Parquet files under ``folder`` are registered as an external table in the session's current
    database. Bucketing avoids shuffling the ledger, regardless of its size, when finding each
    patient's latest entry or joining on ``patient_id``. The first run sets the bucket count to its
    number of shuffle partitions. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, details_ddl: str):
        self.spark, self.folder = spark, folder
        self._columns = (
            f"patient_id string, run bigint, processed_at timestamp, {details_ddl}"
        )

    @property
    def n_buckets(self) -> int:
        """The table's bucket count, or the number of shuffle partitions for a new table."""
        return self._written_buckets() or get_shuffle_partitions(self.spark)

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by ``patient_id`` to match the ledger's buckets for a join."""
        return df.repartition(self.n_buckets, "patient_id")

    def next_run(self) -> int:
        """Return the highest recorded run number plus one, or 1 if the ledger is empty."""
        if not self._written_buckets():
            return 1
        return (self.entries().agg(F.max("run")).first()[0] or 0) + 1

    def append(self, entries: DataFrame, run: int) -> None:
        """Append one entry per row, filling missing columns with nulls."""
        conformed = entries.withColumn("run", F.lit(run)).to(
            StructType.fromDDL(self._columns)
        )
        self.aligned(conformed).write.insertInto(self._table())

    def entries(self) -> DataFrame:
        """Return all ledger entries."""
        if not self._written_buckets():
            return create_local_dataframe(self.spark, [], self._columns)
        table_name = self._table()
        self.spark.catalog.refreshTable(table_name)
        return self.spark.table(table_name)

    def processed(self) -> DataFrame:
        """Return each patient's latest entry, excluding patients whose latest run is incomplete."""
        latest_first = Window.partitionBy("patient_id").orderBy(
            F.desc("run"), F.desc_nulls_last("processed_at")
        )
        ranked = self.entries().withColumn("age", F.row_number().over(latest_first))
        return ranked.filter("age = 1 AND processed_at IS NOT NULL").drop("age")

    def _written_buckets(self) -> int:
        return max(list_partition_values(self.spark, self.folder, "buckets"), default=0)

    def _table(self) -> str:
        n_buckets = self.n_buckets
        location = absolute_path(self.spark, f"{self.folder}/buckets={n_buckets}")
        digest = hashlib.sha256(f"{location} {self._columns}".encode()).hexdigest()
        table_name = f"kinerank_ledger_{digest[:24]}"
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({self._columns}) USING parquet
                OPTIONS (__globPaths__ false)
                CLUSTERED BY (patient_id) SORTED BY (patient_id) INTO {n_buckets} BUCKETS
                LOCATION :location""",
            {"location": location},
        )
        return table_name
