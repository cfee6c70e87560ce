"""Datasets written in whole partitions: Parquet by batch, and CSV by run and bucket.

These are plain partitioned directories that any reader can open. Spark's writer adds partitions and
replaces them with dynamic partition overwrite. Each dataset supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinerank.sources.paths import exists, literal_path, list_partition_values
from kinerank.tasks import create_local_dataframe

# CSV options that round-trip every ID and attribute name exactly.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "mode": "FAILFAST",
}

RUN_PARTITION_COLUMNS = ("run", "bucket")
"""The partition columns of a ``RunTable``."""


class BatchTable:
    """A Parquet table partitioned by ``batch`` ID.

    With a ``key``, reads return each key's rows from the latest batch that contains it. Writes are
    idempotent: a batch replayed after a restart overwrites its own partition.
    """

    _folders = ("batch",)

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.key = tuple(key)
        self.columns = StructType.fromDDL(schema).names
        self._schema = f"{schema}, batch bigint"

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the rows to this batch's partition without reading or modifying other batches."""
        batch_df = df.select(
            *self.columns, F.lit(batch_id).cast("bigint").alias("batch")
        )
        _dynamic_overwrite_writer(batch_df, *self._folders).parquet(self.path)

    def next_batch(self) -> int:
        """Return the highest stored batch ID plus one, or 0 if there are no batches."""
        return (
            max(list_partition_values(self.spark, self.path, "batch"), default=-1) + 1
        )

    def history(self) -> DataFrame:
        """Return the rows of all batches, including the ``batch`` column."""
        return self._scan([self.path] if exists(self.spark, self.path) else [])

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._latest(self.history())

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_local_dataframe(self.spark, [], self._schema)
        reader = self.spark.read.schema(self._schema).option("basePath", self.path)
        return reader.parquet(*map(literal_path, folders))

    def _latest(self, df: DataFrame) -> DataFrame:
        if self.key:
            batch_rank = F.rank().over(
                Window.partitionBy(*self.key).orderBy(F.desc("batch"))
            )
            df = df.withColumn("age", batch_rank).filter("age = 1")
        return df.select(*self.columns)


class PeriodTable(BatchTable):
    """A ``BatchTable`` partitioned first by its integer ``period`` column.

    All rows for a key must belong to the same period.
    """

    _folders = ("period", "batch")

    def write(self, df: DataFrame, batch_id: int) -> None:
        super().write(df.hint("rebalance", "period"), batch_id)

    def read_periods(self, periods: Iterable[int]) -> DataFrame:
        """Return the current rows for these periods without listing other partitions' files."""
        existing_periods = set(
            list_partition_values(self.spark, self.path, "period")
        ).intersection(periods)
        return self._latest(
            self._scan(
                [f"{self.path}/period={period}" for period in sorted(existing_periods)]
            )
        )


class RunTable:
    """A CSV table of patient rows, partitioned by the ``run`` that wrote them and by ``bucket``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    def add(self, df: DataFrame, run_id: int, bucket: Column) -> None:
        """Write a new run. Input already partitioned by bucket produces one file per bucket."""
        writer = df.select(*self.columns, bucket.alias("bucket")).write.partitionBy(
            "bucket"
        )
        writer.options(**CSV_OPTIONS).csv(f"{self.path}/run={run_id}")

    def read(self) -> DataFrame:
        """Read all runs in a single scan."""
        return self._scan(self.path, self.schema)

    def read_bucket(self, run_id: int, bucket: int) -> DataFrame:
        """Read one partition without listing any other directory."""
        return self._scan(f"{self.path}/run={run_id}/bucket={bucket}", self.schema)

    def folder(self) -> Column:
        """Return the partition path for each row's ``run`` and ``bucket``."""
        return F.format_string(
            "%s/run=%d/bucket=%d", F.lit(self.path), *RUN_PARTITION_COLUMNS
        )

    def rewrite_without(self, patients: DataFrame, partitions: DataFrame) -> None:
        """Rewrite the given ``partitions``, deleting the rows of these ``patients``.

        ``partitions`` is a materialized table that Spark uses to prune the scan. Values stay strings.
        Dynamic overwrite skips empty partitions, so each header is written as the first data row.
        """
        existing_df = self._scan(
            self.path, ", ".join(f"{name} string" for name in self.columns)
        )
        # Dynamic partition pruning needs a single join key and a filter on the side supplying its values.
        partition_keys = partitions.filter("run > 0").select(
            _encode_partition_key().alias("wanted")
        )
        affected_df = existing_df.join(
            partition_keys,
            _encode_partition_key() == partition_keys.wanted,
            "left_semi",
        )
        retained_df = affected_df.join(patients, "patient_id", "left_anti")
        headers = partitions.select(
            *(F.lit(name).alias(name) for name in self.columns), *RUN_PARTITION_COLUMNS
        )
        output_df = headers.withColumn("is_record", F.lit(False)).unionByName(
            retained_df.withColumn("is_record", F.lit(True))
        )
        sorted_df = output_df.repartition(*RUN_PARTITION_COLUMNS).sortWithinPartitions(
            *RUN_PARTITION_COLUMNS, "is_record", *self.columns
        )
        single_file_options = CSV_OPTIONS | {"header": False, "maxRecordsPerFile": 0}
        _dynamic_overwrite_writer(
            sorted_df.drop("is_record"), *RUN_PARTITION_COLUMNS
        ).options(**single_file_options).csv(self.path)

    def _scan(self, folder: str, schema: str) -> DataFrame:
        schema = f"{schema}, run bigint, bucket int"
        if not exists(self.spark, folder):
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).options(
            basePath=self.path, **CSV_OPTIONS
        )
        return reader.csv(literal_path(folder)).fillna("", "patient_id")


def _dynamic_overwrite_writer(df: DataFrame, *partition_cols: str) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in ``df``."""
    writer = df.write.partitionBy(*partition_cols).mode("overwrite")
    return writer.option("partitionOverwriteMode", "dynamic")


def _encode_partition_key() -> Column:
    return F.shiftleft("run", 32) + F.col("bucket")
