"""Upsert trials from row uploads or files, and read the latest version of each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinerank.keys import TRIAL_KEY
from kinerank.operators import deliveries, files
from kinerank.scratch import materialize_as_parquet
from kinerank.sources.partitioned import BatchTable


class TrialStore:
    """Stores trial versions, as defined and ordered by ``operators.deliveries``.

    Each merge appends one partition with the incoming versions that are newer than the stored ones.
    Merges never read the stored lines, and are idempotent and safe to retry after an interruption.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.trials = BatchTable(
            spark, f"{folder}/trials", deliveries.VERSIONS_SCHEMA, TRIAL_KEY
        )

    def merge_uploads(self, uploads: DataFrame) -> None:
        """Upsert trials uploaded as rows."""
        self._merge(deliveries.extract_upload_versions(uploads))

    def merge_files(self, delivered_files: DataFrame) -> None:
        """Upsert trials delivered as files, skipping rejected files."""
        self._merge(
            deliveries.extract_file_versions(files.validate_trials(delivered_files))
        )

    def read(self) -> DataFrame:
        """Return the lines of each trial's latest version and its ``source``: ``upload`` or ``file``.

        Superseded versions are identified by key only. As long as they are few enough to broadcast,
        the lines are not shuffled.
        """
        history = self.trials.history()
        join_keys = (*TRIAL_KEY, "batch")
        latest_batch = (
            F.max("batch").over(Window.partitionBy(*TRIAL_KEY)).alias("latest")
        )
        superseded = materialize_as_parquet(
            history.select(*join_keys, latest_batch).filter("batch < latest")
        )
        join_condition = [
            history[name].eqNullSafe(superseded[name]) for name in join_keys
        ]
        return deliveries.explode_version_lines(
            history.join(superseded, join_condition, "left_anti")
        )

    def _merge(self, versions: DataFrame) -> None:
        stored = (
            self.trials.history()
            .groupBy(*TRIAL_KEY)
            .agg(F.max("version").alias("stored"))
        )
        joined = deliveries.get_latest_versions(versions).join(
            stored, list(TRIAL_KEY), "left"
        )
        upserts = joined.filter("stored IS NULL OR version > stored")
        self.trials.write(upserts, self.trials.next_batch())
