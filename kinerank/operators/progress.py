"""Identify patients that need processing or reprocessing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinerank.keys import TRIAL_KEY


def get_pending_patients(
    patients: DataFrame, processed: DataFrame, overwrite: bool = False
) -> DataFrame:
    """Return the unprocessed rows of ``patients``, or all rows if ``overwrite`` is set."""
    if overwrite:
        return patients
    # Avoid an anti join: it would be pushed below a repartition that matches the ledger's buckets.
    processed_flags = processed.selectExpr("patient_id", "true AS is_processed")
    return patients.join(processed_flags, "patient_id", "left").filter(
        "is_processed IS NULL"
    )[patients.columns]


def count_delivered_data(
    folders: DataFrame, trial_rows: DataFrame, files: DataFrame
) -> DataFrame:
    """Count distinct trials in ``trial_rows`` and delivered files for every known patient."""
    items = (
        folders.selectExpr("patient_id", "'folder' AS kind")
        .union(
            trial_rows.select(*TRIAL_KEY).distinct().selectExpr("patient_id", "'trial'")
        )
        .union(files.selectExpr("patient_id", "'file'"))
    )
    return items.groupBy("patient_id").agg(
        F.expr("count_if(kind = 'trial') AS n_trials"),
        F.expr("count_if(kind = 'file') AS n_files"),
    )


def get_stale_patients(trial_rows: DataFrame, processed: DataFrame) -> DataFrame:
    """Return patients that have unprocessed rows, with their ``last_arrival`` timestamp."""
    arrivals = trial_rows.groupBy("patient_id").agg(
        F.max("arrived_at").alias("last_arrival")
    )
    return (
        arrivals.join(processed, "patient_id", "left")
        .filter("processed_at IS NULL OR last_arrival > processed_at")
        .select("patient_id", "last_arrival")
    )
