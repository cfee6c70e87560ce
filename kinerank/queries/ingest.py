"""Queries that ingest delivered files and rows into measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinerank.keys import TRIAL_KEY
from kinerank.operators import files, measurements, progress
from kinerank.plans.ingest import ingest_folders, write_files_to_tree
from kinerank.plans.trial_store import TrialStore
from kinerank.queries.inputs import QueryInputs
from kinerank.scratch import materialize, scratch_folder
from kinerank.sources.folders import FolderTree
from kinerank.sources.tables import write_table


def validate_trials(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Return each file's verdict and record count, and quarantine the rejected files."""
    inputs = QueryInputs(spark, tables)
    row_count_expr = "IF(verdict = 'accepted', bigint(size(lines)), 0) AS n_rows"
    validated = inputs.validated_files()
    verdicts = materialize(
        validated.selectExpr("file_id", *TRIAL_KEY, "verdict", row_count_expr)
    )
    write_table(files.rejected(verdicts), f"{inputs.output_folder(out)}/quarantine")
    return verdicts


def read_trials(spark: SparkSession, tables: str) -> DataFrame:
    """Return the raw attribute and value of each record in the accepted files."""
    lines = files.read_trials(QueryInputs(spark, tables).validated_files())
    return lines.select("file_id", "line_no", *TRIAL_KEY, "attribute_raw", "value_raw")


def ingest_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize the trial file counts and conditions in each patient's folder."""
    inputs = QueryInputs(spark, tables)
    return files.summarize_ingest(inputs.validated_files(), inputs["patient_folders"])


def ingest_trial_folders(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Export the files to per-patient folders, then ingest them into a measurements table."""
    inputs = QueryInputs(spark, tables)
    tree = FolderTree(spark, scratch_folder(spark, "tree"))
    invalid_paths = write_files_to_tree(inputs["trial_files"], tree)
    return ingest_folders(
        tree, inputs.output_folder(out), inputs.catalog, invalid_paths
    ).measurements


def merge_trial_files(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Upsert the uploaded trials, then the files, and return each trial's latest version."""
    inputs = QueryInputs(spark, tables)
    store = TrialStore(spark, inputs.output_folder(out))
    store.merge_uploads(inputs["trials_raw"])
    store.merge_files(inputs["trial_files"])
    return store.read()


def label_trials(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the states, program, condition and hand from each trial's file name."""
    return measurements.label_trials(QueryInputs(spark, tables)["trials_raw"])


def standardize_attributes(spark: SparkSession, tables: str) -> DataFrame:
    """Map each attribute spelling in the data to its standardized name and direction."""
    inputs = QueryInputs(spark, tables)
    return measurements.summarize_attribute_spellings(
        inputs["trials_raw"], inputs.catalog
    )


def clean_measurements(spark: SparkSession, tables: str) -> DataFrame:
    """Label and cast the raw rows, dropping those without a hand or an attribute."""
    df = QueryInputs(spark, tables).measurements()
    return df.select(
        "upload_id", "line_no", *TRIAL_KEY, "hand", "condition", "attribute", "value"
    )


def pending_patients(spark: SparkSession, tables: str) -> DataFrame:
    """Return the patients who have never been processed, with counts of their pending data."""
    inputs = QueryInputs(spark, tables)
    delivered_counts = progress.count_delivered_data(
        inputs["patient_folders"], inputs["trials_raw"], inputs["trial_files"]
    )
    return progress.get_pending_patients(delivered_counts, inputs["processed_patients"])
