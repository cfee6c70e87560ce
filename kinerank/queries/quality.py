"""Data quality checks on the source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinerank.operators import audits, duplicates
from kinerank.operators.measurements import label_trials
from kinerank.queries.inputs import QueryInputs


def file_name_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find misnamed trials that are dropped, mislabelled or averaged into the baseline."""
    return audits.file_name_audit(
        label_trials(QueryInputs(spark, tables)["trials_raw"])
    )


def condition_spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Find settings that are ranked more than once because of program spelling variants."""
    return audits.condition_spelling_variants(
        label_trials(QueryInputs(spark, tables)["trials_raw"])
    )


def duplicate_trial_files(spark: SparkSession, tables: str) -> DataFrame:
    """Find files with identical measurements, regardless of folder or file name."""
    inputs = QueryInputs(spark, tables)
    return duplicates.find_duplicate_trial_files(
        inputs.validated_files(), inputs.catalog
    )


def linked_patient_folders(spark: SparkSession, tables: str) -> DataFrame:
    """Find groups of patient folders connected by duplicate trials."""
    return duplicates.find_linked_patient_folders(duplicate_trial_files(spark, tables))


def unreadable_values(spark: SparkSession, tables: str) -> DataFrame:
    """Count the values dropped as non-numeric, by attribute and reason."""
    inputs = QueryInputs(spark, tables)
    return audits.unreadable_values(inputs["trials_raw"], inputs.catalog)


def empty_conditions(spark: SparkSession, tables: str) -> DataFrame:
    """Find recorded settings excluded from a hand's analysis because all values are missing."""
    return audits.empty_conditions(QueryInputs(spark, tables).analysis().matrices)


def unscored_settings(spark: SparkSession, tables: str) -> DataFrame:
    """List the missing measurements that prevent a setting from being scored."""
    return audits.unscored_settings(QueryInputs(spark, tables).analysis().grid)


def outlier_measurements(spark: SparkSession, tables: str) -> DataFrame:
    """Find measurements that are outliers relative to other trials of the same setting."""
    inputs = QueryInputs(spark, tables)
    return audits.outlier_measurements(inputs["trials_raw"], inputs.catalog)


def trial_repeatability(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each attribute's test-retest reliability."""
    inputs = QueryInputs(spark, tables)
    return audits.trial_repeatability(inputs["trials_raw"], inputs.catalog)
