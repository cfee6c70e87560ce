"""Plain Parquet tables: inputs with explicit schemas, and write-once outputs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kinerank.catalog import Catalog

_TRIAL_ROWS_SCHEMA = (
    "upload_id bigint, line_no int, patient_id string, file_name string, "
    "attribute_raw string, value_raw string, recorded_at timestamp, arrived_at timestamp"
)

SCHEMAS = {
    "trials_raw": _TRIAL_ROWS_SCHEMA,
    "followup_trials": _TRIAL_ROWS_SCHEMA,
    "trial_files": (
        "file_id bigint, patient_id string, file_name string, csv_text string, "
        "arrived_at timestamp"
    ),
    "attribute_catalog": (
        "alias_name string, attribute_name string, better_when string, display_name string, "
        "catalog_pos int"
    ),
    "patient_folders": "patient_id string, site_code string, created_at timestamp",
    "processed_patients": "patient_id string, processed_at timestamp",
    "baseline_overrides": (
        "override_id bigint, patient_id string, baseline string, skip_patient boolean, "
        "entered_at timestamp"
    ),
    "programmed_settings": (
        "decision_id bigint, patient_id string, hand string, setting string, "
        "programmed_at timestamp"
    ),
    "cohort_metrics": (
        "patient_id string, hand string, metric_name string, attribute_name string, "
        "metric_value double"
    ),
    "vector_pairs": "pair_id bigint, x array<double>, y array<double>",
}


class Tables:
    """A directory of tables, each stored as a Parquet file or dataset named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @cached_property
    def catalog(self) -> Catalog:
        """The catalog loaded from the ``attribute_catalog`` table."""
        return Catalog.from_table(self["attribute_catalog"])


def read_baseline_choices(spark: SparkSession, path: str) -> DataFrame:
    """Read ``baseline_overrides`` from a Parquet table or a manually maintained CSV file.

    The CSV columns are ``patient_id``, ``baseline`` and ``skip_patient``; later rows take precedence.
    """
    if not path.endswith(".csv"):
        return spark.read.schema(SCHEMAS["baseline_overrides"]).parquet(path)
    return spark.read.csv(path, header=True, escape='"', multiLine=True).selectExpr(
        "monotonically_increasing_id() AS override_id",
        "patient_id",
        "baseline",
        "boolean(skip_patient) AS skip_patient",
        "_metadata.file_modification_time AS entered_at",
    )


def write_table(df: DataFrame, path: str, *sort_cols: str) -> DataFrame:
    """Write a new table and read it back. An existing table is never overwritten.

    Each file is sorted by ``sort_cols``, so filters on those columns skip most of its row groups.
    """
    sorted_df = df.sortWithinPartitions(*sort_cols) if sort_cols else df
    sorted_df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
