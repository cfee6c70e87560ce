"""Parse raw trial rows into labelled, typed measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinerank.catalog import STANDARD_CATALOG, Catalog
from kinerank.functions import labels
from kinerank.functions.evaluation import with_computed_columns
from kinerank.functions.numbers import parse_number
from kinerank.keys import TRIAL_KEY


def label_conditions(df: DataFrame) -> DataFrame:
    """Add ``med_state``, ``dbs_state``, ``program`` and ``condition`` from ``file_name``."""
    return df.withColumns(
        {
            "med_state": labels.med_state("file_name"),
            "dbs_state": labels.dbs_state("file_name"),
            "program": labels.extract_program("file_name"),
            "condition": labels.condition("file_name"),
        }
    )


def label_hands(df: DataFrame) -> DataFrame:
    """Extract ``hand`` from ``file_name`` and drop rows where it is null."""
    return with_computed_columns(df, hand=labels.hand("file_name")).filter(
        "hand IS NOT NULL"
    )


def standardize_attributes(
    df: DataFrame, catalog: Catalog = STANDARD_CATALOG
) -> DataFrame:
    """Add the standard ``attribute`` name and drop rows with a null or empty ``attribute_raw``."""
    valid_df = df.filter("attribute_raw != ''")
    return valid_df.withColumn("attribute", catalog.standard_name("attribute_raw"))


def coerce_values(df: DataFrame) -> DataFrame:
    """Parse ``value_raw`` into a numeric ``value`` column, null if parsing fails."""
    return df.withColumn("value", parse_number("value_raw"))


def label_settings(df: DataFrame) -> DataFrame:
    """Add hand and condition labels, dropping rows whose file name specifies no hand."""
    return label_conditions(label_hands(df))


def parse_measurements(df: DataFrame, catalog: Catalog = STANDARD_CATALOG) -> DataFrame:
    """Standardise attribute names and parse values, dropping rows without an attribute."""
    return coerce_values(standardize_attributes(df, catalog))


def clean_measurements(df: DataFrame, catalog: Catalog = STANDARD_CATALOG) -> DataFrame:
    """Label and parse raw rows. Stateless, so it supports both batch and streaming input."""
    return parse_measurements(label_settings(df), catalog)


def label_trials(df: DataFrame) -> DataFrame:
    """Return one row per trial with all its file name labels, including trials with no hand."""
    trials = label_conditions(df.select(*TRIAL_KEY).distinct())
    return trials.withColumns(
        {
            "hand": labels.hand("file_name"),
            "condition_key": labels.condition_sort_key("condition"),
        }
    )


def summarize_attribute_spellings(
    df: DataFrame, catalog: Catalog = STANDARD_CATALOG
) -> DataFrame:
    """Return one row per raw attribute spelling, with its catalog mapping and usage counts."""
    usage = df.groupBy("attribute_raw").agg(
        F.count("*").alias("n_rows"), F.count_distinct("patient_id").alias("n_patients")
    )
    return standardize_attributes(usage, catalog).select(
        "attribute_raw",
        "attribute",
        catalog.is_known("attribute").alias("is_known"),
        catalog.display_name("attribute").alias("display_name"),
        catalog.better_when("attribute").alias("better_when"),
        "n_rows",
        "n_patients",
    )
