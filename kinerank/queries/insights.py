"""Queries that explain each hand's ranking and test its robustness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinerank.operators import comparisons, scenarios, sensitivity
from kinerank.operators.tallies import merge_spellings
from kinerank.plans.analysis import Analysis
from kinerank.queries.inputs import QueryInputs


def tucker_congruence(spark: SparkSession, tables: str) -> DataFrame:
    """Compute Tucker's congruence coefficient for each pair of vectors."""
    return comparisons.tucker_congruence(QueryInputs(spark, tables)["vector_pairs"])


def hand_congruence(spark: SparkSession, tables: str) -> DataFrame:
    """Compare attribute responses and best settings between each patient's hands."""
    return comparisons.hand_congruence(QueryInputs(spark, tables).analysis().units)


def best_setting_signature(spark: SparkSession, tables: str) -> DataFrame:
    """Return the three attributes that contribute most to each best setting's score."""
    inputs = QueryInputs(spark, tables)
    return comparisons.top_contributing_attributes(
        inputs.analysis().grid, inputs.catalog
    )


def bilateral_best_setting(spark: SparkSession, tables: str) -> DataFrame:
    """Return the best shared setting for both hands and the score loss for each hand."""
    return comparisons.bilateral_best_setting(
        QueryInputs(spark, tables).analysis().ranking
    )


def level_response_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Return each hand's score trend across stimulation levels and its peak level."""
    return comparisons.level_response_trend(
        QueryInputs(spark, tables).analysis().ranking
    )


def medication_vs_stimulation(spark: SparkSession, tables: str) -> DataFrame:
    """Compare medication-only and best stimulation-only responses by magnitude and pattern."""
    return comparisons.medication_vs_stimulation(
        QueryInputs(spark, tables).analysis().units
    )


def shrinkage_sensitivity(spark: SparkSession, tables: str) -> DataFrame:
    """Measure ranking stability as data-driven weights shrink towards uniform weights."""
    return sensitivity.shrinkage_sensitivity(
        QueryInputs(spark, tables).analysis().units
    )


def baseline_sensitivity(spark: SparkSession, tables: str) -> DataFrame:
    """Return the best setting for each candidate baseline."""
    inputs = QueryInputs(spark, tables)
    return sensitivity.baseline_sensitivity(inputs.analysis().matrices, inputs.catalog)


def scale_sensitivity(spark: SparkSession, tables: str) -> DataFrame:
    """Check whether each hand's best setting changes when attributes are made dimensionless."""
    return sensitivity.scale_sensitivity(QueryInputs(spark, tables).analysis().units)


def best_setting_merged_spellings(spark: SparkSession, tables: str) -> DataFrame:
    """Return each hand's best setting after pooling trials across program spelling variants."""
    analysis = QueryInputs(spark, tables).analysis()
    return Analysis(
        merge_spellings(analysis.tallies, analysis.catalog), analysis.catalog
    ).best


def leave_one_attribute_out(spark: SparkSession, tables: str) -> DataFrame:
    """Check whether excluding any single attribute changes a hand's best setting."""
    return sensitivity.leave_one_attribute_out(
        QueryInputs(spark, tables).analysis().units
    )


def leave_one_trial_out(spark: SparkSession, tables: str) -> DataFrame:
    """Check whether excluding any single trial changes a hand's best setting."""
    inputs = QueryInputs(spark, tables)
    return scenarios.leave_one_trial_out(inputs["trials_raw"], inputs.catalog)


def bootstrap_best_setting(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each setting's probability of ranking first by bootstrapping the trials."""
    inputs = QueryInputs(spark, tables)
    return scenarios.bootstrap_best_setting(inputs["trials_raw"], inputs.catalog)


def minimal_attribute_set(spark: SparkSession, tables: str) -> DataFrame:
    """Select the five attributes that best reproduce the full score's recommendations."""
    inputs = QueryInputs(spark, tables)
    return sensitivity.minimal_attribute_set(inputs.analysis().units, inputs.catalog)
