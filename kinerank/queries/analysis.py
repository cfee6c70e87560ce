"""Queries for each analysis step, from measurements to best settings, and the heatmap views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinerank.keys import UNIT_KEY
from kinerank.operators import baselines, views
from kinerank.plans.analysis import cohort_status
from kinerank.queries.inputs import QueryInputs


def available_conditions(spark: SparkSession, tables: str) -> DataFrame:
    """Return each patient's conditions, which are the candidates for their baseline."""
    return baselines.available_conditions(QueryInputs(spark, tables)["trials_raw"])


def resolve_baselines(spark: SparkSession, tables: str) -> DataFrame:
    """Return each patient's baseline, excluding skipped patients and those with no trial of it."""
    overrides = QueryInputs(spark, tables)["baseline_overrides"]
    return baselines.resolve_baselines(
        available_conditions(spark, tables), overrides=overrides
    )


def trial_means(spark: SparkSession, tables: str) -> DataFrame:
    """Average repeated trials by patient, hand, condition and attribute."""
    return QueryInputs(spark, tables).analysis().summary


def condition_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Pivot the trial means to one row per condition and one column per known attribute."""
    return QueryInputs(spark, tables).analysis().wide_summary


def baseline_values(spark: SparkSession, tables: str) -> DataFrame:
    """Return each hand's movement profile at baseline."""
    return QueryInputs(spark, tables).analysis().baseline_values


def improvements(spark: SparkSession, tables: str) -> DataFrame:
    """Return each setting's change from baseline, signed so that higher is better."""
    return QueryInputs(spark, tables).analysis().improvements


def responsiveness_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score how strongly each attribute varies across a hand's settings."""
    return QueryInputs(spark, tables).analysis().responsiveness


def dynamic_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Return the per-hand weights of the responsive attributes."""
    return QueryInputs(spark, tables).analysis().weights


def rank_settings(spark: SparkSession, tables: str) -> DataFrame:
    """Score and rank the settings tested on each hand."""
    return QueryInputs(spark, tables).analysis().ranking


def best_setting(spark: SparkSession, tables: str) -> DataFrame:
    """Return each hand's best setting and its margin over the runner-up."""
    return QueryInputs(spark, tables).analysis().best


def optimal_effect(spark: SparkSession, tables: str) -> DataFrame:
    """Return the raw change in each attribute from baseline to the hand's best setting."""
    return QueryInputs(spark, tables).analysis().optimal_effect


def analysis_status(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ranking status of each known patient's hands under the chosen baseline."""
    inputs = QueryInputs(spark, tables)
    trials = inputs["trials_raw"]
    folders = inputs["patient_folders"]
    outcomes = cohort_status(
        trials, folders, inputs.catalog, overrides=inputs["baseline_overrides"]
    )
    return outcomes.select(*UNIT_KEY, "status", "n_scored")


def analyze_hands(spark: SparkSession, tables: str) -> DataFrame:
    """Return all intermediate results under the chosen baselines in one table."""
    return QueryInputs(spark, tables).chosen_analysis().details


def engineering_view(spark: SparkSession, tables: str) -> DataFrame:
    """Return each hand's heatmap of all attributes, settings sorted by label and the best flagged."""
    inputs = QueryInputs(spark, tables)
    return views.engineering_view(inputs.analysis().units, inputs.catalog)


def clinical_view(spark: SparkSession, tables: str) -> DataFrame:
    """Return each hand's heatmap with the best settings and most responsive attributes first."""
    inputs = QueryInputs(spark, tables)
    return views.clinical_view(inputs.analysis().units, inputs.catalog)
