"""Cohort-level queries for response profiles, nearest neighbours, clustering and prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinerank.models import components, phenotypes, predictions, strengths, suggestions
from kinerank.operators import neighbors, profiles
from kinerank.queries.inputs import QueryInputs
from kinerank.sources.tables import write_table


def response_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Return each hand's improvements under its best setting, standardised across the cohort."""
    inputs = QueryInputs(spark, tables)
    return profiles.unpivot_profiles(inputs.profiles(), inputs.catalog)


def similar_patients_in_site(spark: SparkSession, tables: str) -> DataFrame:
    """Find the five same-site patients with the most similar responses, and their best settings."""
    inputs = QueryInputs(spark, tables)
    return neighbors.similar_patients_in_site(
        inputs.profiles(), inputs["patient_folders"]
    )


def approx_similar_patients(spark: SparkSession, tables: str) -> DataFrame:
    """Find five approximate nearest neighbours by response profile across the cohort."""
    return neighbors.approx_similar_patients(QueryInputs(spark, tables).profiles())


def consensus_setting_strengths(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate a cohort-wide strength for each setting from the per-hand rankings."""
    return strengths.consensus_setting_strengths(
        QueryInputs(spark, tables).analysis().ranking
    )


def response_components(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the top four principal components of the improvements under the best settings."""
    inputs = QueryInputs(spark, tables)
    return components.response_components(inputs.profiles(), inputs.catalog)


def component_congruence(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the principal components of the stimulation and medication responses."""
    inputs = QueryInputs(spark, tables)
    return components.component_congruence(inputs.analysis().units, inputs.catalog)


def response_phenotypes(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Cluster hands into four response phenotypes and write each cluster's size and centroid."""
    inputs = QueryInputs(spark, tables)
    assignments, centroids = phenotypes.response_phenotypes(
        inputs.profiles(), inputs.catalog
    )
    write_table(centroids, f"{inputs.output_folder(out)}/phenotypes")
    return assignments


def stimulation_state_classifier(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Predict the probability that stimulation was on in each trial and write the holdout AUC."""
    inputs = QueryInputs(spark, tables)
    result = predictions.stimulation_state_classifier(
        inputs["trials_raw"], inputs.catalog
    )
    return _write_evaluation(result, inputs.output_folder(out))


def predict_best_score(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Predict each hand's best score from its baseline and write the holdout metrics."""
    inputs = QueryInputs(spark, tables)
    result = predictions.predict_best_score(inputs.analysis().units, inputs.catalog)
    return _write_evaluation(result, inputs.output_folder(out))


def impute_missing_means(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Impute missing trial means and write the holdout error per attribute."""
    inputs = QueryInputs(spark, tables)
    result = predictions.impute_missing_means(
        inputs.analysis().matrices, inputs.catalog
    )
    return _write_evaluation(result, inputs.output_folder(out))


def suggest_untried_settings(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Recommend the top three untried settings for each hand and write the holdout metrics."""
    inputs = QueryInputs(spark, tables)
    result = suggestions.suggest_untried_settings(inputs.analysis().ranking)
    return _write_evaluation(result, inputs.output_folder(out))


def _write_evaluation(result: predictions.Predictions, folder: str) -> DataFrame:
    write_table(result.evaluation, f"{folder}/evaluation")
    return result.rows
