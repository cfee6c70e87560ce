"""Queries for cohort-level statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinerank.operators import cohort, population, resampling, significance, sketches
from kinerank.plans import cohort_report as report
from kinerank.queries.inputs import QueryInputs
from kinerank.sources.tables import write_table


def cohort_report(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Write chart statistics and outliers for the three result sets, and return the statistics."""
    inputs = QueryInputs(spark, tables)
    summary = report.build_cohort_report(
        report.results_to_patient_values(inputs.analysis().results)
    )
    saved_report = summary.write(inputs.output_folder(out))
    return saved_report.statistics.withColumnRenamed("attribute_name", "attribute")


def render_cohort_charts(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Render box plot and bar chart PDFs for each reported metric and hand, and list them."""
    folder = QueryInputs(spark, tables).output_folder(out)
    return report.build_cohort_report(_values(spark, tables)).draw(folder)


def cohort_mean_sem(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each reported metric's mean and standard error by attribute, ordered by mean."""
    return cohort.cohort_mean_sem(_values(spark, tables))


def cohort_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each reported metric's exact quartiles, whiskers and outlier count."""
    return cohort.cohort_distribution(cohort.with_fences(_values(spark, tables)))


def cohort_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Return the patients whose values fall outside a reported metric's outlier fences."""
    return cohort.cohort_outliers(cohort.with_fences(_values(spark, tables)))


def cohort_percentile_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each patient's percentile rank in the cohort by reported metric and attribute."""
    return cohort.cohort_percentile_ranks(_values(spark, tables))


def robust_cohort_means(spark: SparkSession, tables: str) -> DataFrame:
    """Compute outlier-robust means of the reported metrics."""
    return cohort.robust_cohort_means(_values(spark, tables))


def bootstrap_cohort_means(spark: SparkSession, tables: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each reported metric's mean by resampling patients."""
    return resampling.bootstrap_cohort_means(_values(spark, tables))


def setting_win_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize how often each setting is tested and ranks first, and its typical score."""
    return population.setting_win_rates(QueryInputs(spark, tables).analysis().ranking)


def setting_effect_tests(spark: SparkSession, tables: str) -> DataFrame:
    """Test each setting's effect on each attribute using adjusted signed-rank tests."""
    inputs = QueryInputs(spark, tables)
    return significance.setting_effect_tests(inputs.analysis().units, inputs.catalog)


def site_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up the benefit of the best settings by clinic and hand, with subtotals."""
    inputs = QueryInputs(spark, tables)
    return population.site_rollup(inputs.analysis().best, inputs["patient_folders"])


def attribute_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Correlate attribute improvements to identify double counting in the scores."""
    inputs = QueryInputs(spark, tables)
    return population.attribute_correlations(inputs.analysis().units, inputs.catalog)


def approx_reference_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each attribute's reference range by medication and stimulation state."""
    inputs = QueryInputs(spark, tables)
    return sketches.estimate_reference_ranges(inputs.measurements(), inputs.catalog)


def approx_cohort_counts(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate patient and trial counts per setting."""
    inputs = QueryInputs(spark, tables)
    monthly_sketches = sketches.build_monthly_sketches(inputs["trials_raw"])
    path = f"{inputs.output_folder(out)}/monthly_sketches"
    return sketches.estimate_period_counts(write_table(monthly_sketches, path, "month"))


def _values(spark: SparkSession, tables: str) -> DataFrame:
    return cohort.average_by_patient(QueryInputs(spark, tables)["cohort_metrics"])
