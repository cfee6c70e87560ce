"""Cohort-level report with the summary statistics for the box plots and bar charts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinerank.functions.numbers import finite
from kinerank.operators import cohort
from kinerank.operators.cohort import CHART_KEYS, GROUP_KEYS
from kinerank.reports.charts import POINTS_PER_PART, draw_cohort_charts
from kinerank.reports.page import document
from kinerank.scratch import materialize
from kinerank.sources.folders import FolderTree, safe_folder_name
from kinerank.sources.tables import write_table


class CohortReport(NamedTuple):
    """The ``statistics`` and ``outliers`` for each metric, hand and attribute that has values."""

    statistics: DataFrame
    outliers: DataFrame

    def write(self, folder: str) -> CohortReport:
        """Write both tables, sorted for lookup by metric and hand, and return the written tables."""
        return CohortReport(
            write_table(self.statistics, f"{folder}/statistics", *CHART_KEYS),
            write_table(self.outliers, f"{folder}/outliers", *CHART_KEYS),
        )

    def draw(self, folder: str, points_per_part: int = POINTS_PER_PART) -> DataFrame:
        """Write the charts as PDFs, one folder per metric, and return a listing of the files."""
        # FolderTree keys its folders by patient_id, so that column holds the metric name here.
        path_cols = {
            "patient_id": safe_folder_name("metric_name"),
            "file_name": F.format_string(
                "group_%s_%s.pdf", "chart", safe_folder_name("hand")
            ),
        }
        charts, parts = draw_cohort_charts(
            self.statistics, self.outliers, points_per_part
        )
        tree = FolderTree(charts.sparkSession, folder)
        written_files = tree.write_from_parts(parts.withColumns(path_cols), document)
        path = F.concat_ws("/", F.lit(folder), *path_cols).alias("path")
        chart_files = charts.withColumns(path_cols).join(written_files, list(path_cols))
        return chart_files.select(*charts.columns, "file_name", "n_bytes", path)


def build_cohort_report(patient_values: DataFrame) -> CohortReport:
    """Compute statistics and outliers from patient values, as defined in ``operators.cohort``."""
    box_plot_rows = materialize(
        cohort.reduce_to_box_plot_rows(cohort.with_fences(patient_values))
    )
    box_plot_stats = cohort.cohort_distribution(box_plot_rows).drop("n_values")
    statistics = cohort.cohort_mean_sem(patient_values).join(
        box_plot_stats, list(GROUP_KEYS)
    )
    return CohortReport(statistics, cohort.cohort_outliers(box_plot_rows))


def results_to_patient_values(results: DataFrame) -> DataFrame:
    """Convert each ranked hand's three results, from an analysis or a batch, to patient values."""
    return materialize(
        results.select(
            F.col("output_name").alias("metric_name"),
            "hand",
            F.col("attribute").alias("attribute_name"),
            "patient_id",
            finite("value").alias("value"),
        )
    )
