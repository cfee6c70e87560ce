"""Publish a study: per-patient output, cohort charts, and a manifest of both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinerank.plans.batch import run_batch
from kinerank.plans.cohort_report import build_cohort_report, results_to_patient_values
from kinerank.plans.output import BatchOutput
from kinerank.reports.heatmaps import report_file_name
from kinerank.scratch import materialize
from kinerank.sources.folders import safe_folder_name
from kinerank.sources.tables import write_table

_MANIFEST_COLUMNS = ("kind", "subject", "hand", "n_items", "n_outliers", "path")


def publish_study(
    spark: SparkSession, source: str | DataFrame, folder: str, **options
) -> DataFrame:
    """Run the batch into ``folder``, chart its results under ``cohort``, and return the manifest.

    The ``manifest`` has one row per result set or report for each patient and hand, and one per
    metric chart. It is written last, from the stored results, so it lists only outputs that exist.
    ``options`` are passed to ``run_batch``; reports are always rendered.
    """
    output = run_batch(spark, source, folder, draw_reports=True, **options)
    results = materialize(output.located_results())
    report = build_cohort_report(results_to_patient_values(results)).write(
        f"{folder}/cohort"
    )
    chart_rows = report.draw(f"{folder}/cohort/charts").select(
        "chart", "metric_name", "hand", "n_attributes", "n_outliers", "path"
    )
    result_rows = (
        results.groupBy("output_name", "patient_id", "hand", "path")
        .count()
        .select("output_name", "patient_id", "hand", "count", F.lit(0), "path")
    )
    manifest = (
        result_rows.union(_report_manifest_rows(output))
        .union(chart_rows)
        .toDF(*_MANIFEST_COLUMNS)
    )
    return write_table(manifest, f"{folder}/manifest", "kind", "subject")


def _report_manifest_rows(output: BatchOutput) -> DataFrame:
    path_parts = (
        F.lit(f"{output.folder}/patients"),
        safe_folder_name("patient_id"),
        report_file_name("patient_id"),
    )
    cell_counts = output.report_cells().groupBy("patient_id").count()
    return cell_counts.select(
        F.lit("report"),
        "patient_id",
        F.lit("Right"),
        "count",
        F.lit(0),
        F.concat_ws("/", *path_parts),
    )
