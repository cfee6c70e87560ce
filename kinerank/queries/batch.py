"""Batch queries that write and refresh results and reports."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinerank.functions.labels import MEDICATION_ALONE
from kinerank.keys import UNIT_KEY
from kinerank.plans import export, study
from kinerank.plans.batch import Batch
from kinerank.plans.output import BatchOutput
from kinerank.plans.refresh import BestSettingStore
from kinerank.queries.inputs import QueryInputs
from kinerank.reports.heatmaps import draw_patient_reports
from kinerank.scratch import materialize
from kinerank.sources.tables import write_table


def run_batch(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Process every patient's files and read back the three result sets."""
    batch = _create_batch(QueryInputs(spark, tables), out)
    batch.run()
    return batch.output.results()


def run_batch_resume(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Interrupt and resume a batch of pending patients, and return each hand's outcome."""
    inputs = QueryInputs(spark, tables)
    batch = _create_batch(inputs, out, n_waves=2)
    processed = inputs["processed_patients"].join(
        batch.patients(), "patient_id", "left_semi"
    )
    batch.output.adopt(processed)
    # Simulate an interruption after the first wave, then rerun until no patients are pending.
    for wave in batch.take_in().waves[:1]:
        batch.process(wave)
    while batch.run().n_patients:
        continue
    return batch.output.outcomes().select(*UNIT_KEY, "status", "condition", "score")


def run_batch_overwrite(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Run the batch, overwrite it using the medication-only baseline, and return the results."""
    batch = _create_batch(QueryInputs(spark, tables), out)
    batch.run()
    replace(batch, baseline=MEDICATION_ALONE, overwrite=True).run()
    return batch.output.results()


def run_batch_chosen_baselines(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Run the batch with the clinicians' baseline overrides and return each hand's outcome."""
    inputs = QueryInputs(spark, tables)
    batch = _create_batch(inputs, out, overrides=inputs["baseline_overrides"])
    batch.run()
    return batch.output.outcomes().select(
        *UNIT_KEY, "baseline", "status", "condition", "score"
    )


def publish_study(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Write patient results, patient reports and cohort charts, and return the manifest."""
    inputs = QueryInputs(spark, tables)
    folder = inputs.output_folder(out)
    return study.publish_study(
        spark, inputs["trial_files"], folder, catalog=inputs.catalog
    )


def export_matrices(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Write the main results as wide tables over all attributes, and return their cells."""
    inputs = QueryInputs(spark, tables)
    return export.export_matrices(inputs.analysis(), inputs.output_folder(out)).cells()


def refresh_stale_results(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Backfill best settings as of previous runs, refresh stale ones, and return the changes."""
    inputs = QueryInputs(spark, tables)
    store = BestSettingStore(spark, inputs.output_folder(out), inputs.catalog)
    store.restore(inputs["trials_raw"], inputs["processed_patients"])
    return store.refresh(inputs["trials_raw"])


def patient_report(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Write and return both heatmaps of each patient's right hand, under the chosen baseline."""
    inputs = QueryInputs(spark, tables)
    cells = inputs.chosen_analysis("Right").report()
    return write_table(cells, f"{inputs.output_folder(out)}/report_cells", "patient_id")


def render_patient_reports(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Render each patient's two heatmaps to a PDF in their output folder, and list the reports."""
    inputs = QueryInputs(spark, tables)
    units = inputs.chosen_analysis("Right").units
    reports = materialize(draw_patient_reports(units, inputs.catalog))
    BatchOutput(spark, inputs.output_folder(out)).write_documents(reports)
    return reports.withColumn("n_bytes", F.length("content")).drop("content")


def _create_batch(inputs: QueryInputs, out: str | None, **options) -> Batch:
    output = BatchOutput(inputs.spark, inputs.output_folder(out))
    return Batch(inputs["trial_files"], output, catalog=inputs.catalog, **options)
