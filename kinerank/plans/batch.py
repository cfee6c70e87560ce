"""Batch job that processes each pending patient's trial files and writes their output."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kinerank.catalog import STANDARD_CATALOG, Catalog
from kinerank.functions.labels import DEFAULT_BASELINE
from kinerank.keys import SETTING_KEY, TRIAL_KEY
from kinerank.operators import files
from kinerank.operators.measurements import label_settings
from kinerank.operators.scoring import DEFAULT_SHRINKAGE
from kinerank.operators.skew import skew_safe_join
from kinerank.operators.tallies import merge_aggregates
from kinerank.plans.analysis import Analysis
from kinerank.plans.ingest import read_validated_files
from kinerank.plans.output import BatchOutput, build_export_files
from kinerank.reports.heatmaps import draw_patient_reports
from kinerank.scratch import materialize_as_parquet, scratch_scope
from kinerank.sources.folders import FolderTree

# Number of hash buckets used to filter the scan to pending patients. This keeps the lookup
# small enough to broadcast regardless of the number of patients.
_HASH_VALUES = 2**20

_log = logging.getLogger(__name__)


class NoPatientsError(ValueError):
    """The input holds no patient folder, which is most likely a wrong path."""


class Wave(NamedTuple):
    """A group of patients processed and committed together, with their per-file aggregates."""

    size: int
    patients: DataFrame
    tallied: DataFrame


class RunPlan(NamedTuple):
    """The ``waves`` to process and their trial file counts by validation verdict."""

    waves: list[Wave]
    n_files: dict[str, int]


class RunReport(NamedTuple):
    """The number of patients processed and their trial file counts by validation verdict."""

    n_patients: int
    n_files: dict[str, int]


def run_batch(
    spark: SparkSession,
    data: str | DataFrame,
    output_folder: str,
    baseline: str = DEFAULT_BASELINE,
    overwrite: bool = False,
    **options,
) -> BatchOutput:
    """Process a data folder or a table of files; ``options`` are the other fields of ``Batch``."""
    source = data if isinstance(data, DataFrame) else FolderTree(spark, data)
    output = BatchOutput(spark, output_folder)
    Batch(source, output, baseline, overwrite, **options).run()
    return output


@dataclass(frozen=True)
class Batch:
    """A single batch run over the patients in ``source``.

    Files are parsed once, in the tasks that read them, and only their validation verdicts and
    aggregates are kept. A patient is marked as processed, regardless of outcome, only after all
    their output is written, so a run interrupted at any point is safe to restart.

    Attributes:
        source: Patient folders, or a table of ``patient_id``, ``file_name`` and ``csv_text``.
        output: The destination for the results.
        baseline: The label of the condition that the others are compared with.
        overwrite: Whether to reprocess patients that were already processed.
        repair: Whether to reprocess patients whose rows were lost from the output tables.
        overrides: A log of clinician overrides that change a baseline or skip a patient.
        shrinkage: Ranges from 0 (weight by responsiveness only) to 1 (equal weights).
        catalog: The known attributes.
        draw_reports: Whether to render a PDF report for each patient.
        export_files: Whether to also export each patient's results to their own folder.
        n_waves: Number of waves to split patients into; an interruption loses at most one wave.
    """

    source: FolderTree | DataFrame
    output: BatchOutput
    baseline: str = DEFAULT_BASELINE
    overwrite: bool = False
    repair: bool = False
    overrides: DataFrame | None = None
    shrinkage: float = DEFAULT_SHRINKAGE
    catalog: Catalog = STANDARD_CATALOG
    draw_reports: bool = True
    export_files: bool = False
    n_waves: int = 1

    def run(self) -> RunReport:
        """Process all pending patients and return the patient count and file counts by verdict."""
        with scratch_scope(self.output.spark):
            waves, n_files = self.take_in()
            for wave in waves:
                self.process(wave)
        return RunReport(sum(wave.size for wave in waves), n_files)

    def take_in(self) -> RunPlan:
        """Find the pending patients and parse their files without writing any output."""
        patients = self.patients()
        size_metrics = Observation()
        verdict_metrics = Observation()
        pending = self.output.pending(patients, self.overwrite, self.repair)
        bucketed = pending.withColumn("wave", _patient_hash(self.n_waves))
        count_exprs = (
            F.count_if(bucketed.wave == n).alias(f"wave {n}")
            for n in range(self.n_waves)
        )
        pending = materialize_as_parquet(bucketed.observe(size_metrics, *count_exprs))
        if not any(size_metrics.get.values()):
            if patients.isEmpty():
                raise NoPatientsError("There is no patient folder in the input.")
            return RunPlan([], {})
        aggregates = files.aggregate_files(self._validated(pending), self.catalog)
        pending_aggregates = skew_safe_join(aggregates, pending, ["patient_id"])
        aggregates = materialize_as_parquet(
            files.observe_verdicts(pending_aggregates, verdict_metrics), "wave"
        )
        n_files = {
            verdict: count for verdict, count in verdict_metrics.get.items() if count
        }
        _log.info("Files by verdict: %s.", n_files)
        waves = [
            Wave(
                size,
                *(df.filter(df.wave == n).drop("wave") for df in (pending, aggregates)),
            )
            for n, size in enumerate(size_metrics.get.values())
            if size
        ]
        return RunPlan(waves, n_files)

    def process(self, wave: Wave) -> None:
        """Analyse a wave, replace its patients' existing output and mark them as processed."""
        trial_aggregates = label_settings(wave.tallied.filter("first_line IS NOT NULL"))
        analysis = Analysis(
            merge_aggregates(trial_aggregates, SETTING_KEY, self.catalog),
            self.catalog,
            baseline=self.baseline,
            overrides=self.overrides,
            shrinkage=self.shrinkage,
        ).with_stored_units()
        output = self.output
        rejected = files.rejected(wave.tallied)
        run = output.begin(wave.patients)
        # Even a pending patient may have output left over from an interrupted run.
        if (existing_patients := output.withdraw(run)) is not None:
            output.blank_documents(existing_patients, self.draw_reports)
        results = analysis.results
        cells = analysis.report()
        documents = []
        if self.draw_reports:
            documents.append(draw_patient_reports(analysis.units, self.catalog))
        if self.export_files:
            documents.append(build_export_files(results, cells))
        output.write(
            run, documents, results=results, report_cells=cells, rejected=rejected
        )
        output.record(
            run, analysis.status(wave.patients), analysis.output_sizes(), rejected
        )
        _log.info("Processed %d patients as run %d.", wave.size, run.number)

    def patients(self) -> DataFrame:
        """Return all patients in the source, including those already processed."""
        if isinstance(self.source, FolderTree):
            return self.source.patients()
        return self.source.select("patient_id").distinct()

    def _validated(self, pending: DataFrame) -> DataFrame:
        """Read and validate the pending patients' files.

        With a table source, hash collisions may also include files from other patients.
        """
        if isinstance(self.source, FolderTree):
            return read_validated_files(self.source, pending)
        hash_bucket = _patient_hash(_HASH_VALUES).alias("hashed")
        pending_buckets = F.broadcast(pending.select(hash_bucket).distinct())
        trial_files = self.source.select(*TRIAL_KEY, "csv_text", hash_bucket).join(
            pending_buckets, "hashed", "left_semi"
        )
        return files.validate_trials(trial_files.drop("hashed"))


def _patient_hash(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("patient_id"), F.lit(n_buckets))
