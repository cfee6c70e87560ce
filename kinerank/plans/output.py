"""Read and write the batch output folder.

::

    results/run=<r>/bucket=<b>/        the three result sets, as CSV
    report_cells/run=<r>/bucket=<b>/   report cells, as CSV
    rejected/run=<r>/bucket=<b>/       rejected files and their rejection reasons, as CSV
    patients/<folder>/                 per-patient PDF report and optional CSV exports
    ledger/                            each patient's outcomes and output partition

Each wave of patients is a new run. The ledger records a run's target partitions before the write
and its row counts afterwards. As a result, rows from an overwritten or interrupted run can always be
found and replaced, each patient's results are committed atomically, and readers detect missing files.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinerank.catalog import complex_literal
from kinerank.functions import csv_text
from kinerank.functions.labels import HANDS
from kinerank.operators.files import INACCESSIBLE
from kinerank.operators.progress import get_pending_patients
from kinerank.operators.status import OUTCOME_SCHEMA
from kinerank.operators.views import REPORT_SCHEMA
from kinerank.reports.heatmaps import (
    NO_REPORT_MESSAGE,
    NOT_DRAWN_MESSAGE,
    draw_placeholder_page,
    report_file_name,
)
from kinerank.scratch import materialize_as_parquet
from kinerank.sources.folders import FolderTree, safe_folder_name
from kinerank.sources.ledger import Ledger
from kinerank.sources.partitioned import RUN_PARTITION_COLUMNS, RunTable
from kinerank.tasks import run_concurrently, get_shuffle_partitions

RESULT_SCHEMA = (
    "patient_id string, hand string, output_name string, attribute string, value double"
)

# File name templates for the per-patient exports.
RESULT_FILES = {
    "responsiveness_scores": "responsiveness_scores_{hand}.csv",
    "optimal_effect": "optimal_effect_vs_baseline_{hand}.csv",
    "baseline_values": "baseline_values_{hand}.csv",
}
REPORT_CELLS_FILE = "report_cells.csv"

_TABLE_SCHEMAS = {
    "results": RESULT_SCHEMA,
    "report_cells": REPORT_SCHEMA,
    "rejected": "patient_id string, file_name string, verdict string",
}


class Run(NamedTuple):
    """The run number and bucket count used to write one wave of patients."""

    number: int
    n_buckets: int

    def bucket(self) -> Column:
        """Return the patient's hash bucket, which matches their partition in a shuffle by patient."""
        return F.pmod(F.hash("patient_id"), F.lit(self.n_buckets))


class BatchOutput:
    """Writes and reads the results of batch runs under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.tree = FolderTree(spark, f"{folder}/patients")
        self.tables = {
            name: RunTable(spark, f"{folder}/{name}", schema)
            for name, schema in _TABLE_SCHEMAS.items()
        }
        self._outcome = StructType.fromDDL(OUTCOME_SCHEMA)[1:]
        counts_ddl = ", ".join(f"n_{name} bigint" for name in _TABLE_SCHEMAS)
        hands_ddl = f"hands array<{self._outcome.simpleString()}>"
        self.ledger = Ledger(
            spark,
            f"{folder}/ledger",
            f"bucket int, {hands_ddl}, {counts_ddl}, n_unopened bigint",
        )

    def processed(self) -> DataFrame:
        """Return ``patient_id`` and ``processed_at`` for patients with complete output.

        Patients with a file that could not be opened are excluded, so the next run retries them.
        """
        complete = self.ledger.processed().filter("coalesce(n_unopened, 0) = 0")
        return complete.select("patient_id", "processed_at")

    def damaged(self) -> DataFrame:
        """Return processed patients whose row counts differ from the ledger. Scans all tables."""
        mismatches = (
            self._counted(name, None).filter("n_found != n_rows")
            for name in self.tables
        )
        return reduce(
            DataFrame.union, (df.select("patient_id") for df in mismatches)
        ).distinct()

    def pending(
        self, patients: DataFrame, overwrite: bool = False, repair: bool = False
    ) -> DataFrame:
        """Filter already distinct ``patients`` to those pending, without shuffling the ledger."""
        processed = self.processed()
        if repair:
            processed = get_pending_patients(
                processed, self.ledger.aligned(self.damaged())
            )
        return get_pending_patients(self.ledger.aligned(patients), processed, overwrite)

    def adopt(self, processed: DataFrame) -> None:
        """Register externally processed patients in the ledger as ``already_processed``."""
        hands = [{"hand": hand, "status": "already_processed"} for hand in HANDS]
        entries = self.pending(processed).withColumn(
            "hands", complex_literal(hands, f"array<{self._outcome.simpleString()}>")
        )
        self.ledger.append(entries, self.ledger.next_run())

    def begin(self, patients: DataFrame) -> Run:
        """Start a run and log its target partitions. Patients stay pending until ``record``."""
        run = Run(self.ledger.next_run(), get_shuffle_partitions(self.spark))
        self.ledger.append(
            patients.select("patient_id", run.bucket().alias("bucket")), run.number
        )
        return run

    def withdraw(self, run: Run) -> DataFrame | None:
        """Delete the rows that previous runs wrote for this run's patients.

        This covers each patient's last committed run and any interrupted runs after it. Returns
        the affected patients, or None if there are none.
        """
        if run.number == 1:
            return None
        by_patient = Window.partitionBy("patient_id")
        last_committed = F.max(F.when(F.isnotnull("processed_at"), F.col("run"))).over(
            by_patient
        )
        entries = self.ledger.entries().withColumns(
            {
                "latest": F.max("run").over(by_patient),
                "finished": F.zeroifnull(last_committed),
            }
        )
        superseded = materialize_as_parquet(
            entries.filter(
                f"latest = {run.number} AND run >= finished AND run < latest"
            )
            .filter("bucket IS NOT NULL")
            .select("patient_id", *RUN_PARTITION_COLUMNS)
        )
        if superseded.isEmpty():
            return None
        patients = superseded.select("patient_id")
        partitions = materialize_as_parquet(
            superseded.select(*RUN_PARTITION_COLUMNS).distinct()
        )
        rewrites = (table.rewrite_without for table in self.tables.values())
        run_concurrently(
            self.spark, (partial(rewrite, patients, partitions) for rewrite in rewrites)
        )
        return patients.distinct()

    def write(
        self, run: Run, documents: Sequence[DataFrame], **table_dfs: DataFrame
    ) -> None:
        """Write ``results``, ``report_cells``, ``rejected`` and documents without committing."""
        jobs = [partial(self.write_documents, files) for files in documents]
        for name, table in self.tables.items():
            jobs.append(partial(table.add, table_dfs[name], run.number, run.bucket()))
        run_concurrently(self.spark, jobs)

    def write_documents(self, documents: DataFrame) -> None:
        """Write each row's ``content`` to ``file_name`` in the patient's folder."""
        self.tree.write_files(_with_folder_names(documents))

    def blank_documents(self, patients: DataFrame, reports_drawn: bool) -> None:
        """Replace these patients' existing documents with placeholder PDFs and header-only CSVs."""
        page = draw_placeholder_page(
            NO_REPORT_MESSAGE if reports_drawn else NOT_DRAWN_MESSAGE
        )
        placeholders = [
            F.struct(name.alias("file_name"), F.lit(content).alias("content"))
            for name, content in [
                (report_file_name("patient_id"), page),
                (F.lit(REPORT_CELLS_FILE), _csv_header(REPORT_SCHEMA).encode()),
                *(
                    (F.lit(name), _csv_header(RESULT_SCHEMA).encode())
                    for name in _result_file_names()
                ),
            ]
        ]
        replacements = patients.select("patient_id", F.inline(F.array(*placeholders)))
        self.tree.replace_files(_with_folder_names(replacements))

    def record(
        self, run: Run, outcomes: DataFrame, row_counts: DataFrame, rejected: DataFrame
    ) -> None:
        """Commit the run's rows and mark its patients as processed in the ledger.

        ``outcomes`` is ``Analysis.status`` and ``row_counts`` is ``Analysis.output_sizes``.
        """
        hands = F.sort_array(F.collect_list(F.struct(*self._outcome.names)))
        aggregates = (
            outcomes.groupBy("patient_id").agg(hands.alias("hands")),
            row_counts,
            rejected.groupBy("patient_id").agg(
                F.count("*").alias("n_rejected"),
                F.count_if(F.col("verdict") == INACCESSIBLE).alias("n_unopened"),
            ),
        )
        entries = reduce(
            lambda left, right: left.join(right, "patient_id", "left"), aggregates
        )
        commit_entries = entries.withColumns(
            {"processed_at": F.now(), "bucket": run.bucket()}
        )
        self.ledger.append(commit_entries, run.number)

    def outcomes(self) -> DataFrame:
        """Return the committed status, best setting and output location for each hand."""
        metadata_cols = (
            "processed_at",
            *RUN_PARTITION_COLUMNS,
            safe_folder_name("patient_id").alias("folder"),
        )
        return self.ledger.processed().select(
            "patient_id", F.inline("hands"), *metadata_cols
        )

    def results(
        self, patient_id: str | None = None, hand: str | None = None
    ) -> DataFrame:
        """Read the three result sets, optionally for one patient or hand. Fails on missing rows."""
        return self.located_results(patient_id, hand).drop("path")

    def located_results(
        self, patient_id: str | None = None, hand: str | None = None
    ) -> DataFrame:
        """Return ``results`` with the ``path`` of each row's partition folder."""
        df = self._recorded("results", patient_id)
        return df.filter(F.col("hand") == hand) if hand else df

    def report_cells(self, patient_id: str | None = None) -> DataFrame:
        """Read the report cells, optionally for one patient. Fails on missing cells."""
        return self._recorded("report_cells", patient_id).drop("path")

    def rejected(self, patient_id: str | None = None) -> DataFrame:
        """Read the rejected files with their ``verdict``, optionally for one patient."""
        return self._recorded("rejected", patient_id).drop("path")

    def _recorded(self, table_name: str, patient_id: str | None) -> DataFrame:
        """Read a table's committed rows and validate their counts against the ledger."""
        table = self.tables[table_name]
        counted = self._counted(table_name, patient_id).withColumn(
            "path", table.folder()
        )
        check = F.assert_true(
            F.expr("n_found = n_rows"), F.expr("'Rows lost from ' || path")
        )
        return counted.filter(check.isNull()).select(*table.columns, "path")

    def _counted(self, table_name: str, patient_id: str | None) -> DataFrame:
        """Return each patient's rows with actual (``n_found``) and expected (``n_rows``) counts.

        A patient whose rows are all missing gets a single row with null data columns.
        """
        df, entries = self._stored(table_name, patient_id)
        join_keys = ["patient_id", *RUN_PARTITION_COLUMNS]
        expected = entries.select(
            *join_keys, F.col(f"n_{table_name}").alias("n_rows")
        ).filter("n_rows > 0")
        joined = expected.join(
            df.withColumn("is_found", F.lit(True)), join_keys, "left"
        )
        return joined.withColumn(
            "n_found", F.count("is_found").over(Window.partitionBy(*join_keys))
        )

    def _stored(
        self, table_name: str, patient_id: str | None
    ) -> tuple[DataFrame, DataFrame]:
        """Return table rows and ledger entries. A single-patient lookup reads only one partition."""
        table = self.tables[table_name]
        entries = self.ledger.processed().filter("bucket IS NOT NULL")
        if patient_id is None:
            return table.read(), entries
        patient_filter = F.col("patient_id") == patient_id
        partition = entries.filter(patient_filter).select(
            *RUN_PARTITION_COLUMNS
        ).first() or (0, 0)
        return table.read_bucket(*partition).filter(patient_filter), entries.filter(
            patient_filter
        )


def build_export_files(results: DataFrame, report_cells: DataFrame) -> DataFrame:
    """Build per-patient CSV files from ``Analysis.results`` and ``Analysis.report``."""
    template = complex_literal(RESULT_FILES, "map<string, string>")[
        F.col("output_name")
    ]
    result_file = F.replace(template, F.lit("{hand}"), F.lower("hand"))
    return _build_csv_files(results, RESULT_SCHEMA, result_file).union(
        _build_csv_files(report_cells, REPORT_SCHEMA, F.lit(REPORT_CELLS_FILE))
    )


def _with_folder_names(df: DataFrame) -> DataFrame:
    return df.withColumn("patient_id", safe_folder_name("patient_id"))


def _result_file_names() -> list[str]:
    return [
        name.format(hand=hand.lower())
        for name in RESULT_FILES.values()
        for hand in HANDS
    ]


def _csv_header(schema: str) -> str:
    return ",".join(StructType.fromDDL(schema).names) + "\n"


def _build_csv_files(df: DataFrame, schema: str, file_name: Column) -> DataFrame:
    """Aggregate to one row per CSV file. Each holds at most the cells of one hand's two views."""
    records = F.sort_array(
        F.collect_list(csv_text.to_record(StructType.fromDDL(schema)))
    )
    text = F.concat(
        F.lit(_csv_header(schema)), F.array_join(records, "\n"), F.lit("\n")
    )
    by_file = df.groupBy("patient_id", file_name.alias("file_name"))
    return by_file.agg(text.cast("binary").alias("content"))
