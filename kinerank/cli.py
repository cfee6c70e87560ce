"""Rank deep brain stimulation settings from hand-movement trials."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinerank.catalog import STANDARD_CATALOG, Catalog
from kinerank.functions.labels import DEFAULT_BASELINE
from kinerank.operators import files
from kinerank.operators.baselines import available_conditions
from kinerank.operators.scoring import DEFAULT_SHRINKAGE
from kinerank.plans.analysis import MATRICES, analyze_measurements
from kinerank.plans.batch import NoPatientsError, run_batch
from kinerank.plans.cohort_report import build_cohort_report, results_to_patient_values
from kinerank.plans.export import FORMATS, export_matrices
from kinerank.plans.ingest import ingest_folders, read_validated_files
from kinerank.plans.output import BatchOutput
from kinerank.plans.study import publish_study
from kinerank.queries import QUERIES
from kinerank.scratch import materialize
from kinerank.session import get_default_session
from kinerank.sources.folders import FolderTree
from kinerank.sources.tables import SCHEMAS, Tables, read_baseline_choices
from kinerank.streaming.registry import STREAMS
from kinerank.streaming.replay import read_landing_stream

_PREVIEW_ROWS = 40


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.command(spark or get_default_session(), options)
    except (NoPatientsError, argparse.ArgumentTypeError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run_batch(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.adopt:
        processed_df = FolderTree(spark, options.adopt).patients()
        BatchOutput(spark, options.output).adopt(
            processed_df.withColumn("processed_at", F.now())
        )
    output = run_batch(
        spark,
        _resolve_input(spark, options),
        options.output,
        options.baseline,
        options.overwrite,
        repair=options.repair,
        overrides=options.choices and read_baseline_choices(spark, options.choices),
        shrinkage=options.shrinkage,
        catalog=_load_catalog(spark, options),
        draw_reports=options.pdf,
        export_files=options.export,
        n_waves=options.waves,
    )
    print("Hands by outcome:")
    output.outcomes().groupBy("status").count().orderBy("status").show(truncate=False)
    print(f"Rejected files, all listed in {output.tables['rejected'].path}:")
    _preview(output.rejected())


def _run_publish(spark: SparkSession, options: argparse.Namespace) -> None:
    catalog = _load_catalog(spark, options)
    manifest = publish_study(
        spark, _resolve_input(spark, options), options.output, catalog=catalog
    )
    print(
        f"Published {manifest.count()} items, all listed in {options.output}/manifest."
    )


def _run_conditions(spark: SparkSession, options: argparse.Namespace) -> None:
    tree = FolderTree(spark, options.data)
    patients = tree.patients()
    if options.patient:
        patients = patients.filter(F.col("patient_id").isin(options.patient))
    _save_or_preview(
        available_conditions(files.read_trials(read_validated_files(tree, patients))),
        options,
    )


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    tree = FolderTree(spark, options.data)
    measurements, quarantine = ingest_folders(
        tree, options.output, _load_catalog(spark, options)
    )
    print(
        f"Loaded {measurements.count()} measurements; set {quarantine.count()} files aside."
    )


def _run_cohort(spark: SparkSession, options: argparse.Namespace) -> None:
    patient_values = results_to_patient_values(
        BatchOutput(spark, options.output).results()
    )
    charts = (
        build_cohort_report(patient_values)
        .write(options.report)
        .draw(f"{options.report}/charts")
    )
    print(f"Drew {charts.count()} charts.")


def _run_matrices(spark: SparkSession, options: argparse.Namespace) -> None:
    measurements = spark.read.parquet(options.measurements)
    analysis = analyze_measurements(
        measurements, _load_catalog(spark, options), baseline=options.baseline
    )
    matrix_names = options.value or list(MATRICES)
    export_matrices(
        analysis, options.output, matrix_names, options.attribute, options.format
    )
    print(f"Wrote {', '.join(matrix_names)} to {options.output}.")


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    stream = STREAMS[options.name]
    job = stream.create(Tables(spark, options.tables), options.state)
    stream_df = read_landing_stream(spark, options.landing, SCHEMAS[stream.source])
    if options.every:
        job.start(stream_df, processingTime=options.every).awaitTermination()
    else:
        job.catch_up(stream_df)
    _save_or_preview(job.result(), options)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = QUERIES[options.name]
    writes_files = "out" in inspect.signature(query).parameters
    if options.out and not writes_files:
        raise argparse.ArgumentTypeError(
            f"{options.name} writes nothing itself; use --save."
        )
    if writes_files and not options.out:
        raise argparse.ArgumentTypeError(
            f"{options.name} writes files; say where with --out."
        )
    _save_or_preview(
        query(spark, options.tables, **({"out": options.out} if writes_files else {})),
        options,
    )


def _resolve_input(spark: SparkSession, options: argparse.Namespace) -> str | DataFrame:
    is_parquet = options.data.rstrip("/").endswith(".parquet")
    return spark.read.parquet(options.data) if is_parquet else options.data


def _load_catalog(spark: SparkSession, options: argparse.Namespace) -> Catalog:
    if options.catalog is None:
        return STANDARD_CATALOG
    return Catalog.from_table(spark.read.parquet(options.catalog))


def _save_or_preview(df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        _preview(df)


def _preview(df: DataFrame) -> None:
    materialized_df = materialize(df)
    materialized_df.orderBy(*materialized_df.columns).show(
        _PREVIEW_ROWS, truncate=False
    )
    print(f"{materialized_df.count()} rows in all.")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kinerank", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    data_help = "a folder with one subfolder of CSV trials per patient"

    batch = subparsers.add_parser(
        "batch", help="analyse pending patients into their output folders"
    )
    batch.set_defaults(command=_run_batch)
    batch.add_argument("data", help=f"{data_help}, or a table of files named *.parquet")
    batch.add_argument("output", help="the output folder")
    batch.add_argument(
        "--baseline", default=DEFAULT_BASELINE, help="default: %(default)s"
    )
    batch.add_argument(
        "--choices", help="per-patient baselines and skips, as CSV or Parquet"
    )
    batch.add_argument(
        "--overwrite", action="store_true", help="process processed patients again"
    )
    batch.add_argument(
        "--repair", action="store_true", help="redo patients whose rows were lost"
    )
    batch.add_argument(
        "--adopt", help="count the patients with a folder in here as processed"
    )
    batch.add_argument(
        "--shrinkage", type=float, default=DEFAULT_SHRINKAGE, help="from 0 to 1"
    )
    batch.add_argument(
        "--waves", type=int, default=1, help="record progress this many times"
    )
    batch.add_argument(
        "--no-pdf", dest="pdf", action="store_false", help="draw no reports"
    )
    batch.add_argument(
        "--export", action="store_true", help="copy results to patients' folders"
    )

    publish = subparsers.add_parser(
        "publish", help="run the batch, chart the cohort and list it all"
    )
    publish.set_defaults(command=_run_publish)
    publish.add_argument(
        "data", help=f"{data_help}, or a table of files named *.parquet"
    )
    publish.add_argument("output", help="a new folder for the study")

    conditions = subparsers.add_parser(
        "conditions", help="list each patient's possible baselines"
    )
    conditions.set_defaults(command=_run_conditions)
    conditions.add_argument("data", help=data_help)
    conditions.add_argument(
        "--patient", action="append", help="only this patient; can be repeated"
    )

    ingest = subparsers.add_parser(
        "ingest", help="load the CSV trials into one Parquet table"
    )
    ingest.set_defaults(command=_run_ingest)
    ingest.add_argument("data", help=data_help)
    ingest.add_argument(
        "output", help="a new folder for the measurements and the quarantine"
    )

    cohort = subparsers.add_parser(
        "cohort", help="summarise and chart a batch's results"
    )
    cohort.set_defaults(command=_run_cohort)
    cohort.add_argument("output", help="the batch's output folder")
    cohort.add_argument(
        "report", help="a new folder for the statistics, outliers and charts"
    )

    matrices = subparsers.add_parser(
        "matrices", help="export results with a column per attribute"
    )
    matrices.set_defaults(command=_run_matrices)
    matrices.add_argument(
        "measurements", help="a measurement table, as ingest writes it"
    )
    matrices.add_argument("output", help="a new folder for the matrices")
    matrices.add_argument(
        "--value", action="append", choices=MATRICES, help="default: all"
    )
    matrices.add_argument(
        "--attribute", action="append", help="the columns in order; default: all"
    )
    matrices.add_argument("--format", choices=FORMATS, default="csv")
    matrices.add_argument(
        "--baseline", default=DEFAULT_BASELINE, help="default: %(default)s"
    )

    stream = subparsers.add_parser(
        "stream", help="keep a table current from a landing folder"
    )
    stream.set_defaults(command=_run_stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "landing", help="the folder in which Parquet files of trials land"
    )
    stream.add_argument("tables", help="the folder of the tables that the job looks up")
    stream.add_argument(
        "state", help="the folder for the job's checkpoint and its own tables"
    )
    stream.add_argument(
        "--every", help="keep running, with a batch this often, as in '1 minute'"
    )

    query = subparsers.add_parser(
        "query",
        help="run a ready-made query over a folder of tables",
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.set_defaults(command=_run_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    query.add_argument("tables", help="the folder that holds <table>.parquet")
    query.add_argument("--out", help="the folder for what the query writes itself")

    for subparser in (batch, publish, ingest, matrices):
        subparser.add_argument(
            "--catalog", help="a Parquet table of the known attributes"
        )
    for subparser in (conditions, stream, query):
        subparser.add_argument(
            "--save", help="write all rows here as Parquet, in place of a preview"
        )
    return parser
