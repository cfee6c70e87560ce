"""Streaming jobs, backfilled from the stored tables in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinerank.queries.inputs import QueryInputs
from kinerank.streaming.registry import STREAMS, StreamSpec
from kinerank.streaming.replay import replay


def stream_ingest_files(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Ingest incoming files into the measurement and quarantine tables."""
    return _backfill(STREAMS["ingest_files"], QueryInputs(spark, tables), out)


def stream_trial_means(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Incrementally update the trial means, deduplicating redelivered rows."""
    return _backfill(STREAMS["trial_means"], QueryInputs(spark, tables), out)


def stream_best_setting(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Incrementally update each hand's best setting."""
    return _backfill(STREAMS["best_setting"], QueryInputs(spark, tables), out)


def stream_ranking_readiness(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Track when each hand has a baseline and two other settings."""
    return _backfill(STREAMS["ranking_readiness"], QueryInputs(spark, tables), out)


def stream_late_files(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Emit an alert for each upload that arrives after its patient was processed."""
    return _backfill(STREAMS["late_files"], QueryInputs(spark, tables), out)


def stream_recording_sessions(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Group each patient's trials into sessions, merging sessions bridged by a late trial."""
    return _backfill(STREAMS["recording_sessions"], QueryInputs(spark, tables), out)


def stream_daily_intake(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Count total, late and invalid incoming rows per site and day."""
    return _backfill(STREAMS["daily_intake"], QueryInputs(spark, tables), out)


def _backfill(stream: StreamSpec, inputs: QueryInputs, out: str | None) -> DataFrame:
    return replay(
        inputs[stream.source], stream.create(inputs, inputs.output_folder(out))
    )
