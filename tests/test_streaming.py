"""Test that streaming jobs match batch results regardless of row order or restarts."""

import itertools
import shutil
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kinerank import Catalog
from kinerank.cli import main
from kinerank.sources.partitioned import BatchTable
from kinerank.sources.tables import SCHEMAS, Tables
from kinerank.streaming.rankings import LiveBestSettings
from kinerank.streaming.registry import STREAMS
from kinerank.streaming.replay import read_landing_stream
from kinerank.streaming.sessions import RecordingSessions
from kinerank.tasks import create_local_dataframe
from tests.awkward import CATALOG, START
from tests.helpers import assert_same_rows, run_sql_definition, collect_sorted_tuples


@pytest.mark.parametrize("name", STREAMS)
def test_matches_batch_result_with_out_of_order_rows_and_replay(
    spark, awkward_tables, tmp_path, name
):
    stream = STREAMS[name]
    landing_dir = tmp_path / "landing"
    source_table = pq.read_table(f"{awkward_tables}/{stream.source}.parquet")
    batch_row_indices = np.array_split(
        np.random.default_rng(0).permutation(len(source_table)), 3
    )
    landing_dir.mkdir()

    def ingest_batch(batch_index, stream_spec):
        pq.write_table(
            source_table.take(batch_row_indices[batch_index]),
            landing_dir / f"{batch_index}.parquet",
        )
        job = stream_spec.create(Tables(spark, awkward_tables), str(tmp_path / "job"))
        job.catch_up(
            read_landing_stream(spark, str(landing_dir), SCHEMAS[stream.source])
        )
        return job

    class FailAfterWriteJob(stream.job):
        def absorb(self, batch_df, batch_id):
            super().absorb(batch_df, batch_id)
            raise RuntimeError("stopped before the batch was checkpointed")

    ingest_batch(0, stream)
    with pytest.raises(StreamingQueryException, match="stopped before"):
        ingest_batch(1, stream._replace(job=FailAfterWriteJob))
    assert_same_rows(
        ingest_batch(2, stream).result(),
        run_sql_definition(awkward_tables, f"stream_{name}"),
    )


def test_cli_stream_command_processes_available_data(spark, awkward_tables, tmp_path):
    landing_dir, state_dir, output_dir = (
        tmp_path / name for name in ("landing", "state", "saved")
    )
    landing_dir.mkdir()
    shutil.copy(f"{awkward_tables}/trials_raw.parquet", landing_dir)
    command = [
        "stream",
        "daily_intake",
        landing_dir,
        awkward_tables,
        state_dir,
        "--save",
        output_dir,
    ]
    assert main([str(arg) for arg in command], spark) == 0
    assert_same_rows(
        pq.read_table(output_dir),
        run_sql_definition(awkward_tables, "stream_daily_intake"),
    )


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a function that runs a job on one patient's trials and returns its result.

    Each trial is a ``(file_name, value, hours)`` tuple.
    """
    upload_ids = itertools.count()
    landing_dir = str(tmp_path / "landing")

    def ingest_trials(job, *trials):
        rows = [
            (
                next(upload_ids),
                1,
                "p",
                file_name,
                "rate",
                value,
                START + timedelta(hours=hours),
                START,
            )
            for file_name, value, hours in trials
        ]
        create_local_dataframe(spark, rows, SCHEMAS["trials_raw"]).write.parquet(
            landing_dir, mode="append"
        )
        job.catch_up(read_landing_stream(spark, landing_dir, SCHEMAS["trials_raw"]))
        return job.result()

    return ingest_trials


def test_ranking_requires_baseline_and_can_be_retracted(spark, tmp_path, feed):
    job = LiveBestSettings(spark, str(tmp_path / "job"))
    assert feed(job, ("dbson_pr1_left", "2", 0), ("dbson_pr2_left", "4", 0)).isEmpty()
    assert collect_sorted_tuples(feed(job, ("left", "1", 0))) == [
        ("p", "Left", "Med Off - DBS On - pr2", 3, 2)
    ]
    assert feed(job, ("dbson_pr2_left", "0", 0)).isEmpty()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_job_rejects_resume_with_different_catalog(spark, tmp_path):
    for _ in range(2):
        LiveBestSettings(spark, str(tmp_path), Catalog(CATALOG))
    with pytest.raises(ValueError, match="another catalog"):
        LiveBestSettings(spark, str(tmp_path), Catalog(CATALOG[::-1]))


def test_job_without_checkpoint_cannot_overwrite_existing_tables(spark, tmp_path, feed):
    feed(RecordingSessions(spark, str(tmp_path / "job")), ("a", "1", 0))
    shutil.copytree(tmp_path / "job" / "tables", tmp_path / "copy" / "tables")
    with pytest.raises(ValueError, match="no checkpoint"):
        feed(RecordingSessions(spark, str(tmp_path / "copy")), ("a", "1", 9))


def test_sessions_merge_across_table_partitions(spark, tmp_path, feed, monkeypatch):
    monkeypatch.setattr("kinerank.streaming.sessions.SLOTS_PER_PERIOD", 2)
    job = RecordingSessions(spark, str(tmp_path / "job"))
    trials = [(f"trial {hours}", "1", hours) for hours in range(0, 22, 2)]
    assert collect_sorted_tuples(feed(job, *trials[:6], *trials[7:]), "n_trials") == [
        (4,),
        (6,),
    ]
    assert collect_sorted_tuples(feed(job, trials[6]), "n_trials") == [(11,)]


@pytest.mark.parametrize("kind", [RecordingSessions, LiveBestSettings])
def test_batch_without_valid_rows_produces_no_output(spark, tmp_path, kind):
    landing_dir = str(tmp_path / "landing")
    job = kind(spark, str(tmp_path / "job"))
    row = (1, 1, "p", "no hand", "rate", "1", None, START)
    create_local_dataframe(spark, [row], SCHEMAS["trials_raw"]).write.parquet(
        landing_dir
    )
    job.catch_up(read_landing_stream(spark, landing_dir, SCHEMAS["trials_raw"]))
    assert job.result().isEmpty()


def test_late_trial_merges_two_sessions(spark, tmp_path, feed):
    job = RecordingSessions(spark, str(tmp_path / "job"))
    metric_columns = ("n_trials", "n_conditions", "has_baseline")
    unmerged_df = feed(job, ("a", "1", 0), ("dbson", "1", 4), ("dbson", "1", 6.0001))
    assert collect_sorted_tuples(unmerged_df, *metric_columns) == [
        (1, 1, False),
        (1, 1, False),
        (1, 1, True),
    ]
    assert collect_sorted_tuples(feed(job, ("a", "1", 2)), *metric_columns) == [
        (1, 1, False),
        (2, 2, True),
    ]


def count_scanned_rows(df) -> int:
    """Execute the DataFrame's plan and return the total rows output by its file scans."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    leaves = plan.collectLeaves()
    row_metrics = (
        leaves.apply(i).metrics().get("numOutputRows") for i in range(leaves.size())
    )
    return sum(metric.get().value() for metric in row_metrics if metric.isDefined())


@pytest.mark.parametrize("name", [name for name in STREAMS if name != "ingest_files"])
def test_late_upload_does_not_scan_full_history(
    spark, awkward_tables, tmp_path, configure, monkeypatch, name
):
    n_history_rows = 20_000
    landing_dir = str(tmp_path / "landing")
    job = STREAMS[name].create(Tables(spark, awkward_tables), str(tmp_path / "job"))

    def ingest_batch(ids_df):
        ids_df.selectExpr(
            "id DIV 100 AS upload_id",
            "int(id % 100) AS line_no",
            "concat('p', id DIV 100 % 50) AS patient_id",
            "concat('dbson_left_pr', id DIV 100) AS file_name",
            "'rate' AS attribute_raw",
            "'1' AS value_raw",
            f"timestamp_seconds(2e9 + id % {n_history_rows} * 30000) AS recorded_at",
            "timestamp_seconds(2e9 + id * 30000) AS arrived_at",
        ).write.parquet(landing_dir, mode="append")
        query = job.start(
            read_landing_stream(spark, landing_dir, SCHEMAS["trials_raw"]),
            availableNow=True,
        )
        query.awaitTermination()
        return query.lastProgress

    def scan_spy(table, folders):
        scanned_dfs.append(original_scan(table, folders))
        return scanned_dfs[-1]

    ingest_batch(spark.range(n_history_rows))
    original_scan, scanned_dfs = BatchTable._scan, []
    monkeypatch.setattr(BatchTable, "_scan", scan_spy)
    progress = ingest_batch(spark.range(n_history_rows, n_history_rows + 1))
    configure({"spark.sql.adaptive.enabled": "false"})
    assert sum(operator.numRowsUpdated for operator in progress.stateOperators) <= 2
    assert all(count_scanned_rows(df) <= n_history_rows / 4 for df in scanned_dfs)


def test_batch_writes_only_updated_settings_to_typed_hand_state(spark, tmp_path, feed):
    job = LiveBestSettings(spark, str(tmp_path / "job"))
    feed(
        job,
        ("left", "0", 0),
        *((f"dbson_pr{n}_left", str(n), 0) for n in range(1, 300)),
    )
    best_df = feed(job, ("dbson_pr7_left", "993", 0))
    assert collect_sorted_tuples(best_df) == [
        ("p", "Left", "Med Off - DBS On - pr7", 500, 299)
    ]
    checkpoint_dir = tmp_path / "job" / "checkpoint"
    state_df = spark.read.load(
        str(checkpoint_dir), "statestore", operatorId=0, stateVarName="entries"
    )
    entries_df = state_df.selectExpr(
        "user_map_key.condition", "array_max(user_map_value.means) AS mean"
    )
    assert entries_df.count() == 300
    assert collect_sorted_tuples(entries_df.filter("mean >= 300")) == [
        ("Med Off - DBS On - pr7", 500)
    ]
    first_changelog_size, second_changelog_size = (
        max(
            log.stat().st_size
            for log in checkpoint_dir.glob(f"state/0/*/{version}.changelog")
        )
        for version in (1, 2)
    )
    assert second_changelog_size < first_changelog_size / 10
