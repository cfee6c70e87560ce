"""Tests for partitioned tables, the ledger, scratch storage and the stores built on them."""

from datetime import datetime
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from kinerank.plans.output import BatchOutput
from kinerank.plans.refresh import BestSettingStore
from kinerank.plans.trial_store import TrialStore
from kinerank.scratch import materialize_as_parquet, scratch_scope
from kinerank.sources.ledger import Ledger
from kinerank.sources.partitioned import BatchTable, PeriodTable, RunTable
from kinerank.sources.tables import Tables
from kinerank.tasks import create_local_dataframe
from tests.helpers import (
    assert_same_rows,
    run_sql_definition,
    get_scan_ancestors,
    collect_sorted_tuples,
)

SCHEMA = "name string, number int"
PATIENT_SCHEMA = "patient_id string, number int"
LOCATION_SCHEMA = "run bigint, bucket int"
NOON = datetime(2025, 1, 1, 12)


@pytest.fixture
def table(spark, tmp_path):
    return BatchTable(spark, str(tmp_path / "table [1]"), SCHEMA, ["name"])


@pytest.fixture
def rows(spark):
    return lambda *records, schema=SCHEMA: create_local_dataframe(
        spark, records, schema
    )


def stop(*args, **kwargs):
    raise KeyboardInterrupt


def corrupt_data_files(directory: Path) -> None:
    """Overwrite every data file with unreadable bytes. The corruption is synthetic, for tests only."""
    for file in directory.rglob("part-*"):
        file.write_bytes(b'"\n\x00' * 9)


def test_read_returns_all_rows_from_latest_batch_per_key(table, rows):
    assert (collect_sorted_tuples(table.read()), table.next_batch()) == ([], 0)
    table.write(rows(("a", 1), ("a", 2), ("b", 3), (None, 4)), 0)
    snapshot_df = table.read()
    table.write(rows(("a", 5), ("d", 6), (None, 9)), 1)
    table.write(rows(), 2)
    table.write(rows(("d", 7), ("d", 8)), 10)
    assert collect_sorted_tuples(table.read()) == [
        ("a", 5),
        ("b", 3),
        ("d", 7),
        ("d", 8),
        (None, 9),
    ]
    assert collect_sorted_tuples(snapshot_df) == [
        ("a", 1),
        ("a", 2),
        ("b", 3),
        (None, 4),
    ]
    assert table.next_batch() == 11


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.write(rows(("a", 1)), 0)
    fail_last_task_expr = "int(IF(id = 7, raise_error('stopped'), id)) AS number"
    for batch_id in (0, 1):
        with pytest.raises(Exception, match="stopped"):
            table.write(
                spark.range(0, 8, 1, 8).selectExpr("'a' AS name", fail_last_task_expr),
                batch_id,
            )
    table.write(rows(("c", 3)), table.next_batch())
    assert collect_sorted_tuples(table.history()) == [("a", 1, 0), ("c", 3, 1)]


@pytest.mark.parametrize("key", [[], ["name"]], ids=["appends", "upserts"])
def test_replayed_batch_overwrites_previous_attempt(spark, tmp_path, rows, key):
    table = BatchTable(spark, str(tmp_path), SCHEMA, key)
    (tmp_path / "_notes.txt").write_text("kept")
    for batch_id in range(5):
        table.write(rows(("lost", batch_id)), batch_id)
        table.write(rows(("ab"[batch_id % 2], batch_id)), batch_id)
    all_rows = [("a", 0), ("a", 2), ("a", 4), ("b", 1), ("b", 3)]
    assert collect_sorted_tuples(table.read()) == (
        [("a", 4), ("b", 3)] if key else all_rows
    )
    assert (tmp_path / "_notes.txt").read_text() == "kept"


def test_read_periods_prunes_other_partitions(spark, tmp_path, rows):
    schema = f"{SCHEMA}, period bigint"
    table = PeriodTable(spark, str(tmp_path), schema, ["number"])
    table.write(rows(("a", 1, -1), ("b", 2, 0), ("far", 3, 99), schema=schema), 0)
    table.write(rows(("c", 2, 0), schema=schema), 1)
    corrupt_data_files(tmp_path / "period=99")
    assert collect_sorted_tuples(table.read_periods([-1, 0, 1])) == [
        ("a", 1, -1),
        ("c", 2, 0),
    ]
    assert collect_sorted_tuples(table.read_periods([])) == []


def test_reads_many_runs_in_single_scan(spark, tmp_path):
    for run in range(1, 101):
        (tmp_path / f"run={run}/bucket=0").mkdir(parents=True)
        (tmp_path / f"run={run}/bucket=0/part-0.csv").write_text(
            f"patient_id,number\n00{run},1\n"
        )
    df = RunTable(spark, str(tmp_path), PATIENT_SCHEMA).read()
    assert collect_sorted_tuples(df, "run", "patient_id") == [
        (run, f"00{run}") for run in range(1, 101)
    ]
    assert len(get_scan_ancestors(df)) == 1


def test_rewrite_reads_and_overwrites_only_target_partitions(spark, tmp_path, rows):
    table = RunTable(spark, str(tmp_path), PATIENT_SCHEMA)
    table.add(
        rows(("a", 0), ("b", 0), ("c", 1), schema=PATIENT_SCHEMA), 1, F.col("number")
    )
    table.add(rows(("d", 0), ("e", 1), schema=PATIENT_SCHEMA), 2, F.col("number"))
    other_partitions = [tmp_path / "run=1/bucket=1", tmp_path / "run=2/bucket=0"]
    for directory in other_partitions:
        corrupt_data_files(directory)
    files_before = [sorted(directory.iterdir()) for directory in other_partitions]
    to_delete_df = rows(("a", 0), ("e", 0), schema=PATIENT_SCHEMA)
    table.rewrite_without(
        to_delete_df,
        materialize_as_parquet(rows((1, 0), (2, 1), schema=LOCATION_SCHEMA)),
    )
    assert collect_sorted_tuples(table.read_bucket(1, 0)) == [("b", 0, 1, 0)]
    [empty_csv] = (tmp_path / "run=2/bucket=1").glob("*.csv")
    assert empty_csv.read_text() == "patient_id,number\n"
    assert [
        sorted(directory.iterdir()) for directory in other_partitions
    ] == files_before


def test_ledger_uses_latest_entry_per_patient(spark, tmp_path, rows, configure):
    def create_entries_df(*records):
        return rows(
            *records, schema="patient_id string, processed_at timestamp, number int"
        )

    ledger = Ledger(spark, str(tmp_path / "it's 100% [new]"), "number int")
    assert (ledger.next_run(), collect_sorted_tuples(ledger.processed())) == (1, [])
    assert not list(tmp_path.iterdir())
    ledger.append(
        create_entries_df(("001", NOON, 1), ("1", NOON, 2), ("begun", NOON, 3)), 1
    )
    configure({"spark.sql.shuffle.partitions": "3"})
    ledger.append(create_entries_df(("1", None, None), ("begun", None, None)), 2)
    ledger.append(create_entries_df(("1", NOON, 4)), 2)
    assert collect_sorted_tuples(ledger.processed(), "patient_id", "number") == [
        ("001", 1),
        ("1", 4),
    ]
    assert (ledger.next_run(), ledger.n_buckets) == (3, 4)


@pytest.mark.parametrize(
    "width", ["3", "11"], ids=["fewer partitions", "more partitions"]
)
def test_finds_pending_patients_without_shuffling_ledger(
    spark, tmp_path, configure, width
):
    output = BatchOutput(spark, str(tmp_path))
    patients_df = spark.range(1000).selectExpr("string(id) AS patient_id")
    for predicate in ("patient_id LIKE '_'", "patient_id LIKE '___'"):
        output.adopt(patients_df.filter(predicate).withColumn("processed_at", F.now()))
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": width,
        }
    )
    pending_df = output.pending(patients_df.distinct())
    [ledger_ancestors] = get_scan_ancestors(pending_df)
    assert "SortMergeJoin" in ledger_ancestors and "Exchange" not in ledger_ancestors
    assert collect_sorted_tuples(pending_df) == [(str(n),) for n in range(10, 100)]


def test_scratch_scope_deletes_only_its_own_tables(spark, rows):
    def get_table_dir(df):
        return Path(urlsplit(df.inputFiles()[0]).path).parent

    existing_dir = get_table_dir(materialize_as_parquet(rows(("a", 1))))
    with scratch_scope(spark):
        outer_dir = get_table_dir(materialize_as_parquet(rows(("b", 2))))
        with pytest.raises(KeyboardInterrupt), scratch_scope(spark):
            inner_dir = get_table_dir(materialize_as_parquet(rows(("c", 3))))
            stop()
        assert (outer_dir.exists(), inner_dir.exists()) == (True, False)
    assert (existing_dir.exists(), outer_dir.exists()) == (True, False)


def test_merge_recovers_from_interruption_and_is_idempotent(
    spark, awkward_tables, tmp_path, monkeypatch
):
    tables = Tables(spark, awkward_tables)
    store = TrialStore(spark, str(tmp_path))
    store.merge_files(tables["trial_files"])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(store.trials, "write", stop)
        store.merge_uploads(tables["trials_raw"])
    store.merge_uploads(tables["trials_raw"])
    store.merge_files(tables["trial_files"])
    assert_same_rows(
        store.read(), run_sql_definition(awkward_tables, "merge_trial_files")
    )
    assert store.trials.next_batch() == 2


def test_refresh_recovers_from_interruption_and_leaves_no_stale_patients(
    spark, awkward_tables, tmp_path, monkeypatch
):
    tables = Tables(spark, awkward_tables)
    store = BestSettingStore(spark, str(tmp_path), tables.catalog)
    trials_df = tables["trials_raw"]
    store.restore(trials_df, tables["processed_patients"])
    original_append = store.ledger.append

    def append_half_then_interrupt(entries_df, run):
        original_append(entries_df.filter("hash(patient_id) % 2 = 0"), run)
        stop()

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(store.ledger, "append", append_half_then_interrupt)
        store.refresh(trials_df)
    store.refresh(trials_df)
    assert_same_rows(
        store.best_settings(), run_sql_definition(awkward_tables, "best_setting")
    )
    assert store.stale(trials_df).isEmpty()
    assert collect_sorted_tuples(
        store.refresh(trials_df).select("action").distinct()
    ) == [("kept",)]
