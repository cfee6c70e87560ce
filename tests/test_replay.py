"""Test that a backfill stages its input batches without sorting the rows."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from kinerank.queries import QUERIES
from kinerank.streaming.job import StreamJob


class BackfillInterrupted(Exception):
    """Raised to abort a backfill just before its streaming job starts."""


@pytest.fixture
def staged(spark, awkward_tables, tmp_path, monkeypatch):
    """Provide a function that stages query input, checks its row count and returns file metadata."""

    def interrupt_backfill(*_):
        raise BackfillInterrupted

    def fail_on_partitioned_write(*_):
        pytest.fail("A partitioned write sorts all rows of a task.")

    def stage_query_input(query_name):
        with pytest.raises(BackfillInterrupted):
            QUERIES[query_name](spark, awkward_tables)
        file_metadata = [
            pq.read_metadata(path) for path in tmp_path.glob("staged/*/*.parquet")
        ]
        n_rows = pq.read_metadata(f"{awkward_tables}/trials_raw.parquet").num_rows
        assert sum(metadata.num_rows for metadata in file_metadata) == n_rows
        return file_metadata

    monkeypatch.setattr(
        "kinerank.streaming.replay.scratch_folder", lambda _, name: f"{tmp_path}/{name}"
    )
    monkeypatch.setattr(DataFrameWriter, "partitionBy", fail_on_partitioned_write)
    monkeypatch.setattr(StreamJob, "start", interrupt_backfill)
    return stage_query_input


@pytest.mark.parametrize(
    "name",
    [
        "stream_late_files",
        "stream_recording_sessions",
        "stream_best_setting",
        "stream_ranking_readiness",
    ],
)
def test_stages_all_rows_without_sorting(staged, tmp_path, name):
    staged(name)
    assert len(list(tmp_path.glob("staged/*"))) == 3


def test_staged_files_use_zstd_compression(staged):
    file_metadata = [
        metadata for metadata in staged("stream_daily_intake") if metadata.num_rows
    ]
    assert {
        metadata.row_group(0).column(0).compression for metadata in file_metadata
    } == {"ZSTD"}
