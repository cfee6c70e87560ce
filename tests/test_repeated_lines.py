"""Test that streaming deduplication groups state by upload and still counts each line once."""

import pytest

from kinerank.sources.tables import SCHEMAS
from kinerank.streaming.rankings import LiveTrialMeans
from kinerank.streaming.replay import read_landing_stream
from kinerank.tasks import create_local_dataframe
from tests.awkward import START
from tests.helpers import collect_sorted_tuples


def test_deduplicates_overlapping_batches_with_few_state_rows(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    job = LiveTrialMeans(spark, str(tmp_path / "job"))
    for line_numbers in ([*range(100), 7, 7], [*range(50, 200), *range(190, 200)]):
        rows = [(1, n, "p", "left", "rate", str(n), START, START) for n in line_numbers]
        create_local_dataframe(spark, rows, SCHEMAS["trials_raw"]).write.parquet(
            landing_dir, mode="append"
        )
        query = job.start(
            read_landing_stream(spark, landing_dir, SCHEMAS["trials_raw"]),
            availableNow=True,
        )
        query.awaitTermination()
        assert (
            0
            < sum(state.numRowsUpdated for state in query.lastProgress.stateOperators)
            <= 5
        )
    assert collect_sorted_tuples(job.result(), "n_values", "mean_value") == [
        (200, pytest.approx(99.5))
    ]
