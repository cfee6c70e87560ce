"""Test that the trial store reads trial lines without shuffling or sorting them."""

from kinerank.plans.trial_store import TrialStore
from kinerank.sources.tables import SCHEMAS
from kinerank.tasks import create_local_dataframe
from tests.awkward import START
from tests.helpers import get_scan_ancestors, collect_sorted_tuples


def test_reads_latest_lines_without_shuffle(spark, tmp_path):
    store = TrialStore(spark, str(tmp_path))
    for uploads in ({1: "kept", 2: "replaced"}, {3: "replaced"}):
        rows = [
            (upload_id, 1, "p", file_name, "rate", str(upload_id), START, START)
            for upload_id, file_name in uploads.items()
        ]
        store.merge_uploads(create_local_dataframe(spark, rows, SCHEMAS["trials_raw"]))
    lines_df = store.read()
    assert not {"Exchange", "Sort"} & set(get_scan_ancestors(lines_df)[0])
    assert collect_sorted_tuples(lines_df, "file_name", "value_raw") == [
        ("kept", "1"),
        ("replaced", "3"),
    ]
