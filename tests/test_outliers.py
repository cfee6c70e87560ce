"""Test that outlier detection avoids shuffling each measurement as a separate row."""

from kinerank import STANDARD_CATALOG
from kinerank.operators import audits
from kinerank.sources.tables import SCHEMAS
from kinerank.tasks import create_local_dataframe
from tests.awkward import START
from tests.helpers import collect_sorted_tuples


def test_outlier_detection_joins_one_row_per_upload(spark, monkeypatch):
    def join_spy(df, *args):
        row_counts.append(df.count())
        return original_join(df, *args)

    rows = [
        (
            upload_id,
            line_no,
            "p",
            f"left {upload_id}",
            attribute,
            "9" if upload_id == line_no == 3 else "1",
            None,
            START,
        )
        for upload_id in range(5)
        for line_no, attribute in enumerate(STANDARD_CATALOG.names)
    ]
    row_counts = []
    original_join = audits.skew_safe_join
    monkeypatch.setattr(audits, "skew_safe_join", join_spy)
    trials_df = create_local_dataframe(spark, rows * 2, SCHEMAS["trials_raw"]).coalesce(
        1
    )
    outliers_df = audits.outlier_measurements(trials_df, STANDARD_CATALOG)
    assert collect_sorted_tuples(
        outliers_df, "upload_id", "line_no", "value", "fence_high"
    ) == [(3, 3, 9, 1)]
    assert max(row_counts) == 5
