"""Test that the latest version of a trial is assembled from its lines in a single shuffle."""

from datetime import timedelta

from kinerank.operators.deliveries import (
    get_latest_versions,
    extract_upload_versions,
    explode_version_lines,
)
from kinerank.scratch import materialize
from kinerank.sources.tables import SCHEMAS
from kinerank.tasks import create_local_dataframe
from tests.awkward import START
from tests.helpers import get_scan_ancestors, collect_sorted_tuples


def test_partitioned_lines_from_multiple_feeds_are_shuffled_and_sorted_once(spark):
    def create_feed(precedence, *lines):
        rows = [
            (
                upload_id,
                line_no,
                "p",
                "left",
                "rate",
                value,
                None,
                START + timedelta(day),
            )
            for upload_id, line_no, value, day in lines
        ]
        partitioned_df = create_local_dataframe(
            spark, rows, SCHEMAS["trials_raw"]
        ).repartition(4, "line_no")
        return extract_upload_versions(
            materialize(partitioned_df.union(partitioned_df)), precedence
        )

    first_feed = create_feed(0, (1, 1, "tied", 9), (2, 1, "older", 5))
    second_feed = create_feed(
        1, (1, 1, "a", 0), (1, 2, None, 9), (1, 3, "c", 1), (3, 4, "older", 8)
    )
    lines = explode_version_lines(get_latest_versions(first_feed, second_feed))
    node_counts = [
        (ancestors.count("Exchange"), ancestors.count("Sort"))
        for ancestors in get_scan_ancestors(lines)
    ]
    assert node_counts == [(1, 1), (1, 1)]
    assert collect_sorted_tuples(lines, "line_no", "value_raw") == [
        (1, "a"),
        (2, None),
        (3, "c"),
    ]
