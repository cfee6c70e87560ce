"""Tests that paged group state stores each row once and each batch writes only changed pages."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kinerank.streaming.job import StreamJob
from kinerank.streaming.replay import read_landing_stream
from kinerank.streaming.state import _PagedGroupProcessor, with_whole_groups
from kinerank.tasks import create_local_dataframe
from tests.helpers import collect_sorted_tuples


class FakeMapState(dict):
    """In-memory fake of Spark's MapState, which does not guarantee iteration order."""

    n_writes = 0

    def iterator(self):
        return reversed(list(self.items()))

    def updateValue(self, key, value):
        self.n_writes += 1
        self[key] = value


def create_paged_processor(page_rows):
    processor = _PagedGroupProcessor(["group", "name", "value"], None, 1, page_rows)
    processor.pages = FakeMapState()
    return processor


def process_changes(processor, changes):
    rows = [("g", *change) for change in changes.items()]
    pages = list(processor.handleInputRows(("g",), rows, None))
    assert all(len(page.name) <= processor.page_rows for page in pages)
    return sorted(row for page in pages for row in zip(page.name, page.value))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.dictionaries(st.integers(0, 15), st.none() | st.integers(0, 2), min_size=1)
    ),
    st.integers(1, 4),
)
def test_paged_state_matches_dict_after_upserts(batches, page_rows):
    processor = create_paged_processor(page_rows)
    expected = {}
    for changes in batches:
        expected |= changes
        assert process_changes(processor, changes) == sorted(expected.items())


def test_only_changed_pages_are_written():
    processor = create_paged_processor(10)
    process_changes(processor, dict.fromkeys(range(995), 0))
    assert processor.pages.n_writes == 100
    process_changes(processor, {3: 1, 4: 1, 500: 0})
    assert processor.pages.n_writes == 101


def test_multi_page_state_is_restored_after_restart(spark, tmp_path):
    schema = "group string, name int, value bigint"
    landing_dir = str(tmp_path / "landing")

    class Totals(StreamJob):
        def prepare(self, stream_df):
            totals_df = stream_df.groupBy("name", "group").agg(
                F.sum("value").alias("value")
            )
            return with_whole_groups(totals_df, ["group"], ["name"], page_rows=2)

        def absorb(self, batch_df, batch_id):
            self.table("totals", schema).write(batch_df, batch_id)

        def result(self):
            return self.table("totals", schema, ["group"]).read()

    initial_rows = [("a", name, 1) for name in range(5)] + [("b", None, None)]
    for rows in (
        initial_rows,
        [("a", 1, 10), ("a", 5, 1), ("a", 6, 1), ("b", None, 7)],
    ):
        create_local_dataframe(spark, rows, schema).write.parquet(
            landing_dir, mode="append"
        )
        job = Totals(spark, str(tmp_path / "job"))
        job.catch_up(read_landing_stream(spark, landing_dir, schema))
    expected_totals = [("a", name, 11 if name == 1 else 1) for name in range(7)]
    assert collect_sorted_tuples(job.result()) == [*expected_totals, ("b", None, 7)]
