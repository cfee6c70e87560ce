"""Keyed state that lets a micro-batch read and write only the keys it touches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import (
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)
from pyspark.sql.types import ArrayType, StructField, StructType

PAGE_ROWS = 64
"""Maximum rows per state value. Must not change when resuming from a checkpoint."""


def with_whole_groups(
    changes_df: DataFrame,
    group_cols: Sequence[str],
    entry_cols: Sequence[str],
    page_rows: int = PAGE_ROWS,
    *,
    wide_rows: bool = False,
) -> DataFrame:
    """Emit all current rows of every group that has a changed row in the micro-batch.

    ``changes_df`` is an update-mode aggregate by ``group_cols`` and ``entry_cols``. Its rows are
    stored in one typed map state per group, in pages of up to ``page_rows`` rows with one array
    per column. Every state call is a round trip to the JVM, and a batch makes one for each page
    that it changes. Groups of any size are read page by page.

    With ``wide_rows``, a group that exceeds one page is stored as one state entry per row instead,
    so that a batch does not rewrite unchanged rows.
    """
    row_schema = changes_df.select(
        *entry_cols, *changes_df.drop(*group_cols, *entry_cols).columns
    ).schema
    page_schema = StructType(
        [StructField(field.name, ArrayType(field.dataType)) for field in row_schema]
    )
    output_schema = StructType([*changes_df.select(*group_cols).schema, *page_schema])
    processor_cls = _PerEntryGroupProcessor if wide_rows else _PagedGroupProcessor
    processor = processor_cls(
        output_schema.names, page_schema.toNullable(), len(entry_cols), page_rows
    )
    pages_df = (
        changes_df.select(*output_schema.names)
        .groupBy(*group_cols)
        .transformWithState(
            processor, output_schema.toNullable(), outputMode="Update", timeMode="None"
        )
    )
    return pages_df.select(*group_cols, F.inline(F.arrays_zip(*page_schema.names)))


class _PagedGroupProcessor(StatefulProcessor):
    """Upsert rows into pages, keyed by their first ``n_keys`` values. Rows never change page."""

    def __init__(
        self, names: Sequence[str], page: StructType, n_keys: int, page_rows: int
    ):
        self.names = names
        self.page = page
        self.n_keys = n_keys
        self.page_rows = page_rows

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.pages = handle.getMapState(
            "pages", StructType().add("number", "long"), self.page
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        pending_upserts = {
            row[len(key) :][: self.n_keys]: row[len(key) :] for row in rows
        }
        n_full_pages, partial_page = 0, []
        for (page_index,), columns in self.pages.iterator():
            stored_rows = list(zip(*columns))
            if len(stored_rows) < self.page_rows:
                partial_page = stored_rows
                continue
            n_full_pages += 1
            yield self._saved(
                key,
                page_index,
                stored_rows,
                self._updated(stored_rows, pending_upserts),
            )
        remaining_rows = self._updated(partial_page, pending_upserts) + list(
            pending_upserts.values()
        )
        for page_index, start in enumerate(
            range(0, len(remaining_rows), self.page_rows), n_full_pages
        ):
            yield self._saved(
                key,
                page_index,
                partial_page,
                remaining_rows[start : start + self.page_rows],
            )

    def _updated(
        self, stored_rows: list[tuple], pending_upserts: dict[tuple, tuple]
    ) -> list[tuple]:
        return [pending_upserts.pop(row[: self.n_keys], row) for row in stored_rows]

    def _saved(
        self,
        key: tuple,
        page_index: int,
        stored_rows: list[tuple],
        current_rows: list[tuple],
    ) -> Row:
        columns = tuple(map(list, zip(*current_rows)))
        if current_rows != stored_rows:
            self.pages.updateValue((page_index,), columns)
        return Row(*self.names)(*key, *columns)


class _PerEntryGroupProcessor(_PagedGroupProcessor):
    """Store a small group as one page, and a larger one as an empty page plus an entry per row."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        row_schema = StructType(
            [StructField(f.name, f.dataType.elementType) for f in self.page]
        )
        self.entries = handle.getMapState(
            "entries", row_schema[: self.n_keys], row_schema[self.n_keys :]
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        pending_upserts = {
            row[len(key) :][: self.n_keys]: row[len(key) :] for row in rows
        }
        pages = [columns for _, columns in self.pages.iterator()]
        stored_rows = [row for columns in pages for row in zip(*columns)]
        current_rows = self._updated(stored_rows, pending_upserts) + list(
            pending_upserts.values()
        )
        if stored_rows or not pages:
            if len(current_rows) <= self.page_rows:
                yield self._saved(key, 0, stored_rows, current_rows)
                return
            self.pages.clear()
            self.pages.updateValue((0,), tuple([] for _ in current_rows[0]))
        for row in current_rows:
            self.entries.updateValue(row[: self.n_keys], row[self.n_keys :])
        entries = (
            (*entry_key, *values) for entry_key, values in self.entries.iterator()
        )
        while page := list(islice(entries, self.page_rows)):
            yield Row(*self.names)(*key, *map(list, zip(*page)))
