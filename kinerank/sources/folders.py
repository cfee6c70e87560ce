"""Source and sink for patient folders laid out as ``<root>/<patient_id>/<file_name>``.

Reads go through ``sources.listing``. Spark's writers cannot set output file names, so tasks write
files directly with ``pyarrow.fs``.
"""

from __future__ import annotations

import io
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import groupby
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinerank.keys import TRIAL_KEY
from kinerank.scratch import materialize
from kinerank.sources.listing import MountedReader, RangeReader
from kinerank.sources.paths import absolute_uri, safe_join
from kinerank.tasks import arrow_schema, flat_map_rows, spread

MAX_NAME_BYTES = 255


class FolderTree:
    """Patient folders under a common root, on storage accessible to every executor."""

    def __init__(self, spark: SparkSession, root: str):
        self._uri = absolute_uri(spark, root)
        parsed_uri = urlsplit(self._uri)
        if parsed_uri.scheme == "file":
            self.reader = MountedReader(spark, unquote(parsed_uri.path))
        else:
            self.reader = RangeReader(spark, root)

    def patients(self) -> DataFrame:
        """Return one ``patient_id`` per folder directly under the root, including empty folders."""
        return self.reader.patients()

    def trial_files(self, patients: DataFrame) -> DataFrame:
        """Read the patients' trial files; ``csv_text`` is null unless ``opened`` and valid UTF-8."""
        text = F.try_validate_utf8(F.col("content").cast("string"))
        opened = F.isnotnull("content")
        files = self.reader.trial_files(patients)
        return files.select(*TRIAL_KEY, text.alias("csv_text"), opened.alias("opened"))

    def write_files(self, files: DataFrame) -> int:
        """Write each row's ``content`` to ``<patient_id>/<file_name>`` and return the file count.

        Each file is replaced atomically, so task retries are idempotent.
        """
        return _write_and_count(files, self._storage.write)

    def replace_files(self, files: DataFrame) -> int:
        """Like ``write_files``, but only overwrite files that already exist."""
        return _write_and_count(files, self._storage.replace)

    def write_from_parts(
        self, parts: DataFrame, assemble: Callable[[Iterator[bytes]], Iterable[bytes]]
    ) -> DataFrame:
        """Write files that are too large for one row, and return ``n_bytes`` for each file.

        ``assemble`` receives an iterator over a file's ``content`` values, ordered by ``part``.
        """
        writer = self._storage
        schema = "patient_id string, file_name string, n_bytes bigint"
        output_schema = arrow_schema(schema)

        def write_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            for key, file_rows in groupby(rows, key=lambda row: row[:2]):
                n_bytes = writer.stream(
                    *key, assemble(content for *_, content in file_rows)
                )
                yield pa.record_batch(
                    [[value] for value in (*key, n_bytes)], schema=output_schema
                )

        sorted_parts = spread(parts, *TRIAL_KEY).sortWithinPartitions(
            *TRIAL_KEY, "part"
        )
        return materialize(
            sorted_parts.select(*TRIAL_KEY, "content").mapInArrow(
                write_partition, schema
            )
        )

    @cached_property
    def _storage(self) -> _TaskWriter:
        return _TaskWriter(
            *fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", self._uri))
        )


def is_legal_name(name: Column | str) -> Column:
    """Check whether ``name`` is a valid file or folder name."""
    is_reserved = F.rlike(name, F.lit(r"\A\.{0,2}\z|[/\x00]"))
    return ~is_reserved & (F.octet_length(name) <= MAX_NAME_BYTES)


def safe_folder_name(label: Column | str) -> Column:
    """Return ``label`` if it is a valid folder name, otherwise ``~`` plus its SHA-256 digest."""
    digest = F.concat(F.lit("~"), F.sha2(label, 256))
    return F.coalesce(F.when(~is_legal_name(label), digest), label)


def _write_and_count(files: DataFrame, write_fn: Callable[..., Iterator[tuple]]) -> int:
    binary_files = files.select(*TRIAL_KEY, F.col("content").cast("binary"))
    return flat_map_rows(binary_files, write_fn, "n_bytes bigint").count()


class _TaskWriter:
    """Picklable file writer that a ``FolderTree`` sends to executor tasks."""

    def __init__(self, file_system: fs.FileSystem, root: str):
        self.file_system = file_system
        self.root = root

    def write(self, patient_id: str, file_name: str, content: bytes) -> Iterator[tuple]:
        yield (self.stream(patient_id, file_name, [content]),)

    def replace(
        self, patient_id: str, file_name: str, content: bytes
    ) -> Iterator[tuple]:
        file_info = self.file_system.get_file_info(
            safe_join(self.root, patient_id, file_name)
        )
        if file_info.is_file:
            yield from self.write(patient_id, file_name, content)

    def stream(self, patient_id: str, file_name: str, chunks: Iterable[bytes]) -> int:
        path = safe_join(self.root, patient_id, file_name)
        folder = posixpath.dirname(path)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
        self.file_system.create_dir(folder)
        with self.file_system.open_output_stream(
            temp_path, None, io.DEFAULT_BUFFER_SIZE
        ) as stream:
            n_bytes = sum(map(stream.write, chunks))
        self.file_system.move(temp_path, path)
        return n_bytes
