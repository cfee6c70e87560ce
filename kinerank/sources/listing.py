"""List and read files laid out as ``<root>/<patient_id>/<file_name>``, in shards.

A single scan of the whole tree would index every file in one process before reading any. Both
readers shard the listing by name, so no process holds the full listing of the root or of a large
directory, and both open only the directories of the requested patients.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import islice
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinerank.functions.labels import is_trial_file
from kinerank.keys import TRIAL_KEY
from kinerank.scratch import scratch_folder
from kinerank.session import default_settings
from kinerank.sources import paths
from kinerank.tasks import (
    flat_map_rows,
    get_shuffle_partitions,
    create_local_dataframe,
    spread,
)

INDEX_BYTES_PER_PART = 2**22
"""Bytes of a mounted directory's index per listing task, roughly 100,000 names."""

NAMES_PER_RANGE = 100_000
"""Maximum number of files per scan on storage that is not mounted."""

_PATIENTS_SCHEMA = "patient_id string"
_FILES_SCHEMA = f"{_PATIENTS_SCHEMA}, file_name string"
_CONTENTS_SCHEMA = f"{_FILES_SCHEMA}, content binary"
_COUNTING_THREADS = 32


class MountedReader:
    """Reads a directory tree mounted on every executor, keeping the listing in a DataFrame.

    Each task for a large directory iterates over all names but inspects only those in its own hash
    range. Range partitioning on the names themselves would be skewed, as most share a prefix.
    """

    def __init__(
        self, spark: SparkSession, root: str, part_bytes: int = INDEX_BYTES_PER_PART
    ):
        self.spark = spark
        self._mount = _TaskReader(root, part_bytes, get_shuffle_partitions(spark))

    def patients(self) -> DataFrame:
        """Return one ``patient_id`` per directory directly under the root."""
        n_shards = self._mount.count_parts(self._mount.root)
        shard_ids = self.spark.range(n_shards, numPartitions=max(n_shards, 1))
        shards = shard_ids.selectExpr("id AS part", f"{n_shards} AS n_parts")
        return flat_map_rows(shards, self._mount.list_folders, _PATIENTS_SCHEMA)

    def list_files(self, patients: DataFrame) -> DataFrame:
        """Return ``patient_id`` and ``file_name`` for files directly in the patients' directories."""
        folders = spread(patients.select("patient_id"), "patient_id")
        shards = flat_map_rows(
            folders, self._mount.split, f"{_PATIENTS_SCHEMA}, part long, n_parts long"
        )
        return flat_map_rows(
            spread(shards, "patient_id", "part"), self._mount.list_files, _FILES_SCHEMA
        )

    def trial_files(self, patients: DataFrame) -> DataFrame:
        """Read the patients' trial files; ``content`` is null if a file could not be opened."""
        files_df = self.list_files(patients).filter(is_trial_file(F.col("file_name")))
        return flat_map_rows(
            spread(files_df, *TRIAL_KEY),
            self._mount.read,
            _CONTENTS_SCHEMA,
            batch_rows=128,
        )


class RangeReader:
    """Reads a directory tree through Spark's file source, on any storage that it supports.

    The tree is split into ranges of consecutive directories, and a large directory into ranges of
    files. Each range is one scan, whose directories Spark lists in parallel, and its files are
    compacted into a scratch table. Spark skips empty files and those whose name starts with ``_``.
    """

    def __init__(
        self, spark: SparkSession, root: str, range_size: int = NAMES_PER_RANGE
    ):
        self.spark, self.range_size = spark, range_size
        self.root = paths.absolute_path(spark, root).rstrip("/")
        self._depth = (
            urlsplit(paths.absolute_uri(spark, root)).path.rstrip("/").count("/")
        )

    def patients(self) -> DataFrame:
        """Return one ``patient_id`` per directory directly under the root."""
        listing = paths.entries(self.spark, f"{self.root}/")
        pages = _paginate(
            ((name,) for name, is_folder in listing if is_folder), self.range_size
        )
        return self._stored(
            (
                create_local_dataframe(self.spark, page, _PATIENTS_SCHEMA)
                for page in pages
            ),
            _PATIENTS_SCHEMA,
        )

    def trial_files(self, patients: DataFrame) -> DataFrame:
        """Read the patients' trial files, including their ``content``."""
        return self._stored(map(self._scan, self.ranges(patients)), _CONTENTS_SCHEMA)

    def ranges(self, patients: DataFrame) -> Iterator[list[str]]:
        """Yield the paths for each scan: whole directories in name order, or files of a large one."""
        folders, n_pending_files = [], 0
        for folder, n_files in self._sizes(patients):
            if n_files > self.range_size:
                listing = paths.entries(self.spark, folder)
                file_paths = (
                    f"{folder}/{name}" for name, is_folder in listing if not is_folder
                )
                yield from _paginate(file_paths, self.range_size)
            elif n_files:
                if n_pending_files + n_files > self.range_size:
                    yield folders
                    folders, n_pending_files = [], 0
                folders.append(folder)
                n_pending_files += n_files
        if folders:
            yield folders

    def _sizes(self, patients: DataFrame) -> Iterator[tuple[str, int]]:
        names = patients.select("patient_id").orderBy("patient_id").toLocalIterator()
        with ThreadPoolExecutor(_COUNTING_THREADS) as pool:
            for page in _paginate(
                (f"{self.root}/{name}" for (name,) in names), self.range_size
            ):
                yield from zip(
                    page, pool.map(partial(paths.count_files, self.spark), page)
                )

    def _scan(self, input_paths: list[str]) -> DataFrame:
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        n_tasks = str(get_shuffle_partitions(self.spark))
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": n_tasks
        }
        with default_settings(self.spark, listing_conf):
            raw_df = reader.load(
                [*map(paths.literal_path, input_paths)], pathGlobFilter="*.csv"
            )
        root_pattern = rf"\A[^/]*(?://[^/]*)?(?:/[^/]*){{{self._depth}}}/"
        path_parts = F.split(F.regexp_replace("path", root_pattern, ""), "/", 2)
        files_df = raw_df.select(path_parts[0], path_parts[1], "content").toDF(
            *TRIAL_KEY, "content"
        )
        return files_df.filter(is_trial_file(F.col("file_name")))

    def _stored(self, dfs: Iterable[DataFrame], schema: str) -> DataFrame:
        folder = scratch_folder(self.spark, "listing")
        paths.make_folder(self.spark, folder)
        for df in dfs:
            df.write.parquet(folder, mode="append")
        return self.spark.read.schema(schema).parquet(folder)


class _TaskReader:
    """The serializable part of a ``MountedReader`` that runs on the executors."""

    def __init__(self, root: str, part_bytes: int, max_parts: int):
        self.root = root
        self.part_bytes = part_bytes
        self.max_parts = max_parts

    def count_parts(self, folder: str) -> int:
        if not os.path.isdir(folder):
            return 0
        return min(os.path.getsize(folder) // self.part_bytes + 1, self.max_parts)

    def split(self, patient_id: str) -> Iterator[tuple]:
        n_shards = self.count_parts(paths.safe_join(self.root, patient_id))
        return ((patient_id, shard, n_shards) for shard in range(n_shards))

    def list_folders(self, shard: int, n_shards: int) -> Iterator[tuple]:
        return (
            (name,)
            for name in _list_shard(self.root, shard, n_shards, os.DirEntry.is_dir)
        )

    def list_files(self, patient_id: str, shard: int, n_shards: int) -> Iterator[tuple]:
        folder = paths.safe_join(self.root, patient_id)
        return (
            (patient_id, name)
            for name in _list_shard(folder, shard, n_shards, os.DirEntry.is_file)
        )

    def read(self, patient_id: str, file_name: str) -> Iterator[tuple]:
        try:
            with open(
                paths.safe_join(self.root, patient_id, file_name), "rb"
            ) as stream:
                content = stream.read()
        except (FileNotFoundError, PermissionError):
            content = None
        yield patient_id, file_name, content


def _list_shard(
    folder: str, shard: int, n_shards: int, predicate: Callable
) -> Iterator[str]:
    low, high = ((int(n) << 32) // int(n_shards) for n in (shard, shard + 1))
    with os.scandir(folder) as listing:
        for entry in listing:
            if low <= zlib.crc32(os.fsencode(entry.name)) < high and predicate(entry):
                yield entry.name


def _paginate(items: Iterator, page_size: int) -> Iterator[list]:
    while page := list(islice(items, page_size)):
        yield page
