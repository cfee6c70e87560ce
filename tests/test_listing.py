"""Tests for partitioned listing of synthetic files, on a mounted filesystem and via Spark readers."""

import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kinerank.plans.batch import run_batch
from kinerank.plans.ingest import ingest_folders
from kinerank.sources.folders import FolderTree
from kinerank.sources.listing import MountedReader, RangeReader
from tests.helpers import column, collect_sorted_tuples

LARGE_FOLDER_FILES = [f"home/dbs_on_pr{n}_left.csv" for n in range(40)]
OTHER_TRIAL_FILES = [
    f"{patient}/{setting}_right.csv"
    for patient in ("001", "a=b", "Prüf +%20 #[1]", "_z")
    for setting in ("off", "dbs_on_pr1", "dbs on {pr2}")
]
IGNORED_FILES = [
    "001/notes.txt",
    "001/run=1/deep_left.csv",
    "home/sub/deep_left.csv",
    "stray_left.csv",
]


@pytest.fixture(scope="module")
def root(tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("tree") / "data"
    for index, name in enumerate(
        [*LARGE_FOLDER_FILES, *OTHER_TRIAL_FILES, *IGNORED_FILES]
    ):
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(f"Attribute,Value\nrate,{index**2}\n")
    (folder / "001" / "latin1_left.csv").write_bytes(
        "Attribute,Value\nÖ,1\n".encode("latin-1")
    )
    (folder / "nothing yet").mkdir()
    return folder


@pytest.fixture(scope="module")
def remote(spark, root) -> str:
    """Return a ViewFS URI for `root` that resolves only through the Hadoop configuration."""
    cluster = f"c{uuid.uuid4().hex}"
    mount_key = f"fs.viewfs.mounttable.{cluster}.link./store"
    spark._jsc.hadoopConfiguration().set(mount_key, root.parent.as_uri())
    return f"viewfs://{cluster}/store/data"


def names(files_df) -> list[str]:
    return [
        "/".join(path)
        for path in collect_sorted_tuples(files_df, "patient_id", "file_name")
    ]


def test_large_mounted_folder_is_listed_across_partitions(spark, root, many_partitions):
    reader = MountedReader(spark, str(root), part_bytes=1)
    assert collect_sorted_tuples(reader.patients()) == collect_sorted_tuples(
        MountedReader(spark, str(root)).patients()
    )
    assert reader.patients().select(F.spark_partition_id()).distinct().count() > 1
    files_df = reader.list_files(column(spark, ["home", "absent"]).toDF("patient_id"))
    assert names(files_df) == sorted(LARGE_FOLDER_FILES)
    partition_sizes = [
        n
        for _, n in collect_sorted_tuples(
            files_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert max(partition_sizes) <= len(LARGE_FOLDER_FILES) / 2


def test_remote_scans_do_not_exceed_range_size(spark, root, remote):
    reader = RangeReader(spark, remote, range_size=7)
    patients_df = reader.patients()
    for locations in reader.ranges(patients_df):
        local_paths = [
            Path(location.replace(remote, str(root))) for location in locations
        ]
        assert (
            sum(p.is_file() for base in local_paths for p in [base, *base.rglob("*")])
            <= 7
        )
    mounted_reader = MountedReader(spark, str(root))
    assert collect_sorted_tuples(patients_df) == collect_sorted_tuples(
        mounted_reader.patients()
    )
    assert collect_sorted_tuples(
        reader.trial_files(patients_df)
    ) == collect_sorted_tuples(mounted_reader.trial_files(patients_df))


def test_reads_only_requested_remote_folders(spark, remote):
    requested_df = column(spark, ["a=b", "absent", "nothing yet"]).toDF("patient_id")
    assert list(RangeReader(spark, remote).ranges(requested_df)) == [[f"{remote}/a=b"]]
    assert FolderTree(spark, remote).trial_files(requested_df.limit(0)).isEmpty()
    assert FolderTree(spark, f"{remote}/absent").patients().isEmpty()


def test_remote_and_local_storage_produce_same_output(spark, root, remote, tmp_path):
    def run_pipeline(input_dir, output_dir):
        ingested_dfs = ingest_folders(
            FolderTree(spark, input_dir), f"{output_dir}/table"
        )
        results_df = run_batch(
            spark, input_dir, f"{output_dir}/out", draw_reports=False
        ).results()
        return [collect_sorted_tuples(df) for df in (*ingested_dfs, results_df)]

    expected = run_pipeline(str(root), str(tmp_path))
    assert list(map(len, expected)) == [
        len(LARGE_FOLDER_FILES) + len(OTHER_TRIAL_FILES),
        1,
        4 * 3,
    ]
    assert run_pipeline(remote, remote.replace("/data", "/written")) == expected
