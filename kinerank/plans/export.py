"""Export results as wide tables, the format that most statistics tools expect.

::

    <name>/values/    one row per patient, hand and condition, and one column per attribute
    <name>/columns/   maps each ``column_name`` to its ``attribute`` and ``col_pos``
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinerank.keys import SETTING_KEY
from kinerank.operators.matrices import Matrix
from kinerank.plans.analysis import MATRICES, Analysis
from kinerank.sources.partitioned import CSV_OPTIONS
from kinerank.sources.paths import literal_path
from kinerank.tasks import run_concurrently, create_local_dataframe

FORMATS = {"csv": CSV_OPTIONS, "parquet": {}}

ALL_CONDITIONS = "ALL"
"""Placeholder label for rows that are not specific to one condition."""

TALLIES_PER_TASK = 20_000
"""Aggregate rows per task. A pivot buffers all of a task's cells, which need far more memory."""

_COLUMNS_SCHEMA = "col_pos bigint, column_name string, attribute string"


class MatrixStore:
    """Writes and reads named matrices under one folder, in one of the ``FORMATS``."""

    def __init__(self, spark: SparkSession, folder: str, file_format: str = "csv"):
        self.spark, self.folder = spark, folder
        self._format = file_format
        self._options = FORMATS[file_format]

    def write(self, name: str, matrix: Matrix) -> None:
        """Write a new matrix. Column metadata is written last, so a partial write cannot be read."""
        condition = (
            F.col("condition") if "condition" in matrix.keys else F.lit(ALL_CONDITIONS)
        )
        df = matrix.table.withColumn("condition", condition)
        sorted_df = df.select(*SETTING_KEY, *matrix.value_columns).sortWithinPartitions(
            *SETTING_KEY
        )
        self._save(f"{name}/values", sorted_df)
        column_mapping = enumerate(
            zip(matrix.value_columns, matrix.attributes), start=1
        )
        columns = create_local_dataframe(
            self.spark,
            [(position, *pair) for position, pair in column_mapping],
            _COLUMNS_SCHEMA,
        )
        self._save(f"{name}/columns", columns.coalesce(1))

    def read(self, name: str) -> Matrix:
        """Read a stored matrix, preserving the exact spelling of its attribute names."""
        columns = sorted(self._load(f"{name}/columns", _COLUMNS_SCHEMA).collect())
        fields = [f"{key} string" for key in SETTING_KEY]
        fields += [f"`{column.column_name}` double" for column in columns]
        table = self._load(f"{name}/values", ", ".join(fields)).fillna("", "patient_id")
        return Matrix(table, tuple(column.attribute for column in columns))

    def cells(self, names: Sequence[str] = tuple(MATRICES)) -> DataFrame:
        """Union the non-null cells of the given matrices, tagging each with its ``matrix`` name."""
        cell_dfs = (
            self.read(name).cells().select(F.lit(name).alias("matrix"), "*")
            for name in names
        )
        return reduce(DataFrame.union, cell_dfs)

    def _save(self, table: str, df: DataFrame) -> None:
        df.write.options(**self._options).save(f"{self.folder}/{table}", self._format)

    def _load(self, table: str, schema: str) -> DataFrame:
        path = literal_path(f"{self.folder}/{table}")
        return self.spark.read.options(**self._options).load(path, self._format, schema)


def export_matrices(
    analysis: Analysis,
    folder: str,
    names: Sequence[str] = tuple(MATRICES),
    attributes: Sequence[str] | None = None,
    file_format: str = "csv",
) -> MatrixStore:
    """Export the named ``MATRICES`` of an analysis for the given attributes (all by default)."""
    analysis = analysis.materialized(TALLIES_PER_TASK)
    store = MatrixStore(analysis.tallies.sparkSession, folder, file_format)

    def export_matrix(name: str) -> None:
        store.write(name, analysis.matrix(name, attributes))

    run_concurrently(store.spark, (partial(export_matrix, name) for name in names))
    return store
