"""Run small Python helpers inside Spark tasks, on Arrow batches."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle the helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

# Rows use several times more memory as Python objects than in an Arrow batch.
_UNPACK_BATCH_ROWS = 128


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def flat_map_rows(
    rows: DataFrame,
    func: Callable[..., Iterable[tuple]],
    schema: str,
    batch_rows: int = 4096,
) -> DataFrame:
    """Call ``func`` on every row and return the tuples it yields as rows of ``schema``.

    Columns are passed as keyword arguments, arrays as NumPy arrays. This is meant for rows
    that each represent a unit of work, such as a matrix of trials or a file. At most
    ``batch_rows`` results are buffered at a time.
    """
    output_schema = arrow_schema(schema)

    def iter_results(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            names = batch.schema.names
            for start in range(0, len(batch), _UNPACK_BATCH_ROWS):
                batch_slice = batch.slice(start, _UNPACK_BATCH_ROWS)
                columns = [
                    column.to_numpy(zero_copy_only=False)
                    for column in batch_slice.columns
                ]
                for values in zip(*columns):
                    yield from func(**dict(zip(names, values)))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter_results(batches)
        while chunk := list(islice(results, batch_rows)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=output_schema
            )

    return rows.mapInArrow(map_batches, schema)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that no Python worker is needed."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix, with NaN for null."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def spread(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` to the full shuffle partition count, for costly steps on small data.

    Adaptive query execution sizes partitions by bytes and would coalesce them into a few tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> None:
    """Run independent Spark jobs concurrently, so that stragglers do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]:
            future.result()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
