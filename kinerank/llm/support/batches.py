"""Apply vectorized functions to texts in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinerank.functions.names import unique_column_name
from kinerank.llm.support.arrays import run_starts
from kinerank.tasks import arrow_schema

# Intermediate arrays can use up to 100 times the memory of the slice itself.
SLICE_BYTES = 1 << 19

# Spark and Python each hold several off-heap copies of a batch.
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def text_slices(texts: pa.Array | pa.ChunkedArray, n_bytes: int) -> Iterator[slice]:
    """Split a column into consecutive slices of about ``n_bytes``, keeping each text intact."""
    slice_ids = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // n_bytes
    return starmap(
        slice, pairwise([*np.flatnonzero(run_starts(slice_ids)), len(texts)])
    )


def with_text_batch_columns(
    documents: DataFrame, func: Callable[..., Sequence], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema``, which ``func(texts, *inputs)`` returns as arrays.

    ``func`` receives complete texts, about ``SLICE_BYTES`` at a time, with invalid UTF-8 replaced.
    Also sets a small Arrow batch size limit on the session, unless one is already configured.
    """
    conf = documents.sparkSession.conf
    conf.set(_BATCH_BYTES_CONF, conf.get(_BATCH_BYTES_CONF, None) or _BATCH_BYTES)

    def apply_to_slices(
        texts: pa.Array, *extra_columns: pa.Array
    ) -> Iterator[Sequence]:
        for row_slice in text_slices(texts, SLICE_BYTES):
            yield func(*(column[row_slice] for column in (texts, *extra_columns)))

    return with_batch_columns(
        documents, apply_to_slices, schema, F.make_valid_utf8("text"), *inputs
    )


def with_batch_columns(
    df: DataFrame, func: Callable[..., Iterator[Sequence]], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema``, which ``func(*inputs)`` yields for consecutive row ranges.

    Only the ``inputs`` columns are serialized to the Python workers.
    """
    fields = list(arrow_schema(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in func(*batch.flatten()):
                typed_columns = [
                    pa.array(column, field.type)
                    for column, field in zip(columns, fields)
                ]
                yield pa.StructArray.from_arrays(typed_columns, fields=fields)

    # Catalyst would re-evaluate a deterministic UDF in every filter on its result.
    batch_udf = F.arrow_udf(
        process_batches, StructType.fromDDL(schema)
    ).asNondeterministic()
    result_col = unique_column_name("result", df)
    return (
        df.withColumn(result_col, batch_udf(F.struct(*inputs)))
        .withColumns({field.name: F.col(result_col)[field.name] for field in fields})
        .drop(result_col)
    )
