"""Map-side pre-aggregation that reduces rows before a shuffle, for batch and streaming queries."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from kinerank.functions.evaluation import with_computed_columns

_AGG_FUNCTIONS = {"sum": F.sum, "max": F.max, "list": F.collect_list}


def pre_aggregate(
    df: DataFrame, keys: Sequence[str], **aggregates: tuple[str, str]
) -> DataFrame:
    """Aggregate each Arrow batch by ``keys``, given ``output_name=(column, function)`` keywords.

    Streaming aggregations require state, and Spark sorts a task's rows to collect lists. This
    partial aggregation reduces each key to a few rows without state, a sort or a shuffle. Keys are
    not guaranteed to be unique in the output. Lists keep their nulls and share the same order.
    """
    agg_exprs = (
        _AGG_FUNCTIONS[func](column).alias(name)
        for name, (column, func) in aggregates.items()
    )
    schema = df.groupBy(*keys).agg(*agg_exprs).schema.toNullable()
    arrow_cols = [*keys, *(f"{column}_{func}" for column, func in aggregates.values())]
    arrow_schema = to_arrow_schema(schema)

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(list(keys), use_threads=False)
            aggregated = groups.aggregate(list(aggregates.values())).select(arrow_cols)
            yield from aggregated.rename_columns(schema.names).cast(
                arrow_schema
            ).to_batches()

    input_cols = dict.fromkeys([*keys, *(column for column, _ in aggregates.values())])
    return df.select(*input_cols).mapInArrow(aggregate_batches, schema)


def with_distinct_lines(df: DataFrame) -> DataFrame:
    """Sort and deduplicate ``lines``, avoiding the pairwise comparisons of ``array_distinct``."""
    return with_computed_columns(
        with_computed_columns(df, lines="sort_array(lines)"),
        lines="filter(lines, (line, i) -> NOT line <=> get(lines, i - 1))",
    )
