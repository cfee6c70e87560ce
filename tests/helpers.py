"""Test data builders and assertion helpers."""

from __future__ import annotations

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kinerank import DEFAULT_BASELINE
from kinerank.queries.definitions import load_sql_definition
from kinerank.sources.tables import SCHEMAS
from kinerank.tasks import create_local_dataframe

MEASUREMENTS_SCHEMA = (
    "patient_id string, hand string, condition string, file_name string, "
    "attribute string, value double"
)


def label(setting: str) -> str:
    """Expand ``base`` or a stimulation-only program name to its full condition label."""
    if setting == "base":
        return DEFAULT_BASELINE
    return setting if " - " in setting else f"Med Off - DBS On - {setting}"


def create_trials_df(
    spark: SparkSession, files_by_patient: dict[str, dict[str, object]]
) -> DataFrame:
    """Create raw trial rows. Each file maps to values by attribute, or to a single frequency."""
    rows = [
        (patient, file_name, attribute, None if value is None else str(value))
        for patient, files in files_by_patient.items()
        for file_name, content in files.items()
        for attribute, value in (
            content if isinstance(content, dict) else {"rate": content}
        ).items()
    ]
    schema = (
        "patient_id string, file_name string, attribute_raw string, value_raw string"
    )
    return create_local_dataframe(spark, rows, schema)


def column(spark: SparkSession, values, data_type: str = "string") -> DataFrame:
    """Create a DataFrame with a single column, ``x``."""
    return create_local_dataframe(
        spark, [(value,) for value in values], f"x {data_type}"
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row) for row in selected_df.collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def get_scan_ancestors(df: DataFrame) -> list[list[str]]:
    """Return the ancestor node names of each scan in the physical plan."""

    def walk(node, ancestors):
        if node.nodeName().startswith("Scan"):
            yield ancestors
        children = node.children()
        for i in range(children.size()):
            yield from walk(children.apply(i), [*ancestors, node.nodeName()])

    plan = df._jdf.queryExecution().executedPlan()
    return list(
        walk(plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan, [])
    )


def run_sql_definition(tables_dir: str, name: str) -> pa.Table:
    """Run the SQL definition of a query or step in DuckDB against a directory of Parquet tables."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{tables_dir}/{table}.parquet").create_view(table)
        return connection.sql(load_sql_definition(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-9, atol=1e-9
    )


def _to_sorted_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    pandas_df = table.to_pandas()
    for field in table.schema:
        if pa.types.is_timestamp(field.type):
            pandas_df[field.name] = pandas_df[field.name].dt.tz_convert("UTC")
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return pandas_df.sort_values(
        [field.name for field in sort_fields], ignore_index=True
    )
