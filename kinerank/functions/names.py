"""Generate temporary column names that do not collide with existing columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` (must be lowercase) until it matches no column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
