"""Reference definitions of the exact queries, written in DuckDB SQL over the same tables.

The statements in ``sql/`` implement the definitions literally and are not meant to scale. Tests
compare the Spark queries against them. Each statement declares its dependencies in a ``-- uses:``
line, where ``step=other`` overrides a step with another statement throughout the query.
"""

from __future__ import annotations

import re
from importlib.resources import files

_QUERIES_DIR = files(__package__) / "sql"
_STEPS_DIR = _QUERIES_DIR / "steps"


def has_sql_definition(name: str) -> bool:
    """Return whether the query has a SQL definition. Estimates and trained models do not."""
    return (_QUERIES_DIR / f"{name}.sql").is_file()


def load_sql_definition(name: str) -> str:
    """Load the query's SQL, including all its dependencies as common table expressions."""
    steps: dict[str, str] = {}
    overrides: dict[str, str] = {}

    def load_step(step: str) -> None:
        source = overrides.get(step, step)
        folder = _QUERIES_DIR if has_sql_definition(source) else _STEPS_DIR
        sql = (folder / f"{source}.sql").read_text("utf-8")
        deps = re.findall(
            r"(\w+)(?:=(\w+))?", " ".join(re.findall(r"^-- uses:(.*)", sql, re.M))
        )
        overrides.update((dep, override) for dep, override in deps if override)
        for dep, _ in deps:
            if dep not in steps:
                load_step(dep)
        steps[step] = sql

    load_step(name)
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{sql})" for step, sql in steps.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
