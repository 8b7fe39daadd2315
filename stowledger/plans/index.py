"""Plan discovery, and loading of the reference SQL that defines the expected output of most plans."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import resources

from pyspark.sql import DataFrame

from stowledger.plans import (
    audits,
    databases,
    extraction,
    files,
    maintenance,
    models,
    relocation,
    runs,
    streams,
    usage,
)

_PLAN_MODULES = (
    extraction,
    runs,
    databases,
    maintenance,
    audits,
    usage,
    files,
    relocation,
    streams,
    models,
)
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans, keyed by name."""
    return {
        name: plan
        for module in _PLAN_MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_reference_sql(name: str) -> str:
    """Load `sql/<name>.sql` as one DuckDB statement. The SQL is written for clarity and used to test the plans."""
    return prepend_sql_dependencies(_read_sql_file(name))


def prepend_sql_dependencies(sql: str) -> str:
    """Prepend the queries named in the `-- uses:` line, and their transitive dependencies, as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for line in _USES_PATTERN.findall(query):
            for name in line.split(", "):
                collect_dependencies(_read_sql_file(name))
                ctes.setdefault(name, f"{name} AS (\n{_read_sql_file(name)})")

    collect_dependencies(sql)
    return (
        "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{sql})"
        if ctes
        else sql
    )


@cache
def _read_sql_file(name: str) -> str:
    return (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
