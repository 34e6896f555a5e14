"""Job registry and reference SQL lookup.

A job with a single correct result has a reference query in ``sql/<job>.sql`` next to its module,
written in plain DuckDB SQL and not designed to scale. Tests compare the job's output against it.
A first line such as ``-- uses: clean, zoned`` lists the shared CTEs in ``plans/sql/steps`` that
the query depends on.
"""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from ridegrid.plans import (
    addresses,
    analysis,
    cells,
    demand,
    forecasts,
    ingest,
    quality,
    routes,
    trips,
    zones,
)
from ridegrid.streaming import jobs as streams

Job = Callable[..., DataFrame]

_MODULES = (
    analysis,
    ingest,
    quality,
    trips,
    zones,
    addresses,
    routes,
    demand,
    cells,
    forecasts,
    streams,
)
_USES_PREFIX = "-- uses: "


def all_jobs() -> dict[str, Job]:
    """Return the job modules' public functions that take ``(spark, data_dir, ...)``, by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_reference_sql(job: Job) -> str | None:
    """Return the job's self-contained reference query, or None if it has no unique result."""
    sql_file = files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"
    return (
        resolve_sql_dependencies(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def resolve_sql_dependencies(sql: str) -> str:
    """Return ``sql`` with the shared steps it depends on prepended as CTEs."""
    ctes: dict[str, str] = {}
    body = _collect_ctes(sql, ctes)
    if not ctes:
        return body
    clauses = [
        f"{name} AS (\n{query})" for name, query in {**ctes, "result": body}.items()
    ]
    return "WITH " + ",\n".join(clauses) + "\nSELECT * FROM result"


def _collect_ctes(sql: str, ctes: dict[str, str]) -> str:
    """Add dependencies to ``ctes`` in topological order and return ``sql`` without its header."""
    if not sql.startswith(_USES_PREFIX):
        return sql
    header, _, body = sql.partition("\n")
    for name in header.removeprefix(_USES_PREFIX).split(", "):
        cte_file = files("ridegrid.plans") / "sql" / "steps" / f"{name}.sql"
        ctes.setdefault(name, _collect_ctes(cte_file.read_text(encoding="utf-8"), ctes))
    return body
