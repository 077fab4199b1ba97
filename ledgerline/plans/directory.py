"""Look up plans and their reference SQL by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable, Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

PLANS_DIR = Path(__file__).parent
TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
TABLE_OVERRIDE_PATTERN = re.compile(r"^-- (\w+) in place of (\w+)$", re.MULTILINE)


def discover_plans() -> dict[str, Plan]:
    """Return the public functions of every ``queries`` module, keyed by name."""
    subpackages = [
        info.name for info in pkgutil.iter_modules([str(PLANS_DIR)]) if info.ispkg
    ]
    modules = [
        importlib.import_module(f"{__package__}.{subpackage}.queries")
        for subpackage in subpackages
    ]
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def find_sql_files() -> dict[str, Path]:
    """Return the SQL file paths for plans and their shared steps, keyed by name."""
    return {path.stem: path for path in sorted(PLANS_DIR.glob("*/*.sql"))}


def build_standalone_sql(
    name: str, table_overrides: Mapping[str, str] | None = None
) -> str:
    """Build a single DuckDB statement that runs a plan against the raw tables.

    A SQL file can reference other files as tables; these dependencies are prepended as CTEs.
    All references to ``b`` resolve to ``a`` if ``table_overrides`` maps ``b`` to ``a``, or if the
    plan's file contains the comment line ``-- a in place of b``.
    """
    sql_files, ctes = find_sql_files(), {}
    file_overrides = {
        b: a
        for a, b in TABLE_OVERRIDE_PATTERN.findall(
            sql_files[name].read_text(encoding="utf-8")
        )
    }
    for table, replacement in {**file_overrides, **(table_overrides or {})}.items():
        ctes |= {
            replacement: build_standalone_sql(replacement),
            table: f"SELECT * FROM {replacement}",
        }

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for table in TABLE_REFERENCE_PATTERN.findall(sql):
            if table in sql_files and table not in ctes:
                add_cte(table)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
