"""Helpers for composing Spark SQL expressions.

The feature tables have hundreds of columns. A column written as a SQL string costs one JVM call;
one built from ``Column`` operators costs dozens, which adds seconds to every job.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Window frames.
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def aliased_exprs(**expressions: str) -> list[Column]:
    """Return one column per SQL expression, aliased to its keyword name."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def over(
    partition_cols: Sequence[str], order_cols: Sequence[str], frame: str = ""
) -> str:
    """Build an ``OVER`` clause."""
    partition_by = f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    return f"OVER ({partition_by} ORDER BY {', '.join(order_cols)} {frame})"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float | None) -> str:
    """Return a SQL double literal. Spark parses a plain ``0.5`` as a decimal."""
    return "double(NULL)" if value is None else f"({float(value)!r}D)"


def constant_array(values: Sequence, element_type: str) -> str:
    """Build an array literal that is a single query plan node regardless of its length."""
    return f"from_json({text(json.dumps(list(values), default=str))}, 'array<{element_type}>')"


def double_array(expressions: Iterable[str]) -> str:
    """Build an ``array<double>`` from zero or more expressions."""
    return f"CAST(array({', '.join(expressions)}) AS array<double>)"


def if_constant(value: str, then: str, otherwise: str) -> str:
    """Build an aggregate that returns ``then`` if all values are equal, else ``otherwise``.

    Compares min and max because merging moments across partitions introduces rounding error.
    """
    return f"if(min({value}) = max({value}), {then}, {otherwise})"


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body``, so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def struct(**fields: str) -> str:
    """Build a struct with one field per keyword argument."""
    return f"named_struct({', '.join(f'{text(name)}, {sql}' for name, sql in fields.items())})"
