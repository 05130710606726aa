"""Literals, IN predicates and column aliases for SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Escape '$' to prevent Spark's ${variable} substitution.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: str | int | float | date | None) -> str:
    """Render a value as a SQL literal. Datetimes use TIMESTAMP_NTZ, like all warehouse times."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_STRING_ESCAPES)}'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"{value!r}D"
    return str(value)


def is_in(expression: str, values: Iterable) -> str:
    """Build an IN predicate, which evaluates to null if the expression is null."""
    return f"{expression} IN ({', '.join(map(literal, values))})"


def array_literal(values: Iterable) -> str:
    """Render the values as a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def to_select_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Convert ``name -> expression`` pairs to aliased SQL strings for ``selectExpr``."""
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def to_named_columns(**expressions: str) -> list[Column]:
    """Convert ``name=expression`` pairs to columns for ``agg``, ``groupBy`` or ``select``."""
    return [expr(select_expr) for select_expr in to_select_exprs(expressions)]
