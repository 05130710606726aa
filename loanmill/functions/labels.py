"""CASE expressions that classify values using lookup tables and band thresholds."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from loanmill.functions.expressions import literal, is_in

Label = str | int | None


def case_when(conditions: Mapping[Label, str], otherwise: Label = None) -> str:
    """Return the label of the first true condition, treating null conditions as false."""
    branches = " ".join(
        f"WHEN {cond} THEN {literal(label)}" for label, cond in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def map_to_group(
    expression: str, groups: Mapping[Label, Iterable], otherwise: Label = None
) -> str:
    """Map a value to the label of the group that contains it."""
    conditions = {
        label: is_in(expression, members) for label, members in groups.items()
    }
    return case_when(conditions, otherwise)


def map_to_band(
    expression: str, comparison: str, thresholds: Mapping[str, int | None]
) -> str:
    """Map a value to the first band where ``expression <comparison> threshold`` is true.

    The last band has no threshold and matches all remaining values, including nulls.
    """
    *bounded_bands, default_band = thresholds
    return case_when(
        {
            band: f"{expression} {comparison} {thresholds[band]}"
            for band in bounded_bands
        },
        default_band,
    )


def lookup(
    expression: str, mapping: Mapping[str, Label], otherwise: Label = None
) -> str:
    """Look up a value in ``mapping``, falling back to ``otherwise``."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(mapping[key])}" for key in mapping
    )
    return f"CASE {expression} {branches} ELSE {literal(otherwise)} END"


def lookup_columns(
    expression: str,
    columns: Iterable[str],
    rows: Mapping[tuple[str, ...], tuple[Label, ...]],
) -> dict[str, str]:
    """Build one lookup expression per column from a table whose rows each match several keys."""
    return {
        name: lookup(
            expression, {key: row[index] for keys, row in rows.items() for key in keys}
        )
        for index, name in enumerate(columns)
    }


def position_in(
    expression: str, values: Iterable[str], otherwise: int | None = None
) -> str:
    """Return the 1-based position of a value in ``values``."""
    return lookup(
        expression, {value: rank for rank, value in enumerate(values, 1)}, otherwise
    )
