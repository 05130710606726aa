"""Landing file diagnostics: first load errors and header validation.

``lines`` has ``file_name``, ``line_no`` and ``line_text``. A task shuffles at most two rows per file.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from loanmill.functions import csv_lines
from loanmill.functions.expressions import (
    to_select_exprs,
    array_literal,
    to_named_columns,
)
from loanmill.functions.labels import case_when
from loanmill.sources.schemas import LOAN_FIELDS

_EXPECTED_HEADER = ["desc" if field == "loan_desc" else field for field in LOAN_FIELDS]


def first_load_errors(lines: DataFrame) -> DataFrame:
    """Return each CSV file's accepted and parsed row counts and its first error's location and cause.

    The header line is known only after a file's lines are aggregated, so the first two malformed
    lines of each file are kept and the header is excluded afterwards.
    """
    flagged_lines = lines.filter(csv_lines.is_csv_name("file_name")).selectExpr(
        "*",
        "int(line_text <> '') AS parsed",
        f"int(NOT {csv_lines.has_valid_quoting('line_text')}) AS broken",
    )
    aggregates = to_named_columns(
        header="min(struct(line_no, parsed, broken))",
        parsed="sum(parsed)",
        broken="sum(broken)",
    )
    file_stats = flagged_lines.groupBy("file_name").agg(*aggregates)
    first_errors = (
        flagged_lines.filter("broken = 1")
        .selectExpr(
            "file_name",
            "line_no",
            f"{csv_lines.malformed_field_position('line_text')} AS field",
            f"{csv_lines.quoting_error('line_text')} AS message",
            "row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS place",
        )
        .filter("place <= 2")
        .groupBy("file_name")
        .agg(*to_named_columns(errors="collect_list(struct(line_no, field, message))"))
    )
    columns = {
        "row_count": "parsed - header.parsed - (broken - header.broken)",
        "row_parsed": "parsed - header.parsed",
        "status": "if(error IS NULL, 'SUCCESS', 'PARTIAL')",
        "first_error_line": "error.line_no",
        "first_error_field": "error.field",
        "first_error_column": f"try_element_at({array_literal(LOAN_FIELDS)}, error.field)",
        "first_error_message": "error.message",
    }
    return (
        file_stats.join(first_errors, "file_name", "left")
        .selectExpr(
            "*", "array_min(filter(errors, e -> e.line_no > header.line_no)) AS error"
        )
        .selectExpr("file_name", *to_select_exprs(columns))
    )


def check_headers(lines: DataFrame) -> DataFrame:
    """Compare the first line of each CSV file with the expected column names.

    The loader maps columns by position, so it would silently accept reordered or changed columns
    and drop the first record of a file without a header. Case, surrounding spaces and a byte-order
    mark are ignored. A header with malformed quoting is 'unreadable' and its metrics are null.
    """
    expected_names = array_literal(_EXPECTED_HEADER)
    expected_count = len(_EXPECTED_HEADER)
    normalised_name = (
        f"translate(trim(field), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    actual_names = (
        f"transform({csv_lines.split_fields('header')}, field -> {normalised_name})"
    )
    metrics = {
        "field_count": "array_size(names)",
        "missing_columns": f"array_size(array_except({expected_names}, names))",
        "moved_columns": f"{expected_count} - missing_columns - array_size(array_remove(agrees, false))",
        "first_mismatch": "int(nullif(array_position(agrees, false), 0))",
    }
    verdict_conditions = {
        "unreadable": "field_count IS NULL",
        "match": "first_mismatch IS NULL",
        "no_header": f"missing_columns = {expected_count}",
        "reordered": f"field_count = {expected_count} AND missing_columns = 0",
    }
    return (
        lines.filter(csv_lines.is_csv_name("file_name"))
        .groupBy("file_name")
        .agg(
            *to_named_columns(
                header="regexp_replace(min_by(line_text, line_no), '^\ufeff', '')"
            )
        )
        .selectExpr(
            "*",
            f"if({csv_lines.has_valid_quoting('header')}, {actual_names}, NULL) AS names",
        )
        .selectExpr(
            "*",
            f"zip_with(names, {expected_names}, (got, wanted) -> got <=> wanted) AS agrees",
        )
        .selectExpr("file_name", *to_select_exprs(metrics))
        .selectExpr(
            "file_name",
            f"{case_when(verdict_conditions, 'different')} AS verdict",
            *metrics,
        )
    )
