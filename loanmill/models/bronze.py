"""Bronze layer: parse landing file lines into 151 string columns and report malformed lines.

``lines`` has the columns ``file_name``, ``line_text`` and ``is_header``. The first line of each
file is skipped regardless of content, as are empty lines; every other line is one record.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from loanmill.functions import csv_lines
from loanmill.functions.expressions import literal, to_named_columns
from loanmill.functions.labels import case_when
from loanmill.sources.schemas import LOAN_FIELDS, PROBLEM_LINES

_IS_RECORD = "(NOT is_header AND line_text <> '')"
_IS_PARSABLE = f"{_IS_RECORD} AND {csv_lines.has_valid_quoting('line_text')}"
_DIAGNOSTIC_COLUMNS = [
    "size_bytes",
    "split_start",
    "problem",
    "field_count",
    "is_loaded",
]
_RAW_LINE_COLUMNS = ["position", "line_text"]


def parse_lines(
    split_lines: DataFrame, loaded_at: datetime, strict_field_count: bool
) -> DataFrame:
    """Parse each line, given with its position, into a Bronze row plus diagnostic columns.

    Records with valid quoting are flagged ``is_loaded``. Fields map to columns by position and are
    not trimmed. Missing fields are null and extra fields are dropped, unless ``strict_field_count``
    rejects such lines. Only malformed lines keep their position and raw text.
    """
    record_expr = csv_lines.record("accepted", LOAN_FIELDS)
    raw_line_exprs = (
        f"if(problem IS NULL, NULL, {name}) AS {name}" for name in _RAW_LINE_COLUMNS
    )
    lineage_exprs = ["file_name AS _source_file", f"{literal(loaded_at)} AS _loaded_at"]
    return (
        with_diagnostics(split_lines, strict_field_count)
        .selectExpr("*", "if(is_loaded, line_text, NULL) AS accepted")
        .selectExpr("*", f"{record_expr} AS record")
        .selectExpr("record.*", *lineage_exprs, *_DIAGNOSTIC_COLUMNS, *raw_line_exprs)
        .drop(*csv_lines.PADDING_COLUMNS)
    )


def preview_bronze(bronze: DataFrame, num_fields: int = 47) -> DataFrame:
    """Select the loan and payment fields for display, concatenating the rest as ``other_fields``."""
    other_fields_expr = f"array_join(array({', '.join(LOAN_FIELDS[num_fields:])}), '|', '') AS other_fields"
    return bronze.selectExpr(
        *LOAN_FIELDS[:num_fields], other_fields_expr, "_source_file", "_loaded_at"
    )


def with_diagnostics(lines: DataFrame, strict_field_count: bool = False) -> DataFrame:
    """Add ``field_count``, ``is_loaded`` and ``problem`` (null unless the record is malformed)."""
    problem_conditions = {
        "bad_quoting": f"{_IS_RECORD} AND field_count IS NULL",
        "too_few_fields": f"field_count < {len(LOAN_FIELDS)}",
        "too_many_fields": f"field_count > {len(LOAN_FIELDS)}",
    }
    field_count = f"if({_IS_PARSABLE}, {csv_lines.field_count('line_text')}, NULL)"
    is_loaded = (
        f"field_count <=> {len(LOAN_FIELDS)}"
        if strict_field_count
        else "field_count IS NOT NULL"
    )
    return lines.selectExpr("*", f"{field_count} AS field_count").selectExpr(
        "*", f"{is_loaded} AS is_loaded", f"{case_when(problem_conditions)} AS problem"
    )


def problem_lines(numbered_lines: DataFrame) -> DataFrame:
    """Return the CSV records that are rejected, or loaded with the wrong number of fields."""
    lines = numbered_lines.filter(csv_lines.is_csv_name("file_name"))
    headers = lines.groupBy("file_name").agg(*to_named_columns(line_no="min(line_no)"))
    # Remove headers last, so that only the few malformed lines go through the anti join.
    return (
        with_diagnostics(lines.selectExpr("*", "false AS is_header"))
        .filter(f"{_IS_RECORD} AND NOT field_count <=> {len(LOAN_FIELDS)}")
        .join(headers, ["file_name", "line_no"], "left_anti")
        .selectExpr(*PROBLEM_LINES)
    )


def summarize_lines(parsed: DataFrame) -> DataFrame:
    """Aggregate ``parse_lines`` output: keep each malformed line and count the rest per split."""
    keys = [
        *to_named_columns(file_name="_source_file"),
        *_DIAGNOSTIC_COLUMNS,
        *_RAW_LINE_COLUMNS,
    ]
    return parsed.groupBy(*keys).agg(*to_named_columns(lines="count(*)"))


def count_rows_by_file(line_summary: DataFrame) -> DataFrame:
    """Count loaded and rejected rows per file from ``summarize_lines`` output."""
    counts = to_named_columns(
        size_bytes="max(size_bytes)",
        rows_loaded="sum(if(is_loaded, lines, 0))",
        rows_rejected="sum(if(problem IS NOT NULL AND NOT is_loaded, lines, 0))",
    )
    return line_summary.groupBy("file_name").agg(*counts)


def get_problem_lines(line_summary: DataFrame) -> DataFrame:
    """Return the malformed lines in ``summarize_lines`` output, with file-level line numbers."""
    line_offset_expr = (
        "sum(lines) OVER (PARTITION BY file_name ORDER BY split_start) - lines"
    )
    split_offsets = (
        line_summary.groupBy("file_name", "split_start")
        .agg(*to_named_columns(lines="sum(lines)"))
        .selectExpr("file_name", "split_start", f"{line_offset_expr} AS lines_before")
    )
    return (
        line_summary.filter("problem IS NOT NULL")
        .join(split_offsets, ["file_name", "split_start"])
        .selectExpr("*", "lines_before + position + 1 AS line_no")
        .selectExpr(*PROBLEM_LINES)
    )
