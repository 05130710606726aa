"""Line-by-line validation and parsing of the landing files' CSV dialect.

A field that starts with a double quote must close with one directly before a comma or the end of
the line. Inside it, commas are literal and a doubled quote is an escaped quote. Other quotes and
all backslashes are literal. Fields that are empty or exactly NA, quoted or not, are parsed as null.

Spark's CSV parser silently repairs malformed quoting, which would shift values into the wrong
columns. Quoting is therefore validated with a regex, and only valid lines reach the parser.
"""

from __future__ import annotations

from collections.abc import Sequence

from loanmill.functions.expressions import literal

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long lines.
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_AND_COMMA = rf'(?:{_QUOTED_FIELD},|[^",][^,]*+,|,)'

# Each line is padded with empty fields so the parser does not drop a leading BOM or trailing NUL.
PADDING_COLUMNS = ("_before", "_after")

_MAX_PARSED_FIELDS = 20_480
_PARSER_OPTIONS = {
    "escape": '"',
    # This option cannot be disabled and defaults to NUL. Use a line break, which no line contains.
    "charToEscapeQuoteEscaping": "\r",
    "nullValue": "NA",
    "emptyValue": "NA",
    "maxColumns": str(_MAX_PARSED_FIELDS),
}


def is_csv_name(file_name: str) -> str:
    """Check whether a file name ends in ``.csv`` (case-insensitive)."""
    return f"endswith(lower({file_name}), '.csv')"


def has_valid_quoting(line: str) -> str:
    """Check whether a line follows the dialect's quoting rules."""
    matches_dialect = rf"concat({line}, ',') RLIKE r'^{_FIELD_AND_COMMA}*+\z'"
    return f"""(NOT contains({line}, '"') OR {matches_dialect})"""


def field_count(line: str) -> str:
    """Count the fields in a line with valid quoting."""
    without_quoted = f"regexp_replace({line}, r'(?<![^,]){_QUOTED_FIELD}', '')"
    return f"""size(split(if(contains({line}, '"'), {without_quoted}, {line}), ','))"""


def split_fields(line: str) -> str:
    """Split a line with valid quoting into an array of unquoted fields, without null conversion."""
    fields = f"regexp_extract_all(concat(',', {line}), r',({_QUOTED_FIELD}|[^,]*+)', 1)"
    unquoted = """replace(substr(raw, 2, length(raw) - 2), '""', '"')"""
    return f"""transform({fields}, raw -> if(startswith(raw, '"'), {unquoted}, raw))"""


def malformed_field_position(line: str) -> str:
    """Return the 1-based position of the first field with malformed quoting."""
    return field_count(f"regexp_extract({line}, r'^{_FIELD_AND_COMMA}*+', 0)")


def quoting_error(line: str) -> str:
    """Classify the first malformed field as 'text_after_quote' or 'unclosed_quote'."""
    has_closing_quote = f"{line} RLIKE r'^{_FIELD_AND_COMMA}*+{_QUOTED_FIELD}'"
    return f"if({has_closing_quote}, 'text_after_quote', 'unclosed_quote')"


def record(line: str, fields: Sequence[str]) -> str:
    """Parse a line with valid quoting into a struct of string fields.

    ``fields`` are matched by position and surrounded by ``PADDING_COLUMNS``.
    """
    # The parser fails on lines with too many fields, so truncate to the declared fields first.
    truncated_line = f"regexp_extract(concat({line}, ','), r'^{_FIELD_AND_COMMA}{{0,{len(fields)}}}+', 0)"
    parser_input = (
        f"if(octet_length({line}) < {_MAX_PARSED_FIELDS - 2}, {line}, {truncated_line})"
    )
    schema = ", ".join(
        f"{name} STRING" for name in (PADDING_COLUMNS[0], *fields, PADDING_COLUMNS[1])
    )
    options = ", ".join(
        literal(text) for option in _PARSER_OPTIONS.items() for text in option
    )
    return f"from_csv(concat(',', {parser_input}, ','), '{schema}', map({options}))"
