"""SQL expressions for parsing raw text. Invalid input returns null regardless of ANSI mode."""

# Spark's cast also accepts tabs and non-ASCII digits, and stalls on exponents in the millions.
_MANTISSA = r"(?:\d++\.?+\d*+|\.\d++)"
_NUMBER_PATTERN = rf"^ *+[+-]?+{_MANTISSA}(?:[eE][+-]?+0*\d{{1,3}})? *+\z"
# Numbers that round to zero but whose exponent is out of range for the cast: 0e99, 5e-1000.
_SCALED_ZERO = r"(?:0++\.?+0*+|\.0++)[eE][+-]?+\d++"
_ZERO_OR_UNDERFLOW_PATTERN = (
    rf"^ *+[+-]?+(?:{_SCALED_ZERO}|{_MANTISSA}[eE]-0*+\d{{4,}}) *+\z"
)

_MONTH_NAMES = "jan feb mar apr may jun jul aug sep oct nov dec".split()
_MONTH_PATTERN = rf"(?i)^(?:{'|'.join(_MONTH_NAMES)})-(?!0000)\d{{4}}\z"


def whole_number(text: str) -> str:
    """Parse decimal or scientific notation as a bigint of up to 18 digits.

    Ties are rounded away from zero.
    """
    return (
        f"coalesce(CASE WHEN {text} RLIKE r'{_NUMBER_PATTERN}'"
        f" THEN CAST(try_cast({text} AS DECIMAL(18, 0)) AS BIGINT) END,"
        f" CASE WHEN {text} RLIKE r'{_ZERO_OR_UNDERFLOW_PATTERN}' THEN 0L END)"
    )


def month_start(text: str) -> str:
    """Parse text like ``Mar-2017`` (case-insensitive) as the first day of that month."""
    year = f"CAST(substr({text}, 5) AS INT)"
    month = f"find_in_set(lower(substr({text}, 1, 3)), '{','.join(_MONTH_NAMES)}')"
    return f"CASE WHEN {text} RLIKE r'{_MONTH_PATTERN}' THEN make_date({year}, {month}, 1) END"


def code(text: str) -> str:
    """Trim a code and convert it to upper case."""
    return f"upper(trim({text}))"


def category(text: str) -> str:
    """Trim a category and capitalise each space-separated word.

    ``initcap`` is only used for ASCII input: it applies title case, which differs from upper case
    for sharp s (U+00DF), ligatures and digraphs.
    """
    words = f"split(lower(trim({text})), ' ')"
    capitalised = (
        f"array_join(transform({words}, w -> upper(left(w, 1)) || substr(w, 2)), ' ')"
    )
    return f"if(octet_length({text}) = length({text}), initcap(trim({text})), {capitalised})"


def free_text(text: str) -> str:
    """Trim text and convert empty strings to null."""
    return f"nullif(trim({text}), '')"
