"""Tests for column expressions against known values and exact arithmetic. Bad input is synthetic."""

import random
from datetime import date, datetime
from fractions import Fraction

import pyarrow as pa
import pytest

from loanmill.functions import arithmetic, csv_lines, dates, parsing
from loanmill.functions.expressions import literal
from tests.support import column, session_settings

VALID_NUMBERS = {
    "12000": 12000,
    " 12000.0  ": 12000,
    "13.5": 14,
    "13.4999999999999999999999999999999999999999999": 13,
    "-2.5": -3,
    "-0.4": 0,
    "+7": 7,
    ".5": 1,
    "5.": 5,
    "0" * 50 + "7": 7,
    "1e+04": 10000,
    "25E-1": 3,
    "1e0002": 100,
    "0e99": 0,
    "7e-999999999999": 0,
    "999999999999999999.4": 10**18 - 1,
}
INVALID_NUMBERS = [
    *[
        None,
        "",
        " ",
        ".",
        "-",
        "e5",
        "1e",
        "1 2",
        "--1",
        "1.2.3",
        "12,000",
        "$5",
        "5%",
        "0x1F",
    ],
    *[
        "NaN",
        "Infinity",
        "1d",
        "\t5",
        "5\n",
        "5\u00a0",
        "٣",
        "1e18",
        "1e999999999",
        "9" * 42,
    ],
    "999999999999999999.5",
]
VALID_MONTHS = {
    "Mar-2017": date(2017, 3, 1),
    "dEC-1969": date(1969, 12, 1),
    "Jan-0001": date(1, 1, 1),
}
INVALID_MONTHS = [
    None,
    "Mar-17",
    "March-2017",
    "Mar-2017 ",
    "Mar-2017\n",
    "Mar-0000",
    "ſep-2017",
    "2017-03",
]


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression: str, **columns: list) -> list:
        df = spark.createDataFrame(pa.table(columns))
        return column(df.selectExpr(f"{expression} AS result"), "result")

    return evaluate_expression


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, spark):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.mark.usefixtures("either_ansi_mode")
def test_whole_number(evaluate):
    expected = VALID_NUMBERS | dict.fromkeys(INVALID_NUMBERS)
    assert (
        dict(zip(expected, evaluate(parsing.whole_number("t"), t=list(expected))))
        == expected
    )


@pytest.mark.usefixtures("either_ansi_mode")
def test_month_start(evaluate):
    expected = VALID_MONTHS | dict.fromkeys(INVALID_MONTHS)
    assert (
        dict(zip(expected, evaluate(parsing.month_start("t"), t=list(expected))))
        == expected
    )


def test_category_capitalises_after_spaces_only(evaluate):
    expected = {
        "DEBT_CONSOLIDATION": "Debt_consolidation",
        " source  verified ": "Source  Verified",
        "a\tB-C\u00a0D": "A\tb-c\u00a0d",
        "ÉTUDES à": "Études À",
        " ßeta  ﬁx ": "SSeta  FIx",
        "ǆa": "Ǆa",
        "  ": "",
        None: None,
    }
    assert evaluate(parsing.category("t"), t=list(expected)) == list(expected.values())


@pytest.mark.parametrize("digits", [0, 2])
def test_rounded_ratio_is_exact(evaluate, digits):
    rng = random.Random(digits)
    pairs = [
        (rng.randrange(-5000, 5000), rng.choice([2, 8, 40, 200, 777]))
        for _ in range(500)
    ]
    pairs += [(1005, 1000), (10**17 * 5 - 1, 10**18), (10**15 * 5 - 1, 10**18), (0, 3)]

    def compute_expected_ratio(numerator: int, denominator: int) -> float:
        units = int(abs(Fraction(numerator, denominator)) * 10**digits + Fraction(1, 2))
        return (units if numerator > 0 else -units) / 10**digits

    numerators, denominators = map(list, zip(*pairs))
    actual = evaluate(
        arithmetic.rounded_ratio("n", "d", digits), n=numerators, d=denominators
    )
    assert actual == [compute_expected_ratio(*pair) for pair in pairs]


def test_ratios_are_null_for_zero_denominator_or_null_numerator(evaluate):
    for expression in (arithmetic.ratio("n", "d"), arithmetic.percentage("n", "d", 2)):
        assert evaluate(expression, n=[1, None], d=[0, 5]) == [None, None]


def test_one_percent_tolerance_is_exact_at_any_magnitude(evaluate):
    bases = [0, 1, 99, 100, 199, 10_000, -1, -100, -101, 9 * 10**17, -9 * 10**17]
    pairs = [
        (base * 101 // 100 + offset, base) for base in bases for offset in (-1, 0, 1)
    ]
    values, base_values = map(list, zip(*pairs))
    actual = evaluate(
        arithmetic.at_most_one_percent_above("v", "b"), v=values, b=base_values
    )
    assert actual == [100 * value <= 101 * base for value, base in pairs]


@pytest.mark.parametrize(
    "value",
    ["it's", "back\\slash'", "${spark.master}", "a\nb", "", date(2020, 2, 29), -3, 0.1],
)
def test_literals_round_trip(evaluate, value):
    assert evaluate(literal(value), unused=[0]) == [value]


def test_epoch_seconds_ignore_daylight_saving(evaluate):
    new_york_dst_gap = datetime(2021, 3, 14, 2, 30)
    seconds_expr = dates.to_epoch_seconds(literal(new_york_dst_gap))
    assert evaluate(seconds_expr, unused=[0]) == [1615689000]
    assert evaluate(dates.from_epoch_seconds("1615689000L"), unused=[0]) == [
        new_york_dst_gap
    ]


def split_csv_reference(line: str) -> list[str] | None:
    """Split a CSV line with a reference state machine, returning None for invalid quoting."""
    fields, state = [[]], "start"
    for char in line:
        if state == "quoted" and char == '"':
            state = "closed"
        elif state == "quoted" or (state == "closed" and char == '"'):
            fields[-1].append(char)
            state = "quoted"
        elif char == ",":
            fields.append([])
            state = "start"
        elif state == "closed":
            return None
        elif state == "start" and char == '"':
            state = "quoted"
        else:
            fields[-1].append(char)
            state = "plain"
    return None if state == "quoted" else ["".join(field) for field in fields]


def test_csv_parsing_matches_reference_parser(evaluate):
    rng = random.Random(1)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        ',"',
        '",',
        "a",
        "NA",
        " ",
        "\\",
        "#",
        "\0",
        "\ufeff",
        "🏠",
    ]
    lines = [
        "".join(rng.choices(tokens, k=rng.randrange(1, 12))) for _ in range(20_000)
    ]
    lines += [
        '"' + 'long "" text, ' * 50_000 + '",x',
        ",".join(['"a"'] * 30_000),
        '"' + "a" * 500_000,
    ]
    lines += ["," * comma_count for comma_count in range(20_470, 20_490)]

    valid_flags = evaluate(csv_lines.has_valid_quoting("t"), t=lines)
    assert valid_flags == [split_csv_reference(line) is not None for line in lines]

    valid_lines = [line for line, is_valid in zip(lines, valid_flags) if is_valid]
    expected = [
        [None if f in ("", "NA") else f for f in split_csv_reference(line)]
        for line in valid_lines
    ]
    parsed = [
        list(record.values())[1:-1]
        for record in evaluate(csv_lines.record("t", "abcdef"), t=valid_lines)
    ]
    assert parsed == [(fields + [None] * 6)[:6] for fields in expected]
    assert evaluate(csv_lines.field_count("t"), t=valid_lines) == [
        len(fields) for fields in expected
    ]
