"""A small edge-case dataset with many ties, hot keys and boundary values.

All of the data is synthetic, and much of the text is deliberately malformed.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from loanmill.domain import LOAN_STATUSES
from loanmill.sources.schemas import LOAN_FIELDS
from tests.support import NOW, format_csv_line, make_loan, write_parquet

_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()

_COMMON_VALUES = {
    "grade": "ABCDEFG",
    "sub_grade": ["A1", "b2", " C3 ", "", None],
    "addr_state": ["CA", "CA", " ca ", "TX", "TX", "NY", "DC", "IA"],
    "loan_status": LOAN_STATUSES,
    "purpose": ["credit_card", "", 'it\'s "été", no\\', "SMALL_BUSINESS"],
    "home_ownership": ["RENT", "rent ", "RENT", "mortgage"],
    "verification_status": ["Verified", "source verified", "Not Verified"],
    "emp_length": [
        "< 1 year",
        "0 years",
        "1 year",
        "1 years",
        "3 years",
        "9 years",
        "10+ years",
        None,
    ],
    "emp_title": ["Nurse", " nurse", "NURSE\t", "Técnico", "  ", None],
    "annual_inc": ["24999.5", "24999.4", "50000", "149999", "1e6", "-5", None],
    "int_rate": ["9.49%", "9.5%", "19.5", " 40.4 %", "0", "13"],
    "term": [" 36 months", " 36 months", "60 months", "48"],
    "application_type": ["Individual", "JOINT", "Joint App"],
    "total_pymnt": ["0", "1234.5", "9999", "10001", "15000", "2.5e3"],
    "recoveries": ["0", "55.5", None],
    "loan_amnt": ["10000", "16000", "20000", "50000.4"],
    "dti": ["0", "199.4", "12.5", "n/a"],
    "last_pymnt_d": ["Jan-2018", "jun-2021", "Dec-2030", "Jan-1990", "soon", None],
}

_EDGE_CASE_VALUES = {
    "id": [None, "", " 7", "007", "id"],
    "grade": ["H", "AB", " b", None],
    "addr_state": ["XX", "CA\t", "\u00a0CA", None],
    "loan_status": ["current", "Current ", None],
    "purpose": [None, "  debt  consolidation ", "Debt_Consolidation"],
    "term": [None, "36 Months", "-1 months", "100 months"],
    "application_type": [None, "a||b", " "],
    "funded_amnt": ["0", "-100", "9901", "10000.5", "12,000", "\t9000", "٩٠٠٠"],
    "funded_amnt_inv": [
        "10100",
        "10101",
        "-999999999999999999",
        "999999999999999999.5",
        None,
    ],
    "out_prncp": [
        "10100.4",
        "10100.5",
        "-0.4",
        "-0.5",
        ".5",
        "5.",
        "+7",
        "1 0",
        "1e",
        "0x10",
    ],
    "annual_inc": ["4000000000000", "NaN", "9" * 42],
    "fico_range_low": ["299", "-3", "851", None],
    "fico_range_high": ["300", "850", "-4", None],
    "issue_d": [
        "Jul-2021",
        "JUN-2021",
        "Mar-0000",
        "Mar-17",
        " Mar-2017",
        "Foo-2017",
        None,
    ],
    "earliest_cr_line": ["Dec-2030", "Jan-0001", None],
    "revol_util": ["150.4", "150.5", "-1%", "%", None],
    "total_acc": ["7", "8", None],
    "home_ownership": [None, "", "OWN"],
}

# Two distinct profiles whose concatenated composite keys collide.
_COLLIDING_PROFILES = [
    {"home_ownership": "Own", "verification_status": "1||2"},
    {"home_ownership": "Own||1", "verification_status": "2"},
]


def write_edge_case_dataset(folder: Path) -> None:
    rng = random.Random(7)
    tables = {
        "loans_raw": _generate_loans(rng),
        "landing_lines": _generate_landing_lines(rng),
        "landing_files": _generate_landing_files(rng),
        "split_manifest": _generate_manifest(rng),
        "audit_log": _generate_audit_log(rng),
        "dashboard_filters": _generate_dashboard_filters(),
    }
    for name, rows in tables.items():
        write_parquet(folder / f"{name}.parquet", name, rows)


def _generate_loans(rng: random.Random) -> list[dict]:
    load_days = [
        datetime(2020, 11, 30),
        datetime(2020, 12, 31),
        datetime(2021, 3, 14),
        datetime(2021, 4, 1),
    ]
    load_times = [
        day + timedelta(minutes=150 * step) for day in load_days for step in range(12)
    ]
    rows = []
    for _ in range(3600):
        loan_id = 0 if rng.random() < 1 / 3 else rng.randrange(1, 1800)
        fico_low = rng.randrange(560, 800)
        row = make_loan(
            loan_id,
            **{field: rng.choice(values) for field, values in _COMMON_VALUES.items()},
            fico_range_low=str(fico_low),
            fico_range_high=str(fico_low + rng.choice([0, 1, 4])),
            issue_d=f"{rng.choice(_MONTHS)}-{rng.randrange(2005, 2022)}",
            _source_file=f"landing/f{rng.randrange(3)}.csv",
            _loaded_at=(
                rng.choice(load_times)
                if loan_id % 2 == 0
                else load_times[loan_id % len(load_times)]
            ),
        )
        if rng.random() < 0.1:
            row |= rng.choice(_COLLIDING_PROFILES)
        while rng.random() < 0.2:
            field = rng.choice(list(_EDGE_CASE_VALUES))
            row[field] = rng.choice(_EDGE_CASE_VALUES[field])
        rows.append(row)
        if rng.random() < 0.15:
            rows.append(
                row
                | rng.choice([{}, {"hardship_flag": "y"}, {"last_pymnt_d": "May-2019"}])
            )
    return [
        *rows,
        make_loan(
            None, _loaded_at=datetime(2021, 5, 5), _source_file="landing/no_ids.csv"
        ),
    ]


def _generate_landing_lines(rng: random.Random) -> list[dict]:
    def generate_fuzzed_line() -> str:
        return "".join(
            rng.choices(
                ['"', '"', '""', ",", ",", "a", " ", "\\", "NA", "é"],
                k=rng.randrange(9),
            )
        )

    valid_line = format_csv_line(make_loan(9001))
    header = ",".join(LOAN_FIELDS).replace("loan_desc", "desc")
    lines_by_file = {
        "landing/noise.csv": ["header", *(generate_fuzzed_line() for _ in range(600))],
        "landing/50% +plus 'q' [x].CSV": [
            "",
            valid_line,
            valid_line,
            f"{valid_line},",
            valid_line[:-1],
            "",
            " ",
            "\ufeff1,🏠",
        ],
        "landing/sub/deep.csv": [
            '"torn header',
            format_csv_line(make_loan(5, grade="Z")),
            format_csv_line(make_loan(9002)),
        ],
        "landing/f1.csv": ["already loaded", format_csv_line(make_loan(9003))],
        "landing/header_only.csv": [valid_line],
        "landing/torn.csv": ["header", '"open', '"a"b'],
        "landing/skipped.csv.tmp": ["header", valid_line],
        "landing/_late.csv": [
            header,
            format_csv_line(make_loan(9004)),
            f'{valid_line},"beyond',
        ],
        "landing/.dot.csv": [
            f'\ufeff" ID ",{header[3:].upper()}',
            format_csv_line(make_loan(9005)),
        ],
        "landing/_fix/x.csv": [
            f"{header[3:]},id",
            format_csv_line(make_loan(9006)),
            '"a,b",x"y,"c""',
        ],
        "landing/_batch=1/x.csv": [
            f"{header},id",
            format_csv_line(make_loan(9007)),
            ',"a"""b',
        ],
        "landing/loans_06:00.csv": ["id,,term", format_csv_line(make_loan(9008))],
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, 1)
    ]


def _generate_landing_files(rng: random.Random) -> list[dict]:
    start_times = [
        datetime(2021, 3, 14, 1, 50),
        datetime(2021, 6, 27, 23, 45),
        NOW - timedelta(minutes=25),
    ]
    rows = []
    for file_no in range(240):
        is_csv = rng.random() < 0.8
        suffixes = [".csv", ".CSV"] if is_csv else [".csv ", "_csv"]
        arrived_at = rng.choice(start_times) + timedelta(
            seconds=15 * rng.randrange(120)
        )
        arrived_at += timedelta(microseconds=rng.choice([0, 0, 1]))
        removed_at = arrived_at + timedelta(seconds=15 * rng.randrange(-1, 14))
        rows.append(
            {
                "file_name": f"landing/f{file_no}{rng.choice(suffixes)}",
                "size_bytes": rng.randrange(3),
                "arrived_at": arrived_at,
                "removed_at": None if is_csv and rng.random() < 0.6 else removed_at,
            }
        )
    stuck_file = {
        "file_name": "landing/notes.txt",
        "size_bytes": 0,
        "arrived_at": NOW - timedelta(minutes=1),
    }
    return [*rows, stuck_file]


def _generate_manifest(rng: random.Random) -> list[dict]:
    rows = [
        {
            "file_name": f"landing/f{rng.randrange(1, 12)}.csv",
            "expected_rows": rng.choice([None, 0, 5, 5000]),
            "written_at": NOW - timedelta(days=rng.randrange(2)),
        }
        for _ in range(25)
    ]
    return [
        *rows,
        {"file_name": "landing/no_ids.csv", "expected_rows": 1, "written_at": NOW},
    ]


def _generate_audit_log(rng: random.Random) -> list[dict]:
    tables = [
        ("BRONZE", "LOANS_RAW"),
        ("BRONZE", "X"),
        ("SILVER", "X"),
        ("GOLD", "X"),
        ("gold", "X"),
    ]
    rows = []
    for audit_id in rng.sample(range(-20, 2000), 600):
        layer, table_name = rng.choice(tables)
        rows.append(
            {
                "audit_id": audit_id,
                "layer": layer,
                "table_name": table_name,
                "rows_loaded": rng.choice([None, 0, 10, 25]),
                "rows_rejected": rng.choice([None, 0, 3]),
                "status": rng.choice(
                    ["SUCCESS", "SUCCESS", "FAILED", "FAILED", "PARTIAL"]
                ),
                "started_at": NOW - timedelta(hours=int(rng.expovariate(1 / 150))),
            }
        )
    return rows


def _generate_dashboard_filters() -> list[dict]:
    selections = [
        {},
        {"grades": [], "end_date": date(2015, 3, 1)},
        {"grades": ["A", "A", None, "a"], "regions": ["West", "Other"]},
        {"purposes": [None]},
        {"purposes": ["", 'It\'s "été", No\\'], "terms": [36, 48]},
        {
            "vintage_years": [2010, 2021],
            "statuses": ["Default"],
            "rate_bands": ["High (20%+)"],
        },
        {"risk_segments": [None]},
    ]
    return [
        {"filter_id": filter_id, **selection}
        for filter_id, selection in enumerate(selections)
    ]
