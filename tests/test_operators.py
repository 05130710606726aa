"""Test the skew-safe operators against brute-force reference implementations."""

import itertools
import random
import statistics
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql.functions import asc, desc
from pyspark.sql.pandas.types import from_arrow_schema

from loanmill.operators.absorption import absorption_probability
from loanmill.operators.latest import max_row_per_key
from loanmill.operators.median import exact_median
from loanmill.operators.running import with_row_number, with_running_aggregate
from loanmill.operators.runs import collapse_runs
from loanmill.operators.separation import compute_auc_ks
from tests.support import collect_by_key, collect_records


@pytest.fixture
def frame(spark):
    def create_df(column_names: str, rows):
        table = pa.table(list(map(list, zip(*rows))), column_names.split())
        schema = from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
        return spark.createDataFrame(table, schema).repartition(5)

    return create_df


def test_max_row_per_key_compares_left_to_right_with_nulls_lowest(frame):
    rows = [
        (1, "a", "z"),
        (1, "b", None),
        (2, None, "z"),
        (2, "", "a"),
        (3, "\uffff", "a"),
        (3, "🏠", "b"),
    ]
    result_df = max_row_per_key(
        frame("k x y", rows), ["k"], ["x", "y"], rows="count(*)"
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, "b", None, 2),
        (2, "", "a", 2),
        (3, "🏠", "b", 2),
    ]


@pytest.mark.usefixtures("one_or_many_partitions")
@pytest.mark.parametrize("order", [asc, desc])
@pytest.mark.parametrize("function", [sum, min])
def test_running_aggregate_continues_across_partitions(frame, function, order):
    rng = random.Random(2)
    rows = [(t, rng.randrange(-50, 50)) for t in rng.sample(range(900), 150)]
    rows.sort(reverse=order is desc)
    result_df = with_running_aggregate(
        frame("t v", rows), "r", function.__name__, "v", order("t")
    )
    expected = {
        t: function(v for _, v in rows[: index + 1])
        for index, (t, _) in enumerate(rows)
    }
    assert {row["t"]: row["r"] for row in collect_records(result_df)} == expected


@pytest.mark.usefixtures("one_or_many_partitions")
def test_row_number_continues_across_partitions(frame):
    values = random.Random(1).sample(range(10_000), 300)
    result_df = with_row_number(frame("v", zip(values)), "n", desc("v"))
    assert dict(result_df.collect()) == {
        v: n for n, v in enumerate(sorted(values, reverse=True), 1)
    }


def test_collapse_runs_merges_across_days_and_preserves_intraday_changes(frame):
    rng = random.Random(3)
    timelines = {
        key: [
            (
                datetime(2021, 3, 10) + timedelta(hours=hour),
                rng.choice(["a", "a", "a", "b", None]),
            )
            for hour in sorted(rng.sample(range(400), size))
        ]
        for key, size in enumerate([1, 2, 5, 20, 60, 150, 400])
    }
    expected = set()
    for key, timeline in timelines.items():
        runs = [
            list(run)
            for _, run in itertools.groupby(timeline, key=lambda event: event[1])
        ]
        for run, next_run in zip(runs, [*runs[1:], [(None, None)]]):
            expected.add((key, run[0][1], run[0][0], *next_run[0], len(run)))

    rows = [(key, *event) for key, timeline in timelines.items() for event in timeline]
    actual = [
        tuple(row.values())
        for row in collect_records(collapse_runs(frame("k t v", rows), "k", "t", "v"))
    ]
    assert len(actual) == len(expected) and set(actual) == expected


def test_exact_median(frame):
    rng = random.Random(4)
    groups = {
        "single": [(0.3, 1)],
        "far apart": [(-5.0, 2), (1e15, 2)],
        "one bucket": [
            (1 + rng.random() * 1e-6, rng.randrange(1, 4)) for _ in range(200)
        ],
        "hot value": [(0.0, 300), *((rng.random(), 1) for _ in range(300))],
        "repeated": [
            (rng.randrange(-3, 4) / 7, rng.randrange(1, 4)) for _ in range(101)
        ],
    }
    rows = [(name, *pair) for name, pairs in groups.items() for pair in pairs]
    actual = collect_by_key(exact_median(frame("g v w", rows), ["g"], "v", "w"), "g")
    for name, pairs in groups.items():
        assert actual[name]["median"] == statistics.median(
            v for v, w in pairs for _ in range(w)
        )


def test_auc_and_ks_match_brute_force(frame):
    rng = random.Random(5)
    positives = [rng.randrange(3, 12) for _ in range(40)]
    negatives = [rng.randrange(9) for _ in range(70)]
    rows = (
        [("both", s, True) for s in positives]
        + [("both", s, False) for s in negatives]
        + [("one", 1, True)]
    )
    actual = collect_by_key(
        compute_auc_ks(frame("g s bad", rows), ["g"], "s", "bad"), "g"
    )

    concordance = [
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ]
    cdf_diffs = [
        sum(s <= t for s in positives) / 40 - sum(s <= t for s in negatives) / 70
        for t in range(12)
    ]
    assert actual["both"]["auc"] == pytest.approx(statistics.mean(concordance))
    assert actual["both"]["ks"] == pytest.approx(max(map(abs, cdf_diffs)))
    assert (actual["one"]["negatives"], actual["one"]["auc"], actual["one"]["ks"]) == (
        0,
        None,
        None,
    )


def test_absorption_probability_matches_fixed_point_iteration(frame):
    rng = random.Random(6)
    chains = {
        0: {("a", "b"): 1, ("b", "a"): 1},
        1: {("a", "a"): 1, ("b", "a"): 1, ("b", "hit"): 3},
        2: {("a", "d"): 1, ("a", "hit"): 1, ("hit", "miss"): 9},
    }
    for chain in range(3, 60):
        edges = itertools.product("abcd", [*"abcd", "hit", "miss"])
        chains[chain] = {
            edge: rng.randrange(1, 6) for edge in edges if rng.random() < 0.3
        }

    expected = {}
    for chain, transitions in chains.items():
        outgoing_weights = {
            s: total
            for s in "abcd"
            if (total := sum(w for e, w in transitions.items() if e[0] == s))
        }
        probs = {"hit": 1.0}
        for _ in range(3000):
            for state, total in outgoing_weights.items():
                weighted_probs = (
                    w * probs.get(t, 0)
                    for (s, t), w in transitions.items()
                    if s == state
                )
                probs[state] = sum(weighted_probs) / total
        expected |= {(chain, state): probs[state] for state in outgoing_weights}

    rows = [
        (chain, *edge, weight)
        for chain, transitions in chains.items()
        for edge, weight in transitions.items()
    ]
    result_df = absorption_probability(
        frame("chain source target weight", rows),
        "chain",
        transient="abcd",
        hits=["hit"],
        misses=["miss"],
    )
    assert {
        (r["chain"], r["source"]): r["probability"] for r in collect_records(result_df)
    } == pytest.approx(expected)
