"""Test sketches and models against exact results, reference solvers and held-out loans."""

from datetime import date

import numpy as np
import pytest

from loanmill.analytics.queries import lifetime_default_probability
from loanmill.domain import ACTIVE_STATUSES, DEFAULT_STATUSES, GRADES
from loanmill.models.silver import clean_loans
from loanmill.plain_sql import PlainSql
from loanmill.plans.data_folder import read_valid_loans
from loanmill.scoring import default_risk, loss_severity, queries, sketches
from loanmill.session import stage_as_parquet
from loanmill.sources.releases import ReleaseStore
from tests.support import (
    TODAY,
    SqlResultCache,
    collect_by_key,
    column,
    make_loan,
    collect_records,
)

SPLIT_DATE = date(2017, 1, 1)


@pytest.fixture(scope="module", params=["sf0.01", "awkward"])
def data_dir(request, data_folder):
    return data_folder(request.param)


@pytest.fixture(scope="module")
def exact(data_dir):
    return SqlResultCache(data_dir, PlainSql())


@pytest.fixture(scope="module")
def book(spark, data_folder):
    return stage_as_parquet(read_valid_loans(spark, data_folder("sf0.01")))


def compute_auc(scores, labels) -> float:
    positives = scores[labels == 1].to_numpy()[:, None]
    negatives = scores[labels == 0].to_numpy()
    return ((positives > negatives) + (positives == negatives) / 2).mean()


def compute_log_loss(probabilities, labels) -> float:
    return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()


def test_approx_distinct_loans_are_within_five_percent(spark, data_dir, exact):
    expected = exact.connection.sql("""
        SELECT state, ifnull(month, 'All'), count(*), count(DISTINCT id)
        FROM (
            SELECT id, upper(trim(addr_state, ' ')) AS state, strftime(_loaded_at, '%Y-%m') AS month
            FROM loans_raw WHERE id IS NOT NULL AND addr_state IS NOT NULL)
        GROUP BY state, ROLLUP (month)
    """).fetchall()
    actual = sorted(
        map(tuple, queries.approx_distinct_loans(spark, data_dir).collect())
    )
    assert actual == [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2)) for row in sorted(expected)
    ]


def test_approx_distinct_loans_stay_accurate_when_cardinality_exceeds_sketch_size(
    spark,
):
    bronze_df = spark.range(600_000).selectExpr(
        "string(id DIV 2) AS id",
        "'CA' AS addr_state",
        "make_timestamp_ntz(2021, id % 2 + 1, 1, 0, 0, 0) AS _loaded_at",
    )
    estimates = column(sketches.distinct_loans(bronze_df), "approx_loans")
    assert estimates == pytest.approx([300_000] * 3, rel=0.03)


def test_approx_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dir, exact
):
    loans = exact["clean_loans"].to_pandas()
    actual = collect_records(queries.approx_grade_quantiles(spark, data_dir))
    assert len(actual) == len(GRADES) * 3 * len(sketches.PERCENTILES)
    for row in actual:
        values = loans[loans.grade == row["grade"]][row["measure"]].dropna()
        quantile = row["quantile_value"]
        assert row["loans"] == len(values) and (values == quantile).any()
        assert 100 * (values < quantile).mean() <= row["pct"] + 1
        assert 100 * (values <= quantile).mean() >= row["pct"] - 1


def test_lifetime_default_probability_matches_fixed_point_iteration(
    spark, data_dir, exact
):
    grades = exact["loans_text_cleaned"].to_pandas().set_index("loan_id").grade
    transitions = exact["status_moves"].to_pandas().join(grades, on="id")
    transitions = transitions[
        transitions.grade.isin(GRADES) & transitions.from_status.isin(ACTIVE_STATUSES)
    ]
    transition_counts = {
        key: group.to_status.value_counts().to_dict()
        for key, group in transitions.groupby(["grade", "from_status"])
    }
    probs = {(grade, status): 1.0 for grade in GRADES for status in DEFAULT_STATUSES}
    for _ in range(2000):
        for (grade, status), counts in transition_counts.items():
            weighted_sum = sum(
                count * probs.get((grade, target), 0)
                for target, count in counts.items()
            )
            probs[grade, status] = weighted_sum / sum(counts.values())

    actual = {
        row[:2]: row[2:]
        for row in lifetime_default_probability(spark, data_dir).collect()
    }
    assert actual == {
        key: (sum(target_counts.values()), pytest.approx(probs[key], abs=1e-12))
        for key, target_counts in transition_counts.items()
    }


def test_odds_ratios_match_newtons_method_on_loan_level_data(spark, data_dir, exact):
    loans = exact["clean_loans"].to_pandas()
    loans = loans[(loans.outcome != "active") & loans.term_months.notna()]
    features = [
        loans.grade.map(GRADES.index),
        (loans.fico_avg - 700) / 20,
        loans.dti / 10,
        loans.term_months > 36,
    ]
    design = np.column_stack([np.ones(len(loans)), *features])
    labels = loans.is_default.to_numpy()
    coefficients = np.zeros(5)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ coefficients))
        hessian = design.T @ (design * (probs * (1 - probs))[:, None])
        coefficients += np.linalg.solve(hessian, design.T @ (labels - probs))

    actual = collect_records(queries.default_odds_fit(spark, data_dir))
    assert [row["term"] for row in actual] == [
        "intercept",
        "grade_step",
        "fico_20",
        "dti_10",
        "long_term",
    ]
    assert [row["odds_ratio"] for row in actual] == pytest.approx(
        np.exp(coefficients), rel=1e-9
    )
    assert {(row["loans"], row["defaults"]) for row in actual} == {
        (len(loans), labels.sum())
    }


def test_odds_fit_handles_constant_feature(book):
    actual = collect_by_key(
        default_risk.odds_ratios(book.where("term_months = 60")), "term"
    )
    assert len(actual) == 5 and actual["grade_step"]["odds_ratio"] > 1


def test_default_model_meets_out_of_time_baselines_and_can_be_reloaded(
    spark, tmp_path, book
):
    store = ReleaseStore(spark, tmp_path)
    scores = (
        default_risk.train_and_score(book, store, SPLIT_DATE)
        .toPandas()
        .set_index("loan_id")
    )
    loans = book.toPandas().set_index("loan_id")
    assert sorted(scores.index) == sorted(loans.index[loans.issue_date >= SPLIT_DATE])
    assert scores.default_probability.between(0, 1).all()

    train_loans = loans[
        (loans.issue_date < SPLIT_DATE) & ~loans.loan_status.isin(ACTIVE_STATUSES)
    ]
    closed_loans = scores[scores.is_closed].join(loans.int_rate)
    model_auc = compute_auc(closed_loans.default_probability, closed_loans.is_default)
    assert (
        model_auc >= compute_auc(closed_loans.int_rate, closed_loans.is_default) - 0.02
    )
    baseline_log_loss = compute_log_loss(
        train_loans.is_default.mean(), closed_loans.is_default
    )
    assert (
        compute_log_loss(closed_loans.default_probability, closed_loans.is_default)
        <= 0.98 * baseline_log_loss
    )
    assert store.current().bookmarks["auc_on_newer_loans"] == pytest.approx(
        model_auc, abs=1e-12
    )

    rescored_df = (
        default_risk.load_model(store)
        .transform(book)
        .select("loan_id", "default_probability")
    )
    rescored = (
        rescored_df.toPandas().set_index("loan_id").default_probability[scores.index]
    )
    assert rescored.tolist() == pytest.approx(scores.default_probability.tolist())


def test_holdout_outcomes_do_not_leak_into_scores(spark, tmp_path, bronze):
    train_loans = [
        make_loan(
            n,
            issue_d="Jan-2015",
            grade=GRADES[n % 7],
            loan_status="Default" if n % 5 < n % 7 - 2 else "Fully Paid",
        )
        for n in range(70)
    ]

    def score_holdout_loan(**outcome_fields) -> float:
        holdout_loan = make_loan(
            "new",
            annual_inc=None,
            term=None,
            home_ownership=None,
            revol_util=None,
            **outcome_fields,
        )
        loans_df = clean_loans(bronze([*train_loans, holdout_loan]), TODAY)
        return default_risk.train_and_score(
            loans_df, ReleaseStore(spark, tmp_path), SPLIT_DATE
        ).first()[-1]

    assert score_holdout_loan(loan_status="Fully Paid") == pytest.approx(
        score_holdout_loan(loan_status="Default", total_pymnt="0")
    )


def test_loss_model_beats_baselines_on_holdout_defaults(book):
    holdout_condition = "pmod(xxhash64(loan_id), 3) = 0"
    model = loss_severity.fit_recovery_model(book.where(f"NOT {holdout_condition}"))
    holdout_df = book.where(
        f"{holdout_condition} AND is_default = 1 AND recoveries IS NOT NULL"
    )
    labels_df = holdout_df.selectExpr(
        "loan_id", "greatest(1 - (total_pymnt + recoveries) / loan_amnt, 0) AS lgd"
    )
    loans = (
        loss_severity.predict_losses(holdout_df, model)
        .join(labels_df, "loan_id")
        .toPandas()
    )

    def compute_rmse(predictions) -> float:
        return ((predictions - loans.lgd) ** 2).mean() ** 0.5

    assert len(loans) > 200
    assert compute_rmse(loans.predicted_lgd) < 0.3 * compute_rmse(loans.lgd.mean())
    assert compute_rmse(loans.predicted_lgd) < 0.8 * compute_rmse(loans.unpaid_share)


def test_loss_model_beats_baselines_on_unseen_completed_workouts_scored_as_active(
    spark, data_folder, book
):
    unseen_df = read_valid_loans(spark, data_folder("sf0.1")).join(
        book, "loan_id", "left_anti"
    )
    months_unpaid = "loan_age_months - try_divide(total_pymnt, installment)"
    completed_workouts_df = stage_as_parquet(
        unseen_df.where(
            f"is_default = 1 AND {months_unpaid} >= {loss_severity.WORKOUT_MONTHS}"
        )
        .where("recoveries IS NOT NULL")
        .selectExpr(
            "*", "greatest(1 - (total_pymnt + recoveries) / loan_amnt, 0) AS lgd"
        )
    )
    simulated_active_df = completed_workouts_df.drop(
        "is_default", "recoveries"
    ).selectExpr("*", "0 AS is_default", "0 AS recoveries")
    predictions_df = loss_severity.predict_losses(
        simulated_active_df, loss_severity.fit_recovery_model(book)
    )
    loans = predictions_df.join(
        completed_workouts_df.select("loan_id", "lgd"), "loan_id"
    ).toPandas()

    def compute_rmse(predictions) -> float:
        return ((predictions - loans.lgd) ** 2).mean() ** 0.5

    assert len(loans) > 1000
    assert compute_rmse(loans.predicted_lgd) < 0.3 * compute_rmse(loans.lgd.mean())
    assert compute_rmse(loans.predicted_lgd) < 0.8 * compute_rmse(loans.unpaid_share)


def test_every_active_loan_has_bounded_lgd_prediction(spark, data_dir, exact):
    actual = collect_by_key(
        queries.loss_given_default_model(spark, data_dir), "loan_id"
    )
    assert actual.keys() == {
        r["loan_id"]
        for r in exact["clean_loans"].to_pylist()
        if r["outcome"] == "active"
    }
    assert all(
        0 <= row["predicted_lgd"] <= row["unpaid_share"] <= 1 for row in actual.values()
    )


@pytest.mark.parametrize("statuses", [[], ["Fully Paid"], ["Fully Paid", "Default"]])
def test_models_handle_empty_or_minimal_training_data(
    spark, tmp_path, bronze, statuses
):
    train_loans = [
        make_loan(n, issue_d="Jan-2015", loan_status=status, grade=GRADES[n])
        for n, status in enumerate(statuses)
    ]
    loans_df = stage_as_parquet(
        clean_loans(bronze([*train_loans, make_loan("new")]), TODAY)
    )
    assert column(default_risk.odds_ratios(loans_df), "loans") == [len(statuses)] * 5
    (score,) = collect_records(
        default_risk.train_and_score(
            loans_df, ReleaseStore(spark, tmp_path), SPLIT_DATE
        )
    )
    assert 0 < score["default_probability"] < 1
    assert column(loss_severity.predict_active_loan_losses(loans_df), "loan_id") == [
        "new"
    ]
