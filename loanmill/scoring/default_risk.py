"""Default risk modeling: odds ratios of risk factors and per-loan probability of default."""

from __future__ import annotations

import logging
import math
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from loanmill.analytics.segments import IS_CLOSED
from loanmill.functions.expressions import literal, to_named_columns
from loanmill.operators.frames import create_literal_df
from loanmill.operators.separation import exact_auc
from loanmill.scoring.logistic import (
    GRADE_STEP,
    LONG_TERM,
    ORIGINATION_COLUMNS,
    ORIGINATION_FEATURES,
    fit_logistic,
)
from loanmill.session import checkpoint_df, run_concurrently, stage_as_parquet
from loanmill.sources.releases import ReleaseStore

log = logging.getLogger(__name__)

# Predictor units: one grade, 20 FICO points, 10 DTI points, and a long-term indicator.
ODDS_TERMS = {
    "grade_step": GRADE_STEP,
    "fico_20": "(fico_avg - 700) / 20",
    "dti_10": "dti / 10",
    "long_term": LONG_TERM,
}


def odds_ratios(loans: DataFrame) -> DataFrame:
    """Estimate the adjusted odds ratio of default per unit of each predictor, on closed loans.

    Fits an unregularized maximum-likelihood logistic regression. Loans with identical predictors
    are pre-aggregated, which preserves the likelihood. Validation caps the number of groups at 1.6
    million, bounding iteration cost for any portfolio. Ratios are null unless both classes occur.
    """
    grouped_loans = checkpoint_df(
        loans.filter(f"{IS_CLOSED} AND term_months IS NOT NULL")
        .groupBy(*to_named_columns(**ODDS_TERMS))
        .agg(
            *to_named_columns(
                loans="count(*)", defaults="sum(is_default)", label="avg(is_default)"
            )
        )
    )
    totals = (
        grouped_loans.agg(
            *to_named_columns(loans="sum(loans)", defaults="sum(defaults)")
        )
        .fillna(0)
        .first()
    )

    ratios = [None] * (len(ODDS_TERMS) + 1)
    if 0 < totals.defaults < totals.loans:
        train_df = VectorAssembler(
            inputCols=list(ODDS_TERMS), outputCol="features"
        ).transform(grouped_loans)
        regression = GeneralizedLinearRegression(
            family="binomial", weightCol="loans", tol=1e-7
        )
        model = regression.fit(train_df)
        ratios = [
            _odds_ratio(coefficient)
            for coefficient in (model.intercept, *model.coefficients)
        ]
    return create_literal_df(
        loans.sparkSession,
        {
            "term": "string",
            "odds_ratio": "double",
            "loans": "bigint",
            "defaults": "bigint",
        },
        [
            (term, ratio, *totals)
            for term, ratio in zip(["intercept", *ODDS_TERMS], ratios)
        ],
    )


def train_and_score(
    loans: DataFrame, store: ReleaseStore, split_date: date
) -> DataFrame:
    """Train on closed loans issued before ``split_date`` and score all loans issued from then on.

    The model uses only features known at origination. It is published to ``store`` together with
    its out-of-time AUC on the newer closed loans, which are held out from training.
    """
    is_newer = f"issue_date >= {literal(split_date)} AS is_newer"
    staged_loans = stage_as_parquet(
        loans.selectExpr(
            "loan_id",
            f"{IS_CLOSED} AS is_closed",
            "is_default",
            is_newer,
            *ORIGINATION_COLUMNS,
        )
    )
    train_df = staged_loans.filter("is_closed AND NOT is_newer")
    model = fit_logistic(
        train_df, ORIGINATION_FEATURES, "is_default", "default_probability"
    )
    scores = model.transform(staged_loans.filter("is_newer"))
    scores = scores.select("loan_id", "is_closed", "is_default", "default_probability")

    draft = store.draft()
    auc, _ = run_concurrently(
        store.spark,
        [lambda: area_under_curve(scores), lambda: model.save(f"{draft.folder}/model")],
    )
    draft.publish(trained_before=split_date.isoformat(), auc_on_newer_loans=auc)
    log.info(
        "Default model trained before %s has AUC %s on newer closed loans",
        split_date,
        auc,
    )
    return scores


def load_model(store: ReleaseStore) -> PipelineModel:
    """Load the latest model published by ``train_and_score``, for scoring valid Silver loans."""
    return PipelineModel.load(f"{store.current().folder}/model")


def area_under_curve(scores: DataFrame) -> float | None:
    """Return the exact AUC on closed loans, or None unless both classes occur."""
    return exact_auc(
        scores.filter("is_closed"), "default_probability", "is_default = 1"
    )


def _odds_ratio(coefficient: float) -> float | None:
    """Return ``exp(coefficient)``, or None if the fit diverged (e.g. under complete separation)."""
    return math.exp(coefficient) if abs(coefficient) < 700 else None
