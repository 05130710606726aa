"""Logistic regression models with features defined as SQL expressions over Silver columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from loanmill.functions.expressions import to_select_exprs, literal, to_named_columns

GRADE_STEP = "ascii(grade) - ascii('A')"
LONG_TERM = "if(term_months > 36, 1, 0)"


def clamp(expr: str, low: float, high: float, missing: float) -> str:
    """Build SQL that imputes nulls and clips ``expr``, so that an outlier cannot skew a fit."""
    return f"least(greatest(coalesce({expr}, {missing}), {low}), {high})"


# Columns known at origination and the features derived from them, each scaled to a spread of
# about one.
ORIGINATION_COLUMNS = """
    grade int_rate fico_avg term_months loan_amnt dti annual_inc revol_util inq_last_6mths
    delinq_2yrs pub_rec credit_history_years home_ownership verification_status purpose_category
""".split()
ORIGINATION_FEATURES = {
    "grade": GRADE_STEP,
    "rate": "int_rate / 5",
    "fico": "fico_avg / 40",
    "long_term": LONG_TERM,
    "amount": "ln(loan_amnt)",
    "dti": f"{clamp('dti', 0, 60, missing=0)} / 10",
    "income": f"ln({clamp('annual_inc', 5_000, 500_000, missing=65_000)})",
    "utilisation": f"{clamp('revol_util', 0, 150, missing=50)} / 25",
    "inquiries": clamp("inq_last_6mths", 0, 6, missing=0),
    "delinquencies": clamp("delinq_2yrs", 0, 4, missing=0),
    "public_records": clamp("pub_rec", 0, 3, missing=0),
    "credit_history": f"{clamp('credit_history_years', 0, 40, missing=15)} / 10",
    "renter": "if(home_ownership = 'Rent', 1, 0)",
    "unverified": "if(verification_status = 'Not Verified', 1, 0)",
    "business": "if(purpose_category = 'Business', 1, 0)",
    "debt_related": "if(purpose_category = 'Debt Related', 1, 0)",
}

# L2 regularization strength in equivalent rows: dominant on tiny datasets, negligible on large.
_PRIOR_ROWS = 10.0


def fit_logistic(
    df: DataFrame,
    features: Mapping[str, str],
    label: str,
    output_col: str,
    weight: str = "1",
) -> PipelineModel:
    """Fit a model that adds ``output_col``, the expected value of a fractional or binary ``label``.

    The pipeline includes the feature expressions, so a saved model scores Silver loans directly.
    The IRLS solver needs about six passes over ``df``, which should be cheap to re-read.
    If the label is constant, fitting is skipped and the model predicts its smoothed mean.
    """
    train_df = df.selectExpr(
        "*", f"double({label}) AS label", f"double({weight}) AS weight"
    )
    aggregates = to_named_columns(
        rows="count(*)", total="sum(label)", varies="min(label) < max(label)"
    )
    label_stats = train_df.agg(*aggregates).first()
    if not label_stats.varies:
        mean = ((label_stats.total or 0.0) + 0.5) / (label_stats.rows + 1)
        return PipelineModel(
            [_add_columns_transformer(f"{literal(mean)} AS {output_col}")]
        )

    feature_columns = {
        f"_feature_{name}": f"double({expr})" for name, expr in features.items()
    }
    feature_stages = [
        _add_columns_transformer(", ".join(to_select_exprs(feature_columns))),
        VectorAssembler(inputCols=list(feature_columns), outputCol="features"),
    ]
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        regParam=_PRIOR_ROWS / label_stats.rows,
        tol=1e-4,
        predictionCol=output_col,
    )
    return PipelineModel(
        [
            *feature_stages,
            regression.fit(PipelineModel(feature_stages).transform(train_df)),
        ]
    )


def _add_columns_transformer(select_exprs: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {select_exprs} FROM __THIS__")
