"""Discrimination metrics for binary classification scores: ROC AUC and Kolmogorov-Smirnov (KS)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanmill.functions.arithmetic import ratio
from loanmill.functions.expressions import to_named_columns
from loanmill.operators.running import with_running_aggregate

_HALF_WINS = (
    "sum(CAST(positives AS DECIMAL(18, 0)) * (2 * negatives_so_far - negatives))"
)
_AUC = ratio(_HALF_WINS, "2D * sum(positives) * sum(negatives)")


def compute_auc_ks(
    df: DataFrame, keys: Sequence[str], score: str, is_positive: str
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and a discrete score's exact ``auc`` and ``ks`` by group.

    ``auc`` is the fraction of positive-negative pairs in which the positive scores higher, with
    ties counted as half; ``ks`` is the maximum distance between the two cumulative distributions.
    Both are null if either class is empty. Pairs are never materialised: rows are counted per score
    and only that histogram is sorted within each group. For a continuous score, use ``exact_auc``.
    """
    partition_spec = f"PARTITION BY {', '.join(keys)}"
    count_cols = ("positives", "negatives")
    histogram = _histogram(df, keys, score, is_positive).selectExpr(
        "*",
        *(
            f"sum({col}) OVER ({partition_spec} ORDER BY _score) AS {col}_so_far"
            for col in count_cols
        ),
        *(f"sum({col}) OVER ({partition_spec}) AS all_{col}" for col in count_cols),
    )
    cdf_diff = " - ".join(ratio(f"{col}_so_far", f"all_{col}") for col in count_cols)
    metrics = to_named_columns(
        positives="sum(positives)",
        negatives="sum(negatives)",
        auc=_AUC,
        ks=f"max(abs({cdf_diff}))",
    )
    return histogram.groupBy(*keys).agg(*metrics)


def exact_auc(df: DataFrame, score: str, is_positive: str) -> float | None:
    """Compute the exact AUC over all rows. A distributed sort handles scores of any cardinality."""
    histogram = _histogram(df, [], score, is_positive)
    ranked = with_running_aggregate(
        histogram, "negatives_so_far", "sum", "negatives", "_score"
    )
    return ranked.selectExpr(_AUC).first()[0]


def _histogram(
    df: DataFrame, keys: Sequence[str], score: str, is_positive: str
) -> DataFrame:
    counts = to_named_columns(
        positives=f"count_if({is_positive})", negatives=f"count_if(NOT ({is_positive}))"
    )
    return df.groupBy(*keys, *to_named_columns(_score=score)).agg(*counts)
