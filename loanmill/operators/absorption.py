"""Absorption probabilities for any number of Markov chains with a small state space."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanmill.functions.expressions import (
    to_select_exprs,
    literal,
    to_named_columns,
    is_in,
)


def absorption_probability(
    transitions: DataFrame,
    chain_col: str,
    *,
    transient: Sequence[str],
    hits: Sequence[str],
    misses: Sequence[str],
) -> DataFrame:
    """Compute the probability of absorption in ``hits`` for each transient state with a transition.

    ``transitions`` has ``chain_col``, ``source``, ``target`` and ``weight``. The result has
    ``chain_col``, ``source``, its total outgoing ``weight``, and ``probability``.

    The solution is exact rather than iterative: transient states are eliminated one at a time by
    redistributing their inflow over their outgoing transitions. A state that has no outgoing
    transitions or is in a closed cycle never reaches ``hits``.
    """
    targets_by_col = {f"to_{index}": (state,) for index, state in enumerate(transient)}
    targets_by_col |= {"to_hit": hits, "to_miss": misses}
    sum_exprs = {
        col: f"double(sum(if({is_in('target', targets)}, weight, 0)))"
        for col, targets in targets_by_col.items()
    }
    matrix = (
        transitions.filter(is_in("source", transient))
        .groupBy(chain_col, "source")
        .agg(*to_named_columns(weight="sum(weight)", **sum_exprs))
    )

    remaining_cols = list(targets_by_col)
    for state in transient:
        inflow = remaining_cols.pop(0)
        outflow = " + ".join(remaining_cols)
        exit_probs = ", ".join(
            f"try_divide({col}, {outflow}) AS {col}" for col in remaining_cols
        )
        exits_expr = f"if(source = {literal(state)} AND {outflow} > 0, struct({exit_probs}), NULL)"
        updated_weights = {
            col: f"{col} + {inflow} * coalesce(exits.{col}, {int(col == 'to_miss')})"
            for col in remaining_cols
        }
        matrix = matrix.selectExpr(
            "*", f"max({exits_expr}) OVER (PARTITION BY {chain_col}) AS exits"
        )
        matrix = matrix.selectExpr(
            chain_col, "source", "weight", *to_select_exprs(updated_weights)
        )
    return matrix.selectExpr(
        chain_col, "source", "weight", "to_hit / (to_hit + to_miss) AS probability"
    )
