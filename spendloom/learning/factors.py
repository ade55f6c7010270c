"""Multiplicative models, fitted by iterative proportional fitting.

A cell is one combination of labels with an ``actual`` and an ``expected`` total. The model explains the
difference by one factor per label. Cells are sufficient statistics, so the facts are read only once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from spendloom.operators.relational import aggregate, join_null_safe, stack
from spendloom.sources.scratch import ScratchSpace


def fit_factors(
    cells: DataFrame,
    dimensions: Sequence[str],
    passes: int,
    scratch: ScratchSpace,
    prior: float = 0.0,
) -> DataFrame:
    """Fit the model and return one row per ``label_kind`` and ``label``, with its ``factor`` and ``actual`` total.

    Each pass iterates over the dimensions and sets each label's factor so that its fitted and actual totals match.
    ``prior`` is added to both totals to shrink the factors of sparse labels towards 1. The cells are materialized
    once; each step materializes only the factors of one dimension.
    """
    cells, factors = scratch.materialize(cells), {}
    for dim in list(dimensions) * passes:
        fitted = _with_factor_product(
            cells,
            {other: factor_df for other, factor_df in factors.items() if other != dim},
        )
        factor_expr = (
            f"(sum(actual) + {prior}D) / (sum(expected * factor) + {prior}D) AS factor"
        )
        label_factors = aggregate(fitted, [dim], factor_expr, "sum(actual) AS actual")
        factors[dim] = scratch.materialize(
            label_factors.withColumnRenamed(dim, "label")
        )
    return stack(
        factor_df.selectExpr(f"'{dim}' AS label_kind", "*")
        for dim, factor_df in factors.items()
    )


def apply_factors(
    df: DataFrame, factors: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Add ``factor``, the product of the factors of a row's labels. Unseen labels default to 1."""
    return _with_factor_product(
        df, {dim: factors.filter(f"label_kind = '{dim}'") for dim in dimensions}
    )


def _with_factor_product(df: DataFrame, factors: Mapping[str, DataFrame]) -> DataFrame:
    columns = df.columns
    for dim, factor_df in factors.items():
        df = join_null_safe(
            df,
            factor_df.selectExpr(f"label AS {dim}", f"factor AS {dim}_factor"),
            [dim],
            "left",
        )
    product = " * ".join(["1D", *(f"coalesce({dim}_factor, 1)" for dim in factors)])
    return df.selectExpr(*columns, f"{product} AS factor")
