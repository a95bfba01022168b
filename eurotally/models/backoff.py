"""Backoff models that store one estimate per group and fall back to coarser groups when data is sparse.

Fitting is a single aggregation and prediction is a few joins. Neither samples nor iterates, so a model
depends only on its training rows and not on how they are partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from eurotally.operators.lookup import broadcast_if_small
from eurotally.sources.scratch import checkpoint

# Hold out one in five statements for model evaluation.
IS_HELD_OUT = "statement_id % 5 = 0"


def explode_backoff_levels(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Explode each row into one row per ``depth``, with a ``group_id`` hashed from its first ``depth`` features."""
    group_ids_sql = ", ".join(
        _group_id_sql(features[:depth]) for depth in range(len(features) + 1)
    )
    return df.selectExpr(
        "*", f"posexplode(array({group_ids_sql})) AS (depth, group_id)"
    )


@dataclass(frozen=True)
class BackoffModel:
    """Estimates keyed by ``depth`` and ``group_id`` for each prefix of ``features``, from coarse to fine."""

    features: Sequence[str]
    estimates: DataFrame

    @classmethod
    def from_groups(
        cls, features: Sequence[str], groups_df: DataFrame, min_support: int
    ) -> BackoffModel:
        """Build a model from aggregated ``explode_backoff_levels`` groups.

        Keeps the root group and those with ``support >= min_support``. Their remaining columns form the estimate.
        """
        estimates_df = groups_df.filter(f"depth = 0 OR support >= {min_support}").drop(
            "support"
        )
        return cls(features, broadcast_if_small(checkpoint(estimates_df)))

    def attach(self, df: DataFrame) -> DataFrame:
        """Add an ``estimate`` struct from each row's most specific matching group, or null if the model is empty."""
        lookup_df = self.estimates.selectExpr(
            "depth", "group_id", "struct(* EXCEPT (depth, group_id)) AS finer"
        )
        input_columns = df.columns
        for depth in range(len(self.features) + 1):
            df = (
                df.selectExpr(
                    "*", f"{_group_id_sql(self.features[:depth])} AS group_id"
                )
                .join(lookup_df.filter(f"depth = {depth}"), "group_id", "left")
                .selectExpr(
                    *input_columns,
                    f"{'coalesce(finer, estimate)' if depth else 'finer'} AS estimate",
                )
            )
        return df


def compute_held_out_mae(
    predictions_df: DataFrame, label_col: str, prediction_col: str, baseline_expr: str
) -> DataFrame:
    """Compute the mean absolute error of the model and of a constant baseline on held-out rows.

    ``baseline_expr`` is the SQL aggregate that computes the constant from the training rows.
    """
    baseline_value = (
        predictions_df.filter("NOT held_out")
        .selectExpr(f"coalesce({baseline_expr}, 0)")
        .first()[0]
    )
    return predictions_df.filter(f"held_out AND {label_col} IS NOT NULL").selectExpr(
        "count(*) AS held_out_rows",
        f"avg(abs({label_col} - {prediction_col})) AS model_error",
        f"avg(abs({label_col} - double('{baseline_value}'))) AS baseline_error",
    )


def _group_id_sql(features: Sequence[str]) -> str:
    # xxhash64 skips nulls, so prefix each feature with a null indicator to avoid collisions.
    return f"xxhash64({', '.join(['0', *(f'({feature}) IS NULL, {feature}' for feature in features)])})"
