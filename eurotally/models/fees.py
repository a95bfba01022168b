"""Estimate the broker's tariffs (fee schedules) from the fees it charged."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from eurotally.models.backoff import (
    IS_HELD_OUT,
    BackoffModel,
    explode_backoff_levels,
    compute_held_out_mae,
)
from eurotally.operators.grouping import summarize
from eurotally.schemas import LINE_KEY

# Expiries and assignments have no price and use a separate tariff.
_TARIFF_KEY = ("is_unpriced", "product", "currency")
_MIN_LEGS = 20
_LARGE_TRADE_EUR = 10_000
# Keeps the fit stable when units and value are collinear.
_RIDGE_PENALTY = 1e-3

# Terms whose weighted means are the moments needed to regress fee (f) on units (u) and value (v).
_MOMENTS = {
    "u": "units",
    "v": "value_eur",
    "f": "fee_eur",
    "uu": "units * units",
    "vv": "value_eur * value_eur",
    "uv": "units * value_eur",
    "uf": "units * fee_eur",
    "vf": "value_eur * fee_eur",
}


def build_fee_examples(legs_df: DataFrame) -> DataFrame:
    """Build features and the target fee for legs with a non-null quantity and price."""
    return legs_df.filter("quantity IS NOT NULL AND price IS NOT NULL").selectExpr(
        *LINE_KEY,
        f"{IS_HELD_OUT} AS held_out",
        "fee / rate AS fee_eur",
        "price = 0 AS is_unpriced",
        "trim(substring_index(asset_category, '-', 1)) AS product",
        "currency",
        "abs(double(quantity)) AS units",
        "abs(double(quantity) * double(price)) / rate AS value_eur",
    )


@dataclass(frozen=True)
class FeeModel:
    """Linear fee model per product and currency: a base amount plus rates per unit and per EUR of trade value."""

    tariffs: BackoffModel

    @classmethod
    def fit(cls, examples_df: DataFrame) -> FeeModel:
        """Fit all tariffs by weighted least squares in a single pass.

        Large trades are downweighted because their fees have higher variance. The weight must not depend
        on the fee itself, or a rebate on a large trade would bias the whole tariff.
        """
        weighted_df = examples_df.filter("fee_eur IS NOT NULL").selectExpr(
            "*", f"1 / (1 + value_eur / {_LARGE_TRADE_EUR}) AS weight"
        )
        weighted_sums_df = summarize(
            weighted_df,
            _TARIFF_KEY,
            "count(*) AS support",
            "sum(weight) AS weight",
            *(f"sum(weight * {expr}) AS {name}" for name, expr in _MOMENTS.items()),
        )
        moments_df = summarize(
            explode_backoff_levels(weighted_sums_df, _TARIFF_KEY),
            ["depth", "group_id"],
            "sum(support) AS support",
            *(f"try_divide(sum({name}), sum(weight)) AS {name}" for name in _MOMENTS),
        )
        covariances_df = moments_df.selectExpr(
            "*",
            f"(uu - u * u) * (1 + {_RIDGE_PENALTY}) + 1e-9 * (uu + 1) AS var_u",
            f"(vv - v * v) * (1 + {_RIDGE_PENALTY}) + 1e-9 * (vv + 1) AS var_v",
            "uv - u * v AS cov_uv",
            "uf - u * f AS cov_uf",
            "vf - v * f AS cov_vf",
        )
        determinant = "var_u * var_v - cov_uv * cov_uv"
        coefficients_df = covariances_df.selectExpr(
            "*",
            f"try_divide(cov_uf * var_v - cov_vf * cov_uv, {determinant}) AS per_unit",
            f"try_divide(cov_vf * var_u - cov_uf * cov_uv, {determinant}) AS per_eur",
        ).selectExpr(
            "depth",
            "group_id",
            "support",
            "f - per_unit * u - per_eur * v AS base",
            "per_unit",
            "per_eur",
        )
        return cls(BackoffModel.from_groups(_TARIFF_KEY, coefficients_df, _MIN_LEGS))

    def predict(self, examples_df: DataFrame) -> DataFrame:
        """Return each example's actual fee and ``predicted_fee_eur``, which is 0 if there is no finite estimate."""
        fee_expr = (
            "estimate.base + estimate.per_unit * units + estimate.per_eur * value_eur"
        )
        return self.tariffs.attach(examples_df).selectExpr(
            *LINE_KEY,
            "held_out",
            "fee_eur",
            f"if(abs({fee_expr}) < double('infinity'), {fee_expr}, 0) AS predicted_fee_eur",
        )


def evaluate_fee_model(predictions_df: DataFrame) -> DataFrame:
    """Compare the model's held-out MAE with a baseline that always predicts the median training fee."""
    return compute_held_out_mae(
        predictions_df,
        "fee_eur",
        "predicted_fee_eur",
        "percentile_approx(fee_eur, 0.5)",
    )
