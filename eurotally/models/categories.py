"""Predict the asset category of a leg from its other columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from eurotally.functions.securities import extract_underlying
from eurotally.models.backoff import IS_HELD_OUT, BackoffModel, explode_backoff_levels
from eurotally.operators.grouping import summarize
from eurotally.schemas import LINE_KEY

# Ordered from most to least predictive. The symbol 'ZUVOX 17JAN20 45 P' has the shape 'A 9A9 9 A'.
_FEATURES = {
    "symbol_shape": "regexp_replace(regexp_replace(symbol, '[A-Z]+', 'A'), '[0-9][0-9.]*', '9')",
    "has_result": "realized_pl IS NOT NULL",
    "root_length": f"length({extract_underlying('symbol')})",
    "contract_size": "int(rint(log10(abs(try_divide(double(basis), double(quantity) * double(price))))))",
    "fee_per_unit": "int(rint(log10(abs(try_divide(double(fee), double(quantity))))))",
}
_MIN_LEGS = 5


def build_category_examples(feed_df: DataFrame) -> DataFrame:
    """Return deduplicated legs with their features and ``label``, the trimmed category before any hyphen."""
    return feed_df.selectExpr(
        *LINE_KEY,
        f"{IS_HELD_OUT} AS held_out",
        "trim(substring_index(asset_category, '-', 1)) AS label",
        *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
    ).distinct()


@dataclass(frozen=True)
class CategoryModel:
    """Classifier that predicts the most frequent training label in a leg's most specific backoff group."""

    labels: BackoffModel

    @classmethod
    def fit(cls, examples_df: DataFrame) -> CategoryModel:
        """Find the most frequent label per group, breaking ties by the label that sorts first."""
        features = list(_FEATURES)
        label_counts_df = summarize(
            examples_df.filter("label IS NOT NULL"),
            [*features, "label"],
            "count(*) AS legs",
        )
        backoff_counts_df = summarize(
            explode_backoff_levels(label_counts_df, features),
            ["depth", "group_id", "label"],
            "sum(legs) AS legs",
        )
        top_labels_df = summarize(
            backoff_counts_df,
            ["depth", "group_id"],
            "sum(legs) AS support",
            "min_by(label, struct(-legs, label)) AS label",
        )
        return cls(BackoffModel.from_groups(features, top_labels_df, _MIN_LEGS))

    def predict(self, examples_df: DataFrame) -> DataFrame:
        """Return the actual and ``predicted`` label for each leg."""
        return self.labels.attach(examples_df).selectExpr(
            *LINE_KEY, "held_out", "label", "estimate.label AS predicted"
        )


def evaluate_category_model(predictions_df: DataFrame) -> DataFrame:
    """Compute per-label accuracy on held-out legs."""
    return summarize(
        predictions_df.filter("held_out AND label IS NOT NULL"),
        ["label"],
        "count(*) AS held_out_rows",
        "avg(int(predicted <=> label)) AS accuracy",
    )
