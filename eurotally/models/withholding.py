"""Estimate the expected withholding tax rate on dividends."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from eurotally.functions.money import sum_net
from eurotally.ledgers.cash import IS_DIVIDEND, IS_WITHHOLDING, CashLedger
from eurotally.models.backoff import (
    IS_HELD_OUT,
    BackoffModel,
    explode_backoff_levels,
    compute_held_out_mae,
)
from eurotally.operators.grouping import summarize

_PAYER_KEY = ("statement_id", "currency", "symbol", "country")
_FEATURES = ("country", "currency", "symbol")
_MIN_PAYERS = 8


def build_withholding_examples(cash_ledger: CashLedger) -> DataFrame:
    """Compute the ``withheld_share`` of gross dividends per statement, currency, symbol and country."""
    totals_df = summarize(
        cash_ledger.described().filter("symbol IS NOT NULL"),
        _PAYER_KEY,
        f"{sum_net('amount', IS_DIVIDEND)} AS gross",
        f"{sum_net('-amount', IS_WITHHOLDING)} AS withheld",
    )
    return totals_df.filter("gross > 0").selectExpr(
        *_PAYER_KEY,
        f"{IS_HELD_OUT} AS held_out",
        "double(withheld) / double(gross) AS withheld_share",
    )


@dataclass(frozen=True)
class WithholdingModel:
    """Median withholding rate by country, then currency and symbol. The median is robust to missing or excess tax."""

    shares: BackoffModel

    @classmethod
    def fit(cls, examples_df: DataFrame) -> WithholdingModel:
        """Fit the median rate per group.

        Rates are clamped to [0, 1] and rounded to 0.1%, so each median tracks at most 1,001 distinct values.
        """
        medians_df = summarize(
            explode_backoff_levels(examples_df, _FEATURES),
            ["depth", "group_id"],
            "count(*) AS support",
            "median(round(least(greatest(withheld_share, 0), 1), 3)) AS share",
        )
        return cls(BackoffModel.from_groups(_FEATURES, medians_df, _MIN_PAYERS))

    def predict(self, examples_df: DataFrame) -> DataFrame:
        """Add ``expected_share``, the predicted withholding rate between 0 and 1."""
        return self.shares.attach(examples_df).selectExpr(
            *examples_df.columns, "coalesce(estimate.share, 0) AS expected_share"
        )


def evaluate_withholding_model(predictions_df: DataFrame) -> DataFrame:
    """Compare the model's held-out MAE with a baseline that always predicts the mean training rate."""
    return compute_held_out_mae(
        predictions_df, "withheld_share", "expected_share", "avg(withheld_share)"
    )
