"""Train each model, write its evaluation metrics and score all rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from eurotally.ledgers.cash import CashLedger
from eurotally.models.categories import (
    CategoryModel,
    build_category_examples,
    evaluate_category_model,
)
from eurotally.models.fees import FeeModel, build_fee_examples, evaluate_fee_model
from eurotally.models.styles import (
    summarize_clusters,
    cluster_styles,
    compute_trading_mix,
)
from eurotally.models.withholding import (
    WithholdingModel,
    build_withholding_examples,
    evaluate_withholding_model,
)
from eurotally.sources.scratch import checkpoint, stage_to_parquet
from eurotally.sources.tables import Table

_MAX_LOGGED_ROWS = 20

_log = logging.getLogger(__name__)


def score_fees(legs: DataFrame, output_dir: str) -> DataFrame:
    """Predict each leg's fee and write the holdout error to the ``fee_model_quality`` table."""
    examples = stage_to_parquet(build_fee_examples(legs), "fee-examples")
    predictions = FeeModel.fit(examples.filter("NOT held_out")).predict(examples)
    _write_and_log_metrics(
        evaluate_fee_model(predictions), f"{output_dir}/fee_model_quality"
    )
    return predictions


def score_withholding(cash: CashLedger, output_dir: str) -> DataFrame:
    """Predict withholding rates and write the holdout error to the ``withholding_model_quality`` table."""
    examples = checkpoint(build_withholding_examples(cash))
    predictions = WithholdingModel.fit(examples.filter("NOT held_out")).predict(
        examples
    )
    _write_and_log_metrics(
        evaluate_withholding_model(predictions),
        f"{output_dir}/withholding_model_quality",
    )
    return predictions


def score_categories(feed: DataFrame, output_dir: str) -> DataFrame:
    """Predict each leg's category and write per-label holdout accuracy to the ``category_model_quality`` table."""
    examples = stage_to_parquet(build_category_examples(feed), "category-examples")
    predictions = CategoryModel.fit(examples.filter("NOT held_out")).predict(examples)
    _write_and_log_metrics(
        evaluate_category_model(predictions), f"{output_dir}/category_model_quality"
    )
    return predictions


def cluster_statements(feed: DataFrame, output_dir: str) -> DataFrame:
    """Cluster all statements and write each cluster's size and mean trading mix to the ``cluster_profiles`` table."""
    clustered = cluster_styles(checkpoint(compute_trading_mix(feed)))
    _write_and_log_metrics(
        summarize_clusters(clustered), f"{output_dir}/cluster_profiles"
    )
    return clustered


def _write_and_log_metrics(metrics: DataFrame, path: str) -> None:
    table = Table(metrics.sparkSession, path).replace_all(metrics)
    if _log.isEnabledFor(logging.INFO):
        _log.info("%s: %s", path, table.read().take(_MAX_LOGGED_ROWS))
