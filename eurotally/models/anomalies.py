"""Build a manual review queue of statements, ranked by anomaly score relative to their peer group."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eurotally.functions.money import sum_net, row_total
from eurotally.ledgers.cash import IS_DIVIDEND, IS_WITHHOLDING
from eurotally.operators.grouping import union_by_name, summarize
from eurotally.operators.lookup import broadcast_if_small
from eurotally.operators.ordered import LargeGroups, total
from eurotally.sources.scratch import checkpoint

# Leg columns that the signals require in addition to the standard ledger columns.
SIGNAL_COLUMNS = ("basis", "fee")

# Signals are ratios, so size alone does not make a statement anomalous. Each is null where it is undefined.
SIGNALS = {
    "result": "try_divide(pl_eur, turnover_eur)",
    "fees": "try_divide(fees_eur, turnover_eur)",
    "withholding": "if(dividends_eur >= 0.01, withheld_eur / dividends_eur, NULL)",
    "corrections": "if(corrections + legs > 0, corrections / greatest(legs, 1), NULL)",
}

_PEER_KEY = ("account_type", "size_class")
# The middle 80% of a normal distribution spans this many standard deviations.
_INTERDECILE_RANGE_SIGMAS = 2.563


def compute_statement_signals(
    legs_df: DataFrame, entries_df: DataFrame, corrections_df: DataFrame
) -> DataFrame:
    """Compute the ``legs`` count and the ``SIGNALS`` for each statement."""
    trading_df = legs_df.selectExpr(
        "statement_id",
        "1 AS legs",
        "pl_eur",
        "abs(basis) / rate AS turnover_eur",
        "-fee / rate AS fees_eur",
    )
    cash_df = entries_df.selectExpr(
        "statement_id",
        f"if({IS_DIVIDEND}, amount_eur, 0) AS dividends_eur",
        f"if({IS_WITHHOLDING}, -amount_eur, 0) AS withheld_eur",
    )
    correction_ids_df = corrections_df.select(
        "statement_id", "correction_id"
    ).distinct()
    combined_df = union_by_name(
        trading_df,
        cash_df,
        correction_ids_df.selectExpr("statement_id", "1 AS corrections"),
    )
    totals_df = summarize(
        combined_df,
        ["statement_id"],
        *(f"{sum_net(name)} AS {name}" for name in combined_df.columns[1:]),
    )
    return totals_df.selectExpr(
        "statement_id", "legs", *(f"{expr} AS {name}" for name, expr in SIGNALS.items())
    )


def build_review_queue(
    signals_df: DataFrame, statements_df: DataFrame, accounts_df: DataFrame
) -> DataFrame:
    """Rank the statements in each tax year by how far their signals deviate from their peer group.

    Peers have the same account type and the same number of digits in their leg count. Each
    ``_deviation`` column is a robust z-score of the signal against the peer median.
    ``score`` combines the four, damped with asinh so that one extreme ratio does not dominate, and
    ``main_signal`` names the signal with the largest absolute deviation.
    """
    enriched_df = checkpoint(
        signals_df.join(
            statements_df.join(accounts_df, "account_id", "left"),
            "statement_id",
            "left",
        ).selectExpr(
            "statement_id",
            "account_id",
            "tax_year",
            "coalesce(account_type, 'unknown') AS account_type",
            "length(string(legs)) AS size_class",
            "coalesce(string(tax_year), 'unknown') AS queue",
            *SIGNALS,
        )
    )
    deviations_df = enriched_df.join(
        broadcast_if_small(checkpoint(_compute_peer_stats(enriched_df))),
        list(_PEER_KEY),
    ).selectExpr(
        "*",
        *(
            f"try_divide({name} - {name}_median, {name}_spread) AS {name}_deviation"
            for name in SIGNALS
        ),
    )
    deviation_structs = ", ".join(
        f"struct(coalesce(abs({name}_deviation), 0) AS size, '{name}' AS name)"
        for name in SIGNALS
    )
    scored_df = deviations_df.selectExpr(
        "*",
        f"round(sqrt({row_total(f'pow(asinh({name}_deviation), 2)' for name in SIGNALS)}), 6) AS score",
        f"greatest({deviation_structs}).name AS main_signal",
    ).selectExpr("*", "-score AS urgency")
    ordered_groups = LargeGroups(enriched_df, ["queue"]).in_order(
        scored_df, ["queue"], ["urgency", "statement_id"]
    )
    return ordered_groups.running(review_rank=total("1")).rows.selectExpr(
        "statement_id",
        "account_id",
        "tax_year",
        *_PEER_KEY,
        "review_rank",
        "score",
        "if(score > 0, main_signal, NULL) AS main_signal",
        *(f"{name}_deviation" for name in SIGNALS),
    )


def _compute_peer_stats(signals_df: DataFrame) -> DataFrame:
    """Compute each signal's median and spread per peer group.

    The spread is the scaled interdecile range, falling back to the standard deviation when most peers are equal.
    """
    agg_exprs = []
    for name in SIGNALS:
        deciles = f"percentile_approx({name}, array(0.1, 0.5, 0.9))"
        spread = f"({deciles}[2] - {deciles}[0]) / {_INTERDECILE_RANGE_SIGMAS}"
        agg_exprs += [
            f"{deciles}[1] AS {name}_median",
            f"if({spread} > 1e-9, {spread}, greatest(stddev_pop({name}), 1e-9)) AS {name}_spread",
        ]
    return summarize(signals_df, _PEER_KEY, *agg_exprs)
