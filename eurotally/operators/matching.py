"""First-in, first-out (FIFO) matching of inflows to outflows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from eurotally.operators.ordered import Aggregation, OrderedRows, highest, total


def match_fifo(
    flows: OrderedRows, units: str, detail_columns: Sequence[str]
) -> DataFrame:
    """Match the n-th inflow unit to the n-th outflow unit in each group, regardless of which came first.

    ``units`` is positive for an inflow and negative for an outflow, never zero. The result has
    one row per matched pair: the keys, the ``matched`` quantity, and the structs ``inflow`` and
    ``outflow`` with each side's ``detail_columns``.

    Each flow covers an interval of its side's running total. With the intervals sorted by start,
    every overlapping pair is found exactly once, at the later start. This yields fewer pairs than
    flows and avoids generating non-matching candidate pairs.
    """
    running_totals = flows.running(
        units_in=_total_inflow(units), units_out=_total_inflow(f"-{units}")
    )
    stop_expr = f"if({units} > 0, units_in, units_out)"
    intervals = running_totals.reordered(
        ["start", "is_inflow"],
        f"{stop_expr} - abs({units}) AS start",
        f"{stop_expr} AS stop",
        f"{units} > 0 AS is_inflow",
        f"struct({', '.join(detail_columns)}) AS details",
    )
    flow_struct = "struct(start, stop, details)"
    latest_flows = intervals.running(
        last_in=highest(f"if(is_inflow, {flow_struct}, NULL)"),
        last_out=highest(f"if(is_inflow, NULL, {flow_struct})"),
    )
    return latest_flows.rows.filter(
        "last_in.stop > start AND last_out.stop > start"
    ).selectExpr(
        *flows.keys,
        "least(last_in.stop, last_out.stop) - start AS matched",
        "last_in.details AS inflow",
        "last_out.details AS outflow",
    )


def with_unmatched_units(flows: OrderedRows, units: str) -> DataFrame:
    """Add an ``unmatched`` column with the signed ``units`` of each flow that remain after FIFO matching.

    This is the running balance after the flow, net of all later opposite flows, clamped between zero and ``units``.
    """
    balances = flows.running(balance=total(units))
    reverse_totals = balances.backwards().running(
        later_in=_total_inflow(units), later_out=_total_inflow(f"-{units}")
    )
    return reverse_totals.rows.selectExpr(
        *flows.rows.columns,
        f"""if({units} > 0, greatest(least(balance - later_out, {units}), 0),
               least(greatest(balance + later_in, {units}), 0)) AS unmatched""",
    )


def _total_inflow(units: str) -> Aggregation:
    return total(f"greatest({units}, 0)")
