"""SQL expressions for summing and rounding monetary amounts. Empty sums return zero, never null."""

from __future__ import annotations

from collections.abc import Iterable

from eurotally.schemas import MONEY_SUM


def sum_net(amount: str, condition: str | None = None) -> str:
    """Sum ``amount``, optionally restricted to rows that satisfy ``condition``."""
    return f"coalesce(sum({f'if({condition}, {amount}, NULL)' if condition else amount}), 0)"


def sum_gains(amount: str) -> str:
    """Sum the positive amounts."""
    return sum_net(amount, f"{amount} > 0")


def sum_losses(amount: str) -> str:
    """Sum the negative amounts, preserving the sign."""
    return sum_net(amount, f"{amount} < 0")


def to_wide_decimal(amount: str) -> str:
    """Cast ``amount`` to the decimal type that reports use for sums."""
    return f"CAST({amount} AS {MONEY_SUM})"


def row_total(amounts: Iterable[str]) -> str:
    """Sum ``amounts`` row-wise, treating nulls as zero."""
    return f"({' + '.join(f'coalesce({amount}, 0)' for amount in amounts)})"


def round_to_cents(amount: str) -> str:
    """Round ``amount`` to cents by scaling it by 100 as a double and rounding half to even.

    This differs from ``bround``, which rounds the decimal digits: 1.015 becomes 1.02 there and 1.01 here.
    """
    cents = f"rint(double({amount}) * 100)"
    # Cast via bigint when the value fits, because Spark casts a double to a decimal through its string representation.
    return f"(coalesce(try_cast({cents} AS bigint), CAST({cents} AS decimal(35,0))) * 0.01)"


def is_within_one_cent(left: str, right: str) -> str:
    """Check whether two decimal amounts differ by at most 0.01."""
    return f"(abs({left} - {right}) <= 0.01)"


def cash_flow(price: str, quantity: str, fee: str, multiplier: str = "1") -> str:
    """Compute a trade leg's cash flow net of its fee, as a double. Purchases are negative."""
    return f"(double({fee}) - double({price}) * {multiplier} * double({quantity}))"


def exact_cash_flow(price: str, quantity: str, fee: str, multiplier: str) -> str:
    """Compute ``cash_flow`` with exact decimal arithmetic, then round to six places, half away from zero.

    The full product exceeds the maximum decimal precision of 38, so the whole and fractional parts of
    the quantity are valued separately. Only the fractional part needs rounding, and the sign of the
    total determines the direction of ties.
    """
    unit_amount = f"CAST(-{price} * {multiplier} AS decimal(23,6))"
    fractional_quantity = f"CAST({quantity} % 1 AS decimal(6,6))"
    whole_amount = f"({fee} + {unit_amount} * CAST({quantity} - {fractional_quantity} AS decimal(14,0)))"
    fractional_amount = f"({unit_amount} * {fractional_quantity})"
    rounded_fraction = f"""if({whole_amount} + floor({fractional_amount}, 6) >= 0,
                     floor({fractional_amount} + 0.0000005, 6), ceil({fractional_amount} - 0.0000005, 6))"""
    return f"if({fractional_quantity} = 0, {whole_amount}, {whole_amount} + {rounded_fraction})"
