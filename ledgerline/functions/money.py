"""Money arithmetic in integer cents, so sums are exact and independent of row order."""

from __future__ import annotations


def to_cents(amount: str) -> str:
    """Return SQL that converts an amount to integer cents."""
    return f"bigint(rint({amount} * 100))"


def money_sum(amount: str) -> str:
    """Return SQL for the exact sum of the non-null amounts, or null if there are none."""
    return f"sum({to_cents(amount)}) / 100"


def money_mean(amount: str) -> str:
    """Return SQL for the mean of the non-null amounts, computed in cents."""
    return f"avg({to_cents(amount)}) / 100"


def format_cents(cents: str) -> str:
    """Return SQL that formats cents with two decimals, without separators or an exponent."""
    sign = f"if({cents} < 0, '-', '')"
    units = f"abs({cents}) div 100"
    remainder = f"abs({cents}) % 100"
    return f"concat({sign}, string({units}), '.', lpad(string({remainder}), 2, '0'))"
