"""Model input features. Offer features are excluded to prevent label leakage."""

from __future__ import annotations

from ledgerline.operators.consolidation import gender_code
from ledgerline.operators.offers import OFFER_FEATURES
from ledgerline.operators.periods import BEHAVIOUR_AGGS
from ledgerline.selection.stages import Selection


def selected_inputs(selection: Selection) -> dict[str, str]:
    """Return the selected, transformed features as SQL expressions over the consolidated table."""
    return {
        name: selection.transforms[name].sql(
            gender_code() if name == "gender" else name
        )
        for name in selection.kept
        if name not in OFFER_FEATURES
    }


def behaviour_inputs() -> dict[str, str]:
    """Return SQL for demographics, signed-log account features and low-liquidity indicators.

    Unlike ``selected_inputs``, these need no fitted statistics, so no holdout information leaks
    into the model.
    """

    def signed_log(value: str) -> str:
        return f"sign({value}) * log1p(abs({value}))"

    def safe_divide(numerator: str, denominator: str) -> str:
        return f"coalesce(try_divide({numerator}, {denominator}), 0D)"

    return {
        "gender": f"double({gender_code()})",
        "age": "least(greatest(age, 0D), 100D)",
        **{name: signed_log(name) for name in ["income", *BEHAVIOUR_AGGS]},
        "ever_overdrawn": "double(overdraft_spent > 0)",
        "overdrawn_share": safe_divide(
            "negative_end_balance", "negative_end_balance + positive_end_balance"
        ),
        "months_of_cover": signed_log(
            safe_divide("avg_monthly_end_balance", "-avg_total_expenses")
        ),
        "net_flow_share": safe_divide(
            "avg_total_income + avg_total_expenses",
            "avg_total_income - avg_total_expenses",
        ),
    }
