"""Prospect ranking and lift analysis for loan offer campaigns."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame

from ledgerline.models.logistic import LogisticModel
from ledgerline.models.splits import IS_HOLDOUT, IS_OFFERED
from ledgerline.parameters import DEFAULTS
from ledgerline.partitioning.slices import Slices
from ledgerline.sources.local import create_local_dataframe
from ledgerline.sources.schemas import ID
from ledgerline.sources.scratch import materialize

CAMPAIGN_PERCENTAGES = range(10, 101, 10)


def rank_prospects(
    model: LogisticModel,
    consolidated: DataFrame,
    customers: DataFrame,
    share: float = DEFAULTS.approach_share,
) -> DataFrame:
    """Rank the ``customers`` without a loan by score and flag the top ``share`` for targeting."""
    if not 0 <= share <= 1:
        raise ValueError(f"The share to approach must lie between 0 and 1, not {share}")
    prospects = consolidated.where("label = 0").join(
        customers.select(ID), ID, "left_semi"
    )
    scored = materialize(
        model.score(prospects).selectExpr(
            ID, "score", "-score AS best_first", f"{IS_OFFERED} AS offered_before"
        )
    )
    num_prospects = scored.count()
    slices = Slices.plan(scored, [], ["best_first", ID], num_prospects)
    # Use exact arithmetic: floating-point error could make ceil() target one customer too many.
    num_targeted = math.ceil(num_prospects * Fraction(str(share)))
    return slices.running_totals(slices.assign(scored), target_rank="1").selectExpr(
        ID,
        "score",
        "target_rank",
        f"target_rank <= {num_targeted}L AS approach",
        "offered_before",
    )


def campaign_lift(model: LogisticModel, consolidated: DataFrame) -> DataFrame:
    """Compute holdout cumulative gains and lift over untargeted offers for each campaign size."""
    holdout = model.score(consolidated.where(IS_HOLDOUT))
    scored = materialize(holdout.selectExpr(ID, "label", "-score AS best_first"))
    num_customers, num_takers = scored.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    slices = Slices.plan(scored, [], ["best_first", ID], num_customers)
    sizes = [
        (percent, -(-num_customers * percent // 100))
        for percent in CAMPAIGN_PERCENTAGES
    ]
    cumulative_gains = (
        slices.running_totals(
            slices.assign(scored), approached="1", takers_reached="label"
        )
        .where(f"approached IN ({', '.join(str(size) for _, size in sizes)})")
        .select("approached", "takers_reached")
    )
    campaigns = create_local_dataframe(
        scored.sparkSession, sizes, "share_pct int, approached bigint"
    )
    return (
        campaigns.join(cumulative_gains, "approached", "left")
        .fillna(0)
        .selectExpr(
            "share_pct",
            "approached",
            "takers_reached",
            "try_divide(takers_reached, approached) AS takeup_rate",
            f"try_divide(takers_reached, {num_takers}L) AS captured_share",
            f"try_divide(takeup_rate * {num_customers}L, {num_takers}L) AS lift",
        )
    )
