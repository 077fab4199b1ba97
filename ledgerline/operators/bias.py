"""Reports on class imbalance and gender differences in offers and take-up."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.functions.expressions import if_constant, aliased_exprs
from ledgerline.functions.student import two_sided_p
from ledgerline.operators.consolidation import GENDER_GROUP
from ledgerline.operators.offers import aggregate_offer_history
from ledgerline.operators.tables import union_all
from ledgerline.sources.schemas import HAS_CUSTOMER_ID, ID

CUSTOMER_COUNTS = {
    "customers": "count(*)",
    "offered_customers": "count_if(total_offers > 0)",
}


def build_customer_labels(
    customers: DataFrame, offers: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return gender, offer features and label for the same customers as the consolidated table.

    The bias reports need only these columns, so all amount and balance processing is skipped.
    """
    customer_records = union_all(
        customers.select(ID, "gender"), transactions.select(ID)
    )
    unique_customers = (
        customer_records.where(HAS_CUSTOMER_ID)
        .groupBy(ID)
        .agg(
            *aliased_exprs(
                gender="CASE WHEN any(gender = 'F') THEN 'F' WHEN any(gender = 'M') THEN 'M' END"
            )
        )
    )
    return unique_customers.join(aggregate_offer_history(offers), ID, "full").fillna(0)


def label_shares(df: DataFrame) -> DataFrame:
    """Compute each label's count and share of all customers and of customers with an offer."""
    counts = df.groupBy("label").agg(*aliased_exprs(**CUSTOMER_COUNTS))
    return _with_totals(counts, "customers", "offered_customers").selectExpr(
        "label",
        "customers",
        "customers / all_customers AS customer_share",
        "offered_customers",
        "try_divide(offered_customers, all_offered_customers) AS offered_share",
    )


def gender_shares(df: DataFrame) -> DataFrame:
    """Compute each gender group's share of customers, offers and take-ups."""
    counts = df.groupBy(*aliased_exprs(gender_group=GENDER_GROUP)).agg(
        *aliased_exprs(
            **CUSTOMER_COUNTS, offers="sum(total_offers)", takers="sum(label)"
        )
    )
    return _with_totals(counts, "customers", "offers", "takers").selectExpr(
        *counts.columns,
        "customers / all_customers AS customer_share",
        "try_divide(offers, all_offers) AS offer_share",
        "try_divide(takers, all_takers) AS taker_share",
        "try_divide(takers, offered_customers) AS takeup_rate",
    )


def gender_t_test(df: DataFrame, column: str) -> DataFrame:
    """Run Student's two-sample t-test with pooled variance on the female minus male mean."""
    moments = {}
    for group, gender in (("female", "F"), ("male", "M")):
        value = f"if(gender = '{gender}', {column}, NULL)"
        moments[f"n_{group}"] = f"count({value})"
        moments[f"mean_{group}"] = f"avg({value})"
        moments[f"scatter_{group}"] = if_constant(
            value, "0D", f"var_pop({value}) * count({value})"
        )
    pooled_variance = "try_divide(scatter_female + scatter_male, degrees_of_freedom)"
    standard_error = (
        f"sqrt({pooled_variance} * (try_divide(1, n_female) + try_divide(1, n_male)))"
    )
    return (
        df.agg(*aliased_exprs(**moments))
        .selectExpr("*", "n_female + n_male - 2 AS degrees_of_freedom")
        .selectExpr(
            "n_female",
            "n_male",
            "degrees_of_freedom",
            "mean_female",
            "mean_male",
            f"try_divide(mean_female - mean_male, {standard_error}) AS t_statistic",
        )
        .select(
            "*",
            *aliased_exprs(p_value=two_sided_p("t_statistic", "degrees_of_freedom")),
        )
    )


def _with_totals(counts: DataFrame, *columns: str) -> DataFrame:
    """Add ``all_<column>`` grand totals to a DataFrame of only two or three group rows."""
    totals = {f"all_{column}": f"sum({column})" for column in columns}
    aggregated = counts.agg(*aliased_exprs(members="collect_list(struct(*))", **totals))
    return aggregated.selectExpr("inline(members)", *totals)
