"""Compare age outliers with the ages of customers in the same income bracket.

The brackets are the bins of the women's income histogram. An income outside the histogram range
gets a fixed-width bracket centred on it. Only stated incomes and raw ages are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerline.functions.binning import bin_edge, bin_number, bin_position
from ledgerline.functions.expressions import (
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    double,
    aliased_exprs,
)
from ledgerline.functions.money import to_cents
from ledgerline.operators.customers import PLACEHOLDER_AGE, replace_ages
from ledgerline.operators.histograms import (
    choose_bins,
    compare_bin_rules,
    count_bins,
    measure_spread,
)
from ledgerline.parameters import DEFAULTS
from ledgerline.partitioning.lookup import join_statistics
from ledgerline.sources.schemas import ID
from ledgerline.sources.scratch import materialize

IS_WOMAN = "gender = 'F'"
# Half-width of the bracket around an income outside the histogram range.
INCOME_MARGIN = 5000
# `bracket` is the bin number if `binned`, otherwise the bracket's centre income in cents.
BRACKET_KEYS = ["binned", "bracket"]


def women_income_bin_rules(customers: DataFrame) -> DataFrame:
    """Return one row comparing each binning rule's bin count for women's stated incomes."""
    women = _distinct_customers_with_income(customers).where(IS_WOMAN)
    spread = measure_spread(
        materialize(women), [], "income", std_value="stddev(income)"
    )
    return compare_bin_rules(spread, [])


def women_income_histogram(
    customers: DataFrame, age_threshold: int = DEFAULTS.age_threshold
) -> DataFrame:
    """Count women per income bin and flag bins containing an age outlier of any gender."""
    customers_with_income = materialize(_distinct_customers_with_income(customers))
    bin_spec = _histogram_span(customers_with_income)
    agg_exprs = aliased_exprs(
        customers=f"count_if({IS_WOMAN})",
        has_outlier=f"count_if(age >= {age_threshold}) > 0",
    )
    edge_exprs = aliased_exprs(
        bin_low=bin_edge("bin_number", *bin_spec),
        bin_high=bin_edge("bin_number + 1", *bin_spec),
    )
    return (
        customers_with_income.where(_in_span(*bin_spec))
        .groupBy(*aliased_exprs(bin_number=bin_number("income", *bin_spec)))
        .agg(*agg_exprs)
        .where("customers > 0")
        .select("bin_number", *edge_exprs, "customers", "has_outlier")
    )


@dataclass(frozen=True)
class AgeBrackets:
    """Age outliers with their income brackets, and the number of ``peers`` per bracket and age.

    Peers are aggregated per bracket rather than joined to outliers row by row, so a bracket that
    holds a large share of the customers costs no more than any other.
    """

    outliers: DataFrame
    peer_ages: DataFrame

    @classmethod
    def of(
        cls, customers: DataFrame, age_threshold: int = DEFAULTS.age_threshold
    ) -> AgeBrackets:
        """Assign the age outliers in raw customer data to brackets and count their peers."""
        customers_with_income = materialize(_distinct_customers_with_income(customers))
        bin_spec = _histogram_span(customers_with_income)
        is_binned = _in_span(*bin_spec)
        bin_expr = bin_number("income", *bin_spec)
        bracket_exprs = aliased_exprs(
            binned=is_binned,
            bracket=f"if({is_binned}, {bin_expr}, {to_cents('income')})",
            income_low=f"if({is_binned}, {bin_edge(bin_expr, *bin_spec)}, income - {INCOME_MARGIN})",
            income_high=f"if({is_binned}, {bin_edge(f'{bin_expr} + 1', *bin_spec)}, income + {INCOME_MARGIN})",
        )
        outliers = customers_with_income.where(f"age >= {age_threshold}").select(
            ID, "income", *bracket_exprs
        )
        peers = customers_with_income.where(f"age != {PLACEHOLDER_AGE}")
        binned_peer_counts = (
            peers.where(is_binned)
            .groupBy(
                *aliased_exprs(
                    binned="true", bracket=bin_position("income", *bin_spec)
                ),
                "age",
            )
            .agg(*aliased_exprs(peers="count(*)"))
            .join(outliers.select(*BRACKET_KEYS).distinct(), BRACKET_KEYS, "left_semi")
        )
        bracket_centres = outliers.where("NOT binned").select("bracket")
        if bracket_centres.isEmpty():
            return cls(outliers, binned_peer_counts)
        return cls(
            outliers,
            binned_peer_counts.unionByName(
                _count_peers_within_margin(bracket_centres.distinct(), peers)
            ),
        )

    def age_counts(self) -> DataFrame:
        """Return the peer count per outlier and age."""
        return self._per_outlier(self.peer_ages)

    def age_statistics(self) -> DataFrame:
        """Return each outlier's bracket bounds and the mean, median and mode of peer ages."""
        agg_exprs = aliased_exprs(
            peers="sum(peers)",
            mean_age="sum(double(age) * peers) / sum(peers)",
            median_age="percentile(age, 0.5D, peers)",
            mode_age="min_by(age, struct(-peers, age))",
            mode_count="max(peers)",
        )
        bracket_stats = self.peer_ages.groupBy(*BRACKET_KEYS).agg(*agg_exprs)
        outlier_stats = join_statistics(
            self.outliers, bracket_stats, BRACKET_KEYS, "left"
        )
        return outlier_stats.drop(*BRACKET_KEYS).fillna(0, ["peers"])

    def age_bin_rules(self) -> DataFrame:
        """Return each binning rule's bin count for peer ages, per outlier that has peers."""
        age_sum = "sum(peers * double(age))"
        age_sum_squares = "sum(peers * pow(age, 2))"
        sum_squared_deviations = (
            f"greatest({age_sum_squares} - {age_sum} * ({age_sum} / sum(peers)), 0)"
        )
        stddev_expr = f"sqrt(try_divide({sum_squared_deviations}, sum(peers) - 1))"
        peer_ages = materialize(self.peer_ages)
        spread = measure_spread(
            peer_ages, BRACKET_KEYS, "age", "peers", std_value=stddev_expr
        )
        return self._per_outlier(compare_bin_rules(spread, BRACKET_KEYS))

    def age_histograms(self) -> DataFrame:
        """Return a histogram of peer ages for each outlier."""
        peer_ages = materialize(self.peer_ages)
        bin_specs = choose_bins(peer_ages, BRACKET_KEYS, "age", "peers")
        bin_counts = count_bins(peer_ages, bin_specs, BRACKET_KEYS, "age", "peers")
        return self._per_outlier(bin_counts).selectExpr(
            ID,
            "bin_number",
            "bin_low",
            "bin_high",
            "bins AS chosen_bins",
            "value_count AS peers",
        )

    def _per_outlier(self, bracket_stats: DataFrame) -> DataFrame:
        outliers = self.outliers.select(ID, *BRACKET_KEYS)
        return join_statistics(outliers, bracket_stats, BRACKET_KEYS, "inner").drop(
            *BRACKET_KEYS
        )


def repair_ages_by_histogram(
    customers: DataFrame, age_threshold: int = DEFAULTS.age_threshold
) -> DataFrame:
    """Deduplicate customers and replace outlier ages with the bracket median, where available."""
    medians = (
        AgeBrackets.of(customers, age_threshold)
        .age_statistics()
        .select(ID, "median_age")
    )
    customers_with_medians = customers.distinct().join(medians, ID, "left")
    return replace_ages(customers_with_medians, customers.columns, age_threshold)


def _distinct_customers_with_income(customers: DataFrame) -> DataFrame:
    return customers.where("income IS NOT NULL").distinct()


def _histogram_span(customers_with_income: DataFrame) -> tuple[str, str, str]:
    """Return the minimum, maximum and bin count of women's incomes as SQL literals."""
    low, high, num_bins = choose_bins(
        customers_with_income.where(IS_WOMAN), [], "income"
    ).first()
    return double(low), double(high), f"{num_bins}L"


def _in_span(low: str, high: str, num_bins: str) -> str:
    meets_lower_bound = (
        f"(income >= {low} OR {bin_position('income', low, high, num_bins)} = 0)"
    )
    return f"coalesce({meets_lower_bound} AND income <= {high}, false)"


def _count_peers_within_margin(
    bracket_centres: DataFrame, peers: DataFrame
) -> DataFrame:
    """Count peers per age within ``INCOME_MARGIN`` of each bracket centre.

    Cumulative counts avoid a range join. Incomes are bucketed into cells one bracket wide, so a
    bracket spans the end of one cell and the start of the next. Each bracket edge is sorted among
    its cell's incomes as a probe row, which takes the count on the side inside the bracket. Window
    size is bounded because a cell has a fixed number of possible incomes.
    """
    width_cents = 2 * INCOME_MARGIN * 100

    def build_cell_exprs(cents_expr: str) -> dict[str, str]:
        offset = f"pmod({cents_expr}, {width_cents})"
        return {
            "cell": f"({cents_expr} - {offset}) div {width_cents}",
            "offset": offset,
        }

    income_counts = peers.groupBy(
        *aliased_exprs(**build_cell_exprs(to_cents("income"))), "age"
    ).count()
    edges = bracket_centres.selectExpr(
        "bracket", "explode(array(-1, 1)) AS side"
    ).select(
        "*",
        *aliased_exprs(
            **build_cell_exprs(f"(bracket + side * {width_cents // 2})"), count="0L"
        ),
    )
    probes = join_statistics(
        edges, income_counts.select("cell", "age").distinct(), ["cell"], "inner"
    )
    window = "PARTITION BY cell, age ORDER BY offset, count"
    cumulative_count = f"sum(count) OVER ({window} {CUMULATIVE_FRAME})"
    total_count = f"sum(count) OVER ({window} {UNBOUNDED_FRAME})"
    return (
        probes.unionByName(income_counts, allowMissingColumns=True)
        .select(
            "bracket",
            "age",
            *aliased_exprs(
                inside=f"if(side = 1, {cumulative_count}, {total_count} - {cumulative_count})"
            ),
        )
        .where("bracket IS NOT NULL AND inside > 0")
        .groupBy(*aliased_exprs(binned="false"), "bracket", "age")
        .agg(*aliased_exprs(peers="sum(inside)"))
    )
