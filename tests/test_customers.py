"""Tests for income and age imputation against small hand-computed examples."""

from __future__ import annotations

from ledgerline.operators.brackets import (
    AgeBrackets,
    women_income_histogram,
    women_income_bin_rules,
)
from ledgerline.operators.customers import PLACEHOLDER_AGE, repair_ages
from ledgerline.operators.incomes import fill_missing_incomes, estimate_tiered_incomes
from ledgerline.sources.schemas import CUSTOMERS_SCHEMA, ID, TRANSACTIONS_SCHEMA
from tests.support import NO_BROADCAST_CONFIG, column, create_dataframe, create_session

CUSTOMERS_WITH_AGES = [
    (1, "M", 30, 100.0),
    (2, "M", PLACEHOLDER_AGE, 100.0),
    (3, "M", 40, 95.0),
    (4, "M", 150, 12.0),
    (5, "F", 120, None),
    (6, None, 130, 100.0),
    (7, "M", 51, 100.0),
    (8, None, 20, 100.0),
    (9, "m", 101, 0.0),
    (10, "m", 33, 0.0),
]


def bookings(spark, amounts_by_customer: dict[int, list]):
    rows = [
        (customer_id, None, amount, None, index)
        for customer_id, amounts in amounts_by_customer.items()
        for index, amount in enumerate(amounts)
    ]
    return create_dataframe(spark, rows + rows[-1:] * 5, TRANSACTIONS_SCHEMA)


def test_missing_income_is_imputed_with_lowest_modal_credit(spark):
    stated_incomes = [None, 500.0, None, 0.0, None]
    customers = create_dataframe(
        spark,
        [(n, "F", 30, income) for n, income in enumerate(stated_incomes)],
        CUSTOMERS_SCHEMA,
    )
    transactions = bookings(
        spark, {0: [100, 100, 70, -20], 1: [9], 2: [-5, 0], 3: [8], 4: [30, 40]}
    )
    imputed_df = fill_missing_incomes(customers.union(customers), transactions)
    assert column(imputed_df, "income", ID) == [100, 500, None, 0, 30]


def test_estimates_income_for_each_tier(spark):
    stated_incomes = [-1.0, None, None, None, None]
    customers = create_dataframe(
        spark,
        [(n, "F", 30, income) for n, income in enumerate(stated_incomes)],
        CUSTOMERS_SCHEMA,
    )
    transactions = bookings(
        spark, {0: [7], 1: [-5], 2: [1, 2, 9, 9], 3: [5, 5, 8, 8], 4: [1, 2, 6]}
    )
    assert sorted(
        map(tuple, estimate_tiered_incomes(customers, transactions).collect())
    ) == [
        (0, "stated", -1),
        (1, "none", None),
        (2, "consistent", 5.5),
        (3, "mode", 8),
        (4, "average", 3),
    ]


def test_age_is_imputed_only_when_similar_customers_exist(spark):
    for session in (spark, create_session(spark, NO_BROADCAST_CONFIG)):
        ages = column(
            repair_ages(
                create_dataframe(session, CUSTOMERS_WITH_AGES, CUSTOMERS_SCHEMA)
            ),
            "age",
            ID,
        )
        assert ages == [30, 40.5, 40, 150, 120, 130, 51, 20, 101, 33]


def test_age_threshold_is_configurable(spark):
    ages = column(
        repair_ages(
            create_dataframe(spark, CUSTOMERS_WITH_AGES, CUSTOMERS_SCHEMA),
            age_threshold=50,
        ),
        "age",
        ID,
    )
    assert (ages[1], ages[6]) == (30, 30)


def test_equal_incomes_produce_single_bin(spark):
    customers = create_dataframe(
        spark, [(1, "F", 30, 70.0), (2, "F", 110, 70.0)], CUSTOMERS_SCHEMA
    )
    assert list(map(tuple, women_income_histogram(customers).collect())) == [
        (0, 70, 70, 2, True)
    ]
    assert AgeBrackets.of(customers).age_statistics().first().peers == 0


def test_bracket_has_fixed_width_and_exclusive_upper_bound_without_women(spark):
    men = [
        (100, 20_000.0),
        (20, 15_000.0),
        (30, 24_999.99),
        (90, 25_000.0),
        (95, 14_999.99),
    ]
    customers = create_dataframe(
        spark, [(n, "M", *man) for n, man in enumerate(men)], CUSTOMERS_SCHEMA
    )
    assert women_income_bin_rules(customers).first().chosen_bins == 30
    bracket = AgeBrackets.of(customers).age_statistics().first()
    assert (bracket.income_low, bracket.income_high) == (15_000, 25_000)
    assert bracket.peers == 3
    assert (bracket.mean_age, bracket.median_age, bracket.mode_age) == (50, 30, 20)
