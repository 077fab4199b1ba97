"""A small synthetic extract covering the edge cases that can occur in the raw tables."""

from __future__ import annotations

import random
from datetime import date, timedelta
from pathlib import Path

from tests.support import write_extract

SKEWED_ACCOUNT_ID = 2**40 + 1
SALARIES = [1500.0, 2000.0, 3333.33, 9000.0, -50.0, 0.0]
GENDERS = ["M"] * 8 + ["F"] * 8 + [None, "", "f", " M", "Ｆ"]
OUTCOMES = (
    ["TakeUp"] * 3 + ["Declined"] * 6 + [None, "", "takeup", "TakeUp ", 'said "é"\n😀']
)


def write_edge_case_extract(
    output_dir: Path, seed: int = 5, num_accounts: int = 90
) -> str:
    rng = random.Random(seed)
    ids = [0, -5, -7, 2**33, *rng.sample(range(1, 100_000), num_accounts - 4)]
    salaries = {account_id: rng.choice(SALARIES) for account_id in ids}

    def maybe_null(value, null_rate=0.08):
        return None if rng.random() < null_rate else value

    def random_date():
        return maybe_null(
            date(rng.choice([2022] * 19 + [2021]), 5, 1) + timedelta(rng.randrange(125))
        )

    def make_customer(account_id):
        age = rng.choice(
            [rng.randrange(18, 90)] * 10 + [None, 0, -3, 100, 130, 2147483647]
        )
        income = rng.choice(
            [None, None, salaries.get(account_id), rng.randrange(2_000_000) / 100]
        )
        return (account_id, rng.choice(GENDERS), age, income)

    def make_transaction(account_id, row_index, balance_null_rate):
        amount = rng.choice(
            [salaries.get(account_id, 10.0), 0.0, -49.0, 20.0]
            + [rng.randrange(-90_000, 40_000) / 100 for _ in range(5)]
        )
        balance = maybe_null(rng.randrange(-300_000, 900_000) / 100, balance_null_rate)
        return (account_id, random_date(), maybe_null(amount), balance, row_index)

    def make_history(account_id, num_rows):
        balance_null_rate = rng.choice([0.0, 0.2, 0.5, 0.9, 1.0])
        row_indexes = rng.sample(range(-(2**35), 2**40), num_rows)
        return [
            make_transaction(account_id, row_index, balance_null_rate)
            for row_index in row_indexes
        ]

    customers = [make_customer(account_id) for account_id in ids[:-8]] + [
        (SKEWED_ACCOUNT_ID, "F", 104, None)
    ]
    # Age outliers and peers with incomes far above the women's, some exactly on a bracket boundary.
    high_earners = [(120, 50_000.0), (101, 54_000.5), (30, 45_000.0), (44, 55_000.0)]
    high_earners.append((2147483647, 90_000.0))
    customers += [
        (200_000 + n, "M", age, income) for n, (age, income) in enumerate(high_earners)
    ]

    active_ids = ids[:60] + ids[-6:]
    transactions = [
        row
        for account_id in active_ids
        for row in make_history(account_id, rng.randrange(1, 34))
    ]
    # The skewed account has leading null balances and long runs of nulls between known ones.
    transactions += [
        make_transaction(SKEWED_ACCOUNT_ID, 7 * n, 0.3 if n % 250 > 170 else 1.0)
        for n in range(700)
    ]
    transactions += make_history(None, 9)
    transactions += rng.sample(transactions, 40) + [transactions[3]] * 500

    offer_account_ids = [
        *rng.choices(ids, k=3 * num_accounts),
        *[SKEWED_ACCOUNT_ID] * 60,
        None,
        None,
        777_777_777,
    ]
    offers = [
        (
            account_id,
            random_date(),
            rng.choice(OUTCOMES),
            maybe_null(rng.randrange(1, 90) * 500.0),
        )
        for account_id in offer_account_ids
    ]

    updated_keys = rng.sample(
        sorted({(row[0], row[4]) for row in transactions if row[0] is not None}), 70
    )
    transaction_updates = [
        make_transaction(account_id, row_index, 0.5)
        for account_id, row_index in updated_keys
    ]
    ids_with_inserts = [*rng.sample(ids, 30), 888_888, None]
    transaction_updates += [
        row for account_id in ids_with_inserts for row in make_history(account_id, 3)
    ]
    transaction_updates += [
        make_transaction(SKEWED_ACCOUNT_ID, 7 * n + 3, 0.5) for n in range(650, 760)
    ]
    customer_updates = [
        make_customer(account_id)
        for account_id in [*rng.sample(ids, 14), 888_888, 999_999]
    ]

    tables = {
        "bank_customers": customers + rng.sample(customers, 6),
        "loan_offers": offers + rng.sample(offers, 10),
        "account_transactions": transactions,
        "customer_updates": customer_updates + customer_updates[:2],
        "transaction_updates": transaction_updates + rng.sample(transaction_updates, 8),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_extract(output_dir, **tables)
