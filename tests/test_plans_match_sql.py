"""Tests that every plan with reference SQL returns the same rows as that SQL.

Each plan runs on the sample tables and on the edge-case extract, where low limits force accounts and
features to be split as they would be on a cluster. Some plans also run with broadcast joins disabled.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerline.plans.directory import discover_plans, find_sql_files
from tests.support import (
    NO_BROADCAST_CONFIG,
    SMALL_GROUP_CONFIG,
    assert_same_rows,
    create_session,
    run_reference_sql,
)

PLANS_WITH_SQL = [name for name in discover_plans() if name in find_sql_files()]
# Plans that rely most heavily on lookup joins.
PLANS_WITH_LOOKUPS = [
    "refresh_consolidated_features",
    "wide_consolidated_features",
    "monthly_activity",
    "outlier_bracket_age_histogram",
    "outlier_bracket_age_stats",
    "income_estimate_backtest",
    "unresolved_income_credits",
    "stream_income_estimate",
]
CASES = [(setup, name) for setup in ("sample", "awkward") for name in PLANS_WITH_SQL]
CASES += [("salted", name) for name in PLANS_WITH_LOOKUPS]


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_dir, awkward_dir):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""
    setups = {
        "sample": (sample_dir, {}),
        "awkward": (awkward_dir, SMALL_GROUP_CONFIG),
        "salted": (awkward_dir, SMALL_GROUP_CONFIG | NO_BROADCAST_CONFIG),
    }

    def run_case(name, setup):
        data_dir, config = setups[setup]
        actual = discover_plans()[name](
            create_session(spark, config), data_dir
        ).toArrow()
        return actual, run_reference_sql(data_dir, name)

    items = request.session.items
    selected_cases = [
        item.callspec.params for item in items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["setup"]): pool.submit(run_case, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setup, name", CASES)
def test_plan_matches_reference_sql(outcomes, name, setup):
    actual, expected = outcomes[name, setup].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
