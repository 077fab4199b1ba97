"""Tests that the point-in-time join shuffles rolling series only for the transactions offers need."""

from __future__ import annotations

from datetime import date

from ledgerline.operators.point_in_time import build_point_in_time_features
from ledgerline.sources.schemas import ID, OFFERS_SCHEMA
from tests.support import (
    column,
    create_dataframe,
    generate_transactions,
    count_shuffled_rows,
)


def test_point_in_time_features_shuffle_transactions_once(spark):
    offer_dates = [
        date(2022, 5, 1),
        date(2022, 5, 2),
        date(2022, 6, 1),
        date(2023, 1, 1),
    ]
    offers = create_dataframe(
        spark,
        [(n, day, "Declined", 1.0) for n in range(50) for day in offer_dates],
        OFFERS_SCHEMA,
    )
    features = build_point_in_time_features(
        generate_transactions(spark, 50, 100), offers
    )
    assert count_shuffled_rows(features) < 1.3 * 5000
    expected_txn_dates = [None, date(2022, 5, 1), date(2022, 5, 31), date(2022, 8, 8)]
    assert column(features, "txn_date", ID, "offer_date") == expected_txn_dates * 50
