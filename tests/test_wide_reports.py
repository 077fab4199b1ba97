"""Test that the per-value cost of reports does not grow with the number of features."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerline.selection.diagnostics import compute_transform_effects
from ledgerline.selection.skew import Transform
from ledgerline.selection.stages import Selection
from tests.support import column, get_physical_plan


def test_all_features_share_one_skewness_aggregate(spark):
    feature_names = [f"f{n}" for n in range(70)]
    df = spark.range(50).selectExpr(
        *(f"id * id - 5 AS {name}" for name in feature_names)
    )
    effects_df = compute_transform_effects(
        df, Selection(feature_names, dict.fromkeys(feature_names, Transform(2.0)))
    )
    assert get_physical_plan(effects_df).count("partial_skewness") == 1
    transformed = np.log1p(np.maximum(np.arange(50) ** 2 - 5, 0))
    expected_skewness = (
        np.mean((transformed - transformed.mean()) ** 3) / transformed.std() ** 3
    )
    assert column(effects_df, "skewness_after") == pytest.approx(
        [expected_skewness] * 70
    )
    assert column(effects_df, "clipped_values") == [3] * 70
