"""Tests for unpivoting wide tables with ``melt``."""

from __future__ import annotations

import re

from ledgerline.operators.tables import melt
from tests.support import get_physical_plan


def test_melt_uses_whole_stage_codegen_for_wide_table(spark):
    wide_df = spark.range(1).selectExpr(
        *(f"nullif(id + {n}, 3) AS f{n}" for n in range(70))
    )
    long_df = melt(wide_df, wide_df.columns, "feature", "value")
    assert re.search(r"\*\(\d+\) Generate", get_physical_plan(long_df))
    assert dict(long_df.collect()) == {
        f"f{n}": None if n == 3 else n for n in range(70)
    }
