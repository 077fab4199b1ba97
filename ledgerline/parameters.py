"""Configurable business parameters for the jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from pathlib import Path

import yaml


@dataclass(frozen=True)
class Parameters:
    """Job parameters. ``conf/parameters.yml`` explains each one."""

    age_threshold: int = 100
    order_column: str = "row_index"
    accept_wider_types: bool = False
    exact_backfill: bool = False
    reference_date: date = date(2022, 8, 30)
    analysis_level: str = "MONTH"
    spent_base: str = "income"
    drop_leaky: bool = False
    correlation_threshold: float = 0.80
    second_correlation_threshold: float = 0.85
    spearman_threshold: float = 0.80
    distance_threshold: float = 0.85
    penalty: float = 0.01
    approach_share: float = 0.1

    @classmethod
    def from_yaml(cls, path: str | Path) -> Parameters:
        """Load parameters from YAML. Missing keys use defaults; unknown keys raise an error."""
        config = yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {}
        if isinstance(config.get("reference_date"), str):
            config["reference_date"] = date.fromisoformat(config["reference_date"])
        return cls(**config)


DEFAULTS = Parameters()
