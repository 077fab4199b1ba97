"""Spark jobs that build loan take-up features from a bank's customers, offers and transactions."""

from ledgerline.parameters import Parameters
from ledgerline.sources.catalog import Catalog

__all__ = ["Catalog", "Parameters"]
