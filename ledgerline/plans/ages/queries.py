"""Queries for age outliers and the income brackets used to impute them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import brackets, customers
from ledgerline.sources.catalog import Catalog
from ledgerline.sources.raw import load_raw


def unrealistic_age_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with a recorded age of 100 or more, flagging the placeholder value."""
    return customers.find_unrealistic_ages(_load_customers(spark, data_dir))


def income_bin_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four bin count rules for women's incomes and report the selected count."""
    return brackets.women_income_bin_rules(_load_customers(spark, data_dir))


def income_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count women per income bracket, flagging brackets that contain an age outlier."""
    return brackets.women_income_histogram(_load_customers(spark, data_dir))


def outlier_bracket_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each age outlier's income bracket and the age statistics of its customers."""
    return brackets.AgeBrackets.of(_load_customers(spark, data_dir)).age_statistics()


def outlier_bracket_age_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by age within each age outlier's income bracket."""
    return brackets.AgeBrackets.of(_load_customers(spark, data_dir)).age_counts()


def outlier_bracket_age_bin_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four bin count rules for the ages in each age outlier's income bracket."""
    return brackets.AgeBrackets.of(_load_customers(spark, data_dir)).age_bin_rules()


def outlier_bracket_age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an age histogram of each outlier's bracket to check that the median is representative."""
    return brackets.AgeBrackets.of(_load_customers(spark, data_dir)).age_histograms()


def _load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_raw(Catalog.for_extract(spark, data_dir), "customer")
