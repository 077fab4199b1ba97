"""Training, scoring and evaluation queries for the loan offer take-up models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.jobs import modelling
from ledgerline.models import evaluation, inputs, targeting
from ledgerline.operators.consolidation import FEATURES, WIDE_FEATURES, encode_gender
from ledgerline.operators.offers import OFFER_FEATURES
from ledgerline.plans.extract import Extract
from ledgerline.selection.stages import select_linear
from ledgerline.sources.catalog import Catalog
from ledgerline.sources.scratch import materialize


def takeup_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on account behaviour, and save each customer's take-up probability."""
    catalog = _prepare_consolidated_catalog(spark, data_dir)
    modelling.score_customers(catalog)
    return catalog.load("scores")


def balanced_takeup_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a binary label per customer, using balanced class weights because take-up is rare."""
    catalog = _prepare_consolidated_catalog(spark, data_dir)
    modelling.classify_customers(catalog)
    return catalog.load("predictions")


def takeup_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an explainable logistic model on the selected features; return its coefficients."""
    catalog = _prepare_consolidated_catalog(spark, data_dir)
    modelling.train_logistic(catalog)
    return catalog.load("logistic_model").selectExpr(
        "term",
        "coefficient",
        "exp(coefficient) AS odds_ratio",
        "train_mean",
        "train_std",
    )


def takeup_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the logistic model's ranking performance on the training and holdout sets."""
    catalog = _prepare_consolidated_catalog(spark, data_dir)
    return evaluation.evaluate(
        modelling.train_logistic(catalog), catalog.load("consolidated")
    )


def takeup_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the logistic model's metrics per penalty and fold to tune regularisation strength."""
    consolidated_df = materialize(Extract(spark, data_dir).consolidated())
    selection = select_linear(encode_gender(consolidated_df), FEATURES)
    return evaluation.cross_validate(consolidated_df, inputs.selected_inputs(selection))


def takeup_fairness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logistic model's selection and error rates between women and men."""
    catalog = _prepare_consolidated_catalog(spark, data_dir)
    return evaluation.evaluate_fairness(
        modelling.train_logistic(catalog), catalog.load("consolidated")
    )


def offer_target_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers without a loan by take-up probability, and save the top decile."""
    catalog = _prepare_consolidated_catalog(spark, data_dir)
    modelling.train_logistic(catalog)
    return modelling.choose_targets(catalog)


def targeting_lift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of score-based targeting over random selection for each campaign size."""
    catalog = _prepare_consolidated_catalog(spark, data_dir)
    return targeting.campaign_lift(
        modelling.train_logistic(catalog), catalog.load("consolidated")
    )


def _prepare_consolidated_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    extract = Extract(spark, data_dir)
    extract.catalog.save("consolidated", extract.consolidated())
    return extract.catalog
