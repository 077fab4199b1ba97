"""Jobs that train, save and apply the take-up models using the 'consolidated' dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.functions.expressions import aliased_exprs
from ledgerline.models.inputs import behaviour_inputs, selected_inputs
from ledgerline.models.logistic import LogisticModel, TrainingSet
from ledgerline.models.splits import DATA_SPLIT, IS_TRAINING
from ledgerline.models.targeting import rank_prospects
from ledgerline.operators.consolidation import FEATURES, encode_gender
from ledgerline.parameters import DEFAULTS, Parameters
from ledgerline.selection.stages import select_linear
from ledgerline.sources.catalog import Catalog
from ledgerline.sources.raw import load_raw
from ledgerline.sources.schemas import ID


def load_model(catalog: Catalog, model_name: str) -> LogisticModel:
    """Load a saved model, including its features, transforms, scaling and threshold."""
    return LogisticModel.from_table(catalog.load(model_name))


def train_logistic(
    catalog: Catalog, parameters: Parameters = DEFAULTS
) -> LogisticModel:
    """Train and save a class-balanced 'logistic_model' on the selected, transformed features."""
    df = catalog.load("consolidated")
    selection = select_linear(
        encode_gender(df), FEATURES, parameters.correlation_threshold
    )
    training_set = TrainingSet.of(df.where(IS_TRAINING), selected_inputs(selection))
    model = training_set.fit(parameters.penalty)
    catalog.save("logistic_model", model.to_table(catalog.spark))
    return model


def score_customers(catalog: Catalog, parameters: Parameters = DEFAULTS) -> None:
    """Save a calibrated 'scoring_model', and each customer's take-up probability as 'scores'."""
    scored = _train_and_score(catalog, "scoring_model", parameters, balanced=False)
    catalog.save("scores", scored.drop("prediction"))


def classify_customers(catalog: Catalog, parameters: Parameters = DEFAULTS) -> None:
    """Save a 'classifier_model', and each customer's binary prediction as 'predictions'.

    Training uses balanced class weights, so 0.5 is the threshold at which false negatives and
    false positives have equal cost.
    """
    scored = _train_and_score(catalog, "classifier_model", parameters, balanced=True)
    catalog.save("predictions", scored.drop("score"))


def choose_targets(catalog: Catalog, parameters: Parameters = DEFAULTS) -> DataFrame:
    """Rank prospects with the saved 'logistic_model' and save the top ones as 'targets'."""
    ranked = rank_prospects(
        load_model(catalog, "logistic_model"),
        catalog.load("consolidated"),
        load_raw(catalog, "customer", parameters),
        parameters.approach_share,
    )
    catalog.save("targets", ranked.where("approach").drop("approach"))
    return ranked


def _train_and_score(
    catalog: Catalog, model_name: str, parameters: Parameters, balanced: bool
) -> DataFrame:
    df = catalog.load("consolidated")
    training_set = TrainingSet.of(df.where(IS_TRAINING), behaviour_inputs())
    catalog.save(
        model_name,
        training_set.fit(parameters.penalty, balanced).to_table(catalog.spark),
    )
    scored = load_model(catalog, model_name).score(df)
    return scored.select(
        ID, *aliased_exprs(data_split=DATA_SPLIT), "label", "score", "prediction"
    )
