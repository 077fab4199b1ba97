"""Performance metrics, fairness metrics and cross-validation for take-up models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from ledgerline.functions.expressions import double, aliased_exprs
from ledgerline.models.logistic import LogisticModel, TrainingSet
from ledgerline.models.splits import (
    DATA_SPLIT,
    FOLD,
    FOLDS,
    IS_OFFERED,
    IS_TRAINING,
    OneLabelError,
)
from ledgerline.operators.consolidation import GENDER_GROUP
from ledgerline.operators.separation import separation
from ledgerline.operators.tables import union_all
from ledgerline.session import run_concurrently
from ledgerline.sources.scratch import materialize

PENALTIES = (0.001, 0.01, 0.1, 1.0)


def evaluate(model: LogisticModel, consolidated: DataFrame) -> DataFrame:
    """Compute the model's ``separation`` metrics on the training and holdout splits."""
    scored = model.score(consolidated.where(IS_OFFERED))
    split_scores = scored.select(
        *aliased_exprs(data_split=DATA_SPLIT), "label", "score"
    )
    return separation(split_scores, ["data_split"])


def evaluate_fairness(model: LogisticModel, consolidated: DataFrame) -> DataFrame:
    """Compute selection, true positive and false positive rates per split and gender group."""
    metrics = aliased_exprs(
        customers="count(*)",
        takers="sum(label)",
        mean_score="avg(score)",
        selection_rate="avg(prediction)",
        true_positive_rate="avg(if(label = 1, prediction, NULL))",
        false_positive_rate="avg(if(label = 0, prediction, NULL))",
    )
    scored = model.score(consolidated.where(IS_OFFERED))
    return scored.groupBy(
        *aliased_exprs(data_split=DATA_SPLIT, gender_group=GENDER_GROUP)
    ).agg(*metrics)


def cross_validate(
    consolidated: DataFrame,
    features: Mapping[str, str],
    penalties: Sequence[float] = PENALTIES,
) -> DataFrame:
    """Compute validation metrics for each penalty and fold, training on the remaining folds.

    The holdout set is never used. Models are fitted concurrently and evaluated in one pass.
    """
    spark = consolidated.sparkSession
    train_df = materialize(
        consolidated.where(IS_TRAINING).select(
            "label", *aliased_exprs(fold=FOLD, **features)
        )
    )
    columns = {name: name for name in features}
    folds = range(1, FOLDS)
    training_sets = run_concurrently(
        spark,
        *(
            partial(TrainingSet.of, train_df.where(f"fold != {fold}"), columns)
            for fold in folds
        ),
    )

    def fit_and_score(
        penalty: float, fold: int, training_set: TrainingSet
    ) -> DataFrame:
        try:
            score, fitted = training_set.fit(penalty).probability, "true"
        except OneLabelError:
            score, fitted = "0.5D", "false"
        result_cols = aliased_exprs(penalty=double(penalty), fitted=fitted, score=score)
        return train_df.where(f"fold = {fold}").select("fold", "label", *result_cols)

    trials = [
        partial(fit_and_score, penalty, fold, training_set)
        for penalty in penalties
        for fold, training_set in zip(folds, training_sets)
    ]
    scores = union_all(*run_concurrently(spark, *trials))
    return separation(scores, ["penalty", "fold", "fitted"]).selectExpr(
        "penalty",
        "fold",
        "customers",
        "takers",
        "if(fitted, roc_auc, NULL) AS roc_auc",
        "if(fitted, balanced_log_loss, NULL) AS balanced_log_loss",
    )
