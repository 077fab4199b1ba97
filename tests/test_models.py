"""Tests for the take-up models, using an independent reference fit and holdout customers."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from ledgerline import Catalog, Parameters
from ledgerline.jobs import modelling
from ledgerline.models import logistic
from ledgerline.models.evaluation import cross_validate
from ledgerline.operators.offers import OFFER_FEATURES
from ledgerline.sources.schemas import ID
from tests import definitions
from tests.support import run_reference_sql


@pytest.fixture(scope="module")
def consolidated(sample_dir) -> pa.Table:
    return run_reference_sql(sample_dir, "consolidated_features").sort_by(ID)


@pytest.fixture(scope="module")
def inputs(sample_dir) -> pd.DataFrame:
    feature_values = run_reference_sql(sample_dir, "feature_job").to_pandas()
    features = feature_values.pivot(index=ID, columns="feature", values="feature_value")
    return features.drop(columns=OFFER_FEATURES, errors="ignore")


@pytest.fixture(scope="module")
def customers(consolidated) -> pd.DataFrame:
    pdf = consolidated.to_pandas().set_index(ID)
    split = np.where(pdf.index % 5 == 0, "holdout", "train")
    return pdf.assign(
        data_split=np.where(pdf.total_offers > 0, split, "unoffered"),
        gender_group=pdf.gender.where(pdf.gender.isin(["F", "M"]), "other"),
    )


@pytest.fixture(scope="module")
def optimum(inputs, customers) -> definitions.NewtonFit:
    train_mask = customers.data_split == "train"
    return definitions.NewtonFit(inputs[train_mask], customers.label[train_mask], 0.01)


@pytest.fixture(scope="module")
def scored(inputs, customers, optimum) -> pd.DataFrame:
    return customers.assign(score=optimum.score(inputs))


@pytest.fixture
def catalog(spark, sample_dir, consolidated) -> Catalog:
    catalog = Catalog.for_extract(spark, sample_dir)
    catalog.save("consolidated", spark.createDataFrame(consolidated).coalesce(2))
    return catalog


def test_fit_raises_when_max_iterations_is_reached(catalog, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_ITERATIONS", 3)
    with pytest.raises(logistic.ConvergenceError):
        modelling.train_logistic(catalog)


def test_fold_metrics_are_null_when_train_or_validation_set_has_one_class(spark):
    columns = [
        f"id AS {ID}",
        "1 AS total_offers",
        "int(id % 10 = 1) AS label",
        "id % 7 AS x",
    ]
    report = cross_validate(
        spark.range(100).selectExpr(*columns), {"x": "x"}, [0.1]
    ).collect()
    assert sorted(
        (row.fold, row.takers, row.roc_auc, row.balanced_log_loss) for row in report
    ) == [
        (1, 10, None, None),
        *((fold, 0, None, None) for fold in (2, 3, 4)),
    ]


def test_saved_model_targets_configured_share_of_prospects(catalog, splitting):
    model = modelling.train_logistic(catalog)
    assert modelling.load_model(catalog, "logistic_model") == model
    catalog.spark = splitting
    prospect_count = modelling.choose_targets(
        catalog, Parameters(approach_share=0.25)
    ).count()
    targets = catalog.load("targets").toPandas().sort_values("target_rank")
    assert targets.target_rank.tolist() == list(
        range(1, math.ceil(prospect_count / 4) + 1)
    )
    assert targets.score.is_monotonic_decreasing


@pytest.mark.parametrize(
    "job, dataset",
    [
        (modelling.score_customers, "scores"),
        (modelling.classify_customers, "predictions"),
    ],
)
def test_holdout_labels_and_offer_features_do_not_leak_into_model(
    catalog, consolidated, job, dataset
):
    job(catalog)
    baseline = catalog.load(dataset).drop("label").toArrow()
    perturbed_pdf = consolidated.to_pandas()
    perturbed_pdf.loc[perturbed_pdf[ID] % 5 == 0, "label"] ^= 1
    perturbed_pdf[OFFER_FEATURES] *= 3
    perturbed_df = catalog.spark.createDataFrame(pa.Table.from_pandas(perturbed_pdf))
    catalog.save("consolidated", perturbed_df.coalesce(3))
    job(catalog)
    assert catalog.load(dataset).drop("label").toArrow().sort_by(
        ID
    ) == baseline.sort_by(ID)
