"""Logistic regression, fitted with MLlib and stored as a small human-readable table."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerline.functions.expressions import (
    double,
    double_array,
    if_constant,
    aliased_exprs,
)
from ledgerline.models.splits import balancing_weight
from ledgerline.sources.local import create_local_dataframe

INTERCEPT = "intercept"
MODEL_DDL = (
    "position int, term string, formula string, train_mean double, train_std double, "
    "coefficient double, threshold double"
)
MAX_ITERATIONS = 500
TOLERANCE = 1e-7
# Partial sums are merged in nondeterministic order. Rounding keeps the stored model reproducible.
SCALING_DIGITS = 10
COEFFICIENT_DECIMALS = 6


class ConvergenceError(RuntimeError):
    """Raised when a fit reaches the iteration limit."""


@dataclass(frozen=True)
class Term:
    """A feature's SQL ``formula`` over the consolidated table, its scaling and its coefficient."""

    name: str
    formula: str
    train_mean: float
    train_std: float
    coefficient: float = 0.0

    @property
    def standardised(self) -> str:
        """SQL for the feature's z-score, or 0 if the feature was constant in training."""
        if self.train_std == 0:
            return "0D"
        return (
            f"(({self.formula}) - {double(self.train_mean)}) / {double(self.train_std)}"
        )


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model. Scoring is a single SQL expression, so it costs no more than a scan."""

    terms: Sequence[Term]
    intercept: float
    threshold: float = 0.5

    @property
    def probability(self) -> str:
        """SQL for the probability of label 1."""
        weighted_terms = [
            f"{double(term.coefficient)} * ({term.standardised})" for term in self.terms
        ]
        return (
            f"1 / (1 + exp(-({' + '.join([double(self.intercept), *weighted_terms])})))"
        )

    def score(self, table: DataFrame) -> DataFrame:
        """Add each customer's ``score`` and thresholded ``prediction``."""
        scored = table.select("*", *aliased_exprs(score=self.probability))
        return scored.select(
            "*", *aliased_exprs(prediction=f"int(score >= {double(self.threshold)})")
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as one row for the intercept and threshold, plus one per feature."""
        rows = [(0, INTERCEPT, None, None, None, self.intercept, self.threshold)]
        rows += [
            (position, *astuple(term), None)
            for position, term in enumerate(self.terms, start=1)
        ]
        return create_local_dataframe(spark, rows, MODEL_DDL).coalesce(1)

    @classmethod
    def from_table(cls, table: DataFrame) -> LogisticModel:
        """Load a model serialized by ``to_table``."""
        intercept_row, *term_rows = sorted(
            table.collect(), key=lambda row: row.position
        )
        terms = [
            Term(r.term, r.formula, r.train_mean, r.train_std, r.coefficient)
            for r in term_rows
        ]
        return cls(terms, intercept_row.coefficient, intercept_row.threshold)


@dataclass(frozen=True)
class TrainingSet:
    """Training rows and their feature scaling statistics, reusable across fits."""

    rows: DataFrame
    terms: Sequence[Term]
    customers: int
    takers: int

    @classmethod
    def of(cls, rows: DataFrame, features: Mapping[str, str]) -> TrainingSet:
        """Compute label counts and scaling over ``rows``; ``features`` maps names to SQL."""
        num_customers, num_takers, means, stddevs = rows.selectExpr(
            "count(*)",
            "count_if(label = 1)",
            double_array([f"avg({formula})" for formula in features.values()]),
            double_array(
                if_constant(x, "0D", f"stddev_pop({x})") for x in features.values()
            ),
        ).first()
        terms = [
            Term(name, formula, _round_significant(mean), _round_significant(stddev))
            for (name, formula), mean, stddev in zip(features.items(), means, stddevs)
        ]
        return cls(rows, terms, num_customers, num_takers)

    def fit(self, penalty: float, balanced: bool = True) -> LogisticModel:
        """Minimise mean log loss plus ``penalty / 2`` times the coefficients' squared L2 norm.

        ``balanced`` gives both classes the same total weight. Without it, scores are calibrated
        to the observed take-up rate. Raises ``OneLabelError`` unless both classes are present, and
        ``ConvergenceError`` if the fit does not converge.
        """
        weight = balancing_weight(self.customers, self.takers)
        if not any(term.train_std for term in self.terms):
            odds = 1.0 if balanced else self.takers / (self.customers - self.takers)
            return LogisticModel(self.terms, math.log(odds))
        vector = array_to_vector(
            expr(double_array([term.standardised for term in self.terms]))
        )
        train_df = self.rows.select(
            vector.alias("features"),
            "label",
            *aliased_exprs(weight=weight if balanced else "1D"),
        )
        lr_model = LogisticRegression(
            family="binomial",
            weightCol="weight",
            regParam=penalty,
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
        ).fit(train_df)
        if lr_model.summary.totalIterations >= MAX_ITERATIONS:
            raise ConvergenceError(
                f"The fit did not converge in {MAX_ITERATIONS} iterations"
            )
        coefficients = (
            lr_model.coefficients.toArray().round(COEFFICIENT_DECIMALS).tolist()
        )
        terms = [
            replace(term, coefficient=value)
            for term, value in zip(self.terms, coefficients)
        ]
        return LogisticModel(terms, round(lr_model.intercept, COEFFICIENT_DECIMALS))


def _round_significant(value: float | None) -> float:
    return float(f"{value or 0:.{SCALING_DIGITS}g}")
