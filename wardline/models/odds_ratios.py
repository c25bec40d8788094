"""Adjusted odds ratios of 30-day readmission for prior visits, stay characteristics and insulin changes."""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    exp,
    explode,
    greatest,
    inline,
    lit,
    log1p,
    struct,
    zip_with,
)

from wardline.functions import clinical
from wardline.functions.numbers import parse_count_columns, total
from wardline.functions.text import literal_array
from wardline.storage import materialize

log = logging.getLogger(__name__)

COUNT_PREDICTORS = (
    "time_in_hospital",
    "num_medications",
    "number_emergency",
    "number_inpatient",
    "number_diagnoses",
)
PREDICTORS = (*COUNT_PREDICTORS, "insulin_changed")

_TERMS = (*PREDICTORS, "intercept")
# Convergence tolerance for each gradient component, relative to the sum of its absolute per-row contributions.
_FLATNESS_TOLERANCE = 1e-11
_ROUNDING_TOLERANCE = 1e-13
# The range is wide enough to handle a row with the largest possible count.
_STEP_SIZES = [4.0**power for power in range(-34, 9)]


def compute_odds_ratios(bronze: DataFrame) -> DataFrame:
    """Return each predictor's per-unit odds ratio and the baseline odds from an unpenalised logistic regression.

    Rows with a null outcome or count are dropped. Identical rows are aggregated into one weighted row, which gives
    the same likelihood, so the solver iterates over distinct covariate patterns and the encounters are scanned once.
    The ratios are null if the likelihood has no unique finite maximum.
    """
    observations = parse_count_columns(bronze, COUNT_PREDICTORS).select(
        *COUNT_PREDICTORS,
        clinical.dose_changed(["insulin"]).cast("int").alias("insulin_changed"),
        clinical.readmitted_30d_flag().alias("label"),
    )
    patterns = materialize(
        observations.groupBy(*observations.columns).count().dropna(), "patterns"
    )
    if (coefficients := _fit(patterns)) is None:
        log.warning(
            "No odds ratios: a predictor is constant, follows from the others, or decides the outcome"
        )
        coefficients = [None] * len(_TERMS)
    terms = [
        struct(lit(term).alias("term"), exp(lit(coefficient)).alias("odds_ratio"))
        for term, coefficient in zip(_TERMS, coefficients)
    ]
    return patterns.agg(total("count").alias("n_rows")).select(
        inline(array(*terms)), "n_rows"
    )


def _fit(patterns: DataFrame) -> list[float] | None:
    """Fit the coefficients using Newton's method with a line search, until the gradient is within tolerance.

    A step-size criterion would stop too early: one extreme count makes steps tiny long before the maximum. If there is
    no finite maximum, the search diverges and returns None once the Hessian is singular or no step makes progress.
    """
    sign = col("label") * 2.0 - 1
    signed_patterns = patterns.withColumns(
        {name: sign * col(name) for name in PREDICTORS} | {"intercept": sign}
    )
    coefficients = np.zeros(len(_TERMS))
    visited = set()
    while coefficients.tobytes() not in visited:
        visited.add(coefficients.tobytes())
        gradient, gradient_scale, neg_hessian = _compute_derivatives(
            signed_patterns, coefficients
        )
        scales = np.sqrt(neg_hessian.diagonal())
        if (
            not (scales > 0).all()
            or np.linalg.cond(scaled_hessian := neg_hessian / scales / scales[:, None])
            > 1 / _ROUNDING_TOLERANCE
        ):
            break
        step = np.linalg.solve(scaled_hessian, gradient / scales) / scales
        if (np.abs(gradient) <= _FLATNESS_TOLERANCE * gradient_scale).all():
            return (coefficients + step).tolist()
        coefficients = coefficients + step * _line_search(
            signed_patterns, coefficients, step
        )
    return None


def _margin(coefficients: np.ndarray) -> Column:
    """Return the log-odds of a row's observed outcome. A single array literal lets iterations reuse generated code."""
    weights = literal_array(coefficients.tolist())
    return aggregate(
        zip_with(array(*_TERMS), weights, lambda x, weight: x * weight),
        lit(0.0),
        lambda acc, x: acc + x,
    )


def _compute_derivatives(
    signed_patterns: DataFrame, coefficients: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the log-likelihood gradient, the sum of its absolute per-row contributions, and the negative Hessian."""
    residual = col("count") / (1 + exp("margin"))
    scored = signed_patterns.withColumn("margin", _margin(coefficients))
    scored = scored.withColumns(
        {"residual": residual, "variance": residual / (1 + exp(-col("margin")))}
    )
    summands = (
        [f"residual * {term}" for term in _TERMS],
        [f"abs(residual * {term})" for term in _TERMS],
        [f"variance * ({first} * {second})" for first in _TERMS for second in _TERMS],
    )
    sums = scored.selectExpr(
        *(f"array({', '.join(f'sum({term})' for term in terms)})" for terms in summands)
    ).first()
    gradient, gradient_scale, neg_hessian = (np.array(values, float) for values in sums)
    return gradient, gradient_scale, neg_hessian.reshape(len(_TERMS), -1)


def _line_search(
    signed_patterns: DataFrame, coefficients: np.ndarray, step: np.ndarray
) -> float:
    """Return the step size with the lowest loss, or 1 if the improvement over a full step is within rounding error."""
    margins = signed_patterns.select(
        "count", _margin(coefficients).alias("margin"), _margin(step).alias("gain")
    )
    trials = margins.withColumn("multiple", explode(literal_array(_STEP_SIZES)))
    margin = col("margin") + col("multiple") * col("gain")
    loss = greatest(-margin, lit(0.0)) + log1p(exp(-F.abs(margin)))
    losses = dict(trials.groupBy("multiple").agg(F.sum(col("count") * loss)).collect())
    best_step_size = min(losses, key=losses.get)
    return (
        best_step_size
        if losses[best_step_size] < losses[1.0] * (1 - _ROUNDING_TOLERANCE)
        else 1.0
    )
