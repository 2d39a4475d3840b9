"""Simple, interpretable volume models used as baselines for the random forest."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.operators.series import Series
from marketbars.schema import FEATURES, LABEL
from marketbars.storage import cached

POISSON_TERMS = ("intercept", *FEATURES)
_MAX_NEWTON_STEPS = 50
_CONVERGENCE_TOLERANCE = 1e-7
_SINGULARITY_TOLERANCE = 1e-13
_LIKELIHOOD_TOLERANCE = 1e-10


def fit_ols_per_symbol(train_series: Series, min_rows: int = 30) -> DataFrame:
    """Fit an OLS regression of volume on its moving average per symbol, returning the coefficients and ``mae``.

    Symbols with fewer than ``min_rows`` rows or a constant moving average are excluded.
    """
    moving_avg = F.col("vol_moving_avg")
    volume = F.col(LABEL)
    coefficient_exprs = {
        "slope": F.regr_slope(volume, moving_avg),
        "intercept": F.regr_intercept(volume, moving_avg),
    }
    fitted_df = train_series.with_totals("line", coefficient_exprs).rows.select(
        "symbol", moving_avg, volume, "line.*"
    )
    return (
        fitted_df.groupBy("symbol")
        .agg(
            F.count("*").alias("row_count"),
            *(F.max(name).alias(name) for name in coefficient_exprs),
            F.avg(
                F.abs(volume - F.col("slope") * moving_avg - F.col("intercept"))
            ).alias("mae"),
            (F.min(moving_avg) < F.max(moving_avg)).alias("varies"),
        )
        .where(F.col("varies") & (F.col("row_count") >= min_rows))
        .drop("varies")
    )


@dataclass(frozen=True)
class PoissonFit:
    """Poisson regression result.

    ``coefficients`` are in ``POISSON_TERMS`` order, or None if the likelihood has no unique maximum.
    """

    row_count: int
    coefficients: tuple[float, ...] | None


def fit_poisson(df: DataFrame) -> PoissonFit:
    """Fit volume = exp(a + b ln(1 + volume mean) + c ln(1 + price mean)) on rows with no negative values.

    Each Newton step runs one aggregation. MLlib's GLM is not used because it returns coefficients even when
    the features are collinear or the maximum likelihood estimate is not finite.
    """
    valid_df = df.where(F.least(LABEL, *FEATURES) >= 0)
    with cached(
        valid_df.select(LABEL, *(F.log1p(name).alias(name) for name in FEATURES))
    ) as log_features_df:
        row_count, total_volume, total_moving_avg, *weighted_sums = log_features_df.agg(
            F.count("*"),
            F.sum(LABEL),
            F.sum(F.exp(FEATURES[0])),
            *(F.sum(F.col(LABEL) * F.col(name)) for name in FEATURES),
        ).first()
        if not total_volume:
            return PoissonFit(row_count, None)
        means = np.array(weighted_sums) / total_volume
        terms = [
            F.lit(1.0),
            *(
                F.col(name) - float(mean)
                for name, mean in zip(FEATURES, means, strict=True)
            ),
        ]
        # Start from a model in which volume is proportional to 1 + its moving average.
        initial_coefficients = np.array(
            [math.log(total_volume / total_moving_avg) + means[0], 1.0, 0.0]
        )
        centred_coefficients = _maximise_likelihood(
            log_features_df, terms, initial_coefficients
        )
    if centred_coefficients is None:
        return PoissonFit(row_count, None)
    centred_intercept, *slopes = centred_coefficients.tolist()
    return PoissonFit(row_count, (centred_intercept - float(means @ slopes), *slopes))


def _maximise_likelihood(
    df: DataFrame, terms: list[Column], initial_coefficients: np.ndarray
) -> np.ndarray | None:
    """Run Newton's method with step halving. Return None if the problem is singular or does not converge."""
    coefficients = initial_coefficients
    best_likelihood = -math.inf
    step = np.zeros(len(terms))
    for _ in range(_MAX_NEWTON_STEPS):
        likelihood, gradient, information = _evaluate_log_likelihood(
            df, terms, coefficients + step
        )
        if not likelihood >= best_likelihood - _LIKELIHOOD_TOLERANCE * abs(
            best_likelihood
        ):
            step /= 2
            continue
        coefficients = coefficients + step
        best_likelihood = likelihood
        scale = np.sqrt(np.diag(information))
        if (
            not scale.all()
            or np.linalg.eigvalsh(information / np.outer(scale, scale))[0]
            < _SINGULARITY_TOLERANCE
        ):
            return None
        step = np.linalg.solve(information, gradient)
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return coefficients + step
    return None


def _evaluate_log_likelihood(
    df: DataFrame, terms: list[Column], coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log-likelihood, its gradient and the Fisher information matrix."""
    linear_predictor = sum(
        term * weight for term, weight in zip(terms, coefficients.tolist(), strict=True)
    )
    volume = F.col(LABEL)
    expected = F.exp(linear_predictor)
    likelihood, gradient, information = df.agg(
        F.sum(volume * linear_predictor - expected),
        F.array(*(F.sum((volume - expected) * term) for term in terms)),
        F.array(
            *(
                F.array(*(F.sum(expected * (term * other)) for other in terms))
                for term in terms
            )
        ),
    ).first()
    return likelihood, np.array(gradient), np.array(information)
