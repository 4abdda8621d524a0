"""Unsupervised multivariate anomaly ranking.

Each quarter is described by four signals. A Gaussian is fitted to all quarters, then refitted
without its outliers so that they cannot inflate the covariance. The anomaly score, ``departure``, is
the Mahalanobis distance under that model, which also catches signals that are unusual only in combination.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, sqrt

from quarterwatch.functions.periods import is_quarter
from quarterwatch.models import features
from quarterwatch.operators import history
from quarterwatch.operators.groups import join_lookup
from quarterwatch.operators.ranking import with_rank
from quarterwatch.plans import gold
from quarterwatch.plans.silver import OBSERVATION_KEY
from quarterwatch.session import materialize

SIGNALS = ("level_signal", "season_signal", "revision_signal", "peer_signal")

# The 99th percentile of the chi-squared distribution with four degrees of freedom.
INLIER_LIMIT = 13.28
# Most values are never revised. Without a variance floor, any revision at all would rank first.
MIN_VARIANCE = 0.25


@dataclass(frozen=True)
class GaussianModel:
    """Mean vector and precision (inverse covariance) matrix of the signals."""

    mean: np.ndarray
    precision: np.ndarray

    def contributions(self) -> list[str]:
        """Return SQL for each signal's contribution to the squared Mahalanobis distance."""
        offsets = [
            f"({name} - {centre!r}D)"
            for name, centre in zip(SIGNALS, self.mean.tolist())
        ]
        return [
            f"{offset} * ({' + '.join(f'{weight!r}D * {other}' for weight, other in zip(weights, offsets))})"
            for offset, weights in zip(offsets, self.precision.tolist())
        ]

    def squared_distance(self) -> Column:
        return expr(f"greatest({' + '.join(self.contributions())}, 0D)")


def compute_anomaly_signals(
    valid_observations: DataFrame, series: DataFrame, min_history: int = 8
) -> DataFrame:
    """Compute anomaly signals on a signed log scale for each quarter with enough history.

    - Level: deviation from the mean of the previous eight values.
    - Season: quarterly change compared with the change a year earlier.
    - Revision: difference between the latest and first released values.
    - Peer: quarterly change compared with the mean change of the other series in the sector.
    """
    quarterly_values = (
        valid_observations.filter(is_quarter())
        .groupBy(*OBSERVATION_KEY)
        .agg(
            expr("max(struct(released_at, value)).value AS value"),
            expr(
                "min(struct(released_at IS NULL, released_at, -value, value)).value AS first_value"
            ),
        )
    )
    change_sql = features.lagged_change_sql(0)
    series_signals = {
        "level_signal": features.signed_log_ratio_sql(
            "value - recent_mean", "recent_stddev"
        ),
        "season_signal": features.signed_log_ratio_sql(
            f"{change_sql} - {features.lagged_change_sql(4)}",
            features.seasonal_mae_sql(),
        ),
        "revision_signal": features.signed_log_ratio_sql(
            "value - first_value", "usual_change"
        ),
        "move": features.signed_log_ratio_sql(
            f"{change_sql} - {features.drift_sql()}", "usual_change"
        ),
    }
    quarters = materialize(
        history.with_scale_factors(gold.build_quarterly_history(quarterly_values), 8)
        .filter(f"{history.trailing_count_sql(min_history)} = {min_history}")
        .withColumns(
            {
                "recent_mean": history.trailing_mean(8),
                "recent_stddev": history.trailing_stddev(8),
                "usual_change": expr(features.mean_abs_change_sql()),
            }
        )
        .selectExpr(
            *OBSERVATION_KEY,
            "value",
            *(f"{sql} AS {name}" for name, sql in series_signals.items()),
        )
        .join(series.select("series_id", "sector_code"), "series_id", "left")
    )
    peer_keys = ["sector_code", "year", "period"]
    sector_totals = quarters.groupBy(*peer_keys).agg(
        F.sum("move").alias("sector_moves"), count("*").alias("sector_size")
    )
    return join_lookup(quarters, sector_totals, peer_keys).selectExpr(
        *OBSERVATION_KEY,
        "sector_code",
        "value",
        *SIGNALS[:-1],
        "move - coalesce(try_divide(sector_moves - move, sector_size - 1), 0D) AS peer_signal",
    )


def fit_robust_gaussian(signals_df: DataFrame, refits: int = 2) -> GaussianModel:
    """Fit a Gaussian to all rows, then repeatedly refit on the previous fit's inliers. Each fit is one aggregation."""
    model = _fit_gaussian(signals_df)
    for _ in range(refits):
        model = _fit_gaussian(
            signals_df.filter(model.squared_distance() <= INLIER_LIMIT)
        )
    return model


def rank_anomalies(signals_df: DataFrame, model: GaussianModel) -> DataFrame:
    """Add the Mahalanobis distance (``departure``), top contributor (``main_signal``) and global ``departure_rank``."""
    names = [signal.removesuffix("_signal") for signal in SIGNALS]
    contributions = (
        f"struct({sql} AS part, '{name}' AS name)"
        for name, sql in zip(names, model.contributions())
    )
    scored = signals_df.withColumns(
        {"everything": lit(True), "closeness": -sqrt(model.squared_distance())}
    )
    return with_rank(
        scored, ["everything"], ["closeness", *OBSERVATION_KEY]
    ).selectExpr(
        *signals_df.columns,
        "-closeness AS departure",
        f"greatest({', '.join(contributions)}).name AS main_signal",
        "rank AS departure_rank",
    )


def _fit_gaussian(signals_df: DataFrame) -> GaussianModel:
    terms = [*SIGNALS, *(f"{left} * {right}" for left in SIGNALS for right in SIGNALS)]
    moments = np.array(
        signals_df.selectExpr(*(f"coalesce(avg({term}), 0D)" for term in terms)).first()
    )
    mean, second_moments = np.split(moments, [len(SIGNALS)])
    covariance = second_moments.reshape(len(SIGNALS), -1) - np.outer(mean, mean)
    np.fill_diagonal(covariance, np.maximum(covariance.diagonal(), MIN_VARIANCE))
    return GaussianModel(mean, np.linalg.pinv(covariance, hermitian=True))
