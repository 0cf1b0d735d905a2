"""Cluster symbols into peer groups by price range and trading volume.

A single k-means run often converges to a poor local optimum, and each restart would scan the
symbols many times. Instead, Spark aggregates them into the weighted cells of a fixed grid in one
pass, and all restarts run on that grid on the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.numbers import is_finite
from closebell.operators.quantiles import quantile, rank_values
from closebell.operators.skew import HotKeys

PROFILE_FEATURES = {
    "typical_range": "(high - low) / close",
    "typical_log_volume": "log1p(volume)",
}

# Grid resolution near the mean. Bins widen with distance from the mean, so even a billion
# symbols cannot span more than 900 bins per feature.
_BINS_PER_STDDEV = 40
_NUM_RESTARTS = 40
_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class PeerModel:
    """Scaling parameters for ``PROFILE_FEATURES`` and cluster centroids in standardised units."""

    means: Sequence[float]
    deviations: Sequence[float]
    centres: Sequence[Sequence[float]]

    def standardised(self) -> list[str]:
        """Return a z-score SQL expression for each feature, using 0 for constant features."""
        return [
            f"(({name} - {mean!r}D) / {stddev!r}D)" if stddev else "0D"
            for name, mean, stddev in zip(PROFILE_FEATURES, self.means, self.deviations)
        ]


def build_ticker_profiles(
    bars: DataFrame, tickers: DataFrame, min_bars: int = 20
) -> DataFrame:
    """Compute exact ``PROFILE_FEATURES`` medians for tickers with enough distinct, valid bars."""
    valid_bars = bars.where(is_finite("high", "low", "close", "volume")).where(
        "close > 0 AND high >= low AND volume >= 0"
    )
    hot_keys = HotKeys.find(bars, ["symbol"])
    profiles = tickers.select("symbol")
    for name, formula in PROFILE_FEATURES.items():
        # A non-nullable value needs no null filter, which lets all features reuse one shuffle.
        values = valid_bars.distinct().selectExpr(
            "symbol", f"coalesce({formula}, 0) AS value"
        )
        ranked = rank_values(values, ["symbol"], "value", hot_keys).where(
            f"group_weight >= {min_bars}"
        )
        medians = ranked.groupBy("symbol").agg(quantile("value", 0.5).alias(name))
        profiles = profiles.join(medians, "symbol")
    return profiles


def fit(profiles: DataFrame, max_clusters: int = 4) -> PeerModel:
    """Fit at most ``max_clusters`` centroids to the output of ``build_ticker_profiles``."""
    means = (f"coalesce(avg({name}), 0)" for name in PROFILE_FEATURES)
    stddevs = (
        f"IF(min({name}) < max({name}), stddev_pop({name}), 0)"
        for name in PROFILE_FEATURES
    )
    moments = profiles.selectExpr(
        f"array({', '.join(means)})", f"array({', '.join(stddevs)})"
    )
    scaler = PeerModel(*moments.first(), centres=[[0.0] * len(PROFILE_FEATURES)])
    z_scores = scaler.standardised()
    cell_sql = ", ".join(
        f"floor(asinh({z_score}) * {_BINS_PER_STDDEV})" for z_score in z_scores
    )
    cells = (
        profiles.groupBy(F.expr(f"array({cell_sql}) AS cell"))
        .agg(F.count("*"), *(F.expr(f"avg({z_score})") for z_score in z_scores))
        .drop("cell")
    )
    grid = np.array(sorted(cells.collect()))
    if not len(grid):
        return scaler
    rng = np.random.default_rng(0)
    runs = (
        _run_kmeans(grid[:, 1:], grid[:, 0], min(max_clusters, len(grid)), rng)
        for _ in range(_NUM_RESTARTS)
    )
    _, centroids = min(runs)
    return PeerModel(scaler.means, scaler.deviations, centroids)


def assign(profiles: DataFrame, model: PeerModel) -> DataFrame:
    """Add ``peer_group``, the nearest centroid's index, to ``build_ticker_profiles`` output."""
    z_scores = model.standardised()
    distances = ", ".join(
        " + ".join(
            f"pow({z_score} - {coord!r}D, 2)"
            for z_score, coord in zip(z_scores, centroid)
        )
        for centroid in model.centres
    )
    nearest = f"array_position(array({distances}), array_min(array({distances})))"
    return profiles.withColumn("peer_group", F.expr(f"int({nearest} - 1)"))


def _run_kmeans(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, list[list[float]]]:
    """Run Lloyd's algorithm with k-means++ initialisation; return the cost and sorted centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None, :] - centroids) ** 2).sum(axis=2)

    centroids, sampling_weights = points[:0], weights
    for _ in range(num_clusters):
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    labels = None
    for _ in range(_MAX_ITERATIONS):
        prev_labels = labels
        labels = squared_distances(centroids).argmin(axis=1)
        if np.array_equal(labels, prev_labels):
            break
        for cluster in np.unique(labels):
            members = labels == cluster
            centroids[cluster] = np.average(
                points[members], axis=0, weights=weights[members]
            )
    return float(weights @ squared_distances(centroids).min(axis=1)), sorted(
        centroids.tolist()
    )
