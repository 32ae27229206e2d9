"""K-means over all rows that, unlike Spark ML's, is deterministic regardless of row order and partitioning.

Several runs are initialized with k-means++ and refined together with Lloyd's algorithm, sharing one aggregation per
iteration. Only the centres and their aggregates are collected to the driver.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityshade.workspace import materialize

NUM_INITIALIZATIONS = 10

# A run has converged when an iteration reduces its sum of squared distances by no more than this fraction.
CONVERGENCE_TOLERANCE = 0.001

# Floating-point sums vary in their last digits with row order. Rounding keeps the result deterministic.
ROUNDING_DECIMALS = 7

Centres = list[list[float]]


def fit_centres(
    df: DataFrame, features: Sequence[str], id_columns: Sequence[str], k: int
) -> np.ndarray:
    """Fit the centres of `k` non-empty clusters, or fewer only if there are fewer distinct feature vectors."""
    points = materialize(df.select(*features, F.xxhash64(*id_columns).alias("draw")))
    active_runs = _init_kmeans_plus_plus(points, features, k)
    best_by_run = {}
    while active_runs:
        results = _run_lloyd_iteration(points, features, active_runs)
        for run_id, centres in list(active_runs.items()):
            (cost, means), previous_cost = (
                results[run_id],
                best_by_run.get(run_id, (math.inf,))[0],
            )
            no_empty_clusters = len(means) == len(centres)
            if no_empty_clusters:
                best_by_run[run_id] = cost, centres
            if no_empty_clusters and cost < previous_cost * (1 - CONVERGENCE_TOLERANCE):
                active_runs[run_id] = means
            else:
                del active_runs[run_id]
    return np.array(min(best_by_run.values(), default=(0, []))[1]).reshape(
        -1, len(features)
    )


def nearest_centre(features: Sequence[str], centres: np.ndarray) -> Column:
    """Return the zero-based index of the centre nearest to each row."""
    centres_sql = f"from_json('{json.dumps(centres.tolist())}', 'array<array<double>>')"
    return _argmin(_squared_distances(features, centres_sql, len(centres)))


def _init_kmeans_plus_plus(
    points: DataFrame, features: Sequence[str], k: int
) -> dict[int, Centres]:
    """Sample each new centre with probability proportional to its squared distance from the nearest chosen centre."""
    runs: dict[int, Centres] = {run_id: [] for run_id in range(NUM_INITIALIZATIONS)}
    for num_chosen in range(k):
        weight = (
            F.array_min(_squared_distances(features, "centres", num_chosen))
            if num_chosen
            else F.lit(1.0)
        )
        uniform = (
            F.shiftrightunsigned(F.xxhash64("draw", "start", F.size("centres")), 12) + 1
        ) / 2.0**52
        # Weighted sampling: each exponential variate is the minimum with probability proportional to its rate.
        sampled_point = F.min_by(
            F.array(*features), F.try_divide(-F.log(uniform), weight)
        )
        samples = (
            _with_centres(points, runs)
            .groupBy("start")
            .agg(sampled_point.alias("point"))
            .dropna()
            .collect()
        )
        if not samples:
            break
        runs = {run_id: [*runs[run_id], point] for run_id, point in sorted(samples)}
    return {run_id: centres for run_id, centres in runs.items() if centres}


def _run_lloyd_iteration(
    points: DataFrame, features: Sequence[str], runs: dict[int, Centres]
) -> dict[int, tuple[float, Centres]]:
    """Return the cost of each run's current centres and the means of the resulting clusters."""
    distances = _squared_distances(features, "centres", max(map(len, runs.values())))
    clusters = _with_centres(points, runs).groupBy("start", _argmin(distances))
    costs = defaultdict(float)
    means = defaultdict(list)
    for run_id, _, cost, *mean in sorted(
        clusters.agg(F.sum(F.array_min(distances)), *map(F.avg, features)).collect()
    ):
        costs[run_id] += cost
        means[run_id].append([round(value, ROUNDING_DECIMALS) for value in mean])
    return {
        run_id: (float(f"{costs[run_id]:.{ROUNDING_DECIMALS}g}"), means[run_id])
        for run_id in runs
    }


def _with_centres(points: DataFrame, runs: dict[int, Centres]) -> DataFrame:
    runs_json = json.dumps(
        [{"start": run_id, "centres": centres} for run_id, centres in runs.items()]
    )
    parsed = F.from_json(
        F.lit(runs_json), "array<struct<start: int, centres: array<array<double>>>>"
    )
    return points.select("*", F.explode(parsed).alias("own")).select("*", "own.*")


def _squared_distances(
    features: Sequence[str], centres_sql: str, num_centres: int
) -> Column:
    def build_distance_sql(centre_index: int) -> str:
        return " + ".join(
            f"pow({name} - {centres_sql}[{centre_index}][{axis}], 2)"
            for axis, name in enumerate(features)
        )

    return F.expr(
        f"CAST(array({', '.join(map(build_distance_sql, range(num_centres)))}) AS array<double>)"
    )


def _argmin(distances: Column) -> Column:
    return F.array_position(distances, F.array_min(distances)).cast("int") - 1
