"""Trip duration prediction.

Log duration is modelled as linear in log distance, plus an hour-of-day effect for working days and
weekends, plus pickup zone, dropoff zone and route effects. All training trips are used, but a Cauchy loss
downweights outliers such as a broken odometer or a meter left running. The first pass aggregates the trips into
grid bins and fits the line by iteratively reweighted least squares. The second aggregates them by route and hour
and fits the effects sequentially, each on the residuals of the previous ones.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    rint,
    when,
    zeroifnull,
)

from tollwake.columns import DAY, DROPOFF_ZONE, HOUR, ROUTE_KEY, ZONE
from tollwake.functions.frames import broadcast_if_small
from tollwake.functions.measures import is_finite
from tollwake.functions.wallclock import is_weekend
from tollwake.settings import ROUTE_COUNT
from tollwake.sources.files import checkpoint_dataframe

# A trip whose duration differs from the fitted line by this factor gets half weight.
_HALF_WEIGHT_FACTOR = 3
_IRLS_ITERATIONS = 3

# Bin width for log distance and log duration. Trips in the same bin share a weight in the linear fit.
_GRID_STEP = 0.1

# Durations are truncated to whole seconds. Adding half a second corrects the bias and avoids log(0).
_HALF_SECOND = 1 / 120

# Bound on log predictions so that exp() doesn't overflow or underflow a double.
_MAX_LOG = 700

# Fallback speed when there are no training trips.
_DEFAULT_MILES_PER_HOUR = 12.0

# Effects in fitting order: their grouping keys, and the trip count at which an effect is shrunk by half.
_EFFECTS = {
    "hour_effect": (("weekend", HOUR), 5),
    "pickup_effect": ((ZONE,), 10),
    "dropoff_effect": ((DROPOFF_ZONE,), 10),
    "route_effect": (ROUTE_KEY, 30),
}


@dataclass(frozen=True)
class DurationModel:
    """A fitted duration model. ``effects`` holds one lookup table per effect, with at most one row per valid zone pair.

    ``trips`` is the number of training trips. Non-finite distances are imputed with ``usual_log_miles``.
    """

    trips: int
    usual_log_miles: float
    intercept: float
    slope: float
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, trips: DataFrame) -> "DurationModel":
        """Fit the model in two passes over the trips."""
        x, y = col("x"), col("y")
        labelled_trips = trips.withColumn(
            "y", log(col("trip_duration_minutes") + _HALF_SECOND)
        )
        grid = checkpoint_dataframe(
            _with_features(labelled_trips, None)
            .groupBy(rint(x / _GRID_STEP), rint(y / _GRID_STEP))
            .agg(count("*").alias("n"), avg(x).alias("x"), avg(y).alias("y"))
        )
        weight = col("n")
        for _ in range(1 + _IRLS_ITERATIONS):
            moments = (
                F.sum(when(x.isNotNull(), weight * term))
                for term in (1, x, y, x * x, x * y)
            )
            trip_count, *weighted_sums = grid.agg(F.sum("n"), *moments).first()
            mean_log_miles, intercept, slope = _fit_line(*weighted_sums)
            residual = y - intercept - slope * x
            weight = col("n") * _cauchy_weight(residual)

        residual_sums = checkpoint_dataframe(
            _with_features(labelled_trips, mean_log_miles)
            .groupBy(*ROUTE_KEY, "weekend", HOUR)
            .agg(
                F.sum(_cauchy_weight(residual)).alias("n"),
                F.sum(_cauchy_weight(residual) * residual).alias("left_over"),
            )
        )
        effects = {}
        for name, (keys, prior_trips) in _EFFECTS.items():
            shrunk_mean = F.sum("left_over") / (F.sum("n") + prior_trips)
            effect = checkpoint_dataframe(
                residual_sums.groupBy(*keys).agg(shrunk_mean.alias(name))
            )
            effects[name] = broadcast_if_small(effect, ROUTE_COUNT)
            residual_sums = residual_sums.join(effects[name], list(keys))
            residual_sums = residual_sums.withColumn(
                "left_over", col("left_over") - col("n") * col(name)
            )
        return cls(trip_count or 0, mean_log_miles, intercept, slope, effects)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_minutes`` without a shuffle. Effects for keys not seen in training default to zero."""
        scored = _with_features(trips, self.usual_log_miles)
        log_minutes = self.intercept + self.slope * col("x")
        for name, effect in self.effects.items():
            scored = scored.join(effect, effect.columns[:-1], "left")
            log_minutes += zeroifnull(name)
        clipped_log_minutes = greatest(
            least(log_minutes, lit(_MAX_LOG)), lit(-_MAX_LOG)
        )
        return scored.select(
            *trips.columns, exp(clipped_log_minutes).alias("predicted_minutes")
        )


def _with_features(trips: DataFrame, default_log_miles: float | None) -> DataFrame:
    miles = col("trip_distance")
    log_miles = when(is_finite(miles), log(miles)).otherwise(default_log_miles)
    return trips.withColumns({"x": log_miles, "weekend": is_weekend(DAY)})


def _cauchy_weight(residual: Column) -> Column:
    return 1 / (1 + (residual / math.log(_HALF_WEIGHT_FACTOR)) ** 2)


def _fit_line(
    n: float | None, sum_x: float, sum_y: float, sum_xx: float, sum_xy: float
) -> tuple[float, float, float]:
    """Return the mean of x, the intercept and the slope from the weighted sums of a regression.

    A prior of constant speed (slope 1), weighted as one trip, keeps the slope defined when all distances are equal.
    """
    if not n:
        return 0.0, math.log(60 / _DEFAULT_MILES_PER_HOUR), 1.0
    slope = (sum_xy - sum_x * sum_y / n + 1) / (sum_xx - sum_x * sum_x / n + 1)
    return sum_x / n, (sum_y - slope * sum_x) / n, slope
