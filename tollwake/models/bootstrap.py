"""Bootstrap confidence intervals for the demand shift."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, least

from tollwake.columns import IS_POST_POLICY, ZONE
from tollwake.functions.solvers import fit_daily_series


def shift_intervals(
    daily_df: DataFrame, confidence: float = 0.95, resamples: int = 2000, seed: int = 0
) -> DataFrame:
    """Return each zone's percent change in daily pickups with a percentile bootstrap confidence interval.

    Days are resampled within the pre- and post-policy periods, so a zone needs at least two days in each. Each zone has
    its own random generator, seeded with ``seed`` and the zone id, so the intervals are reproducible.
    """
    window = Window.partitionBy(ZONE)
    min_period_days = least(
        count_if(IS_POST_POLICY).over(window),
        count_if(~col(IS_POST_POLICY)).over(window),
    )
    return fit_daily_series(
        daily_df.withColumn("fewer_days", min_period_days).filter("fewer_days >= 2"),
        [ZONE],
        [ZONE, IS_POST_POLICY, "trip_count"],
        partial(
            _bootstrap_shift, confidence=confidence, resamples=resamples, seed=seed
        ),
        ["pct_change", "ci_low", "ci_high"],
    )


def _bootstrap_shift(
    days: np.ndarray, confidence: float, resamples: int, seed: int
) -> list[float]:
    zone, is_post_policy, trip_counts = days.T
    before = trip_counts[is_post_policy == 0]
    after = trip_counts[is_post_policy == 1]
    rng = np.random.default_rng([seed, int(zone[0])])
    means_before = rng.choice(before, (resamples, len(before))).mean(axis=1)
    means_after = rng.choice(after, (resamples, len(after))).mean(axis=1)
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]
    interval = np.quantile(
        100 * (means_after - means_before) / means_before,
        quantiles,
        method="inverted_cdf",
    )
    return [100 * (after.mean() - before.mean()) / before.mean(), *interval]
