"""Per-route probability of being charged the fee, and the number of pre-policy trips that would have paid it."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least

from tollwake.columns import DAY, DROPOFF_ZONE, FEE, ROUTE_KEY, IS_POST_POLICY, ZONE
from tollwake.operators.zones import with_toll_coverage

# Prior strength, in labelled trips, for smoothing a pool of routes or a single route towards the coarser estimate.
# The route prior is weak: a route either passes through the toll area or doesn't, so even one trip is informative.
_POOL_PRIOR_TRIPS = 20
_ROUTE_PRIOR_TRIPS = 2


def fee_exposure(
    trips: DataFrame, toll_zones: DataFrame, test_start: date
) -> DataFrame:
    """Estimate each route's charge probability and the number of pre-policy trips that would have been charged.

    Training uses post-policy trips with a non-null fee before ``test_start``; later ones are held out and only
    counted. The toll's coverage rule is the initial prior, updated by hierarchical smoothing over ever finer groups:
    routes with the same pickup and dropoff coverage, those that also share a pickup zone, and the zone pair
    in either direction. A route not seen in training falls back to the finest available estimate.
    """
    is_labelled = col(IS_POST_POLICY) & col(FEE).isNotNull()
    is_charged = col(FEE) > 0
    is_test = col(DAY) >= test_start
    routes = trips.groupBy(*ROUTE_KEY).agg(
        count_if(~col(IS_POST_POLICY)).alias("trips_before"),
        count_if(is_labelled & is_test).alias("test_trips"),
        count_if(is_labelled & is_test & is_charged).alias("test_charged"),
        count_if(is_labelled & ~is_test).alias("seen"),
        count_if(is_labelled & ~is_test & is_charged).alias("charged"),
    )
    coverage_columns = {"start_coverage": ZONE, "end_coverage": DROPOFF_ZONE}
    for name, zone_column in coverage_columns.items():
        routes = with_toll_coverage(routes, toll_zones, zone_column, name)

    probability = coalesce(*coverage_columns).isNotNull().cast("double")
    for window, prior_trips in (
        (Window.partitionBy(*coverage_columns), _POOL_PRIOR_TRIPS),
        (Window.partitionBy(*coverage_columns, ZONE), _POOL_PRIOR_TRIPS),
        (
            Window.partitionBy(least(*ROUTE_KEY), greatest(*ROUTE_KEY)),
            _ROUTE_PRIOR_TRIPS,
        ),
    ):
        routes = routes.withColumn(
            "charge_probability",
            _smoothed_charge_rate(probability, window, prior_trips),
        )
        probability = col("charge_probability")
    exposed_trips = (col("trips_before") * probability).alias("exposed_trips_before")
    return routes.select(
        *ROUTE_KEY,
        "trips_before",
        "test_trips",
        "test_charged",
        probability,
        exposed_trips
    )


def _smoothed_charge_rate(
    prior: Column, window: WindowSpec, prior_trips: float
) -> Column:
    """Return the charge rate over ``window``, smoothed towards ``prior`` with a pseudocount of ``prior_trips``."""
    return (F.sum("charged").over(window) + prior_trips * prior) / (
        F.sum("seen").over(window) + prior_trips
    )
