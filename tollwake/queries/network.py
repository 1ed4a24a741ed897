"""Graph queries over the zone-to-zone trip network."""

from pyspark.sql import DataFrame, SparkSession

from tollwake.operators import network
from tollwake.queries.shared import clean_trips, read_input_table


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's centrality in the trip network before and after the toll began."""
    return network.flow_rank(clean_trips(spark, data_dir))


def zone_travel_time_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pre- and post-toll zone-to-zone travel times, using multi-hop paths for pairs with few trips."""
    return network.compute_travel_times(clean_trips(spark, data_dir))


def zone_flow_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of zones with mostly internal trips, for comparison with the toll boundary."""
    return network.detect_zone_communities(
        clean_trips(spark, data_dir), read_input_table(spark, data_dir, "toll_zones")
    )
