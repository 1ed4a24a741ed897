"""Zone enrichment: names, toll area membership and adjacency."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from tollwake.columns import DROPOFF_ZONE, ZONE
from tollwake.functions.frames import broadcast_if_small
from tollwake.settings import MIN_ZONE_ID, MAX_ZONE_ID, PLACEHOLDER_ZONES, ZONE_COUNT
from tollwake.sources.files import checkpoint_dataframe

# Search iterations between checkpoints. Higher values grow the query plan; lower values trigger more jobs.
_HOPS_PER_CHECKPOINT = 7


def is_valid_zone(zone_column: str) -> Column:
    """Check whether a zone ID is in the valid range, which excludes placeholders."""
    return col(zone_column).between(MIN_ZONE_ID, MAX_ZONE_ID)


def parse_zone_lookup(lookup: DataFrame) -> DataFrame:
    """Parse the string-typed zone lookup, adding an integer ``zone_id`` (null if malformed) and ``zone_kind``."""
    is_integer = col("LocationID").rlike(r"\A *[+-]?[0-9]+ *\z")
    zone_kind = (
        when(is_valid_zone("zone_id"), "real")
        .when(col("zone_id").isin(*PLACEHOLDER_ZONES), "placeholder")
        .otherwise("invalid")
    )
    return lookup.select(
        col("LocationID").alias("location_id"),
        when(is_integer, col("LocationID").try_cast("bigint")).alias("zone_id"),
        col("Borough").alias("borough"),
        col("Zone").alias("zone_name"),
        *lookup.drop("LocationID", "Borough", "Zone").columns,
    ).withColumn("zone_kind", zone_kind)


def with_zone_names(
    df: DataFrame, lookup: DataFrame, zone_column: str = ZONE
) -> DataFrame:
    """Add ``borough`` and ``zone_name``; both are null for zones missing from the lookup."""
    return _join_zone_attributes(
        df,
        parse_zone_lookup(lookup).select("zone_id", "borough", "zone_name"),
        zone_column,
    )


def with_toll_flag(
    df: DataFrame,
    toll_zones: DataFrame,
    zone_column: str = ZONE,
    output_column: str = "in_toll_area",
) -> DataFrame:
    """Add a flag indicating whether the row's zone is fully or partly inside the toll area."""
    flags = toll_zones.select("zone_id", lit(True).alias(output_column))
    return _join_zone_attributes(df, flags, zone_column).withColumn(
        output_column, col(output_column).isNotNull()
    )


def with_toll_coverage(
    df: DataFrame, toll_zones: DataFrame, zone_column: str, output_column: str
) -> DataFrame:
    """Add the zone's toll coverage: 'full', 'split' or 'unstated', or null outside the toll area."""
    coverage = coalesce("coverage", lit("unstated")).alias(output_column)
    return _join_zone_attributes(
        df, toll_zones.select("zone_id", coverage), zone_column
    )


def with_toll_endpoint_flags(df: DataFrame, toll_zones: DataFrame) -> DataFrame:
    """Add ``starts_inside`` and ``ends_inside`` to trips or routes."""
    flagged_df = with_toll_flag(df, toll_zones, ZONE, "starts_inside")
    return with_toll_flag(flagged_df, toll_zones, DROPOFF_ZONE, "ends_inside")


def classify_toll_flow() -> Column:
    """Classify a row from ``with_toll_endpoint_flags`` by its direction relative to the toll area."""
    starts = col("starts_inside")
    ends = col("ends_inside")
    return (
        when(starts & ends, "within")
        .when(ends, "inbound")
        .when(starts, "outbound")
        .otherwise("outside")
    )


def with_area_class(
    df: DataFrame, toll_zones: DataFrame, borders: DataFrame
) -> DataFrame:
    """Add ``area_class``: 'inside' the toll area, a bridge or tunnel 'approach', its 'edge', or 'outside'."""
    adjacent_zones = (
        _symmetrize_borders(borders)
        .join(
            toll_zones.select(col("zone_id").alias("neighbor_zone_id")),
            "neighbor_zone_id",
            "left_semi",
        )
        .groupBy("zone_id")
        .agg(
            (count_if(col("crossing").isin("bridge", "tunnel")) > 0).alias(
                "is_approach"
            )
        )
    )
    area_class = (
        when(col("in_toll_area"), "inside")
        .when(col("is_approach"), "approach")
        .when(col("is_approach").isNotNull(), "edge")
        .otherwise("outside")
    )
    enriched_df = _join_zone_attributes(
        with_toll_flag(df, toll_zones), adjacent_zones, ZONE
    )
    return enriched_df.select(*df.columns, area_class.alias("area_class"))


def with_hops_to_toll_area(
    df: DataFrame, toll_zones: DataFrame, borders: DataFrame, within: int | None = None
) -> DataFrame:
    """Add ``hops``, the minimum number of border crossings to the toll area: 0 inside, null if unreachable.

    Runs a breadth-first search with iterative joins until no new zone is reached, or for at most ``within`` hops.
    """
    edges = _symmetrize_borders(borders).drop("crossing")
    visited = toll_zones.select("zone_id", lit(0).alias("hops"))
    for depth in itertools.count(1) if within is None else range(1, within + 1):
        visited = (
            visited.join(edges, "zone_id", "left")
            .selectExpr(
                "stack(2, zone_id, hops, coalesce(neighbor_zone_id, zone_id), hops + 1) AS (zone_id, hops)"
            )
            .groupBy("zone_id")
            .agg(F.min("hops").alias("hops"))
        )
        if depth % _HOPS_PER_CHECKPOINT == 0:
            visited = checkpoint_dataframe(visited)
            if visited.filter(col("hops") == depth).isEmpty():
                break
    return _join_zone_attributes(df, visited, ZONE)


def _symmetrize_borders(borders: DataFrame) -> DataFrame:
    return borders.selectExpr(
        "stack(2, zone_id, neighbor_zone_id, neighbor_zone_id, zone_id) AS (zone_id, neighbor_zone_id)",
        "crossing",
    )


def _join_zone_attributes(
    df: DataFrame, attributes: DataFrame, zone_column: str
) -> DataFrame:
    """Left-join attributes keyed by ``zone_id`` to rows with valid zones, without shuffling ``df``.

    Attributes are deduplicated to one row per valid zone, which bounds the broadcast size and prevents join fan-out.
    """
    deduplicated = attributes.filter(is_valid_zone("zone_id")).dropDuplicates(
        ["zone_id"]
    )
    lookup = deduplicated.withColumnRenamed("zone_id", zone_column)
    return df.join(broadcast_if_small(lookup, ZONE_COUNT), zone_column, "left")
