"""Sharding on a consistent-hash ring with virtual nodes and bounded loads."""

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, shiftright, xxhash64

from tollwake.functions.frames import broadcast_if_small, literal_frame, quoted
from tollwake.llm.columns import alias_passthrough_columns, restore_passthrough_columns
from tollwake.llm.offsets import with_offsets

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
    id_col: str = "doc_id",
) -> DataFrame:
    """Add ``shard``, ``slot`` (a contiguous 0-based index within the shard) and ``hops`` (steps past full shards).

    Each shard owns ``virtual_nodes`` points on a hash ring. A row maps to the first point at or after the hash of its
    key and moves clockwise until it reaches a shard with spare capacity. Capacity is ``1 + slack`` times the mean load,
    rounded up; with no slack, loads differ by at most one. The points don't depend on ``n_shards``, so adding a shard
    moves few rows other than those assigned to it.

    Rows that map to the same point are ranked by a hash of ``id_col``, so even a hot key is numbered across many tasks.
    Only the row count per point is collected to the driver. Null keys and ids are treated like any other value. Rows
    with the same key or id each get their own slot and may land in different shards. Empty input returns no rows.
    Existing columns with the same names are replaced.
    """
    if n_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "Sharding needs at least one shard and one virtual node, and a slack of 0 or more"
        )
    spark = df.sparkSession
    points, owners = build_hash_ring(n_shards, virtual_nodes)

    # Bucket the ring into equal-width sectors so the range lookup for a row's arc becomes an equi-join.
    shift = 64 - len(points).bit_length()
    arc_ranges = list(_arcs_by_sector(points, shift))
    arcs_df = literal_frame(
        spark, arc_ranges, "sector long, low long, high long, group int"
    )
    sort_key = xxhash64(lit("queue"), quoted(id_col))
    hashed_df = (
        df.select(
            *alias_passthrough_columns(df),
            xxhash64(quoted(key)).alias("hash"),
            sort_key.alias("lot"),
        )
        .withColumns({"sector": shiftright("hash", shift), "weight": lit(1)})
        .join(broadcast_if_small(arcs_df, len(arc_ranges)), "sector")
        .filter(col("hash").between(col("low"), col("high")))
    )
    arc_counts = dict(hashed_df.groupBy("group").count().collect())
    n_rows = sum(arc_counts.values())

    runs = list(
        _allocate_arcs_to_shards(
            owners, arc_counts, _shard_capacities(n_rows, n_shards, slack)
        )
    )
    runs_df = literal_frame(
        spark,
        runs,
        "group int, first long, last long, shard int, first_slot long, hops int",
    )
    slot = (col("first_slot") + col("offset") - col("first")).alias("slot")
    return (
        with_offsets(hashed_df, max(arc_counts.values(), default=0))
        .join(broadcast_if_small(runs_df, len(runs)), "group")
        .filter(col("offset").between(col("first"), col("last")))
        .select(
            *restore_passthrough_columns(df, ("shard", "slot", "hops")),
            "shard",
            slot,
            "hops",
        )
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write new Parquet output partitioned by shard. Many tasks can write a shard, and its file names sort by slot."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def build_hash_ring(
    n_shards: int, virtual_nodes: int
) -> tuple[Sequence[int], Sequence[int]]:
    """Return the ring's points in clockwise order and the shard that owns each."""
    ring = sorted(
        (_hash_virtual_node(shard, node), shard)
        for shard in range(n_shards)
        for node in range(virtual_nodes)
    )
    return [point for point, _ in ring], [shard for _, shard in ring]


def _hash_virtual_node(shard: int, node: int) -> int:
    return int.from_bytes(
        hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(), signed=True
    )


def _arcs_by_sector(
    points: Sequence[int], shift: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the hash range ending at each point, once per sector it overlaps. The last range wraps to the first arc."""
    for arc, (previous, high) in enumerate(
        zip([_LOWEST - 1, *points], [*points, _HIGHEST], strict=True)
    ):
        for sector in range((previous + 1) >> shift, (high >> shift) + 1):
            yield sector, previous + 1, high, arc % len(points)


def _shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * n_rows / n_shards)] * n_shards
    return [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]


def _allocate_arcs_to_shards(
    owners: Sequence[int], arc_counts: Mapping[int, int], capacities: Sequence[int]
) -> Iterator[tuple]:
    """Assign runs of each arc's rows to shards, yielding (arc, first rank, last rank, shard, first slot, hops).

    All unassigned rows advance one point per round. When demand exceeds a shard's remaining capacity, the shard fills
    up with a proportional share of each arc's rows, so an arc splits at most once per shard.
    """
    pending, loads, hops = dict(sorted(arc_counts.items())), [0] * len(capacities), 0
    while pending:
        arcs_by_shard = defaultdict(list)
        for arc in pending:
            arcs_by_shard[owners[(arc + hops) % len(owners)]].append(arc)
        for shard, arcs in arcs_by_shard.items():
            demand = sum(pending[arc] for arc in arcs)
            for arc in arcs:
                n_assigned = (
                    pending[arc]
                    * min(demand, capacities[shard] - loads[shard])
                    // demand
                )
                if n_assigned:
                    first_rank = arc_counts[arc] - pending[arc]
                    yield arc, first_rank, first_rank + n_assigned - 1, shard, loads[
                        shard
                    ], hops
                demand -= pending[arc]
                pending[arc] -= n_assigned
                loads[shard] += n_assigned
        pending, hops = {
            arc: remaining for arc, remaining in pending.items() if remaining
        }, hops + 1
