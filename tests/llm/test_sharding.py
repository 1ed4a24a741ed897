"""Tests for consistent-hash sharding: load balancing, slot assignment and rebalancing."""

from bisect import bisect_left
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when, xxhash64

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_records,
    with_conflicting_columns,
)
from tollwake.functions.frames import literal_frame
from tollwake.llm.sharding import assign_shards, build_hash_ring, write_shards

N_KEYS = 6003


@pytest.fixture(scope="module")
def keys(spark):
    return spark.range(N_KEYS).select(
        col("id").alias("doc_id"), xxhash64("id").alias("hash")
    )


@pytest.fixture(scope="module")
def in_eight(keys):
    return collect_records(assign_shards(keys, 8))


def assert_balanced_and_gapless(rows, n_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert set(slots_by_shard) <= set(range(n_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    shard_sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert max(shard_sizes) - min(shard_sizes) <= 1


def test_shards_are_balanced_regardless_of_input_partitioning(keys, in_eight):
    assert len(in_eight) == N_KEYS
    assert_balanced_and_gapless(in_eight, 8)
    assert collect_records(assign_shards(keys.repartition(5), 8)) == in_eight


def test_assignment_probes_clockwise_and_skips_only_full_shards(keys):
    points, owners = build_hash_ring(8, 4)
    rows = collect_records(assign_shards(keys, 8, virtual_nodes=4, slack=0.1))
    shard_sizes = Counter(row["shard"] for row in rows)
    assert max(shard_sizes.values()) == 826
    assert any(row["hops"] for row in rows)
    for row in rows:
        start_index = bisect_left(points, row["hash"])
        *skipped_shards, assigned_shard = (
            owners[(start_index + hop) % len(owners)] for hop in range(row["hops"] + 1)
        )
        assert assigned_shard == row["shard"]
        assert all(shard_sizes[shard] == 826 for shard in skipped_shards)


def test_adding_shard_reassigns_near_minimal_number_of_keys(keys, in_eight):
    resharded_rows = collect_records(assign_shards(keys, 9))
    assert_balanced_and_gapless(resharded_rows, 9)
    assert (
        sum(old["shard"] != new["shard"] for old, new in zip(in_eight, resharded_rows))
        < 1.5 * N_KEYS / 9
    )


@pytest.mark.parametrize("ids", [[None, None, *[7] * 30, -(2**63), 2**63 - 1], [1, 2]])
def test_assigns_slots_to_null_and_duplicate_keys(spark, ids):
    rows = collect_records(
        assign_shards(
            with_conflicting_columns(
                literal_frame(spark, zip(ids), "doc_id long"), "shard"
            ),
            4,
        )
    )
    assert Counter(row["doc_id"] for row in rows) == Counter(ids)
    assert_balanced_and_gapless(rows, 4)
    assert_conflicting_columns_preserved(rows)


def test_hot_key_overflows_into_other_shards(keys):
    skewed_df = keys.withColumn("source", when(col("doc_id") % 3 > 0, col("doc_id")))
    rows = collect_records(assign_shards(skewed_df, 8, key="source"))
    assert_balanced_and_gapless(rows, 8)
    assert (
        len({row["shard"] for row in rows if row["source"] is None and not row["hops"]})
        == 1
    )


def test_handles_empty_input_and_rejects_zero_shards(keys):
    assert assign_shards(keys.limit(0), 8).collect() == []
    with pytest.raises(ValueError, match="one shard"):
        assign_shards(keys, 0)


def test_shard_is_written_in_slot_order(keys, tmp_path):
    write_shards(assign_shards(keys.filter("doc_id < 40"), 2), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(20))
