"""Tests for the Voronoi-partitioned top-k join against a brute-force, all-pairs reference."""

from operator import mul

import numpy as np
import pytest
from pyspark.sql.functions import col, length

from tests.llm.support import with_conflicting_columns
from tests.support import INF, NAN, collect_rows
from tollwake.functions.frames import literal_frame
from tollwake.llm.nearest import quantize, replicate_to_block_pairs, top_k


def make_vectors_df(spark, rows):
    return literal_frame(spark, rows, "vec_id long, vector array<long>").repartition(3)


def brute_force_top_k(queries, data, k):
    neighbours = []
    for query_id, query in queries:
        scores = sorted(
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return sorted(neighbours)


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(1)
    centroids = 1000 * np.vstack([np.eye(4, dtype=int), -np.eye(4, dtype=int)])
    return list(
        enumerate(
            (
                centroids[rng.integers(8, size=900)] + rng.integers(-4, 5, (900, 4))
            ).tolist()
        )
    )


def test_pruning_reduces_replication_without_losing_neighbours(spark, clustered):
    queries = make_vectors_df(spark, clustered[::2])
    data = make_vectors_df(spark, clustered)
    assert collect_rows(top_k(queries, data, 5, block_rows=50)) == brute_force_top_k(
        clustered[::2], clustered, 5
    )
    unpruned_count = 900 * (450 // 50) + 450 * (900 // 50)
    assert (
        replicate_to_block_pairs(queries, data, 5, "vec_id", "vector", 50).count()
        < unpruned_count / 2
    )


def test_top_k_is_exact_with_ties_skew_and_mixed_dimensions(spark):
    rng = np.random.default_rng(2)
    vectors = [
        (rng.integers(-3, 4, rng.integers(5)) * rng.choice([1, 50])).tolist()
        for _ in range(200)
    ]
    rows = list(
        enumerate(
            [*vectors, *[[2, 2]] * 100, [0, 0], [2**30, 1], [2**30, 2], [2**30 + 1]]
        )
    )
    data = rows + rows[:20]
    queries = rows[::7] + rows[-4:] + rows[:1]
    result = top_k(
        *(
            with_conflicting_columns(make_vectors_df(spark, side), "id", "score")
            for side in (queries, data)
        ),
        block_rows=40
    )
    assert collect_rows(result) == brute_force_top_k(queries, data, 10)


@pytest.mark.parametrize("largest", [2, 127, 128, 2**11, 2**15, 2**25, 2**30])
def test_scores_are_exact_across_integer_widths_in_large_blocks(spark, largest):
    rng = np.random.default_rng(3)
    # Components at the limits of their range produce scores that tie or differ only in the least significant bits.
    matrix = (largest - rng.integers(3, size=(5000, 3))) * rng.choice(
        [-1, 1], (5000, 3)
    )
    rows = list(enumerate(matrix.tolist()))
    expected = []
    for query_id in range(0, len(rows), 16):
        scores = matrix @ matrix[query_id]
        neighbour_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:11].tolist()
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, int(scores[vec_id]))
            for rank, vec_id in enumerate(neighbour_ids[:10], 1)
        ]
    assert (
        collect_rows(
            top_k(
                make_vectors_df(spark, rows[::16]),
                make_vectors_df(spark, rows),
                block_rows=5000,
            )
        )
        == expected
    )


def test_top_k_is_exact_when_scores_are_monotonic_in_id(spark):
    data = [(i, [i]) for i in range(5000)]
    queries = [(4999, [1]), (0, [-1]), (3, [0])]
    result = top_k(
        make_vectors_df(spark, queries), make_vectors_df(spark, data), block_rows=5000
    )
    assert collect_rows(result) == brute_force_top_k(queries, data, 10)


def test_vectors_are_serialized_with_narrowest_integer_type(spark, clustered):
    replicated = replicate_to_block_pairs(
        make_vectors_df(spark, clustered[:5]),
        make_vectors_df(spark, clustered),
        5,
        "vec_id",
        "vector",
        None,
    )
    assert collect_rows(replicated.select(length("vector")).distinct()) == [(4 * 2,)]


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    df = make_vectors_df(
        spark,
        [
            (1, [1, 2]),
            (2, [3, 4]),
            (3, None),
            (4, [1, None]),
            (None, [5, 5]),
            (6, [2**31, 0]),
        ],
    )
    assert collect_rows(top_k(df, df)) == [(1, 1, 2, 11), (2, 1, 1, 11)]


def test_empty_input_on_either_side_returns_no_rows(spark):
    single_row_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert (
        top_k(single_row_df, empty_df).dtypes
        == top_k(single_row_df, single_row_df).dtypes
    )
    assert (
        top_k(single_row_df, empty_df).collect()
        == top_k(empty_df, single_row_df).collect()
        == top_k(single_row_df, single_row_df).collect()
        == []
    )


def test_quantize_floors_and_returns_null_for_non_finite_or_overflowing_values(spark):
    df = literal_frame(
        spark, [([0.5, -0.0001, NAN, -INF, None, 1e30],)], "x array<float>"
    )
    assert df.select(quantize(col("x"), 1024)).first()[0] == [
        512,
        -1,
        None,
        None,
        None,
        None,
    ]
