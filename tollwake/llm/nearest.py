"""Exact top-k search by inner product, implemented as a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

Inner products don't satisfy the triangle inequality, so bounds are computed in a transformed space where the maximum
inner product is the minimum distance (Bachrach et al., 2014): data vectors are scaled into the unit ball and mapped to
the unit sphere with an extra dimension, and queries are normalized to unit length. These distances are only used for
partitioning and pruning; scores are exact integers.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    desc,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from tollwake.functions.frames import literal_frame, quoted
from tollwake.llm.batches import (
    sizes_to_offsets,
    pack_binary,
    set_default_arrow_batch_size,
    unpack_binary,
)
from tollwake.llm.staging import materialize

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
_ROWS_SCHEMA = "is_query boolean, id long, vector binary"

# More pivots tighten the bounds, but each adds one distance computation per row. The count never affects the result.
_MAX_PIVOTS = 1024
_BLOCK_BYTES = 16 << 20
_SCORES_PER_BATCH = 1 << 21

# Per-row overhead in a block, excluding the vector: the vector id, the row id and both block ids.
_LABEL_BYTES = 40

# Dimensions of one matrix multiplication, chosen so that the scores fit in the CPU cache.
_QUERIES_AT_ONCE, _DATA_AT_ONCE = 256, 2048

# Well above the rounding error of a distance on the unit sphere, so that rounding never prunes a neighbour.
_TOLERANCE = 1e-5


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if it is null, non-finite or would exceed 62 bits."""
    return transform(
        vector,
        lambda x: when(F.abs(x) < 2.0**62 / scale, floor(x.cast("double") * scale)),
    )


def top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    block_rows: int | None = None,
) -> DataFrame:
    """Return up to ``k`` top inner products per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both sides are partitioned into cells by nearest pivot. Per-cell statistics bound each query's search radius, and a
    row is replicated only to the blocks of the other side within that radius. A block has about ``block_rows`` rows,
    by default at most 16 MB; small cells share a block, and a skewed cell is split across several. Vectors are
    shuffled in the narrowest integer type that fits, since more rows per block means less replication.

    Vectors must contain integers, and shorter ones are zero-padded. A query never matches its own id, and ties are
    broken by the smaller id. A row is dropped if its id, vector or any component is null, or if its L2 norm is 2^31 or
    more, which could overflow the scores. Duplicate rows are treated as separate queries and candidates. The result is
    empty if either side is empty. Other columns are ignored, regardless of their names.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    tiles_df = replicate_to_block_pairs(
        queries, data, k, id_col, vector_col, block_rows
    )
    if tiles_df is None:
        return literal_frame(data.sparkSession, [], _RESULT_SCHEMA)
    rank_window = Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    return (
        tiles_df.groupBy("query_block", "data_block")
        .applyInArrow(
            lambda tile: _tile_top_k(k, tile),
            "query long, query_id long, vec_id long, score long",
        )
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def replicate_to_block_pairs(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    id_col: str,
    vector_col: str,
    block_rows: int | None,
) -> DataFrame | None:
    """Replicate each row to every block pair that needs it. Return None if either side has no valid rows."""
    spark = data.sparkSession
    set_default_arrow_batch_size(spark)
    df = _select_valid_vectors(queries, True, id_col, vector_col).union(
        _select_valid_vectors(data, False, id_col, vector_col)
    )
    stats_df = df.groupBy("is_query").agg(
        F.count("*").alias("n_rows"),
        F.max(size("vector")).alias("width"),
        F.max(_l2_norm(col("vector"))).alias("longest"),
        F.max(greatest(array_max("vector"), -array_min("vector"), lit(0))).alias(
            "largest"
        ),
    )
    side_stats = {row.is_query: row for row in stats_df.collect()}
    if len(side_stats) < 2:
        return None
    n_data = side_stats[False].n_rows
    width = max(side_stats[False].width, side_stats[True].width, 1)
    dtype = np.min_scalar_type(
        -max(side_stats[False].largest, side_stats[True].largest) - 1
    )

    sample_df = (
        df.filter(~col("is_query"))
        .orderBy(xxhash64("id"))
        .limit(min(_MAX_PIVOTS, math.isqrt(n_data)))
    )
    space = _VectorSpace(width, dtype, side_stats[False].longest or 1.0)
    pivots = _order_by_proximity(
        np.unique(space.points(space.pack(sample_df.toArrow())), axis=0)
    )
    assigned_df = df.mapInArrow(
        partial(_assign_to_pivots, space, pivots),
        f"{_ROWS_SCHEMA}, cell long, distance double",
    )
    assigned_df = materialize(
        assigned_df.withColumn("row", monotonically_increasing_id()), "voronoi-cells"
    )

    max_block_rows = (
        block_rows or _BLOCK_BYTES // (dtype.itemsize * width + _LABEL_BYTES) + 1
    )
    data_block_rows = block_rows or min(
        max_block_rows, n_data // spark.sparkContext.defaultParallelism + 1
    )
    cell_stats = (
        assigned_df.groupBy("is_query", "cell")
        .agg(F.count("*"), F.max("distance"))
        .collect()
    )
    router = _BlockRouter(
        space,
        pivots,
        _Cells.of(
            [row[1:] for row in cell_stats if row.is_query], len(pivots), max_block_rows
        ),
        _Cells.of(
            [row[1:] for row in cell_stats if not row.is_query],
            len(pivots),
            data_block_rows,
        ),
        _compute_search_radii(assigned_df, pivots, k),
    )
    salted_df = assigned_df.withColumn("lot", xxhash64("row"))
    replicated_df = salted_df.mapInArrow(
        router.route, f"{_ROWS_SCHEMA}, row long, query_block long, data_block long"
    )
    return replicated_df.withColumn("component_bytes", lit(dtype.itemsize).cast("byte"))


def _l2_norm(vector: Column) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def _select_valid_vectors(
    df: DataFrame, is_query: bool, id_col: str, vector_col: str
) -> DataFrame:
    return df.select(
        lit(is_query).alias("is_query"),
        col(quoted(id_col)).cast("long").alias("id"),
        col(quoted(vector_col)).cast("array<long>").alias("vector"),
    ).filter(col("id").isNotNull() & (_l2_norm(col("vector")) < 2.0**31))


def _to_matrix(
    batch: pa.RecordBatch | pa.Table, dtype: np.dtype, width: int
) -> np.ndarray:
    return unpack_binary(batch["vector"], dtype)[0].reshape(len(batch), width)


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _order_by_proximity(pivots: np.ndarray) -> np.ndarray:
    """Order pivots by greedy nearest-neighbour traversal, so that cells sharing a block are close together."""
    distances, order = _distances(pivots, pivots), [0]
    while len(order) < len(pivots):
        distances[:, order[-1]] = np.inf
        order.append(int(distances[order[-1]].argmin()))
    return pivots[order]


def _split_batches(
    batches: Iterator[pa.RecordBatch], n_pivots: int
) -> Iterator[pa.RecordBatch]:
    batch_size = _SCORES_PER_BATCH // n_pivots
    return (
        batch.slice(start, batch_size)
        for batch in batches
        for start in range(0, len(batch), batch_size)
    )


@dataclass(frozen=True)
class _VectorSpace:
    """Vector storage format and the transform used for bounds. ``longest`` is the maximum L2 norm of a data vector."""

    width: int
    dtype: np.dtype
    longest: float

    def pack(self, batch: pa.RecordBatch | pa.Table) -> pa.RecordBatch | pa.Table:
        """Zero-pad each vector to the full width and serialize it to bytes."""
        matrix = np.zeros((len(batch), self.width), self.dtype)
        sizes = pc.list_value_length(batch["vector"]).to_numpy()
        matrix[np.arange(self.width) < sizes[:, None]] = pc.list_flatten(
            batch["vector"]
        ).to_numpy()
        vectors = pack_binary(matrix.ravel(), self.width * np.arange(len(batch) + 1))
        return batch.drop_columns("vector").append_column("vector", vectors)

    def points(self, batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        vectors = _to_matrix(batch, self.dtype, self.width).astype(float)
        is_query = np.asarray(batch["is_query"])
        norms = np.linalg.norm(vectors, axis=1)
        extra_dim = np.where(
            is_query, 0, np.sqrt(np.maximum(0, 1 - (norms / self.longest) ** 2))
        )
        return np.column_stack(
            [
                vectors
                / np.where(is_query, np.maximum(norms, 1), self.longest)[:, None],
                extra_dim,
            ]
        )


def _assign_to_pivots(
    space: _VectorSpace, pivots: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in map(space.pack, _split_batches(batches, len(pivots))):
        distances = _distances(space.points(batch), pivots)
        yield batch.append_column("cell", distances.argmin(axis=1)).append_column(
            "distance", distances.min(axis=1)
        )


def _compute_search_radii(
    assigned_df: DataFrame, pivots: np.ndarray, k: int
) -> np.ndarray:
    """Return a radius per pivot guaranteed to contain ``k + 1`` distinct ids, since one may be the query's own.

    The radii are derived from the ``k + 1`` rows closest to each cell's pivot, which each task selects pre-shuffle.
    """
    distance_window = Window.partitionBy("cell").orderBy("distance")
    closest = (
        assigned_df.filter(~col("is_query"))
        .select("id", "cell", "distance", row_number().over(distance_window).alias("n"))
        .filter(col("n") <= k + 1)
        .toArrow()
    )
    closest = closest.take(np.unique(closest["id"], return_index=True)[1])
    if len(closest) <= k:
        # Fall back to the diameter of the unit ball, the maximum possible distance.
        return np.full(len(pivots), 2.0)
    cells = closest["cell"].to_numpy()
    distances = closest["distance"].to_numpy()
    return np.array(
        [
            np.partition(pivot_dists[cells] + distances, k)[k]
            for pivot_dists in _distances(pivots, pivots)
        ]
    )


@dataclass(frozen=True)
class _Cells:
    """One side's Voronoi cells, concatenated and split into blocks. An empty cell has a radius of ``-inf``."""

    bounds: np.ndarray
    radius: np.ndarray
    block_rows: int

    @classmethod
    def of(
        cls, cell_stats: list[tuple[int, int, float]], n_cells: int, block_rows: int
    ) -> "_Cells":
        counts = np.zeros(n_cells, np.int64)
        radius = np.full(n_cells, -np.inf)
        for cell, count, max_distance in cell_stats:
            counts[cell], radius[cell] = count, max_distance
        return cls(sizes_to_offsets(counts), radius, block_rows)

    def block_of(self, batch: pa.RecordBatch) -> np.ndarray:
        cell = batch["cell"].to_numpy()
        return (
            self.bounds[cell] + batch["lot"].to_numpy() % np.diff(self.bounds)[cell]
        ) // self.block_rows

    def cells_by_block(self) -> Iterator[slice]:
        for start in range(0, self.bounds[-1], self.block_rows):
            yield slice(
                self.bounds.searchsorted(start, "right") - 1,
                self.bounds.searchsorted(start + self.block_rows),
            )


@dataclass(frozen=True)
class _BlockRouter:
    space: _VectorSpace
    pivots: np.ndarray
    queries: _Cells
    data: _Cells
    reach: np.ndarray

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, len(self.pivots)):
            yield from self._send(batch.filter(batch["is_query"]), True)
            yield from self._send(batch.filter(pc.invert(batch["is_query"])), False)

    def _send(self, batch: pa.RecordBatch, is_query: bool) -> Iterator[pa.RecordBatch]:
        # A query's neighbours lie within its distance to its pivot plus that pivot's search radius.
        if is_query:
            this_side, other_side = self.queries, self.data
            limits = (
                batch["distance"].to_numpy() + self.reach[batch["cell"].to_numpy()]
            )[:, None] + other_side.radius
        else:
            this_side, other_side = self.data, self.queries
            limits = self.reach + 2 * other_side.radius
        in_range = (
            _distances(self.space.points(batch), self.pivots) <= limits + _TOLERANCE
        )
        assigned_blocks = this_side.block_of(batch)
        payload = batch.select(["is_query", "id", "vector", "row"])
        for block, cells in enumerate(other_side.cells_by_block()):
            if (mask := in_range[:, cells].any(axis=1)).any():
                blocks = (assigned_blocks[mask], np.full(mask.sum(), block))
                query_block, data_block = blocks if is_query else reversed(blocks)
                replicated = payload.filter(mask).append_column(
                    "query_block", query_block
                )
                yield replicated.append_column("data_block", data_block)


def _tile_top_k(k: int, tile: pa.Table) -> pa.Table:
    """Return the top ``k`` candidates in one data block for each query in one query block."""
    queries = tile.filter(tile["is_query"])
    data = tile.filter(pc.invert(tile["is_query"])).sort_by("id")
    dtype = np.dtype(f"i{tile['component_bytes'][0]}")
    width = len(tile["vector"][0].as_py()) // dtype.itemsize
    left = _to_matrix(queries, dtype, width)
    right = _to_matrix(data, dtype, width)
    query_ids = queries["id"].to_numpy()
    data_ids = data["id"].to_numpy()
    exact_dtype = _select_exact_dtype(left, right)
    results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(queries), _QUERIES_AT_ONCE):
        chunk = slice(start, start + _QUERIES_AT_ONCE)
        query_idx, data_idx, score = _select_top_k(
            k, left[chunk].astype(exact_dtype), query_ids[chunk], right, data_ids
        )
        results.append(np.stack([start + query_idx, data_idx, score]))
    query_idx, data_idx, score = np.concatenate(results, axis=1)
    query_columns = {
        "query": queries["row"].to_numpy()[query_idx],
        "query_id": query_ids[query_idx],
    }
    return pa.table(query_columns | {"vec_id": data_ids[data_idx], "score": score})


def _select_exact_dtype(left: np.ndarray, right: np.ndarray) -> type:
    """Return the fastest dtype that keeps every partial sum exact. Sums are bounded by the product of the L2 norms."""
    bound = math.prod(
        math.sqrt(np.einsum("ij,ij->i", mat, mat, dtype=float).max(initial=0))
        for mat in (left, right)
    )
    return np.float32 if bound < 2**23 else np.float64 if bound < 2**52 else np.int64


def _select_top_k(
    k: int,
    queries: np.ndarray,
    query_ids: np.ndarray,
    data: np.ndarray,
    data_ids: np.ndarray,
) -> np.ndarray:
    """Return the query index, data index and score of each query's top ``k``. ``data`` must be sorted by id.

    A candidate must strictly exceed the query's current ``k``-th score. This breaks ties by the smaller id, and the
    threshold quickly becomes so selective that nearly all scores are compared only once.
    """
    min_score = np.iinfo(np.int64).min
    thresholds = np.full((len(queries), 1), min_score, queries.dtype)
    best = np.empty((3, 0), np.int64)
    for start in range(0, len(data), _DATA_AT_ONCE):
        chunk_ids = data_ids[start : start + _DATA_AT_ONCE]
        scores = queries @ data[start : start + _DATA_AT_ONCE].astype(queries.dtype).T
        for i in np.flatnonzero(
            (chunk_ids[0] <= query_ids) & (query_ids <= chunk_ids[-1])
        ):
            scores[i, chunk_ids == query_ids[i]] = min_score
        is_candidate = scores > thresholds
        if np.count_nonzero(is_candidate) > 4 * k * len(queries):
            is_candidate &= scores >= np.partition(scores, -k, axis=1)[:, [-k]]
        query_idx, data_idx = np.divmod(np.flatnonzero(is_candidate), len(chunk_ids))
        best = np.hstack(
            [
                best,
                [
                    query_idx,
                    start + data_idx,
                    scores[query_idx, data_idx].astype(np.int64),
                ],
            ]
        )
        query_idx, _, score = best = best[:, np.lexsort((-best[2], best[0]))]
        rank = np.arange(1, len(query_idx) + 1) - query_idx.searchsorted(query_idx)
        thresholds[query_idx[rank == k], 0] = score[rank == k]
        best = best[:, rank <= k]
    return best
