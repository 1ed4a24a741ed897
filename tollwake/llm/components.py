"""Distributed connected components for graphs whose edge list and largest component don't fit on one machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct

from tollwake.llm.batches import SLICE_BYTES
from tollwake.llm.staging import Materializer


def connected_components(edges_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each non-root ``node`` in the edge list to its ``root``, the smallest node in its component.

    ``edges_df`` has two non-null columns of the same type; direction, duplicates and self-loops are ignored. Nodes point
    to smaller nodes. Each iteration applies pointer jumping and then merges the parents of nodes that have several,
    until every component is a star. Pointers are partitioned by source node, so high-degree hubs don't cause skew.

    The iteration count is logarithmic in the longest path. Leaves (one outgoing pointer, none incoming) skip the loop
    and are updated once at the end, so a single long path doesn't cause repeated shuffles of the whole graph.
    """
    node_type = edges_df.dtypes[0][1]
    schema = f"node {node_type}, root {node_type}"
    pointers_df = materialize(
        edges_df.toDF("node", "root").mapInArrow(_contract_in_chunks, schema)
    )
    if (unresolved_df := materialize(_find_unresolved_nodes(pointers_df))).isEmpty():
        return pointers_df
    non_leaf_df = unresolved_df.select(col("root").alias("node"))
    core_df = pointers_df.join(non_leaf_df, "node", "left_semi")
    leaves_df = pointers_df.join(non_leaf_df, "node", "left_anti")
    while not unresolved_df.isEmpty():
        partitioned_df = (
            _advance_pointers(core_df, unresolved_df)
            .repartition("node")
            .sortWithinPartitions("node")
        )
        core_df = materialize(partitioned_df.mapInArrow(_contract_in_chunks, schema))
        unresolved_df = materialize(_find_unresolved_nodes(core_df))
    return core_df.union(
        materialize(_advance_pointers(leaves_df, core_df.toDF("root", "next")))
    )


def _advance_pointers(pointers_df: DataFrame, next_hops_df: DataFrame) -> DataFrame:
    """Apply one pointer-jumping step, replacing each parent with its ``next`` node if it has one."""
    return pointers_df.join(next_hops_df, "root", "left").select(
        "node", coalesce("next", "root").alias("root")
    )


def _find_unresolved_nodes(pointers_df: DataFrame) -> DataFrame:
    """Return nodes that have multiple parents, or both a parent and children, along with their smallest parent."""
    endpoints = array(
        struct(col("node").alias("root"), col("root").alias("next")),
        struct(
            "root", lit(None).cast(pointers_df.schema["root"].dataType).alias("next")
        ),
    )
    return (
        pointers_df.select(inline(endpoints))
        .groupBy("root")
        .agg(F.min("next").alias("next"), count("*").alias("ends"))
        .filter(col("next").isNotNull() & (col("ends") > 1))
        .drop("ends")
    )


def _contract_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(buffered.nbytes for buffered in chunk) >= SLICE_BYTES:
            star_edges = _contract_to_stars(pa.concat_batches(chunk))
            # In sorted input only the largest node can have more pointers, so carry it over to the next chunk.
            last_index = max(0, len(star_edges) - 1)
            chunk = [star_edges.slice(last_index)]
            yield star_edges.slice(0, last_index)
    if chunk:
        yield _contract_to_stars(pa.concat_batches(chunk))


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Contract each component to a star centered on its smallest node, and return the edges sorted by node."""
    endpoints = np.concatenate(
        [column.to_numpy(zero_copy_only=False) for column in edges.columns]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    left, right = node_indices.reshape(2, len(edges))
    parent = np.arange(len(nodes))
    while (roots_differ := parent[left] != parent[right]).any():
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    is_non_root = parent != np.arange(len(nodes))
    return pa.record_batch(
        [nodes[is_non_root], nodes[parent[is_non_root]]], schema=edges.schema
    )
