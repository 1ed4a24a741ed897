"""Tests for connected components on graphs split across tasks, and for the staging tables of each iteration."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.llm.support import settings
from tests.support import collect_rows
from tollwake.functions.frames import literal_frame
from tollwake.llm import components
from tollwake.llm.staging import workspace


@pytest.fixture
def scattered(spark, monkeypatch):
    """Disable AQE partition coalescing and make each task contract only a few edges per batch."""
    monkeypatch.setattr(components, "SLICE_BYTES", 200)
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(
        spark, no_coalesce_conf | {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}
    ):
        yield


def test_long_path_and_star_each_form_one_component(spark, scattered):
    rng, path = random.Random(5), list(range(150))
    rng.shuffle(path)
    edges = [
        *zip(path, path[1:]),
        *((9999, leaf) for leaf in range(1000, 1200)),
        (5000, 5000),
        (9999, 1000),
    ]
    rng.shuffle(edges)
    with workspace(spark) as store:
        result = components.connected_components(
            literal_frame(spark, edges, "a long, b long").repartition(4), store
        )
        assert collect_rows(result) == [(node, 0) for node in range(1, 150)] + [
            (n, 1000) for n in (*range(1001, 1200), 9999)
        ]


def test_leaf_nodes_are_excluded_from_later_iterations(spark, scattered):
    chain = [(node, node + 1) for node in range(40)]
    random.Random(6).shuffle(chain)
    isolated_edges = [(node, node + 1) for node in range(1000, 2000, 2)]
    row_counts = []
    with workspace(spark) as store:

        def store_and_count(df):
            row_counts.append((stored_df := store(df)).count())
            return stored_df

        result = components.connected_components(
            literal_frame(spark, chain + isolated_edges, "a long, b long"),
            store_and_count,
        )
        assert collect_rows(result) == [(node, 0) for node in range(1, 41)] + [
            (high, low) for low, high in isolated_edges
        ]
    assert max(row_counts[1:-1]) <= len(chain)


def test_workspace_deletes_staging_tables_on_exit(spark):
    with workspace(spark) as store:
        file = Path(urlparse(store(spark.range(3)).inputFiles()[0]).path)
        assert file.exists()
    assert not file.exists()
