"""Test exact quantiles against a sort-based reference on edge-case distributions."""

import numpy as np
import pytest
from pyspark.sql.functions import ceil, col, lit

from tests.support import INF, NAN, assert_same_rows, collect_rows
from tollwake.functions import frames
from tollwake.functions.frames import literal_frame
from tollwake.operators.quantiles import compute_exact_medians, compute_values_at_ranks

_RNG = np.random.default_rng(3)

GROUPS = {
    1: [4.0],
    2: [1.0, 1000.0],
    3: [7.5] * 5000 + [7.4, 7.6, 7.6],
    4: _RNG.lognormal(1, 1, 3001).tolist(),
    5: (100 + _RNG.random(2000) / 1e6).tolist(),
    6: [-3.0, -2.0, -0.0, 0.0, 1e-300, 5.0],
    7: [1.0, INF, NAN, NAN, NAN],
    8: [-INF, 1e308, 1.5e308, INF],
    9: [2.99, *[np.nextafter(3.0, 0)] * 100, *[3.0] * 100, 3.01],
}


@pytest.fixture(scope="module")
def values(spark):
    rows = [
        (zone, value) for zone, group in GROUPS.items() for value in [*group, None]
    ] + [(10, None)]
    return literal_frame(spark, rows, "pickup_zone_id bigint, amount double")


@pytest.mark.parametrize(
    "broadcast_rows", [frames.MOST_BROADCAST_ROWS, 0], ids=["broadcast", "shuffled"]
)
def test_medians_match_sort_based_reference(values, monkeypatch, broadcast_rows):
    monkeypatch.setattr(frames, "MOST_BROADCAST_ROWS", broadcast_rows)

    def median(group: list[float]) -> float:
        sorted_values = np.sort(group)
        return float(
            sorted_values[(len(group) - 1) // 2] / 2
            + sorted_values[len(group) // 2] / 2
        )

    expected = [(zone, len(group), median(group)) for zone, group in GROUPS.items()]
    assert_same_rows(
        compute_exact_medians(values, ["pickup_zone_id"], col("amount")), expected
    )


@pytest.mark.parametrize(
    "bands", [{}, {"band_width": 5, "most_bands": 16}], ids=["default", "coarse"]
)
def test_values_at_ranks_are_exact(values, bands):
    ranks = {
        "least": lambda _: lit(1),
        "third": lambda count: ceil(count / 3),
        "greatest": lambda count: count,
    }
    actual = collect_rows(
        compute_values_at_ranks(
            values, ["pickup_zone_id"], col("amount"), ranks, **bands
        )
    )
    expected = [
        (zone, len(group), *np.sort(group)[[0, (len(group) - 1) // 3, -1]])
        for zone, group in GROUPS.items()
    ]
    np.testing.assert_array_equal(actual, expected)


@pytest.mark.parametrize(
    ("zones", "band_width", "passes"), [([1, 2, 3], 0.001, 1), (list(GROUPS), 0.05, 2)]
)
def test_exact_medians_avoid_redundant_scans(spark, values, zones, band_width, passes):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    df = values.filter(col("pickup_zone_id").isin(zones))
    compute_exact_medians(
        df.mapInArrow(count_rows, df.schema),
        ["pickup_zone_id"],
        col("amount"),
        band_width,
    ).collect()
    assert rows_read.value == passes * df.count()
