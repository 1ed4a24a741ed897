"""Helpers for running numerical solvers on the executors after Spark has aggregated the trips to a summary.

Solvers are pickled by value, so the executors don't need this package installed.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    flatten,
    lit,
    nanvl,
    pandas_udf,
    size,
    sort_array,
    struct,
    when,
)

import tollwake
from tollwake.columns import DAY

cloudpickle.register_pickle_by_value(tollwake)


def solve_per_group(
    summary_df: DataFrame,
    group_cols: Sequence[str],
    solver: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``solver`` to each group, returning rows of ``schema``. A group has at most one row per route, hour or day."""
    return summary_df.groupBy(*group_cols).applyInPandas(solver, schema)


def fit_daily_series(
    daily_df: DataFrame,
    group_cols: Sequence[str],
    input_cols: Sequence[str],
    fit_fn: Callable[[np.ndarray], Sequence[float]],
    output_cols: Sequence[str],
) -> DataFrame:
    """Apply ``fit_fn`` to each group's daily series and return the results as ``output_cols``, with NaN as null.

    A group has at most one row per day. ``fit_fn`` receives ``input_cols`` as a matrix, excluding days with any null.
    Rows are sorted by date, so results are deterministic regardless of partitioning or task retries.
    """

    @pandas_udf("array<double>")
    def fit_groups(groups: pd.Series) -> pd.Series:
        return groups.map(
            lambda values: np.array(
                fit_fn(values.reshape(-1, len(input_cols))), dtype=float
            )
        )

    values = array(*(col(name).cast("double") for name in input_cols))
    complete_day = when(
        size(array_compact(values)) == len(input_cols),
        struct(DAY, values.alias("cells")),
    )
    fitted_df = (
        daily_df.groupBy(*group_cols)
        .agg(sort_array(collect_list(complete_day)).alias("days"))
        .withColumn("fitted", fit_groups(flatten("days.cells")))
    )
    output_exprs = (
        nanvl(col("fitted")[index], lit(None)).alias(name)
        for index, name in enumerate(output_cols)
    )
    return fitted_df.select(*group_cols, *output_exprs)
