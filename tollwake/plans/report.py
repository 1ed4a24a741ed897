"""Build the dashboard as a single table or a Markdown page, reading only the stored gold tables."""

import logging
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tollwake.columns import ZONE
from tollwake.functions.frames import union_by_name
from tollwake.operators import dashboard
from tollwake.operators.dashboard import DEFAULT_MIN_BASELINE
from tollwake.plans.gold import FEES, SHIFT, get_gold_table

log = logging.getLogger(__name__)

_SECTION_TITLES = {
    "boroughs": "Boroughs to choose from",
    "losses": "Zones that lost most",
    "gains": "Zones that gained most",
    "borough_change": "Mean change by borough",
}


def build_report(
    spark: SparkSession,
    gold_dir: str,
    boroughs: Collection[str] | None = None,
    min_baseline: float = DEFAULT_MIN_BASELINE,
) -> DataFrame:
    """Union the borough list, both rankings and the borough chart for the selected zones, labeled by ``section``.

    Raises ``MissingTableError`` if the demand shift table hasn't been built.
    """
    sections = _build_sections(
        get_gold_table(spark, gold_dir, SHIFT).read(), boroughs, min_baseline
    )
    return union_by_name(
        df.withColumn("section", lit(name)).withColumnRenamed(
            "avg_pct_change", "pct_change"
        )
        for name, df in sections.items()
    ).select("section", "sort_no", "borough", ZONE, "zone_name", "pct_change")


def build_dashboard_views(
    spark: SparkSession,
    gold_dir: str,
    boroughs: Collection[str] | None = None,
    min_baseline: float = DEFAULT_MIN_BASELINE,
) -> dict[str, DataFrame]:
    """Return all dashboard sections keyed by title. Raises ``MissingTableError`` if gold hasn't been built."""
    shift_df, fees_df = (
        get_gold_table(spark, gold_dir, name).read() for name in (SHIFT, FEES)
    )
    return {
        "Daily trips and fee revenue, citywide": dashboard.compute_headline_metrics(
            shift_df, fees_df
        ),
        "The fee by month": dashboard.get_fee_trend(fees_df),
    } | {
        _SECTION_TITLES[name]: df
        for name, df in _build_sections(shift_df, boroughs, min_baseline).items()
    }


def _build_sections(
    shift_df: DataFrame, boroughs: Collection[str] | None, min_baseline: float
) -> dict[str, DataFrame]:
    borough_options_df = dashboard.get_borough_options(shift_df)
    if boroughs:
        available = [row.borough for row in borough_options_df.collect()]
        if unknown := sorted(set(boroughs) - set(available)):
            log.warning(
                "No pickup lies in the boroughs %s; those to choose from are %s",
                unknown,
                available,
            )
    filtered_df = dashboard.filter_zones(shift_df, boroughs, min_baseline)
    return {
        "boroughs": borough_options_df,
        "losses": dashboard.get_top_losses(filtered_df),
        "gains": dashboard.get_top_gains(filtered_df),
        "borough_change": dashboard.borough_change(filtered_df),
    }


def render_markdown(views: Mapping[str, DataFrame]) -> str:
    """Render one Markdown section per view. Views have at most one row per zone or month, so collecting is safe."""
    return "\n\n".join(
        f"## {title}\n\n{render_markdown_table(df.columns, df.collect())}"
        for title, df in views.items()
    )


def render_markdown_table(columns: Sequence[str], rows: Sequence[Sequence]) -> str:
    """Render rows as a Markdown table, formatting floats to two decimals and leaving nulls blank."""
    return "\n".join(
        f"| {' | '.join(map(_format_cell, row))} |"
        for row in (columns, ["---"] * len(columns), *rows)
    )


def _format_cell(value: object) -> str:
    if isinstance(value, float):
        return f"{value:,.2f}"
    return (
        "" if value is None else " ".join(str(value).replace("|", r"\|").splitlines())
    )
