"""Mix data sources to target weights with hierarchical token budgets, using only DataFrame operations."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    create_map,
    desc,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    try_element_at,
    xxhash64,
)

from tollwake.functions.frames import broadcast_if_small, literal_frame, quoted
from tollwake.llm.columns import (
    WORD,
    alias_passthrough_columns,
    restore_passthrough_columns,
    sanitize_text,
)
from tollwake.llm.offsets import with_offsets
from tollwake.llm.staging import materialize, workspace


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mixture.

    ``weights`` maps each hierarchy column, from the root down, to the weights of its values relative to their siblings.
    Keys are values or full paths such as ``web/en``, and paths take precedence. Unlisted values and nulls get
    ``default_weight``, and a weight of 0 excludes a branch. The total token budget is ``tokens`` if set, otherwise
    ``share`` times the input token count. Each document is sampled at most ``max_epochs`` times.
    """

    weights: Mapping[str, Mapping[str, float]]
    share: float = 1.0
    tokens: int | None = None
    max_epochs: int = 1
    default_weight: float = 1.0
    seed: int = 0

    def __post_init__(self):
        configured_weights = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        min_value = min(
            *configured_weights, self.default_weight, self.share, self.tokens or 0
        )
        if not self.weights or self.max_epochs < 1 or min_value < 0:
            raise ValueError(
                "A recipe needs a level, at least one epoch, and no negative weight or size"
            )


def mix_documents(
    docs: DataFrame,
    recipe: Recipe,
    tokens: Column | None = None,
    id_col: str = "doc_id",
) -> DataFrame:
    """Return a row per sampled document and epoch, adding ``epoch``, ``n_tokens``, ``token_offset`` and ``tokens_taken``.

    The budget is allocated top-down by weight. A branch's shortfall is redistributed to its siblings, and only what
    they cannot cover together goes to their parent's siblings. Each leaf concatenates its documents, in a new seeded
    order per epoch, and selects the prefix that fills its budget; ``token_offset`` is a document's position in that
    prefix. Texts are never truncated, and only a leaf's last document can have ``tokens_taken`` below ``n_tokens``.

    ``tokens`` is the token count expression and defaults to the word count of ``text``. Documents with no tokens are
    never sampled. Null is a distinct value in hierarchy and ID columns, and duplicate rows are separate documents. If
    the input cannot fill the budget, all of it is sampled ``max_epochs`` times. Empty input gives empty output. Ties
    between siblings for a leftover token are broken by name. Added columns overwrite existing columns of the same name.
    """
    token_count = (
        regexp_count(sanitize_text("text"), lit(WORD))
        if tokens is None
        else greatest(tokens, lit(0))
    )
    docs_with_counts = docs.select(
        *alias_passthrough_columns(docs),
        array(*(col(quoted(name)).cast("string") for name in recipe.weights)).alias(
            "path"
        ),
        xxhash64(quoted(id_col)).alias("key"),
        token_count.cast("long").alias("weight"),
    )
    metadata = materialize(
        docs_with_counts.select("path", "key", "weight"), "mix-outline"
    )
    with workspace(docs.sparkSession) as store:
        leaf_totals = store(
            metadata.groupBy("path").agg(F.sum("weight").alias("supply"))
        )
        leaf_budgets = materialize(
            allocate_leaf_budgets(leaf_totals, recipe), "mix-budgets"
        )
    leaf_budgets = broadcast_if_small(leaf_budgets, leaf_budgets.count())

    token_offset = col("epoch") * col("supply") + col("offset")
    added_cols = {
        "epoch": col("epoch"),
        "n_tokens": col("weight"),
        "token_offset": token_offset,
        "tokens_taken": least("weight", col("budget") - token_offset),
    }
    return (
        with_offsets(
            _explode_epochs(docs_with_counts, leaf_budgets, recipe.seed),
            metadata.count(),
            _explode_epochs(metadata, leaf_budgets, recipe.seed),
        )
        .filter(added_cols["tokens_taken"] > 0)
        .select(
            *restore_passthrough_columns(docs, added_cols),
            *(expr.alias(name) for name, expr in added_cols.items()),
        )
    )


def allocate_leaf_budgets(leaf_totals: DataFrame, recipe: Recipe) -> DataFrame:
    """Add a token ``budget`` to each leaf, given its ``path`` and ``supply``. Leaves with no budget are dropped."""
    total_budget = recipe.tokens
    if total_budget is None:
        total_budget = round(
            recipe.share * (leaf_totals.agg(F.sum("supply")).first()[0] or 0)
        )
    weights = [
        _weight(depth, level, recipe.default_weight)
        for depth, level in enumerate(recipe.weights.values(), 1)
    ]
    eligible_leaves = leaf_totals.filter(least("supply", *weights) > 0)

    budgets = literal_frame(
        leaf_totals.sparkSession,
        [([], total_budget)],
        "path array<string>, budget long",
    )
    for depth, weight in enumerate(weights, 1):
        children = (
            eligible_leaves.groupBy(F.slice("path", 1, depth).alias("path"))
            .agg((F.sum("supply") * recipe.max_epochs).alias("capacity"))
            .select(
                "*",
                weight.alias("weight"),
                F.slice("path", 1, depth - 1).alias("parent"),
            )
        )
        budgets = _allocate_child_budgets(
            children.join(budgets.withColumnRenamed("path", "parent"), "parent")
        )
    return eligible_leaves.join(budgets, "path").filter(col("budget") > 0)


def _weight(depth: int, level_weights: Mapping[str, float], default: float) -> Column:
    map_args = (
        lit(item)
        for name, weight in level_weights.items()
        for item in (name, float(weight))
    )
    weight_map = create_map(*map_args).cast("map<string,double>")
    lookup_keys = (
        array_join(F.slice("path", 1, depth), "/", ""),
        element_at("path", depth),
    )
    return coalesce(
        *(try_element_at(weight_map, key) for key in lookup_keys), lit(float(default))
    )


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Split each parent's budget by weight, capped at each child's capacity, with largest-remainder rounding."""
    sibling_window = Window.partitionBy("parent")
    capacity_window = sibling_window.orderBy(col("capacity") / col("weight"), "path")
    # Water-filling: ``rate`` is the tokens per unit of weight if only the siblings with a lower capacity-to-weight
    # ratio are exhausted. The actual rate is the maximum across siblings.
    exhausted_capacity = F.sum("capacity").over(capacity_window) - col("capacity")
    remaining_weight = F.sum("weight").over(
        sibling_window.orderBy((col("capacity") / col("weight")).desc(), desc("path"))
    )
    quota = least("capacity", col("weight") * F.max("rate").over(sibling_window))
    has_capacity = floor("due") < col("capacity")
    remainder_window = sibling_window.orderBy(
        has_capacity.desc(), (col("due") % 1).desc(), "path"
    )
    leftover_tokens = col("budget") - F.sum(floor("due")).over(sibling_window)
    should_round_up = has_capacity & (
        row_number().over(remainder_window) <= leftover_tokens
    )
    return (
        children.withColumn(
            "rate", (col("budget") - exhausted_capacity) / remaining_weight
        )
        .withColumn("due", quota)
        .select("path", (floor("due") + should_round_up.cast("long")).alias("budget"))
    )


def _explode_epochs(docs: DataFrame, leaf_budgets: DataFrame, seed: int) -> DataFrame:
    """Repeat each document for every full or partial epoch of its leaf, with a seeded per-epoch sort key (``lot``)."""
    last_epoch = F.expr("(budget - 1) div supply").cast("int")
    return (
        docs.join(leaf_budgets, "path")
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("group", array_append("path", col("epoch").cast("string")))
        .withColumn("lot", xxhash64(lit(seed), "epoch", "key", "weight"))
    )
