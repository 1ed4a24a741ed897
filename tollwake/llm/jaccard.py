"""Exact Jaccard similarity self-join on word n-grams, using blocked sparse matrix multiplication.

Multiplying the text-by-n-gram matrix by its transpose gives the overlap of every pair of texts. Bounds derived from
the set sizes rule out nearly all pairs, so only the remaining candidates are computed:

1. Deduplicate identical texts and aggregate document frequencies per column block. Use them to order n-grams from
   rarest to most common and to prune rows that share too few n-grams to match any other row.
2. Generate candidate pairs by prefix filtering: two rows can only match if both have enough n-grams left after the
   first one they share. Common passages sort last in each row, so they generate no candidates.
3. Partition the candidates into tiles and verify them. Each tile multiplies two blocks of rows, accumulating overlaps
   and pruning pairs as soon as they can no longer reach the threshold.

Texts are split on ASCII whitespace, and only A-Z are lowercased. Each text is represented by its set of distinct
``n``-word shingles, or by a single shingle if it has fewer than ``n`` words. A null or blank text has the empty set and
matches nothing.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    least,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from tollwake.llm import incidence
from tollwake.llm.batches import SLICE_BYTES, set_default_arrow_batch_size
from tollwake.llm.columns import (
    WORD,
    alias_passthrough_columns,
    columns_except,
    restore_passthrough_columns,
    sanitize_text,
)
from tollwake.llm.components import connected_components
from tollwake.llm.incidence import meets_threshold
from tollwake.llm.staging import (
    Materializer,
    get_shuffle_partitions,
    materialize,
    workspace,
)

# Target number of matrix entries (8 bytes each) in the rows referenced by one tile's candidate pairs.
_TILE_ENTRIES = 1 << 20

# N-grams with more postings than this get a second leader, in case the first is an outlier.
_LONG_COLUMN = 8


def with_components(docs: DataFrame, n: int = 5, threshold: float = 0.75) -> DataFrame:
    """Add ``n_shingles`` (distinct n-grams in ``text``) and ``component_id`` (minimum ``doc_id`` in the component).

    Texts match when their similarity is at least ``threshold``, and matches are grouped into connected components.
    A text with no words is its own component. Duplicate rows are treated like any other copies. IDs are only used as
    component labels: null IDs are ignored, and a component with only null IDs is labelled null. Long texts are not
    truncated, and empty input gives empty output. Added columns overwrite existing columns of the same name.

    No match is missed, but pairs already known to be connected are never compared, so the cost of a near-duplicate
    cluster is linear in its size. Only texts that pass the filters and remain unconnected are compared pairwise.
    """
    component_id = when(col("size") > 0, col("first.doc_id")).otherwise(col("doc_id"))
    passthrough_cols = restore_passthrough_columns(docs, ("n_shingles", "component_id"))
    return (
        docs.select(
            *alias_passthrough_columns(docs),
            "doc_id",
            _digest(sanitize_text("text")).alias("digest"),
        )
        .join(_label_distinct_texts(docs, n, threshold), "digest", "left")
        .select(
            *passthrough_cols,
            col("size").alias("n_shingles"),
            component_id.alias("component_id"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep one row per component (see ``with_components``), choosing the minimum ``doc_id``.

    Rows with no words are always kept.
    """

    def build_dedup_key(digest: Column, doc_id: Column) -> Column:
        return struct(
            doc_id.cast("long").alias("doc_id"), digest.alias("digest")
        ).alias("identity")

    canonical_texts = _label_distinct_texts(docs, n, threshold).filter(
        (col("size") > 0) & (col("digest") == col("first.digest"))
    )
    deduplicated = (
        docs.select(
            *alias_passthrough_columns(docs),
            build_dedup_key(_digest(sanitize_text("text")), col("doc_id")),
        )
        .join(
            canonical_texts.select(build_dedup_key(col("digest"), col("first.doc_id"))),
            "identity",
            "left_semi",
        )
        .dropDuplicates(["identity"])
    )
    return deduplicated.select(*restore_passthrough_columns(docs)).union(
        docs.filter(~sanitize_text("text").rlike(WORD))
    )


def similar_pairs(docs: DataFrame, n: int = 5, threshold: float = 0.75) -> DataFrame:
    """Return all matching pairs of distinct texts as ``left_id``, ``right_id``, ``overlap`` and ``similarity``.

    Each text is identified by its minimum ``doc_id``. The output is quadratic in the size of a near-duplicate cluster,
    so use ``with_components`` on a raw corpus.
    """
    with workspace(docs.sparkSession) as store:
        matrix = _Matrix.of(docs, n, threshold, store)
        matches = matrix.product(
            matrix.pairs_apart(matrix.heads().withColumn("root", col("row")))
        )
        for side in ("left", "right"):
            matches = matches.join(
                matrix.rows.select(
                    col("row").alias(side), col("doc_id").alias(f"{side}_id")
                ),
                side,
            )
        sorted_ids = sort_array(array("left_id", "right_id"))
        doc_pairs = matches.select(
            sorted_ids[0].alias("left_id"),
            sorted_ids[1].alias("right_id"),
            "overlap",
            "similarity",
        )
        return materialize(doc_pairs.distinct(), "pairs")


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _label_distinct_texts(docs: DataFrame, n: int, threshold: float) -> DataFrame:
    """Return each distinct text's ``digest``, ``size`` and ``first`` (its component's canonical doc_id and digest)."""
    with workspace(docs.sparkSession) as store:
        matrix = _Matrix.of(docs, n, threshold, store)
        # Comparing against leaders connects most of each cluster with one comparison per row. Candidates that are
        # still in different components are then checked exhaustively.
        roots = connected_components(
            matrix.product(matrix.pairs_with_leaders()).select("left", "right"), store
        )
        missed_edges = matrix.product(
            matrix.pairs_apart(store(_with_roots(matrix.heads(), roots)))
        ).select("left", "right")
        if not missed_edges.isEmpty():
            roots = connected_components(roots.union(missed_edges), store)

        texts = store(_with_roots(matrix.rows.drop("shared"), roots))
        canonical_expr = F.min(
            struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
        ).alias("first")
        canonical_texts = store(texts.groupBy("root").agg(canonical_expr))
        return materialize(
            texts.join(canonical_texts, "root").select("digest", "size", "first"),
            "components",
        )


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    labelled = rows.join(roots.withColumnRenamed("node", "row"), "row", "left")
    return labelled.withColumn("root", coalesce("root", "row"))


@dataclass(frozen=True)
class _Matrix:
    """Materialized incidence matrix. Aggregates are materialized before joins so that Spark can split skewed keys."""

    rows: DataFrame
    threshold: Fraction
    store: Materializer

    @classmethod
    def of(
        cls, docs: DataFrame, n: int, similarity: float, store: Materializer
    ) -> "_Matrix":
        if n < 1 or not 0 < similarity <= 1:
            raise ValueError(
                "N-grams need at least one word, and the threshold must be above 0 and at most 1"
            )
        threshold = Fraction(similarity).limit_denominator(1_000_000)
        set_default_arrow_batch_size(docs.sparkSession)
        texts = store(
            docs.groupBy(sanitize_text("text").alias("text"))
            .agg(F.min("doc_id").cast("long").alias("doc_id"))
            .withColumns(
                {
                    "row": monotonically_increasing_id(),
                    "bytes": octet_length("text") + 64,
                }
            )
        )
        n_texts, n_bytes = texts.agg(count("*"), F.sum("bytes")).first()
        n_blocks = (n_bytes or 0) // SLICE_BYTES + 1
        n_column_blocks = max(n_blocks, get_shuffle_partitions(docs.sparkSession))
        # Row IDs follow storage order, so each block is aggregated map-side and shuffles each of its n-grams once.
        texts = texts.select(
            expr(f"row div {n_texts // n_blocks + 1}").alias("block"),
            "row",
            "doc_id",
            "text",
        )

        cells = texts.select("block", "text").mapInArrow(
            partial(incidence.cut_into_cells, n, n_column_blocks),
            incidence.CELLS_SCHEMA,
        )
        shared_cells = store(
            cells.groupBy("column_block").applyInArrow(
                incidence.grade_columns, incidence.SHARED_CELLS_SCHEMA
            )
        )
        blocks = (
            texts.withColumn("digest", _digest(col("text")))
            .groupBy("block")
            .cogroup(shared_cells.groupBy("block"))
        )
        rows = blocks.applyInArrow(
            lambda block_texts, block_cells: incidence.order_rows(
                n, n_column_blocks, threshold, block_texts, block_cells
            ),
            incidence.ROWS_SCHEMA,
        )
        return cls(store(rows), threshold, store)

    def heads(self) -> DataFrame:
        """Return candidate rows with their prefix (``head``): the n-grams that could be the first shared with a match."""
        t = self.threshold
        min_overlap = expr(
            f"(size * {t.numerator} + {t.denominator - 1}) div {t.denominator}"
        )
        prefix = F.slice(
            "shared", 1, (size("shared") - min_overlap + 1).cast("int")
        ).alias("head")
        return self.rows.filter(size("shared") > 0).select(
            "row", "size", size("shared").alias("n_shared"), prefix
        )

    def pairs_with_leaders(self) -> DataFrame:
        """Return candidate pairs between each row and the leaders of its prefix n-grams.

        An n-gram's leader is the row with the fewest unshared n-grams. Long posting lists also get a pseudorandom one.
        """
        postings = _explode_prefixes(self.heads())
        posting = struct("row", "size", "rest")
        primary_leader = F.min(
            struct(col("size") - col("n_shared"), posting.alias("entry"))
        )["entry"]
        random_leader = F.min(struct(xxhash64("row"), posting.alias("entry")))["entry"]
        leader_array = array_distinct(
            array(
                primary_leader,
                when(count("*") > _LONG_COLUMN, random_leader).otherwise(
                    primary_leader
                ),
            )
        )
        ngram_stats = postings.groupBy("gram").agg(
            leader_array.alias("leaders"), count("*").alias("length")
        )
        leaders = self.store(
            ngram_stats.filter(col("length") > 1).select("gram", inline("leaders"))
        )
        return self._mask(postings, leaders, col("a.row") != col("b.row"))

    def pairs_apart(self, prefixes: DataFrame) -> DataFrame:
        """Return all candidate pairs that differ in ``root``, without self-joining each n-gram's largest component."""
        postings = _explode_prefixes(prefixes)
        cross_component_ngrams = self.store(
            postings.groupBy("gram", "root")
            .agg(count("*").alias("length"), F.min("size").alias("size"))
            .groupBy("gram")
            .agg(
                max_by("root", "length").alias("main"),
                F.min("size").alias("least"),
                count("*").alias("classes"),
            )
            .filter(col("classes") > 1)
        )
        can_match = meets_threshold(
            self.threshold, col("rest"), col("size") + col("least")
        )
        candidate_postings = postings.join(cross_component_ngrams, "gram").filter(
            can_match
        )
        postings = self.store(
            candidate_postings.select("gram", "row", "size", "rest", "root", "main")
        )
        is_canonical_order = (col("a.root") == col("a.main")) | (
            col("a.root") < col("b.root")
        )
        return self._mask(
            postings, postings.filter(col("root") != col("main")), is_canonical_order
        )

    def product(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold, with their overlap and similarity."""
        total_entries, max_entries = (
            candidates.groupBy("left")
            .agg(F.sum("entries").alias("n"))
            .agg(F.sum("n"), F.max("n"))
            .first()
        )
        # To limit skew, left blocks spread out the rows paired with one leader, and right blocks split up a row that
        # has many candidates.
        n_left_blocks = max(
            (total_entries or 0) // _TILE_ENTRIES + 1,
            get_shuffle_partitions(candidates.sparkSession),
        )
        n_right_blocks = (max_entries or 0) // _TILE_ENTRIES + 1
        tile_id = pmod(xxhash64("left"), n_left_blocks) * n_right_blocks + pmod(
            xxhash64("right"), n_right_blocks
        )
        tile_row_ids = candidates.select(
            tile_id.alias("tile"), explode(array("left", "right")).alias("row")
        ).distinct()
        tile_rows = tile_row_ids.join(
            self.rows.filter(size("shared") > 0).select("row", "size", "shared"), "row"
        )
        tiles = (
            candidates.select(tile_id.alias("tile"), "left", "right")
            .groupBy("tile")
            .cogroup(tile_rows.groupBy("tile"))
        )
        multiply = partial(incidence.multiply_blocks, self.threshold)
        return self.store(
            tiles.applyInArrow(
                lambda pairs, rows: multiply(pairs, rows), incidence.OVERLAPS_SCHEMA
            )
        )

    def _mask(self, left: DataFrame, right: DataFrame, condition: Column) -> DataFrame:
        size_sum = col("a.size") + col("b.size")
        return self.store(
            left.alias("a")
            .join(right.alias("b"), "gram")
            .filter(
                condition
                & meets_threshold(self.threshold, least("a.rest", "b.rest"), size_sum)
            )
            .select(
                col("a.row").alias("left"),
                col("b.row").alias("right"),
                size_sum.alias("entries"),
            )
            .distinct()
        )


def _explode_prefixes(prefixes: DataFrame) -> DataFrame:
    """Return one posting per prefix n-gram. ``rest`` counts the row's shared n-grams from that position onward."""
    postings = prefixes.select(
        *columns_except(prefixes, ["head"]), posexplode("head").alias("place", "gram")
    )
    return postings.withColumn("rest", (col("n_shared") - col("place")).cast("long"))
