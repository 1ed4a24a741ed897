"""Tests for the blocked Jaccard similarity join against a brute-force, all-pairs reference."""

import random
from itertools import combinations

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    generate_text,
    collect_records,
    make_texts_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_rows
from tollwake.functions.frames import literal_frame
from tollwake.llm import jaccard


def shingles(text, n=5):
    words = split_words((text or "").encode().lower().decode())
    return (
        {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))}
        if words
        else set()
    )


def brute_force_similar_pairs(texts, n=5, threshold_pct=75):
    sets = [shingles(text, n) for text in texts]
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(texts)), 2)
    )
    return [
        (a, b, overlap)
        for a, b, overlap in overlaps
        if 100 * overlap >= threshold_pct * (len(sets[a]) + len(sets[b]) - overlap) > 0
    ]


def components(texts):
    labels = list(range(len(texts)))
    for a, b, _ in brute_force_similar_pairs(texts):
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(
            ["one", "two", f"own{rng.random()}"]
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus():
    """Generate near-duplicate clusters on both sides of the threshold, a transitive chain, and texts sharing a prefix."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [
        apply_random_edits(generate_text(seed, 90), rng, rng.randint(0, 4))
        for seed in range(1, 9)
        for _ in range(20)
    ]
    texts += [" ".join(words[i : i + 60]) for i in range(0, 340, 7)]
    texts += [
        f"{generate_text(20, 70)} {generate_text(100 + i, i)}" for i in range(5, 45)
    ]
    # Sharing three of four shingles is exactly at the threshold; only A-Z are case-folded.
    texts += [
        "a b c d e f g h",
        "A b c d e f G",
        "É x",
        "é x",
        "x é",
        "WORD",
        f"{EDGE_CASE_TEXTS[-1]} more",
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return texts


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(jaccard, "SLICE_BYTES", 50_000)
    monkeypatch.setattr(jaccard, "_TILE_ENTRIES", 30_000)


def test_components_match_brute_force(spark, corpus, small_blocks):
    rows = collect_records(
        jaccard.with_components(
            with_conflicting_columns(make_texts_df(spark, corpus), "component_id")
        )
    )
    assert [row["n_shingles"] for row in rows] == [
        len(shingles(text)) for text in corpus
    ]
    assert [row["component_id"] for row in rows] == components(corpus)
    assert_conflicting_columns_preserved(rows)


def test_similar_pairs_match_brute_force_with_custom_parameters(
    spark, corpus, small_blocks
):
    texts = list(dict.fromkeys(corpus))
    pairs = jaccard.similar_pairs(make_texts_df(spark, texts), n=3, threshold=0.8)
    assert collect_rows(
        pairs, "left_id", "right_id", "overlap"
    ) == brute_force_similar_pairs(texts, 3, 80)


def test_large_near_duplicate_cluster_needs_few_dot_products_per_text(
    spark, monkeypatch
):
    product_counts = []
    original_product = jaccard._Matrix.product

    def product_spy(matrix, mask):
        product_counts.append(mask.count())
        return original_product(matrix, mask)

    monkeypatch.setattr(jaccard._Matrix, "product", product_spy)
    rng = random.Random(4)
    texts = [apply_random_edits(generate_text(1, 150), rng, 2) for _ in range(1500)]
    assert collect_rows(
        jaccard.with_components(make_texts_df(spark, texts))
        .groupBy("component_id")
        .count()
    ) == [(0, 1500)]
    assert sum(product_counts) < 10 * len(texts)


def test_deduplication_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    text = generate_text(1, 80)
    rows = [(5, text), (2, f"{text} x"), (2, f"{text} x"), (2, f"{text} y")]
    rows += [(None, text), (None, "alone"), (8, ""), (9, None)]
    deduplicated = collect_records(
        jaccard.drop_near_duplicates(
            with_conflicting_columns(
                literal_frame(spark, rows, "doc_id long, text string")
            )
        )
    )
    assert [row["doc_id"] for row in deduplicated] == [2, 8, 9, None]
    assert_conflicting_columns_preserved(deduplicated)


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard.with_components(make_texts_df(spark, []), threshold=0)
