"""Tests for token budget allocation against hand-computed values, and for the sampling that fills each budget."""

import re
from collections import Counter
from dataclasses import replace
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    get_executed_plan,
    generate_text,
    collect_records,
    settings,
    with_conflicting_columns,
    split_words,
)
from tollwake.functions.frames import literal_frame
from tollwake.llm.mixing import Recipe, allocate_leaf_budgets, mix_documents

AVAILABLE_TOKENS = {
    "web/en/a": 5000,
    "web/en/b": 50,
    "web/de/a": 1000,
    "books/en/c": 300,
    "books/de/c": 5000,
    "spam/en/d": 900,
}
NESTED_RECIPE = Recipe(
    {
        "domain": {"web": 3, "books": 2, "spam": 0},
        "lang": {"en": 2, "books/en": 1},
        "source": {},
    }
)


@pytest.mark.parametrize(
    ("tokens", "max_epochs", "budgets"),
    [
        # Source b's shortfall is reallocated only to source a.
        (1000, 1, [350, 50, 200, 200, 200]),
        (1000, 3, [250, 150, 200, 200, 200]),
        # English books are exhausted, so German books fill the rest of the domain's share.
        (5000, 1, [1950, 50, 1000, 300, 1700]),
        # Books exceed their share only once the entire web domain is exhausted.
        (11_000, 1, [5000, 50, 1000, 300, 4650]),
        (10**6, 1, [5000, 50, 1000, 300, 5000]),
        # Tokens left over after rounding go to the largest remainders.
        (11, 1, [3, 2, 2, 2, 2]),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    spark, tokens, max_epochs, budgets
):
    rows = [(path.split("/"), n_tokens) for path, n_tokens in AVAILABLE_TOKENS.items()]
    token_counts = literal_frame(spark, rows, "path array<string>, supply long")
    leaves = allocate_leaf_budgets(
        token_counts, replace(NESTED_RECIPE, tokens=tokens, max_epochs=max_epochs)
    ).collect()
    assert {"/".join(leaf.path): leaf.budget for leaf in leaves} == dict(
        zip(AVAILABLE_TOKENS, budgets)
    )


def test_each_leaf_samples_contiguous_prefix_of_seeded_epochs(spark):
    rows = [
        (i, generate_text(i, 1 + i % 9), "en", "hot" if i % 10 else "rare", 0)
        for i in range(600)
    ]
    docs = literal_frame(spark, rows, DOCUMENTS_SCHEMA)
    recipe = Recipe({"source": {}}, tokens=1500, max_epochs=3)
    mixed = mix_documents(docs, recipe)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(mixed)
    )
    samples = collect_records(mixed, "source", "token_offset")
    for _, leaf_samples in groupby(samples, key=lambda sample: sample["source"]):
        offsets, token_counts, tokens_taken = zip(
            *(
                (sample["token_offset"], sample["n_tokens"], sample["tokens_taken"])
                for sample in leaf_samples
            )
        )
        assert list(offsets) == list(accumulate(token_counts[:-1], initial=0))
        assert (tokens_taken[:-1], sum(tokens_taken)) == (token_counts[:-1], 750)

    rare_ids_by_epoch = [
        [
            sample["doc_id"]
            for sample in samples
            if (sample["source"], sample["epoch"]) == ("rare", epoch)
        ]
        for epoch in range(3)
    ]
    assert (
        sorted(rare_ids_by_epoch[0])
        == sorted(rare_ids_by_epoch[1])
        == list(range(0, 600, 10))
    )
    assert rare_ids_by_epoch[0] != rare_ids_by_epoch[1]
    assert 0 < len(set(rare_ids_by_epoch[2])) == len(rare_ids_by_epoch[2]) < 60
    assert (
        collect_records(
            mix_documents(docs.repartition(5), recipe), "source", "token_offset"
        )
        == samples
    )
    assert (
        collect_records(
            mix_documents(docs, replace(recipe, seed=1)), "source", "token_offset"
        )
        != samples
    )


def test_documents_are_shuffled_once_and_unused_text_is_pruned(spark, tmp_path):
    literal_frame(
        spark, [(1, "some words", "en", "a", 0)], DOCUMENTS_SCHEMA
    ).write.parquet(str(tmp_path / "docs"))
    mixed = mix_documents(
        spark.read.parquet(str(tmp_path / "docs")), Recipe({"source": {}})
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        # One exchange for the documents and one for the per-cell totals.
        assert (
            len(
                re.findall(
                    r"Exchange hashpartitioning\(.*cell#", get_executed_plan(mixed)
                )
            )
            == 2
        )
    assert "carried_1" in get_executed_plan(mixed)
    assert "carried_1" not in get_executed_plan(mixed.drop("text"))


def test_edge_case_rows_are_kept_unless_they_have_no_tokens(spark):
    rows = [(None, text, None, None, None) for text in EDGE_CASE_TEXTS] + [
        (1, "twice over", "en", None, 1)
    ] * 2
    docs = with_conflicting_columns(
        literal_frame(spark, rows, DOCUMENTS_SCHEMA), "epoch", "path", "budget"
    )
    samples = collect_records(
        mix_documents(docs, Recipe({"lang": {"en": 5}, "source": {}}))
    )
    assert Counter(sample["text"] for sample in samples) == Counter(
        row[1] for row in rows if split_words(row[1])
    )
    assert {
        (sample["epoch"], sample["path"], sample["budget"]) for sample in samples
    } == {(0, "mine", "mine")}
    assert_conflicting_columns_preserved(samples)


def test_supports_custom_token_count_column(spark):
    docs = literal_frame(
        spark,
        [(1, "", "en", "a", 7), (2, "x", "en", "a", None), (3, "x", "en", "a", -4)],
        DOCUMENTS_SCHEMA,
    )
    samples = collect_records(
        mix_documents(
            docs, Recipe({"lang": {}}, tokens=10, max_epochs=2), col("n_chars")
        ),
        "epoch",
    )
    assert [(sample["doc_id"], sample["tokens_taken"]) for sample in samples] == [
        (1, 7),
        (1, 3),
    ]


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        Recipe({"lang": {"en": -1}})
