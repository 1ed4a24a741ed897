"""Tests for language detection with rank-order n-gram profiles against a pure Python reference."""

from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    generate_text,
    collect_records,
    make_texts_df,
    with_conflicting_columns,
)
from tollwake.functions.frames import literal_frame
from tollwake.llm.language import detect_language, learn_profiles

PROFILE_SIZE = 60
FRENCH_SYLLABLES = ("eau", "ré", "qu", "on", "ç", "le")

# Two synthetic languages, a duplicate of one under another label, and rows with a null text or label.
LABELLED_TEXTS = [
    (EDGE_CASE_TEXTS[-1], "en"),
    *((generate_text(2, 300, FRENCH_SYLLABLES), lang) for lang in ("fr", "fy")),
    (None, "xx"),
    ("zz", None),
]


def rank_ngrams(text: str | None) -> dict[str, int]:
    words = "".join(
        char.lower()[0] if char.isalpha() else " " for char in text or ""
    ).split(" ")
    padded = [f" {word} " for word in words if word]
    counts = Counter(
        word[i : i + n]
        for word in padded
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    ordered = sorted(
        counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )
    return {ngram: rank for rank, ngram in enumerate(ordered[:PROFILE_SIZE])}


def closest(text: str | None, profiles: dict[str, dict[str, int]]) -> tuple[str, float]:
    def distance(profile: dict[str, int]) -> int:
        return sum(
            abs(rank - profile[ngram]) if ngram in profile else PROFILE_SIZE
            for ngram, rank in text_profile.items()
        )

    if not (text_profile := rank_ngrams(text)):
        return "und", 0.0
    min_distance, lang = min(
        (distance(profile), lang) for lang, profile in profiles.items()
    )
    return lang, pytest.approx(1 - min_distance / (PROFILE_SIZE * len(text_profile)))


def test_predictions_minimize_out_of_place_distance(spark):
    learned_profiles = learn_profiles(
        with_conflicting_columns(
            literal_frame(spark, LABELLED_TEXTS, "text string, lang string")
        ),
        PROFILE_SIZE,
    )
    assert learned_profiles.languages == ["en", "fr", "fy"]
    texts = [
        *EDGE_CASE_TEXTS,
        "12 345 ?!",
        generate_text(9, 30),
        generate_text(9, 30, FRENCH_SYLLABLES).upper(),
    ]
    rows = collect_records(
        detect_language(
            with_conflicting_columns(make_texts_df(spark, texts), "score"),
            learned_profiles,
        )
    )
    reference_profiles = {lang: rank_ngrams(text) for text, lang in LABELLED_TEXTS[:3]}
    assert [(row["lang_pred"], row["score"]) for row in rows] == [
        closest(text, reference_profiles) for text in texts
    ]
    assert [row["lang_pred"] for row in rows[-3:]] == ["und", "en", "fr"]
    assert_conflicting_columns_preserved(rows)


def test_language_is_undetermined_without_training_data(spark):
    empty_profiles = learn_profiles(
        literal_frame(spark, [], "text string, lang string")
    )
    assert detect_language(make_texts_df(spark, ["some text"]), empty_profiles).first()[
        2:
    ] == ("und", 0.0)
