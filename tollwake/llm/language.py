"""Language identification using rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

N-grams of one to three characters are extracted from lowercased runs of letters, padded with a space on each side.
Each n-gram is packed into an integer using 21 bits per code point.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from tollwake.functions.frames import quoted
from tollwake.llm.batches import (
    cache_per_worker,
    set_default_arrow_batch_size,
    split_text_batches,
    with_text_fields,
)
from tollwake.llm.columns import sanitize_text

UNDETERMINED = "und"

_SPACE, _BITS = ord(" "), 21
_CHUNK_CHARS = 1 << 17
_MAX_LANGUAGES = 2000

# Distinct n-grams in ascending order, and their counts.
NgramCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageProfiles:
    """The ``size`` most frequent n-grams of each language, as parallel arrays sorted by n-gram."""

    languages: Sequence[str]
    size: int
    gram: np.ndarray
    language: np.ndarray
    rank: np.ndarray

    def closest(self, ngrams: np.ndarray, counts: np.ndarray) -> tuple[str, float]:
        """Return the language with the smallest out-of-place distance and its score, ``1 - distance / max_distance``."""
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        top_ngrams = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        match_starts = self.gram.searchsorted(top_ngrams)
        match_counts = self.gram.searchsorted(top_ngrams, "right") - match_starts
        doc_ranks = np.repeat(np.arange(len(top_ngrams)), match_counts)
        profile_idx = (
            np.arange(len(doc_ranks))
            + (match_starts - match_counts.cumsum() + match_counts)[doc_ranks]
        )
        # An n-gram missing from a profile incurs the maximum penalty, ``size``. Score matches by the penalty they avoid.
        match_scores = self.size - np.abs(self.rank[profile_idx] - doc_ranks)
        language_scores = np.bincount(
            self.language[profile_idx], match_scores, len(self.languages)
        )
        best_idx = int(language_scores.argmax())
        return self.languages[best_idx], float(language_scores[best_idx]) / (
            self.size * len(top_ngrams)
        )


def learn_profiles(
    labelled_docs: DataFrame,
    size: int = 1000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageProfiles:
    """Build a profile for each language by ranking its n-grams by frequency across all of its texts.

    Ties go to the shorter n-gram, then the smaller one. Rows with no label or no letters are ignored, and duplicate
    rows are counted each time. Counts are pre-aggregated in each task, so a dominant language causes no skew. Only
    ``size`` rows per language are collected to the driver.
    """
    spark = labelled_docs.sparkSession
    set_default_arrow_batch_size(spark)
    get_letter_table = cache_per_worker(spark, _letter_table)

    def count_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                ngrams, counts = _count_ngrams(
                    " ".join(texts.to_pylist()), get_letter_table()
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )

    frequency_window = Window.partitionBy("lang").orderBy(desc("count"), "gram")
    top_ngrams = (
        labelled_docs.select(
            col(quoted(lang_col)).cast("string").alias("lang"),
            sanitize_text(text_col).alias("text"),
        )
        .filter(col("lang").isNotNull())
        .mapInArrow(count_by_language, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .select("lang", "gram", row_number().over(frequency_window).alias("rank"))
        .filter(col("rank") <= size)
        .limit(_MAX_LANGUAGES * size + 1)
        .toArrow()
        .sort_by("gram")
    )
    if len(top_ngrams) > _MAX_LANGUAGES * size:
        raise ValueError(
            f"{lang_col} has over {_MAX_LANGUAGES} values, too many for a column of languages"
        )
    languages, language_idx = np.unique(
        top_ngrams["lang"].to_numpy(), return_inverse=True
    )
    return LanguageProfiles(
        languages.tolist(),
        size,
        top_ngrams["gram"].to_numpy(),
        language_idx,
        top_ngrams["rank"].to_numpy() - 1,
    )


def detect_language(
    docs: DataFrame, profiles: LanguageProfiles, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the language predicted from the full text, and a ``score`` from 0 (no shared n-grams) to 1.

    Ties are broken alphabetically. Texts that are null or have no letters get ``und`` with a score of 0, as do all
    texts if ``profiles`` is empty. Duplicate rows get the same prediction. No shuffle is required, and empty input
    gives empty output. Added columns overwrite existing columns of the same name.
    """
    get_letter_table = cache_per_worker(docs.sparkSession, _letter_table)

    def predict(texts: pa.Array) -> Sequence:
        return list(
            zip(
                *(
                    profiles.closest(*_count_ngrams(text, get_letter_table()))
                    for text in texts.to_pylist()
                ),
                strict=True,
            )
        )

    return with_text_fields(docs, text_col, predict, "lang_pred string, score double")


def _letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalpha() else _SPACE for char in characters),
        np.int64,
    )


def _count_ngrams(text: str, letter_table: np.ndarray) -> NgramCounts:
    padded = f" {text}  "
    chunks = (
        padded[start : start + _CHUNK_CHARS + 2]
        for start in range(0, len(text) + 1, _CHUNK_CHARS)
    )
    chunk_counts = [_count_chunk_ngrams(chunk, letter_table) for chunk in chunks]
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    ngrams, counts = map(np.concatenate, zip(*chunk_counts, strict=True))
    unique_ngrams, inverse_idx = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse_idx, counts).astype(np.int64)


def _count_chunk_ngrams(chunk: str, letter_table: np.ndarray) -> NgramCounts:
    """Count the n-grams that start before the chunk's last two characters."""
    code_points = letter_table.take(np.frombuffer(chunk.encode("utf-32-le"), np.uint32))
    is_letter = code_points != _SPACE
    bigrams = code_points[:-2] << _BITS | code_points[1:-1]
    trigrams = bigrams << _BITS | code_points[2:]
    first_is_letter = is_letter[:-2]
    second_is_letter = is_letter[1:-1]
    # Zero out invalid n-grams and drop them after the sort, which is cheaper than filtering first.
    ngrams = np.concatenate(
        [
            [0],
            code_points[:-2] * first_is_letter,
            bigrams * (first_is_letter | second_is_letter),
            trigrams * second_is_letter,
        ]
    )
    unique_ngrams, counts = np.unique(ngrams, return_counts=True)
    return unique_ngrams[1:], counts[1:]
