"""The sparse matrix of texts by word n-grams, and products of its blocks.

An n-gram is known by a 64-bit hash. Two texts of a thousand words confuse two of theirs once in 10^13 comparisons.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tollwake.llm.batches import (
    sizes_to_offsets,
    pack_binary,
    slice_by_size,
    split_text_batches,
    unpack_binary,
)

CELLS_SCHEMA = "block long, column_block long, keys binary, counts binary"
SHARED_CELLS_SCHEMA = "block long, keys binary, grades binary"
ROWS_SCHEMA = "row long, doc_id long, digest binary, size long, shared array<long>"
OVERLAPS_SCHEMA = "left long, right long, overlap long, similarity double"

# An odd multiplier with well-mixed bits: two to the 64 over the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_STRIPES = 4
_PRODUCTS_PER_BATCH = 1 << 20


def hash_distinct_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The row and hash of each text's distinct n-grams, in that order. A text of under ``n`` words is one n-gram."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = split.flatten().dictionary_encode()
    spellings = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    numbers = words.indices.to_numpy()
    is_word = (spellings != b"")[numbers]
    hashes = np.fromiter(map(xxh3_64_intdigest, spellings), np.uint64, len(spellings))[
        numbers[is_word]
    ]
    rows = pc.list_parent_indices(split).to_numpy()[is_word]

    # Zeros after each text keep its n-grams from reaching into the next, and fill up a short one.
    places = np.arange(len(rows)) + (n - 1) * rows
    spaced = np.zeros(len(rows) + (n - 1) * (len(texts) + 1), np.uint64)
    spaced[places] = hashes
    grams = np.zeros(len(spaced) - n + 1, np.uint64)
    for step in range(n):
        grams = (grams ^ grams >> 29) * _HASH_MULTIPLIER + spaced[
            step : step + len(grams)
        ]

    n_words = np.bincount(rows, minlength=len(texts))
    n_grams = np.minimum(n_words, np.maximum(1, n_words - n + 1))
    begins_gram = (
        np.arange(len(rows)) < (sizes_to_offsets(n_words)[:-1] + n_grams)[rows]
    )
    rows = rows[begins_gram]
    grams = grams[places[begins_gram]].view(np.int64)
    for start, end in pairwise(sizes_to_offsets(n_grams).tolist()):
        grams[start:end].sort()
    is_new = (np.diff(rows, prepend=-1) != 0) | (grams != np.roll(grams, 1))
    return rows[is_new], grams[is_new]


def cut_into_cells(
    n: int, n_column_blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each block of rows and block of columns, the columns in use and how many of the rows have each."""
    for batch in split_text_batches(batches):
        for block in batch["block"].unique():
            _, grams = hash_distinct_ngrams(
                batch["text"].filter(pc.equal(batch["block"], block)), n
            )
            keys, counts = np.unique(_keys(grams, n_column_blocks), return_counts=True)
            firsts = np.flatnonzero(np.diff(keys >> 32, prepend=-1))
            bounds = np.append(firsts, len(keys))
            cells = {
                "block": pa.repeat(block, len(firsts)),
                "column_block": keys[firsts] >> 32,
            }
            yield pa.record_batch(
                cells
                | {
                    "keys": pack_binary(keys.astype("u4"), bounds),
                    "counts": pack_binary(counts.astype("u4"), bounds),
                }
            )


def grade_columns(cells: pa.Table) -> pa.Table:
    """Add up a block of columns, and tell each cell which of its columns several rows have, graded by how many."""
    keys, bounds = unpack_binary(cells["keys"], "u4")
    column = pa.array(keys).dictionary_encode().indices.to_numpy()
    totals = np.bincount(column, unpack_binary(cells["counts"], "u4")[0])[column]
    shared = np.flatnonzero(totals > 1)
    bounds = shared.searchsorted(bounds)
    full_keys = cells["column_block"][0].as_py() << 32 | keys[shared].astype(np.int64)
    grades = (4 * np.log2(totals[shared])).astype("u1")
    graded = {
        "block": cells["block"],
        "keys": pack_binary(full_keys, bounds),
        "grades": pack_binary(grades, bounds),
    }
    return pa.table(graded).filter(np.diff(bounds) > 0)


def order_rows(
    n: int, n_column_blocks: int, threshold: Fraction, texts: pa.Table, cells: pa.Table
) -> pa.Table:
    """A block's rows with their size and their shared columns, rarest first; none if too few for any link."""
    rows, grams = hash_distinct_ngrams(texts["text"].combine_chunks(), n)
    sizes = np.bincount(rows, minlength=len(texts))
    entry = pc.index_in(
        _keys(grams, n_column_blocks),
        pa.array(unpack_binary(cells["keys"], np.int64)[0]),
    )
    entry = entry.fill_null(-1).to_numpy()
    n_shared = np.bincount(rows[entry >= 0], minlength=len(texts))
    can_link = n_shared * threshold.denominator >= sizes * threshold.numerator
    kept = np.flatnonzero((entry >= 0) & can_link[rows])
    # The sort is stable, so columns of one grade stay in order of hash, the same in every row.
    order = np.argsort(
        rows[kept] << 8 | unpack_binary(cells["grades"], "u1")[0][entry[kept]],
        kind="stable",
    )
    shared = pa.ListArray.from_arrays(
        sizes_to_offsets(n_shared * can_link).astype(np.int32), grams[kept[order]]
    )
    return (
        texts.select(["row", "doc_id", "digest"])
        .append_column("size", [sizes])
        .append_column("shared", shared)
    )


def multiply_blocks(threshold: Fraction, mask: pa.Table, rows: pa.Table) -> pa.Table:
    """The entries of ``mask`` in the product of two blocks of rows, as far as they reach the threshold.

    Overlaps accumulate over stripes of columns. After each stripe, pairs go that couldn't reach the overlap that
    their sizes demand even if all of the shorter remainder matched.
    """
    rows = rows.sort_by("row")
    names = rows["row"].to_numpy()
    sizes = rows["size"].to_numpy()
    shared = rows["shared"].combine_chunks()
    left, right = (
        names.searchsorted(mask[side].to_numpy()) for side in ("left", "right")
    )
    owners = pc.list_parent_indices(shared).to_numpy()
    columns = shared.flatten().dictionary_encode().indices.to_numpy()
    remaining = np.bincount(owners, minlength=len(rows))
    overlap = np.zeros(len(mask), np.int64)
    for stripe in range(_STRIPES):
        inside = columns % _STRIPES == stripe
        entries = np.sort(owners[inside] << 32 | columns[inside])
        lengths = np.bincount(owners[inside], minlength=len(rows))
        for part in slice_by_size(lengths[left], _PRODUCTS_PER_BATCH):
            overlap[part] += _row_products(entries, lengths, left[part], right[part])
        remaining -= lengths
        alive = meets_threshold(
            threshold,
            overlap + np.minimum(remaining[left], remaining[right]),
            sizes[left] + sizes[right],
        )
        left = left[alive]
        right = right[alive]
        overlap = overlap[alive]
    similarity = overlap / (sizes[left] + sizes[right] - overlap)
    return pa.table(
        {
            "left": names[left],
            "right": names[right],
            "overlap": overlap,
            "similarity": similarity,
        }
    )


def meets_threshold(threshold: Fraction, overlap, both_sizes):
    """Whether two sets with this overlap and sum of sizes are similar enough; exact, for arrays and columns alike."""
    return (
        overlap * threshold.denominator >= (both_sizes - overlap) * threshold.numerator
    )


def _keys(grams: np.ndarray, n_column_blocks: int) -> np.ndarray:
    """A column's block and 32 bits within it. Columns with the same key only look more common than they are."""
    return (grams >> 32) % n_column_blocks << 32 | grams & 0xFFFFFFFF


def _row_products(
    entries: np.ndarray, lengths: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Inner products of pairs of rows of a 0/1 matrix, given as sorted ``row << 32 | column``."""
    pair = np.repeat(np.arange(len(left)), lengths[left])
    terms = entries[
        np.arange(len(pair))
        + (sizes_to_offsets(lengths)[left] - sizes_to_offsets(lengths[left])[:-1])[pair]
    ]
    wanted = right[pair] << 32 | terms & 0xFFFFFFFF
    return np.bincount(
        pair[entries.take(entries.searchsorted(wanted), mode="clip") == wanted],
        minlength=len(left),
    )
