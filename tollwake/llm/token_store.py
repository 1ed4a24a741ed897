"""Store a corpus as one entropy-coded stream of token ids, in files that can be decoded in parallel.

A store is a directory with two tables, both written by Spark, so executor loss leaves no partial files::

    blocks/       start, doc_ids, lengths, checkpoints, payload
    frequencies/  token_id, frequency

A block holds the token ids of consecutive whole documents as a rANS payload, and ``start`` is its token offset in the
stream. Files and their blocks are in ascending doc_id order. All blocks share one frequency table, which is computed
over the whole corpus and written last, so a store without it is incomplete.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, percentile_approx
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tollwake.functions.frames import literal_frame, quoted
from tollwake.llm.batches import (
    sizes_to_offsets,
    pack_binary,
    cache_per_worker,
    set_default_arrow_batch_size,
    slice_by_size,
    split_text_batches,
    unpack_binary,
)
from tollwake.llm.columns import sanitize_text
from tollwake.llm.rans import (
    Checkpoint,
    RansCoder,
    CorruptBlockError,
    normalize_frequencies,
)
from tollwake.llm.staging import get_shuffle_partitions, workspace
from tollwake.llm.word_encoder import WordEncoder

BLOCKS_SCHEMA = (
    "start long, doc_ids array<long>, lengths array<long>, "
    "checkpoints array<struct<n_ids: long, offset: long, states: binary, crc32: long>>, payload binary"
)
FREQUENCIES_SCHEMA = "token_id int, frequency int"

# Rows are about 1 MB and incompressible. Small row groups let many tasks read one file in parallel.
_BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    n_files: int | None = None,
    block_ids: int = 1 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each full text without special tokens, append ``end_id``, and write a new store at ``path``.

    Texts are tokenized once, and only their token ids are shuffled, into ``n_files`` doc_id ranges (by default, the
    number of shuffle partitions). The driver collects one count per range and per token id. A null or empty text
    encodes to just ``end_id``, and a text with more than ``block_ids`` tokens produces an oversized block. Null doc_ids
    sort first, and rows with duplicate doc_ids are all kept in a deterministic order. Empty input writes an empty
    store. Other columns are ignored, regardless of name.
    """
    spark = docs.sparkSession
    set_default_arrow_batch_size(spark)
    vocab_size = max(Tokenizer.from_file(tokenizer_path).get_vocab_size(), end_id + 1)
    dtype = "<u2" if vocab_size <= 1 << 16 else "<u4"
    texts = docs.select(
        col(quoted(id_col)).cast("long").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )
    range_bounds = _estimate_range_bounds(
        texts, n_files or get_shuffle_partitions(spark)
    )
    tokenize = partial(
        _tokenize,
        cache_per_worker(spark, text_encoder, tokenizer_path),
        range_bounds,
        end_id,
        dtype,
    )

    with workspace(spark) as stage:
        tokens = stage(
            texts.mapInArrow(tokenize, "file int, doc_id long, length long, ids binary")
        )
        partial_counts = tokens.select("ids").mapInArrow(
            partial(_count_tokens, vocab_size, dtype), "token_id long, count long"
        )
        counts = dict(partial_counts.groupBy("token_id").sum("count").collect())
        frequencies = normalize_frequencies(
            [counts.get(token_id, 0) for token_id in range(vocab_size)]
        )
        tokens_per_file = dict(sorted(tokens.groupBy("file").sum("length").collect()))
        file_offsets = dict(
            zip(
                tokens_per_file,
                accumulate(tokens_per_file.values(), initial=0),
                strict=False,
            )
        )

        schema = to_arrow_schema(StructType.fromDDL(BLOCKS_SCHEMA))
        sorted_df = tokens.repartitionById(
            len(range_bounds) + 1, "file"
        ).sortWithinPartitions("doc_id", "ids")
        blocks = sorted_df.mapInArrow(
            partial(
                _encode_blocks, frequencies, file_offsets, block_ids, dtype, schema
            ),
            BLOCKS_SCHEMA,
        )
        blocks.write.options(**_BLOCK_FILE_OPTIONS).parquet(f"{path}/blocks")
    literal_frame(spark, enumerate(frequencies), FREQUENCIES_SCHEMA).coalesce(
        1
    ).write.parquet(f"{path}/frequencies")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids`` (little-endian uint32).

    Blocks are decoded independently, without a shuffle. A checksum mismatch fails the job.
    """
    set_default_arrow_batch_size(spark)
    table = (
        spark.read.schema(FREQUENCIES_SCHEMA)
        .parquet(f"{path}/frequencies")
        .toArrow()
        .sort_by("token_id")
    )
    blocks = spark.read.schema(BLOCKS_SCHEMA).parquet(f"{path}/blocks")
    decode = partial(_decode_blocks, table["frequency"].to_numpy())
    return blocks.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def _estimate_range_bounds(texts: DataFrame, n_files: int) -> np.ndarray:
    """Estimate the highest doc_id of each file but the last. The bounds only balance files, so needn't be exact."""
    quantiles = expr(
        f"array({', '.join(f'{i / n_files}D' for i in range(1, n_files + 1))})"
    )
    range_bounds = (
        texts.agg(
            percentile_approx("doc_id", quantiles, max(10_000, 4 * n_files))
        ).first()[0]
        or []
    )
    return np.unique(np.array(range_bounds[:-1], np.int64))


def text_encoder(tokenizer_json: bytes) -> Callable[[pa.Array], pa.ListArray]:
    """Return a per-word encode function if the tokenizer encodes words independently, otherwise a per-text one."""
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoder = WordEncoder(tokenizer)
    return encoder.by_words if encoder.treats_words_apart() else encoder.by_texts


def _tokenize(
    get_encoder: Callable,
    range_bounds: np.ndarray,
    end_id: int,
    dtype: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        ids = get_encoder()(batch["text"])
        offsets = ids.offsets.to_numpy().astype(np.int64)
        terminated_ids = np.insert(ids.values.to_numpy(), offsets[1:], end_id).astype(
            dtype
        )
        lengths = np.diff(offsets) + 1
        file_indices = range_bounds.searchsorted(
            batch["doc_id"].fill_null(-(2**63)).to_numpy()
        ).astype(np.int32)
        columns = {"file": file_indices, "doc_id": batch["doc_id"], "length": lengths}
        yield pa.record_batch(
            columns | {"ids": pack_binary(terminated_ids, sizes_to_offsets(lengths))}
        )


def _count_tokens(
    vocab_size: int, dtype: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(vocab_size, np.int64)
    for batch in batches:
        counts += np.bincount(
            unpack_binary(batch["ids"], dtype)[0], minlength=vocab_size
        )
    yield pa.record_batch(
        {"token_id": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


def _group_into_blocks(
    batches: Iterator[pa.RecordBatch], block_ids: int
) -> Iterator[pa.RecordBatch]:
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        blocks = [
            rows[block_slice]
            for block_slice in slice_by_size(rows["length"].to_numpy(), block_ids)
        ]
        yield from blocks[:-1]
        remainder = blocks[-1:]
    yield from remainder


def _encode_blocks(
    frequencies: Sequence[int],
    file_offsets: Mapping[int, int],
    block_ids: int,
    dtype: str,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    coder, tokens_written = RansCoder(frequencies), 0
    for rows in _group_into_blocks(batches, block_ids):
        payload, checkpoints = coder.encode(unpack_binary(rows["ids"], dtype)[0])
        start = file_offsets[rows["file"][0].as_py()] + tokens_written
        block = (
            start,
            rows["doc_id"].to_pylist(),
            rows["length"].to_pylist(),
            checkpoints,
            payload,
        )
        yield pa.record_batch([[value] for value in block], schema=schema)
        tokens_written += pc.sum(rows["length"]).as_py()


def _decode_blocks(
    frequencies: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    coder = RansCoder(frequencies)
    for batch in batches:
        for block in batch.to_pylist():
            ids = np.concatenate(
                [
                    coder.decode(block["payload"], Checkpoint(**ckpt))
                    for ckpt in block["checkpoints"]
                ]
            )
            offsets = sizes_to_offsets(block["lengths"])
            if offsets[-1] != len(ids):
                raise CorruptBlockError(
                    "The documents of a block don't add up to its ids"
                )
            columns = {
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "start": block["start"] + offsets[:-1],
            }
            yield pa.record_batch(
                columns
                | {"n_tokens": np.diff(offsets), "ids": pack_binary(ids, offsets)}
            )
