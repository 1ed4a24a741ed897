"""Tests for the corpus queries and pipeline on full and empty tables."""

import hashlib
import os
import zlib
from collections import Counter
from functools import partial
from itertools import accumulate

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    generate_text,
    collect_records,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows
from tollwake.functions.frames import literal_frame
from tollwake.llm import queries, staging
from tollwake.llm.secret_scan import scan
from tollwake.queries.catalog import sql_of
from tollwake.session import run_concurrently

TABLES = ("documents", "embeddings", "pages")

QUERIES = (
    corpus_pipeline.run,
    queries.near_duplicate_components,
    queries.nearest_vectors,
    queries.document_shards,
    queries.document_secrets,
    queries.source_mix,
    queries.stored_token_ids,
    queries.document_quality,
    queries.piece_round_trip,
    queries.document_languages,
    queries.page_verdicts,
)


def run_all(spark, data_dir: str) -> dict:
    tasks = [
        partial(lambda query: query(spark, data_dir).toArrow(), query)
        for query in QUERIES
    ]
    return dict(zip(QUERIES, run_concurrently(spark, tasks), strict=True))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def results(spark, city) -> dict:
    return run_all(spark, city)


@pytest.fixture(scope="module")
def by_document(results, city):
    """Return a function that joins a query's result rows to their source documents."""
    documents = pq.read_table(f"{city}/documents.parquet").sort_by("doc_id").to_pylist()
    return lambda query: [
        doc | row
        for doc, row in zip(
            documents, results[query].sort_by("doc_id").to_pylist(), strict=True
        )
    ]


@pytest.mark.parametrize(
    "query", [*filter(sql_of, QUERIES)], ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(results, city, query):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{city}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(sql_of(query)))
    assert (results[query].column_names, results[query].schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(results[query], expected)


def test_empty_tables_return_empty_results_with_same_columns(
    spark, results, city, tmp_path
):
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{city}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    for query, actual in run_all(spark, str(tmp_path)).items():
        assert (len(actual), actual.column_names) == (0, results[query].column_names)


def test_shards_are_balanced_with_correct_sizes_and_checksums(by_document):
    rows = by_document(queries.document_shards)
    assert Counter(row["shard"] for row in rows) == dict.fromkeys(
        range(8), len(rows) // 8
    )
    for row in rows:
        assert (row["size"], row["text_crc32"]) == (
            len(row["text"].encode()) + 1,
            zlib.crc32(row["text"].encode()),
        )


def test_secret_digests_match_plaintext_spans(by_document):
    rows = by_document(queries.document_secrets)
    assert any(row["spans"] for row in rows)
    for row in rows:
        plain_findings = [
            finding for finding in scan(row["text"]) if not finding.layers
        ]
        assert row["base_sha256"] == sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end, _ in plain_findings)
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(plain_findings)


def test_source_mix_matches_corpus_size_and_target_weights(results, by_document):
    total_tokens = sum(
        len(split_words(row["text"])) for row in by_document(queries.document_shards)
    )
    tokens_by_domain = (
        results[queries.source_mix].to_pandas().groupby("domain").tokens_taken.sum()
    )
    assert tokens_by_domain.sum() == total_tokens
    assert (100 * tokens_by_domain / total_tokens).round(
        2
    ).to_dict() == queries.MIX_WEIGHTS["domain"]


def test_stored_token_ids_match_reference_tokenizer(by_document):
    rows = by_document(queries.stored_token_ids)
    tokenizer = Tokenizer.from_file(queries.vocabulary_file("word_bpe_49k.json"))
    assert [row["start"] for row in rows] == list(
        accumulate((row["n_tokens"] for row in rows[:-1]), initial=0)
    )
    for row in rows:
        ids = [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 1]
        assert row["ids_crc32"] == zlib.crc32(
            b"".join(token_id.to_bytes(4, "little") for token_id in ids)
        )


def test_round_trip_digests_match_sentencepiece(by_document):
    tokenizer = SentencePieceProcessor(
        model_file=queries.vocabulary_file("piece_bpe_32k.model")
    )
    for row in by_document(queries.piece_round_trip):
        ids = tokenizer.encode(row["text"])
        assert row["ids_sha256"] == sha256(",".join(map(str, ids)))
        assert row["decoded_sha256"] == sha256(tokenizer.decode(ids))


def test_language_id_meets_accuracy_threshold_on_held_out_documents(by_document):
    rows = by_document(queries.document_languages)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    is_correct = [row["lang_pred"] == row["lang"] for row in rows if row["held_out"]]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (
            n,
            generate_text(n, 20),
            "leak" if zlib.crc32(str(n).encode()) % 4 == 2 else "en",
            "a",
            0,
        )
        for n in range(40)
    ]
    literal_frame(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert {
        row.lang_pred
        for row in queries.document_languages(spark, str(tmp_path)).collect()
    } == {"en"}


def test_pipeline_retains_only_final_stage_table(spark, city, tmp_path, monkeypatch):
    def count_rows(spark, docs, data_dir):
        return docs.groupBy().count()

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", count_rows), ("last", count_rows)]
    )
    monkeypatch.setattr(staging, "shared_folder", lambda _: str(tmp_path))
    monkeypatch.setattr(
        staging, "scratch_folder", lambda _, purpose: str(tmp_path / purpose)
    )
    assert corpus_pipeline.run(spark, city).collect() == [(1,)]
    assert os.listdir(tmp_path) == ["last"]


def test_pipeline_stages_transform_rows_and_preserve_other_columns(spark):
    # The password is a dummy value for this test.
    texts = [
        generate_text(1, 80),
        f"{generate_text(1, 80)} more",
        f"{generate_text(2, 80)} password=made-up-one",
        "Только кириллица",
    ]
    texts += ["xkcd qzj 123", None, "", EDGE_CASE_TEXTS[-1]]
    rows = [(i, text, None, "a", 0) for i, text in enumerate(texts)]
    rows += [
        (100 + i, generate_text(100 + i, 4000), "en", None, None) for i in range(30)
    ] * 2
    input_df = docs = with_conflicting_columns(
        literal_frame(spark, rows, DOCUMENTS_SCHEMA),
        "score",
        "redacted",
        "domain",
        "epoch",
        "ids",
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = staging.materialize(stage(spark, docs, os.devnull), name)
        outputs[name] = collect_records(docs)

    assert [(row["doc_id"], row["lang"]) for row in outputs["language_id"][:5]] == [
        (n, "en") for n in (0, 1, 2, 7, 100)
    ]
    assert [row["doc_id"] for row in outputs["near_duplicates"]] == [
        0,
        2,
        7,
        *range(100, 130),
    ]
    changed = [
        new
        for old, new in zip(
            outputs["near_duplicates"], outputs["secret_scan"], strict=True
        )
        if old != new
    ]
    redacted = f"{generate_text(2, 80)} [REDACTED]"
    assert [(row["text"], row["n_chars"]) for row in changed] == [
        (redacted, len(redacted))
    ]
    assert 20 < len(outputs["source_mix"]) < len(outputs["secret_scan"])
    assert_conflicting_columns_preserved(outputs["source_mix"])
    assert [(row["doc_id"], row["lossless"]) for row in outputs["sentencepiece"]] == [
        (row["doc_id"], True) for row in outputs["source_mix"]
    ]
