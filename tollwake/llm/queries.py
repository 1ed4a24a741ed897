"""Queries that run each corpus operator with its production settings, plus reference SQL for some of the results.

The data directory contains the ``documents``, ``embeddings`` and ``pages`` tables as ``<name>.parquet``. Unless a path
is given, vocabulary files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from tollwake.llm import (
    jaccard,
    language,
    mixing,
    nearest,
    pieces,
    quality,
    secret_scan,
    sharding,
    token_store,
    url_filter,
)
from tollwake.sources.files import scratch_folder

# Curated sources by domain. All other sources default to web.
DOMAINS = {
    "books": ("src10", "src11", "src12", "src13"),
    "news": ("src14", "src15", "src16"),
    "science": ("src17", "src18", "src19"),
}

# Relative target weights at each level. Sources within a domain and language are weighted equally, regardless of size.
MIX_WEIGHTS = {
    "domain": {"web": 45, "books": 25, "news": 15, "science": 15},
    "lang": {"en": 50, "de": 18, "fr": 18, "es": 14},
    "source": {},
}

URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass the path of {name}, or set TOKENIZER_DIR to the folder that holds it"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_to_domain(source: Column) -> Column:
    return coalesce(
        *(when(source.isin(*sources), domain) for domain, sources in DOMAINS.items()),
        lit("web"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th embedding, with components quantized to 1/1024."""
    vector = nearest.quantize(col("embedding"), 1024).alias("vector")
    vectors_df = table(spark, data_dir, "embeddings").select("vec_id", vector)
    return nearest.top_k(vectors_df.filter(col("vec_id") % 100 == 0), vectors_df, k=10)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10"""


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards, returning each document's shard, slot, size and checksum.

    Shard row counts differ by at most one, so assignments depend on other rows. ``grown_shard`` (nine shards) is null.
    """
    text = coalesce("text", lit("")).cast("binary")
    manifest = table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    policy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharding.assign_shards(manifest, 8).select(
        *manifest.columns, policy, "shard", "slot", grown_shard, "hops"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's plaintext secrets, plus all spans, including encoded secrets."""

    def format_spans(findings: Column) -> Column:
        def format_span(finding: Column) -> Column:
            kind = concat(
                when(size(finding["layers"]) > 0, "encoded_").otherwise(""),
                finding["kind"],
            )
            return concat_ws(":", kind, finding["start"], finding["end"])

        return array_join(transform(findings, format_span), ",")

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter(plain_findings, lambda finding: finding["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plain_findings = F.filter("secrets", lambda finding: size(finding["layers"]) == 0)
    return secret_scan.find_secrets(table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_findings, secret_scan.PATTERNS),
        sha2(format_spans(plain_findings), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components, by Jaccard similarity >= 0.75 on five-word shingles."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return jaccard.with_components(docs, n=5, threshold=0.75).select(
        "doc_id", "n_shingles", "component_id"
    )


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY i ROWS 4 PRECEDING) AS shingle
    FROM (SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM words)
    QUALIFY i >= least(5, n)),
entries AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reachable JOIN links ON other = a)
SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(other) AS component_id
FROM reachable LEFT JOIN (SELECT DISTINCT doc_id, size FROM entries) USING (doc_id) GROUP BY doc_id"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mix weighted by ``MIX_WEIGHTS``, capped at two epochs: one row per document and epoch."""
    docs = table(spark, data_dir, "documents").withColumn(
        "domain", source_to_domain(col("source"))
    )
    return mixing.mix_documents(
        docs, mixing.Recipe(MIX_WEIGHTS, share=1.0, max_epochs=2)
    ).select(
        "doc_id", *MIX_WEIGHTS, "epoch", "n_tokens", "token_offset", "tokens_taken"
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read back each document's stream offset, length and checksum."""
    path = scratch_folder(spark, "tokens")
    tokenizer_path = tokenizer_path or vocabulary_file("word_bpe_49k.json")
    token_store.write_tokens(
        table(spark, data_dir, "documents"), path, tokenizer_path, end_id=1
    )
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, with ``base_failed`` and ``kept`` flags."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    base_failed = reduce(or_, (rule.fails(col) for rule in quality.BASE_RULES))
    evaluated_df = quality.apply_rules(
        table(spark, data_dir, "documents"), report=metrics
    )
    return evaluated_df.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


DOCUMENT_QUALITY_SQL = r"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS t, regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS w,
        list_filter(string_split(t, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
windows AS (
    SELECT doc_id, i, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY i ROWS 4 PRECEDING) AS phrase
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM parts) QUALIFY i >= 5),
repeated AS (SELECT doc_id, i FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (SELECT doc_id, count(DISTINCT i - step) AS n FROM repeated, range(5) steps(step) GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, length(regexp_replace(t, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT (base_failed OR 4 * n_symbols > n_words OR 2 * n_dup_lines > len(lines)
        OR 5 * len(list_filter(list_zip(w, w[2:]), lambda pair: pair[1] = pair[2])) > 2 * n_words
        OR word_chars NOT BETWEEN 2 * n_words AND 20 * n_words
        OR 2 * len(regexp_extract_all(t, '\p{Lu}')) > word_chars OR 2 * len(regexp_extract_all(t, '[0-9]')) > word_chars
        OR 20 * len(regexp_extract_all(t, chr(65533))) > n_words) AS kept
FROM parts LEFT JOIN covered USING (doc_id)"""


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of its token ids and of the decoded text."""
    model_path = model_path or vocabulary_file("piece_bpe_32k.model")
    return pieces.round_trip(table(spark, data_dir, "documents"), model_path).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's language using profiles trained on 75% of the corpus; the rest is flagged ``held_out``."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = table(spark, data_dir, "documents").withColumn("held_out", held_out)
    profiles = language.learn_profiles(docs.filter(~col("held_out")))
    return language.detect_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether ``URL_RULES`` allow or block each page, directly or through a redirect or canonical link."""
    pages = table(spark, data_dir, "pages")
    rules = url_filter.build_rule_table(spark, URL_RULES)
    links = url_filter.extract_page_links(pages)
    return url_filter.apply_url_rules(
        pages.select("page_id", "url"), rules, links
    ).drop("url")
