"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars`` and any extra columns, regardless
of name. Texts are never truncated, all columns are nullable, and empty input produces empty output. Duplicate rows
are treated as separate documents until the second stage deduplicates them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct

from tollwake.llm import jaccard, language, mixing, pieces, secret_scan
from tollwake.llm.queries import MIX_WEIGHTS, source_to_domain, table, vocabulary_file
from tollwake.llm.staging import materialize, workspace

# Even a few words of a known language score above 0.5. Random letters score about 0.2, and an unseen script scores 0.
LEAST_LANGUAGE_SCORE = 0.3

# The corpus has just been deduplicated, so reach the target weights by downsampling, never by adding epochs.
RECIPE = mixing.Recipe(MIX_WEIGHTS, share=0.8, max_epochs=1)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no matching language, and fill a null ``lang`` with the prediction.

    Language profiles are learned from the labelled documents. If there are none, all documents are dropped.
    """
    predictions = language.detect_language(
        _pack_row_with_inputs(docs, "text"), language.learn_profiles(docs)
    )
    labelled_doc = col("doc").withField("lang", coalesce("doc.lang", "lang_pred"))
    return (
        predictions.filter(col("score") >= LEAST_LANGUAGE_SCORE)
        .select(labelled_doc.alias("doc"))
        .select("doc.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each cluster of exact and near duplicates. Texts with no words are all kept."""
    return jaccard.drop_near_duplicates(docs, n=5, threshold=0.75)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded secrets and recompute ``n_chars``. Documents without secrets are unchanged."""
    text = coalesce("redacted", "doc.text")
    n_chars = coalesce(length("redacted"), "doc.n_chars")
    redacted_doc = col("doc").withField("text", text).withField("n_chars", n_chars)
    return (
        secret_scan.redact_secrets(_pack_row_with_inputs(docs, "text"))
        .select(redacted_doc.alias("doc"))
        .select("doc.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents up to the token budget per domain, language and source. Drop those with no words."""
    mix_input = _pack_row_with_inputs(
        docs, "doc_id", "text", "lang", "source"
    ).withColumn("domain", source_to_domain(col("source")))
    return mixing.mix_documents(mix_input, RECIPE).select("doc.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ``ids`` and flag lossless round trips. A null text yields no ids."""
    encoded = pieces.round_trip(docs, vocabulary_file("piece_bpe_32k.model"))
    lossless = (col("decoded") == coalesce("text", lit(""))).alias("lossless")
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        lossless,
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each reads the previous stage's output as Parquet from the shared directory.

    Only the final table is retained. Intermediate tables, each nearly the size of the corpus, are deleted on exit.
    """
    *intermediate_stages, (final_name, final_stage) = STAGES
    docs = table(spark, sf_dir, "documents")
    with workspace(spark) as store:
        for _, stage in intermediate_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_name)


def _pack_row_with_inputs(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` plus the full row as a ``doc`` struct, so an operator cannot overwrite original columns."""
    return docs.select(*input_cols, struct("*").alias("doc"))
