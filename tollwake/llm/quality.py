"""Quality rules as a short-circuit cascade, ordered by rejection rate per unit cost, in pure DataFrame operations."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    least,
    length,
    lit,
    posexplode,
    reflect,
    regexp_count,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tollwake.llm.columns import (
    WORD,
    let,
    sanitize_text,
    with_struct_fields,
    extract_words,
)

# Returns a document's value for the named metric in ``METRICS``.
MetricGetter = Callable[[str], Column]

_WINDOW = 5


class Rule(NamedTuple):
    """A named predicate that rejects a document when true. A null result counts as a pass."""

    name: str
    fails: Callable[[MetricGetter], Column]


class RuleEstimate(NamedTuple):
    """A rule's standalone rejection rate on a sample, and its mean evaluation time per document."""

    rule: Rule
    rejected: float
    nanoseconds: float


def _nonblank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD))


def _count_duplicates(items: Column) -> Column:
    return let(items, lambda values: size(values) - size(array_distinct(values)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once."""
    starts = sequence(lit(0), size(words) - _WINDOW)
    hashes = transform(
        starts, lambda i: xxhash64(*(words[i + offset] for offset in range(_WINDOW)))
    )
    ngrams = transform(
        starts,
        lambda i: struct(
            concat_ws(" ", F.slice(words, i + 1, _WINDOW)).alias("text"),
            i.alias("start"),
        ),
    )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                get(sorted_ngrams, i - 1)["text"], get(sorted_ngrams, i + 1)["text"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        increments = transform(
            dup_starts,
            lambda start, i: least(lit(_WINDOW), start - get(dup_starts, i - 1)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    # Distinct hashes imply distinct n-grams, so most texts skip the sort.
    all_distinct = (size(words) <= _WINDOW) | (_count_duplicates(hashes) == 0)
    return when(all_distinct, 0).otherwise(
        let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
    )


# Metrics available to rules, each computed from a text and its words. Lines without a word are not counted.
METRICS: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: length(concat_ws("", words)),
    "n_symbols": lambda text, words: regexp_count(text, lit("[#*$%&|<>]")),
    "n_lines": lambda text, words: size(_nonblank_lines(text)),
    "n_dup_lines": lambda text, words: _count_duplicates(_nonblank_lines(text)),
    "n_repeat_words": lambda text, words: _count_repeated_words(words),
    "n_stutters": lambda text, words: size(
        F.filter(words, lambda word, i: word == get(words, i - 1))
    ),
    "n_capitals": lambda text, words: regexp_count(text, lit(r"\p{Lu}")),
    "n_digits": lambda text, words: regexp_count(text, lit("[0-9]")),
    "n_broken_chars": lambda text, words: length(text)
    - length(replace(text, lit("\ufffd"))),
}

BASE_RULES = (
    Rule("too_short", lambda m: m("n_words") < 10),
    Rule("repeated_words", lambda m: 100 * m("n_repeat_words") > 20 * m("n_words")),
)

RULES = (
    *BASE_RULES,
    Rule("symbols", lambda m: 100 * m("n_symbols") > 25 * m("n_words")),
    Rule("repeated_lines", lambda m: 100 * m("n_dup_lines") > 50 * m("n_lines")),
    Rule("stutter", lambda m: 100 * m("n_stutters") > 40 * m("n_words")),
    Rule(
        "word_length",
        lambda m: ~try_divide(m("word_chars"), m("n_words")).between(2, 20),
    ),
    Rule("shouting", lambda m: 100 * m("n_capitals") > 50 * m("word_chars")),
    Rule("digits", lambda m: 100 * m("n_digits") > 50 * m("word_chars")),
    Rule("broken_encoding", lambda m: 100 * m("n_broken_chars") > 5 * m("n_words")),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = 2000,
    text_col: str = "text",
) -> DataFrame:
    """Run ``apply_rule_cascade`` with the rules in the order chosen by ``profile_rules``.

    ``kept`` doesn't depend on rule order, but ``rejected_by`` does, and the order is based on measured timings. For a
    deterministic ``rejected_by``, call ``apply_rule_cascade`` with a fixed order.
    """
    ordered_rules = [
        estimate.rule
        for estimate in profile_rules(docs, rules, report, sample_size, text_col)
    ]
    return apply_rule_cascade(docs, ordered_rules, report, text_col)


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    report: Sequence[str] = (),
    sample_size: int = 2000,
    text_col: str = "text",
) -> list[RuleEstimate]:
    """Time each rule on about ``sample_size`` random documents, and sort by rejection rate per unit time, descending.

    Metrics in ``report`` are computed for every document anyway, so they don't count towards a rule's cost. Rules that
    reject nothing are sorted cheapest first, and an empty sample preserves the input order.
    """
    clock = reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def time_rules(get_metric: MetricGetter) -> Column:
        results = (rule.fails(get_metric).alias("failed") for rule in rules)
        return array(
            *(
                struct(clock.alias("began"), result, clock.alias("ended"))
                for result in results
            )
        )

    sample_df = docs.sample(min(1.0, sample_size / max(1, docs.count())), seed=0)
    stats_df = (
        sample_df.select(
            posexplode(_evaluate_with_metrics(text_col, report, time_rules)).alias(
                "rule", "trial"
            )
        )
        .groupBy("rule")
        .agg(
            count_if("trial.failed") / count("*"),
            avg(col("trial.ended") - col("trial.began")),
        )
    )
    rule_stats = {
        i: (rejection_rate, max(1.0, mean_ns))
        for i, rejection_rate, mean_ns in stats_df.collect()
    }
    estimates = [
        RuleEstimate(rule, *rule_stats.get(i, (0.0, 1.0)))
        for i, rule in enumerate(rules)
    ]
    return sorted(
        estimates,
        key=lambda estimate: (
            -estimate.rejected / estimate.nanoseconds,
            estimate.nanoseconds,
        ),
    )


def apply_rule_cascade(
    docs: DataFrame,
    rules: Sequence[Rule],
    report: Sequence[str] = (),
    text_col: str = "text",
) -> DataFrame:
    """Add the metrics in ``report``, ``rejected_by`` (the first failing rule) and ``kept`` (true if no rule fails).

    Rules after the first failure, and metrics that only they need, are never evaluated. No shuffle is needed. Null
    text is treated as empty, with every metric 0. Long texts are not truncated, and duplicate rows get identical
    results. Empty input gives empty output. Columns of the same name are overwritten.
    """

    def evaluate_rules(get_metric: MetricGetter) -> Column:
        first_failure = coalesce(
            *(when(rule.fails(get_metric), rule.name) for rule in rules)
        )
        metrics = [get_metric(name).alias(name) for name in report]
        return let(
            first_failure,
            lambda name: struct(
                *metrics, name.alias("rejected_by"), name.isNull().alias("kept")
            ),
        )

    return with_struct_fields(
        docs, _evaluate_with_metrics(text_col, report, evaluate_rules)
    )


def _evaluate_with_metrics(
    text_col: str, report: Sequence[str], func: Callable[[MetricGetter], Column]
) -> Column:
    """Evaluate ``func`` per document, computing its words and reported metrics once and other metrics on demand."""
    eager_metrics = dict.fromkeys(["n_words", *report])

    def evaluate(text: Column, words: Column) -> Column:
        def compute(name: str) -> Column:
            return METRICS[name](text, words).cast("long")

        precomputed = struct(*(compute(name).alias(name) for name in eager_metrics))
        return let(
            precomputed,
            lambda vals: func(
                lambda name: vals[name] if name in eager_metrics else compute(name)
            ),
        )

    return let(
        sanitize_text(text_col),
        lambda text: let(extract_words(text), lambda words: evaluate(text, words)),
    )
