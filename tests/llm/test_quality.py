"""Tests for quality metrics against a pure Python reference, and for rule cascade ordering and short-circuiting."""

import random
import re
from collections import Counter

from pyspark.sql.functions import lit, raise_error

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    get_executed_plan,
    generate_text,
    collect_records,
    make_texts_df,
    with_conflicting_columns,
    split_words,
)
from tollwake.llm.quality import (
    RULES,
    Rule,
    apply_rules,
    apply_rule_cascade,
    profile_rules,
)


def compute_expected_metrics(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {start + offset for start in repeat_starts for offset in range(5)}
        ),
    }


def test_metrics_match_python_reference(spark):
    rng = random.Random(7)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(["a ", "a ", "b\n", "\n", "#\r"], k=length))
        for length in range(120)
    ]
    rows = collect_records(
        apply_rules(
            with_conflicting_columns(make_texts_df(spark, texts), "kept", "n_words"),
            report=list(compute_expected_metrics("")),
        )
    )
    assert [
        {name: row[name] for name in compute_expected_metrics("")} for row in rows
    ] == [compute_expected_metrics(text) for text in texts]
    assert [row["kept"] for row in rows[:3]] == [False] * 3
    assert_conflicting_columns_preserved(rows)


def test_each_rule_rejects_matching_text_in_either_order(spark):
    clean_text = generate_text(1, 60)
    # Synthetic texts, keyed by the rule expected to reject each one.
    cases = {
        None: clean_text,
        "too_short": generate_text(1, 9),
        "repeated_words": f"{clean_text} {generate_text(1, 10)}",
        "symbols": clean_text.replace(" ", "## "),
        "repeated_lines": clean_text + "\nmenu" * 5,
        "stutter": " ".join(f"{word} {word}" for word in clean_text.split()),
        "word_length": " ".join(word * 12 for word in clean_text.split()),
        "shouting": clean_text.upper(),
        "digits": " ".join(map(str, range(1000, 1060))),
        "broken_encoding": clean_text.replace("e", "\ufffd"),
    }
    docs = make_texts_df(spark, cases.values())
    for rules in (RULES, RULES[::-1]):
        actual = [
            (row["rejected_by"], row["kept"])
            for row in collect_records(apply_rule_cascade(docs, rules))
        ]
        assert actual == [(name, name is None) for name in cases]


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = Rule(
        "trap", lambda m: raise_error(m("n_words").cast("string")).isNull()
    )
    null_rule = Rule("undecided", lambda m: lit(None).cast("boolean"))
    result = apply_rule_cascade(
        make_texts_df(spark, ["short"]), [null_rule, RULES[0], raising_rule]
    )
    assert result.where("not kept").first().rejected_by == "too_short"
    assert not re.search(
        "Python|Arrow|Pandas|hashpartitioning", get_executed_plan(result)
    )


def test_rules_are_ordered_by_rejections_per_cost(spark):
    docs = make_texts_df(spark, (generate_text(i, 2000 + i % 2) for i in range(60)))
    rules = [
        Rule("never", lambda m: m("n_words") < 0),
        Rule("costly", lambda m: (m("n_repeat_words") >= 0) & (m("n_words") == 2000)),
        Rule("cheap", lambda m: m("n_words") == 2001),
    ]
    rejection_rates = [
        (profile.rule.name, profile.rejected) for profile in profile_rules(docs, rules)
    ]
    assert rejection_rates == [("cheap", 0.5), ("costly", 0.5), ("never", 0.0)]
    assert [profile.rule for profile in profile_rules(docs.limit(0), rules)] == rules
