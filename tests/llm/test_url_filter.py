"""Tests for URL rules and block propagation through redirects and canonical links. All pages are synthetic."""

import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_records,
    with_conflicting_columns,
)
from tests.support import collect_rows
from tollwake.functions.frames import literal_frame
from tollwake.llm.queries import URL_RULES
from tollwake.llm.url_filter import (
    apply_url_rules,
    extract_page_links,
    build_rule_table,
)


def make_pages_df(spark, pages):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    return literal_frame(spark, rows, "page_id long, url string, html string")


def collect_url_verdicts(spark, pages, rules=URL_RULES):
    pages_df = with_conflicting_columns(make_pages_df(spark, pages), "host", "verdict")
    return collect_records(
        apply_url_rules(
            pages_df, build_rule_table(spark, rules), extract_page_links(pages_df)
        ),
        "page_id",
    )


def canonical(url: str) -> str:
    return f'<link rel="canonical" href="{url}">'


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://A.Example.COM/en/X?q=/#f",
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        (
            "https://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://example.com?/en/", "example.com", "", None, "allow"),
        ("https://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("x://É.net/es/\n?u=http://b.com/", "É.net", "/es/\n", "net/es/", "block"),
        (
            "://net/fr/" + "x" * 100_000,
            "net",
            "/fr/" + "x" * 100_000,
            "net/fr/",
            "block",
        ),
        ("http://tie.org/", "tie.org", "/", "tie.org/", "allow"),
        ("example.com/en/", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    rules = (*URL_RULES, ("block", "tie.org/"), ("allow", "tie.org/"))
    rows = collect_url_verdicts(spark, [(case[0], None) for case in cases], rules)
    assert [
        (row["url"], row["host"], row["path"], row["rule"], row["verdict"])
        for row in rows
    ] == cases
    assert_conflicting_columns_preserved(rows)


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    pages = [
        (
            "http://a.org/1",
            '<META HTTP-EQUIV="Refresh" content="0; url=//b.org/2?utm_source=x#top">',
        ),
        ("https://B.org/2", canonical("http://never-crawled.net/es/3")),
        ("http://c.com/4", canonical("http://a.org/1")),
        ("http://d.org/5", canonical("http://c.com/4")),
        ("http://e.org/6", canonical("http://b.org/2?page=2")),
        (None, canonical("http://a.org/1")),
    ]
    rows = collect_url_verdicts(spark, pages)
    assert [row["verdict"] for row in rows] == [
        "block",
        "block",
        "allow",
        "block",
        "allow",
        "allow",
    ]
    assert {row["blocked_via"] for row in rows if row["verdict"] == "block"} == {
        "never-crawled.net/es/3"
    }


def test_resolves_links_and_ignores_tags_in_comments_and_scripts(spark):
    documents = [
        "<link href=../up?a=1&amp;b=2 rel='alternate Canonical'>",
        f'<base href="http://other.org/dir/">{canonical("leaf")}',
        f"<!-- {canonical('/no')} --><script>'{canonical('/no')}'</script><link rel=icon href=/no>",
        f'<meta http-equiv="refresh" content="30">{canonical("http://[broken")}',
    ]
    links_df = extract_page_links(
        make_pages_df(spark, [("http://a.org/x/y/z", html) for html in documents])
    )
    assert collect_rows(links_df, "target") == [
        ("http://a.org/x/up?a=1&b=2",),
        ("http://other.org/dir/leaf",),
    ]


@pytest.mark.parametrize(
    ("html", "targets"),
    [
        ('<link title="a>b" rel=canonical href=/x>', ["http://a.org/x"]),
        (
            f'<base target=_top><base href="//b.org/"><base href="//c.org/">{canonical("/x")}',
            ["http://b.org/x"],
        ),
        ('<base href="http://b.org/"><link rel=canonical>', []),
    ],
    ids=["bracket in a value", "several bases", "no target"],
)
def test_tag_parsing_matches_browser_behavior(spark, html, targets):
    assert [
        row.target
        for row in extract_page_links(
            make_pages_df(spark, [("http://a.org/p", html)])
        ).collect()
    ] == targets


def test_rejects_invalid_rule_action(spark):
    with pytest.raises(ValueError, match="maybe"):
        build_rule_table(spark, [("maybe", "com/")])
