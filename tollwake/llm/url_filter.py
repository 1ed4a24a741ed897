"""URL allow and block rules, with blocks propagated to every alias through redirects and canonical links."""

import re
import string
from collections.abc import Iterable, Iterator
from contextlib import suppress
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    call_function,
    coalesce,
    concat,
    concat_ws,
    count,
    explode,
    length,
    lit,
    lower,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from tollwake.functions.frames import broadcast_if_small, literal_frame
from tollwake.llm.batches import set_default_arrow_batch_size
from tollwake.llm.columns import (
    alias_passthrough_columns,
    let,
    restore_passthrough_columns,
    sanitize_text,
)
from tollwake.llm.components import connected_components
from tollwake.llm.staging import materialize, workspace

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query after the first "://".
_URL_PARTS = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Query parameters used only for visitor tracking.
_TRACKING_PARAM = r"^(utm_\w+|gclid|fbclid)(=|$)"

# Also matches comments and scripts, so tags inside them are skipped. A quoted attribute value may contain ">".
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1|\Z)"
    r"""|<(?P<name>link|meta|base)(?P<attributes>\s(?:=\s*"[^"<]*"|=\s*'[^'<]*'|[^<>])*+)>""",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""(?<![\w-])([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""")
_REFRESH = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']+)""", re.IGNORECASE
)


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build a DataFrame of ``verdict``, ``host`` and ``path`` from rules like ``("block", "example.com/ads/")``."""
    rows = [
        (verdict, *re.fullmatch(r"([^/]*)(.*)", rule).groups())
        for verdict, rule in rules
    ]
    if unknown := {row[0] for row in rows} - {ALLOW, BLOCK}:
        raise ValueError(f"A rule must allow or block, not {sorted(unknown)}")
    return literal_frame(spark, rows, "verdict string, host string, path string")


def apply_url_rules(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_via`` columns based on each page's ``url``.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The longest match sets the
    verdict, and allow wins ties. ``links`` has two columns of URLs that point to the same content, such as the output
    of ``extract_page_links`` or a crawler's redirects. Links are undirected and transitive, including through URLs not
    in ``pages``. A page with no matching rule is allowed unless a rule blocks one of its aliases, in which case
    ``blocked_via`` is the lexicographically smallest such alias. An explicitly allowed page stays allowed, but doesn't
    stop a block from propagating to other pages.

    URLs are equivalent if they differ only in scheme, host case, tracking parameters or fragment. A URL that is null or
    lacks "://" has an empty host and path, has no aliases, and is allowed. Duplicate rows get the same verdict. Empty
    input returns no rows. Existing columns with the same names are replaced.
    """
    edges = links.toDF("source", "target").select(
        *(_normalize_url(sanitize_text(col)).alias(col) for col in ("source", "target"))
    )
    with workspace(pages.sparkSession) as stage:
        edges = stage(edges.filter((F.col("source") != "") & (F.col("target") != "")))
        components = connected_components(edges, stage).withColumnRenamed(
            "node", "address"
        )
        addresses = pages.select(_normalize_url(sanitize_text("url")).alias("address"))
        matches = stage(
            _match_rules(
                addresses.union(edges.select(explode(array("source", "target")))), rules
            )
            .join(components, "address", "left")
            .withColumn("root", coalesce("root", "address"))
        )
        blocked = stage(
            matches.filter(F.col("verdict") == BLOCK)
            .groupBy("root")
            .agg(F.min("address").alias("culprit"))
        )
        blocked_via = when(F.col("rule").isNull(), F.col("culprit"))
        verdict = coalesce(
            "verdict", when(blocked_via.isNull(), ALLOW).otherwise(BLOCK)
        )
        verdict_cols = (
            "address",
            "rule",
            verdict.alias("verdict"),
            blocked_via.alias("blocked_via"),
        )
        verdicts_df = materialize(
            matches.join(blocked, "root", "left").select(*verdict_cols), "verdicts"
        )

    passthrough_cols = restore_passthrough_columns(
        pages, ("host", "path", "rule", "verdict", "blocked_via")
    )
    return (
        pages.select(
            *alias_passthrough_columns(pages),
            _normalize_url(sanitize_text("url")).alias("address"),
        )
        .join(verdicts_df, "address", "left")
        .select(
            *passthrough_cols,
            _host().alias("host"),
            _path().alias("path"),
            "rule",
            "verdict",
            "blocked_via",
        )
    )


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return ``url`` and ``target`` for each canonical link and meta refresh in ``html``, resolving relative URLs.

    Only pages containing "canonical" or "refresh" are parsed, and only a page's first ``<base>`` applies, as in a
    browser. Null pages and missing or malformed targets produce no links.
    """
    set_default_arrow_batch_size(pages.sparkSession)

    @arrow_udf("array<string>")
    def extract_targets(urls: pa.Array, documents: pa.Array) -> pa.Array:
        targets = [
            list(_parse_link_targets(url.as_py(), html.as_py()))
            for url, html in zip(urls, documents, strict=True)
        ]
        return pa.array(targets, pa.list_(pa.string()))

    candidates = pages.filter(F.col("html").rlike("(?i)canonical|refresh"))
    return candidates.select(
        "url",
        explode(extract_targets(sanitize_text("url"), sanitize_text("html"))).alias(
            "target"
        ),
    )


def _parse_link_targets(url: str, html: str) -> Iterator[str]:
    base_url = None
    for tag in _TAG.finditer(html):
        name = (tag["name"] or "").lower()
        attr_matches = _ATTRIBUTE.findall(tag["attributes"] or "")
        attrs = {
            key.lower(): unescape("".join(value_groups)).strip()
            for key, *value_groups in attr_matches
        }
        with suppress(ValueError):
            if name == "base" and "href" in attrs:
                base_url = base_url or urljoin(url, attrs["href"])
            elif (
                name == "link"
                and "href" in attrs
                and "canonical" in attrs.get("rel", "").lower().split()
            ):
                yield urljoin(base_url or url, attrs["href"])
            elif name == "meta" and attrs.get("http-equiv", "").lower() == "refresh":
                if refresh := _REFRESH.match(attrs.get("content", "")):
                    yield urljoin(base_url or url, refresh[1].strip())


def _normalize_url(url: Column) -> Column:
    """Normalize a URL to its lowercase host, path and non-tracking query. Return an empty string for a non-URL."""
    host, path, query = (regexp_extract(url, _URL_PARTS, group) for group in (1, 2, 3))
    parameters = F.filter(
        split(query, "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(_TRACKING_PARAM),
    )
    clean_query = let(
        array_join(parameters, "&"), lambda joined: when(joined != "", joined)
    )
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return concat_ws("?", concat(lowercase_host, path), clean_query)


def _host() -> Column:
    return regexp_extract("address", r"^[^/?]*", 0)


def _path() -> Column:
    return regexp_extract("address", r"^[^/?]*([^?]*)", 1)


def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct address with its best matching ``rule`` and ``verdict``, or nulls if no rule matches."""
    rules = rules.select(
        "verdict", lower("host").alias("domain"), F.col("path").alias("prefix")
    ).dropna()
    n_rules, max_depth = rules.agg(
        count("*"), F.max(size(split("domain", r"\.")))
    ).first()
    depths = sequence(lit(1), lit(max_depth or 1))
    suffixes = transform(
        depths,
        lambda depth: call_function("substring_index", _host(), lit("."), -depth),
    )
    join_condition = (F.col("suffix") == F.col("domain")) & F.col("path").startswith(
        F.col("prefix")
    )
    rule = concat("domain", "prefix")
    best_match = F.max(
        struct(length(rule), F.col("verdict") == ALLOW, rule.alias("rule"), "verdict")
    )
    return (
        addresses.select(
            "address", _path().alias("path"), explode(suffixes).alias("suffix")
        )
        .join(broadcast_if_small(rules, n_rules), join_condition, "left")
        .groupBy("address")
        .agg(best_match["rule"].alias("rule"), best_match["verdict"].alias("verdict"))
    )
