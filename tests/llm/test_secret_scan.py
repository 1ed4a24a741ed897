"""Tests for detecting secrets in plaintext and nested encodings. All credentials are dummy test values."""

import base64
import bz2
import gzip
import html
import io
import json
import lzma
import random
import re
import string
import zipfile
import zlib
from urllib.parse import quote, quote_plus

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    get_executed_plan,
    collect_records,
    make_texts_df,
    with_conflicting_columns,
)
from tollwake.llm import secret_scan
from tollwake.llm.decoders import Decoded, decodings
from tollwake.llm.secret_scan import find_secrets, redact_secrets, scan

SECRET = "password=made-up.Value"


def zip_text(text: str) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in {
            "readme.txt": "nothing here",
            "conf/app.ini": text,
        }.items():
            archive.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def deflated(text: str) -> str:
    return base64.b64encode(
        zlib.compress(text.encode(), wbits=-zlib.MAX_WBITS)
    ).decode()


ENCODERS = {
    "url": lambda text: quote(text, safe=""),
    "all escaped": lambda text: "".join(f"%{byte:02x}" for byte in text.encode()),
    "unicode": lambda text: "".join(f"\\u{ord(char):04x}" for char in text),
    "entities": lambda text: "".join(f"&#{ord(char)};" for char in text),
    "named entities": lambda text: html.escape(text).replace("=", "&equals;"),
    "braces": lambda text: "".join(f"\\u{{{ord(char):x}}}" for char in text),
    "full width": lambda text: text.translate(
        {code: code + 0xFEE0 for code in range(0x21, 0x7F)}
    ),
    "zero width": "\u200b".join,
    "base64": lambda text: base64.b64encode(text.encode()).decode(),
    "base64 for URLs": lambda text: "path/x"
    + base64.urlsafe_b64encode(text.encode()).decode().rstrip("="),
    "base64 in lines": lambda text: base64.encodebytes(
        b"." * 50 + text.encode()
    ).decode(),
    "base64 lines in JSON": lambda text: json.dumps(ENCODERS["base64 in lines"](text)),
    "gzip": lambda text: base64.b64encode(gzip.compress(text.encode())).decode(),
    "zlib": lambda text: quote(zlib.compress(text.encode())),
    "bzip2": lambda text: base64.b64encode(bz2.compress(text.encode())).decode(),
    "xz": lambda text: base64.b64encode(
        lzma.compress(text.encode(), preset=0)
    ).decode(),
    "zstd": lambda text: base64.b64encode(zstandard.compress(text.encode())).decode(),
    "zip": lambda text: base64.b64encode(zip_text(text)).decode(),
    "bare deflate": deflated,
}

FRAGMENTS = [
    "token",
    "ToKen",
    "api_key",
    "\u017fecret",
    "=",
    " : ",
    '"',
    "AKIA",
    "ABCD1234",
    "0123abcdef12",
    "é😀",
    "x",
]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
@settings(deadline=None, max_examples=300)
def test_plaintext_spans_are_leftmost_matches_meeting_min_length(text):
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    expected = [
        ("assign", *match.span())
        for match in re.finditer(assign_pattern, text)
        if len(match[2]) >= 6
    ]
    expected += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    expected += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    assert [finding[:3] for finding in scan(text) if not finding.layers] == sorted(
        expected, key=lambda span: span[1]
    )


@given(st.lists(st.sampled_from(list(ENCODERS)), min_size=1, max_size=4))
@settings(deadline=None, max_examples=300, derandomize=True)
def test_detects_secret_in_nested_encodings_with_span_inside_encoded_text(
    encoder_names,
):
    encoded = SECRET
    for name in encoder_names:
        encoded = ENCODERS[name](encoded)
    findings = scan(f"😀 see {encoded} there")
    assert "assign" in {finding.kind for finding in findings if finding.layers}
    assert all(
        6 <= finding.start < finding.end <= 6 + len(encoded) for finding in findings
    )


def test_spans_map_to_exact_source_offsets():
    assert scan("a%20b token%253Dabcdef%21") == [("assign", 6, 22, ["url", "url"])]
    assert scan(base64.b64encode(b"123456token=abcdef 12345").decode()) == [
        ("assign", 8, 24, ["base64"])
    ]
    assert scan("x token=&quot;abcdef&quot;") == [("assign", 2, 20, ["unicode"])]
    assert scan("100%25 token=abcdef\u200b") == [("assign", 7, 19, [])]
    assert [
        finding.kind
        for finding in scan(base64.b64encode(SECRET.encode("utf-16-le")).decode())
    ] == ["assign"]


def test_plus_is_decoded_as_both_form_encoded_space_and_literal():
    field = quote_plus('my token = "made+up" x')
    assert scan(field) == [("assign", 3, field.index("%22+x"), ["form"])]
    assert [finding.layers for finding in scan(quote_plus(field))] == [["url", "form"]]
    assert "+" in (encoded := base64.b64encode(b"  >token=made-up ~").decode())
    assert [
        finding.kind
        for finding in scan(f"a+%3D+b {quote(encoded, safe='+').replace('G', '%47')}")
    ] == ["assign"]


def test_reports_layers_for_zip_archives_and_raw_deflate_streams():
    assert [finding.layers for finding in scan(ENCODERS["zip"](SECRET))] == [
        ["base64", "zip"]
    ]
    assert [
        finding.layers for finding in scan(f"?SAMLRequest={deflated(SECRET)}&x")
    ] == [["base64", "deflate"]]
    assert [finding.kind for finding in scan(deflated(" " * 40_000_000))] == ["opaque"]
    # Intentionally corrupted: the archive is truncated within its first member's filename.
    assert scan(zip_text(SECRET)[:33].decode("latin-1")) == []


def test_truncated_raw_deflate_streams_count_toward_decoding_budget():
    # Intentionally corrupted: each stream is truncated but still decompresses to nearly two million characters.
    truncated = deflated(" " * 2_000_000)[:-8]
    assert scan(truncated) == []
    assert {finding.kind for finding in scan(f"{truncated} " * 20)} == {"opaque"}


def test_long_words_are_not_detected_as_raw_deflate_streams():
    rng = random.Random(0)
    assert (
        scan(
            " ".join(
                "".join(rng.choices(string.ascii_lowercase, k=20))
                for _ in range(20_000)
            )
        )
        == []
    )


def test_scan_terminates_when_layer_decodes_to_itself(monkeypatch):
    monkeypatch.setattr(
        secret_scan,
        "decodings",
        lambda text, _: [Decoded("quine", text, lambda *span: span)],
    )
    assert scan(SECRET) == [("assign", 0, len(SECRET), [])]


@pytest.mark.parametrize(
    "bomb", [ENCODERS["gzip"](" " * 40_000_000), "%" + "25" * 400], ids=["wide", "deep"]
)
def test_input_exceeding_decoding_limits_is_reported_as_opaque(bomb):
    assert scan(f"fine\n{bomb}")[0][:3] == ("opaque", 5, 5 + len(bomb.rstrip("=")))


@pytest.mark.parametrize(
    "hostile",
    ["\x1f\x8b\x08\x08" * 20_000, f"{ENCODERS['bzip2'](' ' * 2_000_000)} " * 300],
    ids=["headers that never end", "many bombs"],
)
def test_decoding_cost_is_linear_in_adversarial_input_length(monkeypatch, hostile):
    costs = []

    def track_decoding_cost(text, budget):
        for decoded in decodings(text, budget):
            costs.append(decoded.n_read + len(decoded.text))
            yield decoded

    monkeypatch.setattr(secret_scan, "_FREE_CHARS", 0)
    monkeypatch.setattr(secret_scan, "decodings", track_decoding_cost)
    assert {finding.kind for finding in scan(f"{hostile} {SECRET}")} == {
        "opaque",
        "assign",
    }
    assert sum(costs) < 70 * len(hostile)


def test_concatenated_streams_have_separate_spans():
    stream = zlib.compress(SECRET.encode() * 2).decode("latin-1")
    spans = [
        finding[1:3] for finding in scan(stream * 3000) if finding.layers == ["zlib"]
    ]
    assert spans == [
        (offset, offset + len(stream))
        for offset in range(0, 3000 * len(stream), len(stream))
    ]


def test_detects_secret_next_to_decompression_bomb():
    text = f"{ENCODERS['zstd'](' ' * 40_000_000)} {ENCODERS['base64'](ENCODERS['gzip'](SECRET))}"
    assert [finding.kind for finding in scan(text)] == ["opaque", "assign"]


def test_scans_readable_prefix_of_corrupted_stream():
    compressed = gzip.compress(f"{SECRET} and some more".encode(), mtime=0)
    # Intentionally corrupted: one stream has an invalid checksum and the other is truncated.
    for corrupted in (compressed[:-8] + b"\xff" * 8, compressed[:-12]):
        assert [
            finding.layers for finding in scan(base64.b64encode(corrupted).decode())
        ] == [["base64", "gzip"]]


def test_edge_case_rows_are_fully_scanned_without_shuffle(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{EDGE_CASE_TEXTS[-1]} {SECRET}",
        *(encode(SECRET) for encode in ENCODERS.values()),
        "\\ud800 H4sI" * 9,
    ]
    docs = with_conflicting_columns(make_texts_df(spark, texts), "secrets")
    rows = collect_records(find_secrets(docs))
    assert [
        [tuple(finding.values()) for finding in row["secrets"]] for row in rows
    ] == [scan(text or "") for text in texts]
    assert_conflicting_columns_preserved(rows)
    assert "hashpartitioning" not in get_executed_plan(find_secrets(docs))
    assert find_secrets(docs.limit(0)).collect() == []


def test_redaction_merges_overlapping_spans_and_skips_clean_texts(spark):
    texts = [
        f"a token={'0f' * 16} b {ENCODERS['gzip'](SECRET).rstrip('=')} c",
        "clean",
        None,
    ]
    redacted = [
        row["redacted"]
        for row in collect_records(redact_secrets(make_texts_df(spark, texts), "#"))
    ]
    assert redacted == ["a # b # c", None, None]
