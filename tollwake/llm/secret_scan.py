"""Detect and redact credentials in text, including those hidden under nested encodings."""

import re
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tollwake.llm.batches import with_text_fields
from tollwake.llm.decoders import (
    BASE64,
    COMPRESSED,
    ESCAPE,
    Decoded,
    decodings,
    headerless,
)

# Secret patterns by kind: a value assigned to a sensitive name, a cloud access key, and a long hexadecimal string.
PATTERNS = {
    "assign": re.compile(
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        re.ASCII,
    ),
    "access": re.compile(r"(AKIA[A-Z0-9]{16,})"),
    "hex": re.compile(r"([0-9a-f]{24,})"),
}

# Kind reported for a span that exceeds the decoding limits, such as a decompression bomb. It may contain secrets.
OPAQUE = "opaque"

KINDS = (*PATTERNS, OPAQUE)

_SHORTEST_VALUE = 6
_MOST_LAYERS = 256

# Decoding budget per text, in characters read and written: a fixed base plus a multiple of the text's length.
_FREE_CHARS, _CHARS_PER_CHAR = 16 << 20, 32

# Prefilter matching any secret, escape, base64 run or compression header, so one regex pass rules out most texts.
_ANY_LEAD = "|".join(
    pattern.pattern for pattern in (*PATTERNS.values(), ESCAPE, BASE64, COMPRESSED)
)


class Finding(NamedTuple):
    """A span of the original text in code points (end exclusive), with its encoding layers, outermost first."""

    kind: str
    start: int
    end: int
    layers: list[str]


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a ``secrets`` column with the ``scan`` findings for each full text, without a shuffle.

    Null or empty texts have no findings, and duplicate rows get identical findings. Empty input returns no rows. An
    existing column with the same name is replaced.
    """
    schema = "secrets array<struct<kind: string, start: long, end: long, layers: array<string>>>"
    return with_text_fields(
        docs, text_col, lambda texts: [_scan_candidates(texts, scan, [])], schema
    )


def redact_secrets(
    docs: DataFrame, marker: str = "[REDACTED]", text_col: str = "text"
) -> DataFrame:
    """Add ``redacted``: the text with each group of overlapping findings replaced by ``marker``, or null if clean."""

    def redact(text: str) -> str | None:
        parts, cursor = [], 0
        for finding in scan(text):
            if finding.start >= cursor:
                parts += [text[cursor : finding.start], marker]
            cursor = max(cursor, finding.end)
        return "".join(parts) + text[cursor:] if parts else None

    return with_text_fields(
        docs,
        text_col,
        lambda texts: [_scan_candidates(texts, redact, None)],
        "redacted string",
    )


def scan(text: str) -> list[Finding]:
    """Return the secrets in a text and all its decoded layers, sorted by start, kind and end.

    Layers are processed breadth-first. Each is scanned and then passed to every applicable decoder until no new layers
    appear. A layer with the same text and source span as an earlier one is skipped as a cycle. Matches of one kind
    within a layer are leftmost and non-overlapping. A span found at several depths is reported at the shallowest.

    All layers share one decoding budget, so the work is linear in the text's length for any input. Spans that exceed
    the budget are reported as ``opaque``. A corrupt or truncated compressed stream is scanned as far as it decodes.
    """
    steps_by_span: dict[tuple[str, int, int], Sequence[Decoded]] = {}
    queue = deque([(text, ())])
    seen = {(text, 0, len(text))}
    budget = _FREE_CHARS + _CHARS_PER_CHAR * len(text)
    while queue:
        layer, steps = queue.popleft()
        for kind, start, end in _find_matches(layer):
            steps_by_span.setdefault(
                (kind, *_to_original_span(steps, start, end)), steps
            )
        decoders = (decodings, headerless) if steps else (decodings,)
        for step in chain.from_iterable(
            decode(layer, lambda: budget) for decode in decoders
        ):
            path = (*steps, step)
            cost = step.n_read + len(step.text)
            source_span = _to_original_span(path, 0, len(step.text))
            is_new = bool(step.text) and (step.text, *source_span) not in seen
            if cost > budget or (is_new and len(path) > _MOST_LAYERS):
                steps_by_span.setdefault((OPAQUE, *source_span), path)
            elif is_new:
                seen.add((step.text, *source_span))
                queue.append((step.text, path))
            # An over-budget step halves the budget, so scanning continues and all bombs together cost at most twice it.
            budget = budget - cost if cost <= budget else budget // 2
    findings = (
        Finding(*span, [step.encoding for step in steps])
        for span, steps in steps_by_span.items()
    )
    return sorted(
        findings,
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )


def _find_matches(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, pattern in PATTERNS.items():
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if len(match[1]) >= _SHORTEST_VALUE
        )


def _to_original_span(
    steps: Sequence[Decoded], start: int, end: int
) -> tuple[int, int]:
    for step in reversed(steps):
        start, end = step.locate(start, end)
    return start, end


def _scan_candidates(
    texts: pa.Array, scan_fn: Callable[[str], object], default: object
) -> list:
    is_candidate = pc.match_substring_regex(texts, _ANY_LEAD).to_pylist()
    return [
        scan_fn(text.as_py()) if flag else default
        for text, flag in zip(texts, is_candidate, strict=True)
    ]
