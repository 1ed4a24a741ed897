"""Decoders used by the secret scanner. Bytes are represented as strings, one Latin-1 character per byte."""

import binascii
import bz2
import lzma
import re
import struct
import sys
import unicodedata
import zlib
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial
from html import unescape
from itertools import groupby
from typing import NamedTuple

import zstandard

# Maps a span in the decoded text back to its span in the source text.
SpanMapper = Callable[[int, int], tuple[int, int]]

# Percent, backslash and HTML escapes; then full-width ASCII, zero-width characters and UTF-16 NUL bytes;
# then the UTF-8 bytes of the full-width and zero-width characters.
ESCAPE = re.compile(
    r"%(?P<url>[0-9A-Fa-f]{2})|[\\%]u(?P<unicode>[0-9A-Fa-f]{4})|\\U(?P<wide>[0-9A-Fa-f]{8})"
    r"|\\x(?P<byte>[0-9A-Fa-f]{2})|&#[xX](?P<entity>[0-9A-Fa-f]{1,6});|&#(?P<decimal>[0-9]{1,7});"
    r"|\\u\{(?P<braced>[0-9A-Fa-f]{1,6})\}|(?P<named>&(?:amp|apos|colon|equals|lowbar|period|plus|quot|sol);)"
    r"""|\\(?P<quoted>["'/\\nrt])"""
    "|(?P<disguised>[\uff01-\uff5e]|[\u200b-\u200d\u2060\ufeff\\x00]+)"
    r"|(?P<utf8>\xef[\xbc\xbd][\x80-\xbf]|\xe2\x80[\x8b-\x8d]|\xe2\x81\xa0|\xef\xbb\xbf)"
)

# Standard or URL-safe base64, long enough for the shortest secret. Lines of 60+ characters are treated as wrapped.
_BASE64_CHAR = "[A-Za-z0-9+/_-]"
BASE64 = re.compile(
    rf"{_BASE64_CHAR}{{16}}(?:{_BASE64_CHAR}{{44,}}\r?\n(?:{_BASE64_CHAR}{{60,}}\r?\n)*)?{_BASE64_CHAR}*={{0,2}}"
)

# Magic bytes of each format; for ZIP, the fixed part of a deflated member's header.
COMPRESSED = re.compile(
    r"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>x[\x01\x9c\xda]|^x\^)|(?P<bzip2>BZh[1-9]1AY&SY)"
    r"|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\x28\xb5\x2f\xfd)|(?P<zip>PK\x03\x04[\s\S]{4}\x08\x00[\s\S]{20})"
)

# Form encoding writes a space as "+". That only hides a secret when next to an escaped colon or equals sign.
_FORM_ENCODED_SEPARATOR = re.compile(r"\+%3[ADad]|%3[ADad]\+")
_FORM_ESCAPE = re.compile(rf"{ESCAPE.pattern}|(?P<plus>\+)")

_CONTROLS = {"n": "\n", "r": "\r", "t": "\t"}
_LINE = re.compile(r"[^\n]+")
_BREAK_OR_PADDING = re.compile(r"[\r\n=]+")

# Decompressors copy any input past the end of the stream, so feed them small chunks.
_CHUNK_BYTES = 256


class Decoded(NamedTuple):
    """A text segment with one encoding layer removed, and the number of compressed bytes read to produce it."""

    encoding: str
    text: str
    locate: SpanMapper
    n_read: int = 0


class _ZstdDecompressor:
    """Adapt zstandard to the stdlib decompressor interface. ``_CHUNK_BYTES`` of input overshoot the limit by at most 8 MB."""

    def __init__(self):
        self._stream = zstandard.ZstdDecompressor().decompressobj()
        self.eof, self.unused_data = False, b""

    def decompress(self, data: memoryview, max_length: int) -> bytes:
        content = self._stream.decompress(data)
        self.eof, self.unused_data = self._stream.eof, self._stream.unused_data
        return content[:max_length]


_DECOMPRESSORS = {
    "gzip": partial(zlib.decompressobj, 16 + zlib.MAX_WBITS),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": partial(lzma.LZMADecompressor, memlimit=128 << 20),
    "zstd": _ZstdDecompressor,
    "zip": partial(zlib.decompressobj, -zlib.MAX_WBITS),
    "deflate": partial(zlib.decompressobj, -zlib.MAX_WBITS),
}


def decodings(text: str, allowance: Callable[[], int]) -> Iterator[Decoded]:
    """Yield each decodable segment of ``text`` with one encoding layer removed.

    Decompression of a stream stops once its input plus output bytes exceed the current budget from ``allowance``.
    """
    parts, offset = [], 0
    for decoded, is_complete in _decompress_streams(text, allowance):
        yield decoded
        start, end = decoded.locate(0, 0)
        if is_complete and start >= offset:
            parts += [text[offset:start], " " * (end - start)]
            offset = end
    # Mask compressed streams so their bytes aren't mistaken for escape sequences.
    masked_text = "".join(parts) + text[offset:]
    yield from _decode_escapes(masked_text)
    yield from _decode_base64(masked_text)


def headerless(payload: str, allowance: Callable[[], int]) -> Iterator[Decoded]:
    """Try to decompress a decoded payload as a single raw deflate stream, as in a SAML redirect.

    Only ending exactly at the end of the payload distinguishes such a stream from a false positive. A failed attempt
    yields no text, but reports the bytes processed as ``n_read`` if they exceed the payload size or the budget.
    """
    max_bytes = allowance()
    locate = lambda *_: (0, len(payload))
    content, n_read, is_complete = _decompress_stream(
        "deflate", memoryview(payload.encode("latin-1", "replace")), max_bytes
    )
    if is_complete and n_read == len(payload):
        yield Decoded("deflate", content.decode("latin-1"), locate, n_read)
    elif (n_processed := n_read + len(content)) > min(len(payload), max_bytes):
        yield Decoded("deflate", "", locate, n_processed)


def _decode_escapes(text: str) -> Iterator[Decoded]:
    """Unescape consecutive escaped lines as one block, since a secret may be partly escaped and base64 may be wrapped."""
    line_spans = (
        (line.span() for line in _LINE.finditer(text)) if ESCAPE.search(text) else ()
    )
    for is_escaped, group in groupby(
        line_spans, key=lambda span: bool(ESCAPE.search(text, *span))
    ):
        if is_escaped:
            spans = list(group)
            start, end = spans[0][0], spans[-1][1]
            encoding = (
                "url" if ESCAPE.search(text, start).lastgroup == "url" else "unicode"
            )
            yield Decoded(
                encoding,
                *_replace_with_span_map(text, start, end, ESCAPE, _unescape_char),
            )
            if _FORM_ENCODED_SEPARATOR.search(text, start, end):
                yield Decoded(
                    "form",
                    *_replace_with_span_map(
                        text, start, end, _FORM_ESCAPE, _unescape_char
                    ),
                )


def _unescape_char(escape: re.Match) -> str:
    kind = escape.lastgroup
    value = escape[kind]
    if kind == "plus":
        return " "
    if kind == "quoted":
        return _CONTROLS.get(value, value)
    if kind == "named":
        return unescape(value)
    if kind == "utf8":
        return value.encode("latin-1").decode()
    if kind == "disguised":
        return unicodedata.normalize("NFKC", value) if value.isprintable() else ""
    return chr(min(int(value, 10 if kind == "decimal" else 16), sys.maxunicode))


def _replace_with_span_map(
    text: str,
    region_start: int,
    region_end: int,
    pattern: re.Pattern,
    replace: Callable[[re.Match], str],
) -> tuple[str, SpanMapper]:
    """Replace each match of ``pattern`` in a region with at most one character. Return the result and its span mapper."""
    # Start and end offsets of the region and each replacement, in the decoded text and in the source text.
    decoded_offsets = array("q", [0])
    source_offsets = array("q", [region_start])
    parts = []
    for match in pattern.finditer(text, region_start, region_end):
        for part in (text[source_offsets[-1] : match.start()], replace(match)):
            parts.append(part)
            decoded_offsets.append(decoded_offsets[-1] + len(part))
        source_offsets.extend(match.span())

    def locate(start: int, end: int) -> tuple[int, int]:
        first = bisect_right(decoded_offsets, start) - 1
        last = min(
            bisect_left(decoded_offsets, end), bisect_right(decoded_offsets, end) - 1
        )
        return (
            source_offsets[first] + start - decoded_offsets[first],
            source_offsets[last] + end - decoded_offsets[last],
        )

    return "".join(parts) + text[source_offsets[-1] : region_end], locate


def _decode_base64(text: str) -> Iterator[Decoded]:
    for match in BASE64.finditer(text):
        encoded, locate = _replace_with_span_map(
            text, *match.span(), _BREAK_OR_PADDING, lambda _: ""
        )
        encoded = encoded.replace("-", "+").replace("_", "/")
        # The match may start with unrelated characters, as in a URL path, so try all four alignments.
        for skipped in range(4):
            aligned = encoded[skipped:]
            data = binascii.a2b_base64(aligned + "A" * (-len(aligned) % 4))[
                : 3 * len(aligned) // 4
            ]
            yield Decoded(
                "base64",
                data.decode("latin-1"),
                partial(_map_base64_span, locate, skipped),
            )


def _map_base64_span(
    locate: SpanMapper, skipped: int, start: int, end: int
) -> tuple[int, int]:
    return locate(skipped + 4 * start // 3, skipped + (4 * end + 2) // 3)


def _stream_start(header: re.Match, data: memoryview) -> int:
    """Return the stream's start offset. Only ZIP skips its header, plus the name and extra field whose lengths end it."""
    if header.lastgroup != "zip":
        return header.start()
    return min(
        len(data), header.end() + sum(struct.unpack_from("<HH", data, header.end() - 4))
    )


def _decompress_streams(
    text: str, allowance: Callable[[], int]
) -> Iterator[tuple[Decoded, bool]]:
    """Yield each decompressed stream and whether it reached EOF. Every decoded span maps to the whole stream."""
    data = memoryview(
        text.encode("latin-1", "replace") if COMPRESSED.search(text) else b""
    )
    for header in COMPRESSED.finditer(text):
        start = _stream_start(header, data)
        max_bytes = allowance()
        content, n_read, is_complete = _decompress_stream(
            header.lastgroup, data[start : start + max_bytes + 1], max_bytes
        )
        # If the budget ran out, the stream's end is unknown, so extend its span to the end of the text.
        stream_span = (
            start,
            (
                start + n_read
                if is_complete or n_read + len(content) <= max_bytes
                else len(text)
            ),
        )
        yield Decoded(
            header.lastgroup,
            content.decode("latin-1"),
            lambda *_, span=stream_span: span,
            n_read,
        ), is_complete


def _decompress_stream(
    codec: str, data: memoryview, max_bytes: int
) -> tuple[bytearray, int, bool]:
    """Decompress the stream at the start of ``data``. Return its content, the bytes read and whether it reached EOF.

    A corrupt stream is retried byte by byte to recover everything before the corruption.
    """
    for chunk_size in (_CHUNK_BYTES, 1):
        decompressor = _DECOMPRESSORS[codec]()
        content = bytearray()
        n_read = 0
        with suppress(zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError):
            while (
                n_read < len(data)
                and n_read + len(content) <= max_bytes
                and not decompressor.eof
            ):
                content += decompressor.decompress(
                    data[n_read : n_read + chunk_size], max_bytes + 1 - len(content)
                )
                n_read = min(n_read + chunk_size, len(data))
            return content, n_read - len(decompressor.unused_data), decompressor.eof
    return content, n_read, False
