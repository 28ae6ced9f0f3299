"""Decode response bytes to text, tolerating missing or incorrect encoding declarations."""

from __future__ import annotations

import codecs
import re
import sys
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, is_valid_utf8, when

from newsloom.schemas import RAW_RESPONSES

UTF8 = "utf-8"
_XML_ENCODING_PATTERN = re.compile(
    rb"""\s*<\?xml\s[^>]*?encoding\s*=\s*["']([\w.:-]+)["']"""
)
# Python-specific codecs that decode bytes to text but are not character encodings.
_NON_CHARSET_CODECS = (
    "idna",
    "punycode",
    "unicode-escape",
    "raw-unicode-escape",
    "undefined",
    "charmap",
)
_SURROGATE_PATTERN = re.compile("[\ud800-\udfff]")

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class DecodedBody(NamedTuple):
    body: str
    encoding: str


def _normalize_encoding(label: str | None) -> str | None:
    """Return the canonical name for a character encoding label, or None if it is unknown."""
    try:
        codec_name = codecs.lookup(label or "none").name
        b" ".decode(codec_name, "replace")
    except (LookupError, ValueError):
        return None
    canonical_name = re.sub(r"^cp(?=125\d$)", "windows-", codec_name).replace(
        "iso8859", "iso-8859"
    )
    return None if codec_name in _NON_CHARSET_CODECS else canonical_name


def _get_declared_encoding(content: bytes) -> str | None:
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return "utf-16"
    match = _XML_ENCODING_PATTERN.match(content)
    return match and _normalize_encoding(match[1].decode())


def decode_body(content: bytes, charset: str | None = None) -> DecodedBody:
    """Decode a response and return its text and the encoding used. Never raises.

    The header's ``charset`` takes precedence. Otherwise UTF-8 is tried first, because feeds often
    declare the wrong encoding and other encodings are rarely valid UTF-8. The fallbacks are the
    document's declared encoding, then lossy UTF-8. Unknown encoding names are skipped,
    undecodable bytes become U+FFFD, and the text is not trimmed, normalised or unescaped.
    """
    if not (encoding := _normalize_encoding(charset)):
        try:
            return DecodedBody(content.decode(UTF8), UTF8)
        except UnicodeDecodeError:
            encoding = _get_declared_encoding(content) or UTF8
    return DecodedBody(
        _SURROGATE_PATTERN.sub("\ufffd", content.decode(encoding, "replace")), encoding
    )


def _decode_batches(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    result_type = pa.struct(dict.fromkeys(DecodedBody._fields, pa.string()))
    for contents, charsets in batches:
        rows = zip(contents.to_pylist(), charsets.to_pylist())
        yield pa.array(
            [
                None if raw is None else decode_body(raw, charset)
                for raw, charset in rows
            ],
            result_type,
        )


def feed_decode(responses: DataFrame) -> DataFrame:
    """Convert external ``RAW_RESPONSES`` to payloads, adding ``encoding`` and ``raw_bytes``.

    The text matches ``decode_body``. Most responses are valid UTF-8 and are decoded natively in
    Spark, so only the remaining bodies are sent to the Python UDF. Null content gives a null body.
    """
    text = col("content").cast("string")
    is_utf8 = expr(f"nvl(lower(charset), '{UTF8}') = '{UTF8}'") & is_valid_utf8(text)
    decode_udf = arrow_udf(_decode_batches, "struct<body: string, encoding: string>")
    return (
        responses.select(*RAW_RESPONSES.columns)
        .withColumn("decoded", decode_udf(when(~is_utf8, col("content")), "charset"))
        .selectExpr(
            "* EXCEPT (content, charset, error, decoded)",
            "nvl(decoded.body, string(content)) AS body",
            "error",
            f"nvl2(content, nvl(decoded.encoding, '{UTF8}'), NULL) AS encoding",
            "bigint(length(content)) AS raw_bytes",
        )
    )
