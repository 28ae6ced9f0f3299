"""Sanitize publisher HTML for safe display.

No markup is passed through verbatim. Allowlisted tags are rebuilt from their allowlisted
attributes. Every other ``<`` is dropped with its tag or escaped, so input that the regexes misparse
ends up as plain text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

from newsloom.functions.text import ascii_lower

# Allowlist of structural, formatting, link and image tags.
SAFE_TAGS = (
    "a abbr b blockquote br caption cite code dd del div dl dt em figcaption figure h1 h2 h3 h4 h5 "
    "h6 hr i img ins li mark ol p pre q s small span strong sub sup table tbody td tfoot th thead "
    "time tr u ul"
).split()
# Tags that contain code or an embedded document; removed along with their content.
ACTIVE_TAGS = "applet iframe math noscript object script style svg template".split()
TEXT_ATTRIBUTES = "alt colspan datetime dir height lang rowspan title width".split()
URL_ATTRIBUTES = "cite href src".split()
SAFE_SCHEMES = "ftp http https mailto".split()

_TOKEN_PATTERN = (
    rf"(?is)[^<]+|<({'|'.join(ACTIVE_TAGS)})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^<>]*+>|\z)"
    r"""|<!--.*?(?:-->|\z)|<[!?][^<>]*+>|</?[a-z](?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^<>])*+>|<"""
)
_TAG = r"(?s)\A<(/?[^\s/>]+)(.*?)((?<=[\s\"'])/|(?<=\A<[a-zA-Z]{1,10})/)?>\z"
_ATTRIBUTE = r"""(?<![^\s/="'])([^\s/="']++)\s*+=\s*(?:"([^"]*)"|'([^']*)'|(\S*))"""
# Match an allowlisted scheme, or a relative URL that cannot hide an entity-encoded scheme.
_SAFE_URL = rf"(?i)\A\s*(?:(?:{'|'.join(SAFE_SCHEMES)}):|[^:&/?#]*(?:[/?#]|\z))"


def _matches_any_name(name: Column, names: list[str]) -> Column:
    return name.rlike(rf"\A/?(?:{'|'.join(names)})\z")


def _sanitize_attribute(attribute: Column) -> Column:
    name = ascii_lower(regexp_extract(attribute, _ATTRIBUTE, 1))
    value = regexp_replace(attribute, _ATTRIBUTE, "$2$3$4")
    for character, entity in (('"', "&quot;"), ("<", "&lt;"), (">", "&gt;")):
        value = replace(value, lit(character), lit(entity))
    is_safe_url = _matches_any_name(name, URL_ATTRIBUTES) & value.rlike(_SAFE_URL)
    is_allowed = _matches_any_name(name, TEXT_ATTRIBUTES) | is_safe_url
    return when(is_allowed, concat(lit(" "), name, lit('="'), value, lit('"')))


def _sanitize_token(piece: Column) -> Column:
    name, raw_attributes, slash = (
        regexp_extract(piece, _TAG, group) for group in (1, 2, 3)
    )
    attributes = transform(
        regexp_extract_all(raw_attributes, lit(_ATTRIBUTE), 0), _sanitize_attribute
    )
    tag = concat(
        lit("<"), ascii_lower(name), array_join(attributes, ""), slash, lit(">")
    )
    return (
        when(~piece.startswith("<"), piece)
        .when(piece == "<", lit("&lt;"))
        .when(_matches_any_name(ascii_lower(name), SAFE_TAGS), tag)
    )


def sanitize_html(html: Column) -> Column:
    """Strip scripts, event handlers, styles, embedded documents and unsafe links from HTML."""
    tokens = transform(
        regexp_extract_all(html, lit(_TOKEN_PATTERN), 0), _sanitize_token
    )
    return when(html.contains("<"), array_join(tokens, "")).otherwise(html)
