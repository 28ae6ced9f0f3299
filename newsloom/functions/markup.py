"""Parse RSS 2.0, RSS 1.0 and Atom feeds.

A single unescaped ampersand makes an XML parser reject the whole document, so each response is
first split with ``split_entries`` and each entry is then parsed separately with ``from_xml``.
"""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    endswith,
    expr,
    format_string,
    from_xml,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rlike,
    transform,
    try_element_at,
    when,
)

from newsloom.functions.entries import ATTRIBUTES, CDATA, COMMENT

# Child elements parsed from each entry.
ELEMENTS = (
    "title",
    "link",
    "description",
    "summary",
    "pubDate",
    "published",
    "dc:date",
    "category",
    "dc:subject",
)
# Additional elements used as fallbacks in lenient mode.
FALLBACK_ELEMENTS = ("guid", "content")
# Atom stores link and category values in attributes; RSS qualifies guid with an attribute.
ATOM_ATTRIBUTES = {
    "link": "struct<_href:string, _rel:string>",
    "category": "struct<_term:string>",
}
RSS_ATTRIBUTES = {"guid": "struct<_VALUE:string, _isPermaLink:string>"}

_ELEMENT = "|".join(ELEMENTS + FALLBACK_ELEMENTS)
_ATTRIBUTE = "href|rel|term|isPermaLink"
# Within an extracted entry, a CDATA section ends at its first "]]>", as in standard XML.
_CDATA_SECTION = r"<!\[CDATA\[(?:[^\]]++|\](?!\]>))*+(?:\]\]>)?+"
_CONTROL_CHARACTER = r"[\x00-\x08\x0B\x0C\x0E-\x1F]|&#0*(?:[0-8]|1[124-9]|2\d|3[01]);|&#x0*(?i:[0-8BCEF]|1[\dA-F]);"
_PROLOG = rf"(?:[\s\uFEFF]|<\?.*?\?>|{COMMENT}|<!DOCTYPE[^>\[]*+(?:\[.*?\]\s*)?>)*+"
_ROOT = rf"(?s)\A{_PROLOG}<(rss|rdf:RDF|feed)(?=[\s/>])"
_INLINE_TAG = (
    rf"<(?:{_ELEMENT}){ATTRIBUTES}>(?:[^<]++|{_CDATA_SECTION}|{COMMENT})*+<[^/!]"
)
# Cheaper pre-check; gives a false positive when a CDATA section contains "<![CDATA[".
_MAYBE_INLINE = rf"<(?:{_ELEMENT}){ATTRIBUTES}>(?:[^<]++|{CDATA}|{COMMENT})*+<[^/]"
_MISCASED_ATTRIBUTE = rf"(\s)(?!(?:{_ATTRIBUTE})\s*=)((?i:{_ATTRIBUTE}))(?=\s*=)"
_MISCASED_MARKUP = rf"<(?:pubdate|(?!pubDate)[a-z:]*+[A-Z]|(?:link|category|guid)[^<]*?{_MISCASED_ATTRIBUTE})"


def feed_root(body: Column | str) -> Column:
    """Return the feed's root element name, or an empty string if the document is not a feed."""
    return regexp_extract(body, _ROOT, 1)


def is_complete(body: Column | str, root: Column | str) -> Column:
    """Check whether the feed's root element is closed, to detect truncated downloads."""
    end_tag = format_string("</%s>", root)
    markup = regexp_replace(body, f"{CDATA}|{COMMENT}", "")
    # The first two checks are fast paths that cover nearly every document.
    return (
        endswith(body, end_tag)
        | endswith(body, concat(end_tag, lit("\n")))
        | rlike(markup, format_string(r"</%s\s*>", root))
        | rlike(body, lit(f"{_ROOT}{ATTRIBUTES}/>"))
    )


def _rename_case_variants(markup: Column) -> Column:
    """Rename elements and attributes whose names differ from the parsed ones only by case."""
    element_pattern = rf"\A(</?)(?!(?:{_ELEMENT})[\s/>])((?i:{_ELEMENT}))(?=[\s/>])"
    attribute_pattern = rf"""("[^"]*+"|'[^']*+')|{_MISCASED_ATTRIBUTE}"""

    def rename_in_token(token: Column) -> Column:
        tag = regexp_replace(
            regexp_replace(token, element_pattern, "$1$2$2"),
            attribute_pattern,
            "$1$2$3$3",
        )
        return when(token.startswith("<") & ~token.startswith("<!"), tag).otherwise(
            token
        )

    token_pattern = rf"{_CDATA_SECTION}|{COMMENT}|</?[^\s<>/]*+{ATTRIBUTES}/?>?|[^<]++"
    return array_join(
        transform(regexp_extract_all(markup, lit(token_pattern), 0), rename_in_token),
        "",
    )


def _escape_inline_tags(markup: Column) -> Column:
    """Prepend a copy of each element containing inline tags, with those tags wrapped in CDATA.

    The value is read from the copy, but the original must still be well-formed.
    """
    inner_tag_pattern = (
        rf"({_CDATA_SECTION}|{COMMENT})|(?!\A)(</?[^\s<>/!]++{ATTRIBUTES}/?>)(?!\z)"
    )

    def prepend_escaped_copy(token: Column) -> Column:
        escaped = regexp_replace(token, inner_tag_pattern, "$1<![CDATA[$2]]>")
        return when(token.rlike(rf"\A{_INLINE_TAG}"), concat(escaped, token)).otherwise(
            token
        )

    content_pattern = rf"[^<]++|{_CDATA_SECTION}|{COMMENT}|<(?!/?\1[\s/>])"
    same_tag_pattern = rf"<\1{ATTRIBUTES}(?:/>|>(?:{content_pattern})*+</\1\s*>)"
    element_pattern = rf"<({_ELEMENT}){ATTRIBUTES}(?:/>|>(?:{content_pattern}|{same_tag_pattern})*+</\1\s*>)"
    token_pattern = rf"{element_pattern}|{_CDATA_SECTION}|{COMMENT}|[^<]++|<"
    return array_join(
        transform(
            regexp_extract_all(markup, lit(token_pattern), 0), prepend_escaped_copy
        ),
        "",
    )


def prepare_for_from_xml(markup: Column) -> Column:
    """Preprocess an entry to work around ``from_xml`` ignoring case and rewriting inline tags."""
    may_need_rewrite = markup.rlike(f"(?=<)(?:{_MISCASED_MARKUP}|{_MAYBE_INLINE})")
    return when(
        may_need_rewrite, _rename_case_variants(_escape_inline_tags(markup))
    ).otherwise(markup)


def _get_element_names(lenient: bool) -> tuple[str, ...]:
    return ELEMENTS + FALLBACK_ELEMENTS if lenient else ELEMENTS


def parse_entry(markup: Column, atom: bool, lenient: bool = False) -> Column:
    """Parse an entry into a struct with one array per element.

    ``_corrupt_record`` is set if the entry is malformed.
    """
    field_types = ATOM_ATTRIBUTES if atom else RSS_ATTRIBUTES
    fields = (
        f"`{name}` array<{field_types.get(name, 'string')}>"
        for name in _get_element_names(lenient)
    )
    schema = f"{', '.join(fields)}, _corrupt_record string"
    return from_xml(
        prepare_for_from_xml(markup), schema, {"ignoreSurroundingSpaces": "false"}
    )


def _escape_xml_text(text: Column) -> Column:
    """Escape bare ``&``, ``<`` and ``>`` characters for XML while preserving entities."""
    entity_pairs = ", ".join(
        f"'&{name};', '&#{codepoint};'" for name, codepoint in name2codepoint.items()
    )
    replacements = expr(f"map('&', '&amp;', '<', '&lt;', '>', '&gt;', {entity_pairs})")
    token_pattern = rf"(?s){CDATA}|&(?:#\d+|#x\p{{XDigit}}+|apos|{'|'.join(name2codepoint)});|[^&<>]+|."
    tokens = regexp_extract_all(text, lit(token_pattern), 0)
    return array_join(
        transform(
            tokens, lambda text: coalesce(try_element_at(replacements, text), text)
        ),
        "",
    )


def repair_entry(markup: Column, lenient: bool = False) -> Column:
    """Rebuild a malformed entry from its recoverable elements.

    Element content is treated as text, including unclosed HTML tags. An element without an end tag
    extends to the next tag. Control characters, which are invalid in XML, are dropped.
    """
    cleaned = regexp_replace(markup, _CONTROL_CHARACTER, "")
    element_pattern = (
        rf"<({'|'.join(_get_element_names(lenient))})({ATTRIBUTES})(?:/>|>("
        rf"(?:[^<]++|{CDATA}|<(?!/?\1[\s/>]))*+(?=</\1\s*>)|(?:[^<]++|{CDATA})*+"
        r")(?:</\1\s*>)?)"
    )

    def rebuild_element(element: Column) -> Column:
        name, attributes, text = (
            regexp_extract(element, element_pattern, group) for group in (1, 2, 3)
        )
        quoted_attributes = regexp_replace(
            attributes, r"""(\s[\w:-]+=)([^\s"']+)(?=\s|\z)""", '$1"$2"'
        )
        cleaned_text = regexp_replace(text, rf"({CDATA})|<!\[CDATA\[", "$1")
        escaped_parts = transform(
            array(quoted_attributes, cleaned_text), _escape_xml_text
        )
        return format_string("<%1$s%2$s</%1$s>", name, array_join(escaped_parts, ">"))

    children = transform(
        regexp_extract_all(cleaned, lit(element_pattern), 0), rebuild_element
    )
    tag = regexp_extract(markup, r"\A<(\w+)", 1)
    return format_string("<%1$s>%2$s</%1$s>", tag, array_join(children, ""))
