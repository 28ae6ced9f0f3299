"""Split a feed into entries, tolerating arbitrary nesting and malformed surrounding markup.

A regex tokenizes the document without backtracking over earlier tokens. A regular entry is a single
token. When entries are nested or missing a tag, their start and end tags become separate tokens
and are paired by nesting depth.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

ENTRY_TAGS = ("item", "entry")

_ENTRY_TAG_PATTERN = "|".join(ENTRY_TAGS)
_OPENING = r"!\[CDATA\["
_START = rf"(?:{_ENTRY_TAG_PATTERN})[\s/>]"
_END = rf"/(?:{_ENTRY_TAG_PATTERN})\s*>"


def _cdata_until(tag: str) -> str:
    """Build a regex matching CDATA content up to ``]]>`` or ``tag``, whichever comes first."""
    return rf"(?:[^<\]]++|\](?!\]>)|<(?!{tag}))*+"


ATTRIBUTES = r"""(?:\s(?:"[^"<]*+"|'[^'<]*+'|[^<>/]|/(?!>))*+)?"""
# Match a CDATA section or comment only if it is closed before another one opens.
CDATA = rf"<{_OPENING}{_cdata_until(_OPENING)}\]\]>"
COMMENT = r"<!--(?:[^<-]++|-(?!->)|<(?!!--))*+-->"

# A CDATA section ends at its first "]]>", regardless of content. However, if it runs past its
# entry's end tag and reaches a CDATA section in another entry, that "]]>" belongs to the later
# section and the first is treated as unterminated.
_VALID_CDATA_TAIL = rf"{_cdata_until(_START)}{_cdata_until(_OPENING)}\]\]>"
_MALFORMED_CDATA_TAIL = (
    rf"{_cdata_until(f'{_END}|{_OPENING}')}<{_OPENING}{_cdata_until(_END)}"
)
_INNER_CDATA = (
    rf"<{_OPENING}(?:{_cdata_until(_END)}{_VALID_CDATA_TAIL}|{_MALFORMED_CDATA_TAIL})?+"
)
_OUTER_CDATA = rf"<{_OPENING}(?>{_VALID_CDATA_TAIL}|{_cdata_until(_START)})"
_CONTENT = rf"(?:[^<]++|{_INNER_CDATA}|{COMMENT}|<(?!/?{_START}))*+"
_CONTENT_UNTIL_SAME_TAG = rf"(?:[^<]++|{CDATA}|{COMMENT}|<(?!/?\1[\s/>]|{_OPENING}))*+"
_ENTRY = rf"<({_ENTRY_TAG_PATTERN}){ATTRIBUTES}(?:/>|>{_CONTENT}(?:{_CONTENT_UNTIL_SAME_TAG}</\1\s*>)?)"
_TOKEN_PATTERN = rf"{_ENTRY}|<{_END}|{COMMENT}|{_OUTER_CDATA}|[^<]++|<"
_COMPLETE_ENTRY = rf"\A<(?:{_ENTRY_TAG_PATTERN}){ATTRIBUTES}/>|<{_END}\z"


def _raw_sql_literal(pattern: str) -> str:
    """Quote a regex as a raw SQL string literal."""
    return "r'" + pattern.replace("'", r"\x27") + "'"


def _let(value: str, name: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _with_depth(tags: str) -> str:
    """Build SQL that adds the nesting depth to each tag struct (``place``, ``closes``).

    If the k-th start tag is at index i, it is preceded by k start tags and i - k end tags. This
    avoids a running total, which a SQL expression could only build by copying all prior results.
    """

    def build_depth_sql(predicate: str, depth: str) -> str:
        tag_struct = (
            f"named_struct('depth', {depth}, 'place', t.place, 'closes', t.closes)"
        )
        return f"transform(filter(numbered, t -> {predicate}), (t, k) -> {tag_struct})"

    index_lambda = (
        "(t, i) -> named_struct('i', i, 'place', t.place, 'closes', t.closes)"
    )
    all_tags = f"concat({build_depth_sql('NOT t.closes', '2 * k - t.i')}, {build_depth_sql('t.closes', 't.i - 2 * k - 1')})"
    return _let(f"transform(sort_array({tags}), {index_lambda})", "numbered", all_tags)


def _filter_tags(tags: str, predicate: str) -> str:
    """Build SQL that filters tags by a predicate.

    The predicate can reference tag ``t`` and its index ``i`` in the depth-sorted ``ordered`` array.
    """
    filtered = f"filter(ordered, (t, i) -> {predicate})"
    without_depth = f"transform({filtered}, t -> named_struct('place', t.place, 'closes', t.closes))"
    return _let(f"sort_array({_with_depth(tags)})", "ordered", without_depth)


def _find_tags(name: str) -> str:
    """Build SQL that finds the start and end tags for ``name``. A complete entry token has both."""
    start, end = (
        f"named_struct('place', i, 'closes', {is_closing})"
        for is_closing in ("false", "true")
    )
    token_tags = f"""CASE WHEN startswith(piece, '</{name}') THEN array({end})
                   WHEN NOT startswith(piece, '<{name}') THEN array()
                   WHEN piece RLIKE {_raw_sql_literal(_COMPLETE_ENTRY)} THEN array({start}, {end})
                   ELSE array({start}) END"""
    return f"flatten(transform(pieces, (piece, i) -> {token_tags}))"


def _extract_outermost_elements() -> str:
    """Build SQL that extracts the text of the outermost elements with both start and end tags."""
    # Start and end tags alternate at any given depth.
    has_matching_tag = "t.depth = get(ordered, if(t.closes, i - 1, i + 1)).depth"
    paired_tags = ", ".join(
        _filter_tags(_find_tags(name), has_matching_tag) for name in ENTRY_TAGS
    )
    bounds = _filter_tags(f"concat({paired_tags})", "t.depth = 0")
    text = "array_join(transform(sequence(t.place, bounds[2 * k + 1].place), i -> pieces[i]), '')"
    return _let(
        bounds,
        "bounds",
        f"transform(filter(bounds, t -> NOT t.closes), (t, k) -> {text})",
    )


def split_entries(body_col: str) -> Column:
    """Extract the markup of each complete ``item`` or ``entry`` in a column, in document order."""
    has_end_tag = " OR ".join(f"endswith(piece, '</{name}>')" for name in ENTRY_TAGS)
    has_start_tag = " OR ".join(f"startswith(piece, '<{name}')" for name in ENTRY_TAGS)
    # Nearly all documents have no standalone end tag, so tag pairing can be skipped.
    flat_entries = f"filter(pieces, piece -> ({has_start_tag}) AND ({has_end_tag} OR piece RLIKE {_raw_sql_literal(_COMPLETE_ENTRY)}))"
    entries = f"if(exists(pieces, piece -> startswith(piece, '</')), {_extract_outermost_elements()}, {flat_entries})"
    return expr(
        _let(
            f"regexp_extract_all({body_col}, {_raw_sql_literal(_TOKEN_PATTERN)}, 0)",
            "pieces",
            entries,
        )
    )
