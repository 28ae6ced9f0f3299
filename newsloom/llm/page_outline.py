"""Parse a web page, even with malformed HTML, into an element tree and text blocks in linear time."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Branch roles inferred from the markup. FURNITURE marks boilerplate.
UNMARKED, ARTICLE, MAIN, FURNITURE = range(4)

# HTML tags grouped by structural role. A paragraph without a class does not get its own branch.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | frozenset(
    "p li dt dd pre blockquote figcaption caption summary".split()
)
TABLE_PARTS = frozenset("thead tbody tfoot tr td th".split())
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog search".split())
CONTAINERS = frozenset(
    "div section article main ul ol dl table figure details fieldset address center hgroup".split()
)
BLOCKS = PARAGRAPHS | TABLE_PARTS | BOILERPLATE_TAGS | CONTAINERS
SKIPPED_TAGS = frozenset(
    "template svg canvas object audio video select button datalist".split()
)
RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe|noframes"
VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}
# ARIA roles and class or id keywords that indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar search
    header masthead banner footer contentinfo copyright sidebar aside complementary related
    recommended ad ads advert adverts advertisement advertising sponsor sponsored promo cookie
    cookies consent notice alert alertdialog dialog modal popup newsletter subscribe signup login
    share sharing social comment comments reply replies discussion""".split()
)

_TAG_END = (
    r"""(?:=\s*+"[^"<]*+"|=\s*+'[^'<]*+'|="[^"]{0,2000}+"(?=[\s/>])|[^>])*+(?:>|\Z)"""
)
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|({RAW_TEXT_TAGS})(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_TAG_END}))",
    re.DOTALL | re.IGNORECASE,
)
_NAMING_ATTRIBUTE = re.compile(
    r"""(?i)\s(class|id|role|itemprop)\s*=\s*("[^"]*+"|'[^']*+'|[^\s>]++)"""
)
_HIDDEN = re.compile(
    r"""(?i)(?:"[^"]*+"|'[^']*+'|[^"'])*?"""
    r"""\s(?:hidden[\s=/>]|style\s*=\s*["'][^"']*?display\s*:\s*none)"""
)
# A class such as "has-sidebar" or "tag-cookies" describes the page, not the element.
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NUMBER = re.compile(r"\d+")
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Branch:
    """An element that can be kept or removed as a whole. Parents come before their children."""

    parent: int
    tag: str
    label: str
    role: int = UNMARKED
    in_article: bool = False
    # Level of the highest heading directly in this branch (1 for h1), or 0 if there is none.
    heading: int = 0
    chars: int = 0
    linked_chars: int = 0
    # Labels of the child block elements, and the text nodes directly in this branch.
    style: list[str] = field(default_factory=list)
    runs: list[str] = field(default_factory=list)


class _OpenElement(NamedTuple):
    tag: str
    branch: int
    linked: bool
    unread: bool


def _classify_role(tag: str, naming_attrs: str, in_article: bool) -> int:
    words = (
        {tag, *map(str.lower, _WORD.findall(_MODIFIER_CLASS.sub("", naming_attrs)))}
        if naming_attrs
        else {tag}
    )
    if in_article or not words.isdisjoint(("article", "entry", "post", "story")):
        words.discard("header")
    if not (words.isdisjoint(BOILERPLATE_TAGS) and words.isdisjoint(BOILERPLATE_WORDS)):
        return FURNITURE
    if (
        tag == "article"
        or "articleBody" in naming_attrs
        or "role=article" in naming_attrs
    ):
        return ARTICLE
    return MAIN if tag == "main" or "role=main" in naming_attrs else UNMARKED


class Outline:
    """A parsed page: its ``branches``, and its text ``blocks`` in order with their branch indices.

    Tolerates missing and unmatched end tags. Skips scripts, styles, comments and hidden elements.
    """

    def __init__(self, html: str) -> None:
        self.branches = [Branch(-1, "body", "body")]
        self.blocks: list[tuple[int, str]] = []
        self._stack = [_OpenElement("", 0, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._line: list[str] = []
        leading_text, *parts = _MARKUP.split(html.removeprefix("\ufeff"))
        self._text(leading_text)
        for closing, tag, attributes, text in zip(*(parts[n::5] for n in range(1, 5))):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._text(text)
        self._end_block()

    def _text(self, text: str) -> None:
        _, branch_index, in_link, skip_text = self._stack[-1]
        if skip_text:
            return
        if "&" in text:
            text = unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
        self._line.append(text)
        if stripped := text.strip():
            branch = self.branches[branch_index]
            branch.runs.append(stripped)
            branch.chars += len(stripped)
            branch.linked_chars += in_link * len(stripped)

    def _end_block(self) -> None:
        if self._line:
            if text := " ".join("".join(self._line).split()):
                self.blocks.append((self._stack[-1].branch, text))
            self._line.clear()

    def _end(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        elif self._stack[-1].tag != tag and not self._stack[-1].unread:
            return
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            self._open_tags[self._stack.pop().tag] -= 1

    def _end_implied(self, tag: str) -> None:
        """Close open elements that cannot contain ``tag``, including any unclosed link inside them."""
        while True:
            open_tag = self._stack[-2 if self._stack[-1].tag == "a" else -1].tag
            if open_tag != "p" and open_tag not in IMPLIED_END_TAGS.get(tag, ()):
                return
            self._end(open_tag)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._end_block()
            return
        hidden = tag in SKIPPED_TAGS or (
            len(attributes) > 1 and bool(_HIDDEN.match(attributes))
        )
        if tag in BLOCKS:
            self._end_implied(tag)
        elif tag == "a":
            self._end(tag)
        elif not hidden or tag in VOID_TAGS or attributes.endswith("/>"):
            return
        _, branch_index, in_link, skip_text = self._stack[-1]
        if tag in BLOCKS and not (skip_text or hidden):
            self._end_block()
            branch_index = self._enter(branch_index, tag, attributes)
        in_link = in_link or (tag == "a" and "href" in attributes.lower())
        self._stack.append(
            _OpenElement(tag, branch_index, in_link, skip_text or hidden)
        )
        self._open_tags[tag] += 1

    def _enter(self, branch_index: int, tag: str, attributes: str) -> int:
        """Record a block element in its parent and return the index of the branch for its text."""
        parent = self.branches[branch_index]
        attr_pairs = sorted(_NAMING_ATTRIBUTE.findall(attributes))
        naming_attrs = " ".join(
            f"{name.lower()}={value.strip('\'"')}" for name, value in attr_pairs
        )
        label = f"{tag} {_NUMBER.sub('0', naming_attrs)}" if naming_attrs else tag
        role = _classify_role(tag, naming_attrs, parent.in_article)
        if parent.style[-1:] != [label]:
            parent.style.append(label)
        if role or tag not in PARAGRAPHS or (naming_attrs and tag not in HEADINGS):
            in_article = parent.in_article or role in (ARTICLE, MAIN)
            self.branches.append(Branch(branch_index, tag, label, role, in_article))
            branch_index = len(self.branches) - 1
        if tag in HEADINGS:
            branch = self.branches[branch_index]
            level = int(tag[1])
            branch.heading = min(branch.heading or level, level)
        return branch_index
