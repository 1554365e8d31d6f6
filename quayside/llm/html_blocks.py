"""Extract text blocks from an HTML page, using its markup to remove boilerplate."""

from __future__ import annotations

import re
from collections import Counter
from enum import IntEnum
from html import unescape
from typing import NamedTuple

# Matches comments, raw text elements, tags and declarations, any of which may be truncated.
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|textarea|iframe|noembed|noframes)(?=[\s/>])
            (?:[^<>]*+(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))
        |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        |[!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Block-level elements, void elements, and elements implicitly closed by a sibling.
_BLOCK_ELEMENTS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SIBLING_CLOSED_ELEMENTS = frozenset("a dd dt li option td th tr".split())

# Elements, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_ELEMENTS = frozenset(
    """aside audio button canvas dialog footer label menu nav noscript object select svg template
    video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus foot footer gdpr masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo related replies share sharing side sidebar signup social
    sponsor sponsored subscribe topbar widget""".split()
)
# Class/id keywords that indicate main content, and modifiers that cause a name to be ignored.
_CONTENT_KEYWORDS = frozenset("article content entry main post story".split())
_MODIFIER_KEYWORDS = frozenset("category has no tag with without".split())


class Zone(IntEnum):
    """Page region types, ordered by how strongly the markup indicates main content."""

    HIDDEN = 0
    SIDE = 1
    FORM = 2
    PLAIN = 3
    HINTED = 4
    MAIN = 5
    ARTICLE = 6


class Block(NamedTuple):
    text: str
    zone: Zone
    is_links: bool


def main_blocks(html: str) -> tuple[list[str], bool]:
    """Return candidate main-content blocks in page order, and whether they are in an article.

    Blocks come from the highest-ranked zone that has text. A class/id hint is trusted only if it
    covers at least a third of the text. Outside articles, blocks that are mostly links are dropped
    as navigation.
    """
    blocks = [
        block
        for block in _parse_blocks(html)
        if block.zone == Zone.ARTICLE or not block.is_links
    ]
    zone = max((block.zone for block in blocks), default=Zone.PLAIN)
    texts = [block.text for block in blocks if block.zone == zone]
    if zone == Zone.HINTED and 3 * sum(map(len, texts)) < sum(
        len(block.text) for block in blocks
    ):
        texts = [block.text for block in blocks]
    return texts, zone == Zone.ARTICLE


class _OpenElementStack:
    """Stack of the currently open elements and their zones."""

    def __init__(self):
        self.names: list[str] = [""]
        self.zones: list[Zone] = [Zone.PLAIN]
        self.counts: Counter[str] = Counter()

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_ELEMENTS:
            self.close("p")
        if tag in _SIBLING_CLOSED_ELEMENTS and self.names[-1] == tag:
            self.close(tag)
        if tag not in _VOID_ELEMENTS and not (
            attributes == "/" or attributes.endswith((" /", '"/', "'/"))
        ):
            self.names.append(tag)
            self.zones.append(_classify_zone(tag, attributes, self.zones[-1]))
            self.counts[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, and its unclosed descendants."""
        remaining = self.counts[tag] - 1
        while self.counts[tag] > max(remaining, 0):
            self.zones.pop()
            self.counts[self.names.pop()] -= 1


def _parse_blocks(html: str) -> list[Block]:
    blocks = []
    pending = []
    link_chars = 0
    after_break = False
    elements = _OpenElementStack()
    parts = [*_MARKUP_PATTERN.split(html.removeprefix("﻿")), None, "/", "body", ""]
    for text, slash, tag, attributes in zip(
        *(parts[n::5] for n in (0, 2, 3, 4)), strict=True
    ):
        if (
            text
            and elements.zones[-1] >= Zone.PLAIN
            and (pending or not text.isspace())
        ):
            if not pending:
                zone = elements.zones[-1]
            pending.append(_decode_entities(text))
            link_chars += len(text.strip()) if elements.counts["a"] else 0
            after_break = after_break and text.isspace()
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br" and not after_break:
            # A single <br> is treated as whitespace; two in a row end the block.
            pending += " " if pending else ""
            after_break = True
        elif pending and (tag in _BLOCK_ELEMENTS or tag == "br"):
            if block_text := " ".join("".join(pending).split()):
                blocks.append(Block(block_text, zone, 2 * link_chars > len(block_text)))
            pending, link_chars = [], 0
        if slash:
            elements.close(tag)
        else:
            elements.open(tag, attributes)
    return blocks


def _decode_entities(text: str) -> str:
    # Truncate numeric references to avoid Python's int digit limit. Long ones are out of range anyway.
    return unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text)) if "&" in text else text


def _classify_zone(tag: str, attribute_text: str, parent_zone: Zone) -> Zone:
    role, keywords = "", set()
    if attribute_text:
        matches = _ATTRIBUTE_PATTERN.findall(attribute_text)
        attributes = {key.lower(): "".join(values) for key, *values in matches}
        is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
        if is_hidden or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")):
            return Zone.HIDDEN
        is_article_body = attributes.get("itemprop") == "articleBody"
        role = "article" if is_article_body else attributes.get("role", "").lower()
        for (
            class_or_id
        ) in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
            parts = {part.lower() for part in _NAME_PART_PATTERN.findall(class_or_id)}
            if tag not in ("html", "body") and parts.isdisjoint(_MODIFIER_KEYWORDS):
                keywords |= parts

    if parent_zone == Zone.HIDDEN:
        return parent_zone
    if "main" in (tag, role):
        return max(parent_zone, Zone.MAIN)
    is_page_header = parent_zone < Zone.ARTICLE and (
        tag == "header" or "header" in keywords
    )
    if (
        tag in _BOILERPLATE_ELEMENTS
        or role in _BOILERPLATE_ROLES
        or keywords & _BOILERPLATE_KEYWORDS
    ):
        return Zone.SIDE
    if parent_zone == Zone.SIDE or (
        is_page_header and not keywords & _CONTENT_KEYWORDS - {"main"}
    ):
        return Zone.SIDE
    if tag == "form":
        return Zone.FORM
    if "article" in (tag, role):
        return Zone.ARTICLE
    is_hinted = (
        tag in _BLOCK_ELEMENTS
        and parent_zone <= Zone.PLAIN
        and keywords & _CONTENT_KEYWORDS
    )
    return Zone.HINTED if is_hinted else parent_zone
