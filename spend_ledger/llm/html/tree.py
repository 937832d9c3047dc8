"""A lenient HTML parser that keeps only what extraction needs: the block hierarchy and its text in document order."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

from spend_ledger.llm.html.markup import (
    BLOCK_TAGS,
    HEADINGS,
    RAW_TEXT_TAGS,
    VOID_TAGS,
    Role,
    get_class_attribute,
    classify_element,
)

# Matches a comment, declaration or tag. An unterminated one extends to the end of the page, as in a browser.
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?)""",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
# Python rejects integer strings with thousands of digits, and no valid code point has ten or more digits.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#0*+[0-9]{10,};?|(?<=&#)0+(?=[0-9])")
# Maps a start tag to the open tags it implicitly closes and the scope boundaries that stop the search for them.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr"}, {"table"}),
}


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element, or an inline element marked as non-content."""

    tag: str
    role: Role
    style_class: str
    parent: "Element | None"


@dataclass(slots=True)
class Paragraph:
    """A run of text between block boundaries, with its link character count."""

    owner: Element
    text: str
    link_chars: int


class Page:
    """A parsed page, with `elements` ordered parents first and `paragraphs` in document order."""

    def __init__(self, html: str):
        self.elements = [Element("body", Role.PLAIN, "", None)]
        self.paragraphs: list[Paragraph] = []
        self._open: list[tuple[str, Element]] = [("", self.elements[0])]
        self._open_counts = Counter()
        self._pieces: list[str] = []
        self._owner = self.elements[0]
        self._link_chars = 0
        self._in_link = False

        position = 0
        while match := _MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : match.start()])
            position = match.end()
            closing_slash, tag, attributes = match.groups()
            if not tag:
                continue
            tag = tag.lower()
            if closing_slash:
                self._close(tag)
            elif tag not in RAW_TEXT_TAGS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
        self._add_text(html[position:])
        self._end_paragraph()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self._add_text(" ")
            return
        if tag in BLOCK_TAGS:
            self._close("p")
            self._close_implied(tag)
        elif attributes.endswith(("'/", '"/', " /")) or attributes == "/":
            return
        if tag == "a":
            self._close("a")
            self._in_link = "href" in attributes.lower()
        element = self._open[-1][1]
        in_code = self._open_counts["pre"] + self._open_counts["code"] > 0
        role, style_class = _get_role_and_class(tag, attributes, in_code)
        if tag in BLOCK_TAGS or role in (Role.FURNITURE, Role.SIDELINE, Role.SUSPECT):
            element = Element(tag, role, style_class, element)
            self.elements.append(element)
        self._open.append((tag, element))
        self._open_counts[tag] += 1

    def _close_implied(self, tag: str) -> None:
        tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(self._open_counts[name] for name in tags_to_close):
            nearest = next(
                name
                for name, _ in reversed(self._open)
                if name in tags_to_close or name in scope_tags
            )
            if nearest in tags_to_close:
                self._close(nearest)
        elif (tag == "p" or tag in HEADINGS) and self._open[-1][0] in HEADINGS:
            self._close(self._open[-1][0])

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` and its unclosed descendants. An unmatched end tag closes no elements."""
        if tag in BLOCK_TAGS:
            self._end_paragraph()
        open_count = self._open_counts[tag]
        while open_count and self._open_counts[tag] == open_count:
            self._open_counts[self._open.pop()[0]] -= 1

    def _add_text(self, text: str) -> None:
        # The only inline elements in the tree are boilerplate (buttons, icons, adverts), so skip their text.
        if text and self._open[-1][1].tag in BLOCK_TAGS:
            if "&#" in text:
                text = _OVERSIZED_CHARREF_PATTERN.sub(
                    lambda match: "\ufffd" if match[0][0] == "&" else "", text
                )
            self._pieces.append(text := unescape(text))
            self._owner = self._open[-1][1]
            if self._in_link and self._open_counts["a"]:
                self._link_chars += len(text.strip())

    def _end_paragraph(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.paragraphs.append(
                    Paragraph(self._owner, text, min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0


@lru_cache(maxsize=1024)
def _get_role_and_class(tag: str, attributes: str, in_code: bool) -> tuple[Role, str]:
    return classify_element(tag, attributes, in_code), get_class_attribute(attributes)
