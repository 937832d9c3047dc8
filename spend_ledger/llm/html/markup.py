"""Classify an HTML element's role on the page from its tag and attributes."""

import re
from enum import Enum, auto


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


HEADINGS = _name_set("h1 h2 h3 h4 h5 h6")
# Block-level tags that structure text, as opposed to layout containers.
TEXT_TAGS = HEADINGS | _name_set(
    "p pre blockquote address figure figcaption ul ol li dl dt dd caption summary"
)
BLOCK_TAGS = TEXT_TAGS | _name_set(
    "body main article section div center hgroup details table thead tbody tfoot tr td th "
    "header footer nav menu aside form fieldset dialog"
)
# html, head and body are treated as void tags, so a missing or misplaced one has no effect.
VOID_TAGS = _name_set(
    "html head body area base br col embed hr img input link meta param source track wbr"
)
RAW_TEXT_TAGS = _name_set("script style title textarea noscript noframes iframe")

_BOILERPLATE_TAGS = _name_set(
    "footer nav menu aside dialog button select label svg template object audio video canvas"
)
_BOILERPLATE_ROLES = _name_set(
    "navigation menu menubar banner contentinfo complementary search dialog alertdialog alert"
)
# Class and id keywords that indicate secondary content, likely boilerplate and likely main content.
_SECONDARY_CONTENT_WORDS = _name_set(
    "comment comments commentlist disqus reply replies respond responses discussion cookie cookies consent gdpr "
    "related recommended recommendations trending popular newsletter breadcrumb breadcrumbs popup"
)
_SUSPECT_WORDS = _name_set(
    "ad ads adv advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner "
    "nav navbar navigation menu topbar toolbar masthead footer foot copyright legal disclaimer "
    "sidebar side aside rail widget widgets notice notification alert modal overlay "
    "share sharing social subscribe signup login search pager pagination skip teaser"
)
_HEADER_WORDS = _name_set("header head hdr")
_ARTICLE_WORDS = _name_set("article entry post story")
_CONTENT_WORDS = _ARTICLE_WORDS | _name_set("content main")

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Modifier classes such as "has-sidebar" and "tag-social" describe an element's contents or topic, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S+"
)
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class Role(Enum):
    """An element's role. `SUSPECT` is boilerplate unless it wraps the article; `HEADER` is also kept inside one.

    `SIDELINE` content, such as reader comments, can outscore the article, so it needs stronger evidence to be a wrapper.
    """

    PLAIN = auto()
    ARTICLE = auto()
    CONTENT = auto()
    HEADER = auto()
    SUSPECT = auto()
    SIDELINE = auto()
    FURNITURE = auto()


def classify_element(tag: str, attributes: str, in_code: bool) -> Role:
    """Return an element's role based on its tag, its raw attribute string and whether it is inside a code block."""
    attrs = _parse_attributes(attributes)
    aria_role = attrs.get("role", "").lower()
    class_and_id = _MODIFIER_CLASS_PATTERN.sub(
        "", f"{attrs.get('class', '')} {attrs.get('id', '')}"
    )
    words = {word.lower() for word in _WORD_PATTERN.findall(class_and_id)}
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    if is_hidden or tag in _BOILERPLATE_TAGS or aria_role in _BOILERPLATE_ROLES:
        return Role.FURNITURE
    # A heading's id is usually a slug of its text, and in code a class such as "comment" is syntax highlighting.
    if tag in HEADINGS or (in_code and tag not in BLOCK_TAGS):
        return Role.PLAIN
    if words & _SECONDARY_CONTENT_WORDS:
        return Role.SIDELINE
    if "article" in (tag, aria_role) or attrs.get("itemprop") == "articleBody":
        return Role.ARTICLE
    if "main" in (tag, aria_role):
        return Role.CONTENT
    if tag == "form" or words & _SUSPECT_WORDS:
        return Role.SUSPECT
    if (tag == "header" or words & _HEADER_WORDS) and not words & _ARTICLE_WORDS:
        return Role.HEADER
    return Role.CONTENT if words & _CONTENT_WORDS else Role.PLAIN


def get_class_attribute(attributes: str) -> str:
    """Return the value of the `class` attribute, or an empty string if it is missing."""
    return _parse_attributes(attributes).get("class", "")


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
