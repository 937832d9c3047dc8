"""Extract a page's main content by scoring its DOM tree.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors with a
weight that decays at each level. Ancestor scores are discounted by link density. The highest-scoring
element is selected, along with any siblings that also look like article content.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame

from spend_ledger.llm.batches import apply_to_texts
from spend_ledger.llm.html.markup import TEXT_TAGS, Role
from spend_ledger.llm.html.tree import Element, Page, Paragraph

# Fraction of a paragraph's score added to its container, that container's parent, and so on.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_ROLE_FACTORS = {Role.ARTICLE: 4, Role.CONTENT: 1.5}
_UNLIKELY_CONTENT_ROLES = (Role.HEADER, Role.SUSPECT, Role.SIDELINE)
_FULL_PARAGRAPH_CHARS = 25
# A sibling container needs this fraction of the top candidate's score, and at least the score of one long paragraph.
_SIBLING_SHARE, _SIBLING_POINTS = 0.25, 5
_MAX_LINK_DENSITY = 0.5
_LINK_LIST_TAGS = ("div", "section", "ul", "ol", "table")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column with the article extracted from the full page in `html`. Requires no shuffle.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are
    removed. Character references are decoded, and words and blocks are joined by single spaces in document
    order. Malformed markup is parsed on a best-effort basis. A null or empty page, or one without an article,
    yields an empty string, and ties between containers go to the first. Rows are processed independently, so
    duplicate rows give identical results. An existing `text` column is overwritten; other columns pass through.
    """
    return pages.withColumn(
        "text",
        apply_to_texts(pages.sparkSession, _extract_main_texts, "html", "string"),
    )


def main_text(html: str) -> str:
    """Extract the article text from a single page."""
    page = Page(html)
    boilerplate = _find_boilerplate_elements(page)
    paragraphs = [
        paragraph for paragraph in page.paragraphs if paragraph.owner not in boilerplate
    ]
    article_elements = _ScoredTree(page.elements, paragraphs).article()
    return " ".join(
        paragraph.text
        for paragraph in paragraphs
        if paragraph.owner in article_elements
    )


def _extract_main_texts(pages: pa.Array) -> pa.Array:
    return pa.array(map(main_text, pages.to_pylist()), pa.string())


class _ScoredTree:
    """Container scores, plus the character count, link character count and maximum score of each subtree."""

    def __init__(self, elements: list[Element], paragraphs: list[Paragraph]):
        self.elements = elements
        self.chars = _subtree_totals(
            elements,
            ((paragraph.owner, len(paragraph.text)) for paragraph in paragraphs),
        )
        self.link_chars = _subtree_totals(
            elements,
            ((paragraph.owner, paragraph.link_chars) for paragraph in paragraphs),
        )

        containers, raw_scores = {}, defaultdict(float)
        for element in elements:
            containers[element] = (
                containers[element.parent] if element.tag in TEXT_TAGS else element
            )
        for paragraph in paragraphs:
            ancestor, score = containers[paragraph.owner], _score_paragraph(
                paragraph.text
            )
            for weight in _ANCESTOR_WEIGHTS:
                raw_scores[ancestor] += weight * score
                if not (ancestor := ancestor.parent):
                    break
        self.scores = {
            element: score
            * _ROLE_FACTORS.get(element.role, 1)
            * (1 - self.link_density(element))
            for element, score in raw_scores.items()
        }
        self.peaks = defaultdict(float, self.scores)
        for element in reversed(elements):
            self.peaks[element.parent] = max(
                self.peaks[element.parent], self.peaks[element]
            )

    def link_density(self, element: Element) -> float:
        return self.link_chars[element] / (self.chars[element] or 1)

    def article(self) -> set[Element]:
        """Return the elements whose direct text is part of the article."""
        best = max(self.scores, key=self.scores.get, default=None)
        if (
            best is None
            or self.link_density(best) > _MAX_LINK_DENSITY
            and self.scores[best] < 1
        ):
            return set()
        roots, selected = self._with_siblings(best), set()
        for element in self.elements:
            is_link_list = (
                element.tag in _LINK_LIST_TAGS
                and self.link_density(element) > _MAX_LINK_DENSITY
            )
            if element in roots or element.parent in selected and not is_link_list:
                selected.add(element)
        return selected

    def _with_siblings(self, best: Element) -> set[Element]:
        """Return the content roots: `best`, expanded to its enclosing `<article>` if any, plus related siblings."""
        article = best
        while article and article.tag != "article":
            article = article.parent
        root = article or best
        while root.parent and self.chars[root.parent] == self.chars[root]:
            root = root.parent

        def should_include(sibling: Element) -> bool:
            if self.link_density(sibling) > _MAX_LINK_DENSITY / 2:
                return sibling.tag == "h1"
            same_style = (sibling.tag, sibling.style_class) == (
                root.tag,
                root.style_class,
            )
            has_high_score = self.peaks[sibling] >= max(
                _SIBLING_SHARE * self.peaks[root], _SIBLING_POINTS
            )
            if article:
                return sibling.tag == "h1" or same_style and has_high_score
            if (
                sibling.tag in (*TEXT_TAGS, "header")
                or same_style
                and (root.style_class or root.tag == "section")
            ):
                return True
            # If the root is explicitly marked as content, the sibling or their parent must be marked too.
            return has_high_score and (
                root.role is not Role.CONTENT
                or Role.CONTENT in (sibling.role, root.parent.role)
            )

        siblings = (
            el for el in self.elements if el.parent is root.parent and el is not root
        )
        return {root, *filter(should_include, siblings)}


def _score_paragraph(text: str) -> float:
    commas = text.count(",") + text.count("，") + text.count("、")
    return (1 + commas + min(len(text) / 100, 3)) * min(
        len(text) / _FULL_PARAGRAPH_CHARS, 1
    )


def _subtree_totals(
    elements: list[Element], values: Iterable[tuple[Element, float]]
) -> Counter:
    """Sum `values` over each element's subtree, including the element itself."""
    totals = Counter(dict.fromkeys(elements, 0))
    for element, value in values:
        totals[element] += value
    for element in reversed(elements[1:]):
        totals[element.parent] += totals[element]
    return totals


def _subtree_counts(page: Page, elements: Iterable[Element]) -> Counter:
    """Count how many of `elements` are in each subtree of the page."""
    return _subtree_totals(page.elements, ((el, 1) for el in elements))


def _is_article(element: Element) -> bool:
    return element.role is Role.ARTICLE or element.tag in ("article", "main")


def _find_boilerplate_elements(page: Page) -> set[Element]:
    """Return the elements marked as boilerplate and all their descendants."""
    wrappers = _find_article_wrappers(page)
    boilerplate = set()
    in_article = set()
    for element in page.elements:
        if _is_article(element) or element.parent in in_article:
            in_article.add(element)
        if (
            element.parent in boilerplate
            or element.role is Role.FURNITURE
            or (
                element.role in (Role.SUSPECT, Role.SIDELINE)
                and element not in wrappers
            )
            or (
                element.role is Role.HEADER
                and element not in wrappers
                and element not in in_article
            )
        ):
            boilerplate.add(element)
    return boilerplate


def _find_article_wrappers(page: Page) -> set[Element]:
    """Find elements that look like boilerplate but wrap the article, such as a form around the whole page.

    A wrapper contains most of the page's non-link text, plus either the only article with an `<h1>` or all
    elements marked as content. If none are marked, it needs several paragraphs and must be a form or contain an `<h1>`.
    """
    prose_chars = _subtree_totals(
        page.elements, ((p.owner, len(p.text) - p.link_chars) for p in page.paragraphs)
    )
    root = page.elements[0]
    unlikely_content = (
        el for el in page.elements if el.role in _UNLIKELY_CONTENT_ROLES
    )
    if not (
        candidates := [
            el for el in unlikely_content if 2 * prose_chars[el] > prose_chars[root]
        ]
    ):
        return set()

    article_counts = _subtree_counts(page, _find_articles_with_heading(page))
    wrappers = {
        el for el in candidates if article_counts[el] == article_counts[root] == 1
    }
    if not (suspects := [el for el in candidates if el.role is not Role.SIDELINE]):
        return wrappers

    markers = (el for el in page.elements if el.role in (Role.ARTICLE, Role.CONTENT))
    marker_counts = _subtree_counts(
        page,
        (
            el
            for el in markers
            if prose_chars[el] <= prose_chars[suspects[0]] or el.role is Role.ARTICLE
        ),
    )
    if marker_counts[root]:
        return wrappers | {
            el for el in suspects if marker_counts[el] == marker_counts[root]
        }
    p_counts, h1_counts = (
        _subtree_counts(page, (el for el in page.elements if el.tag == tag))
        for tag in ("p", "h1")
    )
    return wrappers | {
        el
        for el in suspects
        if p_counts[el] > 2 and (el.tag == "form" or h1_counts[el])
    }


def _find_articles_with_heading(page: Page) -> set[Element]:
    """Return the nearest enclosing article of each `<h1>` that has one."""
    nearest_article = {None: None}
    for element in page.elements:
        nearest_article[element] = (
            element if _is_article(element) else nearest_article[element.parent]
        )
    return {nearest_article[el] for el in page.elements if el.tag == "h1"} - {None}
