"""Extract a page's main content using the per-slot statistics of its wrapper (site template)."""

import math
from functools import cached_property
from itertools import takewhile

from ratehouse.llm.html_tokens import HEADING_TAGS, TEXT_TAG, Element
from ratehouse.llm.wrappers import Term, Wrapper, align

# Tags, and keywords in a class, id or role attribute, that indicate boilerplate.
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header label menu nav object search select "
    "video".split()
)
COMMENT_THREAD_WORDS = set(
    "comment comments discussion replies reply respond responses".split()
)
BOILERPLATE_WORDS = COMMENT_THREAD_WORDS | set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs byline complementary "
    "consent contentinfo cookie cookies copyright dialog disclaimer footer gdpr header masthead "
    "menu meta modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related share sharing sidebar signup social sponsor sponsored subscribe tags "
    "teaser toolbar topbar widget".split()
)
ARTICLE_WORDS = set("article body content entry main post story".split())
# Body text tags. An element with such children is the article itself, not an outer container.
PROSE_TAGS = {TEXT_TAG, "p", "blockquote", "pre", "ul", "ol", "dl", "h2", "h3"}
# A repeated record whose first line is shorter than this (e.g. an author name) is a thread post.
MAX_BYLINE_CHARS = 40


def extract_article_text(page: Element, wrapper: Term) -> str:
    """Return the article's text blocks in document order, separated by blank lines."""
    return "\n\n".join(block.text for block in _MatchedPage(page, wrapper).article())


class _MatchedPage:
    """A page aligned with a wrapper, with elements weighted by their slots' mean prose length."""

    def __init__(self, page: Element, wrapper: Term) -> None:
        self._page = page
        self._weight: dict[Element, float] = {}
        self._term: dict[Element, Term] = {}
        self._repeated: set[Element] = set()
        self._posts: set[Element] = set()
        self._titles: set[Element] = set()
        self._unknown = 0  # running count of elements with no matching wrapper term
        self._all_prose = self._weigh(page, wrapper)
        self._strip(page)

    def article(self) -> list[Element]:
        """Return the body's text blocks, prepending the nearest preceding title if it has none."""
        body, title_blocks = self._body(), []
        if not self._has_title(body):
            for element in takewhile(
                lambda element: element is not body, self._page.walk()
            ):
                if element in self._titles:
                    title_blocks = self._blocks(element)
        return title_blocks + self._blocks(body)

    @cached_property
    def _own_places(self) -> dict[Element, tuple[Term, int]]:
        """Map elements to their parent term and index in an unbounded wrapper of just this page."""
        wrapper = Wrapper(most_terms=math.inf)
        wrapper.absorb_page(self._page)
        positions = {}
        stack = [(self._page, wrapper.root)]
        while stack:
            element, term = stack.pop()
            for child, index in zip(element.children, align(term, element.children)):
                parent = term
                if index is None:
                    child_wrapper = Wrapper(most_terms=math.inf)
                    child_wrapper.absorb_page(
                        Element(element.tag, element.label, [child])
                    )
                    parent, index = child_wrapper.root, 0
                positions[child] = parent, index
                stack.append((child, parent.children[index]))
        return positions

    def _weigh(self, element: Element, term: Term) -> float:
        self._term[element] = term
        if element.tag == TEXT_TAG:
            is_mostly_links = 2 * term.link_chars > term.chars
            weight = 0 if term.is_fixed or is_mostly_links else term.chars / term.count
        else:
            weight = 0
            for child, index in zip(element.children, align(term, element.children)):
                self._unknown += index is None
                unmatched_before = self._unknown
                parent, index = (
                    self._own_places[child] if index is None else (term, index)
                )
                child_weight = self._weigh(child, parent.children[index])
                if child.tag in ("article", "div", "li"):
                    positions = [(parent, index)]
                    # With unmatched descendants, the term alone is not enough to detect a post.
                    if self._unknown > unmatched_before:
                        positions.append(self._own_places[child])
                    if any(parent_term.repeats(i) for parent_term, i in positions):
                        self._repeated.add(child)
                    if any(_is_post(parent_term, i) for parent_term, i in positions):
                        self._posts.add(child)
                # Down-weight posts, since a comment thread can be much longer than its article.
                weight += child_weight / 10 if child in self._posts else child_weight
        self._weight[element] = weight
        return weight

    def _strip(self, element: Element, in_article: bool = False) -> float:
        """Zero the weight of boilerplate, keeping the headings in the article's own header."""
        tag, *words = element.label.split(".")
        boilerplate_hints = BOILERPLATE_WORDS.intersection(
            words
        ) | BOILERPLATE_TAGS.intersection([tag])
        has_article_hint = (
            bool(ARTICLE_WORDS.intersection(words))
            and not boilerplate_hints & COMMENT_THREAD_WORDS
        )
        if boilerplate_hints == {"header"} and (
            in_article or has_article_hint or self._has_own_title(element)
        ):
            for child in element.children:
                if not any(node.tag in HEADING_TAGS for node in child.walk()):
                    self._weight[child] = 0
        elif boilerplate_hints or element in self._posts:
            has_large_prose_share = 3 * self._weight[element] > self._all_prose
            is_main_container = any(
                node.tag in ("main", "h1") for node in element.walk()
            )
            if not (has_large_prose_share and (is_main_container or has_article_hint)):
                self._weight[element] = 0
        if self._weight[element] and tag != TEXT_TAG:
            in_article |= tag in ("article", "main")
            self._weight[element] = sum(
                self._strip(c, in_article) for c in element.children
            )
            if tag == "h1":
                self._titles.add(element)
        return self._weight[element]

    def _body(self) -> Element:
        """Return the element that contains the article body.

        Prefer a titled or large ``<article>`` element. Otherwise, descend into the highest-scoring
        child until the weight is no longer concentrated in a single container.
        """
        weights, body = self._weight, self._page
        articles = [
            element for element in self._weighty(body) if element.tag == "article"
        ]
        titled_articles = [element for element in articles if self._has_title(element)]
        large_articles = [
            e
            for e in articles
            if e not in self._repeated and 3 * weights[e] >= weights[body]
        ]
        if titled_articles or large_articles:
            return max(titled_articles or large_articles, key=weights.get)
        while candidates := [child for child in body.children if weights[child]]:
            best_child = max(candidates, key=self._claim)
            term = self._term[best_child]
            is_repeated = sum(self._term[c] is term for c in candidates) > 1
            prose_weight = sum(
                weights[candidate]
                for candidate in candidates
                if candidate.tag in PROSE_TAGS
            )
            is_dispersed = (
                10 * prose_weight > weights[body]
                or 2 * weights[best_child] < weights[body]
            )
            if is_repeated or best_child.tag in PROSE_TAGS | HEADING_TAGS:
                break
            if is_dispersed and not self._has_title(best_child):
                break
            body = best_child
        return body

    def _claim(self, element: Element) -> float:
        """Score a candidate body element by its weight, tripled if it contains a title."""
        return self._weight[element] * (3 if self._has_title(element) else 1)

    def _has_title(self, element: Element) -> bool:
        return not self._titles.isdisjoint(element.walk())

    def _has_own_title(self, element: Element) -> bool:
        """Return whether the element contains a title that varies across the site's pages."""
        titles = (node for node in element.walk() if node.tag == "h1")
        slots = (self._term[text] for title in titles for text in title.children)
        return any(len(slot.texts) > 1 for slot in slots)

    def _weighty(self, element: Element) -> list[Element]:
        if not self._weight[element]:
            return []
        return [
            element,
            *(node for child in element.children for node in self._weighty(child)),
        ]

    def _blocks(self, element: Element) -> list[Element]:
        return [node for node in self._weighty(element) if node.tag == TEXT_TAG]


def _is_post(parent: Term, index: int) -> bool:
    """Return whether the child at ``index`` is a repeating record that starts with a short line."""
    term = parent.children[index]
    if len(term.children) < 2:
        return False
    sibling_labels = [
        [grandchild.label for grandchild in child.children] for child in parent.children
    ]
    if not any(
        parent.repeats(i)
        for i, labels in enumerate(sibling_labels)
        if labels == sibling_labels[index]
    ):
        return False
    leading_term = term.children[0]
    while leading_term.children and leading_term.label.partition(".")[0] not in (
        "h1",
        "h2",
        "h3",
    ):
        leading_term = leading_term.children[0]
    return (
        leading_term.label == TEXT_TAG
        and leading_term.chars < MAX_BYLINE_CHARS * leading_term.count
    )
