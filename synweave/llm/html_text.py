"""Extract the main text of web pages by scoring the element tree.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors with
decreasing weight. An element's score is discounted by its link density. The top-scoring container
is selected, along with any siblings that appear to continue it.

Elements marked as boilerplate by their tag or role are not scored. A suspect class or ID only
incurs a penalty, so the element is retained if it still holds the best prose. Reader comments are
also prose and often outscore the article, so headings and repeated bylines are used to detect them.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from synweave.llm.batches import with_computed_columns

# HTML tags grouped by structural role.
_PAGE_TAGS = frozenset("html head body".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "address caption dd dt figcaption li p pre summary".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | set(
    "article aside blockquote center details dialog div dl fieldset figure footer form header "
    "hgroup main menu nav ol section table tbody td tfoot th thead tr ul".split()
)
_NESTED_TAGS = frozenset("blockquote dl figure ol ul".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe label menu nav noscript object script select "
    "style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes, as their end tags are optional.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# ARIA roles and class/ID keywords that indicate boilerplate or content.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
_BOILERPLATE_COMPOUND_PATTERN = re.compile(
    f"(?:main|site|sub|top|user)?(?:{'|'.join(sorted(_BOILERPLATE_WORDS))})"
    "(?:area|bar|block|box|form|links|list|section|slot|unit|wrap|wrapper)?"
)
# These keywords indicate third-party content, never page layout or an article's topic.
_NON_CONTENT_WORD_PATTERN = re.compile(
    "ads?|advert.*|.*comment.*|consent|cookie.*|disqus|promo|repl.*|sponsor.*"
)
# These indicate boilerplate only outside an article; inside one they label its sections.
_OUTER_BOILERPLATE_WORDS = frozenset("discussion header respond responses".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | set("body content main text".split())
# Classes such as "has-sidebar" describe the page rather than the element itself.
_PAGE_STATE_PATTERN = re.compile(
    r"(?<!\S)\S*(?:\b(?:category|has|no|tag|with)[-_]\S*|[-_](?:closed|disabled|enabled|open)\b)"
)
# Python rejects integers with thousands of digits. Eight digits already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Comment section headings and comment bylines in English, German, French and Spanish.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:\d+ |reader |user )?(?:comments?|kommentare?|commentaires?|comentarios?)(?: \(\d+\))?:?"
    r"|\d+ (?:replies|responses)|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_BYLINE_PATTERN = re.compile(
    r"\b\d+ \w+ ago\b|\b(?:vor|il y a|hace) \d+ \w|\b(?:says|wrote|schrieb|a écrit|dice) ?:$"
    r"|^(?:reply|antworten|répondre|responder)$",
    re.IGNORECASE,
)
_POST_TAGS = frozenset("article div li section".split())

FULL_PARAGRAPH_CHARS = 25
MAX_BYLINE_CHARS = 60
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
CONTENT_BONUS = 25
SUSPECT_PENALTY_FACTOR = 0.05
MIN_SUSPECT_SCORE = 4
MIN_SIBLING_SCORE = 10
MIN_SIBLING_SCORE_RATIO = 0.2


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the article extracted from ``html``, excluding boilerplate.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Null or empty HTML and pages without an article give an empty
    string. Malformed markup is parsed on a best-effort basis, with no limit on page size or nesting
    depth. Ties go to the first container. Duplicate rows and other columns are preserved, except
    that an existing ``text`` column is overwritten. Empty input gives empty output.
    """

    def extract(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for batch in batches:
            yield ([extract_main_text(page.as_py()) for page in batch],)

    return with_computed_columns(pages, "html", extract, "text STRING")


def extract_main_text(html: str | None) -> str:
    """Extract the article text from a single HTML page."""
    page = _Page(html or "")
    blocks = _extract_content_blocks(page)
    for block in blocks:
        for ancestor, contribution in _iter_ancestor_scores(block):
            ancestor.points += contribution
    candidates = [element for element in page.elements if element.score > 0]
    if not candidates:
        return ""

    articles = [element for element in candidates if element.is_headlined_article]
    best = _find_article_root(
        max(articles or candidates, key=lambda element: element.score)
    )
    selected = set()
    for element in page.elements:
        if element is best or (element.parent in selected and not element.is_link_list):
            selected.add(element)
        elif element.parent is best.parent:
            is_lead = (
                selected
                and best not in selected
                and element.tag == "p"
                and not element.link_chars
            )
            if is_lead or _is_article_continuation(
                element, best, after_best=best in selected
            ):
                selected.add(element)
    return "\n".join(block.text for block in blocks if block.element in selected)


@dataclass(eq=False)
class _Element:
    tag: str
    parent: "_Element | None"
    names: frozenset[str] = frozenset()
    is_furniture: bool = False
    seems_furniture: bool = False
    seems_content: bool = False
    named_content: bool = False
    in_article: bool = False
    has_title: bool = False
    has_heading: bool = False
    stands_alone: bool = False
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0

    @property
    def link_density(self) -> float:
        return self.link_chars / self.chars if self.chars else 0.0

    @property
    def score(self) -> float:
        bonus = CONTENT_BONUS if self.seems_content and self.points else 0
        return (self.points + bonus) * (1 - self.link_density)

    @property
    def is_foreign(self) -> bool:
        return any(map(_NON_CONTENT_WORD_PATTERN.fullmatch, self.names))

    @property
    def is_paragraph(self) -> bool:
        is_paragraph_div = (
            self.tag == "div" and self.blocks == 1 and not self.seems_content
        )
        return is_paragraph_div or self.tag in _PARAGRAPH_TAGS

    @property
    def is_headlined_article(self) -> bool:
        """Whether this is a titled article rather than a teaser (headline and summary only)."""
        return self.tag == "article" and self.has_title and self.blocks > 2

    @property
    def is_link_list(self) -> bool:
        return self.tag in ("div", "ol", "section", "ul") and self.link_density > 0.7


@dataclass
class _Block:
    element: _Element
    text: str
    link_chars: int

    @property
    def is_prose(self) -> bool:
        is_long = len(self.text) - self.link_chars > MAX_BYLINE_CHARS
        return is_long and self.element.tag not in _HEADING_TAGS

    @property
    def is_byline(self) -> bool:
        return len(self.text) <= MAX_BYLINE_CHARS and bool(
            _BYLINE_PATTERN.search(self.text)
        )

    @property
    def announces_comments(self) -> bool:
        return self.element.tag in _HEADING_TAGS and bool(
            _COMMENTS_HEADING_PATTERN.fullmatch(self.text)
        )


class _Page(HTMLParser):
    """Parse a page into block elements (parents first) and text blocks, in document order."""

    def __init__(self, html: str):
        super().__init__()
        self.elements = [_Element("body", None)]
        self.blocks: list[_Block] = []
        # Stack of open tags: (tag name, enclosing block element, whether its text is hidden).
        self._open = [("body", self.elements[0], False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._link_depth = self._suspect_depth = 0
        self._words: list[str] = []
        self._link_chars = 0
        self._has_plain_text = False
        self.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html.removeprefix("\ufeff")))
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in _PAGE_TAGS:
            if tag in ("br", "hr"):
                self._end_block()
            return
        attributes = {name: value or "" for name, value in attrs}
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._end_implied(tag)
        _, container, hidden = self._open[-1]
        element = _classify_element(tag, attributes, container)
        if tag in _BLOCK_TAGS:
            self.elements.append(container := element)
        else:
            in_code = container.tag == "pre" or self._depths["code"]
            hidden = hidden or element.is_furniture
            if element.seems_furniture and not in_code:
                self._suspect_depth = self._suspect_depth or len(self._open)
        if tag == "a" and "href" in attributes:
            self._link_depth = len(self._open)
        self._depths[tag].append(len(self._open))
        self._open.append((tag, container, hidden))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._depths[tag]:
            depth = self._depths[tag][-1]
            _, container, hidden = self._open[depth]
            is_hidden_or_suspect = hidden or depth == self._suspect_depth
            if (
                tag in _BLOCK_TAGS
                or is_hidden_or_suspect
                or container is self._open[-1][1]
            ):
                self._close_down_to(depth)

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._words.append(data)
            self._has_plain_text |= not (self._suspect_depth or data.isspace())
            if self._link_depth:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as a comment, since the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _end_implied(self, tag: str) -> None:
        to_close = _IMPLICITLY_CLOSED_BY.get(tag, ())
        while (current := self._open[-1][1].tag) in _HEADING_TAGS or current in (
            "p",
            *to_close,
        ):
            self._close_down_to(self._depths[current][-1])

    def _close_down_to(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop()[0]].pop()
        if self._link_depth >= depth:
            self._link_depth = 0
        if self._suspect_depth >= depth:
            self._suspect_depth = 0

    def _end_block(self) -> None:
        """Flush the block. Suspect inline text is dropped only if the block has no other text."""
        if self._has_plain_text and (text := " ".join("".join(self._words).split())):
            self.blocks.append(
                _Block(self._open[-1][1], text, min(self._link_chars, len(text)))
            )
        self._words, self._link_chars, self._has_plain_text = [], 0, False


def _classify_element(
    tag: str, attributes: dict[str, str], parent: _Element
) -> _Element:
    """Build an element with content and boilerplate flags derived from its tag and attributes."""
    labels = _extract_label_words(tag, attributes) if attributes else []
    label_words = frozenset().union(*labels)
    role = attributes.get("role")
    is_article = tag in ("article", "main") or role in ("article", "main")
    in_article = is_article or parent.in_article or bool(label_words & _ARTICLE_WORDS)
    is_hidden = (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
    is_layout = not in_article and (
        tag == "header" or bool(label_words & _OUTER_BOILERPLATE_WORDS)
    )
    is_suspect = any(map(_BOILERPLATE_COMPOUND_PATTERN.fullmatch, label_words))
    return _Element(
        tag,
        parent,
        label_words,
        is_furniture=tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or is_hidden,
        seems_furniture=tag == "form" or is_layout or is_suspect,
        seems_content=is_article or bool(label_words & _CONTENT_WORDS),
        named_content=any(words and words <= _CONTENT_WORDS for words in labels),
        in_article=in_article,
        has_title=tag in ("h1", "main"),
        has_heading=tag in _HEADING_TAGS,
    )


def _extract_label_words(tag: str, attributes: dict[str, str]) -> list[set[str]]:
    """Tokenize each class, itemprop and ID. Skip heading IDs, which just repeat the heading."""
    attr_names = (
        ("class", "itemprop") if tag in _HEADING_TAGS else ("class", "itemprop", "id")
    )
    labels = _PAGE_STATE_PATTERN.sub(
        "", " ".join(attributes.get(name, "") for name in attr_names)
    ).split()
    return [
        set(map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", label)))
        for label in labels
    ]


def _extract_content_blocks(page: _Page) -> list[_Block]:
    """Return the non-boilerplate blocks and update element sizes to count only those blocks.

    A form or suspect element is retained if it wraps the article: it holds most of the page's text
    and has either the title or classes such as "content sidebar-right". Article sections named
    after their topic are also retained. Other suspects are dropped unless they hold the best prose.
    """
    _compute_element_sizes(page.elements, page.blocks)
    for element in page.elements[1:]:
        element.is_furniture |= element.parent.is_furniture
        if element.seems_furniture:
            has_most_text = (
                2 * element.chars > page.elements[0].chars and element.tag != "header"
            )
            has_content_hint = element.has_title or (
                element.named_content and "sidebar" in element.names
            )
            is_section = element.tag == "section" and element.parent.in_article
            is_topic = (
                is_section and element.link_density < 0.25 and not element.is_foreign
            )
            element.seems_furniture = not (
                (has_content_hint and has_most_text) or is_topic
            )
    _clear_suspect_ancestors(_find_best_penalised_container(page))
    for element in page.elements[1:]:
        element.is_furniture |= element.parent.is_furniture or element.seems_furniture
    blocks = [block for block in page.blocks if not block.element.is_furniture]
    _compute_element_sizes(page.elements, blocks)
    if comments := _find_comment_elements(page.elements, blocks):
        blocks = [block for block in blocks if block.element not in comments]
        _compute_element_sizes(page.elements, blocks)
    return blocks


def _find_best_penalised_container(page: _Page) -> _Element | None:
    """Find the top-scoring container after down-weighting text inside suspect elements."""
    weights = {page.elements[0]: 1.0}
    for element in page.elements[1:]:
        weights[element] = 0.0 if element.is_furniture else weights[element.parent]
        if element.seems_furniture:
            weights[element] = min(
                weights[element], SUSPECT_PENALTY_FACTOR ** (1 + 2 * element.is_foreign)
            )
    points = defaultdict(float)
    for block in page.blocks:
        if weights[block.element] and block.element.tag not in _HEADING_TAGS:
            for ancestor, contribution in _iter_ancestor_scores(block):
                points[ancestor] += contribution * weights[block.element]

    def score(element: _Element) -> float:
        bonus = CONTENT_BONUS * weights[element] * (element.tag == "article")
        return (points[element] + bonus) * (1 - element.link_density)

    best = max(points, key=score, default=None)
    return best if best and score(best) >= MIN_SUSPECT_SCORE * weights[best] else None


def _clear_suspect_ancestors(best: _Element | None) -> None:
    """Clear the suspected-boilerplate flag on ``best`` and its ancestors.

    A suspect element with its own heading is standalone, so its ancestors count as site layout.
    """
    is_outside_article = False
    for element in _iter_self_and_ancestors(best):
        element.seems_content &= not is_outside_article
        element.stands_alone = element.seems_furniture and element.has_heading
        element.seems_furniture = False
        is_outside_article |= element.stands_alone


def _find_comment_elements(
    elements: list[_Element], blocks: list[_Block]
) -> set[_Element]:
    """Find elements that follow a comment section heading or belong to a comment thread.

    Comments follow the content they reply to, so blocks before the first paragraph are skipped.
    """
    first_prose = next(
        (i for i, block in enumerate(blocks) if block.is_prose), len(blocks)
    )
    prose_ancestors = (
        set(_iter_self_and_ancestors(blocks[first_prose].element))
        if blocks[first_prose:]
        else set()
    )
    headings, threads = set(), defaultdict(set)
    for block in blocks[first_prose + 1 :]:
        if block.announces_comments:
            headings.add(_find_outermost_wrapper(block.element))
        elif block.is_byline:
            post = next(
                element
                for element in _iter_self_and_ancestors(block.element)
                if element.blocks > 1
            )
            if post.tag in _POST_TAGS and not post.has_title:
                threads[post.parent, post.tag, post.names].add(post)

    comments = set()
    for posts in threads.values():
        if len(posts) > 1 and not posts & prose_ancestors:
            comments |= posts
    comment_containers = set()
    for element in elements if comments or headings else ():
        if element in headings:
            comment_containers.add(element.parent)
        elif element.has_title:
            comment_containers.discard(element.parent)
        if element.parent in comment_containers or element.parent in comments:
            comments.add(element)
    return comments


def _iter_self_and_ancestors(element: _Element | None) -> Iterator[_Element]:
    """Yield the element, then its ancestors up to the root."""
    while element is not None:
        yield element
        element = element.parent


def _find_outermost_wrapper(element: _Element) -> _Element:
    while element.parent and element.parent.chars == element.chars:
        element = element.parent
    return element


def _compute_element_sizes(elements: list[_Element], blocks: list[_Block]) -> None:
    for element in elements:
        element.blocks = element.chars = element.link_chars = 0
    for block in blocks:
        block.element.blocks += 1
        block.element.chars += len(block.text)
        block.element.link_chars += block.link_chars
    for element in reversed(elements[1:]):
        element.parent.blocks += element.blocks
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.has_title |= element.has_title
        element.parent.has_heading |= element.has_heading


def _iter_ancestor_scores(block: _Block) -> Iterator[tuple[_Element, float]]:
    chars = len(block.text)
    commas = sum(map(block.text.count, ",،、，"))
    points = min(chars / FULL_PARAGRAPH_CHARS, 1) * (1 + commas + min(chars // 100, 3))
    container = block.element
    while container.is_paragraph:
        container = container.parent
    for weight, ancestor in zip(
        ANCESTOR_SCORE_WEIGHTS, _iter_self_and_ancestors(container)
    ):
        yield ancestor, weight * points


def _find_article_root(best: _Element) -> _Element:
    """Return the ``<article>`` enclosing ``best``, falling back to its outermost wrapper."""
    for ancestor in _iter_self_and_ancestors(best):
        if ancestor.tag == "article":
            return ancestor
    while best.parent and (best.parent.chars == best.chars or best.tag in _NESTED_TAGS):
        best = best.parent
    return best


def _is_article_continuation(
    sibling: _Element, best: _Element, after_best: bool
) -> bool:
    """Return whether a sibling of the top-scoring container belongs to the same article."""
    if sibling.link_density >= 0.25:
        return False
    same_markup = (sibling.tag, sibling.names) == (best.tag, best.names)
    if best.tag in ("article", "main") or best.stands_alone:
        return same_markup and sibling.points >= MIN_SIBLING_SCORE_RATIO * best.points
    if sibling.tag in _HEADING_TAGS:
        return not after_best or sibling.parent.tag != "body"
    if sibling.tag in _PARAGRAPH_TAGS or sibling.tag in _NESTED_TAGS:
        return sibling.chars >= 80 or sibling.parent.seems_content
    if same_markup and (best.names or best.tag == "section"):
        return True
    return sibling.points >= max(
        MIN_SIBLING_SCORE, MIN_SIBLING_SCORE_RATIO * best.points
    )
