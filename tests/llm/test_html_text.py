import html
import re
from itertools import count

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from synweave.llm.html_text import (
    ANCESTOR_SCORE_WEIGHTS,
    extract_main_text,
    with_main_text,
)
from synweave.llm.queries import page_texts
from tests.support import collect_sorted_rows, read_table_rows

# All pages here are synthetic test data.
FIRST_PARAGRAPH = "The river rose, slowly at first, and by noon it had covered the lower meadow entirely."
SECOND_PARAGRAPH = (
    "Nobody in the village, not even the miller, could remember water standing so high."
)
COMMENT_TEXT = (
    "Great post, really, thanks, I loved it, truly, and so did my aunt, uncle, and dog. "
    * 6
)
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


@pytest.mark.parametrize("wrapper", ["<article>{}</article>", "<div>{}</div>", "{}"])
@pytest.mark.parametrize(
    "furniture",
    [
        '<nav><a href="/">Home</a></nav>',
        '<ul><li><a href="/a">All the latest news of the day</a><li><a href="/b">Sport</a></ul>',
        f"<aside><p>{COMMENT_TEXT}</p></aside>",
        f"<footer>{COMMENT_TEXT}</footer>",
        f'<div class="cookieNotice">{COMMENT_TEXT}</div>',
        f'<div id="ad-3"><p>{COMMENT_TEXT}</div>',
        f'<section class="comments"><article><p>{COMMENT_TEXT}</p></article></section>',
        f'<ol class="commentlist"><li>{COMMENT_TEXT}<li>{COMMENT_TEXT}</ol>',
        f'<div itemprop="comment"><p>{COMMENT_TEXT}</div>',
        f"<form><p>{COMMENT_TEXT}</p><input><button>Send</button></form>",
        '<script>var t = "</p><p>no";</script><style>p { margin: 0 }</style><!-- <p>no</p> -->',
        f'<div style="display: none">{COMMENT_TEXT}</div><span hidden><span>no</span>no</span>',
    ],
)
def test_removes_boilerplate_at_any_position(wrapper, furniture):
    content = wrapper.format(
        f"<p>{FIRST_PARAGRAPH}</p>{furniture}<p>{SECOND_PARAGRAPH}</p>"
    )
    assert (
        extract_main_text(f"<title>Site</title><body>{furniture}{content}{furniture}")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "page",
    [
        "<div><div><h1>Flood</h1>{}</div><div>{}</div></div>",
        "<main><article><h1>Flood</h1>{}</article><section>{}</section></main>",
        "<article><h1>Flood</h1>{}{}</article>",
    ],
)
@pytest.mark.parametrize(
    "comments",
    [
        f"<h3>2 Comments</h3><p>{COMMENT_TEXT}<p>{COMMENT_TEXT}",
        f"<div><h2>Kommentare (1)</h2></div><div><p>{COMMENT_TEXT}</div>",
        f'<div class="x7"><div><a href="/u">ann</a> 3 days ago</div><p>{COMMENT_TEXT}</div>'
        * 4,
        f"<ul>{f'<li><cite>bo</cite> says:<p>{COMMENT_TEXT}' * 3}</ul>",
    ],
    ids=["heading", "wrapped heading", "ages", "quoted names"],
)
def test_removes_unlabelled_comments_even_when_longer_than_article(page, comments):
    assert (
        extract_main_text(page.format(ARTICLE_HTML, comments))
        == f"Flood\n{ARTICLE_TEXT}"
    )


def test_keeps_article_sections_that_resemble_comments():
    page = (
        f'<article><h1>Comments</h1>{ARTICLE_HTML}<h2 id="social-effects">Social effects</h2>'
        f"<div><p>The miller wrote:<p>{FIRST_PARAGRAPH}</div>"
        f'<section id="discussion"><h2>Discussion</h2><p>{SECOND_PARAGRAPH}</section></article>'
    )
    blocks = [
        "Comments",
        ARTICLE_TEXT,
        "Social effects",
        "The miller wrote:",
        FIRST_PARAGRAPH,
        "Discussion",
    ]
    assert extract_main_text(page) == "\n".join([*blocks, SECOND_PARAGRAPH])


def test_prefers_article_with_headline_over_longer_sibling():
    page = f"<article><h1>Flood</h1>{ARTICLE_HTML}</article><div><p>{COMMENT_TEXT}<p>{COMMENT_TEXT}</div>"
    assert extract_main_text(page) == f"Flood\n{ARTICLE_TEXT}"


@pytest.mark.parametrize(
    "page",
    [
        "<div><h1>Flood</h1><p>In short.</p><div>{}</div></div>",
        '<div class="post"><div class="post-header"><h1>Flood</h1>In short.</div>{}</div>',
        '<h1>Flood</h1><div class="content sidebar-right"><p>In short.{}</div>',
    ],
)
def test_keeps_headline_and_lead_with_body(page):
    assert extract_main_text(page.format(ARTICLE_HTML * 3)) == "\n".join(
        ["Flood", "In short.", *[ARTICLE_TEXT] * 3]
    )


def test_paragraphs_outscore_unlabelled_links_and_notes():
    links = "".join(
        f'<p><a href="/{n}">{FIRST_PARAGRAPH}</a> more</p>' for n in range(9)
    )
    assert (
        extract_main_text(
            f"<div>{links}</div><div>{ARTICLE_HTML}</div><div>Open daily.</div>"
        )
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "paragraph", ["<div>{}</div>", "<div><div><p>{}</p></div></div>"]
)
def test_treats_divs_as_paragraphs(paragraph):
    texts = [COMMENT_TEXT.strip(), FIRST_PARAGRAPH, "The end."]
    page = f"<div><div>Open daily.</div></div><div>{''.join(map(paragraph.format, texts))}</div>"
    assert extract_main_text(page) == "\n".join(texts)


def test_scores_layout_table_cells_separately():
    menu = '<a href="/a">News</a><br><a href="/b">Sport</a>'
    assert (
        extract_main_text(
            f"<table><tr><td>{menu}<td>{FIRST_PARAGRAPH}<br>{SECOND_PARAGRAPH}<td>Open daily."
        )
        == ARTICLE_TEXT
    )


def test_keeps_siblings_that_continue_the_article():
    page = (
        f'<header><h1>Site</h1></header><h2>Flood</h2><div class="story">{ARTICLE_HTML}</div>'
        f'<div>Buy now</div><div class="story"><p>The end.</p></div>'
    )
    assert extract_main_text(page) == f"Flood\n{ARTICLE_TEXT}\nThe end."


def test_keeps_article_heading_lists_tables_and_short_blocks():
    page = (
        f"<article><header><h1>Flood</h1></header><div class=text>{ARTICLE_HTML}<ul><li>One<li>Two</ul>"
        '<table><tr><td>3<td>4<tr><td>5</table><p><a href="/x">Source</a><p>Ok.</div></article>'
    )
    assert (
        extract_main_text(page)
        == f"Flood\n{ARTICLE_TEXT}\nOne\nTwo\n3\n4\n5\nSource\nOk."
    )


def test_prefers_short_article_over_longer_surrounding_text():
    assert (
        extract_main_text(f"<div>{FIRST_PARAGRAPH}</div><article><p>Yes.</p></article>")
        == "Yes."
    )


@pytest.mark.parametrize(
    "tag", ["form", 'div class="sidebar-layout"', 'div class="has-sidebar"']
)
def test_full_page_wrapper_is_not_boilerplate(tag):
    assert (
        extract_main_text(f"<{tag}><div><h1>Flood</h1>{ARTICLE_HTML}")
        == f"Flood\n{ARTICLE_TEXT}"
    )


@pytest.mark.parametrize("level", [2, 3])
@pytest.mark.parametrize(
    "page",
    [
        '<h1>Site</h1><article class="post comments-open">{}</article>',
        '<h1>Site</h1><div class="widget Blog">{}</div><div class="widget"><p>About us.</div>',
        '<div id="content"><h1>Site</h1><div class="layout-sidebar">{}</div></div>',
        f'<h1>Site</h1><div class="layout-sidebar">{{}}<div class="comments"><p>{COMMENT_TEXT * 9}',
        "<form>{}</form>",
    ],
    ids=["state", "widget", "layout", "layout and comments", "form"],
)
def test_keeps_main_content_in_container_with_boilerplate_like_name(page, level):
    assert (
        extract_main_text(page.format(f"<h{level}>Flood</h{level}>{ARTICLE_HTML}"))
        == f"Flood\n{ARTICLE_TEXT}"
    )


def test_keeps_article_prose_with_boilerplate_like_class_or_id():
    page = (
        f'<article>{ARTICLE_HTML}<p>See the <a class="related-link" href="/r">river report</a> for more'
        f'<p><span class="share">Share this</span><section id="related-work"><p>{FIRST_PARAGRAPH}</section>'
    )
    assert (
        extract_main_text(page)
        == f"{ARTICLE_TEXT}\nSee the river report for more\n{FIRST_PARAGRAPH}"
    )


def test_decodes_overlong_character_references():
    page = f"<article><p>a&#{'9' * 5000};b&#{'0' * 5000}65;c&#{'0' * 5000};d&#x{'f' * 5000};"
    assert extract_main_text(page) == "a\ufffdbAc\ufffdd\ufffd"


paragraphs = st.tuples(st.integers(0, 30), st.booleans())
trees = st.recursive(
    paragraphs, lambda children: st.lists(children, min_size=2, max_size=4)
)


@settings(deadline=None, database=None)
@given(st.lists(trees, min_size=2, max_size=4))
def test_keeps_container_ranked_highest_by_reference_scorer(tree):
    containers, paragraph_ids = [], count(100)

    def visit(node):
        """Return a node's markup and a (text, score, depth, is_link) tuple per paragraph."""
        if isinstance(node, tuple):
            commas, is_link = node
            text = f"Paragraph {next(paragraph_ids)} says a few things{', and then more' * commas}."
            markup = f'<p><a href="/">{text}</a></p>' if is_link else f"<p>{text}</p>"
            return markup, [(text, 1 + commas + min(len(text) // 100, 3), -1, is_link)]
        markups, subtrees = zip(*map(visit, node))
        descendants = [
            (text, score, depth + 1, link)
            for subtree in subtrees
            for text, score, depth, link in subtree
        ]
        weighted_score = sum(
            score * ANCESTOR_SCORE_WEIGHTS[depth]
            for _, score, depth, _ in descendants
            if depth < 5
        )
        non_link_chars = sum(len(text) for text, *_, link in descendants if not link)
        child_texts = {text for text, _, depth, _ in descendants if depth == 0}
        containers.append(
            (
                weighted_score
                * non_link_chars
                / sum(len(text) for text, *_ in descendants),
                child_texts,
            )
        )
        return f"<center>{''.join(markups)}</center>", descendants

    extracted_lines = set(extract_main_text(visit(tree)[0]).split("\n"))
    best_score = max(score for score, _ in containers)
    assert not best_score or any(
        child_texts <= extracted_lines
        for score, child_texts in containers
        if score > best_score - 1e-9
    )


def test_handles_character_references_whitespace_and_unclosed_tags():
    page = "<article><p><b>Fish\n &amp;\tch<i>ips</i> &#8364;5 &lt;b&gt;<br><p> next </b>one"
    assert extract_main_text(page) == "Fish & chips €5 <b>\nnext one"


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert extract_main_text(f"<article>{ARTICLE_HTML * 5000}</article>") == "\n".join(
        [ARTICLE_TEXT] * 5000
    )
    assert extract_main_text("<div><span>" * 10_000 + ARTICLE_HTML) == ARTICLE_TEXT


FRAGMENTS = (
    "<p> </p> <div> </div> <li> <td> <tr> <h1> <a <b> </b> <![x[ <!-- < > & x".split()
)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, "<svg>", "</svg>", "<article>", " href=1>", "\n"])
    )
)
def test_arbitrary_markup_yields_trimmed_blocks(fragments):
    text = extract_main_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_edge_case_rows(frame):
    schema = "page_id BIGINT, html STRING, text INT, computed STRING"
    pages = [
        (1, None),
        (2, ""),
        (3, "<nav>Menu</nav>"),
        (None, ARTICLE_HTML),
        (None, ARTICLE_HTML),
    ]
    actual = with_main_text(frame([(*page, 7, "mine") for page in pages], schema))
    assert collect_sorted_rows(actual.drop("html")) == [
        *[(None, ARTICLE_TEXT, "mine")] * 2,
        *[(page_id, "", "mine") for page_id in (1, 2, 3)],
    ]
    assert with_main_text(frame([], schema)).collect() == []


def test_query_extracts_article_text_from_fixture_pages(spark, small_lexicon):
    def extract_article(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = read_table_rows(small_lexicon, "pages")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted_rows(page_texts(spark, small_lexicon)) == expected
