"""Tests for HTML parsing and per-host boilerplate removal on synthetic pages."""

import random
import time
from collections import Counter

import pytest

from notchwork.llm.html_blocks import parse_page
from notchwork.llm.templates import extract_main_text
from notchwork.sources.folders import create_local_df
from tests.llm.corpus import (
    random_text,
    collect_checked_rows,
    with_internal_column_names,
)
from tests.support import index_by_key

SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("bare \n\t text", "bare text"),
        ("<p>a &amp;amp; b &#233;&eacute; &lt;i&gt;", "a &amp; b éé <i>"),
        ("<p>open<p>un<b>broken</b> <i>word</i><br>next", "open\nunbroken word\nnext"),
        (
            '<title>t</title><script>var p="</p>"</script><style>p{}</style><!-- <p>c --><p>x',
            "x",
        ),
        (
            "<header>h</header><nav>n</nav><p>x</p><aside>a</aside><form>f<input></form><footer>f",
            "x",
        ),
        (
            '<div>lead</div><article><h1>T</h1><div class="ad-slot">buy</div><p>x</article><p>tail',
            "T\nx",
        ),
        (
            '<article><header><h1>T</h1></header><p>x<section id="comments"><p>first!</section></article>',
            "T\nx",
        ),
        ("<article><p>x</p><article>a reply</article></article>", "x"),
        ('<form><div class="sidebar-layout"><main><p>x</p></main></div></form>', "x"),
        (
            '<div class="has-sidebar download"><p>x <span class="comment">y</span></div>',
            "x y",
        ),
        ('<div hidden><p>a</p></div><p style="display: none">b<p>x', "x"),
        (
            '<ul><li><a href="/">Home</a></ul><p>see <a href="/b">this</a> page',
            "see this page",
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table></div></b><![bad]><h2>d</h3>e",
            "a\nb\nc\nd\ne",
        ),
        (
            '<P title="a > b" CLASS=x>1 < 2<svg/> <SCRIPT>if (a<b) go()</Script ></P>',
            "1 < 2",
        ),
        pytest.param("cut off" + "<a " * 50_000, "cut off", id="unfinished tags"),
        pytest.param(f"a&#{'9' * 5000};b", "a\ufffdb", id="overlong reference"),
        pytest.param("<div>" * 20_000 + "deep", "deep", id="deep"),
    ],
)
def test_parse_page_extracts_article_blocks(html, text):
    assert "\n".join(filter(None, parse_page(html).blocks)) == text


ARTICLE_LINES = [
    "Harbour reopens",
    "The harbour opened again on Monday after a winter of repairs.",
    "Ferries run from May.",
]
COMMENT_HTML = (
    "<p>What a long way round it has been for all of us who live on the islands.</p>"
)


@pytest.mark.parametrize("heading", ["h1", "h2"])
@pytest.mark.parametrize(
    "layout",
    [
        "<main>{}</main><div><article>Other story</article></div>",
        "<div>{}</div><div id=talk><article>first!</article></div>",
        f"<div>{{}}</div><div id=discussion><article>{COMMENT_HTML * 9}</article></div>",
        '<article class="post comments-open">{}</article>',
        '<div class="content-sidebar-wrap">{}<div class="sidebar">Weather</div></div>',
        "<form id=aspnetForm><div>{}</div><div class=cookie-notice>We use cookies.</div></form>",
        "<article><h2>Teaser</h2></article><article>{}</article><article>Another teaser</article>",
        f'<div>{{}}</div><div class="comment-list">{COMMENT_HTML * 50}</div>',
        f'<article>{{}}</article><div class="sidebar">{COMMENT_HTML * 50}</div>',
    ],
    ids=range(9),
)
def test_finds_main_content_despite_other_articles_and_misleading_attributes(
    layout, heading
):
    html = layout.format(
        "<{0}>{1}</{0}><p>{2}</p><p>{3}</p>".format(heading, *ARTICLE_LINES)
    )
    assert list(filter(None, parse_page(html).blocks)) == ARTICLE_LINES


def test_heading_slug_ids_are_not_treated_as_boilerplate():
    html = "<article><section id=related-work><p>a</section><h2 id=market-share>b</h2><div id=related-posts>c</div>"
    assert parse_page(html).blocks == ["a", "b", None]


def test_parses_deeply_nested_malformed_html_in_linear_time():
    start = time.process_time()
    parse_page("<li><ul>" + "<b>" * 20_000 + "<li></li>" * 20_000)
    parse_page("<div class=ad>x" * 20_000)
    assert time.process_time() - start < 8


def test_template_removal_without_markup_hints_matches_per_host_counts(spark):
    """Pages are nested lists of lines. Each host includes each of its widgets on a fraction of its pages."""
    rng = random.Random(5)

    def build_tree(depth):
        return [
            (
                build_tree(depth - 1)
                if depth and rng.random() < 0.5
                else [random_text(rng.random(), 4)]
            )
            for _ in range(2)
        ]

    def render_html(node):
        return (
            node
            if isinstance(node, str)
            else f"<div>{''.join(map(render_html, node))}</div>"
        )

    def collect_subtrees(node):
        return (
            set()
            if isinstance(node, str)
            else {render_html(node)}.union(*map(collect_subtrees, node))
        )

    def extract_lines(node, excluded):
        if isinstance(node, str):
            return [node]
        return (
            []
            if render_html(node) in excluded
            else [line for child in node for line in extract_lines(child, excluded)]
        )

    rows, expected, shared_widget = [], [], build_tree(1)
    for host, n_pages in enumerate([1, 2, 3, 4, 7, 20, 60]):
        widgets = [
            (shared_widget, 0.6),
            *((build_tree(2), prob) for prob in (1.0, 0.7, 0.5, 0.2)),
        ]
        pages = [
            [[widget, build_tree(0)] for widget, prob in widgets if rng.random() < prob]
            for _ in range(n_pages)
        ]
        counts = Counter(
            subtree for tree in pages for subtree in collect_subtrees(tree)
        )
        template = {
            subtree for subtree, count in counts.items() if count >= max(3, n_pages / 2)
        }
        rows += [
            (len(rows) + i, f"https://{host}.example/", render_html(tree))
            for i, tree in enumerate(pages)
        ]
        expected += ["\n".join(extract_lines(tree, template)) for tree in pages]
    results = index_by_key(
        extract_main_text(create_local_df(spark, rows, SCHEMA)), "page_id"
    )
    assert [results[page_id]["text"] for page_id in range(len(rows))] == expected
    assert (
        sum(row["n_template_blocks"] > 0 for row in results.values()) == len(rows) - 3
    )


def page(article: str, boilerplate: str = "") -> str:
    return f"<div><p>{boilerplate}</p></div><div><p>{article}</p></div>"


def test_boilerplate_removal_is_scoped_to_host(spark):
    notice = "Welcome to our site"
    urls = [f"https://A.example/{i}" for i in range(4)] + [
        "https://b.example/",
        None,
        "x",
        "y",
        "z",
    ]
    rows = [
        (page_id, url, page(random_text(page_id, 9), notice))
        for page_id, url in enumerate(urls)
    ]
    results = index_by_key(
        extract_main_text(create_local_df(spark, rows, SCHEMA)), "page_id"
    )
    for page_id in range(len(rows)):
        expected = (
            (random_text(page_id, 9), 1)
            if page_id < 4
            else (f"{notice}\n{random_text(page_id, 9)}", 0)
        )
        assert (
            results[page_id]["text"],
            results[page_id]["n_template_blocks"],
        ) == expected


def test_duplicate_pages_and_lines_shared_by_some_articles_are_not_boilerplate(spark):
    duplicates = [
        (page_id, "https://copies.example/", page("the same story"))
        for page_id in range(6)
    ]
    articles = [
        (
            10 + i,
            "https://news.example/",
            f"<article><p>story {i}<p>{'quote' * (i < 4)}<p>Share this",
        )
        for i in range(6)
    ]
    results = index_by_key(
        extract_main_text(create_local_df(spark, duplicates + articles, SCHEMA)),
        "page_id",
    )
    assert [results[page_id]["text"] for page_id in (0, 10, 15)] == [
        "the same story",
        "story 0\nquote",
        "story 5",
    ]


def test_extracts_text_for_every_edge_case_row(spark):
    paragraphs = [random_text(seed, 5) for seed in range(20_000)]
    rows = [
        (1, None, None),
        (None, "https://a.example", ""),
        *[(2, "https://a.example", "<p>twice")] * 2,
    ]
    rows += [
        (2, "https://a.example", "<p>same id"),
        (3, "https://a.example", "<p>".join(paragraphs)),
    ]
    input_df = with_internal_column_names(
        create_local_df(spark, rows, SCHEMA),
        "host",
        "blocks",
        "subtrees",
        "n_template_blocks",
    )
    results = collect_checked_rows(extract_main_text(input_df), input_df)
    assert sorted(row["text"] for row in results) == sorted(
        ["", "", "twice", "twice", "same id", "\n".join(paragraphs)]
    )
    assert {(row["host"], row["n_template_blocks"]) for row in results} == {
        ("own host", 0)
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        extract_main_text(create_local_df(spark, [], SCHEMA)).select("text").collect()
        == []
    )
