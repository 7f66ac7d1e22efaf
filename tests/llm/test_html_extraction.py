"""Tests for HTML article extraction. All pages are synthetic."""

import random
from functools import reduce
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapflow.llm import html_extraction
from snapflow.llm.html_extraction import extract_articles, infer_wrappers
from snapflow.llm.main_text import extract_main_text
from snapflow.llm.markup import parse_page
from snapflow.llm.queries import page_articles
from snapflow.llm.wrappers import Node, dumps, generalise, loads, prune
from tests.builders import in_order, values
from tests.llm import by_hand
from tests.llm.corpora import generate_text, stored, table

LAYOUTS = {
    "semantic": """<header><h1>The Site</h1></header><nav>{links}</nav><main><article>{title}
        {paragraphs}<div class="share-bar">Share {noise}</div></article>
        <section id="comments">{comments}</section></main><aside>{noise}</aside>
        <form><label>Mail</label><button>Send</button></form><footer>{noise}</footer>""",
    "meaningless classes": """<div class="a1">{links}</div><div class="b2">We use biscuits.</div>
        <div class="c3"><div class="d4">{title}{paragraphs}<div class="e5">Tell a friend</div></div>
        <div class="f6">{comments}</div></div><div class="g7">{noise}</div>""",
    "no classes": """<div><ul><li>{links}</ul></div><div><div>{title}</div><div>{paragraphs}</div>
        </div><div>{comments}</div><div>Made by us</div>""",
    "tables": """<table><tr><td>{links}<td>{title}{paragraphs}<td>{noise}</table>
        <center>Made by us</center>""",
    "inside a form": """<form><div class="page with-sidebar"><div class="post">{title}{paragraphs}
        </div><div class="sidebar">{noise}</div></div></form>""",
}


def make_page(layout: str, seed: int) -> tuple[str, str]:
    """Return a generated page's HTML and its expected article text."""
    blocks = [
        generate_text(100 * seed + i, 40 if i else 5) for i in range(2 + seed % 4)
    ]
    comment_template = '<div class="x9"><div class="y8">{}</div><p>{}</p></div>'
    replies = [generate_text(7_000 + seed + i, 50) for i in range(2)]
    html = LAYOUTS[layout].format(
        title=f"<h1>{blocks[0]}</h1>",
        paragraphs="".join(f"<p>{block}</p>" for block in blocks[1:]),
        links="".join(
            f'<a href="/{word}">{word}</a> ' for word in generate_text(-seed, 6).split()
        ),
        noise=generate_text(5_000 + seed, 12),
        comments="".join(map(comment_template.format, range(seed % 3), replies)),
    )
    return html, "\n\n".join(blocks)


def induce_wrapper(*html_pages: str) -> Node:
    return loads(
        dumps(reduce(generalise, (parse_page(html).tree for html in html_pages)))
    )


def pages(spark, rows):
    return table(spark, rows, "page_id BIGINT, url STRING, html STRING")


@pytest.mark.parametrize(
    "one, other, expression",
    [
        ("<p>a", "<p>a", "(<p>{fixed}</p>)+"),
        ("<p>a", "<p>b", "(<p>{slot}</p>)+"),
        ("<nav>a</nav><main>b", "<main>c", "(<nav>{fixed}</nav>)?<main>{slot}</main>"),
        (
            "<div id=r1>a</div>",
            "<div id=r2>b</div><div id=r3>c",
            "(<div.r>{slot}</div>)+",
        ),
        (
            "<div id=q>a</div><div id=a>b</div>",
            "<div id=q>a</div><div id=a>c</div>" * 3,
            "(<div.q>{fixed}</div><div.a>{slot}</div>)+",
        ),
    ],
)
def test_generalises_mismatches_to_slots_optionals_and_repeats(one, other, expression):
    assert (
        str(induce_wrapper(one, other)) == str(induce_wrapper(other, one)) == expression
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_with_induced_wrapper(layout):
    html_pages, articles = zip(*(make_page(layout, seed) for seed in range(12)))
    wrapper = induce_wrapper(*html_pages)
    assert (
        tuple(extract_main_text(parse_page(html), wrapper) for html in html_pages)
        == articles
    )


def test_boilerplate_inside_article_remains_without_wrapper():
    assert "Tell a friend" in extract_main_text(
        parse_page(make_page("meaningless classes", 1)[0]), None
    )


def test_article_in_near_duplicate_pages_is_not_treated_as_boilerplate():
    html, article = make_page("semantic", 4)
    near_duplicates = [
        f"{html}<footer>{generate_text(seed, 90)}</footer>" for seed in range(9)
    ]
    assert (
        extract_main_text(parse_page(html), induce_wrapper(*near_duplicates)) == article
    )


def test_removes_rotating_ads_but_keeps_recurring_headings():
    def make_html(seed: int) -> str:
        heading = f"Part {seed % 2}"
        advert = f"Buy thing {seed % 5}"
        return f'<h2>{heading}</h2><p>{generate_text(seed, 9)}<div class="q">{advert}</div>'

    wrapper = induce_wrapper(*map(make_html, range(40)))
    assert (
        extract_main_text(parse_page(make_html(3)), wrapper)
        == f"Part 1\n\n{generate_text(3, 9)}"
    )


def test_extracts_content_missing_from_pruned_wrapper():
    html, article = make_page("semantic", 3)
    wrapper = prune(induce_wrapper(html), 3)
    assert (
        len(wrapper.walk()) == 3
        and extract_main_text(parse_page(html), wrapper) == article
    )


@pytest.mark.parametrize(
    "html, text",
    [
        ("plain", "plain"),
        (
            "<P>a &amp;lt; b&nbsp;&#x41;\n\t<B>c</B>d<br>e<p>1 < 2",
            "a &lt; b A cd e\n\n1 < 2",
        ),
        ('<script>"</p>"</script><!-- <p>x --><p title="a>b">y</p><style>z', "y"),
        (
            "<h2>a</h2><ul><li>b<li>c<ol><li>d</ol></ul><p>e<h2>f",
            "a\n\nb\n\nc\n\nd\n\ne\n\nf",
        ),
        ('<p>a <span class="ad">b <span>c</span></span>d</p><p hidden>e', "a d"),
        ("<div>" * 5_000 + "deep", "deep"),
        ("<div id=a>a</div><div id=b>b</div><div id=c>c</div>", "a\n\nb\n\nc"),
        ("<nav>only a menu</nav>", ""),
    ],
)
def test_parses_markup_like_a_browser(html, text):
    assert extract_main_text(parse_page(html), None) == text


@pytest.mark.parametrize("depth", [3, 62, 63, 70, 5_000])
def test_removes_boilerplate_at_any_depth(depth):
    inner_html = '<p>a</p><nav><p>b</p>c</nav><div class="ad"><div>d</div>e</div><p>f'
    assert extract_main_text(parse_page("<div>" * depth + inner_html), None) == "a\n\nf"


@pytest.mark.parametrize("depth", [3, 70, 5_000])
def test_deeply_nested_end_tags_do_not_close_outer_elements(depth):
    html = f"<div><article><p>a</p>{'<div>' * depth}b{'</div>' * depth}<p>c</p></article></div>"
    assert extract_main_text(parse_page(html), None) == "a\n\nb\n\nc"


HTML_FRAGMENTS = "<div> </div> <p> </p> <li> <td> <h1> <nav> <article> </article> <div\tid=a> <div\tid=b> x <"


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS.split(" "))).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_aligns_arbitrary_pages_without_losing_blocks(html_pages):
    wrapper = induce_wrapper(*html_pages)
    for page in map(parse_page, html_pages):
        block_indices = sorted(
            index for node in page.tree.walk() for index in node.blocks
        )
        assert block_indices == list(range(len(page.blocks)))
        assert set(extract_main_text(page, wrapper).split("\n\n")) <= {"", *page.blocks}


def test_corpus_matches_reference(spark, corpus):
    expected = [
        (page_id, url, text := by_hand.extract_article_text(html), len(text))
        for page_id, url, html in stored(corpus, "pages", "page_id", "url", "html")
    ]
    assert values(page_articles(spark, corpus)) == sorted(expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_handles_multiple_hosts_and_edge_case_rows(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(html_extraction, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (page_id, f"http://site{host}.example/{page_id}", *make_page(layout, page_id))
        for page_id in range(12)
        for host, layout in enumerate(LAYOUTS)
    ]
    long_text = generate_text(1, 100_000)
    rows += [
        (None, None, None, ""),
        (1, "http://a/", "", ""),
        (2, "nowhere", f"<p>{long_text}", long_text),
    ]
    rows += [(None, "http://b/", "<p>again", "again")] * 4
    pages_df = pages(spark, [row[:3] for row in rows])
    articles_df = extract_articles(pages_df, infer_wrappers(pages_df))
    assert values(articles_df) == in_order(
        (page_id, url, text) for page_id, url, _, text in rows
    )


@pytest.mark.parametrize("broadcast_bytes, partitions", [(0, 5), (1 << 24, 1)])
def test_removes_boilerplate_for_host_with_many_layouts(
    spark, monkeypatch, broadcast_bytes, partitions
):
    monkeypatch.setattr(html_extraction, "MAX_BROADCAST_BYTES", broadcast_bytes)
    layouts = [*map("".join, product("bcfghjk", repeat=3))] * 8
    random.Random(1).shuffle(layouts)
    page_template = '<div class="{}"><p>{}</p><div class="e">Tell a friend</div></div>'
    rows = [
        (
            page_id,
            f"http://site.example/{page_id}",
            page_template.format(layout, generate_text(page_id, 30)),
        )
        for page_id, layout in enumerate(layouts)
    ]
    pages_df = pages(spark, rows).repartition(partitions)
    articles = values(
        extract_articles(pages_df, infer_wrappers(pages_df)), "page_id", "text"
    )
    num_correct = sum(text == generate_text(page_id, 30) for page_id, text in articles)
    assert num_correct == len(articles) == len(rows)


def test_empty_input_returns_no_rows(spark):
    assert extract_articles(
        pages(spark, []), infer_wrappers(pages(spark, []))
    ).isEmpty()
