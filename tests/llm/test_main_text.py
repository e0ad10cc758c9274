import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import to_sorted_tuples, random_text, table
from tillhouse.llm import plans
from tillhouse.llm.main_text import (
    Weights,
    extract_main_text,
    fit_weights,
    extract_page_text,
)
from tillhouse.llm.min_cut import min_cut_source_side

# All pages and reader comments in this module are synthetic.
FIRST, SECOND, THIRD, OTHER = (random_text(n, 45).capitalize() + "." for n in range(4))
ARTICLE_HTML = f"<h1>A title</h1><p>{FIRST}</p><p>Yes</p><h2>More</h2><p>{SECOND}</p>"
ARTICLE_TEXT = f"A title\n{FIRST}\nYes\nMore\n{SECOND}"
LINKS = "".join(f'<li><a href="/{n}">{random_text(n, 3)}</a>' for n in range(6))
COMMENTS_HTML = f"<div><b>reader</b><p>{OTHER} {THIRD}</p></div>" * 8
MENU = f"<div><ul>{LINKS}</ul></div>"

LAYOUTS = {
    "semantic": f"""
        <header><h1>Site</h1></header><nav>{MENU}</nav>
        <main><article>{ARTICLE_HTML}</article><aside><p>{OTHER}</p></aside></main>
        <footer>{OTHER}</footer>""",
    "classes": f"""
        <body class="has-sidebar"><div id="cookieBar">{OTHER}</div>
        <div class="wrap with-sidebar">
            <div class="post">{ARTICLE_HTML}</div><div class=sidebar><p>{OTHER}</div>
        </div>
        <div id="comments">{COMMENTS_HTML}""",
    "unnamed": f"""
        {MENU}<div><div>{ARTICLE_HTML}</div><div><h3>Hot</h3><ul>{LINKS}</ul></div></div>
        <div>&copy; 2020 Somebody. All rights reserved.</div>""",
    "unnamed with remarks": f"""
        <div>We use cookies.</div><div>{ARTICLE_HTML}</div><div><h3>8 Comments</h3>{COMMENTS_HTML}</div>""",
    "table": f"""
        <table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<td>{OTHER}
        <tr><td colspan=3>Contact us</table>""",
    "flat": f'<a href="/">Home</a> | <a href="/a">About</a>{ARTICLE_HTML}<hr><small>© Somebody</small>',
    "wrapped in a form": f"""
        <form><div class=menu>{LINKS}</div><div>{ARTICLE_HTML}</div><button>Go</button></form>""",
    "inserts": f"""
        <article><header><h1>A title</h1></header><p>{FIRST}<div class="ad-slot">{OTHER}</div>
        <p>Yes<form><label>Mail</label><textarea><p>{OTHER}</textarea></form>
        <h2>More</h2><p hidden>{OTHER}<p style="display: none">{OTHER}<p>{SECOND}
        <footer>Tags</footer>
        <section class="comments"><article class="content">{COMMENTS_HTML}</article></section>
        </article>""",
    "sections": f"""
        <article><h1>A title</h1><section><p>{FIRST}</p><p>Yes</p></section>
        <section><h2>More</h2><div>{SECOND}</div></section></article>
        <article><p>{OTHER}</article>""",
    "split": f"""
        {MENU}<div><h1>A title</h1><div><p>{FIRST}</p><p>Yes</p></div><div>Advertisement</div>
        <div><h2>More</h2><p>{SECOND}</p></div></div><div>{OTHER}</div>""",
    "long unnamed remarks": f"""
        {MENU}<div>{ARTICLE_HTML}</div><div>{f"<div><p>{OTHER}</p></div>" * 30}</div>""",
    "site name as the title": f"""
        <div><div><h1>Site</h1></div>{MENU}<div>{ARTICLE_HTML.replace("h1>", "h2>")}</div>
        <div><p>{OTHER}</p><p>Bye.</p></div></div>""",
    "sections without a title": f"""
        {MENU}<div class=x1><h2>A title</h2><p>{FIRST}<p>Yes</div><div class=x2>{OTHER}</div>
        <div class=x1><h2>More</h2><p>{SECOND}</div>""",
    "title above the text": f"""
        {MENU}<h1>A title</h1><div>{ARTICLE_HTML.partition("</h1>")[2]}</div><div>{OTHER}</div>""",
    "paragraphs as divs": f"{MENU}<div>{ARTICLE_HTML.replace('p>', 'div>')}</div><div>Bye</div>",
    "scripts": f"""
        <head><title>No</title><style>p{{}}</style><script>a="<p>no</p>"</SCRIPT>
        <!-- <p>no -->{ARTICLE_HTML}""",
}


@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 9)), max_size=14
    ),
)
def test_min_cut_finds_minimum_cost_labelling(node_scores, edges):
    def compute_cost(labels):
        unary_cost = sum(
            abs(score)
            for score, label in zip(node_scores, labels)
            if label != (score > 0)
        )
        return unary_cost + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        ), sum(labels)

    best_labels = min(product([False, True], repeat=7), key=compute_cost)
    assert min_cut_source_side(node_scores, edges) == {
        node for node in range(7) if best_labels[node]
    }


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_article_from_each_layout(name):
    assert extract_page_text(LAYOUTS[name]) == ARTICLE_TEXT


def test_neighbour_weights_retain_low_scoring_block():
    page = f'<article><p>{FIRST}<p><a href="/x">See here</a><p>{SECOND}</article>'
    assert "See here" in extract_page_text(page)
    assert "See here" not in extract_page_text(page, Weights(adjacent=0, same_holder=0))


@pytest.mark.parametrize(
    "insert",
    [
        "<script src=/a/b/>var words = 'Not for reading.';</script>",
        '<script src="a.js"/><svg/>',
        "<video>This browser cannot play it.</video><canvas>Nor can it draw.</canvas>",
        "<span class=advert>Buy <span>these</span> shoes today.</span>",
        '<ins class="adsbygoogle">Cheap flights.</ins><small id=cookieNote>You agree.</small>',
        "<span hidden>Never closed",
        f"<section id=newsletter><h3>Newsletter</h3><p>{OTHER}</p></section>",
    ],
)
def test_removes_boilerplate_embedded_in_article(insert):
    page = f"<article><p>{FIRST}</p>{insert}<p>{SECOND}</p></article>"
    assert extract_page_text(page) == f"{FIRST}\n{SECOND}"


@pytest.mark.parametrize(
    "part, text",
    [
        ("<p>One <span style='display:none'>unseen </span>line.</p>", "One line."),
        (
            "<p>A <x-term>term</x-term> and <math><mi>x</mi></math> too.</p>",
            "A term and x too.",
        ),
        ('<p>A <img class=ad>plain <a href="/?id=ad">link</a>.</p>', "A plain link."),
        ("<pre>x = 1 <span class=comment># one</span></pre>", "x = 1 # one"),
        (
            '<p><a href="/r">The report.</a><h2><a href="#two">Two</a></h2>',
            "The report.\nTwo",
        ),
        ('<h2 id="side-effects">Side effects</h2>', "Side effects"),
        (
            "<section id=legal-history><h2>Legal history</h2><p>Yes</section>",
            "Legal history\nYes",
        ),
    ],
)
def test_keeps_article_content_that_resembles_boilerplate(part, text):
    page = f"<article><p>{FIRST}</p>{part}<p>{SECOND}</p></article>"
    assert extract_page_text(page) == f"{FIRST}\n{text}\n{SECOND}"


def test_normalizes_html_entities_whitespace_and_inline_markup():
    page = '<article><p title="a>b"> A&amp;B&#33; <b>bo</b>ld\n\t&lt;i&gt;'
    page += "&nbsp;1 < 2<br>next &amp;lt;</article>"
    assert extract_page_text(page) == "A&B! bold <i> 1 < 2 next &lt;"


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/!&#;='\" x9", "<p", "<div>", "</p>", "<![", "<!--", "<a href", "<h1>"]
        )
    )
)
def test_handles_arbitrary_input(fragments):
    assert "\n\n" not in extract_page_text("".join(fragments))


@pytest.mark.parametrize(
    "unit",
    ["<div>x", '<a href="', "<!--", "<p>word. ", "</b>", "<script>", "9", "<p a='"],
)
def test_handles_very_long_malformed_pages(unit):
    assert len(extract_page_text("&#" + unit * 50_000)) < 10 * 50_000


def test_handles_edge_case_rows_and_empty_table(spark):
    schema = {"page_id": "int64", "url": "string", "html": "string", "text": "string"}
    article_row = (None, None, "<article><p>Ünï 😀.</p></article>", "clash")
    rows = [
        article_row,
        article_row,
        (1, "u", None, None),
        (2, "u", "", ""),
        (3, "u", f"<nav>{LINKS}</nav>", ""),
    ]
    expected = [(None, None, "Ünï 😀.", 6)] * 2 + [(n, "u", "", 0) for n in (1, 2, 3)]
    assert to_sorted_tuples(
        extract_main_text(table(spark, rows, **schema))
    ) == to_sorted_tuples(expected)
    assert extract_main_text(table(spark, [], **schema)).count() == 0


def test_fitted_weights_generalize_to_unseen_layouts(spark):
    # The training labels exclude titles, which the default weights would keep.
    pages = list(LAYOUTS.values())
    body_text = ARTICLE_TEXT.removeprefix("A title\n")
    titled_pages = [page for page in pages if "<h1>A title" in page]
    weights = fit_weights(
        table(
            spark,
            [(page, body_text) for page in titled_pages[3:]],
            html="string",
            text="string",
        )
    )
    assert [extract_page_text(page, weights) for page in titled_pages[:3]] == [
        body_text
    ] * 3
    assert (
        fit_weights(table(spark, [(None, None)], html="string", text="string"))
        == Weights()
    )


def test_text_extracted_from_sample_pages_matches_article_element(spark, data_root):
    def get_article_text(page):
        blocks = re.split(
            "<p>|</h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    data_dir = str(data_root / "sf0.1")
    expected = {
        row.page_id: get_article_text(row.html)
        for row in plans.read_table(spark, data_dir, "pages").collect()
    }
    assert (
        dict(plans.page_articles(spark, data_dir).select("page_id", "text").collect())
        == expected
    )
