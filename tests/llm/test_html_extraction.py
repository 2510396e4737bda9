"""Tests for HTML main-text extraction. All sites, articles and reader comments are synthetic."""

import random
from itertools import product

import pytest

from ratehouse.llm.html_extraction import extract_main_text, infer_wrappers
from ratehouse.llm.html_tokens import parse_page
from ratehouse.llm.main_text import extract_article_text
from ratehouse.llm.wrappers import MOST_TERMS, Term, Wrapper
from tests.llm.corpus import generate_text, sort_rows

LAYOUTS = {
    "semantic.example": (
        "<!DOCTYPE html><html><head><title>{title}</title><script>var p='</p>';</script></head>"
        "<body><header><h1>Site</h1></header><nav>{menu}</nav><div class=ad>{blurb}</div><main>"
        "<article><header><h1>{title}</h1><p>by {name}</p></header>{body}<aside>{blurb}</aside>"
        "</article><section id='comments'>{comments}</section></main><footer>{blurb}</footer>"
    ),
    "named.example": (
        "<form><div class='page has-sidebar'><div id=topMenu>{menu}</div><div class=cookie-notice>"
        "{blurb}</div><div class=post><h1>{title}</h1><div class=post-body>{body}</div></div>"
        "<div class=sidebar><p>{blurb}<p>{blurb}</div>"
        "<div class=comments>{comments}</div></div></form>"
    ),
    "opaque.example": (
        "<div class=qa>{menu}</div><div class=qb>We use biscuits on this site, please agree.</div>"
        "<div class=qc><div class=qd><h1>{title}</h1>{body}<div class=qe>Tell your friends</div>"
        "</div><div class=qf><h3>Replies</h3>{comments}</div></div><div class=qg>{blurb}</div>"
    ),
    "bare.example": (
        "<div>{menu}</div><div>{blurb}</div><div><h1>{title}</h1>{body}</div><div>{comments}</div>"
        "<div>All rights reserved by the bare site.</div>"
    ),
    "apart.example": (
        "<header>{menu}<h1>{title}</h1><p>{blurb}</header><div class='story-body with-ads'>{body}"
        "</div><div><article><p>{blurb}</article></div><section>{comments}</section>"
    ),
    "chatty.example": (
        "<div id=a><h1>{title}</h1>{body}</div><div id=b><p>{name}: {blurb}<p>{blurb} {blurb}</div>"
    ),
    "table.example": (
        "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{blurb}<tr><td>Written by hand.</table>"
    ),
}


def make_page(host, page_id):
    """Return the HTML of a synthetic page and its expected article text."""
    rng = random.Random(f"{host} {page_id}")

    def make_text(min_words, max_words):
        return generate_text(rng.random(), rng.randint(min_words, max_words))

    title, body, blocks = make_text(3, 8), "", []
    for template in ["<p>{}</p>", *rng.choices(BLOCK_TEMPLATES, k=rng.randrange(8))]:
        texts = [
            make_text(3, 5) if "h2" in template else make_text(20, 70)
            for _ in range(template.count("{}"))
        ]
        body += template.format(*texts)
        blocks += [" ".join(texts)] if "<a" in template else texts
    links = "".join(
        f"<li><a href=/x>{make_text(1, 2)}</a>" for _ in range(3 + page_id % 4)
    )
    comment_template = "<div><div>{}</div><p>{}</p></div>"
    html = LAYOUTS[host].format(
        title=title,
        body=body,
        name=make_text(2, 2),
        blurb=make_text(8, 20),
        menu=f"<ul>{links}</ul>",
        comments="".join(
            comment_template.format(make_text(1, 2), make_text(20, 90))
            for _ in range(page_id % 6)
        ),
    )
    return html, "\n\n".join([title, *blocks])


BLOCK_TEMPLATES = [
    "<p>{}</p>",
    "<p>\n  {}\n",
    "<p><b>{}</b> <a href='/a>b'>{}</a>\t{}</p>",
    "<h2>{}</h2>",
    "<blockquote><p>{}</p></blockquote>",
    "<ul><li>{}<li>{}</ul>",
]


def pages(spark, rows):
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(3)
    return pages_df.selectExpr("*", "1 AS host", "2 AS text", "3 AS wrapper")


def fit_wrapper(*sources):
    wrapper = Wrapper()
    for source in sources:
        wrapper.absorb_page(parse_page(source))
    return wrapper


def extract_single_page(source):
    return extract_article_text(parse_page(source), fit_wrapper(source).root)


@pytest.mark.parametrize("host", LAYOUTS)
def test_extracts_articles_for_each_layout(host):
    sources, articles = zip(*(make_page(host, page_id) for page_id in range(60)))
    wrapper = fit_wrapper(*sources)
    assert (
        tuple(
            extract_article_text(parse_page(source), wrapper.root) for source in sources
        )
        == articles
    )


def test_handles_multiple_hosts_and_edge_case_rows(spark):
    cases = [
        (
            page_id,
            f"https://user@{host.title()}:8080/{page_id}",
            *make_page(host, page_id),
        )
        for page_id in range(40)
        for host in LAYOUTS
    ]
    long_text = generate_text("long", 100_000)
    cases += [
        (100, None, *make_page("semantic.example", 1)),
        (None, "not a url", "plain text", "plain text"),
        (101, "http://semantic.example/", None, ""),
        (102, "http://semantic.example/", "", ""),
        (
            105,
            "http://opaque.example/",
            LAYOUTS["opaque.example"].split("</div>")[1],
            "",
        ),
        (103, "http://long.example/", f"<p>{long_text}", long_text),
        *[(104, "http://copies.example/", *make_page("semantic.example", 2))] * 5,
    ]
    result_df = extract_main_text(pages(spark, [case[:3] for case in cases]))
    assert sort_rows(result_df.collect()) == sort_rows(
        (i, url, text) for i, url, _, text in cases
    )


def test_applies_existing_wrappers_to_new_pages(spark):
    url = "http://opaque.example/"
    training_df = pages(
        spark, [(i, url, make_page("opaque.example", i)[0]) for i in range(20)]
    )
    html, article = make_page("opaque.example", 77)
    new_pages_df = pages(spark, [(77, url, html)])
    assert (
        extract_main_text(new_pages_df, infer_wrappers(training_df)).first().text
        == article
    )


def test_handles_empty_input(spark):
    assert extract_main_text(pages(spark, [])).count() == 0


def test_generalizes_mismatches_to_text_slots_optionals_and_repeated_groups():
    wrapper = fit_wrapper(
        "<h1>Prices</h1><dl><dt>tea<dd>one coin or so</dl>",
        "<h1>Prices</h1><h2>Sale</h2><dl><dt>jam<dd>two coins or so<dt>oil<dd>three</dl>",
        "<h1>Prices</h1><dl><dt>rye<dd>four coins or so</dl>",
    )
    expected = (
        "<h1>#fixed</h1>(<h2>#text</h2>)?<dl>(<dt>#text</dt><dd>#text</dd>)+</dl>"
    )
    assert str(wrapper.root) == f"<html>{expected}</html>"
    merged = Wrapper()
    merged.absorb_wrapper(Wrapper.from_bytes(wrapper.to_bytes()))
    assert str(merged.root) == str(wrapper.root)


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "<p>a &amp;amp; b &lt;p&gt; &#233;&eacute;&#x1F642; &amp",
            "a &amp; b <p> éé🙂 &",
        ),
        (
            "<p>1 < 2 <!-- <p>no --> > 0<br>un<i>broken</i><style>p{}</style>",
            "1 < 2 > 0 unbroken",
        ),
        (
            "<P>one</DIV><p hidden>no<p>two<span style='display: none'>no</span>",
            "one\n\ntwo",
        ),
        ("<td>one<br>line<br> <br/>two", "one line\n\ntwo"),
        ("<p>kept<script>never closed <p>no", "kept"),
        ("<nav><a href=/>only a menu</a></nav>", ""),
        pytest.param(
            f"&#{'0' * 9_000}65;&#{'9' * 9_000};", "A\ufffd", id="long numbers"
        ),
        pytest.param("<div>" * 5_000 + "deep" + "</div>" * 5_000, "deep", id="deep"),
    ],
)
def test_handles_malformed_and_unusual_markup(source, text):
    assert extract_single_page(source) == text


def test_preserves_text_when_wrapper_reaches_term_limit():
    names = ["".join(letters) for letters in product("qxzjk", repeat=5)]
    source = "<article>" + "".join(f"<p class='{name}'>{name}</p>" for name in names)
    assert fit_wrapper(source).size == MOST_TERMS
    assert extract_single_page(source) == "\n\n".join(names)


@pytest.mark.parametrize("room", range(14))
def test_removes_comments_regardless_of_remaining_wrapper_capacity(room):
    title = generate_text("title", 5)
    body = generate_text("body", 80)
    comments = (
        f"<div><div>{generate_text(i, 2)}</div><p>{generate_text(str(i), 30)}</div>"
        for i in range(5)
    )
    source = f"<article class='post some-slug'><h1>{title}</h1><p>{body}</p>{''.join(comments)}"
    names = ["".join(letters) for letters in product("qxzjk", repeat=5)]
    filler_terms = [
        Term(f"article.{name}", optional=True)
        for name in names[: MOST_TERMS - 1 - room]
    ]
    wrapper = Wrapper(Term("html", filler_terms, count=len(filler_terms)))
    wrapper.absorb_page(parse_page(source))
    assert (
        extract_article_text(parse_page(source), wrapper.root)
        == extract_single_page(source)
        == f"{title}\n\n{body}"
    )
