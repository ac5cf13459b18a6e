"""Tests for HTML main-text extraction. All pages are synthetic."""

from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from aerosift.llm.html_extraction import extract_main_text, vote_on_paths
from aerosift.llm.page_layout import PageLayout
from tests.llm.support import random_words
from tests.support import make_df, collect_rows

PAGE_SCHEMA = "page_id bigint, url string, html string, host string, text string, paths string, page string"
BODY = "The body of the article goes on for a while."
MENU = '<ul><li><a href="/">Home</a><li><a href="/a">About us</a></ul>'


def extract_single_page(html):
    page = PageLayout(html)
    return page.text_of(page.best_container())


@pytest.mark.parametrize(
    "html",
    [
        f"<nav>{MENU}</nav><div class=ad>Buy</div><article><h1>Title</h1><p><b>{BODY}<br><p>End</article><footer>c",
        f"<header><h1>Site</h1></header><main><article><header><h1>Title</h1>by me</header><p>{BODY}</p><p>End</p>"
        f"<footer>Tags</footer><section id=comments><p>{BODY * 9}</p></section></article><aside>{BODY}</aside></main>",
        f"<div class='wrap has-sidebar'><div class=x><h1>Title</h1><div class=y><p>{BODY}<p>End</div></div>"
        f"<div class=sidebar>{BODY * 3}</div></div><div class=cookie-notice>{BODY}</div>",
        f"<form><table><tr><td>{MENU}<td><h1>Title</h1>{BODY}<br><br>End<tr><td>All rights reserved</table></form>",
        f"<h1>Title</h1><p>{BODY}</p><div>{MENU}</div><form><p>Sign up</p></form><p hidden>no</p><p>End</p>",
        f"<article><h1>Title</h2><section><p>{BODY}</p></section><div class='ad-slot'>Buy</div><section>End</section>",
        f"<div id=a><h1>Title</h1><div class=b><p>{BODY}</p><script>a</b; x='</div>'</script><p>End</p></div></div>",
        f"<div class=k><h1>Title</h1><p>{BODY}<p>End<div class=j><h3>2 Comments</h3><p>{BODY * 5}</div></div>",
        f"<div class='post comments-open'><h1>Title</h1><p>{BODY} <ins class=ad>Buy</ins><p>End</div><div>Legal</div>",
        f"<b><div class=k><p class=ad>Advertisement</p><h1>Title</h1></b><p>{BODY}<p>End</div><div>Legal</div>",
        f"<div class=sidebar-right><div class=k><h1>Title</h1><p>{BODY}<p>End</div></div><div>All rights reserved",
        f"<article><h1>Title</h1><div class=commentary>{BODY}</div><p>End<ol class=commentList><li>{BODY}</ol>"
        f"<div id=cookiebar>{BODY}</div><ins class=adsbygoogle>Buy</ins></article>",
        f"<div class=masthead><h1>Site</h1>A motto</div><div class=k><h1>Title</h1><p>{BODY}<p>End</div>",
        f"<TITLE>x</TITLE><!-- <p>no</p> --><DIV title='a>b'><H1>Ti<i>t</i>le</H1></span><P>\n {BODY}\t</P>End</DIV>",
    ],
)
def test_removes_boilerplate_across_layouts(html):
    assert extract_single_page(html) == f"Title\n{BODY}\nEnd"


def test_preserves_block_order_and_link_text_and_decodes_entities():
    html = (
        "<article><p>a &amp;amp; &lt;b&gt; &#233;&#xE9;&nbsp; 1 < 2</p><ul><li>one<li>two</ul>"
        "<blockquote>q</blockquote><p><a href=x>only a link</a></p><pre>x\n  y</pre><p>same</p><p>same</p><p> </p>"
    )
    assert (
        extract_single_page(html)
        == "a &amp; <b> éé 1 < 2\none\ntwo\nq\nonly a link\nx y\nsame\nsame"
    )


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_single_page("<article>" + "<div>x" * 20_000).count("x") == 20_000
    assert extract_single_page("<span><h1>x" * 50_000).count("x") == 50_000
    assert (
        extract_single_page("<p><b>word " * 50_000 + "&#" + "9" * 5000).count("word")
        == 50_000
    )


HTML_FRAGMENTS = "<p> </p> <div> </div> <h1> </h1> <td> <li> <a> </a> <header> <nav> <script> <!-- <b <form> ' = x &".split()


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert "\n\n" not in extract_single_page("".join(fragments))


def test_host_vote_selects_article_over_longer_unmarked_comments(
    spark, many_partitions
):
    rng, rows, articles = Random(0), [], []
    for page_id in range(12):
        article = " ".join(random_words(rng, 40))
        comment = " ".join(random_words(rng, 400 if page_id < 2 else 5))
        div_html = f'<div class="k post-{page_id}"><p>{article}</p></div><div class=q><p>{comment}</p></div>'
        table_html = f"<table><tr><td class=r>{comment}<td class=s>{article}</table>"
        html = table_html if page_id % 2 else div_html
        rows.append(
            {
                "page_id": page_id,
                "url": f"https://Blog.Example.com:8/{page_id}",
                "html": html,
            }
        )
        articles.append((page_id, article))
    pages_df = make_df(spark, PAGE_SCHEMA, rows)
    assert extract_single_page(rows[0]["html"]) != articles[0][1]
    paths_df = vote_on_paths(pages_df)
    assert collect_rows(paths_df) == [
        ("blog.example.com", path, 5, 6) for path in ("body>div.k.post-0", "body>td.s")
    ]
    assert collect_rows(extract_main_text(pages_df), "page_id", "text") == articles
    assert (
        collect_rows(
            extract_main_text(pages_df.filter("page_id = 0"), paths_df),
            "page_id",
            "text",
        )
        == articles[:1]
    )


def test_path_voting_is_per_template_within_a_host(spark):
    rng, rows = Random(0), []
    for template in dict.fromkeys(random_words(rng, 400)):
        for comment in ("Nice.", "Nice.", BODY * 9):
            html = f"<div class=k{template}><p>{BODY}</p></div><div class=q{template}><p>{comment}</p></div>"
            rows.append(
                {"page_id": len(rows), "url": "https://many.example/", "html": html}
            )
    assert set(
        collect_rows(extract_main_text(make_df(spark, PAGE_SCHEMA, rows)), "text")
    ) == {(BODY,)}


def test_handles_null_empty_and_duplicate_pages(spark):
    page = {"page_id": 1, "url": "http://a.example/", "html": "<p>one</p>"}
    rows = [
        page,
        page,
        {"page_id": 2, "url": "http://a.example/"},
        {"page_id": 3, "url": "?", "html": ""},
    ]
    extracted_df = extract_main_text(
        make_df(spark, PAGE_SCHEMA, [*rows, {"html": "x"}])
    )
    assert collect_rows(extracted_df, "page_id", "text") == [
        (None, "x"),
        (1, "one"),
        (1, "one"),
        (2, ""),
        (3, ""),
    ]
