"""Tests for HTML text extraction. All pages are synthetic, and many are deliberately malformed."""

import random
import re

import pytest

from tests.comparing import collect_sorted_rows
from tutormart.llm.html_text import extract_text, render_page
from tutormart.operators.frames import create_literal_df

PAGES = {
    "<title>T</title><h1>Head</h1>one <b> two</b>\n th<i>ree</i>": "Head\n\none two three",
    "<p>one<p>two<br>three<br><div>four</div><div>five": "one\n\ntwo\nthree\n\nfour\nfive",
    "a&nbsp;&amp;&#233; &copy 1 < 2<!-- no --><![if x]>": "a &é © 1 < 2",
    "<script>w('</p>')</script><style>p{}</style><template><p>no</template>yes": "yes",
    "<p hidden>no<p style='color:red;DISPLAY: none'>no<p>yes<noscript>no</noscript>": "yes",
    "<div style='visibility:hidden'>no<b style='visibility:visible'>yes</b></div>": "yes",
    "<style>.x,#y{display:none}@media print{p{display:none}}</style>"
    "<p class='w x'>no<p>yes<i id=y>no</i>": "yes",
    "<details><summary>yes</summary>no</details><dialog>no</dialog>": "yes",
    "<ol start=9><li>a<ul><li>b<li>c<br>d</ul><li>e</ol>": "9. a\n   - b\n   - c\n     d\n10. e",
    "<pre>\n  a  b\n\n c</pre><blockquote>d<br>e</blockquote>": "  a  b\n\n c\n\n  d\n  e",
    "<dl><dt>a<dd>b<dt>c</dl>": "a\n  b\nc",
    "<table><caption>C<th>id<th>name<tr><td>1000<td>b</table>": "C\nid    name\n1000  b",
    "<table><tr><td rowspan=2>a<td>b<br>c<td>d<tr><td colspan=2>long": "a  b  d\n   c\n   long",
    "<table><tr><td>日本<td>x<tr><td>a<td>y<tr hidden><td>no</table>": "日本  x\na     y",
    "<table><td>a<td><table><td>b<td>c<tr><td>d</table></table>": "a  b  c\n   d",
    "</div></table><td>a</p>b": "a\n\nb",
    "<style>.tab.on{display:block}.tab{display:none}</style>"
    "<p class='tab on'>yes<p class=tab>no": "yes",
    "<style>.a{display:none}.b{display:block}</style><p class='b a'>yes": "yes",
    "<style>NAV b, div > i{display:none}</style><nav><p><b>no</b></nav>"
    "<div><i>no</i><b><i>yes": "yes",
    "<style>p{display:none}html.js body#home p{display:block}</style>"
    "<html class=js><body id=home><p>yes": "yes",
    "<style>.x{display:none !important}p:hover,p+p{display:none}</style>"
    "<p class=x style='display:block'>no<p>yes": "yes",
    "<b><p>one</b> line</p>two": "one line\n\ntwo",
    "<span><div hidden>no</span>no</div>yes": "yes",
    "<a hidden><div><p>no</a>yes": "yes",
    "<i><ol><li>a</i> b<li>c</ol>": "1. a b\n2. c",
}


@pytest.mark.parametrize("html", PAGES)
def test_render_page_returns_visible_text(html):
    assert render_page(html) == PAGES[html]


def test_malformed_html_renders_each_visible_word_once():
    rng = random.Random(10)
    tag_names = "a b p div li ul ol table tr td th tbody caption h1 pre br dd dl option x-y".split()
    tags = [
        template.format(name)
        for name in tag_names
        for template in ("<{}>", "<{}>", "</{}>", "<{}/>")
    ]
    for _ in range(500):
        words = [f"w{i}w" for i in range(60)]
        html = "".join(rng.choice(tags) + word for word in words)
        assert sorted(re.findall(r"w\d+w", render_page(html))) == sorted(words)


@pytest.mark.parametrize("opening", ["<div>", "<ul><li>", "<table><td>", "<b>", "<p>"])
def test_deeply_nested_and_long_pages_are_not_truncated(opening):
    assert render_page(f"{opening}x " * 3000).count("x") == 3000


@pytest.mark.parametrize("opening", ["<div>", "<font>"])
@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<div hidden><p>no</p></div>yes", "yes"),
        ("<table><tr><td>a<td>b<tr><td>ccc<td>d</table>", "a    b\nccc  d"),
        ("<ol><li>a<ul><li>b</ul><li>c</ol>", "1. a\n   - b\n2. c"),
        ("<style>main p>b{display:none}</style><p>yes<b>no</b>", "yes"),
    ],
)
def test_unclosed_wrappers_do_not_affect_visibility_or_layout(opening, html, text):
    assert render_page(f"<main>{opening * 5000}{html}") == text


def test_deeply_nested_list_is_indented_at_every_level():
    lines = render_page("<ul><li>x" * 1500).split("\n")
    assert lines == [f"{'  ' * level}- x" for level in range(1500)]


def test_extract_text_handles_edge_cases_and_empty_input(spark):
    pages = [
        (1, None, "x"),
        (2, "", "x"),
        (3, "<p>a", None),
        (3, "<p>a", None),
        (None, "<", ""),
    ]
    schema = "page_id long, html string, text string"
    texts_df = extract_text(create_literal_df(spark, pages, schema)).select(
        "page_id", "text"
    )
    assert collect_sorted_rows(texts_df) == [
        (1, ""),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (None, "<"),
    ]
    assert extract_text(create_literal_df(spark, [], schema)).isEmpty()
