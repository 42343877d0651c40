from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordertrail.llm import jobs
from ordertrail.llm.html_text import extract_text, render
from tests.llm.corpora import collect_sorted, read_sample_rows

PAGES = {
    "inline spacing": ("a<b>b</b>  <i> c\n</i>d &amp;&nbsp;&#233;", "ab c d &\xa0é"),
    "block spacing": (
        "<h1>T</h1><div>a</div><div><div>b</div></div><p>c<br>d<br><br>e</p>f",
        "T\n\na\nb\n\nc\nd\n\ne\n\nf",
    ),
    "implied paragraph ends": ("<p hidden><b>x<p>a<div>b</div></p>c", "a\n\nb\n\nc"),
    "implied body": (
        "<head><title>t</title><meta charset=x>shown<p>too",
        "shown\n\ntoo",
    ),
    "scripts": (
        '<script>var t="</p><p>x";</script><style>p{}</style><!-- <p>c --><noscript>n</noscript>a',
        "a",
    ),
    "hidden": (
        '<div hidden><p>x</div><span style="color:red; DISPLAY : none">y</span><template>z</template>a',
        "a",
    ),
    "visibility": (
        '<div style="visibility:hidden">x<b>y</b><i style="visibility:visible">a</i></div>',
        "a",
    ),
    "folded": (
        "<details><summary>s</summary>x<p>y</details><details open>o</details><dialog>z</dialog>",
        "s\no",
    ),
    "lists": (
        "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e<li value=2>f</ol><li>g</ul>",
        "- a\n- b\n  9. c\n     d\n  10. e\n  2. f\n- g",
    ),
    "hidden item": ("<ol><li>a<li hidden>x<li>b</ol>", "1. a\n2. b"),
    "definitions": ("<dl><dt>a<dd>b<dt>c<dd>d</dl>", "a\n  b\nc\n  d"),
    "preformatted": ("a<pre>\n  x   y\n\n<b>z</b>\n</pre>b", "a\n\n  x   y\n\nz\n\nb"),
    "table": (
        "<table><caption>c<tr><th>name<th>n<tbody><tr><td>日本<td>1<tr><td>longer<td>2</table>",
        "c\nname    n\n日本    1\nlonger  2",
    ),
    "spans": (
        "<table><td rowspan=2>a<td colspan=2>b<td>c<tr><td>d<td>e<td>f</table>",
        "a  b     c\n   d  e  f",
    ),
    "nested table": (
        "<table><tr><td><table><tr><td>a<td>b<tr><td>c</table><td>d</table>",
        "a  b  d\nc",
    ),
    "text outside cells": (
        "<table>x<tr><td>a</div></td><b>y</b></tr></table>",
        "xy\na",
    ),
    "broken": ("<![bogus]>a < b </nothing><p", "a < b"),
}


@pytest.mark.parametrize(("source", "text"), PAGES.values(), ids=PAGES)
def test_layout(source, text):
    assert render(source)[1] == text


TAGS = "a b blockquote br caption dd div dl form h1 h2 li ol option p pre select table tbody td th tr ul".split()


@settings(deadline=None, max_examples=500, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sampled_from(["<", "<", "</"]), st.sampled_from(TAGS)), max_size=25
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    source = "".join(f"{prefix}{tag}> w{i} " for i, (prefix, tag) in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)", render(source)[1]))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "tags", ["<div>", "<ul><li>", "<table><td>", "<blockquote>", "<b></i>", "<p>"]
)
def test_preserves_visible_text_in_deeply_nested_and_long_pages(tags):
    assert render(f"{tags}word " * 5_000 + "<i hidden>word")[1].count("word") == 5_000


def test_null_and_empty_pages_and_titles(spark):
    pages = [
        (1, None),
        (2, ""),
        (3, "<title> A\n&amp; B </title><svg><title>icon</title></svg>c"),
    ]
    result = collect_sorted(
        extract_text(spark.createDataFrame(pages, "page_id long, html string")),
        "page_id",
    )
    assert list(map(tuple, result)) == [(1, None, ""), (2, None, ""), (3, "A & B", "c")]


def test_page_texts_job_preserves_visible_letters_in_sample_pages(spark, data_root):
    result = collect_sorted(
        jobs.page_texts(spark, str(data_root / "sf0.01")), "page_id"
    )
    for row, page in zip(
        result, read_sample_rows(data_root / "sf0.01", "pages"), strict=True
    ):
        visible_text = re.sub(
            r"(?s)<(script|style|title)>.*?</\1>|<!--.*?-->|<[^>]*(>|$)",
            "",
            page["html"],
        )
        assert list(filter(str.isalpha, row.text)) == list(
            filter(str.isalpha, html.unescape(visible_text))
        )


@pytest.mark.parametrize(
    ("head", "text"),
    [
        ("<style>.Ad, #c { color: red; display: none }</style>", "a"),
        ("<style>b.ad.wide{display:none} u.ad{display:none}</style>", "a c"),
        (
            "<style>#c{display:inline} i{display:none} .ad{display:block} .wide{display:none}</style>",
            "a c",
        ),
        ("<style>u{display:none} i{visibility:hidden}</style>", "a b"),
        (
            "<style>@import 'x'; u{display:none !important} /* b{display:none} */</style>",
            "b c",
        ),
        (
            "<style media='screen'>b{display:none}</style><style media=print>i{display:none}</style>",
            "a c",
        ),
        ("<style>@media print{b{display:none}} i{display:none}</style>", "a b"),
        ("<style>nav b, i:hover, :is(p, b, q), i[lang]{display:none}</style>", "a b c"),
        (
            "<style>b,i{display:none} p>b{display:inline} @media (min-width:9em){i{display:inline}}</style>",
            "a b c",
        ),
        (
            "<!-- <style>b{display:none}</style> --><noscript><style>i{display:none}</style></noscript>",
            "a b c",
        ),
        ("<style>" + "{([/" * 50_000 + "</style>", "a b c"),
    ],
    ids=lambda value: value[:40],
)
def test_drops_only_elements_unambiguously_hidden_by_css(head, text):
    body = (
        '<p><u style="display:inline">a</u> <b class="ad wide">b</b> <i id=c>c</i></p>'
    )
    assert render(head + body)[1] == render(body + head)[1] == text
