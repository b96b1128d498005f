import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtide.llm.html_text import extract_text, render

CASES = {
    "<h1>Title</h1><p>one\n  <b>two</b>three<p>four<br>five<br><br>six": "Title\n\none twothree\n\nfour\nfive\n\nsix",
    "<div><div>a</div></div><div>b</div>c": "a\nb\nc",
    "<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li>e</ul>": "* a\n  9. b\n  10. c\n      d\n* e",
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>said</blockquote>": "term\n  meaning\nnext\n\n  said",
    "<table><caption>T<tr><th>name<th>n<tr><td>pineapple<td>3</table>": "T\nname       n\npineapple  3",
    "<table><td rowspan=2>a<td>b<tr><td>c<tr><td colspan=2>wide</table>": "a  b\n   c\nwide",
    "<table><tr><td>日本<td>x<br>y<tr><td>a<td>z</table>": "日本  x\n      y\na     z",
    "<table><tr><td><table><td>in<td>ner</table><td>out</tr>stray</table>": "stray\nin  ner  out",
    "<pre>\n  keep\n\n   this</pre>": "  keep\n\n   this",
    "<head><title>no</title><style>p{}</style><script>a<b;'</p>'</script><body>yes<!-- <p>no -->": "yes",
    "<p hidden>no<p>yes<span style='Display: none !important'>no</span><template><td>no</template>": "yes",
    "<i style='visibility:hidden'>no<b style='visibility:visible'>yes</b></i>": "yes",
    "<details><summary>yes</summary>no<p>no</details><details open>too</details><dialog>no</dialog>": "yes\ntoo",
    "<a title='a > b'>1 < 2 &amp; 3&nbsp;&#x41;</a></div><svg><title/><text>!</text></svg>": "1 < 2 & 3 A!",
    "cut <a href='off": "cut",
}


@pytest.mark.parametrize(("page", "text"), CASES.items())
def test_layout(page, text):
    assert render(page) == text


STYLESHEET_CASES = {
    ".ad, #c { color: red; DISPLAY: none !important }": "a",
    "@import 'x'; /* b { display: none } */ I { visibility: hidden }": "a b",
    "#c { display: inline } .note { display: none } b { display: inline }": "a c",
    ".note { display: none } .ad { display: block }": "a\nb",
    ".AD, p .ad, .ad:hover { display: none } @media print { b { display: none } }": "a b c",
    ".note { display: none } div > .ad { display: block }": "a b",
    "@media (min-width: 9em) { i { display: block } } .note { display: none": "a c",
}
STYLED_HTML = "a <b class='ad note'>b</b> <i id=c class=note>c</i>"


@pytest.mark.parametrize(("sheet", "text"), STYLESHEET_CASES.items())
def test_stylesheet_removes_only_unambiguously_hidden_elements(sheet, text):
    assert render(f"<style>{sheet}</style>{STYLED_HTML}") == text


def test_inline_styles_take_precedence_and_print_or_template_stylesheets_are_ignored():
    assert (
        render(
            "<style>#x { display: none }</style><b id=x style='display: inline'>yes</b>"
        )
        == "yes"
    )
    assert render("<style media=print>b { display: none }</style><b>yes</b>") == "yes"
    assert (
        render("<template><style>b { display: none }</style></template><b>yes</b>")
        == "yes"
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*"{};,.#> ", "/*", "*/", "b", "@media", "display:none", "display:block"]
        )
    )
)
def test_parses_arbitrary_stylesheets(tokens):
    assert render(f"<style>{''.join(tokens)}</style>{STYLED_HTML}").startswith("a")


TAGS = "p div b a ul ol li table tbody tr td th caption form pre dl dt dd h1 br select option".split()


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]),
        max_size=40,
    )
)
def test_malformed_html_renders_each_word_exactly_once(tags):
    page = "".join(f"{tag} w{i} " for i, tag in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)", render(page)))) == list(
        range(len(tags))
    )


@settings(deadline=None, database=None)
@given(st.text("<>&;#'\"=/!-ap1é"))
def test_escaped_text_round_trips_and_arbitrary_strings_render(text):
    assert render(f"<p>{html.escape(text)}</p>") == text
    assert isinstance(render(text), str)


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<b>", "<table><td>", "<ul><li>", "<p><button>", "&#" + "9" * 5000],
)
def test_deep_nesting_preserves_text(opening):
    assert render(opening * 3000 + "deep<i hidden>no</i>").endswith("deep")


def test_handles_edge_cases_column_conflicts_and_empty_input(spark):
    pages = [None, "", "<p>a", "<p>a", "<p>word</p>" * 60_000]
    pages = spark.createDataFrame(
        [(None, page, 7) for page in pages], "page_id long, html string, text int"
    )
    assert [row.text for row in extract_text(pages).collect()] == [
        None,
        "",
        "a",
        "a",
        "\n\n".join(["word"] * 60_000),
    ]
    assert extract_text(pages.limit(0)).collect() == []
