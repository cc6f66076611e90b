import html
import random
import re
from itertools import zip_longest

import pytest

from lobbyledger.llm import queries
from lobbyledger.llm.extraction import extract_text
from lobbyledger.llm.html_layout import Layout, render_page
from tests.llm.corpora import sort_rows

LAYOUTS = {
    "blocks": ("<h1>A</h1>b<div>c</div><div>d</div><p>e<p>f", "A\n\nb\nc\nd\n\ne\n\nf"),
    "inline": ("a <b> b</b>c\n\t<i></i> d&nbsp;&amp;&#x41;&lt", "a bc d\xa0&A<"),
    "breaks": (
        "<br>a <br> b<br><br>c</br>d<br><p>e</p></p>f",
        "a\nb\n\nc\nd\n\ne\n\nf",
    ),
    "preformatted": ("<pre>\n a\r\n\n  <b>b</b></pre>c  d", " a\n\n  b\n\nc d"),
    "head": (
        "<!DOCTYPE x><head><title>t<b></title><meta>a<script>'</p>'</script >b",
        "ab",
    ),
    "comments": ("a<!-- <p> -->b<!-->c<?x?>d<![CDATA[e]]>f<!-- g", "abcdf"),
    "no markup": ("1 < 2 <3 <a title='>' href=x/y>z</a> <", "1 < 2 <3 z <"),
    "hidden": (
        "<p hidden>a<p>b<i STYLE='x:y; Display : None'>c</i><template><p>d</template>",
        "b",
    ),
    "hidden item": ("<ol><li>a<li hidden>b<li>c</ol><dialog>d</dialog>", "1. a\n2. c"),
    "shown again": (
        '<p style="visibility:hidden">a<b style="visibility:visible">b</b>c',
        "b",
    ),
    "style sheet": (
        "<style>/* c */.x,#y{display:none}p.x{display:block}@media print{b{display:none}}</style>"
        "<i class='w x'>a</i><i id=y>b</i><b>c</b><p class=x>d",
        "c\n\nd",
    ),
    "active tab": (
        "<style>.tabs>.tab.on{display:block}.tabs>.tab{display:none}</style>"
        "<div class=tabs><p class=tab>a<p class='tab on'>b<p><i class=tab>c</i></div>",
        "b\n\nc",
    ),
    "descendants": (
        "<style>html .home NAV b{display:none}a:hover b,i+b{display:none}</style>"
        "<body class=home><nav><i><b>a</b>b</i></nav><a><b>c</b></a>",
        "b\nc",
    ),
    "later rule": (
        "<style>.b{display:none}.a{display:inline}</style><i class='a b'>a",
        "a",
    ),
    "important": (
        "<style>i{display:none ! important}#x{display:none}[data-off='1']{display:none}</style>"
        "<i style=display:inline>a</i><b id=x style=display:inline>b</b><b data-off=1>c",
        "b",
    ),
    "display": (
        "<div style=display:inline>a</div>b<i style=display:block>c</i>d",
        "ab\nc\nd",
    ),
    "nested lists": (
        "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li>e</ul>f",
        "* a\n  9. b\n     c\n  10. d\n* e\n\nf",
    ),
    "reversed list": ("<ol reversed><li>a<li value=7>b<li>c</ol>", "3. a\n7. b\n6. c"),
    "terms": ("<dl><dt>a<dd>b<dt>c</dl><blockquote>d<br>e", "a\n  b\nc\n\n  d\n  e"),
    "misnested": ("<b>a<p>b</b>c</p>d</div>e", "a\n\nbc\n\nde"),
    "table": (
        "<table><caption>T<th>Name<th>N<tr><td>a<td align=right>5<tr><td>漢字漢<td>100</table>",
        "T\nName    N\na         5\n漢字漢  100",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide cell<td>z<tr><td>b<td>c<br>d<td>e</table>",
        "a  wide cell  z\n   b  c       e\n      d",
    ),
    "nested table": (
        "<table><td><table><td>a<td>b<tr><td>cc<td>d</table><td>e</table>",
        "a   b  e\ncc  d",
    ),
    "strays in a table": (
        "<table>a<tfoot><td>f<tbody><tr><b>c</b><td>d</table>",
        "ac\n\nd\nf",
    ),
    "media": (
        "<style>i,u{display:none}@media screen{i{display:inline}}"
        "@media only screen and (max-width:600px),print{b{display:none}}"
        "@media not print{@media (min-width: 40em){u{display:inline}s{display:none}}}</style>"
        "<style media=print>b{display:none}</style><i>a</i><b>b</b><u>c</u><s>d</s>",
        "abc",
    ),
    "inert style": ("<template><style>p{display:none}</style></template><p>a", "a"),
    "details": (
        "<details>a<summary>b</summary>c</details><details open>d</details>",
        "b\nd",
    ),
    "hidden body": ("<body hidden>a", ""),
    "list types": (
        "<ol type=a start=26><li>a<li>b<li type=I value=1994>c<li value=0>d",
        "z. a\naa. b\nMCMXCIV. c\n0. d",
    ),
    "drawing": ("<svg><title>t</title><style/><path/><text>a</text></svg>b", "ab"),
}


@pytest.mark.parametrize("page, text", LAYOUTS.values(), ids=LAYOUTS)
def test_renders_expected_layout(page, text):
    assert render_page(page) == text


def test_preserves_all_words_in_malformed_html():
    rng = random.Random(1)
    tags = "p b a li ul ol dd table tr td th tbody caption div pre h1 h2 br select option".split()
    for _ in range(1500):
        words = [f"w{i}" for i in range(rng.randrange(40))]
        page = "".join(
            f"<{rng.choice(['', '', '/'])}{rng.choice(tags)}"
            f"{rng.choice(['', '', ' colspan=3', ' rowspan=2', ' rowspan=0'])}> {word} "
            for word in words
        )
        assert sorted(re.findall(r"w\d+", render_page(page))) == sorted(words), page


@pytest.mark.parametrize(
    "part", ["<div>x", "<ul><li>x", "<table><td>x", "<b>x", "&#1" * 9 + "x"]
)
def test_handles_deep_nesting(part):
    assert render_page(part * 3000 + "&#" + "9" * 5000).count("x") == 3000


@pytest.mark.parametrize(
    "name", ["hidden", "hidden item", "nested lists", "spans", "nested table"]
)
def test_leading_unclosed_tags_do_not_affect_layout(name):
    page, text = LAYOUTS[name]
    assert render_page("<font><div>" * 20_000 + "</font>" * 10_000 + page) == text


def test_exceeding_max_nesting_preserves_words():
    for page, text in LAYOUTS.values():
        assert sorted(render_page(page, Layout(max_nesting=0)).split()) == sorted(
            text.split()
        )


def random_block(rng, depth, in_list=False):
    """Return a random block's HTML, its expected lines, and whether blank lines surround it."""
    kind = rng.choice(
        ["div", "p", "hidden", *["blockquote", "ul", "ol", "table"] * bool(depth)]
    )
    if kind in ("div", "p"):
        word = "w" * rng.randint(1, 9)
        return f"<{kind}> a\n <b>{word}</b></{kind}>", [f"a {word}"], kind == "p"
    if kind == "hidden":
        return "<div><p hidden>no</p>yes</div>", ["yes"], False
    children = [
        random_flow(rng, depth - 1, in_list or kind in ("ul", "ol")) for _ in range(4)
    ]
    if kind == "blockquote":
        markup, lines = children[0]
        return (
            f"<blockquote>{markup}</blockquote>",
            [f"  {line}".rstrip() for line in lines],
            True,
        )
    if kind == "table":
        width = max(len(line) for _, lines in children[::2] for line in lines) + 2
        rows = [
            zip_longest(children[n][1], children[n + 1][1], fillvalue="")
            for n in (0, 2)
        ]
        lines = [
            f"{left:{width}}{right}".rstrip() for row in rows for left, right in row
        ]
        return (
            "<table><td>{}<td>{}<tr><td>{}<td>{}</table>".format(*next(zip(*children))),
            lines,
            True,
        )
    markup, rendered = "".join(f"<li>{markup}" for markup, _ in children[:2]), []
    for marker, (_, lines) in zip(
        ["1. ", "2. "] if kind == "ol" else ["* "] * 2, children
    ):
        rendered += [
            marker + lines[0],
            *[(" " * len(marker) + s).rstrip() for s in lines[1:]],
        ]
    return f"<{kind}>{markup}</{kind}>", rendered, not in_list


def random_flow(rng, depth, in_list=False):
    first, second = (
        random_block(rng, d, in_list) for d in rng.sample([depth, depth // 2], 2)
    )
    return first[0] + second[0], first[1] + [""] * (first[2] or second[2]) + second[1]


def test_random_html_trees_match_reference_layout():
    rng = random.Random(1)
    for _ in range(200):
        page, lines = random_flow(rng, 3)
        assert render_page(page) == "\n".join(lines), page


def test_long_selector_on_deeply_nested_page_avoids_backtracking():
    rule = "div " * 60 + "b{display:none}"
    assert (
        render_page(f"<style>{rule}</style><b>a</b>{'<div>' * 100}<b>b</b><i>c</i>")
        == "a\nc"
    )


def test_preserves_visible_characters_in_sample_pages(spark, data_dir):
    text_by_id = dict(
        queries.page_texts(spark, data_dir).select("page_id", "text").collect()
    )
    for page in queries.read_table(spark, data_dir, "pages").collect():
        stripped = re.sub(
            r"(?s)<head>.*?</head>|<.*?>", "", page.html.replace("<li>", "*")
        )
        assert "".join(text_by_id.pop(page.page_id).split()) == "".join(
            html.unescape(stripped).split()
        )
    assert not text_by_id


def test_handles_edge_case_pages(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (3, "b"),
        (3, "b"),
        (4, "<p>c d" * 50_000),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, html string").selectExpr(
        "*", "0 AS text"
    )
    texts = ["", "", "a", "b", "b", "\n\n".join(["c d"] * 50_000)]
    expected = [(page_id, text) for (page_id, _), text in zip(rows, texts)]
    assert sort_rows(extract_text(pages_df).collect()) == sort_rows(expected)
