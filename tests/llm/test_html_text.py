"""Main text of made-up pages whose article is known, with and without markup that names the parts."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from starwright.llm.html_text import branch_importance, extract_main_text, main_text

SCHEMA = "page_id bigint, url string, html string, site string, text string"


@pytest.fixture
def pages(spark):
    return lambda rows: spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("   ", ""), ("plain & simple", "plain & simple"), ("a < b &lt;i&gt;", "a < b <i>"),
    ("<p>one\n two<p>three<br>four<b>fi</b>ve", "one two\nthree fourfive"),
    ("<html><head><title>T</title></head><body><nav><a>menu</a></nav><header>site</header><article><header><h1>H</h1></header>"
     "<p>text<footer>by me</footer></article><footer>end</footer>", "H\ntext\nby me"),
    ('<body class="with-sidebar"><main><p>text</p><div class="sidebar"><p>no</div><form>no</form></main><p>no', "text"),
    ('<div id="cookieNotice">no</div><div>yes</div><section id=comments><article>first!</article></section>', "yes"),
    ("<article><p>x</p><script>if (a < b) '</p>'</script><style>p{}</style><!-- <p>no --><p hidden>no</p>y</article>", "x\ny"),
    ('<p title="a > b">x</p><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>', "x\na\nb\nc\nd\ne"),
    ("<article>x</b></section></article></div>y", "x"), ("<p>open <a href='", "open"), ("<article><p>é&#233;&#x1F600;&nbsp;z", "éé\U0001F600 z"),
])
def test_single_pages(html, text):
    assert main_text(html, set()) == text


def test_deeply_nested_page_keeps_its_text():
    assert main_text("<div>" * 20_000 + "in" + "</div>" * 20_000 + "<p>" + "<b>" * 5_000 + "deep", set()) == "in\ndeep"


def test_branches_that_read_the_same_everywhere_are_cut(pages):
    # Made-up sites whose markup says nothing about its parts.
    rows, expected = [], {}
    for i in range(12):
        body = "".join(f"<p>paragraph {i} {k}</p>" for k in range(1 + i % 4))
        html = f"<div class=x1><p>Home</p><p>About us</p></div><div class=x2><h2>Title {i}</h2>{body}</div><div class=x3>Made here</div>"
        expected[i] = "\n".join([f"Title {i}", *(f"paragraph {i} {k}" for k in range(1 + i % 4))])
        rows.append((i, f"https://Made-up.example:80/{i}", html))
    rows.append((99, "https://other.example/", "<div class=x1><p>Home</p></div>"))
    expected[99] = "Home"
    # A site with copies of one page only.
    rows += [(200 + i, f"http://copies.example/{i}", "<div><p>All</p></div><div class=y>the same</div>") for i in range(10)]
    expected |= {200 + i: "All\nthe same" for i in range(10)}
    found = extract_main_text(pages(rows)).collect()
    assert {r["page_id"]: r["text"] for r in found} == expected
    assert all(r["n_chars"] == len(r["text"]) for r in found)


def test_importance_equals_its_definition(spark):
    # Made-up branch with three layouts; each page has a text of its own and one that half of the pages share.
    html = [f"<div class=a>{'<p>x' * (i % 3)}<p>own {i}{'<p>shared' * (i % 2)}</div>" for i in range(9)]
    found = branch_importance(spark.createDataFrame([("s", h) for h in html], "site string, html string")).collect()
    layouts, texts = Counter(), defaultdict(int)
    for i in range(9):
        layouts[i % 3 + i % 2] += 1
        for text in {f"own {i}", *(["x"] if i % 3 else []), *(["shared"] if i % 2 else [])}:
            texts[text] += 1
    by_layout = -sum(n / 9 * math.log(n / 9, 9) for n in layouts.values())
    by_text = 1 - sum(math.log(n, 9) for n in texts.values()) / len(texts)
    weight = 0.9 ** len(layouts)
    assert [r["pages"] for r in found] == [9]
    assert found[0]["importance"] == pytest.approx((1 - weight) * by_layout + weight * by_text)


def test_odd_rows(pages):
    rows = [(1, None, None), (1, None, "<p>a"), (1, None, "<p>a"), (None, "no host", "<p>b")]
    found = sorted(((r["page_id"] or 0, r["url"] or "", r["text"]) for r in extract_main_text(pages(rows)).collect()))
    assert found == [(0, "no host", "b"), (1, "", ""), (1, "", "a"), (1, "", "a")]
    assert extract_main_text(pages([])).count() == 0
