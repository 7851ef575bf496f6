"""Main text of pages: alignment against brute force, and markup as found on the web."""

import random

import pytest

from tillroll.llm import page_text


def longest(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


def test_shared_lines_are_a_longest_common_subsequence():
    draw = random.Random(2)
    for _ in range(3000):
        a, b = draw.choices("abcde", k=draw.randrange(10)), draw.choices("abcd", k=draw.randrange(10))
        shared = [a[i] for i in sorted(page_text.shared_lines(a, b))]
        left = iter(b)
        assert all(line in left for line in shared) and len(shared) == longest(a, b)


@pytest.mark.parametrize("html, text", [
    ('<body class="home no-sidebar"><div>Menu</div><article><h1>A</h1><p>b</p></article>', "A\nb"),
    ('<article><header class="article-header"><h1>A</h1></header><p class="share-price">b</p></article>', "A\nb"),
    ('<article><p title="5" tall">a</p><p>b', "a\nb"),
    ('<main class="content"><p data-id="ad" title="x > y">a</p><div class="comment-list">no</div></main>', "a"),
    ('<header class="site-header">no</header><div class="top-menu big">no</div><p>a<br>b', "a b"),
    ('<div id="comments"><p>no</div><div><p>a &lt;b&gt;\n c', "a <b> c"),
])
def test_markup(html, text):
    assert page_text.own_text(page_text.page_lines(html)) == text


def test_an_unmarked_article_keeps_what_it_quotes(spark):
    page = "<div>Menu</div><div><h1>{}</h1><p>A passage that several articles quote.</p><p>{}</p></div><div>Imprint</div>"
    rows = [(i, f"http://a/{i}", page.format(f"Title {i}", f"Text {i}")) for i in range(4)] + [(9, None, ""), (10, None, None)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in page_text.extract_text(table.coalesce(1)).collect()}
    assert found == {i: f"Title {i}\nA passage that several articles quote.\nText {i}" for i in range(4)} | {9: "", 10: ""}
    assert page_text.extract_text(table.limit(0)).count() == 0
