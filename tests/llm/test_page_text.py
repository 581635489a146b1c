"""Main texts of web pages: site elements go, articles stay whole.  All pages are made up for the tests."""

from __future__ import annotations

import random

import pytest

from flowkit.llm.page_text import DEEPEST, Page, main_texts, wording

PAGES = {
    "headline": ("<article><h1>A  B</h1><p>one\n two<p>three</article>", "A B one two three"),
    "references": ("<article>a &lt;b&gt; &amp;amp; &copy &#x41;&nbsp;c</article>", "a <b> &amp; © A c"),
    "inline": ("<article><p>ex<b>act</b>ly<br>so<!-- x -->me</article>", "exactly some"),
    "around": ("<body><header>Top</header><nav>Menu</nav><article>Text</article><footer>End</footer>", "Text"),
    "inside": ("<article>a<aside>x</aside><form>x</form><div class='share-box'>x</div><footer>x</footer>b</article>", "a b"),
    "comments": ("<article>Long enough text</article><section id=comments><article class=comment>Me too</article></section>",
                 "Long enough text"),
    "wrapped": ("<form><div class='page has-sidebar'><div class='main menu'><article>Text</article></div></div></form>", "Text"),
    "scripts": ("<article>a<script>if (a < b) '</p>'</script><style>p{}</style>b</article>", "ab"),
    "quoted": ("<article><p title='a > b'>text</p></article>", "text"),
    "no article": ("<title>T</title><div class='sidebar'>x</div><p>One</p><p>Two", "One Two"),
    "main": ("<div>x</div><main><p>Text</p></main>", "Text"),
    "hidden": ("<article>a<p hidden>x</p>b<dialog>x</dialog></article>", "a b"),
    "broken off": ("<article><p>Text and <a href=\"http", "Text and"),
    "stray tags": ("</div><article></b>a</i>b</article>", "ab"),
    "named for adverts": ("<article class='post ad-free'>Text</article>", "Text"),
    "empty": ("", ""), "null": (None, ""), "blank": (" \n", ""), "no text": ("<article></article>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_text_of_a_page(name):
    source, text = PAGES[name]
    assert Page(source).text() == text


def test_stray_end_tags_part_blocks():
    assert Page("<article>a</section>b</article>").text() == "a b"


def test_deep_and_long_pages():
    deep = "<div>" * (DEEPEST * 20) + "deep" + "</i></div>" * (DEEPEST * 20)
    assert Page(deep).text() == "deep"
    assert Page("<article>" + "<p>some words</p>" * 100_000 + "</article>").text() == "some words " * 99_999 + "some words"


def test_near_copies_have_the_same_wording_mostly():
    words = [f"w{i}" for i in range(300)]
    other = [f"v{i}" for i in range(300)]
    same = sum(wording(" ".join(words[:i] + ["new"] + words[i + 1:])) == wording(" ".join(words)) for i in range(300))
    assert same > 280 and wording(" ".join(words)) != wording(" ".join(other))
    assert wording("") != wording("a")


def site_pages(count: int) -> list[tuple[int, str, str]]:
    """Pages without telling names or classes: a box that is the same everywhere, and an article's own text."""
    pick = random.Random(1)
    out = []
    for i in range(count):
        body = " ".join(f"word{pick.randrange(10_000)}" for _ in range(40))
        out.append((i, f"https://site.example/{i}", f"<div><div>Our offices are open daily</div><div><p>{body}</p>"
                                                   f"<p>All rights reserved.</p></div></div>"))
    return out


def test_repeated_elements_go_and_repeated_paragraphs_stay(spark):
    rows = site_pages(12)
    lone = [(100, "https://other.example/", rows[0][2]), (101, None, rows[1][2]), (102, "no url", rows[2][2])]
    texts = {r.page_id: r.text for r in main_texts(
        spark.createDataFrame(rows + lone, "page_id long, url string, html string")).collect()}
    assert len(texts) == 15
    for i in range(12):
        assert texts[i].startswith("word") and texts[i].endswith("All rights reserved.")
    for i in (100, 101, 102):
        assert texts[i].startswith("Our offices are open daily word")


def test_copies_of_an_article_do_not_make_it_part_of_the_site(spark):
    """Twenty copies of one page, with one word changed in some, keep all their text."""
    source = site_pages(1)[0][2]
    rows = [(i, f"https://site.example/{i}", source.replace("reserved", f"reserved{i % 4}")) for i in range(20)]
    texts = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert all(r.text.startswith("Our offices") for r in texts.collect())


def test_odd_tables(spark):
    schema = "page_id long, url string, html string, text string, _host string, host string, digest int"
    rows = [(1, "https://a.example", "<p>a", "old", "x", "y", 1)] * 2 + [(None, None, None, None, None, None, None)]
    out = main_texts(spark.createDataFrame(rows, schema))
    assert out.columns == ["page_id", "url", "html", "_host", "host", "digest", "text"]
    assert sorted(r.text for r in out.collect()) == ["", "a", "a"]
    assert main_texts(spark.createDataFrame([], schema)).count() == 0
