"""Web pages: article blocks are kept whole, everything around them goes."""

from __future__ import annotations

import html
import re

from quayside.llm import jobs
from quayside.llm.wrappers import fold, main_texts, merge, wrapper


def expected(page: str) -> str:
    """The given pages mark their article; its blocks end at headings and paragraphs."""
    article = re.search(r"<article>(.*?)</article>", page, re.S)[1]
    blocks = [" ".join(html.unescape(re.sub("<[^>]+>", " ", b)).split()) for b in re.split(r"</?(?:p|h1)>", article)]
    return "\n".join(b for b in blocks if b)


def test_given_pages(spark, medium):
    pages = {r.page_id: r for r in spark.read.parquet(f"{medium}/pages.parquet").collect()}
    got = jobs.page_texts(spark, medium).collect()
    assert {r.page_id for r in got} == set(pages) and len(got) == len(pages)
    for r in got:
        assert r.text == expected(pages[r.page_id].html) and r.n_chars == len(r.text) and r.url == pages[r.page_id].url


# Made up for the test: a site that marks no article, with all that may surround one.
PAGE = """<html><head><title>Site</title></head><body><header><h2>Site name</h2></header>
<div class="cookie-notice">We use cookies</div><div class="menu"><a href="/">Home</a></div><p>Since 1999</p>
<div class="text"><h1>{title}</h1>{body}</div>{more}<aside>Read on</aside><form>Your name <input></form>
<div id="comments"><p>First!</p></div><script>if (a < b) "</p>"</script><footer>&copy; Site</footer></body></html>"""


def test_unmarked_articles_and_odd_pages(spark):
    rows = [(i, f"https://www.site.example/{i}", PAGE.format(
        title=f"Title {i}", body="".join(f"<p>Text <b>{i}</b>&nbsp;&lt;{j}\n x</p>" for j in range(1 + i % 4)),
        more='<div class="sidebar">Side</div>' * (i % 2))) for i in range(12)]
    rows += [(100, "https://other.example", None), (101, None, ""), (102, "not a url", "<p>Only <i>this</i> &amp; that"),
             (103, "https://third.example/a", "<article><p>Same</p></article>"),
             (103, "https://third.example/a", "<article><p>Same</p></article>"), (104, "http://x.example", "<!-- open <p>a")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    got = sorted((r.page_id, r.text) for r in main_texts(df).collect())
    for i, text in got[:12]:
        assert text == "\n".join([f"Title {i}", *(f"Text {i} <{j} x" for j in range(1 + i % 4))])
    assert got[12:] == [(100, ""), (101, ""), (102, "Only this & that"), (103, "Same"), (103, "Same"), (104, "")]
    assert main_texts(df.limit(0)).count() == 0


def test_hosts_with_one_page_keep_all_its_main_text(spark):
    # Made up for the test: a host with a single page, and one with copies of a single page.
    page = "<nav>Home</nav><h1>Title</h1><p>a</p><p>b</p><h2>More</h2><div>alone</div><footer>Site</footer>"
    rows = [(1, "https://one.example/a", page), (2, "https://two.example/a", page), (3, "https://two.example/b", page)]
    got = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in got) == [(i, "Title\na\nb\nMore\nalone") for i in (1, 2, 3)]


def test_wrappers_have_slots_optional_parts_and_repeated_groups():
    a = wrapper("<div><h1>A</h1><p>same</p><ul><li>1</li><li>2</li></ul></div>")
    b = wrapper("<div><h1>B</h1><p>same</p><hr><ul><li>1</li></ul></div>")
    whole = merge(a, b)
    assert [x for x in whole if x[0] == "hr"] == [["hr", True, None]]
    texts = {x[0]: x[2] for x in whole if "#" in x[0]}
    assert texts["(h1·#·/h1)+"] is None and texts["(p·#·/p)+"] == "same"
    assert fold(" li # /li li # /li") == fold(" li # /li") == ("(li·#·/li)+",)


def test_class_names_that_only_mention_a_sidebar_or_a_search_lose_no_text(spark):
    # Made up for the test: layouts, links and charts of an article whose classes hold words of menus and adverts.
    pages = {
        '<div class="layout has-sidebar"><article><p>Whole text</p></article><div class="sidebar">Menu</div></div>': "Whole text",
        '<article><p>See <a class="related">this page</a> for the whole story.</p></article>': "See this page for the whole story.",
        '<article><p>a</p><div class="search-results-chart">Numbers</div><div class="search-box">Find</div></article>': "a\nNumbers",
    }
    rows = [(i, f"http://h{i}.example/x", page) for i, page in enumerate(pages)]
    got = main_texts(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == dict(enumerate(pages.values()))
