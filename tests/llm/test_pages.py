"""Url rules and article extraction on small made-up pages."""

import time

import pytest

from tidepool.llm.site_tree import extract_articles, page_text
from tidepool.llm.url_filter import judge_urls


def test_urls(spark):
    cases = {
        "http://A.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://x.net/de/": ("x.net", "/de/", "net/", "block"),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "https://example.com": ("example.com", "", None, "allow"),
        "ftp://x.net?u=http://y.org/fr/": ("x.net", "", None, "allow"),
        "http://casino.example.com/": ("casino.example.com", "/", None, "block"),
        "http://casinos.example.com/": ("casinos.example.com", "/", None, "allow"),
        "http://a.com/free-free": ("a.com", "/free-free", None, "allow"),
        "http://a.com/free-bets": ("a.com", "/free-bets", None, "block"),
        "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = [(r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).orderBy("page_id").collect()]
    assert got == list(cases.values())
    assert judge_urls(pages.limit(0)).isEmpty()


def test_articles_without_templates(spark):
    page = lambda i: (
        f"<html><head><title>T</title><script>var a='</p>';</script></head><body><nav>menu</nav><div class='x1'>Buy now</div>"
        f"<article><h1>Head {i}</h1><p>One <b>b</b>old\n &amp; two{i}<br>three<p>Four</article><div id='comments'>me too</div>"
        f"<footer>&copy;</footer></body></html>"
    )
    rows = [(i, "http://a.com/1", page(i)) for i in range(12)] + [(20, None, None), (21, "http://b.com", ""), (22, "http://b.com", "plain")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_articles(pages).collect()}
    text = "Head 3 One bold & two3 three Four"
    assert got[3] == (text, len(text)) and got[20] == got[21] == ("", 0) and got[22] == ("plain", 5)
    assert extract_articles(pages.limit(0)).isEmpty()


def test_constant_lines_and_copies_leave_articles(spark):
    page = lambda text: f"<body><a href='#x'>Skip to content</a><div class='wrap'>Welcome<article><p>{text}</p></article></div></body>"
    rows = [(i, "http://a.com/1", page(f"Story {i}")) for i in range(12)]
    rows += [(i, "http://b.com/1", page("Copied story")) for i in range(20, 80)] + [(80, "http://b.com/2", page("Other story"))]
    rows += [(i, "http://c.com/1", page("Copied story" if i < 160 else f"Story {i}")) for i in range(100, 172)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_articles(pages).collect()}
    assert [got[i] for i in range(12)] == [f"Story {i}" for i in range(12)]
    assert got[20].endswith("Copied story") and got[80].endswith("Other story")
    assert (got[100], got[171]) == ("Copied story", "Story 171")


def test_names_skip_boxes_but_not_layouts():
    shown = page_text
    for name in ("content has-sidebar", "no-comments", "with-banner", "widget"):
        assert shown(f"<div class='{name}'><article>Story</article><div class='share'>Send</div></div>") == "Story", name
    assert shown("<div id='sidebar'><main><p>Story</main></div><div class='widget-2'>Ad</div>") == "Story"
    assert shown("<article>Story</article><div id='comments'><article>Me too</article></div>") == "Story"
    assert shown("<div class='has-sidebar'>Story<div class='left sidebar'>Links</div></div>") == "Story"


def test_boxes_by_first_and_last_word():
    boxes = ("header", "site-header", "left-sidebar", "top-menu", "cookie-bar", "leftSidebar2", "ad_slot", "x comments-area")
    for name in boxes:
        assert page_text(f"<div class='{name}'>Box</div><article>Story</article>") == "Story", name
    for html in ("<div class='article-header'>Story</div>", "<h2 id='comments'>Story</h2>", "<header>Story</header>"):
        assert page_text(f"<article>{html}</article>") == "Story", html
    assert page_text("<p>Let <math><mi>x</mi></math> be one") == "Let x be one"
    assert page_text("a<span class='ad'>Buy</span>b<br>c</p>d") == "ab c d"


def test_common_parts_of_articles_stay_and_those_around_go(spark):
    page = lambda i: (
        f"<div class='top'><div class='slogan'>We care</div><p>Hello</div><main><h2>Background</h2><p>Story {i}</main><div class='x'>The end"
        if i < 12 else f"<div class='slogan'>We care</div><div class='body'><h2>Background</h2><p>Story {i}</div>"
    )
    rows = [(i, f"http://{'a' if i < 12 else 'b'}.com/{i}", page(i), i, "x") for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, row long, blocks string")
    got = {r.page_id: r.text for r in extract_articles(pages).collect()}
    assert got[3] == "Background Story 3" and got[30] == "Story 30"


@pytest.mark.parametrize("html", ["<b>x" * 20_000, "<div>" * 20_000 + "x", "<p><div>" + "<b>" * 20_000 + "<p>x</p>" * 20_000, "<table><tr><td>x" * 10_000])
def test_broken_pages_take_linear_time(html):
    from tidepool.llm.site_tree import read_page, shown_by_nodes

    start = time.process_time()
    shown_by_nodes(*read_page(html, {}))
    assert time.process_time() - start < 2


def test_workers_need_no_package():
    """What is sent to workers runs where the package cannot be imported."""
    import subprocess
    import sys

    from pyspark import cloudpickle

    code = cloudpickle.dumps(page_text)
    run = "import sys; sys.path = [p for p in sys.path if p]; from pyspark import cloudpickle; " \
          "f = cloudpickle.loads(sys.stdin.buffer.read()); print(f('<nav>a</nav><p>b')); assert 'tidepool' not in sys.modules"
    done = subprocess.run([sys.executable, "-c", run], input=code, capture_output=True, cwd="/")
    assert done.stdout == b"b\n", done.stderr.decode()
