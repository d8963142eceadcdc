"""Main text of pages made up for these tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from oddsframe.llm import main_text
from oddsframe.llm.html_text import page_blocks
from oddsframe.llm.main_text import extract_main_text, repeated_words


def texts(spark, pages, **options):
    rows = [(i, url, html) for i, (url, html) in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("other")).withColumn("page", F.lit(1))
    return [r.text for r in extract_main_text(table, ["page_id"], **options).orderBy("page_id").collect()]


def test_blocks_of_a_page():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="with-sidebar">
      <nav><ul><li><a href="/">Home</a><li>About</ul></nav><!-- <p>no</p> --><div id='cookie-notice'>We use cookies</div>
      <article><header><h1>Fish &amp; chips&hellip;</h1></header><p><b>One<br>two&nbsp;three<p>Four <span class="ad">BUY</span> five
      <blockquote>Six</blockquote><form>Name <input></form><footer>Tags</footer></article>
      <section class="userComments"><article class="comment"><p>First!</p></article></section><p>Loose</p></body></html>"""
    assert page_blocks(page) == [
        ("f", "Home"), ("f", "About"), ("f", "We use cookies"), ("a", "Fish & chips…"), ("a", "One two three"), ("a", "Four five"),
        ("f", "BUY"), ("a", "Six"), ("f", "Name"), ("f", "Tags"), ("f", "First!"), ("o", "Loose")]


def test_broken_markup():
    assert page_blocks("a < b <p>c <i>d</b></i> &am; e <!-- f") == [("o", "a < b"), ("o", "c d &am; e")]
    assert page_blocks("<p title='x>y</p>") == []
    assert page_blocks("<main>x<script>y") == [("m", "x")]
    assert page_blocks("<div>" * 50_000 + "x" + "<b class=ad>" * 50_000 + "y") == [("o", "x"), ("f", "y")]
    assert page_blocks("") == []


def test_words_covered_by_shared_runs():
    rng = random.Random(9)
    for _ in range(100):
        pages = [[rng.randrange(3) for _ in range(rng.randint(1, 12))] for _ in range(rng.randint(1, 6))]
        bodies, least = np.array([rng.randrange(4) for _ in pages]), rng.randint(1, 4)
        holders = {}
        for page, body in zip(pages, bodies.tolist()):
            for i in range(len(page) - least + 1):
                holders.setdefault(tuple(page[i : i + least]), set()).add(body)
        want = [
            max((len(holders[tuple(page[i : i + least])]) for i in range(max(0, k - least + 1), min(k, len(page) - least) + 1)), default=0)
            for page in pages for k in range(len(page))]
        got = repeated_words(np.concatenate(pages), np.repeat(np.arange(len(pages)), [len(p) for p in pages]), bodies, least)
        # Runs cut off by a page's end have one holder.
        assert [max(1, w) for w in want] == [max(1, g) for g in got.tolist()]


def test_boilerplate_without_helpful_markup(spark):
    frame = "<div>All the news that we could find today</div><div>{}</div><div>{}</div><div>Copyright by the people who wrote this page</div>"
    pages = [(f"http://news.example/{i}", frame.format(f"Story {i} has " + " ".join(f"word{i}x{k}" for k in range(30)), f"End {i}")) for i in range(9)]
    pages.append(("http://other.example/", frame.format("Alone", "here")))
    got = texts(spark, pages)
    assert [t.split("\n")[0][:8] for t in got[:9]] == [f"Story {i} " for i in range(9)]
    assert [t.split("\n")[1:] for t in got[:9]] == [[f"End {i}"] for i in range(9)]
    assert got[9].split("\n") == ["All the news that we could find today", "Alone", "here", "Copyright by the people who wrote this page"]


def test_articles_keep_passages_that_few_pages_share(spark):
    shared, notice = "a passage that every fourth article of this host quotes", "subscribe now to get our letter every single day"
    pages = [(f"http://host.example/{i}", f"<article><h1>Title {i}</h1><p>{shared if i % 4 == 0 else f'text {i}'}</p><p>{notice}</p></article>") for i in range(40)]
    assert texts(spark, pages) == [f"Title {i}\n{shared if i % 4 == 0 else f'text {i}'}" for i in range(40)]
    copies = [(f"http://host.example/{i}", "<article><p>the same article stands on every page of this host</p></article>") for i in range(40)]
    assert set(texts(spark, copies)) == {"the same article stands on every page of this host"}


def test_odd_rows_and_large_hosts(spark, monkeypatch):
    monkeypatch.setattr(main_text, "GROUP_CHARS", 2000)
    long_page = "<article>" + "<p>word &lt; other</p>" * 20_000 + "</article>"
    pages = [(None, None), ("http://a.example", ""), ("no url", "<p>x</p>"), ("http://a.example", long_page)]
    pages += [(f"http://a.example/{i}", f"<nav>menu</nav><article>only {i}</article>") for i in range(200)]
    assert texts(spark, pages) == ["", "", "x", "\n".join(["word < other"] * 20_000), *[f"only {i}" for i in range(200)]]
    assert texts(spark, pages[:1]) == [""]
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string"), ["page_id"]).count() == 0


def test_text_does_not_depend_on_how_a_host_is_dealt(spark, monkeypatch):
    rng = random.Random(4)
    words = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    # Passages that 1 to 12 of 100 pages share: five pages are the least for boilerplate.
    passages = {n: words(12) for n in range(1, 13)}
    pages = []
    for i in range(100):
        shared = "".join(f"<p>{text}</p>" for n, text in passages.items() if (i * 37 + n * 11) % 100 < n)
        pages.append((f"http://a.example/{i}", f"<p>{words(20)}</p>{shared}<p>{words(9)}</p>"))
    notice = words(10)
    pages += [(f"http://b.example/{i}", f"<article><p>{words(15)}</p>{f'<p>{notice}</p>' if i % 5 < 3 else ''}</article>") for i in range(40)]
    pages += [(f"http://a.example/copy{i}", pages[i % 3][1]) for i in range(60)]
    # One article with many frames counts once, wherever its pages are.
    article = words(10)
    pages += [(f"http://a.example/same{i}", f"<nav>{words(9)}</nav><article>{article}</article><p>{passages[5 + i % 2]}</p>") for i in range(60)]
    whole = texts(spark, pages)
    assert [any(text in page for page in whole) for text in passages.values()] == [n < 5 for n in passages]
    assert not any(notice in page for page in whole)
    for size in (8000, 1500):
        monkeypatch.setattr(main_text, "GROUP_CHARS", size)
        assert texts(spark, pages) == whole
