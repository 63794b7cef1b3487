import random
import time

import pytest
from pyspark.sql import functions as F

from farebox.llm.page_text import dense_parts, main_text, main_text_column

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><p>no";</script></head><body>
<header>Site</header><nav><ul><li><a href="/x">Menu</a></li></ul></nav><!-- <p>ad</p> --><div class="ad big">Buy <p>now</p></div>
<article><header><h1>A&amp;B &lt;i&gt;</h1></header><p><b>First
 line<br>goes&nbsp;on</b>.<p>To.</p><aside>Side</aside><div class="article-header">Sub</div><p data-x="a>b">Last</p>
<section id="comments"><p>Reader</p></section></article>
<form><input name=q>Find</form><footer>&copy; foot</footer></body></html>"""


def test_keeps_the_article_only():
    assert main_text(PAGE) == "A&B <i>\n\nFirst line goes on.\n\nTo.\n\nSub\n\nLast"


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<p></p>", ""), ("plain &eacute; text", "plain é text"), ("<script>only", ""),
    ("<nav>Menu</nav><p>Long text of the page.</p><p>More.</p><footer>x</footer>", "Long text of the page.\n\nMore."),
    ("<article><p>cut off", "cut off"), ("<article><p class=ad>Buy<p>Text</article>", "Text"),
    ("<article>a < b</article>", "a < b"), ("<p>a</p><aside>" + "ad " * 50 + "</aside><p>the longer part</p>", "a\n\nthe longer part"),
    ('<div><p>First part.</p><div class="ad">Buy</div><p>Second, longer part.</p><div class="share">Post</div></div>'
     "<div>Third.</div><aside>Side</aside>End.", "First part.\n\nSecond, longer part.\n\nThird.\n\nEnd."),
])
def test_odd_pages(html, text):
    assert main_text(html) == text


def test_very_long_page():
    assert main_text("<article>" + "<p>word</p>" * 200_000).count("word") == 200_000


def test_column(spark):
    df = spark.createDataFrame([(1, PAGE, "t"), (2, None, None)], "page_id long, html string, text string")
    got = df.withColumn("main", main_text_column(F.col("html"))).orderBy("page_id").collect()
    assert [r["main"] for r in got] == [main_text(PAGE), ""]
    assert df.limit(0).select(main_text_column(F.col("html"))).collect() == []


# Made-up text for the tests, long enough to be dense.
LONG = "The council met on Monday to talk about the old bridge and the new road that is to replace it in two years or three."


@pytest.mark.parametrize("html, text", [
    # End tags that HTML lets authors leave out.
    (f'<ul><li class="share">Post it<li class="share">Mail it</ul><p>{LONG}', LONG),
    # Ids are places in a text, and class names count whole.
    (f'<section id="related-work"><h2 id="search-results">Results</h2><p class="notice-period">{LONG}</p></section>', f"Results\n\n{LONG}"),
    # A teaser in an article element beside the main text.
    (f"<article><p>Read this too.</p></article><div><p>{LONG}</p><p>{LONG}</p></div>", f"{LONG}\n\n{LONG}"),
    # A menu and a footer that no markup names.
    (f"<div><a href=a>Home</a> <a href=b>News</a></div><h1>Title</h1><div><p>{LONG}</p><p>Short.</p></div><div>About us</div><p>© 2024 Us</p>",
     f"Title\n\n{LONG}\n\nShort."),
    # Short parts and adverts between dense ones.
    (f"<div>{LONG}</div><div class=ad>Buy</div><div>Yes.</div><ul><li><a>x</a><li><a>y</a></ul><div>{LONG}</div>", f"{LONG}\n\nYes.\n\n{LONG}"),
    # A section that was never closed.
    (f"<body><div class=ad>Buy<p>{LONG}</p><p>{LONG}</p></body>", f"{LONG}\n\n{LONG}"),
    (f"<p title='a>b' lang=it's>{LONG}</p>", LONG),
])
def test_pages_without_clear_markup(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("broken", ["<a href=\"x", "<a title='", "<p <", "<!-", "</", "<li><div>", "<b class=", "&amp", "<p>\"'"])
def test_broken_markup_takes_time_in_proportion(broken):
    began = time.process_time()
    main_text(broken * (1_000_000 // len(broken)))
    # In proportion to the square of its length it would take many minutes.
    assert time.process_time() - began < 20


def test_dense_parts_against_every_window():
    rng = random.Random(6)
    for _ in range(300):
        lengths = [rng.choice((0, 0, 5, 30, 90)) for _ in range(rng.randrange(12))]
        window = rng.randrange(1, 5)
        covered = set()
        for start in range(1 - window, len(lengths)):
            inside = [i for i in range(start, start + window) if 0 <= i < len(lengths)]
            if sum(lengths[i] for i in inside) >= 60:
                covered.update(inside)
        assert {i for surge, dive in dense_parts(lengths, window, 60) for i in range(surge, dive)} == covered
