"""Main texts of made-up pages, alone and with others of their host."""

import random
import time

import pytest
from pyspark.sql import functions as F

from martforge.llm.page_text import extract_text, main_text, parse

NOTICE = "<div>Follow our channel</div>"


def page(number, extra="", body=None):
    text = body or f"<h1>Title {number}</h1><p>Story&nbsp;{number} &amp; <b>more</b>\n text<br>here<p>End {number}"
    return (
        f"<html><head><title>T{number}</title><script>var a='</p>'</script></head><body><nav>Menu</nav>{NOTICE}"
        f"<div>{text}</div><!-- <p>x</p> --><div class='comments'><p>Nice {number}</p></div>{extra}<footer>&copy; x</footer></body></html>"
    )


def texts_of(spark, pages, url="http://h.com/x"):
    rows = spark.createDataFrame([(i, url, p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    return [r["text"] for r in extract_text(rows.repartition(3)).orderBy("key").collect()]


@pytest.mark.parametrize("pages", [3, 6, 90])
def test_template_and_marked_parts_go(spark, pages):
    assert texts_of(spark, [page(i) for i in range(pages)]) == [f"Title {i}\nStory {i} & more text here\nEnd {i}" for i in range(pages)]


def test_template_after_long_texts_of_any_length_goes(spark):
    bodies = ["".join(f"<p>Part {n} of the long story {i}</p>" for n in range(120 + 9 * i)) for i in range(6)]
    texts = texts_of(spark, [f"<body>{body}{NOTICE}</body>" for body in bodies])
    assert texts == ["\n".join(f"Part {n} of the long story {i}" for n in range(120 + 9 * i)) for i in range(6)]


def test_shared_paragraphs_of_articles_stay(spark):
    articles = [f"<p>A paragraph that all share.</p><p>Longest paragraph, of its own, with number {i}.</p>" for i in range(6)]
    texts = texts_of(spark, [f"<body>{NOTICE}<article>{a}</article></body>" for a in articles])
    assert texts == [f"A paragraph that all share.\nLongest paragraph, of its own, with number {i}." for i in range(6)]


def test_articles_that_all_pages_repeat_go(spark):
    promo = "<article><h2>About us</h2><p>We write.</p></article>"
    texts = texts_of(spark, [f"<body>{promo}<article><p>Hello.</p><p>A longer story with number {i}.</p></article></body>" for i in range(6)])
    assert texts == [f"Hello.\nA longer story with number {i}." for i in range(6)]


def test_articles_of_near_copies_stay(spark):
    shared = "A story that all of these pages share, word for word."
    texts = texts_of(spark, [f"<body><article>{shared}</article><article>{shared[::-1]}</article><article>{shared} {i}</article></body>" for i in range(6)])
    assert texts == [f"{shared}\n{shared[::-1]}\n{shared} {i}" for i in range(6)]


def test_order_of_pages_changes_nothing(spark):
    """Two layouts and groups of near copies on one host, in two orders."""
    pages = [page(i, NOTICE if i % 2 else "", f"<p>{'word ' * (i % 7 + 1)}{i // 3}</p><p>Own {i}</p>") for i in range(150)]
    order = random.Random(2).sample(range(150), 150)
    shuffled = texts_of(spark, [pages[i] for i in order])
    assert texts_of(spark, pages) == [text for _, text in sorted(zip(order, shuffled, strict=True))]


def test_comments_that_are_articles_go():
    html = "<main class='has-sidebar'><p>Text</p></main><article class='comment'>Nice</article><article id='post'>More</article>"
    assert main_text(html, set()) == "Text\nMore"


def test_single_and_broken_pages():
    broken = ["", "plain &lt;text&gt;", "<p>a<p>b</div></i>", "<article>main</article><p>other", "1 < 2", "a<p>b<div class='x"]
    assert [main_text(html, set()) for html in broken] == ["", "plain <text>", "a\nb", "main", "1 < 2", "a\nb"]
    assert len(main_text("<p>x</p>" * 5000, set())) == 9999


def test_deep_and_unclosed_markup_takes_linear_time(spark):
    assert texts_of(spark, ["<div>" * 3000 + f"deep {i}" + "</div>" * 3000 + f"after {i}" for i in range(3)])[1] == "deep 1\nafter 1"
    start = time.monotonic()
    for part in ("<div ", "<div '", '<a b="', "<!", "<p", "</", "<script", "< "):
        parse("text" + part * 50_000)
        parse(part * 50_000 + ">")
    assert time.monotonic() - start < 20


def test_every_row_comes_back(spark):
    rows = [(i, "http://h.com/x" if i % 3 else None, page(i)) for i in range(80)] + [(None, None, None), (5, "http://h.com/x", page(5))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit(1))
    found = extract_text(pages).collect()
    assert len(found) == len(rows) and all(r["text"] for r in found if r["key"] is not None)
    assert extract_text(pages.limit(0)).count() == 0
