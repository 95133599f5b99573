"""Main-text extraction: held-out made pages, the stored pages, and odd markup."""

import html
import random
import re

import numpy as np

from framelake.llm import pages
from framelake.llm.block_model import labelled, made_page, trained
from framelake.llm.html_blocks import blocks, features


def test_blocks_of_odd_markup():
    text = lambda page: [b.text for b in blocks(page)]
    assert text("") == [] and text("plain &amp; simple") == ["plain & simple"]
    assert text("<p>a <b>b</b>c<br>d<p>e</p> f <!-- x <p> -->g") == ["a bc d", "e", "f g"]
    assert text("<SCRIPT>if (a<b) '</p>'</SCRIPT >x<style>p{}</style><div title='a>b'>y") == ["x", "y"]
    assert text("1 < 2 <i>&lt;i&gt;\n\t</i></nope> <script>cut") == ["1 < 2 <i>"]
    assert len(text("<div>" * 3000 + "deep")) == 1 and text("<b" * 2000)


def test_held_out_made_pages():
    rng = random.Random(99)
    made = [made_page(rng) for _ in range(300)]
    found = [blocks(page) for page, _ in made]
    assert all(len(b) == len(labels) for b, (_, labels) in zip(found, made))
    chances = labelled(trained(), [features(b) for b in found])
    right = np.concatenate([(c >= 0.5) == labels for c, (_, labels) in zip(chances, made)])
    assert right.mean() > 0.97


def test_stored_pages(spark, small_dir):
    source = {r.page_id: r.html for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    rows = pages.main_texts(spark, small_dir).collect()
    assert {r.page_id for r in rows} == set(source)
    wrong = 0
    for r in rows:
        article = re.search(r"<article>(.*?)(</article>|\Z)", source[r.page_id], re.S)[1]
        parts = [" ".join(html.unescape(re.sub(r"<[^>]*>", " ", p)).split()) for p in re.split(r"</?(?:p|h1)>", article)]
        wrong += r.text != "\n".join(filter(None, parts))
        assert r.n_chars == len(r.text)
    assert wrong <= 0.01 * len(rows)


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, None, "t"), (1, None, "", "t"), (None, "u", "<nav>menu</nav>", "t")], "page_id long, url string, html string, text string")
    assert [(r.text, r.n_chars) for r in pages.extract(rows).collect()] == [("", 0)] * 3
    assert pages.extract(rows.limit(0)).count() == 0
