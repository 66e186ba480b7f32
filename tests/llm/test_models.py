"""Trained operators: held-out accuracy, and fixed results where a page or text leaves no choice."""

import time

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import html, language


def test_unseen_layouts():
    trees = html.train()
    pages = [html.Page(x) for x in html.layouts(100, seed=99)]
    right = sum(p.text(html.decode(np.array(p.parents), trees.log_odds(p.features()))) == p.text(np.array(p.marked)) for p in pages)
    assert right >= 90


def test_kept_elements_have_kept_parents():
    rng = np.random.default_rng(1)
    parents = np.array([-1] + [rng.integers(0, i) for i in range(1, 200)])
    kept = html.decode(parents, rng.normal(size=200))
    assert all(kept[parents[i]] for i in range(1, 200) if kept[i])


def test_open_heads_and_self_closed_drawings():
    for page in ("<html><head><title>t</title><body><p>Text</p></body></html>", "<head><meta charset=utf-8><p>Text</p>",
                 "<head><title>t</title>Text", "<body><div><svg/>Text</div></body>", "<body><svg><svg/><path/></svg>Text</body>"):
        assert "".join(text for _, _, text, _ in html.Page(page).texts) == "Text"


def test_line_breaks_part_words():
    assert "".join(text for _, _, text, _ in html.Page("<p>one<br>two<br/>three</p>").texts) == "one two three"


def test_deep_pages_take_time_in_proportion():
    began = time.perf_counter()
    page = html.Page("<div>" * 30_000 + "deep" + "</i></div>" * 30_000)
    assert page.texts[0][2] == "deep" and time.perf_counter() - began < 5


def test_extraction(spark):
    page = ("<html><head><title>t</title><style>p{}</style></head><body><nav><ul><li><a href=/>Home</a></li></ul></nav>"
            "<div class='ad'>Buy this.</div><article><h1>A  title &amp; more</h1><p><b>First\n part,<br> of it.<p>Second &lt;one&gt;.</p>"
            "<script>var x = '</p>';</script></article><footer>&copy; us</footer>")
    rows = [(1, page), (2, None), (3, ""), (4, "<"), (5, "<div></p></div></x>")]
    got = dict(html.extract(spark.createDataFrame(rows, "page_id int, html string")).select("page_id", "text").collect())
    assert got == {1: "A title & more\nFirst part, of it.\nSecond <one>.", 2: "", 3: "", 4: got[4], 5: ""}


def test_language_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text", "lang")
    model = language.train(docs.where(~language.held_out()))
    test = docs.where(language.held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    right = language.identify(test, model).join(test.select("doc_id", "lang"), "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97


def test_texts_without_letters(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "12 !! \u00bd \u00b2 \u2460"), (None, "a")], "doc_id bigint, text string")
    got = {r.doc_id: r for r in language.identify(rows, language.ByteCNN(["aa", "bb"])).collect()}
    assert all((got[k].lang_pred, got[k].score) == ("und", 0.0) for k in (1, 2, 3)) and got[None].lang_pred in ("aa", "bb")
