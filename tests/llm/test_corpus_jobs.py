"""The stages of the corpus pipeline, and columns whose names clash with working columns, on small invented documents."""

from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import line_dedup, near_dup, quality, substring_dedup
from tests.llm.texts import WORD

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sentence(name, n):
    return " ".join(f"{name}{chr(97 + i % 26)}{i * 7 % 50}" for i in range(n)) + "."


def corpus():
    """Clean documents, and for every stage some that it should change."""
    rows = {i: sentence(f"text{i}", 60 + i) for i in range(12)}
    rows |= {20: "too short", 21: None, 22: "", 23: "### " * 40}                                       # poor quality
    rows |= {i: f"Read our cookie notice now\n{sentence(f'own{i}', 70)}" for i in range(30, 42)}        # a common line
    rows |= {50: rows[3], 51: rows[3].replace("text3a0 ", "other ")}                                  # an exact and a near copy
    passage = sentence("shared", 60)
    rows |= {60: sentence("first", 100) + passage, 61: sentence("second", 100) + passage}            # a repeated passage
    return rows


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, scratch):
    rows = corpus()
    docs = spark.createDataFrame([(k, t, "en", "made up", len(t or "")) for k, t in rows.items()], DOCUMENTS).repartition(3)
    seen = []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{k}")
        docs = spark.read.parquet(f"{scratch}/{k}")
        assert docs.schema == spark.createDataFrame([], DOCUMENTS).schema
        seen.append({r.doc_id: r.text for r in docs.collect()})
        assert all(r.n_chars == len(r.text) for r in docs.collect())
    good, lines, distinct, passages = seen
    assert set(rows) - set(good) == {20, 21, 22, 23} and all(good[k] == rows[k] for k in good)
    assert {k for k in lines if lines[k] != rows[k]} == set(range(30, 42)) and not any("cookie" in t for t in lines.values())
    assert set(lines) - set(distinct) == {50, 51}
    assert {k for k in passages if passages[k] != lines[k]} == {61} and "sharedb7" not in passages[61]
    bins = corpus_pipeline.pack_sequences(spark, docs, scratch)
    assert bins.agg(F.sum("n_words")).first()[0] == sum(len(WORD.findall(t)) for t in passages.values())


def test_stages_of_nothing(spark, scratch):
    docs = spark.createDataFrame([], DOCUMENTS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, scratch).isEmpty()


def test_clashing_column_names_survive(spark):
    names = ["_key", "_row", "_drop", "_left", "_counts", "row", "doc", "common", "key", "left", "known", "group"]
    docs = spark.createDataFrame([(i, f"{sentence('w', 40 + i)}\nsame line", *names) for i in range(12)],
                                 "doc_id bigint, text string, " + ", ".join(f"{n} string" for n in names))
    for out in (line_dedup.drop_common_lines(docs, min_docs=10), quality.measure(docs), near_dup.keep_one(docs),
                substring_dedup.drop_repeated_passages(docs)):
        assert [tuple(r) for r in out.select(*names).distinct().collect()] == [tuple(names)]
