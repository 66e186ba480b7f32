"""Jobs over the tables of a text corpus: each runs one operator with production settings.

Every job is a function ``job(spark, root)``, where ``root`` holds the Parquet
tables ``documents`` (doc_id, text, lang, source, n_chars) and ``pages`` (page_id,
url, html). The jobs return short digests of what the operators make of each row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, fingerprint, html, language, line_dedup, mixing, near_dup, packing, quality, substring_dedup, token_files
from quarry.llm.text import words
from quarry.sources.tables import read_table


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    pages = html.extract(read_table(spark, root, "pages", ["page_id", "url", "html"]))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every text and of an edited copy, and how alike text, copy and next document are."""
    found = fingerprint.compare_with_edits(read_table(spark, root, "documents", ["doc_id", "text"]))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                        fingerprint.digest(F.col("print")).alias("fingerprint"),
                        fingerprint.digest(F.col("edited_print")).alias("edited_fingerprint"), "near_edited", "near_next")


def _tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every text encoded to word-level BPE ids and decoded again."""
    return (bpe.encode_and_decode(read_table(spark, root, "documents", ["doc_id", "text"]), _tokenizer("word_bpe_49k.json"),
                                  digests=True)
            .withColumnsRenamed({"ids": "ids_sha256", "decoded": "decoded_sha256"}))


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Every text written to token files and read back: where it starts, its length and checksum."""
    folder = token_files.new_folder(spark)
    token_files.write_token_files(read_table(spark, root, "documents", ["doc_id", "text"]), _tokenizer("byte_bpe_50k.json"), folder)
    return token_files.read_documents(spark, folder)


def common_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return (line_dedup.drop_common_lines(docs, min_docs=10)
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return (quality.assess(read_table(spark, root, "documents", ["doc_id", "text"]))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every text by a network that learned from two thirds of the labelled documents."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "lang"])
    model = language.train(docs.where(~language.held_out()).select("text", "lang"))
    return (language.identify(docs, model)
            .select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Component of every document over links of at least 85 percent common three-word shingles."""
    return near_dup.link(read_table(spark, root, "documents", ["doc_id", "text"]), size=3, percent=85)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the 13-word windows that a document with a smaller id holds too."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    left = substring_dedup.drop_repeated_passages(docs, length=13)
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(words(F.col("text")), " "), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 words; near copies share none."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "source"])
    # In lower case, texts that differ only in the case of any letter are linked too.
    linked = near_dup.link(docs.withColumn("text", F.lower("text")), size=5, percent=80)
    clusters = linked.where("n_shingles > 0").groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    bins = packing.pack(docs, cluster="component_id", clusters=clusters)
    return bins.select("bin_id", "n_words", F.explode("pieces").alias("piece")).select("piece.*", "bin_id", "n_words")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, one and a half times as large as the corpus."""
    return mixing.taken(read_table(spark, root, "documents", ["doc_id", "text", "source"]))
