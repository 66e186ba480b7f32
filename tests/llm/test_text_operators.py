"""Text operators against brute-force versions on small documents."""

import os
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import bpe, fingerprint, line_dedup, near_dup, packing, quality, queries, substring_dedup, token_files
from tests.llm.texts import LOWER, WORD, documents, table

EMPTY = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def rows():
    return documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return table(spark, rows).repartition(3).cache()


def test_quality_counts(docs, rows):
    got = {r.doc_id: r for r in quality.assess(docs).collect()}
    for key, text in rows:
        text = text or ""
        words, at, covered = WORD.findall(text), defaultdict(list), set()
        for i in range(len(words) - 7):
            at[tuple(words[i:i + 8])].append(i)
        for places in at.values():
            if len(places) > 1:
                covered.update(j for i in places for j in range(i, i + 8))
        lines = [x for x in text.split("\n") if WORD.search(x)]
        r = got[key]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (r.kept and r.base_failed)


def test_quality_rejects_marks_and_capitals(spark):
    clean = " ".join(f"word{i % 7} and{i} more." for i in range(40))
    rows = [(1, clean, "a"), (2, clean.replace(" ", "### "), "a"), (3, clean.upper(), "a"), (4, clean.replace(".", "!!"), "a"), (5, None, "a")]
    assert [r.doc_id for r in quality.keep_good(spark.createDataFrame(rows, EMPTY)).collect()] == [1]


def test_common_lines(docs, rows):
    def key(line):
        return line.strip(" \t\n\x0b\f\r").translate(LOWER)
    found = Counter(k for _, t in rows for k in {key(x) for x in (t or "").split("\n")})
    got = {r.doc_id: r for r in line_dedup.drop_common_lines(docs, min_docs=10, batches=6).collect()}
    assert sum(r.n_dropped for r in got.values()) >= 10
    for k, t in rows:
        lines = (t or "").split("\n")
        left = [x for x in lines if not key(x) or found[key(x)] < 10]
        assert (got[k].n_lines, got[k].n_dropped, got[k].text) == (len(lines), len(lines) - len(left), "\n".join(left))


def test_line_runs_are_compacted(spark, docs):
    runs = line_dedup.LineRuns(spark, min_docs=2, fanout=2)
    for _ in range(4):
        runs.add(docs.where("text = 'one'"))
    assert [len(level) for level in runs.levels] == [0, 0, 1]
    assert runs.common().count() == 1


def test_near_duplicates(docs, rows):
    sets, parent = {}, {k: k for k, _ in rows}
    for k, t in rows:
        w = WORD.findall((t or "").translate(LOWER))
        sets[k] = {tuple(w[i:i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set())

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    got = near_dup.link(docs, size=3, percent=85).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {
        (k, len(s), root(k), k == root(k)) for k, s in sets.items()}
    assert len(got) == len(rows) > sum(r.kept for r in got)


def test_long_chains_are_one_component(spark):
    edges = spark.range(1, 60).select(F.col("id").alias("b"), (F.col("id") - 1).alias("a"))
    assert near_dup.components(edges).select("comp").distinct().collect() == [(0,)]


@pytest.mark.parametrize("length", [3, 8, 13, 25])
def test_repeated_passages(docs, rows, length):
    words, first = {k: WORD.findall(t or "") for k, t in rows}, {}
    for k, w in sorted(words.items()):
        for i in range(len(w) - length + 1):
            first.setdefault(tuple(w[i:i + length]), k)
    got = {r.doc_id: r for r in substring_dedup.drop_repeated_passages(docs, length).collect()}
    assert sum(r.n_removed for r in got.values()) > 0
    for k, t in rows:
        w, gone = words[k], set()
        for i in range(len(w) - length + 1):
            if first[tuple(w[i:i + length])] < k:
                gone.update(range(i, i + length))
        assert (got[k].n_words, got[k].n_removed) == (len(w), len(gone))
        assert WORD.findall(got[k].text or "") == [x for i, x in enumerate(w) if i not in gone]
        assert gone or got[k].text == t


def test_fingerprints(spark, docs, rows):
    got = {r.doc_id: r for r in fingerprint.compare_with_edits(docs).collect()}
    ordered = sorted(rows)
    for i, (k, t) in enumerate(ordered):
        t, after = t or "", ordered[(i + 1) % len(ordered)][1] or ""
        half = len(t) // 2
        assert (got[k].n_chars, got[k].edited) == (len(t), t[:len(t) - half] + after[:half])
        assert 0 <= got[k].near_edited <= 1 and 0 <= got[k].near_next <= 1
    one = spark.createDataFrame([("a b\nc d\ne", "e\nc d\na b", "a b\nc d", "e")], "t string, shuffled string, short string, extra string")
    f = {c: fingerprint.fingerprint(F.col(c)) for c in one.columns}
    assert one.select(fingerprint.digest(f["t"]) == fingerprint.digest(f["shuffled"]),
                      fingerprint.digest(f["t"]) == fingerprint.digest(fingerprint.combine(f["short"], f["extra"])),
                      fingerprint.digest(f["short"]) == fingerprint.digest(fingerprint.combine(f["t"], f["extra"], -1)),
                      fingerprint.digest(f["t"]) != fingerprint.digest(f["short"])).first() == (True,) * 4


def test_likeness_survives_edits(spark):
    text = [f"w{i}" for i in range(400)]
    fewer = [w for i, w in enumerate(text) if i % 100 != 50]        # 4 of 400 words deleted: 32 runs of each text differ
    other = [f"v{i}" for i in range(400)]
    rows = [(" ".join(text), " ".join(x)) for x in (["new", *text], fewer, other)]
    near = fingerprint.likeness(fingerprint.fingerprint(F.col("a")), fingerprint.fingerprint(F.col("b")))
    moved, cut, unlike = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(near).collect()]
    assert moved > 0.95 and 0.8 < cut < 1 and unlike < 0.3


def test_bpe_equals_the_library(docs, rows):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in bpe.encode_and_decode(docs, path).collect()}
    for k, t in rows:
        ids = library.encode(t or "", add_special_tokens=False).ids
        assert got[k].ids == ids and got[k].decoded == library.decode(ids, skip_special_tokens=False)
    odd = ["<|endoftext|>x<|startoftext|> y", "aaaaaaa aaaa aaa", "ΟΔΥΣΣΕΥΣ İx", "don't I'LL '' 12 ½", "a\x1cb\x1dc", "é ́x"]
    with open(path, encoding="utf-8") as f:
        model = bpe.WordBPE(f.read())
    assert [x[0] for x in model.round_trip(odd)] == [" ".join(map(str, library.encode(t, add_special_tokens=False).ids)) for t in odd]


def test_bpe_encodes_each_word_once_and_may_forget_it(monkeypatch):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, encoded = Tokenizer.from_file(path), []
    with open(path, encoding="utf-8") as f:
        model = bpe.WordBPE(f.read())
    encode = model.encode_words
    monkeypatch.setattr(model, "encode_words", lambda words: encoded.extend(words) or encode(words))
    calls = [["Thatanour, (thatanour)"], ["thatanour! ueíque."], ["«Ueíque» <|endoftext|>thatanour"], ["", " \x1c "], ["aaaa aaa's ÉÉ\u0301"]]
    for texts in [*calls, *calls]:
        assert [x[0] for x in model.round_trip(texts)] == [" ".join(map(str, library.encode(t, add_special_tokens=False).ids)) for t in texts]
    assert len(encoded) == len(set(encoded)) and b"thatanour" in encoded
    monkeypatch.setattr(bpe, "REMEMBERED", 2)               # forgets between the calls
    for texts in [*calls, *calls[::-1]]:
        assert [x[0] for x in model.round_trip(texts)] == [" ".join(map(str, library.encode(t, add_special_tokens=False).ids)) for t in texts]


def test_stretches_give_the_ids_of_whole_texts(monkeypatch):
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", encoding="utf-8") as f:
        encoder = token_files.Encoder(f.read())
    texts = ["", "a", " a", "\na b", "a ", "a  b", "x\n\ny", "<|endoftext|> a", "\n", " ", "a\n", "é ü\nß", "a\tb c", "it's, it's. its", "a b a b"]
    monkeypatch.setattr(token_files, "REMEMBERED", 3)       # forgets between the calls
    for some in (texts, texts[::-1], texts[:3], texts[9:], []):
        assert encoder.encode(some) == [np.array(e.ids, encoder.type).tobytes() for e in encoder.tokenizer.encode_batch(some, add_special_tokens=False)]


def test_token_files(spark, docs, rows):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, folder = Tokenizer.from_file(path), token_files.new_folder(spark)
    index = token_files.write_token_files(docs, path, folder, length=64)
    got, at = {r.doc_id: r for r in token_files.read_documents(spark, folder).collect()}, 0
    for k, t in sorted(rows):
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 0]
        assert tuple(got[k]) == (k, at, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        at += len(ids)
    one = index.orderBy(F.desc("n_tokens")).first()
    tokens, mask = token_files.TokenFile(folder, one.file).sequence(0)
    assert len(tokens) == len(mask) == 64 and not tokens.flags.owndata


def test_packing(spark, rows):
    docs = spark.createDataFrame([(k, t, "hot" if k % 2 else None) for k, t in rows], EMPTY)
    bins = packing.pack(docs, capacity=256, per_source=2).collect()
    sources = {k: k % 2 for k, _ in rows}
    texts = {k: " ".join((t or "").lower().split()) for k, t in rows}
    held = Counter()
    for b in bins:
        assert b.n_words == sum(p.size for p in b.pieces) <= 256
        assert sum(sources[p.doc_id] for p in b.pieces) <= 2
        assert len({texts[p.doc_id] for p in b.pieces}) == len(b.pieces)
        held.update({p.doc_id: p.size for p in b.pieces})
    assert held == {k: len(WORD.findall(t)) for k, t in rows if WORD.search(t or "")}


def test_near_copies_share_no_sequence(spark, scratch):
    text = [f"w{i}" for i in range(200)]
    rows = [(k, " ".join([*text[:-1], f"end{k}"]), f"s{k}") for k in range(4)] + [(9, "some other words", "s9")]
    spark.createDataFrame(rows, EMPTY).coalesce(1).write.parquet(f"{scratch}/documents.parquet")
    placed = {r.doc_id: r.bin_id for r in queries.packed_sequences(spark, scratch).collect()}
    assert len(placed) == 5 and len({placed[k] for k in range(4)}) == 4


def test_packing_looks_clusters_up_without_moving_texts(spark, capsys):
    rows = [(k, f"word{k} and more", f"s{k}") for k in range(6)] + [(None, "No  key", None), (None, "no key", None), (7, " ", None)]
    clusters = spark.createDataFrame([(0, 0), (1, 0), (2, 0), (3, None)], "doc_id long, copy_of long")
    bins = packing.pack(spark.createDataFrame(rows, EMPTY), cluster="copy_of", clusters=clusters)
    held = sorted((sorted(str(p.doc_id) for p in b.pieces) for b in bins.collect()), key=len)
    assert sum(held, []).count("None") == 2 and all(h.count("None") <= 1 for h in held)
    assert len(held) == 3 and all(len({"0", "1", "2"} & set(h)) == 1 for h in held)
    assert sorted(sum(held, [])) == [*"012345", "None", "None"]
    capsys.readouterr()
    bins.explain("formatted")
    moved = re.findall(r"\) Exchange\nInput[^:]*: (.*)", capsys.readouterr().out)
    assert moved and not any("text#" in columns for columns in moved)


def test_signatures_are_the_least_values_of_each_function():
    functions = near_dup._functions()
    sets = [np.arange(n, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) for n in (3, 0, 1, 5000)]
    for values, found in zip(sets, near_dup.signatures(sets, functions), strict=True):
        if len(values):
            least = [min((int(v) * int(a) + int(b)) % 2 ** 64 for v in values) >> 32 for a, b in zip(*functions, strict=True)]
            assert np.frombuffer(found, np.uint32).tolist() == least
        else:
            assert found is None
    assert near_dup.distinct(np.array([3, 1, 3, 2, 1], np.uint64)).tolist() == [1, 2, 3]


def test_empty_tables_and_null_keys(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    jobs = [quality.assess, quality.keep_good, line_dedup.drop_common_lines, near_dup.link, substring_dedup.drop_repeated_passages,
            fingerprint.compare_with_edits, packing.pack, lambda d: bpe.encode_and_decode(d, path)]
    nothing = spark.createDataFrame([], EMPTY)
    assert [job(nothing).count() for job in jobs] == [0] * len(jobs)
    big = (1 << 60) + 1                                          # would lose its last digit as a float
    odd = spark.createDataFrame([(None, "a b c", None), (big, "a b c", None), (None, None, None), (big, "a b c", None)], EMPTY)
    for job in (line_dedup.drop_common_lines, near_dup.link, substring_dedup.drop_repeated_passages, fingerprint.compare_with_edits,
                lambda d: bpe.encode_and_decode(d, path)):
        assert sorted(str(r.doc_id) for r in job(odd).collect()) == sorted(["None", str(big)] * 2)
