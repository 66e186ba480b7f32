"""Token ids of a corpus in Arrow files of equal-length sequences.

The documents' ids follow each other in ascending key order, an end id after each, cut
into sequences of ``length``. Every file holds one range of keys as record batches with
two fixed-size-list columns: ``tokens`` (the narrowest unsigned type for the
vocabulary) and ``mask`` (false for padding, which stands only at a file's end).
Rows have equal width, so sequence k of a memory-mapped file is a view at a
computed place, without parsing or copying. An index table beside the files says
where each document lies.

Null texts count as empty and have the end id alone. Rows with equal keys are all
written, in the order of their texts; null keys come first.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.text import slices
from quarry.session import new_run_dir

REMEMBERED = 500_000
_ODD_SPACE = re.compile(r"\s\s")


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of a shared folder given as a URI or a plain path."""
    return fs.FileSystem.from_uri(path) if re.match(r"\w+:/", path) else (fs.LocalFileSystem(), path)


class Encoder:
    """Ids of texts by the tokenizers library, asked once for each frequent stretch between spaces.

    A byte-level vocabulary splits a text before a space that a word follows, so a text
    without neighbouring white space can be encoded stretch by stretch. Other texts, and
    those that may hold special tokens, are encoded whole. Each call looks up its different stretches only, and numpy
    puts their ids in place. Stretches are forgotten once ``REMEMBERED`` others have come since their last use.
    """

    def __init__(self, spec: str):
        # Spark keeps the cores busy with tasks; threads of the library would only wait for each other.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.type = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype=self.type).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _stretches(self, stretches: list[str]) -> list[bytes]:
        """Ids of different stretches, each with the white space before it."""
        if len(self.known) > REMEMBERED:
            self.known, self.before = {}, self.known
        ids = list(map(self.known.get, stretches))
        fresh = [s for s, i in zip(stretches, ids, strict=True) if i is None]
        self.known.update((s, self.before[s]) for s in fresh if s in self.before)
        new = [s for s in fresh if s not in self.known]
        self.known.update(zip(new, self._ids([s if s[:1] == "\n" else " " + s for s in new]), strict=True))
        return [self.known[s] if i is None else i for s, i in zip(stretches, ids, strict=True)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Per text: its ids as packed integers of ``self.type``."""
        plain = [not ("<|" in t or _ODD_SPACE.search(t)) for t in texts]
        split = pc.split_pattern(pc.replace_substring(pa.array([t for t, p in zip(texts, plain, strict=True) if p], pa.large_string()),
                                                      "\n", " \n"), " ")
        ends = split.offsets.to_numpy()
        coded = split.values.dictionary_encode()
        # A text's first stretch has no white space before it, so it is encoded by itself.
        first = pc.list_element(split, 0).to_pylist()
        ids = self._stretches(coded.dictionary.to_pylist()) + self._ids(first)
        which = coded.indices.to_numpy().astype(np.int64)
        which[ends[:-1]] = len(coded.dictionary) + np.arange(len(first))
        pool = np.frombuffer(b"".join(ids), dtype=self.type)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // pool.itemsize
        starts, width = (np.cumsum(sizes) - sizes)[which], sizes[which]
        stops = np.concatenate([[0], np.cumsum(width)])
        joined = pool[np.repeat(starts - stops[:-1], width) + np.arange(stops[-1])]
        cuts = stops[ends]
        stretched = (joined[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True))
        whole = iter(self._ids([t for t, p in zip(texts, plain, strict=True) if not p]))
        return [next(stretched if p else whole) for p in plain]


@lru_cache(maxsize=1)
def encoder_for(spec: str) -> Encoder:
    """The encoder of this Python worker, which keeps what it remembers from task to task."""
    return Encoder(spec)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0, length: int = 2048,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the files and their index; return the index: key, file, part, start (in the file), n_tokens.

    Each task writes one file under a new name, and the index names the files of the tasks
    that succeeded, so a repeated task leaves at most an unused file.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())
    kind = dict(docs.dtypes)[key]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, writer, done = None, None, 0
        left = b""
        for batch in batches:
            if encoder is None:
                encoder = encoder_for(spec.value)
                end = np.array([end_id], dtype=encoder.type).tobytes()
                schema = pa.schema([("tokens", pa.list_(pa.from_numpy_dtype(encoder.type), length)),
                                    ("mask", pa.list_(pa.bool_(), length))])
                store, inner = open_store(folder)
                name = f"{uuid.uuid4().hex}.arrow"
                sink = store.open_output_stream(f"{inner}/{name}")
                writer = pa.ipc.new_file(sink, schema)
                width = length * np.dtype(encoder.type).itemsize

            def put(data: bytes, real: int) -> None:
                tokens, mask = np.frombuffer(data, dtype=encoder.type), np.arange(len(data) // (width // length)) < real
                writer.write_batch(pa.record_batch([pa.FixedSizeListArray.from_arrays(pa.array(a), length)
                                                    for a in (tokens, mask)], schema=schema))

            texts = [t or "" for t in batch["text"]]
            for a, b in slices([len(t) for t in texts], 4_000_000):
                ids = [x + end for x in encoder.encode(texts[a:b])]
                sizes = np.array([len(x) for x in ids]) // len(end)
                yield pd.DataFrame({"key": batch["key"].iloc[a:b].array, "file": name, "part": batch["part"].iloc[a:b].array,
                                    "start": done + np.cumsum(sizes) - sizes, "n_tokens": sizes})
                done += int(sizes.sum())
                left = b"".join([left, *ids])
                if full := len(left) // width * width:
                    put(left[:full], full // len(end))
                    left = left[full:]
        if writer is not None:
            if left:
                put(left.ljust(width, b"\0"), len(left) // len(end))
            writer.close()
            sink.close()

    store, inner = open_store(folder)
    store.create_dir(inner, recursive=True)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col(key).alias("key"), F.col(text).alias("text")).repartitionByRange(parts, "key")
     .sortWithinPartitions("key", "text")
     # Keys travel as text: pandas turns integers into floats where one is null.
     .select(F.col("key").cast("string").alias("key"), "text", F.spark_partition_id().alias("part"))
     .mapInPandas(run, "key string, file string, part int, start bigint, n_tokens bigint")
     .withColumn("key", F.col("key").cast(kind)).write.parquet(f"{folder}/index"))
    return spark.read.parquet(f"{folder}/index").withColumnRenamed("key", key)


class TokenFile:
    """One written file; ``sequence(k)`` and ``ids(start, n)`` are views of a local file, not copies."""

    def __init__(self, folder: str, name: str):
        store, inner = open_store(folder)
        path = f"{inner}/{name}"
        source = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
        self.reader = pa.ipc.open_file(source)
        self.length = self.reader.schema.field("tokens").type.list_size
        batches = [self.reader.get_batch(i) for i in range(self.reader.num_record_batches)]
        self.tokens = [b.column(0).flatten().to_numpy(zero_copy_only=True) for b in batches]
        self.masks = [b.column(1) for b in batches]
        self.ends = np.cumsum([len(t) for t in self.tokens])

    def sequence(self, k: int) -> tuple[np.ndarray, pa.Array]:
        """Tokens and mask of the k-th sequence."""
        i = int(np.searchsorted(self.ends, k * self.length, side="right"))
        at = k * self.length - int(self.ends[i]) + len(self.tokens[i])
        return self.tokens[i][at:at + self.length], self.masks[i][at // self.length].values

    def ids(self, start: int, n: int) -> np.ndarray:
        """``n`` ids from place ``start`` on, through as many sequences as they fill."""
        out = []
        i = int(np.searchsorted(self.ends, start, side="right"))
        while n > 0:
            at = start - int(self.ends[i]) + len(self.tokens[i])
            out.append(self.tokens[i][at:at + n])
            start, n, i = start + len(out[-1]), n - len(out[-1]), i + 1
        return out[0] if len(out) == 1 else np.concatenate(out or [np.empty(0, np.uint16)])


def read_documents(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """Every document's ids read back from the files: key, start (in the whole corpus), n_tokens, ids_crc32.

    The checksum is taken over the ids as little-endian unsigned 32-bit integers.
    """
    index = spark.read.parquet(f"{folder}/index")
    files = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("n"))
    before = files.select("file", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    kind = dict(index.dtypes)["key"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name = file = None
        for batch in batches:
            sums = []
            for f, start, n in zip(batch["file"], batch["start"], batch["n_tokens"], strict=True):
                if f != name:
                    name, file = f, TokenFile(folder, f)
                sums.append(zlib.crc32(file.ids(start, n).astype("<u4").tobytes()))
            yield pd.DataFrame({"key": batch["key"], "file": batch["file"], "in_file": batch["start"],
                                "n_tokens": batch["n_tokens"], "ids_crc32": sums})

    read = index.select(F.col("key").cast("string"), "file", "start", "n_tokens").mapInPandas(
        run, "key string, file string, in_file bigint, n_tokens bigint, ids_crc32 bigint")
    # One row per file: as many as the write had tasks.
    return (read.join(F.broadcast(before), "file")
            .select(F.col("key").cast(kind).alias(key), (F.col("before") + F.col("in_file")).alias("start"), "n_tokens", "ids_crc32"))


def new_folder(spark: SparkSession) -> str:
    """A folder of its own for one corpus, in the cluster's shared folder."""
    return new_run_dir(spark, "token-files")
