"""Byte-level BPE encoding that encodes text shared between documents once.

Each text is cut at places that its own content picks: where a rolling hash of
the bytes before a white space meets a condition. Equal passages are thus cut
alike wherever they stand. Documents with chunks in common are brought to the
same task, which encodes each chunk once and keeps its ids for the next
document. A cut can change ids only around itself, so each join is encoded again
with its surroundings; if the ids differ from those of the two sides, the chunks
are encoded as one, and so on until they agree.
"""

from __future__ import annotations

import json
import os
import re
from collections import OrderedDict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"
#: Splits text into the words within which pairs are merged.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes that the rolling hash covers; one word end in CUT_EVERY is a cut; bytes re-encoded on each side of a join.
ROLLING, CUT_EVERY, CONTEXT = 48, 256, 32
#: Chunks whose ids a task keeps; the one used longest ago makes room and is encoded again if it returns.
KEPT_CHUNKS = 20_000
#: Texts whose ids a task holds before it hands them on.
TEXTS_AT_ONCE = 256
#: Runs of white space beyond this many characters overflow tiktoken's splitter; the tokenizers library takes them.
LONG_SPACE = 100_000

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_WEIGHTS = np.random.default_rng(7).integers(1, 1 << 62, 256, np.uint64)


def vocabulary_file(path: str | None = None) -> str:
    """The text of a vocabulary file; TOKENIZER_DIR names the default folder."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def load_encoding(vocabulary: str) -> tiktoken.Encoding:
    """An encoding from the JSON text of a byte-level BPE tokenizer whose ids follow its merge order.
    A worker process keeps it for its next tasks."""
    settings = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in settings["added_tokens"]}
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]  # these bytes stand for themselves
    hidden = [b for b in range(256) if b not in shown]  # the others are written as characters from 256 on
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in settings["model"]["vocab"].items() if token not in special}
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in settings["model"]["merges"]]
    order = [settings["model"]["vocab"][m] for m in merged]
    if order != sorted(order):
        raise ValueError("the ids of this vocabulary do not follow its merge order")
    return tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def chunks(text: str | None) -> list[bytes]:
    """The text's bytes, cut by content before white space."""
    raw = (text or "").encode()
    data = np.frombuffer(raw, np.uint8)
    space = _SPACE[data]
    ends = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_WEIGHTS[data], dtype=np.uint64)))
    rolling = sums[ends] - sums[np.maximum(ends - ROLLING, 0)]
    cuts = ends[(rolling >> np.uint64(17)) % np.uint64(CUT_EVERY) == 0].tolist()
    return [raw[a:b] for a, b in zip([0, *cuts], [*cuts, len(raw)]) if a < b]


@lru_cache(maxsize=1)
def load_library(vocabulary: str) -> Tokenizer:
    """The same vocabulary in the tokenizers library, which is slower but takes any text."""
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class ChunkEncoder:
    """Encodes texts chunk by chunk and remembers the ids of the chunks."""

    def __init__(self, vocabulary: str, kept: int = KEPT_CHUNKS):
        self.vocabulary, self.encoding, self.kept = vocabulary, load_encoding(vocabulary), kept
        self.known: OrderedDict[bytes, np.ndarray] = OrderedDict()

    def ids(self, raw: bytes) -> np.ndarray:
        text = raw.decode(errors="replace")
        if len(text) > LONG_SPACE and max((m.end() - m.start() for m in re.finditer(r"\s+", text)), default=0) > LONG_SPACE:
            return np.array(load_library(self.vocabulary).encode(text, add_special_tokens=False).ids, np.int32)
        return np.array(self.encoding.encode(text, allowed_special="all"), np.int32)

    def reused(self, chunk: bytes) -> np.ndarray:
        key = xxhash.xxh3_128_digest(chunk)
        ids = self.known.pop(key, None)
        if ids is None:
            ids = self.ids(chunk)
            if len(self.known) >= self.kept:
                self.known.popitem(last=False)
        self.known[key] = ids
        return ids

    def agrees(self, left: bytes, right: bytes) -> bool:
        """Whether encoding across a join gives the ids of both sides. The context
        may begin or end inside a character, alike for both readings."""
        left, right = left[-CONTEXT:], right[:CONTEXT]
        return np.array_equal(self.ids(left + right), np.concatenate((self.ids(left), self.ids(right))))

    def encode(self, text: str | None) -> np.ndarray:
        parts: list[list[bytes]] = []
        for chunk in chunks(text):
            if parts and not self.agrees(parts[-1][-1], chunk):
                parts[-1].append(chunk)
            else:
                parts.append([chunk])
        return np.concatenate([np.zeros(0, np.int32), *(self.reused(b"".join(p)) for p in parts)])


@F.pandas_udf(LongType())
def _lowest_chunk(texts: pd.Series) -> pd.Series:
    """The lowest hash of a text's chunks: equal for copies, and likely equal for texts with most chunks in common."""
    return pd.Series([min(map(xxhash.xxh3_64_intdigest, chunks(t)), default=0) >> 1 for t in texts], dtype="int64")


def encode_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Adds ``ids``, the token ids of ``text``, to every row.

    ``vocabulary`` is the text of a tokenizer file, a few megabytes at most.
    Null and empty texts have no ids. Special tokens spelled out in a text
    become their ids. All other columns stay, repeated rows too. Groups of
    copies too large for one task are split over several.
    """
    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = ChunkEncoder(vocabulary)
        for texts in batches:
            for i in range(0, len(texts), TEXTS_AT_ONCE):
                yield pd.Series([encoder.encode(t) for t in texts[i:i + TEXTS_AT_ONCE]], dtype=object)

    near = documents.drop("ids").withColumn("_near", _lowest_chunk("text")).hint("rebalance", "_near")
    return near.drop("_near").withColumn("ids", encode("text"))


def decode_ids(ids: Column | str, vocabulary: str) -> Column:
    """The text of each list of token ids, special tokens included."""
    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load_encoding(vocabulary)
        for lists in batches:
            yield pd.Series([encoding.decode(x.tolist()) for x in lists], dtype=object)

    return decode(ids)


def tokenized_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, for every document."""
    vocabulary = vocabulary_file()
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_documents(documents, vocabulary).select("doc_id", "ids")
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode_ids("ids", vocabulary), 256).alias("decoded_sha256"))
