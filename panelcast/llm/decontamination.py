"""Finds benchmark questions and answers inside documents.

A passage of 13 consecutive words that a document shares with a benchmark item
counts as a copy. One Aho-Corasick automaton holds the items and reads each text
once. It holds every seventh run of seven words: any 13 words in a row contain
such a run whole, so each shared passage is met, and is then followed word by
word to both sides. That keeps the automaton about as long as the items.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import cut_lineage

WINDOW = 13
#: Benchmark text that one automaton takes, in bytes; it needs some 50 times as much memory.
AUTOMATON_BYTES = 2_000_000

#: Lower-cases A-Z, keeps digits, letters and all non-ASCII bytes, and makes the rest a space.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

MATCHES = "struct<n_words: long, matches: array<struct<item: string, first: long, last: long, start: long, stop: long>>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_PLAIN).split()


class PassageFinder:
    """The automaton over some items, given as (id, text)."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        self.window, self.items = window, [(item, words_of(text)) for item, text in items]
        step, runs = (window + 1) // 2, defaultdict(list)
        for i, (_, words) in enumerate(self.items):
            if len(words) >= window:
                for at in range(0, len(words) - step + 1, step):
                    runs[tuple(words[at:at + step])].append((i, at))
            elif words:
                runs[tuple(words)].append((i, 0))
        self.automaton = ahocorasick.Automaton()
        for run, places in runs.items():
            key = self._line(run)
            self.automaton.add_word(key, (len(key), places))
        if runs:
            self.automaton.make_automaton()

    @staticmethod
    def _line(words) -> str:
        return (b" " + b" ".join(words) + b" ").decode("latin-1")

    def passages(self, words: list[bytes]) -> set[tuple[int, int, int]]:
        """(item index, first word, word after the last) of each shared passage."""
        found, gaps, done = set(), None, {}
        if not words or not len(self.automaton):
            return found
        line = self._line(words)
        for end, (length, places) in self.automaton.iter(line):
            if gaps is None:
                gaps = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
            here = int(np.searchsorted(gaps, end - length + 1))
            for i, at in places:
                if done.get((i, here - at), -1) > here:
                    continue  # inside a passage that was followed already
                item = self.items[i][1]
                a, b = here, at
                while a and b and words[a - 1] == item[b - 1]:
                    a, b = a - 1, b - 1
                c, d = here, at
                while c < len(words) and d < len(item) and words[c] == item[d]:
                    c, d = c + 1, d + 1
                done[i, here - at] = c
                if c - a >= min(self.window, len(item)):
                    found.add((i, a, c))
        return found

    def matches(self, text: str | None) -> tuple[int, list[tuple]]:
        """Word count and (item id, first word, word after the last, start, end)
        of each shared passage; start and end count characters of the text itself."""
        words = words_of(text)
        found = sorted(self.passages(words), key=lambda m: m[1:] + m[:1])
        if not found:
            return len(words), []
        raw = text.encode()
        plain = np.frombuffer(raw.translate(_PLAIN), np.uint8) != 32
        edges = np.flatnonzero(np.diff(np.concatenate(([False], plain, [False])).astype(np.int8))).reshape(-1, 2)
        characters = np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)  # up to and with each byte
        return len(words), [(self.items[i][0], a, b, int(characters[edges[a, 0]]) - 1, int(characters[edges[b - 1, 1] - 1]))
                            for i, a, b in found]


def _scan(items: list[tuple[str | None, str | None]], window: int):
    @F.pandas_udf(MATCHES)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        finder = PassageFinder(items, window)
        for texts in batches:
            yield pd.DataFrame([finder.matches(t) for t in texts], columns=["n_words", "matches"])

    return scan


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                            automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """Adds ``n_words``, ``matches`` (passages shared with items of ``benchmark``,
    columns item_id and text), ``n_hit`` (words inside any of them) and
    ``contaminated``: a twentieth of the words or more is hit.

    An item of fewer than ``window`` words counts when it occurs whole. Null or
    wordless texts match nothing. Passages of items without an id count as hit
    under a null item. Items are spread over as many automata as their size
    asks for; each further one reads the documents again from stored files, so
    that a task never holds more than one.
    """
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // automaton_bytes) or 1
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").distinct()
    documents = documents.drop("n_words", "matches", "n_hit", "contaminated")
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        scan = _scan([tuple(r) for r in own.collect()], window)
        if part:
            documents = cut_lineage(documents).withColumn("_found", scan("text"))
            documents = documents.withColumn("matches", F.concat("matches", "_found.matches")).drop("_found")
        else:
            documents = (documents.withColumn("_found", scan("text"))
                         .select("*", "_found.n_words", "_found.matches").drop("_found"))
    hit = F.expr("""aggregate(array_sort(transform(matches, m -> struct(m.first, m.last))),
        named_struct('upto', 0L, 'n', 0L),
        (s, m) -> named_struct('upto', greatest(s.upto, m.last), 'n', s.n + greatest(0L, m.last - greatest(s.upto, m.first))),
        s -> s.n)""")
    return (documents.withColumn("n_hit", hit)
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's share of benchmark words and the items it holds passages of."""
    found = find_benchmark_passages(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"),
                                    spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    items = F.expr("array_sort(array_distinct(filter(matches.item, i -> i is not null)))")
    return found.withColumn("items", items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
