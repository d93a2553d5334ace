"""Packs documents into training sequences of a fixed length, with as little padding as it finds.

Only the number of pieces of each length matters for a packing, so the plan is made
on that short table, whatever the number of documents. First come sets of pieces
that dominate all others: for some piece, no other company could leave more room to
the rest. They are fixed and taken out, which can't cost a sequence. What remains is
packed by best fit, longest pieces first. Spark then numbers the pieces of each
length and looks their places up in the plan.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.word_tokens import load_encoder, vocabulary_file
from panelcast.session import cut_lineage

CAPACITY = 2048
#: Id that follows each document.
END = 0


class PackingPlan:
    """Places for ``counts[length]`` pieces of each length in sequences of ``capacity``.

    A place is a row (length, first piece, pieces in each sequence, first sequence,
    offset): pieces of one length are taken in order, and so are the sequences.
    """

    def __init__(self, counts: dict[int, int], capacity: int = CAPACITY):
        self.capacity, self.left = capacity, np.zeros(capacity + 1, np.int64)
        for length, count in counts.items():
            self.left[length] = count
        self.taken = np.zeros(capacity + 1, np.int64)
        self.places: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        self._fix_dominating_sets()
        self._best_fit()

    def _place(self, length: int, each: int, first: int, sequences: int, offset: int) -> None:
        self.places.append((length, int(self.taken[length]), each, first, offset))
        self.taken[length] += each * sequences
        self.left[length] -= each * sequences

    def _fix_dominating_sets(self) -> None:
        """Pieces of at least half a sequence, longest first, with the company that no other set beats."""
        for length in range(self.capacity, (self.capacity - 1) // 2, -1):
            while self.left[length] and (company := self._dominating_company(length)) is not None:
                members = defaultdict(int)
                for member in (length, *company):
                    members[member] += 1
                times = int(min(self.left[m] // n for m, n in members.items()))
                if not times:
                    break
                offset = 0
                for member, each in members.items():
                    self._place(member, each, self.sequences, times, offset)
                    offset += member * each
                self.sequences += times

    def _dominating_company(self, length: int) -> tuple[int, ...] | None:
        """Lengths to put with a piece of ``length``, if they dominate all that fit; None if no such set is known.

        Other company is dominated if it splits into parts that each fit in the room of one chosen piece.
        """
        room = self.capacity - length
        fitting = np.flatnonzero(self.left[:room + 1])
        if not len(fitting):
            return ()
        best = int(fitting[-1])
        if best == room:
            return (best,)
        shortest = np.repeat(fitting[:3], np.minimum(self.left[fitting[:3]], 3))[:3]
        if len(shortest) < 2 or shortest[:2].sum() > room:
            return (best,)  # one piece fits at most
        if len(shortest) > 2 and shortest.sum() <= room:
            return None
        # Two pieces fit at most. Where the shorter of any such pair is no longer than the best piece's partner, that pair wins.
        second = fitting[fitting <= room - best]
        second = second[(second != best) | (self.left[second] > 1)]
        shorter = max((int(a) for a in fitting if ((fitting >= a) & (fitting <= room - a) & ((fitting > a) | (self.left[a] > 1))).any()), default=0)
        if len(second):
            return (best, int(second[-1])) if shorter <= second[-1] else None
        return None

    def _best_fit(self) -> None:
        """Puts each piece, longest first, in the sequence with the least room that takes it."""
        room = [[] for _ in range(self.capacity + 1)]  # by the room left: (first sequence, sequences)
        for length in range(self.capacity, 0, -1):
            while count := int(self.left[length]):
                fit = next((r for r in range(length, self.capacity + 1) if room[r]), None)
                if fit is None:
                    fit, first, sequences = self.capacity, self.sequences, -(-count // (self.capacity // length))
                    self.sequences += sequences
                else:
                    first, sequences = room[fit].pop()
                each = min(fit // length, count)
                filled = min(sequences, count // each)
                self._place(length, each, first, filled, self.capacity - fit)
                room[fit - each * length].append((first, filled))
                if filled < sequences:
                    room[fit].append((first + filled, sequences - filled))

    def lookup(self) -> tuple[np.ndarray, np.ndarray]:
        """The places in the order of length and first piece, and where each length begins."""
        places = np.array(sorted(self.places), np.int64).reshape(-1, 5)
        return places, np.searchsorted(places[:, 0], np.arange(self.capacity + 2))


def tokenized_pieces(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """The token ids of each ``text`` and an end id, cut into pieces of ``capacity`` ids; the last may be shorter.

    Adds ``piece`` (from 0), ``start`` (the document's ids before it), ``length`` and
    ``ids`` (little-endian 32-bit integers) to the columns of ``documents``, except
    ``text``; columns of these names are replaced. ``vocabulary`` is the text of a
    tokenizer file. Null and empty texts give one piece, the end id.
    """
    @F.pandas_udf("array<binary>")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder, end, size = load_encoder(vocabulary), END.to_bytes(4, "little"), 4 * capacity
        for texts in batches:
            ids = (encoder.encode(text) + end for text in texts)
            yield pd.Series([[x[i:i + size] for i in range(0, len(x), size)] for x in ids], dtype=object)

    kept = [F.col(f"`{c}`") for c in documents.columns if c not in ("text", "piece", "start", "length", "ids")]
    return (documents.select(*kept, F.posexplode(pieces("text")).alias("piece", "ids"))
            .withColumn("start", F.col("piece").cast("long") * capacity)
            .withColumn("length", (F.octet_length("ids") / 4).cast("long")))


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``capacity``.

    Every row gets a place, repeated ones each their own, and the rows of a sequence
    lie one after another from offset 0. Other columns stay, but ones of the added
    names are replaced; an empty table stays empty. The rows are stored once, as
    they were dealt to tasks, and numbered within each task's share, so that a
    length that most pieces have is no burden to a single task.
    """
    stored = cut_lineage(pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), F.col("length").cast("int").alias("length"), F.monotonically_increasing_id().alias("at")))
    stored = stored.withColumn("share", F.shiftright("at", 33))  # the task that stored the row
    shares = stored.groupBy("length", "share").count()
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    firsts = shares.select("length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    counts = {r.length: r.n for r in shares.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # a row for each length
    if any(not 1 <= (length or 0) <= capacity for length in counts):
        raise ValueError(f"pieces must have 1 to {capacity} ids")
    places, begins = PackingPlan(counts, capacity).lookup()

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        lengths, numbers = lengths.to_numpy(np.int64), numbers.to_numpy(np.int64)
        found = np.empty(len(lengths), np.int64)
        for length in np.unique(lengths):
            own, rows = lengths == length, slice(begins[length], begins[length + 1])
            found[own] = begins[length] + np.searchsorted(places[rows, 1], numbers[own], "right") - 1
        _, first, each, sequence, offset = places[found].T
        return pd.DataFrame({"sequence_id": sequence + (numbers - first) // each, "offset": offset + (numbers - first) % each * lengths})

    within = Window.partitionBy("length", "share").orderBy("at")
    numbered = stored.withColumn("number", F.row_number().over(within) - 1).join(firsts, ["length", "share"])
    placed = numbered.withColumn("place", place("length", F.col("number") + F.col("first")))
    return placed.select("row.*", "place.sequence_id", "place.offset")


def training_sequences(packed: DataFrame) -> DataFrame:
    """One row for each sequence: its ``ids`` in order and the offset at which each piece begins."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(pieces.alias("pieces")).select(
        "sequence_id", F.col("pieces.offset").alias("piece_offsets"),
        F.aggregate("pieces", F.lit(b""), lambda ids, p: F.concat(ids, p.ids)).alias("ids"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2,048 tokens, with a checksum of its ids."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    pieces = tokenized_pieces(documents, vocabulary_file()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
