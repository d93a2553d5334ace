import itertools
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelcast.llm import packing, word_tokens


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], word_tokens.VOCABULARY))


def fewest_sequences(lengths, capacity):
    """By trying all packings."""
    best = [len(lengths)]

    def put(i, rooms):
        if len(rooms) >= best[0]:
            return
        if i == len(lengths):
            best[0] = len(rooms)
            return
        for r in {r for r in rooms if r >= lengths[i]}:
            k = rooms.index(r)
            put(i + 1, [*rooms[:k], r - lengths[i], *rooms[k + 1:]])
        put(i + 1, [*rooms, capacity - lengths[i]])

    put(0, [])
    return best[0] if lengths else 0


def filled(plan, counts):
    """The pieces of each sequence, after a check that they follow each other without gaps."""
    sequences = defaultdict(list)
    places, begins = plan.lookup()
    for length, count in counts.items():
        own = places[begins[length]:begins[length + 1]]
        for number in range(count):
            _, first, each, sequence, offset = own[np.searchsorted(own[:, 1], number, "right") - 1]
            sequences[sequence + (number - first) // each].append((offset + (number - first) % each * length, length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= plan.capacity
    assert sorted(sequences) == list(range(plan.sequences))
    return sequences


def test_plans_are_valid_and_close_to_the_optimum():
    rng, more = random.Random(3), 0
    for _ in range(400):
        capacity = rng.choice([1, 2, 7, 10, 20, 31])
        lengths = sorted((rng.randint(1, capacity) for _ in range(rng.randint(0, 9))), reverse=True)
        plan = packing.PackingPlan(Counter(lengths), capacity)
        filled(plan, Counter(lengths))
        more += plan.sequences - fewest_sequences(lengths, capacity)
        assert plan.sequences <= fewest_sequences(lengths, capacity) + 1
    assert more <= 4


def test_fixed_sets_never_cost_a_sequence(monkeypatch):
    rng = random.Random(5)
    monkeypatch.setattr(packing.PackingPlan, "_best_fit", lambda self: None)
    fixed = 0
    for _ in range(400):
        capacity = rng.choice([9, 12, 20])
        lengths = sorted((rng.randint(2, capacity) for _ in range(rng.randint(1, 9))), reverse=True)
        plan = packing.PackingPlan(Counter(lengths), capacity)
        rest = sorted(itertools.chain.from_iterable([n] * int(c) for n, c in enumerate(plan.left)), reverse=True)
        assert plan.sequences + fewest_sequences(rest, capacity) == fewest_sequences(lengths, capacity)
        fixed += plan.sequences
    assert fixed > 400


def test_many_pieces_are_planned_at_once():
    rng = random.Random(7)
    counts = {length: rng.randint(0, 10**9) for length in range(1, 2049)}
    plan = packing.PackingPlan(counts)
    assert plan.sequences <= 1.005 * sum(n * c for n, c in counts.items()) / 2048 and len(plan.places) < 50_000


def test_ids_equal_the_tokenizer(reference):
    encoder, rng = word_tokens.WordEncoder(word_tokens.vocabulary_file()), random.Random(1)
    signs = [chr(c) for c in range(word_tokens.KNOWN)] + ["'s", "'re", "'LL", "''s", " ", "\n", "the ", "Isn't", "é", "日本", "😀",
                                                          "ΑΣ", "<|endoftext|>", "<|startoftext|>"] * 10
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(300)]
    texts += ["".join(c for c in t if word_tokens.marked_words(c) is not None) for t in texts]
    texts += [f"a{chr(c)}b {chr(c)}" for c in range(word_tokens.KNOWN)] + ["x" * 5000, " " * 10_000, "", "a b's " * 2000]
    for text in texts + texts[:50]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids


def test_every_piece_gets_a_place(spark, reference):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(["one", "two", "Ünlike", "?!"], k=rng.randint(0, 60))), "x") for i in range(200)]
    rows += [(1000, None, None), (1001, "", "y"), (None, "one two", "z"), (5, "one two", "z"), (5, "one two", "z"), (2000, "two " * 1000, "long")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, length string")
    pieces = packing.tokenized_pieces(documents.repartition(5), packing.vocabulary_file(), 32)
    packed = packing.pack_pieces(pieces, 32)
    assert packed.columns == ["doc_id", "piece", "ids", "start", "length", "sequence_id", "offset"]
    got, texts = packed.collect(), Counter()
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.training_sequences(packed).collect()}
    documents_ids = defaultdict(list)
    for r in sorted(got, key=lambda r: (str(r.doc_id), r.piece)):
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length and r.start == r.piece * 32
        assert (sequences[r.sequence_id][r.offset:r.offset + r.length] == ids).all()
        documents_ids[r.doc_id].extend(ids.tolist())
    for doc_id, text, _ in rows:
        texts[doc_id] += 1
        if doc_id != 5:
            assert documents_ids[doc_id] == [*reference.encode(text or "", add_special_tokens=False).ids, 0]
    assert sum(map(len, sequences.values())) == sum(r.length for r in got)
    assert len(sequences) <= sum(r.length for r in got) / 32 * 1.02 + 1 and max(map(len, sequences.values())) <= 32


def test_odd_tables(spark):
    empty = packing.tokenized_pieces(spark.createDataFrame([], "doc_id long, text string"), packing.vocabulary_file())
    assert packing.pack_pieces(empty).count() == 0
    with pytest.raises(ValueError):
        packing.pack_pieces(spark.createDataFrame([(1, 3000)], "id long, length long"))


def test_checksums_of_the_table(spark, sf_dir, reference):
    got = packing.packed_documents(spark, sf_dir).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    assert {r.doc_id for r in got} == set(texts)
    ends = Counter()
    for r in got:
        ends[r.sequence_id] = max(ends[r.sequence_id], r.offset + r.length)
        if r.doc_id % 10 == 0:
            ids = np.array([*reference.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + 2048].tobytes()) and r.length == len(ids[r.start:r.start + 2048])
    assert max(ends.values()) <= 2048 and sum(ends.values()) == sum(r.length for r in got)
    assert len(ends) <= sum(ends.values()) / 2048 * 1.01 + 1
