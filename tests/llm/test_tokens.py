import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcast.llm import tokens


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY))


def odd_texts():
    rng = random.Random(2)
    signs = ["a", "the ", " ", "  ", "\n", "\t", "\r\n", "é", "ß", "日本", "😀", "'s", "'ll", "123", "...", " ", " ", "\x1c", "\x85",
             "<|endoftext|>", "<|endof", "\x00", "_", " Word", "é"]
    return ["".join(rng.choices(signs, k=rng.randint(0, 3000))) for _ in range(150)] + ["x" * 20_000, " " * 5000, "", "a b " * 20_000]


def test_ids_and_round_trip_equal_the_tokenizer(reference):
    encoder = tokens.ChunkEncoder(tokens.vocabulary_file(), kept=50)
    for text in odd_texts() * 2:
        ids = encoder.encode(text)
        assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids
        assert encoder.encoding.decode(ids.tolist()) == reference.decode(ids.tolist(), skip_special_tokens=False) == text


@pytest.mark.parametrize("text", ["a" + " " * 1_000_000 + "b", "\n" * 700_000, "a b " + "\t " * 400_000 + "c d"])
def test_very_long_white_space(reference, text):
    encoder = tokens.ChunkEncoder(tokens.vocabulary_file())
    ids = encoder.encode(text).tolist()
    assert ids == reference.encode(text, add_special_tokens=False).ids and encoder.encoding.decode(ids) == text


def test_equal_passages_are_cut_alike():
    rng = random.Random(4)
    passage = " ".join(str(rng.random()) for _ in range(3000))
    own = [set(tokens.chunks(f"{start} {passage}")) for start in ("one", "another beginning")]
    assert len(own[0] & own[1]) >= len(own[0]) - 2 > 5


def test_wrong_cuts_are_repaired(reference, monkeypatch):
    monkeypatch.setattr(tokens, "chunks", lambda t: [t.encode()[i:i + 7] for i in range(0, len(t.encode()), 7)])
    text = "Unlucky cuts inside words, 'll and   spaces 12345 " * 20
    ids = tokens.ChunkEncoder(tokens.vocabulary_file()).encode(text)
    assert ids.tolist() == reference.encode(text).ids


def test_rows_keep_their_columns(spark, reference):
    rows = [(1, "Some text here", "x"), (1, "Some text here", "x"), (None, None, None), (3, "", "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    out = tokens.encode_documents(df, tokens.vocabulary_file())
    assert out.columns == ["doc_id", "text", "ids"]
    got = sorted(((r.doc_id, r.ids) for r in out.collect()), key=str)
    some = reference.encode("Some text here").ids
    assert got == sorted([(1, some), (1, some), (None, []), (3, [])], key=str)
    back = out.select(tokens.decode_ids("ids", tokens.vocabulary_file()).alias("t")).where("t != ''")
    assert [r.t for r in back.collect()] == ["Some text here"] * 2
    assert tokens.encode_documents(df.where(F.lit(False)), tokens.vocabulary_file()).count() == 0
