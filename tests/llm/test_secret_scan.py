"""All credentials here are made up for the tests."""

import base64
import bz2
import gzip
import lzma
import random
import re
import urllib.parse
import zlib

import pytest
from panelcast.llm import secret_scan as secrets

KEY = "AKIA" + "Q7" * 8
LINE = 'password = "abcdef0123456789"'


def kinds(text):
    return [(k, text[a:b], plain) for k, a, b, plain in secrets.secret_spans(text)]


def test_plain_finds_by_definition():
    text = f"x {LINE} y {KEY}, api-key: none; API_KEY:'short' secret=token= \"abcdefghijklmnop\" deadbeefdeadbeef0 AKIASHORT"
    assert kinds(text) == [
        ("assign", LINE[:-1], True), ("hex", "abcdef0123456789", True), ("access", KEY, True), ("hex", "deadbeefdeadbeef0", True)]
    assert secrets.secret_spans(None) == secrets.secret_spans("") == []


@pytest.mark.parametrize("wrap", [
    lambda s: "".join(f"%{b:02X}" for b in s.encode()),
    lambda s: "".join(f"\\u{ord(c):04x}" for c in s),
    lambda s: base64.b64encode(s.encode()).decode(),
    lambda s: base64.urlsafe_b64encode(gzip.compress(s.encode())).decode(),
    lambda s: base64.b64encode(zlib.compress(base64.b64encode(urllib.parse.quote(s).encode()))).decode(),
])
def test_encoded_secrets_are_placed_in_the_text(wrap):
    inner = wrap(f"id {KEY} end")
    text = f"Größe 😀 {inner} after"
    found = [(text[a:b], plain) for k, a, b, plain in secrets.secret_spans(text) if k == "access"]
    assert len(found) == 1 and not found[0][1]
    assert found[0][0] in inner and (found[0][0] == inner or secrets._unescape(found[0][0]) == KEY)


def test_data_that_unpacks_to_itself_or_to_much_ends():
    nested = LINE
    for _ in range(12):
        nested = base64.b64encode(nested.encode()).decode()
    assert [k for k, *_ in kinds(nested) if k == "assign"] == ["assign"]
    large = base64.b64encode(zlib.compress(b" " * 9_000_000 + KEY.encode())).decode()
    assert kinds(large) == [("access", large, False)]
    assert kinds("%zz \\u12 %" + "QUJD" * 5 + "=") == []


def places(text, kind="access"):
    return [text[a:b] for k, a, b, _ in secrets.secret_spans(text) if k == kind]


def test_every_copy_of_an_encoded_secret_is_found():
    inner = base64.b64encode(f"id {KEY} end".encode()).decode()
    nested = base64.b64encode(f"{inner} and {inner}".encode()).decode()
    text = f"{inner} then {inner}, {nested}\n{nested}"
    assert places(text) == [inner, inner, nested, nested]
    assert secrets.masked(text) == "[secret] then [secret], [secret]\n[secret]"


@pytest.mark.parametrize("pack", [bytes, gzip.compress, zlib.compress, bz2.compress, lzma.compress])
@pytest.mark.parametrize("width", [64, 70, 76])
def test_wrapped_base64(pack, width):
    rng = random.Random(1)
    words = " ".join(str(rng.random()) for _ in range(40))
    for shift in range(0, 60, 7):
        whole = base64.b64encode(pack(f"{words}{' ' * shift}{KEY} {words}".encode())).decode()
        for end in ("\n", "\r\n", "\n    ", "\n# "):
            text = "See below:\n" + end.join(whole[i:i + width] for i in range(0, len(whole), width)) + "\nand so on"
            assert len(places(text)) == 1
            left = secrets.masked(text)
            assert left.startswith("See below:\n") and left.endswith("\nand so on") and not places(left)


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
@pytest.mark.parametrize("before", ["https://host.com/files/", "a/", "key-", "some_name_", "x/yz/"])
def test_base64_after_a_path_or_word(before, pack):
    inner = base64.b64encode(pack(f"id {KEY} end".encode())).decode()
    found = places(before + inner)
    assert len(found) == 1 and found[0].endswith(inner)


@pytest.mark.parametrize("odd", ["\u00a0".encode(), b"\xef\xbb\xbf", "\u200d".encode(), b"\0", b"\xff"])
def test_decoded_text_with_odd_bytes(odd):
    for data in (odd + f"id {KEY} end".encode(), f"id {KEY} end".encode() + odd, b"some " + odd + f" {KEY}".encode()):
        inner = base64.b64encode(data).decode()
        assert places(f"so {inner} it is") == [inner]


def test_encoded_parts_of_any_length_inside_unpacked_data():
    noise = random.Random(1).randbytes(2_200_000).hex().upper()  # upper case: no finds of its own
    inside = base64.b64encode(f"{noise} {KEY} ".encode()).decode()
    large = base64.b64encode(gzip.compress(f"some words, {inside}".encode(), 1)).decode()
    assert places(large) == [large]
    short = base64.b64encode(f"id {KEY} end".encode()).decode()
    for back in range(3, len(short), 13):
        crossing = base64.b64encode(zlib.compress(b"." * (secrets.PIECE - back) + short.encode() + b"." * 9_000)).decode()
        assert places(crossing) == [crossing]


@pytest.mark.parametrize("pack", [gzip.compress, bz2.compress, lzma.compress])
def test_joined_streams(pack):
    joined = base64.b64encode(pack(b"first ") + pack(b"second " + KEY[:9].encode()) + pack(KEY[9:].encode())).decode()
    assert places(joined) == [joined]


def test_columns(spark):
    rows = [(1, f"a {LINE} b", "x"), (1, f"a {LINE} b", "x"), (2, None, None), (3, "", "y"), (4, "word " * 50_000, "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, found string")
    got = df.select("doc_id", secrets.mask_secrets("text").alias("text")).collect()
    assert [r.text for r in got] == ['a [secret]" b', 'a [secret]" b', None, "", "word " * 50_000]
    assert [len(r.s) for r in df.select(secrets.find_secrets("text").alias("s")).collect()] == [2, 2, 0, 0, 0]
    assert not re.search("abcdef", got[0].text)
