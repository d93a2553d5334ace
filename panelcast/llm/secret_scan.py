"""Finds credentials in texts, also inside encoded and compressed parts.

A text is scanned for assignments to secret-like names, access key ids and long
hexadecimal strings. Then a worklist unwraps what is encoded in it: percent
escapes, Unicode escapes, base64 and compressed data. Every layer is scanned and
unwrapped again until nothing new appears, and each find is placed where its
encoded form stands in the original text.
"""

from __future__ import annotations

import binascii
import bz2
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex")

ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+")
#: Base64, also wrapped: the lines after the first hold nothing else, but for quotes and comment signs around them.
BASE64 = re.compile(r"""[A-Za-z0-9+/_-]{16,}+(?:[ \t"'\\]*+\r?\n[ \t"'#>*]*+[A-Za-z0-9+/_-]++(?![ \t]+[^\s"'\\]))*+={0,2}+""")
LINE, SEPARATOR = re.compile(r"[A-Za-z0-9+/_-]+"), re.compile(r"[+/]")
#: The end of a text, read backwards, that may be the beginning of an encoded part.
UNFINISHED = re.compile(r"""(?:[A-Za-z0-9+/_=%-]++|[ \t"'#>*]*+\n[ \t\r"'\\]*+|\\)*+""")
#: What a decoded text has if there is a secret or an encoded part in it.
TELLING = re.compile(r"password|passwd|secret|token|api_?key|AKIA|%[0-9a-f]{2}|\\u[0-9a-f]{4}|[a-z0-9+/_-]{16}", re.A | re.I)
#: First bytes of compressed data and what unpacks it.
PACKED = re.compile(rb"\x1f\x8b|x[\x01\x5e\x9c\xda]|BZh|\xfd7zXZ")
UNPACKERS = {b"\x1f\x8b": lambda: zlib.decompressobj(47), b"BZ": bz2.BZ2Decompressor, b"\xfd7": lzma.LZMADecompressor,
             **dict.fromkeys((b"x\x01", b"x\x5e", b"x\x9c", b"x\xda"), zlib.decompressobj)}
#: Characters of unpacked data scanned at once, how many of them the next piece sees again, and bytes unpacked at once.
PIECE, OVERLAP, FED = 1 << 22, 1 << 12, 1 << 16

SPANS = "array<struct<kind: string, start: long, stop: long, plain: boolean>>"
Place = Callable[[int, int], tuple[int, int]]


def scan(text: str) -> Iterator[tuple[int, int, int]]:
    """(kind number, start, end) of what one layer shows."""
    if "=" in text or ":" in text:
        for m in ASSIGN.finditer(text):
            if len(m[2]) >= 12:
                yield 0, m.start(), m.end()
    for kind, pattern in ((1, ACCESS), (2, HEX)):
        for m in pattern.finditer(text):
            yield kind, m.start(), m.end()


def _unescape(run: str) -> str:
    if run[0] == "%":
        return bytes.fromhex(run.replace("%", "")).decode(errors="replace")
    return bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be", errors="replace")


def _without_escapes(text: str, outer: Place) -> Iterator[tuple[str, Place]]:
    """The layer with its escapes resolved, all others kept."""
    parts, starts, origins, length, last = [], [], [], 0, 0

    def add(part: str, origin: int, size: int) -> None:
        nonlocal length
        if part:
            starts.append(length)
            origins.append((origin, size, size // len(part) if size % len(part) == 0 else 0))
            parts.append(part)
            length += len(part)

    for m in ESCAPES.finditer(text):
        add(text[last:m.start()], last, m.start() - last)
        add(_unescape(m[0]), m.start(), len(m[0]))
        last = m.end()
    if not last:
        return
    add(text[last:], last, len(text) - last)

    def place(start: int, end: int) -> tuple[int, int]:
        i, j = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
        (a, _, step), (b, size, step_b) = origins[i], origins[j]
        return outer(a + step * (start - starts[i]), b + step_b * (end - starts[j]) if step_b else b + size)

    yield "".join(parts), place


def _pieces(chunks: Iterator[bytes]) -> Iterator[str]:
    """Unpacked data as texts of about PIECE characters. An encoded part that a
    text would cut goes whole into the next one, however long it is."""
    held: list[str] = []
    for chunk in chunks:
        text = chunk.decode("latin-1")
        open_from = len(text) - UNFINISHED.match(text[::-1]).end()
        if open_from:
            text = "".join(held) + text
            open_from += len(text) - len(chunk)
            yield text[:open_from]
            held = [text[max(0, open_from - OVERLAP):]]
        else:
            held.append(text)
    yield "".join(held)


class _Unpacker:
    """Unpacks the streams that follow each other in ``data`` from ``start``; ``end`` is where they end."""

    def __init__(self, data: bytes, start: int):
        self.data, self.start, self.end, self.whole = data, start, start, False

    def chunks(self) -> Iterator[bytes]:
        at = self.start
        while magic := PACKED.match(self.data, at):
            unpacker, rest, chunk, self.whole = UNPACKERS[magic[0][:2]](), b"", b"", False
            try:
                while not unpacker.eof:
                    if not rest and len(chunk) < PIECE and getattr(unpacker, "needs_input", True):
                        rest, at = self.data[at:at + FED], at + FED
                        if not rest:
                            break
                    chunk = unpacker.decompress(rest, PIECE)
                    rest = getattr(unpacker, "unconsumed_tail", b"")
                    if chunk:
                        yield chunk
            except (zlib.error, OSError, EOFError, lzma.LZMAError):
                pass  # broken data: what came before the break has been given
            self.end = min(at, len(self.data))
            if not unpacker.eof:
                return
            self.end -= len(unpacker.unused_data)
            self.whole, at = True, self.end
            while self.data[at:at + 1] == b"\0":  # streams may be padded
                at += 1


def _readable(data: bytes, at: int) -> bool:
    """Whether the next bytes are text, but for one sign at most."""
    return sum(c == "\ufffd" or c < " " and c not in "\t\n\r" for c in data[at:at + 12].decode(errors="replace")) < 2


def _decoded(run: str) -> Iterator[tuple[str, Place, Callable]]:
    """What a base64 run holds. Words or a path may stand before the encoded part,
    so it is read from each of the first four characters, and packed data is looked for everywhere."""
    body, lines, origins, starts, size = run.rstrip("="), [], [], [], 0
    for line in LINE.finditer(body):
        lines.append(line[0])
        origins.append(line.start())
        starts.append(size)
        size += len(line[0])
    joined = "".join(lines).replace("-", "+").replace("_", "/")

    def at(i: int) -> int:
        line = bisect_right(starts, i) - 1
        return origins[line] + i - starts[line]

    def span(first: int, stop: int) -> tuple[int, int]:
        return at(first), len(run) if stop >= size else at(stop - 1) + 1

    for shift in range(4):
        part = joined[shift:len(joined) - ((len(joined) - shift) % 4 == 1)]
        data = binascii.a2b_base64(part + "=" * (-len(part) % 4))

        def place(start: int, end: int, shift: int = shift, data: bytes = data) -> tuple[int, int]:
            """The lines that a find touches, without words or paths that are joined to them."""
            first, stop = shift + start * 4 // 3, min(size, shift + (end * 4 + 2) // 3)
            line, last = bisect_right(starts, first) - 1, bisect_right(starts, stop - 1)
            left, right = starts[line], starts[last] if last < len(starts) else size
            befores = chain([left], (m.end() for m in SEPARATOR.finditer(joined, left, first)))
            afters = chain([right], (i for i in range(right - 1, stop - 1, -1) if joined[i] in "+/"))
            first = next((i for i in befores if _readable(data, max(0, i - shift + 3) // 4 * 3)), first)
            stop = next((i for i in afters if _readable(data, max(0, (i - shift) * 3 // 4 - 12))), stop)
            return span(first, stop)

        text = data.decode("latin-1")
        if TELLING.search(text):
            yield text, place, _parts
        found = PACKED.search(data)
        while found:
            packed = _Unpacker(data, found.start())
            for piece in _pieces(packed.chunks()):
                if TELLING.search(piece):
                    yield piece, lambda start, end, p=packed, s=shift: span(s + p.start * 4 // 3, s + (p.end * 4 + 2) // 3), _parts
            found = PACKED.search(data, packed.end if packed.whole else found.start() + 1)


def _parts(text: str) -> Iterator[tuple[str, Place, Callable]]:
    """The text without escapes, and the base64 runs in it."""
    for inner, place in _without_escapes(text, lambda start, end: (start, end)):
        yield inner, place, _parts
    for m in BASE64.finditer(text):
        yield m[0], lambda start, end, at=m.start(): (at + start, at + end), _decoded


def secret_spans(text: str | None) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, plain) by start, then kind; ``plain`` finds stand in
    the text as it is, the others in an encoded part that start and end enclose.
    Each different layer is read once, and its finds are placed wherever it occurs."""
    text = text or ""
    plain, root = set(scan(text)), (_parts, hash(text))
    finds, uses, seen = {root: set(plain)}, {root: []}, {root}
    work = [[root, _parts(text), True]]  # layer, what is in it, whether it has or may get finds
    while work:
        outer, inners, _ = work[-1]
        inner, place, unwrap = next(inners, (None, None, None))
        if unwrap is None:
            _, _, telling = work.pop()
            if telling and work:
                work[-1][2] = True
            elif not telling:
                del uses[outer]
            continue
        name = (unwrap, hash(inner))
        if name not in seen:
            seen.add(name)
            uses[name] = [(outer, place)]
            own = set(scan(inner)) if unwrap is _parts else set()
            if own:
                finds[name] = own
            work.append([name, unwrap(inner), bool(own)])
        elif name in uses:
            uses[name].append((outer, place))
            work[-1][2] = True
    spread = [(name, find) for name, own in finds.items() for find in own]
    while spread:
        name, (kind, start, end) = spread.pop()
        for outer, place in uses[name]:
            find = (kind, *place(start, end))
            own = finds.setdefault(outer, set())
            if find not in own:
                own.add(find)
                spread.append((outer, find))
    return [(KINDS[k], start, end, (k, start, end) in plain) for k, start, end in sorted(finds[root], key=lambda x: (x[1], x[0], x[2]))]


def masked(text: str | None) -> str | None:
    """The text with its secrets, merged where they overlap, replaced by ``[secret]``."""
    parts, last = [], 0
    for _, start, end, _ in secret_spans(text):
        if start >= last:
            parts += [text[last:start], "[secret]"]
        last = max(last, end)
    return "".join(parts) + text[last:] if parts else text


def find_secrets(text: Column | str) -> Column:
    """The spans of ``secret_spans`` for each text; none for null."""
    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([secret_spans(t) for t in texts], dtype=object)

    return find(text)


def mask_secrets(text: Column | str) -> Column:
    """Each text without its secrets; null stays null."""
    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return pd.Series([masked(t) for t in texts], dtype=object)

    return mask(text)


def secrets_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", find_secrets("text").alias("found"))
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.stop)), ',')"
    plain = found.withColumn("base", F.expr("filter(found, s -> s.plain)"))
    count = "cast(size(filter(base, s -> s.kind = '{0}')) as long) as n_{0}"
    return plain.selectExpr("doc_id", *[count.format(kind) for kind in KINDS],
                            f"sha2({listed.format('base')}, 256) as base_sha256", f"{listed.format('found')} as spans")
