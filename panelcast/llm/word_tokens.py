"""Word-level BPE ids of whole texts, equal to those of the tokenizers library but several times faster.

The vocabulary joins characters within words and marks each word's last token.
Texts in Latin, Greek and Cyrillic letters are lower-cased and split by table
lookups, each word gets an end mark, and tiktoken merges it with the same ranks.
Ids of words that return are kept. Texts with other characters, or with very long
words, go through the library itself.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
#: Characters below this one are looked up; words of more characters than LONG_WORD are left to the library.
KNOWN, LONG_WORD = 0x530, 1000
#: Words whose ids a worker keeps; beyond that it starts anew.
KEPT_WORDS = 600_000
OTHER_SCRIPT, SPACE, LETTER, NUMBER, SIGN = range(5)


def vocabulary_file(path: str | None = None) -> str:
    """The text of a vocabulary file; TOKENIZER_DIR names the default folder."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def _kind(character: str) -> int:
    """What a character is to the splitter, or OTHER_SCRIPT where its lower case or normal form depends on others."""
    category = unicodedata.category(character)
    if (character in "\0Σ" or category in ("Cn", "Mn", "Me") or len(character.lower()) != 1
            or unicodedata.normalize("NFC", character) != character):
        return OTHER_SCRIPT
    if character in "\t\n\v\f\r \x85\xa0":
        return SPACE
    return {"L": LETTER, "N": NUMBER}.get(category[0], SIGN)


_KIND = np.array([_kind(chr(c)) for c in range(KNOWN)], np.uint8)
_LOWER = np.array([ord(chr(c).lower()[0]) for c in range(KNOWN)], np.uint32)


def marked_words(text: str) -> str | None:
    """The text's words in lower case, a NUL after each; None if the tables can't tell them."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(codes):
        return ""
    if codes.max() >= KNOWN or not (kinds := _KIND[codes]).all():
        return None
    codes = _LOWER[codes]
    last = np.ones(len(codes), bool)
    last[:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == NUMBER)
    if "'" in text:
        _join_contractions(codes, last)
    kept = kinds != SPACE
    codes, last = codes[kept], last[kept]
    ends = np.flatnonzero(last) + 1
    if len(ends) and np.diff(ends, prepend=0).max() > LONG_WORD:
        return None
    return np.insert(codes, ends, 0).tobytes().decode("utf-32-le")


def _join_contractions(codes: np.ndarray, last: np.ndarray) -> None:
    """Makes 's, 't, 'm, 'd, 're, 've and 'll words of their own, where the apostrophe stands alone."""
    at = np.flatnonzero(codes == ord("'"))
    at = at[last[at] & (at + 1 < len(codes)) & ((at == 0) | last[at - 1])]
    first = codes[at + 1]
    second = codes[np.minimum(at + 2, len(codes) - 1)] * (at + 2 < len(codes))
    one = np.isin(first, [ord(c) for c in "stmd"])
    two = np.isin(first * np.uint32(256) + second, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")])
    last[at[one | two]] = False
    last[at[one] + 1] = True
    last[at[two] + 2] = True


class WordEncoder:
    """Encodes texts with a vocabulary given as the text of its file."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on each core already
        self.library = Tokenizer.from_str(vocabulary)
        self.library.no_truncation()
        self.library.no_padding()
        settings = json.loads(vocabulary)
        self.special = [t["content"] for t in settings["added_tokens"]]
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]  # these bytes stand for themselves
        hidden = [b for b in range(256) if b not in shown]  # the others are written as characters from 256 on
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        end, ranks = settings["model"]["end_of_word_suffix"], {}
        for token, rank in settings["model"]["vocab"].items():
            if token not in self.special:
                ranks[bytes(byte_of[c] for c in token.removesuffix(end)) + b"\0" * token.endswith(end)] = rank
        self.merges = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.ends_word = np.zeros(max(ranks.values()) + 1, bool)
        self.ends_word[[rank for token, rank in ranks.items() if token.endswith(b"\0")]] = True
        self.known: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian 32-bit integers; null has none."""
        text = text or ""
        marked = None if any(s in text for s in self.special) else marked_words(text)
        if marked is None:
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        words = marked.split("\0")[:-1]
        ids = list(map(self.known.get, words))
        if None in ids:
            self._learn(list({word for word, known in zip(words, ids) if known is None}))
            ids = map(self.known.__getitem__, words)
        encoded = b"".join(ids)
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        return encoded

    def _learn(self, words: list[str]) -> None:
        ids = self.merges.encode_to_numpy("\0".join(words) + "\0", disallowed_special=()).astype("<u4")
        ends, encoded = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist(), ids.tobytes()
        self.known.update((word, encoded[a:b]) for word, a, b in zip(words, [0, *ends], ends))


@lru_cache(maxsize=2)
def load_encoder(vocabulary: str) -> WordEncoder:
    """A worker process keeps the encoder for its next tasks."""
    return WordEncoder(vocabulary)
