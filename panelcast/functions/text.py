"""Column expressions for report pages and message text.

Character classes are spelled out (``\\p{L}``, ``\\p{Z}``) rather than relying
on ``\\w`` or ``\\s``, whose defaults are ASCII-only and would delete Cyrillic
and accented letters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space: ASCII controls, next line, and every Unicode separator.
WS = r"[\s\x0B\x{85}\p{Z}]"

# The report body: the first div whose class list holds the word
# field-name-body, through the second "[1]" after it.
BODY_PATTERN = (
    r"(?is)<div\b[^>]*?\sclass\s*=\s*(?:\"(?:[^\"]*" + WS + r")?field-name-body(?:" + WS + r"[^\"]*)?\""
    r"|'(?:[^']*" + WS + r")?field-name-body(?:" + WS + r"[^']*)?')[^>]*>(.*?\[1\].*?\[1\])"
)

# The patterns below begin with the character that a match begins with, so that
# other characters of a long text are passed over at once.

# Text repairs: HTML entities, mis-decoded and curly quotes (pattern, replacement).
REPAIRS = [
    (r"&(?iu:amp;)", "&"),
    (r"&#8217;", "'"),
    (r"[âÂ]€™", "'"),
    (r"[’‘]", "'"),
    (r"[“”]", '"'),
    (r"&(?iu:nbsp;)", " "),
]

# Boilerplate removed before normalising, in this order. A word with an @ inside
# goes as a whole, so it is looked for at the start of words alone.
BOILERPLATE = [
    r"[cC](?iu:lick here)[^.]*\.",
    r"\[[0-9]+\]",
    r"[hH](?iu:ttps?://)[^\s\x0B\x{85}\p{Z}]*",
    r"(?<![^\s\x0B\x{85}\p{Z}])[^\s\x0B\x{85}\p{Z}][^@\s\x0B\x{85}\p{Z}]*+@[^\s\x0B\x{85}\p{Z}]+",
]


def collapse_ws(text: Column) -> Column:
    """Split on white space and join the pieces with single spaces."""
    return F.trim(F.regexp_replace(text, WS + "+", " "))


def extract_body(html: Column, pattern: str = BODY_PATTERN) -> Column:
    """Body text of a page: the pattern's group with tags removed and white
    space collapsed; null when the pattern does not match."""
    body = F.regexp_extract(html, pattern, 1)
    found = F.coalesce(html.rlike(pattern), F.lit(False))
    text = collapse_ws(F.regexp_replace(body, r"<[^>]*>", ""))
    return F.when(found, text)


def repair_text(text: Column) -> Column:
    for pattern, replacement in REPAIRS:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def strip_boilerplate(text: Column) -> Column:
    for pattern in BOILERPLATE:
        text = F.regexp_replace(text, pattern, "")
    return text


def normalize_words(text: Column) -> Column:
    """Lower-case; delete digits and every character that is not a letter,
    underscore, white space or hyphen; turn a hyphen standing alone between
    white space, at the end after white space, or at the very start into a
    space; collapse white space."""
    t = F.lower(text)
    t = F.regexp_replace(t, r"[^\p{L}_\s\x0B\x{85}\p{Z}-]+", "")
    t = F.regexp_replace(t, r"-(?:(?<=" + WS + r"-)(?=" + WS + r"|$)|(?<=^-))", " ")
    return collapse_ws(t)


def clean_text(text: Column) -> Column:
    """Repair, strip boilerplate and normalise a document."""
    return normalize_words(strip_boilerplate(repair_text(text)))


def word_runs(text: Column, min_length: int = 2) -> Column:
    """Runs of word characters (letters, digits, underscore) of at least
    ``min_length``, in order; hyphenated words split."""
    runs = F.regexp_extract_all(text, F.lit(r"([\p{L}\p{N}_]+)"), 1)
    return F.filter(runs, lambda r: F.char_length(r) >= min_length)


def with_bigrams(tokens: Column) -> Column:
    """The tokens followed by every pair of adjacent tokens joined by a space."""
    n = F.size(tokens)
    idx = F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1)))
    pairs = F.transform(idx, lambda i: F.concat_ws(" ", F.element_at(tokens, i), F.element_at(tokens, i + 1)))
    return F.concat(tokens, F.when(n >= 2, pairs).otherwise(F.array().cast("array<string>")))
