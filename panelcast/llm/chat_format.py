"""Turns chat records of different layouts into one training format.

Records are JSON. The set of nested field paths that a record uses is hashed, and
the hash selects a declarative mapping to a list of (role, text) turns. A template
marks the turns; control strings inside texts are escaped so that no text can end
a turn, and reading the format back restores them. Beside each text stands the
mask of what a model learns to say: the texts of the assistant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Fields that any layout uses; others are ignored.
FIELDS = """messages array<map<string, string>>, conversations array<map<string, string>>, system string, prompt string,
    completion string, response string, instruction string, input string, output string, _unread string"""
#: Without these, texts of 20 million characters and more are not read.
ANY_LENGTH = {"maxStringLen": str((1 << 31) - 1), "maxNumLen": str((1 << 31) - 1), "columnNameOfCorruptRecord": "_unread"}

#: The fields of a layout, nested ones after the field that holds them, and the turns they hold; ``r`` is the record.
LAYOUTS = {
    "messages,content,role": "transform(r.messages, m -> struct(m.role AS role, m.content AS text))",
    "conversations,from,value": """transform(r.conversations, m -> struct(
        CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END AS role, m.value AS text))""",
    "completion,prompt": "array(struct('user' AS role, r.prompt AS text), struct('assistant' AS role, r.completion AS text))",
    "prompt,response": "array(struct('user' AS role, r.prompt AS text), struct('assistant' AS role, r.response AS text))",
    "prompt,response,system": """array(struct('system' AS role, r.system AS text), struct('user' AS role, r.prompt AS text),
        struct('assistant' AS role, r.response AS text))""",
    "instruction,output": "array(struct('user' AS role, r.instruction AS text), struct('assistant' AS role, r.output AS text))",
    "input,instruction,output": """array(struct('user' AS role, concat_ws('\n\n', r.instruction, nullif(r.input, '')) AS text),
        struct('assistant' AS role, r.output AS text))""",
}

START, STOP = "<|im_start|>", "<|im_end|>\n"
#: Strings that steer a model in this or other common templates; an escaped one has a backslash after its first character.
CONTROL = r"(<|\[)(\\*)(\||/?s>|/?INST\]|</?SYS>)"
ESCAPED = r"(<|\[)\\(\\*)(\||/?s>|/?INST\]|</?SYS>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def layout_hash(record: Column | str, read: Column | str = "r") -> Column:
    """Hash of the field paths that a record uses, whatever the types and values; fields no layout knows are left out.
    ``read`` is the record as read by FIELDS. Fails for a valid record that can't be read."""
    names = F.array(*[F.lit(n) for n in dict.fromkeys(name for layout in LAYOUTS for name in layout.split(","))])
    keys, read = F.json_object_keys(record), F.col(read) if isinstance(read, str) else read

    def inner(field: str) -> Column:
        used = F.flatten(F.transform(read[field], lambda m: F.coalesce(F.map_keys(m), F.array().cast("array<string>"))))
        return F.coalesce(F.array_sort(F.array_intersect(used, names)), F.array().cast("array<string>"))

    known = F.array_sort(F.array_intersect(keys, names))
    paths = F.flatten(F.transform(known, lambda k: F.concat(
        F.array(k), F.when(k == "messages", inner("messages")).when(k == "conversations", inner("conversations"))
        .otherwise(F.array().cast("array<string>")))))
    lost = keys.isNotNull() & read["_unread"].isNotNull()  # or a field has another type: then it can be read as text
    lost = F.when(lost, F.from_json(record, "map<string, string>", ANY_LENGTH).isNull()).otherwise(False)
    return F.when(lost, F.raise_error(F.lit("a chat record is valid JSON but can't be read whole")).cast("long")).otherwise(
        F.xxhash64(F.array_join(paths, ",")))


def canonical_turns(records: DataFrame, record: str = "record") -> DataFrame:
    """Adds ``layout`` (the hash that selected the mapping) and ``turns``, an
    array of (role, text). Null roles and texts are empty. Records of an unknown
    layout, broken JSON and null have null turns and stay in the table."""
    known = records.drop("layout", "turns", "r").withColumn("r", F.from_json(record, FIELDS, ANY_LENGTH)).withColumn("layout", layout_hash(record))
    turns = F.lit(None)
    for fields, mapping in LAYOUTS.items():
        turns = F.when(F.col("layout") == F.xxhash64(F.lit(fields)), F.expr(mapping)).otherwise(turns)
    filled = F.transform(turns, lambda t: F.struct(F.coalesce(t.role, F.lit("")).alias("role"),
                                                   F.coalesce(t.text, F.lit("")).alias("text")))
    return known.withColumn("turns", filled).drop("r")


def format_chats(conversations: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Adds ``formatted``, the text to train on, and ``loss``, the (start, stop)
    character ranges of the texts to learn, from ``turns``. Line breaks in role
    names become spaces; no turns give an empty text, null turns null."""
    pieces = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), escape(F.translate(t.role, "\r\n", "  ")), F.lit("\n")).alias("head"),
        escape(t.text).alias("body"), (t.role == learned_role).alias("learned")))
    out = conversations.drop("formatted", "loss", "_pieces").withColumn("_pieces", pieces)
    text = F.array_join(F.transform("_pieces", lambda p: F.concat(p.head, p.body, F.lit(STOP))), "")
    loss = F.expr(f"""aggregate(_pieces, named_struct('at', 0L, 'spans', cast(array() as array<struct<start: long, stop: long>>)),
        (s, p) -> named_struct('at', s.at + length(p.head) + length(p.body) + {len(STOP)},
            'spans', if(p.learned, array_append(s.spans, named_struct('start', s.at + length(p.head),
                                                                      'stop', s.at + length(p.head) + length(p.body))), s.spans)),
        s -> s.spans)""")
    return out.withColumns({"formatted": text, "loss": loss}).drop("_pieces")


def read_chats(formatted: Column | str) -> Column:
    """The (role, text) turns of formatted texts."""
    parts = F.split(formatted, STOP.replace("|", r"\|"))
    turns = F.slice(parts, F.lit(1), F.greatest(F.size(parts) - 1, F.lit(0)))
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(F.substr(t, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(t, F.instr(t, "\n") + 1)).alias("text")))


def learned_text(formatted: str = "formatted", loss: str = "loss") -> Column:
    """All text under the mask, in order, without escapes."""
    spans = F.transform(loss, lambda s: unescape(F.substr(F.col(formatted), (s.start + 1).cast("int"), (s.stop - s.start).cast("int"))))
    return F.array_join(spans, "")


def formatted_conversations(records: DataFrame) -> DataFrame:
    """Formats records (conv_id, record) and sums up what the result holds when read back."""
    chats = format_chats(canonical_turns(records)).select("conv_id", "formatted", "loss")
    read = chats.withColumns({"turns": read_chats("formatted"), "learned": learned_text()})
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
