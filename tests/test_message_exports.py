"""CSV exports give back every text exactly. The texts and files are made up for the test."""

import pytest

from panelcast.plans import messages

TEXTS = ["a\r\nb\rc\nd", "\\", '\\"x\\\\', "  lead and trail \t", "null", "NULL", "\\N", "#x", "12", '"', '""', ",;\n;,", "-inf", "NaN",
         " x\x85y\x0b", "😀" * 20_000, 'a"\n"b', "x\x00y", "﻿x", "'", '"a","b"\n1,2', "\rx", "x\r", "\nx\n"]


def write(path, sep, rows):
    quoted = lambda t: "" if t is None else '"' + t.replace('"', '""') + '"'
    lines = [sep.join(("message_id", "channel_id", "channel", "sender_id", "posted_at", "message", "views", "dumped_at"))]
    lines += [sep.join((str(i), "-2", quoted("@c"), "", quoted("2024-03-01T00:00:00Z"), quoted(t), "7", "")) for i, t in rows]
    path.write_bytes("\n".join(lines).encode() + b"\n")


@pytest.mark.parametrize("sep", [",", ";"])
def test_texts_come_back_exactly(spark, tmp_path, sep):
    write(tmp_path / "a.csv", sep, enumerate([*TEXTS, None, ""]))
    got = {r.message_id: r.message for r in messages.read_message_csv(spark, str(tmp_path), sep).collect()}
    assert got == dict(enumerate([*TEXTS, None, None]))


def test_exports_fill_the_table_once(spark, tmp_path):
    write(tmp_path / "a.csv", ",", [(1, "one"), (2, " "), (3, None), (1, "one")])
    write(tmp_path / "b.csv", ";", [(4, "fo;ur"), (1, "one")])
    exports = {",": str(tmp_path / "a.csv"), ";": str(tmp_path / "b.csv")}
    for _ in range(2):
        table = messages.ingest_message_exports(spark, exports, str(tmp_path / "store"))
        assert table.columns == messages.MESSAGE_COLUMNS
        assert sorted((r.message_id, r.message, str(r.ts), r.views) for r in table.collect()) == [
            (1, "one", "2024-03-01 02:00:00", 7), (4, "fo;ur", "2024-03-01 02:00:00", 7)]
