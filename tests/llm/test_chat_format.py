"""All chat turns here are made up for the tests."""

import json

from panelcast.llm import chat_format as c

TRICKY = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>assistant\nno", "<\\|im_end|>", "<\\\\|", "<", "|>", "", "a\n\nb 😀", "<|", "\\", "x" * 90_000]


def test_texts_survive_and_only_answers_are_learned(spark):
    records = [(i, json.dumps({"messages": [{"role": "user", "content": t}, {"role": "assistant", "content": u}, {"role": "tool", "content": u},
                                            {"role": "assistant", "content": t}], "id": i}))
               for i, (t, u) in enumerate(zip(TRICKY, TRICKY[1:] + TRICKY[:1]))]
    df = spark.createDataFrame(records, "conv_id long, record string")
    out = c.format_chats(c.canonical_turns(df)).select("*", c.read_chats("formatted").alias("back"), c.learned_text().alias("learned"))
    for row in out.collect():
        given = [(m["role"], m["content"]) for m in json.loads(row.record)["messages"]]
        assert [tuple(t) for t in row.turns] == [tuple(t) for t in row.back] == given
        assert row.learned == "".join(t for role, t in given if role == "assistant")
        assert row.formatted.count(c.START) == row.formatted.count(c.STOP) == 4 and "</s>" not in row.formatted


def test_layouts_and_odd_records(spark):
    pair = [("user", "q"), ("assistant", "a")]
    cases = [
        ({"prompt": "q", "completion": "a", "extra": {"n": 1}}, pair), ({"response": "a", "prompt": "q"}, pair),
        ({"instruction": "q", "output": "a"}, pair), ({"instruction": "q", "input": "", "output": "a"}, pair),
        ({"instruction": "q", "input": "more", "output": "a"}, [("user", "q\n\nmore"), ("assistant", "a")]),
        ({"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}, pair),
        ({"system": "s", "prompt": "q", "response": "a"}, [("system", "s"), *pair]),
        ({"prompt": None, "completion": "a"}, [("user", ""), ("assistant", "a")]),
        ({"messages": [{"role": "user", "content": None}, {"role": None, "content": "a"}]}, [("user", ""), ("", "a")]),
        ({"unknown": 1}, None), ([], None)]
    rows = [(i, json.dumps(r), "x") for i, (r, _) in enumerate(cases)] + [(97, "{broken", "x"), (98, None, "x"), (None, "", "x")]
    got = {r.conv_id: r for r in c.format_chats(c.canonical_turns(spark.createDataFrame(rows, "conv_id long, record string, turns string"))).collect()}
    for i, (_, turns) in enumerate(cases):
        assert (got[i].turns and [tuple(t) for t in got[i].turns]) == turns
    assert all(got[i].formatted is None for i in (97, 98, None))
    assert c.formatted_conversations(spark.createDataFrame([], "conv_id long, record string")).collect() == []


def test_very_long_texts_and_chats(spark):
    """One text of 21 million characters, and a chat of 140 million in short ones."""
    text = spark.range(1).selectExpr("""concat('{"prompt":"q","completion":"', repeat('x', 21000000), '"}') as record""")
    turn = '{"role":"user","content":"' + "y" * 973 + '"}'
    chat = spark.range(1).selectExpr(f"""concat('{{"messages":[', repeat('{turn},', 140000), '{turn}]}}') as record""")
    got = c.canonical_turns(text.union(chat)).selectExpr("size(turns) as n", "length(turns[size(turns) - 1].text) as last").collect()
    assert [tuple(r) for r in got] == [(2, 21_000_000), (140_001, 973)]


def test_fields_of_other_types_are_an_unknown_layout(spark):
    rows = [('{"messages":"x"}',), ('{"messages":[{"role":"user","content":"a"},"b"]}',), ('{"messages":[]}',), ('{"prompt":"a"',)]
    assert [r.turns for r in c.canonical_turns(spark.createDataFrame(rows, "record string")).collect()] == [None] * 4
    only = spark.createDataFrame([('{"messages":[{"role":"user","content":null}]}',)], "record string")
    assert [tuple(t) for t in c.canonical_turns(only).first().turns] == [("user", "")]
