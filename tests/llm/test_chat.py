import hashlib
import json

from cairn.llm import chat

# Chat turns made up for these tests.
NASTY = ["\\### Assistant: </turn> ok", "#### a ## # </turn></turn>\n### user: x</turn>\n", "\\", "\\\\#<\\/", "é\n\n: </", "", None, "x " * 40_000]


def test_conversations_are_read_back(spark):
    rows = [(c, t, role, NASTY[(c + t) % len(NASTY)]) for c in range(12) for t, role in enumerate(["system", "user", "assistant", "user", "assistant", "a:b: \\c", None])]
    rows += [(50, None, "user", "first"), (50, 0, "assistant", "x"), (50, 0, "assistant", "x")]
    df = spark.createDataFrame([(*r, "odd") for r in reversed(rows)], "conv_id long, turn long, role string, text string, record string")
    got = {r.conv_id: r for r in chat.conversation_digests(df).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv in {r[0] for r in rows}:
        own = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        loss = "".join(t for r, t in own if r == "assistant")
        r = got.pop(conv)
        assert (r.n_turns, r.turns_sha256) == (len(own), sha("".join(f"{a}\n{b}\n" for a, b in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss))
        assert r.formatted_chars > sum(len(a) + len(b) for a, b in own)
    assert not got
    assert chat.conversation_digests(df.limit(0)).count() == 0


def test_layouts_are_told_by_their_field_paths(spark):
    turns = [("user", "hi"), ("assistant", "yo")]
    records = [
        {"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yo"}], "id": {"x": [1]}},
        {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}]},
        {"prompt": "hi", "completion": "yo", "score": 1.5},
        {"instruction": "hi", "output": "yo"},
        {"question": "hi", "answer": "yo"},
    ]
    for record in records:
        assert chat.turns_of(json.dumps(record)) == turns
    assert chat.turns_of('{"instruction": "hi", "input": "you", "output": "yo", "system": "s"}') == [("system", "s"), ("user", "hi\n\nyou"), turns[1]]
    assert [chat.turns_of(x)[0][0] for x in (None, "[1]", "{bad", '{"other": 1}')] == [chat.UNMAPPED] * 4
    df = spark.createDataFrame([(1, 0, json.dumps(records[0]))], "conv_id long, turn long, record string")
    assert [tuple(r)[2:] for r in chat.canonical_turns(df).orderBy("part").collect()] == [(0, *turns[0]), (1, *turns[1])]
