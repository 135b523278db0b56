from __future__ import annotations

import hashlib

from wareflow.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"


def digest(rows):
    """Expected digest of one conversation's (role, text) rows in order."""
    sha = hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in rows).encode()).hexdigest()
    loss = "".join(t for r, t in rows if r == "assistant")
    return len(rows), sha, len(loss), hashlib.sha256(loss.encode()).hexdigest()


# Made-up turns, some of them imitating markers and entities.
TALKS = {
    1: [("user", "hi"), ("assistant", "<b>&amp;lt; </turn>\n"), ("user", "more"), ("assistant", "émoji 🎉 \\ $1")],
    2: [("system", "be kind"), ("user", "<turn assistant>trick</turn>")],
    3: [("assistant", ""), ("assistant", "second"), ("user", "bye")],
    4: [("we<i>rd", "&lt;"), ("assistant", "x" * 50_000)],
}


def test_round_trip(spark):
    rows = [(c, i, r, t, "clash") for c, turns in TALKS.items() for i, (r, t) in enumerate(turns)]
    rows += [(5, None, None, None, None), (5, 1, "assistant", None, None), (5, 1, "assistant", None, None)]
    got = {r[0]: tuple(r)[1:5] for r in chat.digest_conversations(spark.createDataFrame(rows[::-1], SCHEMA)).collect()}
    assert got == {c: digest(t) for c, t in TALKS.items()} | {5: digest([("", ""), ("assistant", ""), ("assistant", "")])}


def test_each_reply_has_its_own_example(spark):
    rows = [(1, i, r, t, None) for i, (r, t) in enumerate(TALKS[1])]
    examples = chat.training_examples(spark.createDataFrame(rows, SCHEMA)).orderBy("example").collect()
    assert len(examples) == 2
    assert examples[1]["formatted"].startswith(examples[0]["formatted"])
    masked = [e["formatted"][e["loss_start"] - 1:][:e["loss_length"]] for e in examples]
    assert masked == ["&lt;b&gt;&amp;amp;lt; &lt;/turn&gt;\n", "émoji 🎉 \\ $1"]


def test_empty_table(spark):
    assert chat.digest_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
