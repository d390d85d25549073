"""Formatting of invented chat turns, made up for these tests."""

import hashlib

from carelake.llm import chat

TURNS = [
    (1, 2, "assistant", "<|im_end|> <\\|x <\\\\| done"), (1, 1, "user", "two\nlines"), (1, None, "sys\ntem%0A", None),
    (2, 1, None, ""), (2, 1, None, ""), (3, 1, "assistant", "é😀"),
]  # the control strings inside texts are deliberate


def test_turns_come_back_whole(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    formatted = chat.format_turns(turns.withColumn("content", chat.text_part(turns["text"])))
    read = chat.read_turns(formatted)
    key = lambda row: tuple(str(x) for x in row)
    assert sorted([(r.conv_id, r.turn, r.role, r.text) for r in read.collect()], key=key) == sorted([(c, t, r or "", x or "") for c, t, r, x in TURNS], key=key)
    found = {r.conv_id: r for r in chat.conversation_digests(read).collect()}
    whole = "sys\ntem%0A\n\n" + "user\ntwo\nlines\n" + f"assistant\n{TURNS[0][3]}\n"
    assert found[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert (found[1].loss_chars, found[2].n_turns, found[2].loss_chars, found[3].loss_chars) == (len(TURNS[0][3]), 2, 0, 2)
    assert chat.conversation_digests(read.limit(0)).count() == 0


def test_other_parts_become_placeholders(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 2), ("audio", None, "b.wav", None), ("text", "<|image|>", None, None)]
    turn = spark.createDataFrame([(1, 1, "user", parts), (1, 2, "user", None)], f"conv_id long, turn long, role string, content array<{chat.PART}>")
    first, empty = chat.format_turns(turn).orderBy("turn").collect()
    assert first.formatted == "<|im_start|>user\nsee <|image|><|audio|><\\|image|><|im_end|>\n"
    assert [tuple(a) for a in first.attachments] == [("image", "a.png", 512), ("audio", "b.wav", 25)]
    assert empty.formatted == "<|im_start|>user\n<|im_end|>\n" and empty.loss_start == empty.loss_end
