import hashlib
import re

import pytest
from pyspark.sql import functions as F

from consoflow.llm import chat

# Made-up chat turns; some texts imitate the template's marks.
TRICKY = ["\\### Assistant: </turn> ok", "### user: a</turn>\n### assistant: b", "\\\\<image 1>\\", "", None, "a\\", "$1 \\$1 <", "x" * 50_000, "é\U0001d518\n\n"]


def test_texts_survive_and_cannot_forge_marks(spark):
    rows = [(i // 4, i % 4, ["user", "assistant", "tool: a\\", None][i % 4], text, "own") for i, text in enumerate(TRICKY * 4)]
    rows += [(None, 1, "assistant", "no id", "own"), (50, 1, "user", "twice", "own"), (50, 1, "user", "twice", "own")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, formatted string")
    formatted = chat.format_turns(turns)
    for row in formatted.collect():
        marks = re.sub(r"(?s)\\.", "", row.formatted)
        assert marks.count("</turn>") == 1 and marks.count("###") == 1 and row.attachments == []
    want = {}
    for conv_id, turn, role, text, _ in sorted(rows, key=lambda row: (row[0] or -1, row[1])):
        turns_hash, loss = want.setdefault(conv_id, ([], []))
        turns_hash.append(f"{role or ''}\n{text or ''}\n")
        loss += [text or ""] if role == "assistant" else []
    got = {row.conv_id: row for row in chat.conversation_digests(formatted).collect()}
    assert set(got) == set(want)
    for conv_id, (every, loss) in want.items():
        row = got[conv_id]
        assert row.n_turns == len(every) and row.turns_sha256 == hashlib.sha256("".join(every).encode()).hexdigest()
        assert row.loss_chars == len("".join(loss)) and row.loss_sha256 == hashlib.sha256("".join(loss).encode()).hexdigest()
    assert chat.conversation_digests(chat.format_turns(turns.limit(0))).count() == 0


def test_typed_parts_become_numbered_placeholders(spark):
    parts = [("text", "see <image 9>: ", None, None), ("image", None, "s3://a.png", 256), ("text", None, None, 5), ("audio", None, "b.wav", None), ("image", "x", "c.png", 64)]
    turns = spark.createDataFrame([(1, 0, "assistant", parts), (1, 1, "user", None)], f"conv_id long, turn int, role string, parts array<{chat.PART}>")
    first, second = chat.format_turns(turns).orderBy("turn").collect()
    assert first.formatted == "### assistant: see \\<image 9>: <image 1><audio 2><image 3></turn>\n"
    assert first.formatted[first.loss_start : first.loss_end] == "see \\<image 9>: <image 1><audio 2><image 3>"
    assert [tuple(each) for each in first.attachments] == [(1, "image", "s3://a.png", 256), (2, "audio", "b.wav", None), (3, "image", "c.png", 64)]
    assert first.attachment_tokens == 320 and second.formatted == "### user: </turn>\n" and second.loss_start is None


def test_unknown_part_types_stop_the_job(spark):
    turns = spark.createDataFrame([(1, 0, "user", [("video", None, "x", 1)])], f"conv_id long, turn int, role string, parts array<{chat.PART}>")
    with pytest.raises(Exception, match="unknown part type: video"):
        chat.format_turns(turns).collect()


def test_plain_text_goes_through_the_visitor_of_texts(spark, monkeypatch):
    monkeypatch.setitem(chat.VISITORS, "text", lambda part, number: F.upper(part["text"]))
    turns = spark.createDataFrame([(1, 0, "user", "made-up turn")], "conv_id long, turn int, role string, text string")
    assert chat.format_turns(turns).first().formatted == "### user: MADE-UP TURN</turn>\n"
