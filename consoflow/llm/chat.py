"""Chat transcripts as training text with a loss mask and attachment references.

A turn is written as ``### role: content</turn>`` and a line feed. Content is
plain text or a list of typed parts: a visitor per type turns each part into
text or into a numbered placeholder such as ``<image 1>``. Inside texts and
roles the characters ``\\``, ``#``, ``<`` and (in roles) ``:`` stand behind a
backslash, so no text can look like a mark, and reading takes them back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Part of a message; ``tokens`` is what the part takes once a model has expanded it.
PART = "struct<type:string,text:string,ref:string,tokens:int>"
#: Types whose parts become placeholders.
ATTACHMENTS = ("image", "audio", "document")

_TURN = r"(?s)^### (.*?(?<!\\)(?:\\\\)*): (.*)</turn>\n$"


def escape(text: Column, more: str = "") -> Column:
    return F.regexp_replace(text, rf"([\\#<{more}])", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _visit_text(part: Column, number: Column) -> Column:
    return escape(F.coalesce(part["text"], F.lit("")))


def _visit_attachment(part: Column, number: Column) -> Column:
    return F.concat(F.lit("<"), part["type"], F.lit(" "), number.cast("string"), F.lit(">"))


VISITORS = {"text": _visit_text} | dict.fromkeys(ATTACHMENTS, _visit_attachment)


def format_turns(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Adds the training text of each turn (``conv_id``, ``turn``, ``role`` and ``text`` or ``parts``).

    - ``formatted``: the turn with its marks;
    - ``loss_start``, ``loss_end``: the range of characters to learn from, null for other roles than ``learn_from``;
    - ``attachments``: number, type, reference and tokens of each placeholder; ``attachment_tokens``: their sum.

    ``parts`` is an array of ``PART``; parts of unknown or null type fail the
    job. Null text, parts and roles count as empty. Repeated turns stay.
    """
    if "parts" in turns.columns:
        parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    else:
        parts = F.array(F.struct(F.lit("text").alias("type"), F.col("text").alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(0).alias("tokens")))
    attached = F.filter("__parts", lambda part: part["type"] != "text")

    def visit(part: Column, place: Column) -> Column:
        number = F.size(F.filter(F.slice("__parts", F.lit(1), place + 1), lambda other: other["type"] != "text"))
        out = F.raise_error(F.concat(F.lit("unknown part type: "), F.coalesce(part["type"], F.lit("null")))).cast("string")
        for kind, visitor in VISITORS.items():
            out = F.when(part["type"] == kind, visitor(part, number)).otherwise(out)
        return out

    content = F.array_join(F.transform("__parts", visit), "")
    head = F.concat(F.lit("### "), escape(F.coalesce("role", F.lit("")), ":"), F.lit(": "))
    learned = F.col("role") == learn_from
    return (
        turns.withColumn("__parts", parts)
        .withColumn("__head", head)
        .withColumn("__content", content)
        .select(
            *[F.col(f"`{name}`") for name in turns.columns if name not in ("formatted", "loss_start", "loss_end", "attachments", "attachment_tokens")],
            F.concat("__head", "__content", F.lit("</turn>\n")).alias("formatted"),
            F.when(learned, F.length("__head")).alias("loss_start"),
            F.when(learned, F.length("__head") + F.length("__content")).alias("loss_end"),
            F.transform(attached, lambda part, i: F.struct((i + 1).alias("number"), part["type"].alias("type"), part["ref"].alias("ref"), part["tokens"].alias("tokens"))).alias("attachments"),
            F.aggregate(attached, F.lit(0).cast("long"), lambda total, part: total + F.coalesce(part["tokens"], F.lit(0))).alias("attachment_tokens"),
        )
    )


def read_turns(formatted: DataFrame) -> DataFrame:
    """``role``, ``text`` and ``learned`` (the text under the loss mask, else null) out of formatted turns."""
    under_mask = F.substring("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    return formatted.select(
        "conv_id",
        "turn",
        unescape(F.regexp_extract("formatted", _TURN, 1)).alias("role"),
        unescape(F.regexp_extract("formatted", _TURN, 2)).alias("text"),
        unescape(under_mask).alias("learned"),
        F.length("formatted").alias("formatted_chars"),
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What a training job reads from formatted turns, as one row of digests per conversation.

    A conversation's turns run through its hashes one by one in order of
    ``turn`` (then role and text), so a long one takes time but no memory.
    Turns with a null ``conv_id`` form one conversation.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string()}
        schema = pa.schema(kinds | {"loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()})
        current, done = None, []

        def close() -> None:
            if current:
                conv_id, turns, all_text, chars, learned, size = current
                done.append((conv_id, turns, all_text.hexdigest(), chars, learned.hexdigest(), size))

        for batch in batches:
            rows = zip(*(batch[name].to_pylist() for name in ("conv_id", "role", "text", "learned", "formatted_chars")), strict=True)
            for conv_id, role, text, learned, size in rows:
                if current is None or current[0] != conv_id:
                    close()
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
                if learned is not None:
                    current[3] += len(learned)
                    current[4].update(learned.encode())
                current[5] += size
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in done], schema)
            done.clear()
        close()
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in done], schema)

    ordered = read_turns(formatted).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
