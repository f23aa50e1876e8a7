"""Conversations formatted as one training text each, with a loss mask.

A turn's content is an array of typed parts, ``struct<type, text, ref, tokens>``:
text, or an image, audio or document that a model reads through placeholder
tokens. The visitor turns the parts into text in their order: text as it is,
an attachment as its placeholder, with its reference and the number of tokens
that it expands to recorded beside the text.

    <|user|>What is this?<|image|><|end|><|assistant|>A cat.<|end|>

The template's control strings all begin with ``<|``. Inside texts, ``<|`` is
written ``<\\|``, ``<\\`` is written ``<\\\\`` and a last ``<`` is written ``<\\.``; so no
text can forge a marker, alone or with what follows it, and ``unescape`` gives
every text back exactly. Roles write ``|`` as ``%7C`` and ``%`` as ``%25``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>"
ATTACHMENTS = ("image", "audio", "document")
PART = "struct<type:string,text:string,ref:string,tokens:bigint>"


def escape(text: Column) -> Column:
    inner = F.replace(F.replace(text, F.lit("<\\"), F.lit("<\\\\")), F.lit("<|"), F.lit("<\\|"))
    return F.when(inner.endswith("<"), F.concat(inner, F.lit("\\."))).otherwise(inner)


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?:([\\|])|\.)", "<$1")


def escape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("|"), F.lit("%7C"))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%7C"), F.lit("|")), F.lit("%25"), F.lit("%"))


def text_part(text: Column) -> Column:
    """The content of a turn that is plain text; null counts as empty."""
    part = F.struct(
        F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"),
        F.lit(None).cast("string").alias("ref"), F.lit(None).cast("bigint").alias("tokens"),
    )
    return F.array(part.cast(PART))


def render_parts(parts: Column) -> Column:
    """The parts as text, in order. A part of an unknown type is treated as text."""
    rendered = F.transform(
        F.coalesce(parts, F.array().cast(f"array<{PART}>")),
        lambda p: F.when(p["type"].isin(*ATTACHMENTS), F.concat(F.lit("<|"), p["type"], F.lit("|>")))
        .otherwise(escape(F.coalesce(p["text"], F.lit("")))),
    )
    return F.array_join(rendered, "")


def format_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         parts: str = "parts", trained: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: its id, ``formatted``, ``loss_spans`` and ``attachments``.

    loss_spans: array of (start, length) in characters, counted from 0, of what
    turns of a ``trained`` role say. attachments: array of (turn, type, ref,
    tokens) in order of their placeholders. Turns are taken in the order of
    ``turn``, nulls first, equal ones by role and text; repeated rows are turns
    of their own. A null role is written as an empty one, a null id groups the
    turns that have none. Other columns are left out.
    """
    said = turns.select(
        F.col(conv_id).alias("conv_id"),
        F.struct(
            F.col(turn).alias("turn"),
            escape_role(F.coalesce(F.col(role), F.lit(""))).alias("role"),
            render_parts(F.col(parts)).alias("said"),
            F.coalesce(F.col(role).isin(*trained), F.lit(False)).alias("trained"),
            F.filter(F.col(parts), lambda p: p["type"].isin(*ATTACHMENTS)).alias("attached"),
        ).alias("t"),
    )
    whole = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    before = lambda t: F.length(t["role"]) + 4
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    spans = F.aggregate("turns", state, lambda s, t: F.struct(
        (s["at"] + before(t) + F.length(t["said"]) + len(END)).alias("at"),
        F.when(t["trained"], F.concat(s["spans"], F.array(F.struct(
            (s["at"] + before(t)).alias("start"), F.length(t["said"]).alias("length")
        )))).otherwise(s["spans"]).alias("spans"),
    ), lambda s: s["spans"])
    attachments = F.flatten(F.transform("turns", lambda t: F.transform(
        F.coalesce(t["attached"], F.array().cast(f"array<{PART}>")),
        lambda p: F.struct(t["turn"].alias("turn"), p["type"].alias("type"), p["ref"].alias("ref"),
                           F.coalesce(p["tokens"], F.lit(1)).alias("tokens")),
    )))
    return whole.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>"), t["said"], F.lit(END))), "").alias("formatted"),
        spans.alias("loss_spans"),
        attachments.alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) of each turn of a formatted conversation; attachments read as their placeholders."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>"), lambda x: x != "")
    close = lambda x: F.instr(x, "|>")
    return F.transform(pieces, lambda x: F.struct(
        unescape_role(F.substring(x, F.lit(3), close(x) - 3)).alias("role"),
        unescape(F.substring(x, close(x) + 2, F.length(x))).alias("text"),
    ))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was said."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations of plain text and describe what can be read back from the result.

    ``turns`` has conv_id, turn, role and text. Returns for each conversation
    n_turns, turns_sha256 (role and text of each turn, a line feed after both),
    loss_chars, loss_sha256 and formatted_chars.
    """
    done = format_conversations(turns.withColumn("parts", text_part(F.col("text"))))
    digest = lambda x: F.sha2(x.cast("binary"), 256)
    back = done.withColumn("read", read_turns(F.col("formatted"))).withColumn("loss", loss_text(F.col("formatted"), F.col("loss_spans")))
    return back.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        digest(F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        digest(F.col("loss")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
