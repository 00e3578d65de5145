"""Chat formatting: conversations of typed content parts as marked-up text with a loss mask.

A turn's content is a list of parts: text, image, audio or document. A visitor walks them in
order; text is written out, any other part leaves a placeholder and is recorded as an
attachment with its reference and the number of tokens it expands to. The marks of the format
all begin with ``<|``. Texts may hold them too: there, ``\\`` becomes ``\\\\`` and ``<|`` becomes
``<\\|``, which ``unescaped`` undoes.

The result is a list of segments, each under the loss mask or not; joined, they are the
formatted conversation. Everything is made of Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
LEARNED_ROLE = "assistant"
#: Tokens for each unit of an attachment: image tile, second of audio, document page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}
PART = "struct<type: string, text: string, ref: string, units: bigint>"


def escaped(text: Column) -> Column:
    """``text`` without anything that reads as a mark; null becomes empty."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(text, F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def text_parts(text: Column) -> Column:
    """Content of a turn that is only text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(0).cast("long").alias("units")))


def _visited(part: Column, learned: Column) -> Column:
    """Segment of one part: escaped text under the loss mask if ``learned``, or a placeholder."""
    is_text = F.coalesce(part["type"], F.lit("text")) == "text"
    shown = F.when(is_text, escaped(part["text"])).otherwise(F.concat(F.lit("<|"), escaped(part["type"]), F.lit("|>")))
    return F.struct(shown.alias("text"), (is_text & learned).alias("loss"))


def _mark(text: Column) -> Column:
    return F.array(F.struct(text.alias("text"), F.lit(False).alias("loss")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows of (conv_id, turn, role, parts).

    Returns conv_id, segments (text, loss), attachments (type, ref, tokens) in the order of
    their placeholders, and attachment_tokens, their sum. Turns are ordered by number; equal
    numbers by role and content, null numbers first. Repeated rows are turns of their own. A
    null role or text counts as empty, and null parts as none; a part of unknown type expands
    to no tokens.
    """
    learned = F.coalesce(F.col("role") == LEARNED_ROLE, F.lit(False))
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    per_unit = F.create_map(*(F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair))
    tokens = lambda p: F.coalesce(F.try_element_at(per_unit, p["type"]) * p["units"], F.lit(0)).cast("long")
    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(SAYS))
    visited = turns.select(
        "conv_id",
        F.struct(
            "turn",
            "role",
            F.concat(_mark(head), F.transform(parts, lambda p: _visited(p, learned)), _mark(F.lit(END))).alias("segments"),
            F.transform(
                F.filter(parts, lambda p: p["type"] != "text"), lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), tokens(p).alias("tokens"))
            ).alias("attachments"),
        ).alias("turn"),
    )
    whole = visited.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    attachments = F.flatten("turns.attachments")
    return whole.select(
        "conv_id",
        F.flatten("turns.segments").alias("segments"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda total, a: total + a["tokens"]).alias("attachment_tokens"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Turns and learned text of formatted conversations, read from their segments alone.

    Returns conv_id, formatted (the joined text), turns (role, text) and learned (all text
    under the loss mask), both without escapes.
    """
    joined = formatted.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")
    written = F.filter(F.split("formatted", r"<\|end\|>"), lambda t: t != "")
    role = lambda t: F.substring_index(F.substring_index(t, SAYS, 1), TURN, -1)
    turn = lambda t: F.struct(unescaped(role(t)).alias("role"), unescaped(F.substring_index(t, SAYS, -1)).alias("text"))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"]))
    return joined.select("conv_id", "formatted", F.transform(written, turn).alias("turns"), F.array_join(learned, "").alias("learned"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format text conversations, read them back, and digest what was read.

    From rows of (conv_id, turn, role, text): conv_id, n_turns, turns_sha256 (role and text of
    every turn, each ended by a line feed), loss_chars and loss_sha256 (the text under the
    loss mask) and formatted_chars.
    """
    told = read_back(format_conversations(turns.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts"))))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return told.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
