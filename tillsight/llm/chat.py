"""Formatting conversations for training, with typed content parts.

A turn's content is a list of parts: text, or an image, audio or document that is
kept elsewhere.  Texts are written out; every other part leaves a placeholder, in
order, and an entry in the conversation's attachments with the number of tokens
that it takes up once expanded.

Control strings start with ``<|``.  Texts never hold that pair, nor can it arise
between two of them: a backslash comes between the two signs and before a ``|`` that
begins a text, and backslashes are doubled, so escaping is undone exactly.
Placeholders start with ``<|part:``, whatever the part is called.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, CONTENT, END, PART = "<|turn|>", "<|content|>", "<|end|>", "<|part:"
#: Tokens per unit of an attachment: image tiles, seconds of sound, document pages.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}
PART_TYPE = "array<struct<kind:string,text:string,ref:string,units:int>>"


def escape(text: Column) -> Column:
    """The text without control strings."""
    inner = F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))
    return F.when(F.startswith(text, F.lit("|")), F.concat(F.lit("\\"), inner)).otherwise(inner)


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def text_part(text: Column) -> Column:
    """Content that is one text."""
    part = F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("int").alias("units"))
    return F.array(part).cast(PART_TYPE)


def _part_tokens(part: Column) -> Column:
    per_unit = F.lit(0)
    for kind, tokens in TOKENS_PER_UNIT.items():
        per_unit = F.when(part.kind == kind, F.lit(tokens)).otherwise(per_unit)
    return F.coalesce(part.units, F.lit(1)) * per_unit


def _is_text(part: Column) -> Column:
    return F.coalesce(part.kind, F.lit("text")) == "text"


def _segment(text: Column, learned: Column) -> Column:
    return F.struct(text.alias("text"), learned.alias("learned"))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` from rows of (conv_id, turn, role, parts).

    ``segments`` are the pieces of the formatted conversation in order, each with
    whether it is ``learned`` (under the loss mask: the texts of ``trained_role``);
    ``formatted`` is all of them together.  ``attachments`` lists (kind, ref,
    n_tokens) in the order of the placeholders; ``n_attachment_tokens`` sums them up.

    Turns are put in order of ``turn``; equal ones in order of role and content, so
    repeated rows stay and the result is the same each time.  A null role, text or
    list of parts counts as empty, a part without a kind as text, an attachment of
    unknown kind takes no tokens.  Other columns are left out.  A conversation
    becomes one string, so all its turns meet in one task.
    """
    content = F.coalesce(F.col("parts").cast(PART_TYPE), F.array().cast(PART_TYPE))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), content.alias("parts")))).alias("turns"))

    def visit(turn: Column) -> Column:
        return F.concat(
            F.array(_segment(F.concat(F.lit(TURN), escape(turn.role), F.lit(CONTENT)), F.lit(False))),
            F.transform(
                turn.parts,
                lambda part: _segment(
                    F.when(_is_text(part), escape(F.coalesce(part.text, F.lit("")))).otherwise(F.concat(F.lit(PART), escape(part.kind), F.lit("|>"))),
                    (turn.role == trained_role) & _is_text(part),
                ),
            ),
            F.array(_segment(F.lit(END), F.lit(False))),
        )

    attached = F.filter(F.flatten(F.transform("turns", lambda turn: turn.parts)), lambda part: ~_is_text(part))
    return (
        ordered.select("conv_id", F.flatten(F.transform("turns", visit)).alias("segments"), F.transform(attached, lambda part: F.struct(part.kind.alias("kind"), part.ref.alias("ref"), _part_tokens(part).alias("n_tokens"))).alias("attachments"))
        .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s.text), ""))
        .withColumn("n_attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda total, a: total + a.n_tokens))
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) of every turn, read back from a formatted conversation.

    Placeholders stay in the text as they are.
    """
    turns = F.slice(F.split(formatted, r"<\|turn\|>"), 2, 1 << 30)
    return F.transform(
        turns,
        lambda turn: F.struct(
            unescape(F.substring_index(turn, CONTENT, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(turn, CONTENT, -1), END, 1)).alias("text"),
        ),
    )


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.learned), lambda s: unescape(s.text)), "")
