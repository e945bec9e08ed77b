"""Conversations as single training texts with a loss mask.

Each conversation's turns are sorted, neighbouring turns of one role become one
block, and the blocks are joined to

    <|start|>role<|text|>first text<|next|>second text<|end|>

Everything is built from Spark expressions. The markers cannot occur inside a
role or text: there, every marker-like string and the control strings of common
chat templates get a backslash after their first character, one more than they
had, which `unescaped` takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"
# What follows "<" or "[" in a control string: this template's own markers and
# others of the form <|name|>, then <s>, </s>, <<SYS>>, [INST] and their ends.
_CONTROL = r"(?=\||/?s>|/?SYS>|/?INST\])"

PIECES = "array<struct<text:string,loss:boolean>>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?<=[<\[])(\\*)" + _CONTROL, r"\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?<=[<\[])\\(\\*)" + _CONTROL, "$1")


def _merged(turns: Column) -> Column:
    """Sorted turns as blocks (role, texts), one per run of equal roles."""
    blocks = "array<struct<role:string,texts:array<string>>>"

    def add(done: Column, turn: Column) -> Column:
        last = F.element_at(done, -1)
        block = lambda texts: F.array(F.struct(turn["role"].alias("role"), texts.alias("texts")))
        return F.when(
            (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["role"] == turn["role"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), block(F.concat(last["texts"], F.array(turn["text"])))),
        ).otherwise(F.concat(done, block(F.array(turn["text"])))).cast(blocks)

    return F.aggregate(turns, F.array().cast(blocks), add)


def _pieces(block: Column, trained_role: str) -> Column:
    """A block's parts in order; those with `loss` are texts to train on."""
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    mark = lambda text: piece(text, F.lit(False))
    texts = F.flatten(
        F.transform(
            block["texts"],
            lambda t, i: F.array(mark(F.when(i > 0, F.lit(NEXT)).otherwise(F.lit(""))), piece(t, block["role"] == trained_role)),
        )
    )
    return F.concat(
        F.array(mark(F.concat(F.lit(START), block["role"], F.lit(TEXT)))), texts, F.array(mark(F.lit(END)))
    ).cast(PIECES)


def _loss_spans(pieces: Column) -> Column:
    """[start, end) of each piece with `loss`, in characters of the whole."""
    kind = "struct<at:int,spans:array<struct<start:int,end:int>>>"

    def add(done: Column, piece: Column) -> Column:
        end = done["at"] + F.char_length(piece["text"])
        span = F.array(F.struct(done["at"].alias("start"), end.alias("end")))
        spans = F.when(piece["loss"], F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans")).cast(kind)

    none = F.struct(F.lit(0).alias("at"), F.array().alias("spans")).cast(kind)
    return F.aggregate(pieces, none, add, lambda done: done["spans"])


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss_spans) per conversation.

    `turns` has conv_id, turn, role and text; other columns are ignored. Turns
    go by number, equal numbers by role and then text; repeated rows count as
    turns of their own. A null role or text is empty, a null turn number comes
    first, and rows with a null conv_id form one conversation. loss_spans are
    the [start, end) character ranges of the `trained_role` texts. A
    conversation is one output value, so its turns meet in one task.
    """
    empty = F.lit("")
    turn = F.struct(
        "turn", escaped(F.coalesce("role", empty)).alias("role"), escaped(F.coalesce("text", empty)).alias("text")
    )
    blocks = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns")).select(
        "conv_id", _merged(F.col("turns")).alias("blocks")
    )
    pieces = blocks.select(
        "conv_id", F.flatten(F.transform("blocks", lambda b: _pieces(b, trained_role))).alias("pieces")
    )
    return pieces.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"),
        _loss_spans(F.col("pieces")).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as (role, text) structs."""
    quoted = lambda marker: "\\Q" + marker + "\\E"

    def of_block(block: Column) -> Column:
        role = unescaped(F.substring_index(F.substring(block, len(START) + 1, F.char_length(block)), TEXT, 1))
        texts = F.split(F.element_at(F.split(block, quoted(TEXT), 2), 2), quoted(NEXT), -1)
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    blocks = F.split(formatted, quoted(END), -1)
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), of_block))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, with nothing between its parts."""
    return F.array_join(
        F.transform(loss_spans, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), ""
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and sum up each from what its formatted text
    says: number and digest of its turns, size and digest of the text to train
    on, and its length."""
    f = format_conversations(turns)
    back = f.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    as_text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(as_text.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
