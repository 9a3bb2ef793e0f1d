r"""Format conversations as training text, with a mask of what to learn.

Turns are collected per conversation, sorted, and neighbours of the same role
merged into one block.  A block reads

    <s>role[TEXT]first text[NEXT]second text</s>

so every turn can be read back.  Control strings inside roles and texts get a
backslash after their first character (`</s>` becomes `<\/s>`), and one more if
they carry backslashes there already; reading removes one again.

The mask covers the texts of one role.  It is a list of (start, length) in
characters, one entry for each of its turns.

Nulls and odd input: a null text or role is empty; a null turn number comes
first; turns with equal numbers follow in order of role and text; repeated rows
are repeated turns; an empty table gives no conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, TEXT, NEXT, END = "<s>", "[TEXT]", "[NEXT]", "</s>"
_TAILS = r"(/?s>|/?INST\]|/?TEXT\]|/?NEXT\]|/?SYS>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _TAILS, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _TAILS, "$1$2$3")


def format_conversations(conversations: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """conv_id, `formatted` and `loss_mask` of every conversation of (conv_id, turn, role, text)."""
    turns = conversations.groupBy("conv_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    "turn",
                    F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"),
                )
            )
        ).alias("turns")
    )

    def piece(turn: Column, i: Column) -> Column:
        """What the turn adds to the text: its block's head, or the mark between texts, then the text."""
        follows = (i > 0) & (F.get("turns", i - 1)["role"] == turn["role"])
        head = F.concat(F.when(i > 0, F.lit(END)).otherwise(F.lit("")), F.lit(BEGIN), escaped(turn["role"]), F.lit(TEXT))
        return F.struct(
            F.when(follows, F.lit(NEXT)).otherwise(head).alias("head"),
            escaped(turn["text"]).alias("text"),
            (turn["role"] == learned_role).alias("learned"),
        )

    pieces = turns.select("conv_id", F.transform("turns", piece).alias("pieces"))
    lengths = F.transform("pieces", lambda p: F.struct(
        F.length(p["head"]).alias("head"), F.length(p["text"]).alias("text"), p["learned"].alias("learned")
    ))
    start = F.struct(
        F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("mask")
    )
    walked = F.aggregate(
        lengths,
        start,
        lambda seen, p: F.struct(
            (seen["at"] + p["head"] + p["text"]).alias("at"),
            F.when(
                p["learned"],
                F.array_append(
                    seen["mask"], F.struct((seen["at"] + p["head"]).alias("start"), p["text"].alias("length"))
                ),
            ).otherwise(seen["mask"]).alias("mask"),
        ),
        lambda seen: seen["mask"],
    )
    text = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["text"])), "")
    return pieces.select("conv_id", F.concat(text, F.lit(END)).alias("formatted"), walked.alias("loss_mask"))


def read_back(formatted: DataFrame) -> DataFrame:
    """`formatted` conversations with their `turns` (role, text) and the `learned` texts under the mask."""
    blocks = F.slice(F.split("formatted", END), 1, F.size(F.split("formatted", END)) - 1)

    def block_turns(block: Column) -> Column:
        role_end = F.instr(block, TEXT)
        role = unescaped(block.substr(F.lit(len(BEGIN) + 1), role_end - len(BEGIN) - 1))
        texts = F.split(block.substr(role_end + len(TEXT), F.length(block)), r"\[NEXT\]")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    masked = F.transform("loss_mask", lambda m: unescaped(F.col("formatted").substr(m["start"] + 1, m["length"])))
    return formatted.select(
        "conv_id", "formatted", F.flatten(F.transform(blocks, block_turns)).alias("turns"), masked.alias("learned")
    )
