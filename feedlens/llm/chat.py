"""Format conversations as training text with a loss mask, and read them back.

    <|turn|>user<|text|>Hello<|end|>
    <|turn|>assistant<|text|>Hi.<|next|>How can I help?<|end|>

Adjacent turns of one role form one block; ``<|next|>`` stands between their
texts. Inside roles and texts a backslash is doubled and ``<|`` becomes ``<\\|``,
so no text can end its turn or open another, and reading back is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>\n"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def format_chats(turns: DataFrame, trained_role: str = "assistant", conv: str = "conv_id",
                 turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: ``conv_id``, the formatted ``text`` and
    ``parts``, the same text cut where the loss mask changes.

    Each part has ``text`` and ``in_loss``, true for the texts of
    ``trained_role`` without their marks; a tokenizer takes the parts in turn.
    Rows are ordered by turn, then role and text where turns tie; repeated rows
    count as turns. Nulls: an empty role or text, and a null turn comes first;
    rows with a null ``conv_id`` are one conversation. Other columns are ignored.
    """
    row = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                   F.coalesce(text, F.lit("")).alias("text"))
    chats = turns.groupBy(F.col(conv).alias("conv_id")).agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def role_at(i: Column) -> Column:
        return F.get("turns", i)["role"]

    def piece(t: Column, i: Column) -> Column:
        opens = (i == 0) | (role_at(i - 1) != t["role"])
        closes = (i == F.size("turns") - 1) | (role_at(i + 1) != t["role"])
        head = F.when(opens, F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT))).otherwise(F.lit(NEXT))
        tail = F.when(closes, F.lit(END)).otherwise(F.lit(""))
        return F.array(part(head, False), part(escape(t["text"]), t["role"] == trained_role), part(tail, False))

    def part(text: Column, in_loss) -> Column:
        return F.struct(text.alias("text"), (in_loss if isinstance(in_loss, Column) else F.lit(in_loss)).alias("in_loss"))

    parts = chats.select("conv_id", F.flatten(F.transform("turns", piece)).alias("parts"))
    return parts.select("conv_id", F.array_join("parts.text", "").alias("text"),
                        F.filter("parts", lambda p: p["text"] != "").alias("parts"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text: an array of structs ``role`` and ``text``."""
    blocks = F.filter(F.split(text, "<\\|end\\|>\n"), lambda b: b != "")

    def turns(block: Column) -> Column:
        halves = F.split(block, "<\\|text\\|>", 2)
        role = unescape(F.substring(halves[0], len(TURN) + 1, 2**31 - 1))
        return F.transform(F.split(halves[1], "<\\|next\\|>"),
                           lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_loss_text(parts: Column) -> Column:
    """All text under the loss mask, unescaped."""
    trained = F.filter(parts, lambda p: p["in_loss"])
    return F.array_join(F.transform(trained, lambda p: unescape(p["text"])), "")


def chat_report(turns: DataFrame) -> DataFrame:
    """Formats all conversations and digests what is read back from the output:
    turns, their roles and texts, and the text that the loss covers."""
    chats = format_chats(turns)
    back = chats.select("conv_id", F.length("text").cast("long").alias("formatted_chars"),
                        read_turns(F.col("text")).alias("turns"), read_loss_text(F.col("parts")).alias("loss"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
