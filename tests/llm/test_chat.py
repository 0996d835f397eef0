"""Formatted conversations can be read back exactly; only trained texts count."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedlens.llm.chat import END, NEXT, TEXT, TURN, format_chats, read_loss_text, read_turns

# Made-up turns whose texts try to pass for the template's marks.
MARKS = [TURN, TEXT, NEXT, END, "\\", "\\\\", "<\\|", "<", "|", "\\<|end|>\n", "<|<|", "", None, "\n", "plain 漢 😀"]


def test_reads_back_what_went_in(spark):
    rows = [(c, t, MARKS[(c * t + t) % len(MARKS)] if t % 5 == 4 else ("user", "assistant")[(t // 2 + c) % 2],
             MARKS[(c * 7 + t) % len(MARKS)], "x") for c in range(40) for t in range(c % 9 + 1)]
    rows += [(None, 1, "user", "a", None), (None, None, "assistant", "b", None), (3, 0, "assistant", "tie", ""), rows[0]]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, parts string")
    back = format_chats(turns).select("conv_id", "text", "parts", read_turns(F.col("text")).alias("turns"),
                                      read_loss_text(F.col("parts")).alias("loss")).collect()
    order = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    assert len(back) == len({r[0] for r in rows})
    for r in back:
        said = [(x[2] or "", x[3] or "") for x in sorted((x for x in rows if x[0] == r.conv_id), key=order)]
        assert [(t.role, t.text) for t in r.turns] == said
        assert r.loss == "".join(text for role, text in said if role == "assistant")
        assert r.text == "".join(p.text for p in r.parts)


def test_adjacent_turns_of_a_role_share_a_block(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")],
                                  "conv_id int, turn int, role string, text string")
    text = format_chats(turns).first().text
    assert text == f"{TURN}user{TEXT}a{NEXT}b{END}{TURN}assistant{TEXT}c{END}"
    assert format_chats(turns.filter("false")).count() == 0
