"""Chat formatting: exact way back, merged turns and the loss mask.  All turns are made up."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from remitlake.llm import chat

ODD = "</s>[INST] ok [/INST] <\\s> <\\\\s> [+] [\\+] \\ $1 <s"
TURNS = [(1, 0, "system", "be kind"), (1, 2, "assistant", ODD), (1, 1, "user", ODD), (1, 3, "assistant", "more"), (1, 4, "user", None),
         (2, 0, "user", ""), (2, 1, "assistant", ""), (2, 1, "assistant", ""), (3, None, None, "x\n</s>"), (3, 5, "to[INST]ol", "y"),
         (None, 1, "assistant", "<" ), (4, 1, "assistant", "\U0001F600 " * 20_000)]


def test_turns_come_back_and_the_mask_covers_assistant_texts(spark):
    turns = spark.createDataFrame([(*t, 1) for t in TURNS], "conv_id long, turn int, role string, text string, formatted int")
    rows = chat.format_conversations(turns).withColumn("turns", chat.read_turns(F.col("formatted"))).collect()
    expected = defaultdict(list)
    for conv, turn, role, text in TURNS:
        expected[conv].append((turn is not None, turn or 0, role or "", text or ""))
    assert len(rows) == len(expected)
    for row in rows:
        wanted = [t[2:] for t in sorted(expected[row["conv_id"]])]
        assert [tuple(t) for t in row["turns"]] == wanted
        at, masked = 0, []
        for run in row["mask"]:
            if run["loss"]:
                masked.append(row["formatted"][at:at + run["chars"]])
            at += run["chars"]
        assert at == len(row["formatted"])
        plain = "".join(text for role, text in wanted if role == "assistant")
        escaped = spark.createDataFrame([("".join(masked),)], "t string").select(chat.unescape(F.col("t"))).first()[0]
        assert escaped == plain


def test_adjacent_turns_of_one_role_share_a_block(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")], "conv_id long, turn int, role string, text string")
    assert chat.format_conversations(turns).first()["formatted"] == "<s>[INST]user[/INST]a[+]b</s><s>[INST]assistant[/INST]c</s>"
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_digests_equal_plain_ones(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    talks = defaultdict(list)
    for conv, turn, role, text in TURNS:
        talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    want = set()
    for conv, rows in talks.items():
        said = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(rows))
        trained = "".join(text for *_, role, text in sorted(rows) if role == "assistant")
        want.add((conv, len(rows), sha256(said.encode()).hexdigest(), len(trained), sha256(trained.encode()).hexdigest()))
    assert {tuple(r)[:5] for r in chat.conversation_digests(turns).collect()} == want
