r"""Chat conversations as training text with a loss mask.

A conversation's turns are sorted and adjacent turns of one role are merged into
one block.  A block reads ``<s>[INST]role[/INST]text</s>``; inside it, ``[+]``
stands between the merged turns.  Where a role or text holds one of these control
strings, a backslash goes behind its first character (``<\s>``); a string that
already looks escaped gets one more, so the original always comes back.

Everything is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL = r"(/?(?:s>|INST\]|\+\]))"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, r"$1$2$3")


def format_conversations(turns: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``mask``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are ordered by number, then role, then text, nulls first; a
    repeated row is a repeated turn.  A null role or text is empty; rows with a
    null ``conv_id`` form one conversation.  ``mask`` covers the formatted text
    from start to end as runs of ``chars`` code points with ``loss`` true under
    the texts of the trained role.
    """
    rows = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    turn = F.col("turns")

    def pieces(t: Column, i: Column) -> Column:
        opens = F.coalesce(F.get(turn, i - 1)["role"] != t["role"], F.lit(True))
        closes = F.coalesce(F.get(turn, i + 1)["role"] != t["role"], F.lit(True))
        before = F.when(opens, F.concat(F.lit("<s>[INST]"), escape(t["role"]), F.lit("[/INST]"))).otherwise("[+]")
        return F.array(F.struct(before.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escape(t["text"]).alias("text"), (t["role"] == trained_role).alias("loss")),
                       F.struct(F.when(closes, "</s>").otherwise("").alias("text"), F.lit(False).alias("loss")))

    laid = ordered.select("conv_id", F.filter(F.flatten(F.transform(turn, pieces)), lambda p: p["text"] != "").alias("pieces"))
    return laid.select(
        "conv_id", F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"),
        F.transform("pieces", lambda p: F.struct(F.char_length(p["text"]).alias("chars"), p["loss"].alias("loss"))).alias("mask"))


def read_turns(formatted: Column) -> Column:
    """The original turns of a formatted conversation, as an array of ``role`` and ``text``."""
    def turns(block: Column) -> Column:
        halves = F.split(F.substring(block, len("<s>[INST]") + 1, 1 << 30), r"\[/INST\]")
        return F.transform(F.split(halves[1], r"\[\+\]"),
                           lambda text: F.struct(unescape(halves[0]).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(F.filter(F.split(formatted, "</s>"), lambda block: block != ""), turns))


def trained_text(formatted: Column, mask: Column) -> Column:
    """All text under the loss mask, without its escapes."""
    def cut(done: Column, run: Column) -> Column:
        text = F.concat(done["text"], unescape(F.substring(formatted, done["at"], run["chars"])))
        return F.struct((done["at"] + run["chars"]).alias("at"), F.when(run["loss"], text).otherwise(done["text"]).alias("text"))

    return F.aggregate(mask, F.struct(F.lit(1).alias("at"), F.lit("").alias("text")), cut, lambda done: done["text"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read the result back and digest what it holds.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text of every
    turn, each followed by a line break), ``loss_chars`` and ``loss_sha256`` (all
    text under the loss mask, without its escapes) and ``formatted_chars``.
    """
    back = format_conversations(turns).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                                              trained_text(F.col("formatted"), F.col("mask")).alias("trained"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
