"""Quality rules kept as a ledger of failure bits.

Every text is measured once and every rule is evaluated once.  The ledger keeps
the measurements and one bit per failed rule.  Policies are versioned sets of
rules; applying one, comparing two or asking what a single rule costs reads the
ledger only.  Everything is built-in Spark functions.

Words are runs of characters outside white space (``0x20``, ``0x09``-``0x0D``).
A null or empty text has no words, measures 0 everywhere and fails
``too_few_words``.  Columns of the input other than the id and the text are
ignored, so clashing names do no harm; repeated rows give repeated results.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK, NOT_BLANK = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]"
WINDOW = 5

# Rule name -> SQL condition on the measurements under which a text fails.
# A rule's bit is its place in this table; append new rules, never reorder.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 50 * n_lines",
    "shouting": "100 * n_exclamations > 20 * n_words",
    "long_words": "word_chars > 40 * n_words",
}

# Policy version -> the rules that it enforces.
POLICIES = {
    "base": ("too_few_words", "repeated_passages"),
    "2025-1": ("too_few_words", "repeated_passages", "symbols", "duplicate_lines", "shouting", "long_words"),
}


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: its id and its measurements, all bigint.

    ``n_repeat_words`` counts the words inside five-word windows that occur at
    least twice in the text.  A window is its 64-bit hash; sorted with their places,
    equal windows stand side by side.  Each place with an equal neighbour then adds
    the words up to the next such place, five at most.  Texts whose windows all
    differ skip the sort.
    """
    text, words, windows, ranked = F.col("_text"), F.col("_words"), F.col("_windows"), F.col("_ranked")
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    rows = rows.select(id_col, "_text", F.filter(F.split("_text", BLANK + "+"), lambda w: w != "").alias("_words"))
    rows = rows.select("*", F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))),
        lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WINDOW)])).alias("_windows"))
    rows = rows.select("*", F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))).alias("_ranked"))

    def same(x: Column, y: Column) -> Column:
        return F.coalesce(x["hash"] == y["hash"], F.lit(False))

    rows = rows.withColumn("_repeats", F.sort_array(F.transform(
        F.filter(ranked, lambda x, j: same(x, F.get(ranked, j - 1)) | same(x, F.get(ranked, j + 1))),
        lambda x: x["place"])))
    repeats = F.col("_repeats")
    covered = F.aggregate(
        F.transform(repeats, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(repeats, i + 1) - p, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda total, x: total + x)
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(NOT_BLANK))
    return rows.withColumn("_lines", lines).select(
        F.col(id_col),
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        (F.char_length(text) - F.char_length(F.replace(text, F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
    )


def ledger(measured: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """Add ``failures``: bit k is set where rule k fails.  At most 63 rules."""
    if len(rules) > 63:
        raise ValueError("a ledger holds at most 63 rules")
    bits = [F.when(F.expr(condition), F.lit(1 << k)).otherwise(F.lit(0)).cast("long")
            for k, condition in enumerate(rules.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measured.withColumn("failures", total)


def policy_mask(policy: str, rules: Mapping[str, str] = RULES,
                policies: Mapping[str, tuple[str, ...]] = POLICIES) -> int:
    names = list(rules)
    return sum(1 << names.index(rule) for rule in policies[policy])


def rejected_by(policy: str, **tables) -> Column:
    """True where the ledger row fails any rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy, **tables))) != 0


def ablation(rows: DataFrame, policy: str, rules: Mapping[str, str] = RULES,
             policies: Mapping[str, tuple[str, ...]] = POLICIES) -> DataFrame:
    """What each rule of a policy does: rows failing it, and rows only it rejects.

    The ledger shrinks to one row per distinct set of failures before anything
    is counted per rule, so the shuffle does not grow with the corpus.
    """
    mask = policy_mask(policy, rules, policies)
    sets = rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failures")).agg(F.count("*").alias("n"))
    names = list(rules)
    per_rule = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit"))
                                   for r in policies[policy]])).alias("r")
    return (sets.select("failures", "n", per_rule).groupBy("r.rule")
            .agg(F.coalesce(F.sum(F.when(F.col("failures").bitwiseAND(F.col("r.bit")) != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
                 F.coalesce(F.sum(F.when(F.col("failures") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_only")))
