"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit per failed rule. A policy is a named set of rules; applying it, or
asking what each of its rules costs, needs only the stored bits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 8

#: Each rule with the condition, on the measurements, under which a document fails it. A rule's bit
#: is its place here; new rules are added at the end, so that stored ledgers stay valid.
RULES = {
    "too_few_words": lambda m: m["n_words"] < 20,
    "repeated_passages": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "duplicate_lines": lambda m: (m["n_lines"] >= 4) & (2 * m["n_dup_lines"] > m["n_lines"]),
    "stuttering": lambda m: 10 * m["n_echoed_words"] > 3 * m["n_words"],
    "shouting": lambda m: 2 * m["n_upper"] > m["n_letters"],
    "odd_word_length": lambda m: (m["word_chars"] > 20 * m["n_words"]) | (m["word_chars"] < 2 * m["n_words"]),
    "few_letters": lambda m: 2 * m["n_letters"] < m["word_chars"],
}

#: Rules in force by policy version.
POLICIES = {
    1: ["too_few_words", "repeated_passages"],
    2: ["too_few_words", "repeated_passages", "symbols", "duplicate_lines", "stuttering",
        "shouting", "odd_word_length", "few_letters"],
}
BASE, CURRENT = 1, 2


def policy_mask(version: int) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[version])


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def count_of(column: Column) -> Column:
    return column.cast("long")


def chars_left(text: Column, pattern: str) -> Column:
    """Characters of ``text`` after everything that matches ``pattern`` is taken out."""
    return count_of(F.char_length(F.regexp_replace(text, pattern, "")))


def covered_words(starts: Column) -> Column:
    """Words in windows that begin at ``starts`` (ascending), each word counted once."""
    steps = F.transform(starts, lambda p, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW))))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)


def repeated_words(hashes: Column) -> Column:
    """Words in windows of eight that the text has twice or more."""

    def in_repeats(windows: Column) -> Column:
        # Windows side by side in order of their hash: those equal to a neighbour occur again.
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = bound(ordered, lambda o: F.filter(o, lambda x, i: F.coalesce(
            x["h"] == F.get(o, i - 1)["h"], F.lit(False)) | F.coalesce(x["h"] == F.get(o, i + 1)["h"], F.lit(False))))
        starts = F.sort_array(F.transform(again, lambda x: x["i"]))
        # Most texts repeat no window, and need no sorting.
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
            bound(starts, covered_words))

    windows = F.transform(F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1)),
                          lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))
    return F.when(F.size(hashes) < WINDOW, F.lit(0).cast("long")).otherwise(bound(windows, in_repeats))


def measurements(text: Column) -> Column:
    """All measurements of a whole text, as one structure."""

    def of_words(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
        return F.struct(
            count_of(F.size(words)).alias("n_words"),
            count_of(F.char_length(F.array_join(words, ""))).alias("word_chars"),
            chars_left(text, r"[^#*$%&|<>]+").alias("n_symbols"),
            chars_left(text, r"\P{Lu}+").alias("n_upper"),
            chars_left(text, r"\P{L}+").alias("n_letters"),
            bound(lines, lambda x: F.struct(
                count_of(F.size(x)).alias("all"),
                count_of(F.size(x) - F.size(F.array_distinct(x))).alias("again"))).alias("lines"),
            bound(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.struct(
                repeated_words(h).alias("repeated"),
                count_of(F.size(F.filter(h, lambda x, i: x == F.get(h, i - 1)))).alias("echoed"))).alias("order"))

    flat = ["n_words", "word_chars", "n_symbols", "n_upper", "n_letters"]
    return bound(bound(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), of_words), lambda m: F.struct(
        *[m[name].alias(name) for name in flat], m["lines"]["all"].alias("n_lines"),
        m["lines"]["again"].alias("n_dup_lines"), m["order"]["repeated"].alias("n_repeat_words"),
        m["order"]["echoed"].alias("n_echoed_words")))


MEASURED = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_echoed_words", "n_upper", "n_letters"]


def ledger_entry(text: Column) -> Column:
    """The measurements of a text, and in ``failures`` a bit for every rule it fails."""

    def judged(m: Column) -> Column:
        bits = [F.when(fails(m), F.lit(1 << bit).cast("long")).otherwise(0) for bit, fails in enumerate(RULES.values())]
        return F.struct(*[m[name].alias(name) for name in MEASURED], sum(bits[1:], bits[0]).alias("failures"))

    return bound(measurements(F.coalesce(text, F.lit(""))), judged)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Evaluate every rule once: ``doc_id``, the measurements and the bits in ``failures``.

    A missing text has no words, and fails as too short. Each row is judged on
    its own, so repeats, missing ids and extra columns change nothing; an empty
    table gives no rows.
    """
    return docs.select("doc_id", ledger_entry(F.col("text")).alias("entry")).select("doc_id", "entry.*")


def passes(failures: Column, version: int) -> Column:
    """Whether a document passes a policy, from its stored bits."""
    return failures.bitwiseAND(F.lit(policy_mask(version)).cast("long")) == 0


def ablation(ledger: DataFrame, version: int) -> DataFrame:
    """For each rule of a policy: documents failing it, and those only it removes."""
    names = list(RULES)
    mask = F.lit(policy_mask(version)).cast("long")
    combined = ledger.groupBy(F.col("failures").bitwiseAND(mask).alias("bits")).count()
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << names.index(rule)).cast("long").alias("bit"))
                      for rule in POLICIES[version]])
    each = combined.select("bits", "count", F.explode(rules).alias("r"))
    return each.groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("removed_by_it_alone"))


def judge_documents(docs: DataFrame) -> DataFrame:
    """The ledger with the verdicts of the base and the current policy."""
    failures = F.col("failures")
    return rule_ledger(docs).select(
        "doc_id", *MEASURED[:5], (~passes(failures, BASE)).alias("base_failed"),
        passes(failures, CURRENT).alias("kept"), "failures", *MEASURED[5:])


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the current policy, unchanged."""
    return docs.where(passes(ledger_entry(F.col("text"))["failures"], CURRENT))
