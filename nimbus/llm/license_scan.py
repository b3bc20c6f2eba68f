"""License detection by ordered signature rules.

A cheap search for keywords decides which texts, and then which rules, are worth
a regular expression. Detections of one text that lie within a detection of the
same or a better priority are suppressed: "gpl" within "gpl-3.0", a bare name
within a full grant.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbus.llm.license_rules import GATE_PHRASES, GATES, MIT_MARK, MIT_STATED, rules
from nimbus.llm.quality_rules import bound

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Type of the table of rules, in groups that share words.
RULES = ("array<struct<words: string, rules: array<struct<number: int, priority: int, label: string, "
         "keyword: string, pattern: string, confidence: double>>>>")

#: Phrases that always count, with their labels.
PHRASES = [(("mit", "license"), "mit"), (("apache", "license"), "apache"),
           (("general", "public", "license"), "gpl")]


def phrase_places(words: Column) -> Column:
    """Start (from 0) and label of every place where a phrase's words stand one after another."""

    def at(word: Column, i: Column) -> Column:
        found = F.lit(None)
        for phrase, label in PHRASES:
            here = word == phrase[-1]
            for back, expected in enumerate(reversed(phrase[:-1]), 1):
                here = here & F.coalesce(F.get(words, i - back) == expected, F.lit(False))
            place = F.struct((i - len(phrase) + 1).cast("long").alias("start"), F.lit(label).alias("label"))
            found = F.when(here, place).otherwise(found)
        return found

    return F.filter(F.transform(words, at), lambda p: p.isNotNull())


def base_of(places: Column) -> Column:
    """How many places there are, the first and the last start, and their labels."""
    starts = F.transform(places, lambda p: p["start"])
    return F.struct(F.size(places).cast("long").alias("n"), F.array_min(starts).alias("first"), F.array_max(starts).alias("last"),
                    F.array_distinct(F.transform(places, lambda p: p["label"])).alias("labels"))


def matches(text: Column, rule: Column) -> Column:
    """Every match of a rule's pattern: its number, its length, and how many characters lie between it and the one before.

    Splitting at the matches gives what lies between them.
    """
    between = F.split(text, rule["pattern"], -1)
    return F.zip_with(F.regexp_extract_all(text, rule["pattern"], F.lit(0)), between, lambda match, before: F.when(
        match.isNotNull(), F.struct(F.char_length(match).alias("length"), F.char_length(before).alias("before"))))


def license_spans(docs: DataFrame) -> DataFrame:
    """One row per text and kept detection; a text without detections has one row with none.

    Columns: ``row`` (a number for the input row), ``doc_id``, ``n_words``,
    ``base`` (about the fixed phrases), and ``hit`` with start and end in the text's
    words joined by spaces, priority, rule, label and confidence.
    """
    groups: dict[str, list[tuple]] = {}
    for number, priority, label, group, *rest in rules():
        groups.setdefault(group, []).append((number, priority, label, *rest))
    names = ("number", "priority", "label", "keyword", "pattern", "confidence")
    # One literal: the optimizer reads it once, before any row.
    table = F.from_json(F.lit(json.dumps([{"words": group, "rules": [dict(zip(names, rule)) for rule in of]}
                                          for group, of in groups.items()])), RULES)
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                        F.lower(F.coalesce("text", F.lit(""))).alias("text"))
    split = texts.select("row", "doc_id", "text", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"))
    worth_it = F.arrays_overlap("words", F.array(*map(F.lit, GATES)))
    for phrase in GATE_PHRASES:
        worth_it = worth_it | F.contains("text", F.lit(phrase))
    gated = split.select(
        "row", "doc_id", F.size("words").cast("long").alias("n_words"),
        F.when(worth_it, bound(phrase_places(F.col("words")), base_of)).alias("base"),
        F.when(worth_it, F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "),
                                 F.when(F.col("text").rlike(MIT_STATED), MIT_MARK).otherwise(""))).alias("text"))
    text = F.col("text")
    near = F.flatten(F.transform(F.filter(table, lambda group: F.contains(text, group["words"])), lambda group: group["rules"]))
    hits = F.when(text.isNotNull(), F.flatten(F.transform(
        F.filter(near, lambda rule: F.contains(text, rule["keyword"])), lambda rule: F.transform(
            F.filter(matches(text, rule), lambda m: m.isNotNull()), lambda m, i: F.struct(
                i.alias("k"), m["length"].alias("length"), m["before"].alias("before"), rule["priority"].alias("priority"),
                rule["number"].alias("rule"), rule["label"].alias("label"), rule["confidence"].alias("confidence"))))))
    # One shuffle by text serves all steps below. Where a match ends follows from the lengths up to it.
    each = gated.withColumn("hits", hits).drop("text").select(
        "row", "doc_id", "n_words", "base", F.explode_outer("hits").alias("hit")).repartition("row")
    end = F.sum(F.col("hit.before") + F.col("hit.length")).over(
        Window.partitionBy("row", "hit.rule").orderBy("hit.k").rowsBetween(Window.unboundedPreceding, 0))
    each = each.withColumn("end", end).withColumn("hit", F.when(F.col("hit").isNotNull(), F.struct(
        (F.col("end") - F.col("hit.length")).alias("start"), "end", *[f"hit.{c}" for c in ("priority", "rule", "label", "confidence")]))).drop("end")
    earlier = Window.partitionBy("row").orderBy(
        "hit.start", F.desc("hit.end"), "hit.priority", "hit.rule").rowsBetween(Window.unboundedPreceding, -1)
    levels = sorted({priority for _, priority, *_ in rules()})
    reach = [F.max(F.when(F.col("hit.priority") == p, F.col("hit.end"))).over(earlier).alias(f"reach{p}") for p in levels]
    within = F.lit(False)
    for p in levels:
        within = within | ((F.col("hit.priority") >= p) & F.coalesce(F.col(f"reach{p}") >= F.col("hit.end"), F.lit(False)))
    # The first row of a text is never within another, so every text keeps a row.
    return each.select("*", *reach).where(~F.coalesce(within, F.lit(False))).drop(*[f"reach{p}" for p in levels])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licenses named in every whole text.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels,
    score``. A missing text has no words and no labels. Every row is judged on its
    own, also when it repeats another or has no ``doc_id``; other columns are
    ignored; an empty table gives no rows.
    """
    texts = license_spans(docs).groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.first("base").alias("base"), F.collect_set("hit.label").alias("found"),
        F.max("hit.confidence").alias("confidence"))
    base = F.coalesce("base.labels", F.array().cast("array<string>"))
    return texts.select(
        "doc_id", "n_words", F.coalesce("base.n", F.lit(0)).cast("long").alias("n_base"),
        F.col("base.first").alias("first_word"), F.col("base.last").alias("last_word"),
        F.array_join(F.sort_array(base), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base, "found")), ",").alias("labels"),
        F.greatest(F.coalesce("confidence", F.lit(0.0)), F.when(F.size(base) > 0, 0.5).otherwise(0.0)).alias("score"))
