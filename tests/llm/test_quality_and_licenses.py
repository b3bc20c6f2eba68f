"""Quality rules and license detection against plain-Python versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from nimbus.llm import license_rules, license_scan, quality_rules

ROWS = [(1, "one two three four five six seven eight nine ten " * 4), (2, None), (3, ""), (4, " \t\n"),
        (5, "a\nb\na\n\n  \na"), (6, "é ü 日本 # $ %"), (7, "word " * 40), (8, " ".join(map(str, range(60)))),
        (8, " ".join(map(str, range(60)))), (None, "x y z"), (9, "lead " + "q w e r t y u i " * 3 + "tail"),
        (10, "long " * 30_000)]


def frame(spark):
    """Made-up texts with an extra column that has the name of a result."""
    return spark.createDataFrame([(i, t, "mine") for i, t in ROWS], "doc_id long, text string, kept string")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def repeated(words, size=8):
    windows = Counter(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    return len({i + j for i in range(len(words) - size + 1) if windows[tuple(words[i:i + size])] > 1
                for j in range(size)})


def test_measurements(spark):
    got = quality_rules.judge_documents(frame(spark)).collect()
    want = []
    for i, text in ROWS:
        words, lines = words_of(text), [x for x in (text or "").split("\n") if words_of(x)]
        again = repeated(words)
        want.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                     len(lines) - len(set(lines)), again, len(words) < 20 or 100 * again > 30 * len(words)))
    assert Counter(tuple(r)[:7] for r in got) == Counter(want)


def test_filter_returns_the_rows_unchanged(spark):
    kept = quality_rules.good_documents(frame(spark))
    assert kept.columns == ["doc_id", "text", "kept"]
    verdicts = quality_rules.judge_documents(frame(spark)).where("kept").count()
    assert kept.count() == verdicts and {r.kept for r in kept.collect()} <= {"mine"}
    assert quality_rules.good_documents(frame(spark).limit(0)).count() == 0


def test_ablation_counts_what_a_rule_removes_alone(spark):
    ledger = quality_rules.rule_ledger(frame(spark)).select("failures")
    rows = [r.failures for r in ledger.collect()]
    mask, names = quality_rules.policy_mask(2), list(quality_rules.RULES)
    for r in quality_rules.ablation(ledger, 2).collect():
        bit = 1 << names.index(r.rule)
        assert r.failed == sum(bool(f & bit) for f in rows)
        assert r.removed_by_it_alone == sum(f & mask == bit for f in rows)


LICENSED = [
    ("Released under the MIT License.", "mit", "mit", 1.0),
    ("Licensed under the Apache License, Version 2.0", "apache", "apache,apache-2.0", 1.0),
    ("GNU General Public License, version 3 and the MIT\nlicense", "gpl,mit", "gpl,gpl-3.0,mit", 0.5),
    ("GNU Affero General Public License v3", "gpl", "agpl-3.0,gpl", 0.5),
    ("CC BY-NC 4.0 applies", "", "cc-by-nc", 0.5),
    ("mit der Lizenz", "", "", 0.0), (None, "", "", 0.0), ("", "", "", 0.0),
    ("mit license " * 3000, "mit", "mit", 0.7),
]


def test_license_labels_and_places(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, (t, *_) in enumerate(LICENSED)], "doc_id int, text string, labels string")
    got = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    for i, (text, base, labels, score) in enumerate(LICENSED):
        assert (got[i].base_labels, got[i].labels, got[i].score) == (base, labels, score), text
    assert (got[2].n_base, got[2].first_word, got[2].last_word) == (2, 1, 8)
    assert (got[8].n_base, got[8].last_word, got[8].n_words) == (3000, 5998, 6000)
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0


def test_detections_within_better_ones_are_suppressed(spark):
    docs = spark.createDataFrame([(1, "licensed under the GNU General Public License version 3")], "doc_id int, text string")
    (hit,) = [r.hit for r in license_scan.license_spans(docs).collect()]
    assert (hit.label, hit.priority, hit.start) == ("gpl-3.0", 1, 1)


def spelled_out(pattern):
    """A sample text for every alternative of a pattern, with and without its optional parts."""

    def read(i):
        done, texts = [], [""]
        while i < len(pattern) and pattern[i] != ")":
            if pattern[i] == "|":
                done, texts, i = done + texts, [""], i + 1
                continue
            if pattern.startswith("(?:", i):
                part, i = read(i + 3)
            elif pattern[i] == "[":
                part, i = [pattern[i + 1], pattern[pattern.index("]", i) - 1]], pattern.index("]", i)
            elif pattern[i] == "\\":
                part, i = ["0" if pattern[i + 1] == "d" else "s"], i + 1
            else:
                part = [pattern[i]]
            i += 1
            if pattern[i:i + 1] in ("?", "*"):
                part, i = [*part, ""], i + 1
            texts = [a + b for a in texts for b in part]
        return done + texts, i

    return read(0)[0]


def assert_labelled(spark, samples):
    """Every text gets its label; ``samples`` holds pairs of label and text."""
    docs = spark.createDataFrame([(f"{label}: {text}", text) for label, text in samples], "doc_id string, text string")
    rows = license_scan.scan_licenses(docs).collect()
    assert len(rows) == len(samples)
    assert [r.doc_id for r in rows if r.doc_id.split(": ")[0] not in r.labels.split(",")] == []


@pytest.mark.parametrize("label,keyword,name", license_rules.LICENSES)
def test_every_license_name_passes_the_gate(label, keyword, name):
    """Each alternative of a name holds its keyword and one of the gate words."""
    for choice in spelled_out(name):
        assert f" {keyword}" in f" {choice}"
        assert set(choice.split()) & set(license_rules.GATES), choice


def test_every_alternative_of_a_name_is_labelled(spark):
    assert_labelled(spark, [(label, text) for label, _, name in license_rules.LICENSES for text in spelled_out(name)])


#: Made-up mentions of licenses.
MENTIONS = [
    ("mit", "SPDX-License-Identifier: MIT"), ("mit", "License: MIT"), ("mit", "## License\n\nMIT"),
    ("mit", "Released under MIT."), ("mit", "SPDX-License-Identifier: (Apache-2.0 OR MIT)"),
    ("zlib", "SPDX-License-Identifier: MIT OR Zlib"), ("gpl-3.0", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("epl-2.0", "License: EPL-2.0"), ("isc", "ISC licensed"), ("bsd", "License: BSD"),
    ("gpl-3.0", "GPLv3"), ("gpl-2.0", "GPL v2"), ("lgpl", "LGPL"), ("lgpl-2.1", "LGPLv2.1"), ("agpl-3.0", "AGPL-3.0"),
    ("gpl-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, "
                "either version 3 of the License, or (at your option) any later version"),
    ("mit", "Permission is hereby granted, free of charge"),
    ("bsd", "Redistribution and use in source and binary forms"),
]


def test_identifiers_abbreviations_and_license_texts_are_labelled(spark):
    identifiers = [(re.sub("-(only|or-later)$", "", i.lower()), f"SPDX-License-Identifier: {i}")
                   for i in license_rules.IDENTIFIERS]
    sentences = [(label, text) for label, _, sentence in license_rules.SENTENCES for text in spelled_out(sentence)]
    assert_labelled(spark, MENTIONS + identifiers + sentences)


def scanned_in_python(text):
    """Base places and labels, all labels and the score, by every rule on every text, one detection after the other."""
    words = regex.findall(license_scan.WORD, text.lower())
    places = [(i, label) for phrase, label in license_scan.PHRASES for i in range(len(words))
              if tuple(words[i:i + len(phrase)]) == phrase]
    plain = f" {' '.join(words)} " + (license_rules.MIT_MARK if regex.search(license_rules.MIT_STATED, text.lower()) else "")
    hits = [(m.start(), -m.end(), priority, number, label, confidence)
            for number, priority, label, _, keyword, pattern, confidence in license_rules.rules() if keyword in plain
            for m in regex.finditer(pattern, plain)]
    kept, reach = [], {}
    for start, end, priority, _, label, confidence in sorted(hits):
        if not any(p <= priority and e >= -end for p, e in reach.items()):
            kept.append((label, confidence))
        reach[priority] = max(reach.get(priority, 0), -end)
    base = {label for _, label in places}
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | {label for label, _ in kept})), max([0.5 * bool(base), *(c for _, c in kept)]))


def test_random_mentions_agree_with_python(spark):
    rnd = random.Random(8)
    names = [choice for _, _, name in license_rules.LICENSES for choice in spelled_out(name)]
    parts = [*(text for _, text in MENTIONS), *rnd.sample(names, 60), "licensed under the", "license: mit", "mit", "license",
             "or", "and", "version 2", "3.0", "\n\n", ". ", "Überall", "SPDX-License-Identifier:", "the terms of"]
    texts = [" ".join(rnd.choices(parts, k=rnd.randrange(1, 25))) for _ in range(150)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id int, text string")
    for row in license_scan.scan_licenses(docs).collect():
        assert tuple(row[1:]) == scanned_in_python(texts[row.doc_id]), texts[row.doc_id]


def test_very_many_mentions_in_one_text(spark):
    docs = spark.createDataFrame([("MIT License, " * 100_000,)], "text string").withColumn("doc_id", F.lit(1))
    (row,) = license_scan.scan_licenses(docs).collect()
    assert (row.n_words, row.n_base, row.last_word, row.labels) == (200_000, 100_000, 199_998, "mit")


def test_german_with_is_no_license(spark):
    docs = spark.createDataFrame([("Eine License mit Ausnahmen",), ("Die Licence, mit der es geht",)], "text string")
    rows = license_scan.scan_licenses(docs.withColumn("doc_id", F.lit(1))).collect()
    assert [r.labels for r in rows] == ["", ""]


def test_plans_hold_no_python(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for df in (quality_rules.judge_documents(docs), license_scan.scan_licenses(docs)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Pandas|Arrow", plan)


def test_quality_labels_agree(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    rows = quality_rules.judge_documents(docs).join(labels, "doc_id").where("n_words >= 20")
    right = rows.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("double"))).first()[0]
    assert right > 0.97
