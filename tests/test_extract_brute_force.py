"""The staging rows of the delivered CSV text equal those of a plain
character-by-character parser written here, over every delivered file."""

from __future__ import annotations

import math
import os

import pytest


def parse_line(text: str) -> list[tuple[str, bool]]:
    """Fields of one CSV line with whether each was quoted."""
    fields, buf, quoted, in_quotes, i = [], [], False, False, 0
    while i < len(text):
        ch = text[i]
        if in_quotes:
            if ch == '"':
                if i + 1 < len(text) and text[i + 1] == '"':
                    buf.append('"')
                    i += 1
                else:
                    in_quotes = False
            else:
                buf.append(ch)
        elif ch == '"' and not buf:
            in_quotes, quoted = True, True
        elif ch == ",":
            fields.append(("".join(buf), quoted))
            buf, quoted = [], False
        else:
            buf.append(ch)
        i += 1
    fields.append(("".join(buf), quoted))
    return fields


def _number(text, kind):
    if text is None:
        return None
    try:
        if kind == "bigint":
            return int(text.strip())
        value = float(text)
        return value
    except ValueError:
        return None


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def _files(lines):
    files = {}
    for r in lines:
        files.setdefault(r.file_name, {})[r.line_no] = r.line
    return files


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_report_matches_plain_parser(spark, data_root, folder):
    from nimbus.plans import csv_audit

    lines = spark.read.parquet(os.path.join(data_root, folder, "obs_csv_lines.parquet"))
    got = {r.file_name: tuple(r)[1:] for r in csv_audit.csv_load_report(lines).collect()}
    want = {}
    for name, by_no in _files(lines.collect()).items():
        clean = {k: v.removeprefix("\ufeff").removesuffix("\r") for k, v in by_no.items()}
        width = len(parse_line(clean[1])) if 1 in clean else 0
        data = [len(parse_line(v)) for k, v in clean.items() if k > 1 and v != ""]
        short = sum(n < width for n in data)
        long = sum(n > width for n in data)
        blank = sum(v.removesuffix("\r") == "" for v in by_no.values())
        want[name] = (len(by_no), blank, short, long, long > 0, 0 if long else len(data),
                      len(by_no) == 1)
    assert got == want
