"""Audits of the delivered CSV files: load report, header drift, duplicate files
and column type inference.

Every audit reads the text lines once and aggregates by file or by header;
no file's lines are ever gathered into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus.sources import csv_lines as CL

# A whole number with an optional sign.
_BIGINT_TEXT = r"^[+-]?[0-9]+$"
# A decimal number with an optional sign, fraction and exponent.
_DOUBLE_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def csv_load_report(lines: DataFrame) -> DataFrame:
    """Per file: lines read, blank, short and long lines, rejection and rows staged."""
    prepared = CL.prepared_lines(lines)
    facts = CL.file_facts(prepared)
    counts = CL.line_counts(prepared, facts)
    rows = facts.join(counts, "file_name", "left")
    long_lines = F.coalesce(F.col("long_lines"), F.lit(0))
    data_lines = F.coalesce(F.col("data_lines"), F.lit(0))
    return rows.select(
        "file_name", "lines", "blank_lines",
        F.coalesce(F.col("short_lines"), F.lit(0)).cast("bigint").alias("short_lines"),
        long_lines.cast("bigint").alias("long_lines"),
        (long_lines > 0).alias("rejected"),
        F.when(long_lines > 0, F.lit(0)).otherwise(data_lines).cast("bigint").alias("staged_rows"),
        (F.col("lines") == 1).alias("header_only"))


def csv_header_drift(lines: DataFrame) -> DataFrame:
    """Distinct header layouts, with the files using each and how they differ
    from the standard header."""
    headers = (lines.where(F.col("line_no") == 1)
                    .select("file_name", CL.clean_line(F.col("line")).alias("header")))
    per_header = headers.groupBy("header").agg(F.count(F.lit(1)).alias("files"))
    standard = F.array(*[F.lit(x) for x in CL.STANDARD_HEADER])
    cols = F.split(F.col("header"), ",", -1)
    shared_here = F.filter(cols, lambda x: F.array_contains(standard, x))
    shared_std = F.filter(standard, lambda x: F.array_contains(cols, x))
    return per_header.select(
        "header", "files", cols.alias("columns"),
        F.filter(standard, lambda x: ~F.array_contains(cols, x)).alias("missing"),
        F.filter(cols, lambda x: ~F.array_contains(standard, x)).alias("extra"),
        (shared_here != shared_std).alias("reordered"))


def csv_file_duplicates(lines: DataFrame) -> DataFrame:
    """Files whose data lines (after line 1, in order) repeat another file's content.

    A file's content is fingerprinted by the count of its data lines and two
    independent 64-bit hash sums of (line number, text); the sums are order
    sensitive through the line number and aggregate partially, so no file is
    ever assembled in one row. Files with equal fingerprints form a group.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    data = F.col("line_no") > 1
    h1 = F.xxhash64(F.col("line_no"), text)
    h2 = F.xxhash64(text, F.col("line_no"), F.lit("second"))
    prints = lines.groupBy("file_name").agg(
        F.count_if(data).alias("n"),
        F.sum(F.when(data, h1.cast("decimal(38,0)")).otherwise(0)).alias("s1"),
        F.sum(F.when(data, h2.cast("decimal(38,0)")).otherwise(0)).alias("s2"))
    w = Window.partitionBy("n", "s1", "s2")
    grouped = prints.select("file_name", F.count(F.lit(1)).over(w).alias("group_size"),
                            F.min("file_name").over(w).alias("first_file"))
    return grouped.where(F.col("group_size") >= 2)


def csv_type_inference(lines: DataFrame) -> DataFrame:
    """A type per header column name across all accepted files: bigint, double or string.

    Each data line is exploded into (header name, field value); lines equal to
    their file's header are ignored, missing-value tokens are already NULL.
    """
    prepared = CL.prepared_lines(lines)
    facts = CL.file_facts(prepared)
    accepted = facts.where(~F.col("rejected")).select("file_name", "header", "header_text")
    data = prepared.where((F.col("line_no") > 1) & ~F.col("blank"))
    joined = (data.join(accepted, "file_name", "inner")
              .where(F.col("text") != F.col("header_text")))
    values = CL.field_values(CL.raw_fields(F.col("text")))
    pairs = joined.select(F.posexplode("header").alias("pos", "column_name"), values.alias("_v"))
    cells = pairs.select("column_name", F.try_element_at("_v", (F.col("pos") + 1).cast("int")).alias("v"))
    agg = cells.groupBy("column_name").agg(
        F.count("v").alias("non_null"),
        F.bool_and(F.when(F.col("v").isNotNull(), F.col("v").rlike(_BIGINT_TEXT))).alias("_int"),
        F.bool_and(F.when(F.col("v").isNotNull(), F.col("v").rlike(_DOUBLE_TEXT))).alias("_dbl"))
    inferred = (F.when(F.col("non_null") == 0, F.lit("string"))
                 .when(F.col("_int"), F.lit("bigint"))
                 .when(F.col("_dbl"), F.lit("double"))
                 .otherwise(F.lit("string")))
    names = accepted.select(F.explode("header").alias("column_name")).distinct()
    return (names.join(agg, "column_name", "left")
                 .select("column_name", inferred.alias("inferred_type"),
                         F.coalesce(F.col("non_null"), F.lit(0)).cast("bigint").alias("non_null")))


# --- the same audits in DuckDB SQL over ``obs_csv_lines``, for tests -----------------------

CSV_HEADER_DRIFT_SQL = """
WITH h AS (SELECT regexp_replace(regexp_replace(line, '^\\x{FEFF}', ''), '\\r$', '') AS header
           FROM obs_csv_lines WHERE line_no = 1),
std AS (SELECT ['Date','Location','MinTemp','MaxTemp','Rainfall','Evaporation','Sunshine','WindGustDir',
                'WindGustSpeed','WindDir9am','WindDir3pm','WindSpeed9am','WindSpeed3pm','Humidity9am',
                'Humidity3pm','Pressure9am','Pressure3pm','Cloud9am','Cloud3pm','Temp9am','Temp3pm',
                'RainToday','RainTomorrow'] AS s)
SELECT header, count(*) AS files, string_split(header, ',') AS columns,
       list_filter(any_value(s), lambda x: NOT list_contains(string_split(header, ','), x)) AS missing,
       list_filter(string_split(header, ','), lambda x: NOT list_contains(any_value(s), x)) AS extra,
       list_filter(string_split(header, ','), lambda x: list_contains(any_value(s), x))
           <> list_filter(any_value(s), lambda x: list_contains(string_split(header, ','), x)) AS reordered
FROM h, std GROUP BY header
"""

CSV_FILE_DUPLICATES_SQL = """
WITH c AS (
    SELECT f.file_name,
           coalesce(string_agg(regexp_replace(l.line, '\\r$', ''), chr(10) ORDER BY l.line_no), '') AS content,
           count(l.line_no) AS n
    FROM (SELECT DISTINCT file_name FROM obs_csv_lines) f
    LEFT JOIN obs_csv_lines l ON l.file_name = f.file_name AND l.line_no > 1
    GROUP BY f.file_name)
SELECT file_name, group_size, first_file FROM (
    SELECT file_name, count(*) OVER (PARTITION BY content, n) AS group_size,
           min(file_name) OVER (PARTITION BY content, n) AS first_file
    FROM c)
WHERE group_size >= 2
"""
