"""Every query with a fixed result equals its DuckDB statement, on the sf0.01
tables and on the odd tables (nulls, repeats, repeated keys)."""

from __future__ import annotations

import pytest

from nimbus import jobs
from nimbus.reference_sql import REFERENCE_SQL

from helpers import duck, rows_of, same_rows

# Queries that rebuild warehouse tables; the odd tables run the read-only ones only.
_WRITING = {"aggregate_presentation", "incremental_summary_merge", "streaming_daily_summary",
            "parallel_feed_merge", "delivery_withdrawal", "layer_reconciliation", "summary_backfill_range", "summary_folder_export", "dim_date", "dim_location"}


def _check(spark, source_dir, name):
    df = getattr(jobs, name)(spark, source_dir)
    cols = df.columns
    got = rows_of(df.collect())
    want = rows_of(duck(source_dir).execute(
        f"SELECT {', '.join(cols)} FROM ({REFERENCE_SQL[name]}) q").fetchall())
    assert same_rows(got, want) == "ok"


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, sf01, warehouse_dir, name):
    _check(spark, sf01, name)


@pytest.mark.parametrize("name", sorted(set(REFERENCE_SQL) - _WRITING))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    _check(spark, odd, name)
