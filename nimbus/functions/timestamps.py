"""Zone-less timestamp literals.

The warehouse stores UTC wall-clock times without a zone (``timestamp_ntz``).
A Python ``datetime`` passed to ``F.lit`` becomes a zoned timestamp read in
the session's zone; going through text keeps the wall-clock value exactly,
whatever the session or machine zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(value: dt.datetime) -> Column:
    """``value`` (a naive wall-clock datetime) as a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
