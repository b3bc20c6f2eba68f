"""Cleaning rules for observation columns, as Spark column expressions.

Everything here except the location key is a JVM expression and stays inside
whole-stage code generation. The location key needs Unicode normalisation (NFC),
which Spark SQL lacks, so it is an Arrow-batched pandas UDF that callers apply to
the distinct spellings of a column, never to every row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 16 points of the compass, clockwise from north.
COMPASS_CODES = ["N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE",
                 "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW"]

# Stand-in for a missing or unreadable category.
UNKNOWN = "Unknown"

# Rain labels after conforming.
RAIN_LABELS = ["Yes", "No", UNKNOWN]

# The double-typed measures of an observation report.
MEASURE_COLUMNS = [
    "min_temp", "max_temp", "rainfall", "evaporation", "sunshine",
    "wind_gust_speed", "wind_speed9am", "wind_speed3pm",
    "humidity9am", "humidity3pm", "pressure9am", "pressure3pm",
    "cloud9am", "cloud3pm", "temp9am", "temp3pm",
]

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DMY_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode aware)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def parse_obs_date(col: Column | str) -> Column:
    """Observation day from text written YYYY-MM-DD or DD/MM/YYYY.

    White space around the text is ignored. Anything else, and any impossible
    calendar date such as 31/02/2022, gives NULL.
    """
    s = strip_space(col)
    iso = F.when(s.rlike(_ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))
    dmy = F.when(s.rlike(_DMY_DATE), F.try_to_date(s, "dd/MM/yyyy"))
    return F.coalesce(iso, dmy)


def date_key(date_col: Column | str) -> Column:
    """The date as the integer yyyymmdd, which sorts like the date."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(key_col: Column | str) -> Column:
    """Inverse of :func:`date_key`."""
    k = F.col(key_col) if isinstance(key_col, str) else key_col
    return F.make_date(F.floor(k / 10000).cast("int"), (F.floor(k / 100) % 100).cast("int"),
                       (k % 100).cast("int"))


def compass_code(col: Column | str) -> Column:
    """Trimmed, upper-cased compass code; anything else becomes ``Unknown``."""
    u = F.upper(strip_space(col))
    return F.when(u.isin(COMPASS_CODES), u).otherwise(F.lit(UNKNOWN))


def rain_label(col: Column | str) -> Column:
    """``Yes`` or ``No`` ignoring case and surrounding space, else ``Unknown``."""
    low = F.lower(strip_space(col))
    return (F.when(low == "yes", F.lit("Yes"))
            .when(low == "no", F.lit("No"))
            .otherwise(F.lit(UNKNOWN)))


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL; every other value, impossible or not, is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def location_text_key(text: str | None) -> str | None:
    """Match key of a location name: NFC, trimmed, inner space runs collapsed,
    lower case. Empty text and the token ``NA`` give no key."""
    if text is None:
        return None
    t = " ".join(unicodedata.normalize("NFC", text).split())
    t = unicodedata.normalize("NFC", t.lower())
    if t == "" or t == "na":
        return None
    return t


@F.pandas_udf(T.StringType())
def location_match_key(names: pd.Series) -> pd.Series:
    """Vectorised :func:`location_text_key`; each distinct value is normalised once."""
    distinct = names.dropna().unique()
    keys = {name: location_text_key(name) for name in distinct}
    return names.map(keys)
