"""Sudden shifts in a station's temperature record, as after a move or a new sensor.

The other stations of the same location share its weather, so the difference
from their mean stays level as long as the station itself does not change. The
standard normal homogeneity test finds the day that best splits the differences
into two levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Days with a difference that a record needs, and the least spread of the differences.
LEAST_DAYS = 60
LEAST_SPREAD = 1e-9
# Statistics this close to the greatest one, relative to it, are ties.
TIE = 1e-9


def station_break_test(conformed: DataFrame, least_days: int = LEAST_DAYS) -> DataFrame:
    """The most likely break of every station and location: its day, its size and the test statistic.

    Reports are reduced to one value per station and day before stations are
    compared, so the windows hold the stations of one place and day, then the days
    of one station. With ``c`` the sum of the first ``k`` deviations from the mean of
    all ``n``, the statistic is ``c² (1/k + 1/(n-k)) / s²``.
    """
    values = (conformed.where("station_id is not null and location_key is not null and max_temp is not null")
              .groupBy("location_key", "date_key", "station_id").agg(F.avg("max_temp").alias("value")))
    there = Window.partitionBy("location_key", "date_key")
    others = (F.sum("value").over(there) - F.col("value")) / (F.col("stations") - 1)
    differences = (values.withColumn("stations", F.count("*").over(there)).where("stations > 1")
                   .select("station_id", "location_key", "date_key", (F.col("value") - others).alias("difference")))

    record = Window.partitionBy("station_id", "location_key")
    in_order = record.orderBy("date_key")
    k, n = F.col("k"), F.col("days")
    c = F.sum(F.col("difference") - F.col("mean")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    splits = (differences
              .withColumn("days", F.count("*").over(record)).withColumn("mean", F.avg("difference").over(record))
              .withColumn("spread", F.stddev_pop("difference").over(record))
              .where((n >= least_days) & (F.col("spread") > LEAST_SPREAD))
              .withColumn("k", F.row_number().over(in_order)).withColumn("c", c)
              .withColumn("break_date_key", F.lead("date_key").over(in_order)).where(k < n)
              .withColumn("at_k", F.pow("c", F.lit(2)) * (1 / k + 1 / (n - k)) / F.pow("spread", F.lit(2)))
              .withColumn("statistic", F.max("at_k").over(record)))
    best = splits.where(F.col("at_k") >= F.col("statistic") * (1 - TIE))
    shift = -F.col("c") * (1 / k + 1 / (n - k))
    return (best.groupBy("station_id", "location_key", "days", "statistic")
            .agg(F.min("break_date_key").alias("break_date_key"), F.min_by(shift, k).alias("shift")))


# The same in DuckDB SQL over ``conformed``, with the levels before and after each day taken directly.
STATION_BREAK_TEST_SQL = """
WITH v AS (
    SELECT location_key, date_key, station_id, avg(max_temp) AS v FROM conformed
    WHERE station_id IS NOT NULL AND location_key IS NOT NULL AND max_temp IS NOT NULL GROUP BY ALL),
d AS (
    SELECT a.station_id, a.location_key, a.date_key, any_value(a.v) - avg(b.v) AS d
    FROM v a JOIN v b ON a.location_key = b.location_key AND a.date_key = b.date_key AND a.station_id <> b.station_id
    GROUP BY ALL),
t AS (
    SELECT *, row_number() OVER o AS k, count(*) OVER w AS n, avg(d) OVER w AS m, stddev_pop(d) OVER w AS s,
           avg(d) OVER o AS a, avg(d) OVER (PARTITION BY station_id, location_key ORDER BY date_key
                                            ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS b,
           lead(date_key) OVER o AS next_key
    FROM d WINDOW w AS (PARTITION BY station_id, location_key), o AS (PARTITION BY station_id, location_key ORDER BY date_key)),
s AS (
    SELECT *, (k * power(a - m, 2) + (n - k) * power(b - m, 2)) / (s * s) AS t FROM t WHERE n >= 60 AND s > 1e-9 AND k < n),
best AS (SELECT *, max(t) OVER (PARTITION BY station_id, location_key) AS top FROM s)
SELECT station_id, location_key, any_value(n) AS days, any_value(top) AS statistic,
       min(next_key) AS break_date_key, arg_min(b - a, k) AS shift
FROM best WHERE t >= top * (1 - 1e-9) GROUP BY 1, 2
"""
