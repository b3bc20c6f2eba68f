"""Rain systems, station breaks and the summary's history against plain statements of what they are."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from nimbus import jobs
from nimbus.operators.components import components
from nimbus.plans.observations import conformed_observations
from nimbus.plans.revisions import summary_revision_history
from nimbus.plans.station_breaks import station_break_test
from nimbus.plans.summary import SUMMARY_COLUMNS, SUMMARY_KEY, daily_summary

from helpers import rows_of, same_rows


def groups_of(nodes, links) -> dict:
    """The least member of every node's group."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            parent[n] = n = parent[parent[n]]
        return n

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in nodes}


def test_components_of_chains_hubs_and_random_graphs(spark):
    rng = random.Random(4)
    chain = [(i + 1, i) for i in range(500)]
    hub = [(1000, 1000 + i) for i in range(1, 300)]
    sparse = [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(190)]
    links = chain + hub + sparse + hub[:5] + [(7000, 7000)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = groups_of({n for a, b in links if a != b for n in (a, b)}, [x for x in links if x[0] != x[1]])
    assert found.keys() == want.keys()
    assert len(set(found.items())) == len(found)
    assert len({(found[n], want[n]) for n in found}) == len(set(want.values())) == len(set(found.values()))


def test_components_of_no_links(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rain_systems_brute_force(spark, request, folder):
    source = request.getfixturevalue(folder)
    wet = [(r.obs_date.toordinal(), r.location_key, r.rainfall) for r in
           jobs.location_daily_means(spark, source).where(F.col("rainfall") >= 5 - 1e-9).collect()]
    places = {r.location_key: (math.radians(r.latitude), math.radians(r.longitude))
              for r in spark.read.parquet(f"{source}/weather_locations.parquet").collect()}

    def km(a, b):
        (p, x), (q, y) = places[a], places[b]
        h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
        return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))

    near = {a: {b for b in places if km(a, b) <= 300} for a in places}
    on_day = defaultdict(list)
    for day, place, _ in wet:
        on_day[day].append(place)
    links = [((day, a), (day + k, b)) for day, a, _ in wet for k in (0, 1) for b in on_day.get(day + k, ()) if b in near[a]]
    group = groups_of([(day, a) for day, a, _ in wet], links)
    systems = defaultdict(list)
    for day, place, mm in wet:
        systems[group[day, place]].append((day, place, mm))

    def key(day):
        return int(dt.date.fromordinal(day).strftime("%Y%m%d"))

    want = [(key(first), place, key(max(d for d, _, _ in days)), len({p for _, p, _ in days}), len(days),
             math.fsum(mm for _, _, mm in days), max(mm for _, _, mm in days)) for (first, place), days in systems.items()]
    assert any(row[3] > 1 for row in want) and any(row[4] == 1 for row in want)
    assert same_rows(rows_of(jobs.rain_systems(spark, source).collect()), want) == "ok"


def test_a_station_that_moved_is_found(spark):
    """Made-up temperatures: of three stations, one reads 2 degrees more from the 80th day on."""
    rng = random.Random(1)
    rows = [(s, 7, day, 20 + rng.gauss(0, 0.2) + (2.0 if s == 1 and day >= 80 else 0.0)) for day in range(200) for s in (1, 2, 3)]
    rows += [(4, 8, day, 20.0) for day in range(200)]  # no other station there
    rows += [(s, 9, day, 20.0 + s) for day in range(200) for s in (5, 6)]  # always the same difference
    rows += [(s, 10, day, rng.random()) for day in range(59) for s in (7, 8)]  # too few days
    rows += [(None, 7, 3, 90.0), (1, None, 3, 90.0), (2, 7, 300, None)]
    found = {r.station_id: r for r in station_break_test(
        spark.createDataFrame(rows, "station_id long, location_key long, date_key int, max_temp double")).collect()}
    assert found.keys() == {1, 2, 3}
    assert (found[1].break_date_key, found[1].days) == (80, 200)
    assert found[1].shift == pytest.approx(2.0, abs=0.15)
    assert found[1].statistic > 150


def _as_of(history, day):
    return history.where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))).select(
        *SUMMARY_COLUMNS)


def _check_history(history, obs, locations, days):
    for day in days:
        loaded = obs.where(F.to_date("ingested_at") <= F.lit(day))
        want = daily_summary(conformed_observations(loaded, locations))
        assert same_rows(rows_of(_as_of(history, day).collect()), rows_of(want.collect())) == "ok", day


def test_every_past_summary_can_be_read_from_the_history(spark, odd):
    """Reports of a few places and dates, loaded, corrected, moved to other days and voided over twelve load days."""
    delivered = spark.read.parquet(f"{odd}/weather_obs.parquet")
    locations = spark.read.parquet(f"{odd}/weather_locations.parquet")
    h = F.xxhash64("obs_id", "ingested_at")
    obs = delivered.where("location is not null").limit(400).select(
        F.pmod(h, F.lit(60)).alias("obs_id"),
        (F.lit("2024-03-01").cast("timestamp_ntz") + F.make_dt_interval(F.pmod(F.shiftright(h, 8), F.lit(12)).cast("int"),
                                                                        F.pmod(F.shiftright(h, 16), F.lit(24)).cast("int"),
                                                                        F.lit(0), F.pmod(F.shiftright(h, 24), F.lit(1000000)) / 20000)).alias("ingested_at"),
        F.element_at(F.array(*[F.lit(d) for d in ("2024-02-01", "2024-02-02", "no date")]),
                     (1 + F.pmod(F.shiftright(h, 30), F.lit(3))).cast("int")).alias("obs_date"),
        F.when(F.pmod(F.shiftright(h, 34), F.lit(3)) > 0, F.lit("Nowhere")).otherwise(F.col("location")).alias("location"),
        F.when(F.pmod(F.shiftright(h, 40), F.lit(2)) > 0, F.lit("N")).alias("wind_gust_dir"),
        *[c for c in delivered.columns if c not in ("obs_id", "ingested_at", "obs_date", "location", "wind_gust_dir")]).cache()
    history = summary_revision_history(obs.unionAll(obs.limit(30)), locations).cache()
    days = sorted({r[0] for r in obs.select(F.to_date("ingested_at")).collect()})
    assert len(days) == 12
    _check_history(history, obs, locations, days)

    rows = defaultdict(list)
    for r in history.collect():
        rows[tuple(r[c] for c in SUMMARY_KEY)].append(r)
    assert any(a.valid_to is None for group in rows.values() for a in group)
    gaps = 0
    for group in rows.values():
        group.sort(key=lambda r: r.valid_from)
        for a, b in zip(group, group[1:]):
            gaps += a.valid_to < b.valid_from
            # Versions next to each other differ, or they would be one.
            assert a.valid_to < b.valid_from or same_rows([tuple(a[:9])], [tuple(b[:9])]) != "ok"
    assert gaps, "no row disappeared and came back"
    history.unpersist()


def test_history_of_the_delivered_reports(spark, sf001):
    obs, locations = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("weather_obs", "weather_locations"))
    history = jobs.summary_revision_history(spark, sf001).cache()
    _check_history(history, obs, locations, [dt.date(2019, 6, 1), dt.date(2022, 2, 28), dt.date(2030, 1, 1)])
    assert same_rows(rows_of(history.where("valid_to is null").select(*SUMMARY_COLUMNS).collect()),
                     rows_of(jobs.daily_summary(spark, sf001).collect())) == "ok"
    history.unpersist()
