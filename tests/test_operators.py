"""Custom operators against brute-force versions on rows built here."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
from nimbus.operators.neighbours import earlier_neighbours
from nimbus.operators.pairwise import pairwise_pearson
from nimbus.plans import analytics


def test_pairwise_pearson_matches_numpy(spark):
    rng = random.Random(3)
    rows = []
    for day in range(120):
        for item in range(6):
            if rng.random() < 0.8:
                rows.append((day, item, float(rng.randint(0, 30)) if item != 5 else 2.0))
    rows.append((500, 0, None))
    df = spark.createDataFrame(rows, "key long, item long, value double")
    got = {(r.item_a, r.item_b): (r.shared, r.pearson)
           for r in pairwise_pearson(df, "key", "item", "value", partitions=4).collect()}
    frame = pd.DataFrame([r for r in rows if r[2] is not None], columns=["key", "item", "value"])
    wide = frame.pivot(index="key", columns="item", values="value")
    for a in range(6):
        for b in range(a + 1, 6):
            both = wide[[a, b]].dropna()
            n, r = got[(a, b)]
            assert n == len(both)
            if both[a].nunique() == 1 or both[b].nunique() == 1:
                assert r is None
            else:
                assert math.isclose(r, np.corrcoef(both[a], both[b])[0, 1], rel_tol=1e-9, abs_tol=1e-12)


def test_earlier_neighbours_brute_force():
    rng = np.random.default_rng(5)
    n = 60
    x = rng.integers(0, 4, size=(n, 3)).astype(float)
    x[:, 2] = 7.0
    pdf = pd.DataFrame({"loc": 1, "day": np.arange(n) * 10, "a": x[:, 0], "b": x[:, 1], "c": x[:, 2]})
    got = earlier_neighbours(pdf.sample(frac=1, random_state=1), "loc", "day", ["a", "b", "c"], 5)
    z = (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1)
    z[:, 2] = 0.0
    for i in range(n):
        mine = got[got["day"] == i * 10].sort_values("rank")
        dists = [float(np.sqrt(((z[j] - z[i]) ** 2).sum())) for j in range(i)]
        order = sorted(range(i), key=lambda j: (round(dists[j], 9), -j))[:5]
        assert list(mine["other"]) == [j * 10 for j in order]
        assert np.allclose(mine["distance"], [dists[j] for j in order])


def _lloyd(points: dict[int, list[float]], k: int):
    ids = sorted(points)
    centres = [points[i] for i in ids[:k]]
    assign = None
    while True:
        new = {}
        for i in ids:
            d = [sum((p - c) ** 2 for p, c in zip(points[i], centre)) for centre in centres]
            new[i] = min(range(k), key=lambda c: (d[c], c))
        if new == assign:
            return {i: (assign[i] + 1, math.sqrt(sum((p - c) ** 2 for p, c in
                                                      zip(points[i], centres[assign[i]]))))
                    for i in ids}
        assign = new
        for c in range(k):
            members = [points[i] for i in ids if assign[i] == c]
            if members:
                centres[c] = [sum(v) / len(members) for v in zip(*members)]


def _conformed_like(spark, n=20000):
    rows = [(i, i % 7 if i % 11 else None, dt.date(2020 + i % 3, 1 + i % 12, 1),
             20240101, float(i % 97) / 2, 0.0, "No", 1000 + i % 37) for i in range(n)]
    return spark.createDataFrame(rows, "obs_id long, location_key long, obs_date date, date_key int, "
                                       "max_temp double, rainfall double, rain_tomorrow string, "
                                       "station_id long")


def test_sample_is_reproducible_and_within_bounds(spark):
    df = _conformed_like(spark)
    a = {r.obs_id for r in analytics.sampled_observations(df.repartition(3), seed=5).collect()}
    b = {r.obs_id for r in analytics.sampled_observations(df.repartition(17), seed=5).collect()}
    assert a == b
    counts = df.groupBy("location_key").count().collect()
    kept = {}
    for i in a:
        key = (i % 7) if i % 11 else None
        kept[key] = kept.get(key, 0) + 1
    for r in counts:
        expect = 0.01 * r["count"]
        assert abs(kept.get(r.location_key, 0) - expect) <= 4 * math.sqrt(expect) + 2


def test_approx_quantiles_within_rank_error(spark):
    df = _conformed_like(spark)
    got = {(r.location_key, r.year): r for r in analytics.approx_temperature_quantiles(df).collect()}
    frame = df.where("location_key is not null").toPandas()
    frame["year"] = [d.year for d in frame["obs_date"]]
    for (loc, year), g in frame.groupby(["location_key", "year"]):
        values = np.sort(g["max_temp"].to_numpy())
        n = len(values)
        r = got[(loc, year)]
        assert r.reports == n and r.p10 <= r.p50 <= r.p90
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * n + 1


def test_approx_distinct_within_error(spark):
    rows = [(i % 5, dt.date(2021, 1, 1), 10_000 + (i * 7919) % (200 * (1 + i % 5))) for i in range(30000)]
    df = spark.createDataFrame(rows, "location_key long, obs_date date, station_id long")
    got = {r.location_key: r.stations_estimate for r in analytics.approx_distinct_stations(df).collect()}
    for loc in range(5):
        exact = len({s for l, _, s in rows if l == loc})
        assert abs(got[loc] - exact) <= 0.05 * exact


def test_neighbouring_locations_brute_force(spark):
    rng = random.Random(8)
    pts = [(i, rng.uniform(-89.5, 89.5), rng.uniform(-180, 180)) for i in range(300)]
    pts += [(1000 + i, 60.0 + rng.uniform(-3, 3), 179.0 + rng.uniform(0, 1)) for i in range(20)]
    pts += [(2000 + i, 60.0 + rng.uniform(-3, 3), -180.0 + rng.uniform(0, 1)) for i in range(20)]
    pts += [(3000 + i, 89.0 + rng.uniform(0, 1), rng.uniform(-180, 180)) for i in range(20)]
    df = spark.createDataFrame([(k, la, lo, "R", None) for k, la, lo in pts],
                               "location_key long, latitude double, longitude double, region string, "
                               "elevation_m double")
    got = {(r.location_a, r.location_b) for r in analytics.neighbouring_locations(df, 150.0).collect()}

    def hav(a, b):
        p1, p2 = math.radians(a[1]), math.radians(b[1])
        dl = math.radians(b[2] - a[2])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))

    want = {(a[0], b[0]) for a in pts for b in pts if a[0] < b[0] and hav(a, b) <= 150.0}
    assert got == want and len(want) > 50
