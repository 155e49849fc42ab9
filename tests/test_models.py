"""Hotspots, the arrest model and the forecast: laws, held-out accuracy, brute force."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from blotter.operators import models as M
from blotter.plans import model_jobs as MJ


def test_hotspots_are_a_fixed_point(spark, sf_mid):
    out = MJ.hotspot_clusters(spark, sf_mid).collect()
    t = pq.read_table(f"{sf_mid}/incidents.parquet", columns=["latitude", "longitude"]).to_pandas()
    t = t.dropna()
    t = t[(t.latitude != 0) & (t.longitude != 0)]
    pts = t[["latitude", "longitude"]].to_numpy()
    centres = np.array([[r.lat, r.lon] for r in out])
    nearest = np.argmin(((pts[:, None, :] - centres[None, :, :]) ** 2).sum(-1), axis=1)
    assert len(out) == 20
    assert sum(r.n for r in out) == len(pts)
    for i, r in enumerate(out):
        mine = pts[nearest == i]
        assert len(mine) == r.n
        assert np.allclose(mine.mean(axis=0), centres[i], rtol=1e-6)


@pytest.mark.parametrize("positions, k", [(3, 5), (6, 6), (40, 25)])
def test_every_hotspot_keeps_points(spark, positions, k):
    # Made-up positions, most incidents on the first of them.
    spots = [(41.0 + i * i / 1000, -87.0 - i / 100) for i in range(positions)]
    rows = spots + [spots[0]] * 200
    out = M.hotspots(spark.createDataFrame(rows, "lat double, lon double"), k=k).collect()
    assert len(out) == min(positions, k) and sum(r.n for r in out) == len(rows)
    centres = np.array([[r.lat, r.lon] for r in out])
    nearest = np.argmin(((np.array(rows)[:, None, :] - centres[None, :, :]) ** 2).sum(-1), axis=1)
    for i, r in enumerate(out):
        assert (nearest == i).sum() == r.n and np.allclose(np.array(rows)[nearest == i].mean(axis=0), centres[i], rtol=1e-6)


def test_hotspots_that_settle_slowly(spark):
    # Made-up positions, almost evenly along a line: centres pass their surplus on from one to the next.
    ids = np.arange(20_000)
    lat = 41 + (ids + 0.3 * np.sin(ids)) * 1e-5
    out = M.hotspots(spark.createDataFrame([(float(x), -87.0) for x in lat], "lat double, lon double"), k=20).collect()
    centres = np.array([r.lat for r in out])
    nearest = np.argmin(np.abs(lat[:, None] - centres[None, :]), axis=1)
    assert len(out) == 20 and [r.n for r in out] == np.bincount(nearest).tolist()
    assert np.allclose(centres, [lat[nearest == i].mean() for i in range(20)], rtol=0, atol=1e-9)


def test_arrest_model_beats_chance_on_held_out_ids(spark, sf_mid):
    scored, auc = MJ.arrest_likelihood_model(spark, sf_mid, return_auc=True)
    assert auc > 0.6
    n_ids = spark.read.parquet(f"{sf_mid}/incidents.parquet").select("id").distinct().count()
    assert scored.count() == n_ids
    assert scored.where("probability < 0 OR probability > 1").count() == 0


def test_forecast_matches_least_squares(spark):
    # A made-up monthly series: trend plus a month-of-year pattern, for two types.
    rows = []
    for typ, a, b in (("A", 50.0, 0.5), ("B", 10.0, -0.02)):
        for t in range(2000 * 12, 2000 * 12 + 48):
            rows.append((typ, t, t % 12 + 1, a + b * (t - 24000) + 3.0 * ((t % 12) - 5.5)))
    history = spark.createDataFrame(rows, "primary_type string, t int, moy int, n double")
    line, season = M.fit_trend_season(history)
    got = {(r.primary_type, r.year, r.month): r.forecast for r in M.forecast_months(line, season, 6).collect()}
    for typ in ("A", "B"):
        ts = np.array([r[1] for r in rows if r[0] == typ], dtype=float)
        ys = np.array([r[3] for r in rows if r[0] == typ])
        slope, intercept = np.polyfit(ts, ys, 1)
        resid = ys - (intercept + slope * ts)
        for t in range(int(ts.max()) + 1, int(ts.max()) + 7):
            off = resid[(ts.astype(int) % 12) == t % 12].mean()
            want = max(intercept + slope * t + off, 0.0)
            assert got[(typ, t // 12, t % 12 + 1)] == pytest.approx(want, rel=1e-6, abs=1e-6)


def test_forecast_job_covers_every_type(spark, sf_small):
    out = MJ.monthly_volume_forecast(spark, sf_small, horizon=3)
    types = spark.read.parquet(f"{sf_small}/incidents.parquet").select("primary_type").distinct().count()
    assert out.count() <= 3 * types and out.where("forecast < 0").count() == 0


def test_monthly_history_matches_sql(spark, sf_mid):
    from blotter.plans.report_jobs import enriched_incidents, with_enriched
    from helpers import assert_same_rows, duck

    sql = with_enriched("""
        , counts AS (SELECT primary_type, year * 12 + month - 1 AS t, count(*) AS n
                     FROM enriched WHERE year IS NOT NULL GROUP BY 1, 2)
        , spans AS (SELECT primary_type, min(t) AS first_t, (SELECT max(t) FROM counts) AS last_t
                    FROM counts GROUP BY 1)
        SELECT s.primary_type, g.t, CAST(g.t % 12 + 1 AS INTEGER) AS moy, CAST(coalesce(c.n, 0) AS DOUBLE) AS n
        FROM spans s, LATERAL (SELECT unnest(range(s.first_t, s.last_t + 1)) AS t) g
        LEFT JOIN counts c ON c.primary_type = s.primary_type AND c.t = g.t
    """)
    assert_same_rows(MJ.monthly_history(enriched_incidents(spark, sf_mid)), duck(sf_mid), sql)
