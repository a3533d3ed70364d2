"""LOESS against a NumPy brute force on small made-up scatters, ties and all."""

import math

import numpy as np
import pytest

from playlens.operators import smoothing


def brute(xs, ys, span=0.3, grid=80):
    xs, ys = np.asarray(xs, float), np.asarray(ys, float)
    n = len(xs)
    q = int(math.floor(span * n))
    out = []
    for x0 in smoothing.grid_points(xs.min(), xs.max(), grid):
        d = xs - x0
        h = np.sort(np.abs(d))[q - 1]
        w = np.where(np.abs(d) < h, (1 - np.abs(d / h) ** 3) ** 3, 0.0)
        keep = w > 0
        if len(np.unique(xs[keep])) < 3:
            out.append(None)
            continue
        X = np.stack([np.ones(keep.sum()), d[keep], d[keep] ** 2], axis=1)
        W = np.diag(w[keep])
        beta = np.linalg.solve(X.T @ W @ X, X.T @ W @ ys[keep])
        out.append(beta[0])
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_curve_matches_weighted_least_squares(spark, seed):
    rng = np.random.default_rng(seed)
    xs = np.round(rng.gamma(2.0, 0.1, 400), 3)          # made-up points with repeated x
    ys = np.clip(0.5 + 0.8 * xs + rng.normal(0, 0.1, 400), 0, 1)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(xs, ys)], "x double, y double")
    got = {r.grid_index: r.fitted for r in smoothing.loess_curve(df, "x", "y").collect()}
    want = brute(xs, ys)
    assert len(got) == 80
    for i, w in enumerate(want, start=1):
        if w is not None:
            assert got[i] == pytest.approx(w, rel=1e-9, abs=1e-9)


def test_approximate_curve_is_close(spark):
    rng = np.random.default_rng(7)
    xs = rng.uniform(0, 1, 2000)
    ys = np.sin(3 * xs) + rng.normal(0, 0.05, 2000)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(xs, ys)], "x double, y double")
    exact = {r.grid_index: r.fitted for r in smoothing.loess_curve(df, "x", "y").collect()}
    approx = {r.grid_index: r.fitted for r in smoothing.loess_curve(df, "x", "y", approximate=True).collect()}
    for i in exact:
        assert approx[i] == pytest.approx(exact[i], rel=0.02, abs=1e-6)


def test_grid_ends_are_exact():
    g = smoothing.grid_points(0.1, 0.7, 80)
    assert g[0] == 0.1 and g[-1] == 0.7 and len(g) == 80


def test_bandwidths_are_exact_on_skewed_points(spark, monkeypatch):
    # Few cells and values, so that they are split several times. Made-up points: one value many times, far outliers.
    monkeypatch.setattr(smoothing, "CELLS", 50)
    monkeypatch.setattr(smoothing, "VALUES", 20)
    rng = np.random.default_rng(5)
    xs = np.concatenate([np.full(700, 0.25), rng.gamma(2.0, 0.1, 1500), rng.uniform(0.2499, 0.2501, 300), [1e6, -1e3, 40.0]])
    pts = spark.createDataFrame([(float(v),) for v in xs], "x double")
    grid = sorted({-1e3, 1e6, 0.0, 0.1, 0.25, 0.2500001, 0.3, 1.0, 500.0})
    for q in (1, 600, 701, 1200, len(xs)):
        want = [np.sort(np.abs(xs - g))[q - 1] for g in grid]
        assert smoothing.bandwidths(pts, grid, q, len(xs), xs.min(), xs.max()).tolist() == want
        assert smoothing.bandwidths(pts, grid, q, len(xs), xs.min(), xs.max(), 0.01) == pytest.approx(want, rel=0.011)


@pytest.mark.parametrize("xs", [[], [0.5], [0.5] * 20, [0.1, 0.9] * 10, [0.0, 0.5, 1.0]])
def test_few_distinct_points(spark, xs):
    df = spark.createDataFrame([(v, 0.25) for v in xs], "x double, y double")
    rows = smoothing.loess_curve(df).collect()
    assert len(rows) == (80 if xs else 0)
    assert all(r.fitted is None or r.fitted == pytest.approx(0.25) for r in rows)


def test_interpolated_curve_meets_the_fits_and_stays_close(spark):
    rng = np.random.default_rng(9)
    xs = rng.gamma(3.0, 0.1, 3000)                       # made-up points
    ys = np.sin(4 * xs) + rng.normal(0, 0.05, 3000)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(xs, ys)], "x double, y double")
    direct = {r.grid_index: r.fitted for r in smoothing.loess_curve(df).collect()}
    blended = {r.grid_index: r.fitted for r in smoothing.loess_curve(df, interpolate=True).collect()}
    # Nine tenths of the points lie below 0.55, where cells are small.
    dense = [i for i, x in enumerate(smoothing.grid_points(xs.min(), xs.max()), 1) if x < 0.55]
    assert max(abs(direct[i] - blended[i]) for i in dense) < 0.005
    places = smoothing.vertices(df, 0.3, 0.2, float(xs.min()), float(xs.max()), 0.1)
    assert len(places) == 33 and np.histogram(xs, places)[0].max() <= 0.06 * 3000
    values, slopes = smoothing.fits_at(df, places, 900, 3000, float(xs.min()), float(xs.max()), 0.0)
    at = places[9]
    d = xs - at
    w = np.clip(1 - np.abs(d / np.sort(np.abs(d))[899]) ** 3, 0, None) ** 1.5  # square root of the weight
    beta = np.linalg.lstsq(np.stack([w, w * d, w * d * d], axis=1), w * ys, rcond=None)[0]
    assert (values[9], slopes[9]) == (pytest.approx(beta[0]), pytest.approx(beta[1]))
    assert smoothing.blended(np.array([at]), np.array(places), values, slopes)[0] == pytest.approx(values[9])


def test_straight_lines_are_kept(spark):
    df = spark.range(500).selectExpr("id / 7 AS x", "3 - id / 70 AS y")
    for options in ({}, {"interpolate": True}, {"interpolate": True, "cell": 5.0}, {"approximate": True}):
        assert all(r.fitted == pytest.approx(3 - r.x / 10) for r in smoothing.loess_curve(df, **options).collect())
