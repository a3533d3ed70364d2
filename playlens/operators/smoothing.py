"""Local quadratic regression (LOESS) of a scatter, evaluated on an evenly spaced grid.

Method (Cleveland 1979, fitted directly at each grid point, no robustness passes): at grid
point ``x0`` the bandwidth ``h`` is the q-th smallest ``|x - x0|`` with ``q = floor(span*n)``;
points with ``|x - x0| < h`` get tricube weights ``(1 - |d/h|^3)^3`` and the fitted value is
the intercept of the weighted least-squares fit of ``y`` on ``d`` and ``d^2``.

Distributed plan, a few scans without a sort or a join:

* Bandwidths by narrowing cells. The points are counted in cells of the x axis. The counts bound each
  bandwidth from both sides, and only the cells that can still hold its last point are split further, until it
  is known exactly (or, in the approximate variant, closely enough).
* Sums of powers. On each side of a grid point the tricube weight is a polynomial of ``x``. So the axis is cut at
  all grid points and window edges, and each point adds its powers to the interval it lies in, once. The
  weighted sums of all grid points are combinations of those few rows.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators.defense import PLAYER_PLAY_MEANS_SQL
from playlens.operators.tables import checkpointed

SPAN = 0.3
GRID = 80

#: Cells that one scan counts, and distinct values that are few enough to be cells of their own.
CELLS = 4096
VALUES = 50_000


def grid_points(lo: float, hi: float, points: int = GRID) -> list[float]:
    """``points`` evenly spaced values from ``lo`` to ``hi``, both ends exact."""
    if points == 1:
        return [lo]
    step = (hi - lo) / (points - 1)
    xs = [lo + i * step for i in range(points)]
    xs[-1] = hi
    return xs


def _numbers(values: np.ndarray) -> Column:
    """An array literal, from one text: planning hundreds of literals would take longer than the scan."""
    return F.split(F.lit(",".join(repr(float(v)) for v in values)), ",").cast("array<double>")


def _placed(pts: DataFrame, edges: np.ndarray, name: str) -> DataFrame:
    """Adds how many of the ascending ``edges`` are not above ``x``, found by halving steps."""
    step = 1 << len(edges).bit_length()
    padded = _numbers(np.append(edges, np.full(step - len(edges), np.finfo(float).max)))
    pts = pts.withColumn(name, F.lit(0))
    while step := step // 2:
        at = F.col(name)
        pts = pts.withColumn(name, F.when(F.get(padded, at + step - 1) <= F.col("x"), at + step).otherwise(at))
    return pts


def _split(pts: DataFrame, low: np.ndarray, high: np.ndarray, count: int) -> np.ndarray:
    """Rows of (least x, greatest x, points) of the parts of some cells that hold ``count`` points in all."""
    def of_cell(values: np.ndarray) -> Column:
        return F.get(_numbers(values), F.col("cell") - 1)

    inside = _placed(pts.select("x"), low, "cell").where((F.col("cell") > 0) & (F.col("x") <= of_cell(high)))
    if count <= VALUES:
        part = F.col("x")
    else:
        parts = max(CELLS // len(low), 2)
        part = F.floor((F.col("x") - of_cell(low)) / of_cell((high - low) / parts))
    rows = inside.groupBy("cell", part.alias("part")).agg(F.min("x"), F.max("x"), F.count(F.lit(1))).collect()
    return np.array([tuple(r)[2:] for r in rows], float)


def bandwidths(pts: DataFrame, grid: list[float], q: int, n: int, low: float, high: float, tolerance: float = 0.0) -> np.ndarray:
    """The q-th smallest ``|x - x0|`` for every grid point, up to a relative error of ``tolerance``.

    There are ``n`` points, from ``low`` to ``high``.
    """
    x0 = np.array(grid)[:, None]
    cells = np.array([[low, high, n]], float)
    while True:
        low, high, count = cells.T
        # No point of a cell is nearer or farther than this.
        near = np.maximum(np.maximum(low - x0, x0 - high), 0)
        far = np.maximum(x0 - low, high - x0)

        def reached(distance: np.ndarray) -> np.ndarray:
            order = np.argsort(distance, axis=1)
            place = (np.cumsum(count[order], axis=1) >= q).argmax(axis=1)
            return np.take_along_axis(distance, np.take_along_axis(order, place[:, None], axis=1), axis=1)

        least, most = reached(near), reached(far)
        unsure = most - least > tolerance * most
        split = (unsure & (near <= most) & (far >= least)).any(axis=0) & (low < high)
        if not split.any():
            return ((least + most) / 2 if tolerance else most)[:, 0]
        chosen = cells[split][np.argsort(low[split])]
        cells = np.concatenate([cells[~split], _split(pts, chosen[:, 0], chosen[:, 1], int(chosen[:, 2].sum()))])


def power_sums(pts: DataFrame, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each interval between neighbouring edges, the sums of ``t**k`` (k to 13) and of ``y * t**k`` (k to 11).

    ``t`` runs from -1 to 1 over the interval, which keeps high powers accurate.
    """
    middle, half = (edges[1:] + edges[:-1]) / 2, (edges[1:] - edges[:-1]) / 2
    placed = _placed(pts, edges[1:-1], "interval")
    centre, scale = (F.get(_numbers(values), F.col("interval")) for values in (middle, half))
    powers = [F.lit(1.0)]
    for _ in range(13):
        powers.append(powers[-1] * F.col("t"))
    rows = (placed.select("interval", "y", ((F.col("x") - centre) / scale).alias("t")).groupBy("interval")
            .agg(*[F.sum(p) for p in powers], *[F.sum(F.col("y") * p) for p in powers[:12]]).collect())
    sums = np.zeros((len(middle), 26))
    for row in rows:
        sums[row[0]] = row[1:]
    return sums[:, :14], sums[:, 14:]


def local_fits(grid: np.ndarray, h: np.ndarray, edges: np.ndarray, x_sums: np.ndarray, y_sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Value and slope of the local fit at each grid point, from the power sums of the intervals in its window.

    Without three distinct points of weight, the value is their weighted mean and the slope 0; without any, both are NaN.
    """
    middle, half = (edges[1:] + edges[:-1]) / 2, (edges[1:] - edges[:-1]) / 2
    x0, h = grid[:, None], np.where(h > 0, h, np.nan)[:, None]
    inside = (edges[:-1] >= np.maximum(x0 - h, edges[0])) & (edges[1:] <= np.minimum(x0 + h, edges[-1]))
    # u = (x - x0) / h is shift + stretch * t in an interval, and lies between -1 and 1.
    shift, stretch = np.where(inside, (middle - x0) / h, 0), np.where(inside, half / h, 0)
    side = np.sign(shift)

    def weighted(sums: np.ndarray, k: int) -> np.ndarray:
        """The sum of ``w * u**k`` with the weight (1 - |u|**3)**3."""
        def power(j: int) -> np.ndarray:
            return sum(math.comb(j, m) * shift**(j - m) * stretch**m * sums[:, m] for m in range(j + 1))
        terms = power(k) - 3 * side * power(k + 3) + 3 * power(k + 6) - side * power(k + 9)
        return np.where(inside, terms, 0).sum(axis=1)

    S, T = [weighted(x_sums, k) for k in range(5)], [weighted(y_sums, k) for k in range(3)]
    minor = S[2] * S[4] - S[3] * S[3]
    det = S[0] * minor - S[1] * (S[1] * S[4] - S[2] * S[3]) + S[2] * (S[1] * S[3] - S[2] * S[2])
    value = T[0] * minor - S[1] * (T[1] * S[4] - S[3] * T[2]) + S[2] * (T[1] * S[3] - S[2] * T[2])
    slope = S[0] * (T[1] * S[4] - S[3] * T[2]) - T[0] * (S[1] * S[4] - S[2] * S[3]) + S[2] * (S[1] * T[2] - S[2] * T[1])
    # Points on the edge of a window have no weight; what their sums leave is a rounding error.
    some = S[0] > 1e-12 * np.where(inside, x_sums[:, 0], 0).sum(axis=1)
    well_posed = some & (det > 1e-12 * S[0] * S[2] * S[4])
    with np.errstate(divide="ignore", invalid="ignore"):
        mean = np.where(some, T[0] / S[0], np.nan)
        return (np.where(well_posed, value / det, mean),
                np.where(well_posed, slope / det / h[:, 0], np.where(some, 0.0, np.nan)))


def fits_at(pts: DataFrame, places: list[float], q: int, n: int, low: float, high: float, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Value and slope of the local fits at some places; the points lie between ``low`` and ``high``."""
    h, x0 = bandwidths(pts, places, q, n, low, high, tolerance), np.array(places)
    cuts = np.unique(np.concatenate([x0, x0 - h, x0 + h]))
    edges = np.concatenate([[low], cuts[(cuts > low) & (cuts < high)], [high]])
    return local_fits(x0, h, edges, *power_sums(pts, edges))


def vertices(pts: DataFrame, span: float, cell: float, low: float, high: float, margin: float) -> list[float]:
    """Places that cut the points into equal cells, halved until each holds at most a share ``span * cell`` of them.

    The first and the last lie a little outside the points.
    """
    halvings = max(math.ceil(-math.log2(span * cell)), 0)
    shares = [i / 2**halvings for i in range(1, 2**halvings)]
    inner = pts.agg(F.percentile_approx("x", shares, 10_000)).first()[0] if shares else []
    room = margin * (high - low)
    return [low - room, *sorted({v for v in inner if low < v < high}), high + room]


def blended(grid: np.ndarray, places: np.ndarray, values: np.ndarray, slopes: np.ndarray) -> np.ndarray:
    """Cubic interpolation that meets the values and slopes at the places around each grid point."""
    left = np.clip(np.searchsorted(places, grid, side="right") - 1, 0, len(places) - 2)
    width = places[left + 1] - places[left]
    t = (grid - places[left]) / width
    return ((1 + 2 * t) * (1 - t)**2 * values[left] + t * (1 - t)**2 * width * slopes[left]
            + t**2 * (3 - 2 * t) * values[left + 1] + t**2 * (t - 1) * width * slopes[left + 1])


def loess_curve(points: DataFrame, x: str = "x", y: str = "y", span: float = SPAN, grid_size: int = GRID,
                approximate: bool = False, interpolate: bool = False, cell: float = 0.2, margin: float = 0.1) -> DataFrame:
    """``(grid_index, x, fitted)`` of the LOESS curve of ``y`` on ``x``.

    Where fewer than three distinct ``x`` carry weight the local fit is undetermined; the
    weighted mean (or null without weight) is returned there. ``approximate`` allows bandwidths an error of
    a thousandth, which saves scans of very large inputs.

    ``interpolate`` fits at the corners of cells alone and blends in between, so that a grid can have any number of
    points. Cells hold at most a share ``span * cell`` of the points, and the outer ones reach beyond the
    points by ``margin`` of their range.
    """
    spark: SparkSession = points.sparkSession
    pts = (points.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
           .where(F.col("x").isNotNull() & F.col("y").isNotNull()))
    # Cut the lineage: the points are read by several passes below.
    pts = checkpointed(pts)
    n, low, high = pts.agg(F.count(F.lit(1)), F.min("x"), F.max("x")).first()
    schema = "grid_index int, x double, fitted double"
    if n == 0:
        return spark.createDataFrame([], schema)
    grid = grid_points(low, high, grid_size)
    q = int(math.floor(span * n))
    fitted: list[float | None] = [None] * len(grid)
    if q >= 1 and low < high:
        places = vertices(pts, span, cell, low, high, margin) if interpolate else grid
        values, slopes = fits_at(pts, places, q, n, low, high, 1e-3 if approximate else 0.0)
        if interpolate:
            values = blended(np.array(grid), np.array(places), values, slopes)
        fitted = [None if math.isnan(v) else v for v in values.tolist()]
    return spark.createDataFrame(list(zip(range(1, len(grid) + 1), grid, fitted)), schema)


def pass_probability_curve(means: DataFrame, **options: bool) -> DataFrame:
    """LOESS of mean pass probability on mean distance per frame over play-entity points."""
    return loess_curve(means, "avg_distance", "avg_pass_prob", SPAN, GRID, **options)


# Reference SQL (DuckDB dialect): the exact curve over the points of player_play_means.
def loess_sql(points_sql: str, span: float = SPAN, grid: int = GRID) -> str:
    return f"""
WITH p AS (SELECT avg_distance AS x, avg_pass_prob AS y FROM ({points_sql})),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, CAST(floor({span} * count(*)) AS BIGINT) AS q FROM p),
g AS (
  SELECT CAST(i AS INT) AS grid_index,
         CASE WHEN i = {grid} THEN s.hi ELSE s.lo + (i - 1) * ((s.hi - s.lo) / {grid - 1}) END AS x0
  FROM range(1, {grid + 1}) r(i), s),
dist AS (
  SELECT g.grid_index, g.x0, p.x, p.y, abs(p.x - g.x0) AS ad,
         row_number() OVER (PARTITION BY g.grid_index ORDER BY abs(p.x - g.x0)) AS rk
  FROM g, p),
bw AS (SELECT d.grid_index, d.ad AS h FROM dist d, s WHERE d.rk = s.q),
w AS (
  SELECT d.grid_index, d.y, (d.x - d.x0) / bw.h AS u,
         pow(1 - pow(abs((d.x - d.x0) / bw.h), 3), 3) AS w
  FROM dist d JOIN bw USING (grid_index) WHERE abs(d.x - d.x0) < bw.h),
m AS (
  SELECT grid_index, sum(w) AS S0, sum(w * u) AS S1, sum(w * u * u) AS S2, sum(w * pow(u, 3)) AS S3,
         sum(w * pow(u, 4)) AS S4, sum(w * y) AS T0, sum(w * y * u) AS T1, sum(w * y * u * u) AS T2
  FROM w GROUP BY grid_index)
SELECT g.grid_index, g.x0 AS x,
  (T0 * (S2 * S4 - S3 * S3) - S1 * (T1 * S4 - S3 * T2) + S2 * (T1 * S3 - S2 * T2)) /
  (S0 * (S2 * S4 - S3 * S3) - S1 * (S1 * S4 - S2 * S3) + S2 * (S1 * S3 - S2 * S2)) AS fitted
FROM g LEFT JOIN m USING (grid_index)
"""


PASS_PROBABILITY_LOESS_SQL = loess_sql(PLAYER_PLAY_MEANS_SQL)
