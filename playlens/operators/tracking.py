"""Tracking preparation: mirroring, kinematics, play cohorts, play bounds and clipping.

Tracking is the largest table (a row per entity, frame and play, ten frames a second), so
every operator here is either a per-row expression (no shuffle) or an aggregation that
collapses frame rows map-side before shuffling on the play key. Play-level lookups (bounds,
cohort keys) are joined back on the play key; that key is fine-grained, so no single task
receives more than one play's rows per key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.operators.defense import season_pbp
from playlens.sources.schemas import PLAY_KEY

FIELD_LENGTH = 120.0
FIELD_WIDTH = 160.0 / 3.0

# Frame events that start a play (the snap), in the feed's spelling.
SNAP_EVENTS = ("ball_snap", "autoevent_ballsnap", "snap_direct")
# Frame events that end a run play.
END_EVENTS = ("fumble", "fumble_defense_recovered", "fumble_offense_recovered",
              "out_of_bounds", "safety", "tackle", "touchdown")

TRACKING_COLUMNS = ["gameId", "playId", "nflId", "displayName", "frameId", "time",
                    "jerseyNumber", "club", "playDirection", "x", "y", "s", "a", "dis", "o",
                    "dir", "event"]
MOTION_COLUMNS = ["dir_rad", "dir_x", "dir_y", "s_x", "s_y", "a_x", "a_y"]


def _leftward(direction: str = "playDirection") -> Column:
    return F.col(direction) == "left"


def _if_left(left_value: Column, value: Column, direction: str = "playDirection") -> Column:
    """``left_value`` on leftward plays, ``value`` on others, null when direction is null."""
    is_left = _leftward(direction)
    return F.when(is_left, left_value).when(~is_left, value)


def normalize_coordinates(tracking: DataFrame, length: float = FIELD_LENGTH,
                          width: float = FIELD_WIDTH) -> DataFrame:
    """Mirrors leftward plays so every offence moves right: ``x = 120 - x``, ``y = 160/3 - y``."""
    return tracking.withColumns({
        "x": _if_left(F.lit(length) - F.col("x"), F.col("x")),
        "y": _if_left(F.lit(width) - F.col("y"), F.col("y")),
    })


def normalize_angles(tracking: DataFrame, cols: Sequence[str] = ("dir", "o")) -> DataFrame:
    """Turns angles 180 degrees on leftward plays, then takes 360 off values above 360.

    180 on a leftward play becomes 360, not 0, as in the feed's own convention.
    """
    out = {}
    for c in cols:
        turned = _if_left(F.col(c) + 180, F.col(c))
        out[c] = F.when(turned > 360, turned - 360).otherwise(turned)
    return tracking.withColumns(out)


def heading_vector(tracking: DataFrame) -> DataFrame:
    """``dir_rad = pi * dir / 180``; ``dir_x = sin``, ``dir_y = cos``; null for the ball."""
    rad = F.lit(math.pi) * (F.col("dir") / 180)
    return (tracking.withColumn("dir_rad", rad)
            .withColumns({"dir_x": F.when(F.col("dir").isNotNull(), F.sin("dir_rad")),
                          "dir_y": F.when(F.col("dir").isNotNull(), F.cos("dir_rad"))}))


def motion_components(tracking: DataFrame) -> DataFrame:
    """Velocity ``s_x, s_y`` and acceleration ``a_x, a_y``: the heading times ``s`` or ``a``."""
    return tracking.withColumns({
        "s_x": F.col("dir_x") * F.col("s"), "s_y": F.col("dir_y") * F.col("s"),
        "a_x": F.col("dir_x") * F.col("a"), "a_y": F.col("dir_y") * F.col("a"),
    })


def normalize_tracking(tracking: DataFrame) -> DataFrame:
    """Mirrored coordinates and angles plus heading, velocity and acceleration components.

    Pure per-row expressions: one generated-code stage, no shuffle, any row count.
    ``playDirection`` stays as delivered, so the mirror is applied once.
    """
    out = motion_components(heading_vector(normalize_angles(normalize_coordinates(tracking))))
    return out.select(*tracking.columns, *MOTION_COLUMNS)


def with_player(tracking: DataFrame, players: DataFrame, column: str) -> DataFrame:
    """Tracking rows with one column of their player, null for the ball and unknown players.

    The ball's rows have no player id. They get spread negative join keys, so that a sort-merge
    join doesn't send all of them to one task; the ``_is_player`` flag keeps them from matching.
    """
    spread = -1 - F.pmod(F.xxhash64(*PLAY_KEY, "frameId"), F.lit(4096))
    rows = tracking.withColumns({"_player": F.coalesce("nflId", spread),
                                 "_is_player": F.col("nflId").isNotNull()})
    known = players.select(F.col("nflId").alias("_player"), F.lit(True).alias("_is_player"),
                           F.col(column).alias("_value"))
    return (rows.join(known, ["_player", "_is_player"], "left")
            .select(*tracking.columns, F.col("_value").alias(column)))


def momentum(tracking: DataFrame, players: DataFrame) -> DataFrame:
    """Adds the player's ``weight`` and momentum ``m_x = s_x * weight``, ``m_y = s_y * weight``.

    ``players`` holds one row per player; the planner broadcasts it when its measured size
    is under the broadcast threshold and sort-merges otherwise.
    """
    return (with_player(tracking, players, "weight")
            .withColumns({"m_x": F.col("s_x") * F.col("weight"),
                          "m_y": F.col("s_y") * F.col("weight")}))


def player_momentum(tracking: DataFrame, players: DataFrame) -> DataFrame:
    """Per frame row: velocity components, player weight and momentum components."""
    return (momentum(normalize_tracking(tracking), players)
            .select(*PLAY_KEY, "nflId", "frameId", "s_x", "s_y", "weight", "m_x", "m_y"))


def run_play_keys(pbp: DataFrame, play_type: str = "run", season: int = 2022) -> DataFrame:
    """Distinct play keys of one play type in one season of the play-by-play feed."""
    return (season_pbp(pbp, season).where(F.col("play_type") == play_type)
            .select(*PLAY_KEY).distinct())


def carrier_cohort(plays: DataFrame, runs: DataFrame, players: DataFrame,
                   position: str = "RB") -> DataFrame:
    """Plays among ``runs`` whose ball carrier plays ``position``, with name and position."""
    carriers = (players.where(F.col("position") == position)
                .select(F.col("nflId").alias("ballCarrierId"), "position"))
    return (plays.join(runs.select(*PLAY_KEY), PLAY_KEY, "left_semi")
            .join(carriers, "ballCarrierId")
            .select(*PLAY_KEY, "ballCarrierDisplayName", "position").distinct())


def rb_carrier_cohort(plays: DataFrame, players: DataFrame, pbp: DataFrame,
                      position: str = "RB") -> DataFrame:
    """Run plays of the season whose ball carrier is a running back."""
    return carrier_cohort(plays, run_play_keys(pbp), players, position)


def frame_events(tracking: DataFrame) -> DataFrame:
    """Distinct ``(play, frame, event)`` rows; a null event is a value of its own.

    The 20-odd entity rows of a frame collapse in the map-side partial aggregate.
    """
    return tracking.select(*PLAY_KEY, "frameId", "event").distinct()


def cohort_frame_events(tracking: DataFrame, cohort: DataFrame) -> DataFrame:
    """Distinct frame events of the plays in ``cohort`` (collapsed before the semi-join)."""
    return frame_events(tracking).join(cohort.select(*PLAY_KEY), PLAY_KEY, "left_semi")


def filter_events(df: DataFrame, events: Sequence[str]) -> DataFrame:
    """Rows whose ``event`` is one of ``events``; a missing event never matches."""
    return df.where(F.col("event").isin(list(events)))


def start_frames(events: DataFrame, snaps: Sequence[str] = SNAP_EVENTS) -> DataFrame:
    """Earliest snap frame per play, one row per play, as ``start_frame``."""
    return (filter_events(events, snaps)
            .groupBy(*PLAY_KEY).agg(F.min("frameId").alias("start_frame")))


def end_frames(events: DataFrame, ends: Sequence[str] = END_EVENTS,
               keep_ties: bool = True) -> DataFrame:
    """Earliest end-event frame per play, as ``end_frame``.

    With ``keep_ties`` the play repeats once per distinct end event on that frame (two
    events on one frame give two rows); otherwise one row per play. The window runs over the
    distinct end events of each play, a handful of rows.
    """
    found = filter_events(events, ends).select(*PLAY_KEY, "frameId", "event").distinct()
    if not keep_ties:
        return found.groupBy(*PLAY_KEY).agg(F.min("frameId").alias("end_frame"))
    first = F.min("frameId").over(Window.partitionBy(*PLAY_KEY))
    return (found.withColumn("end_frame", first).where(F.col("frameId") == F.col("end_frame"))
            .select(*PLAY_KEY, "end_frame"))


def play_bounds(events: DataFrame, snaps: Sequence[str] = SNAP_EVENTS,
                ends: Sequence[str] = END_EVENTS) -> DataFrame:
    """Start and end frame of every play that has either, in one pass over frame events.

    They are those of :func:`start_frames` and :func:`end_frames`: a play repeats once per
    distinct end event on its end frame. ``events`` may be a tracking table. The set of end
    events that a play gathers holds a handful of items.
    """
    end_event = F.when(F.col("event").isin(list(ends)), F.struct("frameId", "event"))
    found = filter_events(events, [*snaps, *ends]).groupBy(*PLAY_KEY).agg(
        F.min(F.when(F.col("event").isin(list(snaps)), F.col("frameId"))).alias("start_frame"),
        F.collect_set(end_event).alias("_ends"))
    first = F.array_min("_ends")["frameId"]
    tied = F.filter("_ends", lambda e: e["frameId"] == first)
    return found.select(*PLAY_KEY, "start_frame", F.explode_outer(tied["frameId"]).alias("end_frame"))


def clip_to_bounds(tracking: DataFrame, bounds: DataFrame) -> DataFrame:
    """Tracking rows between their play's start and end frame, inclusive.

    An equi-join on the play key with the frame range as a join condition; a play missing
    either bound has no rows, and a play with two bounds rows has its rows twice.
    """
    b = bounds.where(F.col("start_frame").isNotNull() & F.col("end_frame").isNotNull())
    joined = tracking.join(b, PLAY_KEY)
    return (joined.where(F.col("frameId").between(F.col("start_frame"), F.col("end_frame")))
            .select(*tracking.columns, "start_frame", "end_frame"))


def tracking_in_play(tracking: DataFrame) -> DataFrame:
    """Every play's tracking clipped to the frames from its snap to its end event."""
    return clip_to_bounds(tracking, play_bounds(tracking))


# Reference SQL (DuckDB dialect over the raw tables as views).

NORMALIZE_TRACKING_SQL = """
WITH m AS (
  SELECT *,
    CASE WHEN playDirection = 'left' THEN 120 - x WHEN playDirection IS NOT NULL THEN x END AS nx,
    CASE WHEN playDirection = 'left' THEN 160 / 3 - y WHEN playDirection IS NOT NULL THEN y END AS ny,
    CASE WHEN playDirection = 'left' THEN o + 180 WHEN playDirection IS NOT NULL THEN o END AS o1,
    CASE WHEN playDirection = 'left' THEN dir + 180 WHEN playDirection IS NOT NULL THEN dir END AS d1
  FROM tracking),
n AS (
  SELECT *, CASE WHEN o1 > 360 THEN o1 - 360 ELSE o1 END AS no,
            CASE WHEN d1 > 360 THEN d1 - 360 ELSE d1 END AS nd
  FROM m),
r AS (SELECT *, pi() * (nd / 180) AS dir_rad FROM n)
SELECT gameId, playId, nflId, displayName, frameId, time, jerseyNumber, club, playDirection,
       nx AS x, ny AS y, s, a, dis, no AS o, nd AS dir, event, dir_rad,
       sin(dir_rad) AS dir_x, cos(dir_rad) AS dir_y,
       sin(dir_rad) * s AS s_x, cos(dir_rad) * s AS s_y,
       sin(dir_rad) * a AS a_x, cos(dir_rad) * a AS a_y
FROM r
"""

PLAYER_MOMENTUM_SQL = f"""
SELECT t.gameId, t.playId, t.nflId, t.frameId, t.s_x, t.s_y, p.weight,
       t.s_x * p.weight AS m_x, t.s_y * p.weight AS m_y
FROM ({NORMALIZE_TRACKING_SQL}) t LEFT JOIN players p ON t.nflId = p.nflId
"""

_PBP_ALL_KEYS = """
SELECT CASE WHEN TRY_CAST(trim(old_game_id) AS DOUBLE) % 1 = 0
            THEN TRY_CAST(TRY_CAST(trim(old_game_id) AS DOUBLE) AS BIGINT) END AS gameId,
       CASE WHEN play_id % 1 = 0 THEN TRY_CAST(play_id AS BIGINT) END AS playId,
       *
FROM pbp
"""

LOAD_PBP_SEASONS_SQL = f"SELECT * FROM ({_PBP_ALL_KEYS}) WHERE season IN (2022)"

RUN_PLAY_KEYS_SQL = f"""
SELECT DISTINCT gameId, playId FROM ({_PBP_ALL_KEYS}) WHERE season = 2022 AND play_type = 'run'
"""

RB_CARRIER_COHORT_SQL = f"""
SELECT DISTINCT p.gameId, p.playId, p.ballCarrierDisplayName, pl.position
FROM plays p
JOIN players pl ON p.ballCarrierId = pl.nflId AND pl.position = 'RB'
WHERE EXISTS (SELECT 1 FROM ({RUN_PLAY_KEYS_SQL}) r WHERE r.gameId = p.gameId AND r.playId = p.playId)
"""

FRAME_EVENTS_SQL = "SELECT DISTINCT gameId, playId, frameId, event FROM tracking"

COHORT_FRAME_EVENTS_SQL = f"""
SELECT DISTINCT t.gameId, t.playId, t.frameId, t.event FROM tracking t
WHERE EXISTS (SELECT 1 FROM ({RB_CARRIER_COHORT_SQL}) c WHERE c.gameId = t.gameId AND c.playId = t.playId)
"""

SNAP_FRAMES_SQL = """
SELECT gameId, playId, min(frameId) AS start_frame FROM tracking
WHERE event IN ('ball_snap', 'autoevent_ballsnap', 'snap_direct') GROUP BY gameId, playId
"""

END_FRAMES_SQL = """
WITH e AS (
  SELECT DISTINCT gameId, playId, frameId, event FROM tracking
  WHERE event IN ('fumble', 'fumble_defense_recovered', 'fumble_offense_recovered',
                  'out_of_bounds', 'safety', 'tackle', 'touchdown')),
f AS (SELECT gameId, playId, min(frameId) AS end_frame FROM e GROUP BY gameId, playId)
SELECT e.gameId, e.playId, f.end_frame FROM e JOIN f USING (gameId, playId)
WHERE e.frameId = f.end_frame
"""

PLAY_BOUNDS_SQL = f"""
SELECT coalesce(s.gameId, e.gameId) AS gameId, coalesce(s.playId, e.playId) AS playId,
       s.start_frame, e.end_frame
FROM ({SNAP_FRAMES_SQL}) s FULL OUTER JOIN ({END_FRAMES_SQL}) e
  ON s.gameId = e.gameId AND s.playId = e.playId
"""

TRACKING_IN_PLAY_SQL = f"""
SELECT t.*, b.start_frame, b.end_frame
FROM tracking t JOIN ({PLAY_BOUNDS_SQL}) b ON t.gameId = b.gameId AND t.playId = b.playId
WHERE t.frameId BETWEEN b.start_frame AND b.end_frame
"""
