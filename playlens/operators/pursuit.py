"""How close defenders are to the ball carrier, and how hard they meet.

Both operators reduce tracking to the frames they need with joins on the play key; what is
gathered for one frame holds the players on the field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.operators import tracking as trk
from playlens.sources.schemas import PLAY_KEY


def whole_bounds(events: DataFrame) -> DataFrame:
    """One row for each play with both a start and an end frame, tied end events included once."""
    return (trk.play_bounds(events).where(F.col("start_frame") <= F.col("end_frame")).distinct())


def defender_separation(tracking: DataFrame, plays: DataFrame) -> DataFrame:
    """Distance from the ball carrier to the nearest defender, per frame from snap to end.

    Distances that agree to six decimal places tie, and the least player id wins. Frames
    without the carrier or without a defender, and plays without a carrier, have no row.
    """
    carriers = (plays.where(F.col("ballCarrierId").isNotNull())
                .select(*PLAY_KEY, "ballCarrierId", "defensiveTeam").distinct()
                .join(whole_bounds(tracking), PLAY_KEY))
    rows = (tracking.where(F.col("nflId").isNotNull())
            .select(*PLAY_KEY, "frameId", "nflId", "club", "x", "y").join(carriers, PLAY_KEY)
            .where(F.col("frameId").between(F.col("start_frame"), F.col("end_frame"))))
    is_carrier = F.col("nflId") == F.col("ballCarrierId")
    is_defender = ~is_carrier & (F.col("club") == F.col("defensiveTeam"))
    frames = (rows.where(is_carrier | is_defender).groupBy(*PLAY_KEY, "frameId", "ballCarrierId")
              .agg(F.max(F.when(is_carrier, F.struct("x", "y"))).alias("_at"),
                   F.collect_set(F.when(is_defender, F.struct("nflId", "x", "y"))).alias("_defenders")))

    def distance(d):
        return F.hypot(d["x"] - F.col("_at.x"), d["y"] - F.col("_at.y"))

    near = F.array_min(F.transform("_defenders", lambda d: F.struct(
        F.round(distance(d), 6).alias("rounded"), d["nflId"].alias("nflId"))))
    return (frames.where(F.col("_at").isNotNull() & (F.size("_defenders") > 0))
            .select(*PLAY_KEY, "frameId", "ballCarrierId", near["nflId"].alias("nearest_nflId"),
                    F.array_min(F.transform("_defenders", distance)).alias("separation")))


def tackle_momentum(tracking: DataFrame, plays: DataFrame, players: DataFrame, pbp: DataFrame,
                    tackles: DataFrame) -> DataFrame:
    """Momentum of tackler and ball carrier on the last frame of each running back's run.

    One row per player with a tackle record and a tracking row on that frame.
    """
    cohort = trk.rb_carrier_cohort(plays, players, pbp)
    last = (whole_bounds(trk.cohort_frame_events(tracking, cohort))
            .select(*PLAY_KEY, F.col("end_frame").alias("frameId")))
    moments = (trk.player_momentum(tracking.join(last, [*PLAY_KEY, "frameId"], "left_semi"), players)
               .where(F.col("nflId").isNotNull()).dropDuplicates([*PLAY_KEY, "nflId"])
               .select(*PLAY_KEY, "nflId", "m_x", "m_y"))
    carrier_ids = plays.select(*PLAY_KEY, F.col("ballCarrierId").alias("nflId")).distinct()
    carriers = (moments.join(carrier_ids, [*PLAY_KEY, "nflId"])
                .select(*PLAY_KEY, F.col("m_x").alias("carrier_m_x"), F.col("m_y").alias("carrier_m_y")))
    records = tackles.dropDuplicates([*PLAY_KEY, "nflId"])
    return (records.join(moments, [*PLAY_KEY, "nflId"]).join(carriers, PLAY_KEY, "left")
            .select(*PLAY_KEY, "nflId", "tackle", "assist", "pff_missedTackle",
                    F.col("m_x").alias("tackler_m_x"), F.col("m_y").alias("tackler_m_y"),
                    "carrier_m_x", "carrier_m_y"))


# Reference SQL (DuckDB dialect over the raw tables as views).

DEFENDER_SEPARATION_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM ({trk.PLAY_BOUNDS_SQL})),
c AS (
  SELECT DISTINCT t.gameId, t.playId, t.frameId, p.ballCarrierId, p.defensiveTeam, t.x, t.y
  FROM tracking t
  JOIN plays p ON t.gameId = p.gameId AND t.playId = p.playId AND t.nflId = p.ballCarrierId
  JOIN b ON t.gameId = b.gameId AND t.playId = b.playId
  WHERE t.frameId BETWEEN b.start_frame AND b.end_frame),
d AS (
  SELECT c.gameId, c.playId, c.frameId, c.ballCarrierId, t.nflId,
         sqrt((t.x - c.x) * (t.x - c.x) + (t.y - c.y) * (t.y - c.y)) AS distance
  FROM c JOIN tracking t ON t.gameId = c.gameId AND t.playId = c.playId AND t.frameId = c.frameId
  WHERE t.nflId <> c.ballCarrierId AND t.club = c.defensiveTeam)
SELECT gameId, playId, frameId, ballCarrierId, arg_min(nflId, (round(distance, 6), nflId)) AS nearest_nflId,
       min(distance) AS separation
FROM d GROUP BY gameId, playId, frameId, ballCarrierId
"""

TACKLE_MOMENTUM_SQL = f"""
WITH b AS (
  SELECT DISTINCT gameId, playId, end_frame FROM ({trk.PLAY_BOUNDS_SQL}) b
  WHERE start_frame <= end_frame AND EXISTS (
    SELECT 1 FROM ({trk.RB_CARRIER_COHORT_SQL}) c WHERE c.gameId = b.gameId AND c.playId = b.playId)),
m AS (
  SELECT DISTINCT m.gameId, m.playId, m.nflId, m.m_x, m.m_y
  FROM ({trk.PLAYER_MOMENTUM_SQL}) m
  JOIN b ON m.gameId = b.gameId AND m.playId = b.playId AND m.frameId = b.end_frame),
c AS (
  SELECT DISTINCT m.* FROM m
  JOIN plays p ON m.gameId = p.gameId AND m.playId = p.playId AND m.nflId = p.ballCarrierId)
SELECT t.gameId, t.playId, t.nflId, t.tackle, t.assist, t.pff_missedTackle, m.m_x AS tackler_m_x,
       m.m_y AS tackler_m_y, c.m_x AS carrier_m_x, c.m_y AS carrier_m_y
FROM (SELECT DISTINCT * FROM tackles) t
JOIN m ON t.gameId = m.gameId AND t.playId = m.playId AND t.nflId = m.nflId
LEFT JOIN c ON t.gameId = c.gameId AND t.playId = c.playId
"""
