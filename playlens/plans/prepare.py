"""Curated running-back run tables from the raw tracking, play and play-by-play feeds.

The plan is lazy until the writes: Catalyst sees one graph per written table, pushes the
season and play-type filters into the play-by-play scan, collapses frame rows to distinct
frame events map-side, and joins the play bounds back to tracking on the play key.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import tracking as trk
from playlens.operators.defense import season_pbp
from playlens.operators.tables import restrict_to_keys
from playlens.sources.schemas import PLAY_KEY
from playlens.sources.tables import current_run, new_run_folder, publish_run, read_tables

# Columns of the returned cohort tracking (the stored table also keeps jersey numbers).
CLIPPED_COLUMNS = [c for c in trk.TRACKING_COLUMNS if c != "jerseyNumber"] + [
    *trk.MOTION_COLUMNS, "start_frame", "end_frame", "weight", "m_x", "m_y"]

CURATED_TABLES = ("games", "plays", "players", "tackles", "tracking", "tracking_runs", "frames",
                  "pbp22", "runs", "rb_bc_plays")
WITHOUT_PLAYS = ("games", "players", "pbp22")


def prepare_tracking(spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str,
                     play_type: str = "run", position: str = "RB",
                     season: int = 2022) -> DataFrame:
    """Publishes the ten curated tables under ``out_dir`` and returns the clipped cohort tracking
    read back from its written copy.

    They go to a new run folder, which becomes the current set once all ten are complete: a run
    that stops halfway changes nothing for readers (see :func:`current_tables`).

    Tables are written in dependency order and read back before later ones use them, so the
    tracking table is scanned once for the cohort's rows, and frame events and clipped rows come from
    that much smaller table. Reading back also cuts the lineage: a lost executor never
    recomputes the whole plan, and a rerun after a stop writes the same tables again.
    """
    run = new_run_folder(out_dir)

    def save(name: str, df: DataFrame) -> DataFrame:
        path = f"{run}/{name}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    pbp22 = save("pbp22", season_pbp(tables["pbp"], season))
    runs = save("runs", pbp22.where(F.col("play_type") == play_type).select(*PLAY_KEY).distinct())
    cohort = save("rb_bc_plays", trk.carrier_cohort(tables["plays"], runs, tables["players"], position))
    normalized = restrict_to_keys(trk.normalize_tracking(tables["tracking"]), cohort, PLAY_KEY)
    tracking = save("tracking", normalized.sortWithinPartitions(*PLAY_KEY, "frameId"))
    frames = save("frames", trk.play_bounds(tracking))
    clipped = trk.momentum(trk.clip_to_bounds(tracking, frames), tables["players"])
    tracking_runs = save("tracking_runs", clipped.sortWithinPartitions(*PLAY_KEY, "frameId"))
    save("games", restrict_to_keys(tables["games"], cohort, ["gameId"]))
    save("plays", restrict_to_keys(tables["plays"], cohort, PLAY_KEY))
    save("players", tables["players"])
    save("tackles", tables["tackles"])
    publish_run(spark, out_dir, run)
    return tracking_runs.select(*CLIPPED_COLUMNS)


def current_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The ten tables of the last completed run."""
    return read_tables(spark, current_run(spark, out_dir), CURATED_TABLES)


def table_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: its rows and its distinct plays (null where rows aren't about tracked plays).

    A play is counted by its whole key, so a missing part is a value like others.
    """
    def counts(name: str, df: DataFrame) -> DataFrame:
        has_plays = name not in WITHOUT_PLAYS
        plays = F.count_distinct(F.struct(*PLAY_KEY)) if has_plays else F.lit(None).cast("bigint")
        return df.agg(F.count(F.lit(1)).alias("row_count"), plays.alias("play_count")).select(
            F.lit(name).alias("table_name"), "row_count", "play_count")

    return reduce(DataFrame.unionAll, [counts(name, df) for name, df in tables.items()])


# Reference SQL (DuckDB dialect over the raw tables as views): the clipped cohort tracking.
PREPARE_TRACKING_SQL = f"""
WITH cohort AS ({trk.RB_CARRIER_COHORT_SQL}),
ev AS (
  SELECT DISTINCT t.gameId, t.playId, t.frameId, t.event FROM tracking t
  WHERE EXISTS (SELECT 1 FROM cohort c WHERE c.gameId = t.gameId AND c.playId = t.playId)),
s AS (
  SELECT gameId, playId, min(frameId) AS start_frame FROM ev
  WHERE event IN ('ball_snap', 'autoevent_ballsnap', 'snap_direct') GROUP BY gameId, playId),
e0 AS (
  SELECT DISTINCT gameId, playId, frameId, event FROM ev
  WHERE event IN ('fumble', 'fumble_defense_recovered', 'fumble_offense_recovered',
                  'out_of_bounds', 'safety', 'tackle', 'touchdown')),
e AS (
  SELECT e0.gameId, e0.playId, m.end_frame FROM e0
  JOIN (SELECT gameId, playId, min(frameId) AS end_frame FROM e0 GROUP BY gameId, playId) m
    USING (gameId, playId)
  WHERE e0.frameId = m.end_frame),
b AS (
  SELECT s.gameId, s.playId, s.start_frame, e.end_frame
  FROM s JOIN e ON s.gameId = e.gameId AND s.playId = e.playId),
n AS ({trk.NORMALIZE_TRACKING_SQL})
SELECT n.* EXCLUDE (jerseyNumber), b.start_frame, b.end_frame, p.weight, n.s_x * p.weight AS m_x, n.s_y * p.weight AS m_y
FROM n
JOIN b ON n.gameId = b.gameId AND n.playId = b.playId
LEFT JOIN players p ON n.nflId = p.nflId
WHERE n.frameId BETWEEN b.start_frame AND b.end_frame
"""

_COHORT = f"SELECT DISTINCT gameId, playId FROM ({trk.RB_CARRIER_COHORT_SQL})"
_CURATED_KEYS = {
    "plays": f"SELECT gameId, playId FROM plays SEMI JOIN ({_COHORT}) c USING (gameId, playId)",
    "tackles": "SELECT gameId, playId FROM tackles",
    "tracking": f"SELECT gameId, playId FROM tracking SEMI JOIN ({_COHORT}) c USING (gameId, playId)",
    "tracking_runs": f"SELECT gameId, playId FROM ({PREPARE_TRACKING_SQL})",
    "frames": f"SELECT gameId, playId FROM ({trk.PLAY_BOUNDS_SQL}) SEMI JOIN ({_COHORT}) c USING (gameId, playId)",
    "runs": trk.RUN_PLAY_KEYS_SQL,
    "rb_bc_plays": f"SELECT gameId, playId FROM ({trk.RB_CARRIER_COHORT_SQL})",
}

# Rows and distinct plays of each curated table.
CURATED_REPORT_SQL = " UNION ALL ".join([
    f"SELECT 'games' AS table_name, count(*) AS row_count, CAST(NULL AS BIGINT) AS play_count "
    f"FROM games WHERE gameId IN (SELECT gameId FROM ({_COHORT}))",
    "SELECT 'players', count(*), NULL FROM players",
    "SELECT 'pbp22', count(*), NULL FROM pbp WHERE season = 2022",
    *[f"SELECT '{name}', count(*), count(DISTINCT (gameId, playId)) FROM ({sql})"
      for name, sql in _CURATED_KEYS.items()],
])
