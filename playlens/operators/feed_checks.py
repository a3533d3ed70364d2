"""Checks of the raw feeds before they are used: unsound plays in tracking, and plays on which two feeds disagree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.operators.tracking import END_EVENTS, LOAD_PBP_SEASONS_SQL, SNAP_EVENTS
from playlens.sources.schemas import PLAY_KEY

#: Entities on the field in a play, the ball apart.
PLAYERS = 22

#: Problems that leave a play usable for most purposes.
TOLERATED = ("tied end", "missing player", "missing frame")


def _sizes_below(sizes: Column, least: Column) -> Column:
    return F.exists(sizes, lambda n: n < least)


def audit_tracking(tracking: DataFrame, plays: DataFrame) -> DataFrame:
    """What is wrong with each play: ``(gameId, playId, problem, blocking)``, a row for each problem.

    Tracking is read once. Its rows are first counted by play and entity, of which a play has a few dozen, so
    a play's problems are told from those counts. Repeated rows change nothing.
    """
    ends = F.collect_set(F.when(F.col("event").isin(*END_EVENTS), F.struct("frameId", "event")))
    # Dealt by play first: both counts then hold a share of the plays, not sets for all plays of a large file.
    rows = tracking.select(*PLAY_KEY, "nflId", "frameId", "event", "playDirection").repartition(*PLAY_KEY)
    entities = rows.groupBy(*PLAY_KEY, "nflId").agg(
        F.min("frameId").alias("first"), F.max("frameId").alias("last"), F.size(F.collect_set("frameId")).alias("frames"),
        F.min(F.when(F.col("event").isin(*SNAP_EVENTS), F.col("frameId"))).alias("snap"), ends.alias("ends"),
        F.max(F.col("playDirection").isNull()).alias("undirected"))
    tracked = entities.groupBy(*PLAY_KEY).agg(
        F.collect_set("nflId").alias("players"), F.max(F.col("nflId").isNull()).alias("ball"), F.collect_list("frames").alias("frames"),
        (F.max("last") - F.min("first") + 1).alias("span"), F.min("snap").alias("snap"),
        F.array_distinct(F.flatten(F.collect_list("ends"))).alias("ends"), F.max("undirected").alias("undirected"))
    known = plays.groupBy(*PLAY_KEY).agg(F.max("ballCarrierId").alias("carrier")).withColumn("known", F.lit(True))
    both = tracked.withColumn("end", F.array_min("ends")["frameId"]).join(known, PLAY_KEY, "full")
    carried = F.coalesce(F.array_contains("players", F.col("carrier")), F.lit(False))
    last_ends = F.filter("ends", lambda e: e["frameId"] == F.col("end"))
    problems = {
        "no play row": F.col("known").isNull(), "no snap": F.col("snap").isNull(), "no end": F.col("end").isNull(),
        "end before snap": F.col("end") < F.col("snap"), "tied end": F.size(last_ends) > 1, "no direction": F.col("undirected"),
        "no carrier": F.col("known") & ~carried, "missing player": F.size("players") < PLAYERS,
        "missing frame": ~F.col("ball") | _sizes_below(F.col("frames"), F.col("span")),
    }
    found = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in problems.items()]))
    problem = F.explode(F.when(F.col("players").isNull(), F.array(F.lit("not tracked"))).otherwise(found))
    return both.select(*PLAY_KEY, problem.alias("problem")).withColumn("blocking", ~F.col("problem").isin(*TOLERATED))


def sorted_out(tracking: DataFrame, problems: DataFrame) -> DataFrame:
    """Every tracking row with its ``verdict``: ``quarantine`` if its play has a blocking problem, else ``accepted``."""
    blocked = problems.where("blocking").select(*PLAY_KEY).distinct().withColumn("_blocked", F.lit(True))
    verdict = F.when(F.col("_blocked"), "quarantine").otherwise("accepted")
    return tracking.join(blocked, PLAY_KEY, "left").select(*tracking.columns, verdict.alias("verdict"))


def reconcile_play_feeds(plays: DataFrame, feed: DataFrame) -> DataFrame:
    """One row for each play of either feed, with the first ``status`` that applies to it.

    ``plays only``, ``feed only``, ``conflict`` (the feeds disagree on whether the offence lost expected points), ``revised``
    (delivered more than once with different contents) or ``match``. ``feed`` has numeric play keys; its rows without one
    are left out. Exact repeats count once.
    """
    # Dealt by play first: removing repeats and counting deliveries then need no further shuffle.
    keyed = feed.where(F.col("gameId").isNotNull() & F.col("playId").isNotNull()).repartition(*PLAY_KEY).distinct()
    delivered = keyed.groupBy(*PLAY_KEY).agg(F.count(F.lit(1)).alias("_n"), F.min("epa").alias("min_epa"), F.max("epa").alias("max_epa"))
    known = plays.groupBy(*PLAY_KEY).agg(F.max("expectedPointsAdded").alias("expectedPointsAdded")).withColumn("_known", F.lit(True))
    epa = F.col("expectedPointsAdded")
    conflict = ((epa < 0) & (F.col("max_epa") >= 0)) | ((F.col("min_epa") < 0) & (epa >= 0))
    status = (F.when(F.col("_n").isNull(), "plays only").when(F.col("_known").isNull(), "feed only").when(conflict, "conflict")
              .when(F.col("_n") > 1, "revised").otherwise("match"))
    return known.join(delivered, PLAY_KEY, "full").select(
        *PLAY_KEY, "expectedPointsAdded", F.coalesce("_n", F.lit(0)).alias("deliveries"), "min_epa", "max_epa", status.alias("status"))


# Reference SQL (DuckDB dialect over the raw tables as views).
_SNAPS, _ENDS = (", ".join(f"'{e}'" for e in events) for events in (SNAP_EVENTS, END_EVENTS))

AUDIT_TRACKING_SQL = f"""
WITH p AS (SELECT gameId, playId, max(ballCarrierId) AS carrier FROM plays GROUP BY ALL),
k AS (SELECT gameId, playId, min(frameId) AS f0, max(frameId) AS f1, count(DISTINCT nflId) AS players, bool_or(playDirection IS NULL) AS undirected,
        min(frameId) FILTER (event IN ({_SNAPS})) AS snap, min(frameId) FILTER (event IN ({_ENDS})) AS stop
      FROM tracking GROUP BY gameId, playId),
e AS (SELECT gameId, playId, nflId, count(DISTINCT frameId) AS frames FROM tracking GROUP BY gameId, playId, nflId),
found AS (
  SELECT gameId, playId, 'no play row' AS problem FROM k ANTI JOIN p USING (gameId, playId)
  UNION ALL SELECT gameId, playId, 'no snap' FROM k WHERE snap IS NULL
  UNION ALL SELECT gameId, playId, 'no end' FROM k WHERE stop IS NULL
  UNION ALL SELECT gameId, playId, 'end before snap' FROM k WHERE stop < snap
  UNION ALL SELECT gameId, playId, 'tied end' FROM k JOIN tracking t USING (gameId, playId)
    WHERE t.frameId = stop AND event IN ({_ENDS}) GROUP BY gameId, playId HAVING count(DISTINCT event) > 1
  UNION ALL SELECT gameId, playId, 'no direction' FROM k WHERE undirected
  UNION ALL SELECT gameId, playId, 'no carrier' FROM p SEMI JOIN k USING (gameId, playId)
    WHERE NOT EXISTS (SELECT 1 FROM tracking t WHERE t.gameId = p.gameId AND t.playId = p.playId AND t.nflId = p.carrier)
  UNION ALL SELECT gameId, playId, 'missing player' FROM k WHERE players < {PLAYERS}
  UNION ALL SELECT DISTINCT gameId, playId, 'missing frame' FROM k JOIN e USING (gameId, playId) WHERE frames < f1 - f0 + 1
  UNION ALL SELECT gameId, playId, 'missing frame' FROM (SELECT gameId, playId FROM k EXCEPT SELECT gameId, playId FROM tracking WHERE nflId IS NULL)
  UNION ALL SELECT gameId, playId, 'not tracked' FROM p ANTI JOIN k USING (gameId, playId))
SELECT DISTINCT gameId, playId, problem, problem NOT IN ({", ".join(f"'{t}'" for t in TOLERATED)}) AS blocking FROM found
"""

RECONCILE_PLAY_FEEDS_SQL = f"""
WITH f AS (SELECT gameId, playId, count(*) AS n, min(epa) AS min_epa, max(epa) AS max_epa
  FROM (SELECT DISTINCT * FROM ({LOAD_PBP_SEASONS_SQL})) WHERE gameId IS NOT NULL AND playId IS NOT NULL GROUP BY gameId, playId),
p AS (SELECT gameId, playId, max(expectedPointsAdded) AS epa, true AS known FROM plays GROUP BY gameId, playId)
SELECT gameId, playId, epa AS expectedPointsAdded, coalesce(n, 0) AS deliveries, min_epa, max_epa,
  CASE WHEN n IS NULL THEN 'plays only' WHEN known IS NULL THEN 'feed only'
       WHEN (epa < 0 AND max_epa >= 0) OR (min_epa < 0 AND epa >= 0) THEN 'conflict'
       WHEN n > 1 THEN 'revised' ELSE 'match' END AS status
FROM p FULL JOIN f USING (gameId, playId)
"""
