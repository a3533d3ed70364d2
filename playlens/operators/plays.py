"""Play explorer views: drill-down keys, clock order, play cards, replay frames, markers.

Every view is computed for all plays in one job; choosing a week, game, defence or play is
a filter on the result, which Parquet row-group statistics and partition pruning serve when
the result is stored sorted or partitioned by game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.columns import (
    clamp,
    clock_display,
    clock_seconds,
    matchup_label,
    na_text,
    plain_number,
    row_label,
    score_line,
)
from playlens.operators.tracking import FIELD_LENGTH, normalize_coordinates, with_player
from playlens.sources.schemas import PLAY_KEY

NO_DESCRIPTION = "No play description available."

# Play-card rows: order, label and the plays column behind each (Score is composed).
METRICS = (
    (1, "Offensive Team"), (2, "Defensive Team"), (3, "Score"), (4, "Ball Carrier"),
    (5, "Quarter"), (6, "Down"), (7, "Yards to Go"), (8, "Game Clock"),
)

# Marker lines: name, column of the field markers, colour.
MARKERS = (("scrimmage", "scrimmage_line", "blue"), ("first_down", "first_down_line", "yellow"))

# Play detail columns under their display names.
DETAIL_NAMES = (
    ("playDescription", "Play Description"), ("possessionTeam", "Offensive Team"),
    ("defensiveTeam", "Defensive Team"), ("preSnapHomeScore", "Home Score"),
    ("preSnapVisitorScore", "Visitor Score"), ("quarter", "Quarter"), ("down", "Down"),
    ("yardsToGo", "Yards to Go"), ("gameClock", "Game Clock"),
    ("ballCarrierDisplayName", "Ball Carrier"), ("playResult", "Yards Gained"),
    ("offenseFormation", "Offensive Formation"),
    ("defendersInTheBox", "Number of Defenders in the Box"),
)


def games_with_matchup(games: DataFrame) -> DataFrame:
    return games.select("gameId", "week",
                        matchup_label("homeTeamAbbr", "visitorTeamAbbr").alias("matchup"))


def plays_with_matchup(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Each play with its week and ``HOME vs VISITOR`` label; plays of unknown games drop."""
    p = plays.select(*PLAY_KEY, "defensiveTeam", "quarter").distinct()
    return (p.join(games_with_matchup(games), "gameId")
            .select(*PLAY_KEY, "week", "matchup", "defensiveTeam", "quarter"))


def requested_plays(requests: DataFrame, keys: DataFrame) -> DataFrame:
    """The plays that drill-down requests lead to: ``(gameId, playId, week, matchup)``, each once.

    ``requests`` name ``week``, ``matchup``, ``defensiveTeam``, ``quarter`` (null for all quarters) and ``playId``;
    ``keys`` is :func:`plays_with_matchup`. Two games of a week can share a matchup, so a request can find two plays.
    """
    names = ["week", "matchup", "defensiveTeam", "playId"]
    wanted = requests.select(*names, F.col("quarter").alias("_quarter")).distinct()
    found = keys.join(wanted, names).where(F.col("_quarter").isNull() | (F.col("_quarter") == F.col("quarter")))
    return found.select(*PLAY_KEY, "week", "matchup").distinct()


def game_defense_quarters(plays: DataFrame) -> DataFrame:
    """Quarters in which each defence has plays in each game, numbered within the pair.

    The window sees distinct quarters only (at most five per game and defence).
    """
    q = (plays.where(F.col("defensiveTeam").isNotNull() & F.col("quarter").isNotNull())
         .select("gameId", "defensiveTeam", "quarter").distinct())
    w = Window.partitionBy("gameId", "defensiveTeam").orderBy("quarter")
    return q.withColumn("quarter_rank", F.row_number().over(w).cast("int"))


def plays_by_clock(plays: DataFrame, chronological: bool = False) -> DataFrame:
    """Each defence's plays in a game by time left on the clock, most time first.

    The clock is read as ``M:SS``/``MM:SS`` seconds; by default the quarter is ignored, as
    the explorer lists plays; ``chronological=True`` orders by quarter first. A window group
    holds one defence's plays of one game, which the game's length bounds.
    """
    p = plays.select("gameId", "defensiveTeam", "playId", "quarter", "gameClock").distinct()
    p = p.withColumns({"clock_seconds": clock_seconds("gameClock"),
                       "clock_display": clock_display("gameClock")})
    order = [F.col("clock_seconds").desc_nulls_last(), F.col("playId").asc_nulls_last()]
    if chronological:
        order = [F.col("quarter").asc_nulls_last()] + order
    return p.withColumn("position", F.row_number().over(
        Window.partitionBy("gameId", "defensiveTeam").orderBy(*order)))


def play_metrics(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Eight ``(Metric, Value)`` text rows per play for the play card; missing parts are ``NA``."""
    p = plays.select(*PLAY_KEY, "possessionTeam", "defensiveTeam", "ballCarrierDisplayName",
                     "quarter", "down", "yardsToGo", "gameClock", "preSnapHomeScore",
                     "preSnapVisitorScore").distinct()
    j = p.join(games.select("gameId", "homeTeamAbbr", "visitorTeamAbbr"), "gameId", "left")
    values = {
        1: na_text("possessionTeam"), 2: na_text("defensiveTeam"),
        3: score_line("homeTeamAbbr", "preSnapHomeScore", "visitorTeamAbbr", "preSnapVisitorScore"),
        4: na_text("ballCarrierDisplayName"), 5: na_text("quarter"), 6: na_text("down"),
        7: na_text("yardsToGo"), 8: na_text(clock_display("gameClock")),
    }
    rows = F.array(*[F.struct(F.lit(i).alias("metric_order"), F.lit(name).alias("Metric"),
                              values[i].alias("Value")) for i, name in METRICS])
    return j.select(*PLAY_KEY, F.inline(rows))


def play_details(plays: DataFrame) -> DataFrame:
    """The thirteen play columns under their display names, keyed by play."""
    return plays.select(*PLAY_KEY, *[F.col(c).alias(n) for c, n in DETAIL_NAMES]).distinct()


def play_teams(plays: DataFrame) -> DataFrame:
    """One row per play key with its defence and offence (repeated plays rows collapse)."""
    return plays.groupBy(*PLAY_KEY).agg(F.min("defensiveTeam").alias("_defense"),
                                        F.min("possessionTeam").alias("_offense"))


def play_frames(tracking: DataFrame, plays: DataFrame, players: DataFrame) -> DataFrame:
    """Every tracking row, normalised, labelled Defense/Offense/Other (or the ball) with a
    colour, team and position; one output row per tracking row."""
    t = normalize_coordinates(tracking).select(*PLAY_KEY, "frameId", "time", "nflId",
                                               "displayName", "club", "x", "y")
    j = with_player(t.join(play_teams(plays), PLAY_KEY, "left"), players, "position")
    ball = F.col("nflId").isNull()
    defense = F.col("club") == F.col("_defense")
    offense = F.col("club") == F.col("_offense")
    role = (F.when(ball, F.lit(None).cast("string")).when(defense, "Defense")
            .when(offense, "Offense").otherwise("Other"))
    color = F.when(ball, "black").when(defense, "red").when(offense, "blue").otherwise("gray")
    return j.select(*PLAY_KEY, "frameId", "time", "nflId", "displayName", "x", "y",
                    role.alias("role"), color.alias("color"),
                    F.when(~ball, F.col("club")).alias("team"),
                    F.when(~ball, F.col("position")).alias("position"))


def hover_label():
    return row_label([("Name", F.col("displayName")), ("Role", F.col("role")),
                      ("Position", F.col("position")), ("Team", F.col("team")),
                      ("Yardline", plain_number("x", 1))])


def frame_hover_labels(tracking: DataFrame, plays: DataFrame, players: DataFrame) -> DataFrame:
    """Hover text of every replay row: name, role, position, team and yard line."""
    frames = play_frames(tracking, plays, players)
    return frames.select(*PLAY_KEY, "frameId", "nflId", hover_label().alias("label"))


def play_direction(tracking: DataFrame) -> DataFrame:
    """Direction of each play's first tracking row (least frame, then least ``nflId``, ball
    last), as a map-side-combinable ``min_by`` aggregate."""
    order = F.struct(F.col("frameId"), F.col("nflId").isNull().cast("int"), F.col("nflId"))
    return tracking.groupBy(*PLAY_KEY).agg(F.min_by("playDirection", order).alias("play_direction"))


def field_markers(plays: DataFrame, tracking: DataFrame, length: float = FIELD_LENGTH,
                  lo: int = 10, hi: int = 110) -> DataFrame:
    """Scrimmage and first-down lines of each play in the normalised frame, limited to
    ``[lo, hi]`` after adding the distance; null without tracking or direction."""
    p = plays.select(*PLAY_KEY, "absoluteYardlineNumber", "yardsToGo").distinct()
    j = p.join(play_direction(tracking), PLAY_KEY, "left")
    line = (F.when(F.col("play_direction") == "right", F.col("absoluteYardlineNumber"))
            .when(F.col("play_direction") == "left",
                  F.lit(int(length)) - F.col("absoluteYardlineNumber")))
    return j.select(*PLAY_KEY, "play_direction",
                    clamp(line, lo, hi).cast("int").alias("scrimmage_line"),
                    clamp(line + F.col("yardsToGo"), lo, hi).cast("int").alias("first_down_line"))


def field_marker_labels(plays: DataFrame, tracking: DataFrame) -> DataFrame:
    """The two marker lines of each play as drawing inputs: position, colour and yard-line text."""
    markers = F.array(*[
        F.struct(F.lit(marker).alias("marker"), F.col(line).alias("x"), F.lit(color).alias("color"),
                 row_label([("Yardline", line)]).alias("label"))
        for marker, line, color in MARKERS])
    return field_markers(plays, tracking).select(*PLAY_KEY, F.inline(markers))


def play_descriptions(tracking: DataFrame, plays: DataFrame) -> DataFrame:
    """Description of every tracked play (least text among its plays rows), or a fallback."""
    keys = tracking.select(*PLAY_KEY).distinct()
    d = plays.groupBy(*PLAY_KEY).agg(F.min("playDescription").alias("_d"))
    return (keys.join(d, PLAY_KEY, "left")
            .select(*PLAY_KEY, F.coalesce("_d", F.lit(NO_DESCRIPTION)).alias("description")))


# Reference SQL (DuckDB dialect over the raw tables as views).

PLAYS_WITH_MATCHUP_SQL = """
SELECT DISTINCT p.gameId, p.playId, g.week, g.homeTeamAbbr || ' vs ' || g.visitorTeamAbbr AS matchup,
       p.defensiveTeam, p.quarter
FROM plays p JOIN games g ON p.gameId = g.gameId
"""

GAME_DEFENSE_QUARTERS_SQL = """
SELECT gameId, defensiveTeam, quarter,
       CAST(row_number() OVER (PARTITION BY gameId, defensiveTeam ORDER BY quarter) AS INT) AS quarter_rank
FROM (SELECT DISTINCT gameId, defensiveTeam, quarter FROM plays
      WHERE defensiveTeam IS NOT NULL AND quarter IS NOT NULL)
"""

PLAYS_BY_CLOCK_SQL = r"""
WITH p AS (SELECT DISTINCT gameId, defensiveTeam, playId, quarter, gameClock FROM plays),
c AS (
  SELECT *, CASE WHEN regexp_matches(gameClock, '^([0-9]{1,2}):([0-9]{2})$')
                 THEN CAST(regexp_extract(gameClock, '^([0-9]{1,2}):([0-9]{2})$', 1) AS INT) * 60
                    + CAST(regexp_extract(gameClock, '^([0-9]{1,2}):([0-9]{2})$', 2) AS INT) END AS clock_seconds,
            regexp_replace(gameClock, '^0+', '') AS clock_display
  FROM p)
SELECT *, CAST(row_number() OVER (PARTITION BY gameId, defensiveTeam
                                  ORDER BY clock_seconds DESC NULLS LAST, playId ASC) AS INT) AS position
FROM c
"""

PLAY_METRICS_SQL = """
WITH p AS (
  SELECT DISTINCT p.gameId, p.playId, p.possessionTeam, p.defensiveTeam, p.ballCarrierDisplayName,
         p.quarter, p.down, p.yardsToGo, p.gameClock, p.preSnapHomeScore, p.preSnapVisitorScore,
         g.homeTeamAbbr, g.visitorTeamAbbr
  FROM plays p LEFT JOIN games g ON p.gameId = g.gameId)
SELECT gameId, playId, 1 AS metric_order, 'Offensive Team' AS Metric, coalesce(possessionTeam, 'NA') AS Value FROM p
UNION ALL SELECT gameId, playId, 2, 'Defensive Team', coalesce(defensiveTeam, 'NA') FROM p
UNION ALL SELECT gameId, playId, 3, 'Score',
  coalesce(homeTeamAbbr, 'NA') || ' ' || coalesce(CAST(preSnapHomeScore AS VARCHAR), 'NA') || ' - ' ||
  coalesce(visitorTeamAbbr, 'NA') || ' ' || coalesce(CAST(preSnapVisitorScore AS VARCHAR), 'NA') FROM p
UNION ALL SELECT gameId, playId, 4, 'Ball Carrier', coalesce(ballCarrierDisplayName, 'NA') FROM p
UNION ALL SELECT gameId, playId, 5, 'Quarter', coalesce(CAST(quarter AS VARCHAR), 'NA') FROM p
UNION ALL SELECT gameId, playId, 6, 'Down', coalesce(CAST(down AS VARCHAR), 'NA') FROM p
UNION ALL SELECT gameId, playId, 7, 'Yards to Go', coalesce(CAST(yardsToGo AS VARCHAR), 'NA') FROM p
UNION ALL SELECT gameId, playId, 8, 'Game Clock', coalesce(regexp_replace(gameClock, '^0+', ''), 'NA') FROM p
"""

PLAY_FRAMES_SQL = """
WITH pt AS (SELECT gameId, playId, min(defensiveTeam) AS d, min(possessionTeam) AS o
            FROM plays GROUP BY gameId, playId)
SELECT t.gameId, t.playId, t.frameId, t.time, t.nflId, t.displayName,
       CASE WHEN t.playDirection = 'left' THEN 120 - t.x WHEN t.playDirection IS NOT NULL THEN t.x END AS x,
       CASE WHEN t.playDirection = 'left' THEN 160 / 3 - t.y WHEN t.playDirection IS NOT NULL THEN t.y END AS y,
       CASE WHEN t.nflId IS NULL THEN NULL WHEN t.club = pt.d THEN 'Defense'
            WHEN t.club = pt.o THEN 'Offense' ELSE 'Other' END AS role,
       CASE WHEN t.nflId IS NULL THEN 'black' WHEN t.club = pt.d THEN 'red'
            WHEN t.club = pt.o THEN 'blue' ELSE 'gray' END AS color,
       CASE WHEN t.nflId IS NOT NULL THEN t.club END AS team,
       CASE WHEN t.nflId IS NOT NULL THEN pl.position END AS position
FROM tracking t
LEFT JOIN pt ON t.gameId = pt.gameId AND t.playId = pt.playId
LEFT JOIN players pl ON t.nflId = pl.nflId
"""

FRAME_HOVER_LABELS_SQL = f"""
SELECT gameId, playId, frameId, nflId,
  'Name: ' || coalesce(displayName, 'NA') || ' <br>Role: ' || coalesce(role, 'NA') ||
  ' <br>Position: ' || coalesce(position, 'NA') || ' <br>Team: ' || coalesce(team, 'NA') ||
  ' <br>Yardline: ' || coalesce(regexp_replace(regexp_replace(CAST(round_even(CAST(CAST(x AS VARCHAR) AS DECIMAL(38, 18)), 1) AS VARCHAR),
                                 '(\\.[0-9]*?)0+$', '\\1'), '\\.$', ''), 'NA') AS label
FROM ({PLAY_FRAMES_SQL})
"""

FIELD_MARKERS_SQL = """
WITH d AS (
  SELECT gameId, playId, arg_min(playDirection, (frameId, nflId IS NULL, nflId)) AS play_direction
  FROM tracking GROUP BY gameId, playId),
p AS (SELECT DISTINCT gameId, playId, absoluteYardlineNumber, yardsToGo FROM plays),
l AS (
  SELECT p.gameId, p.playId, d.play_direction,
         CASE WHEN d.play_direction = 'right' THEN p.absoluteYardlineNumber
              WHEN d.play_direction = 'left' THEN 120 - p.absoluteYardlineNumber END AS s,
         p.yardsToGo
  FROM p LEFT JOIN d ON p.gameId = d.gameId AND p.playId = d.playId)
SELECT gameId, playId, play_direction,
       CAST(CASE WHEN s IS NOT NULL THEN least(greatest(s, 10), 110) END AS INT) AS scrimmage_line,
       CAST(CASE WHEN s + yardsToGo IS NOT NULL THEN least(greatest(s + yardsToGo, 10), 110) END AS INT)
         AS first_down_line
FROM l
"""

FIELD_MARKER_LABELS_SQL = f"""
WITH m AS ({FIELD_MARKERS_SQL}),
l AS (
  SELECT gameId, playId, 'scrimmage' AS marker, scrimmage_line AS x, 'blue' AS color FROM m
  UNION ALL SELECT gameId, playId, 'first_down', first_down_line, 'yellow' FROM m)
SELECT *, 'Yardline: ' || coalesce(CAST(x AS VARCHAR), 'NA') AS label FROM l
"""

PLAY_DESCRIPTIONS_SQL = """
SELECT k.gameId, k.playId, coalesce(d.description, 'No play description available.') AS description
FROM (SELECT DISTINCT gameId, playId FROM tracking) k
LEFT JOIN (SELECT gameId, playId, min(playDescription) AS description FROM plays GROUP BY gameId, playId) d
  ON k.gameId = d.gameId AND k.playId = d.playId
"""

PLAY_DETAILS_SQL = """
SELECT DISTINCT gameId, playId, playDescription AS "Play Description", possessionTeam AS "Offensive Team",
       defensiveTeam AS "Defensive Team", preSnapHomeScore AS "Home Score",
       preSnapVisitorScore AS "Visitor Score", quarter AS "Quarter", down AS "Down",
       yardsToGo AS "Yards to Go", gameClock AS "Game Clock", ballCarrierDisplayName AS "Ball Carrier",
       playResult AS "Yards Gained", offenseFormation AS "Offensive Formation",
       defendersInTheBox AS "Number of Defenders in the Box"
FROM plays
"""
