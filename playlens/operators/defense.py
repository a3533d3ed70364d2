"""Defensive analytics: tackle facts, defensive impact rates and box-count summaries.

EPA is expected points added by the offence, so a negative value is a win for the defence.
The defensive impact rate (DIR) of a team is the share of its tackle facts on plays where
EPA was negative.

Scale notes. The fact grain is tackles x plays x play-by-play rows of one play key, so the
rate queries never build that product: tackle rows and play-by-play rows are first counted
per play key (partial aggregation before any shuffle), and each plays row then carries the
number of facts it stands for. The box-count summaries likewise count tracking rows per play
before joining plays, so the tracking table is reduced roughly a thousandfold before its
only shuffle. Team-level groupings (a busy team may own a large share of rows) are plain
aggregations, which Spark combines map-side, so no single task receives a team's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.operators.tables import leaderboard, level_table, order_levels, series_by_group
from playlens.sources.schemas import PLAY_KEY
from playlens.sources.tables import pbp_play_keys

SEASON = 2022

# Frames and plays whose EPA, defence, box count, pass probability and distance are all
# known feed the pass-probability summaries.
_FULL_ROW = ["expectedPointsAdded", "defensiveTeam", "defendersInTheBox", "passProbability"]


def negative_epa_flag(epa: str = "expectedPointsAdded"):
    """1 when EPA is strictly below 0, 0 otherwise, null when EPA is missing."""
    return (F.col(epa) < 0).cast("int")


def season_pbp(pbp: DataFrame, season: int = SEASON) -> DataFrame:
    """Play-by-play rows of one season with the tracking tables' play key."""
    return pbp_play_keys(pbp.where(F.col("season") == season))


def tackle_facts(tackles: DataFrame, plays: DataFrame, pbp: DataFrame,
                 season: int = SEASON) -> DataFrame:
    """One row per tackles x plays x play-by-play combination sharing a play key.

    Repeated or revised rows on any side multiply, exactly as an inner join does. All three
    inputs are shuffled once on the play key and joined in the same stage.
    """
    t = tackles.select(*PLAY_KEY, "nflId", "tackle", "assist")
    p = plays.select(*PLAY_KEY, "defensiveTeam", "expectedPointsAdded")
    b = season_pbp(pbp, season).select(*PLAY_KEY, "play_type")
    return (t.join(p, PLAY_KEY).join(b, PLAY_KEY)
            .select(*PLAY_KEY, "nflId", "tackle", "assist", "defensiveTeam",
                    "expectedPointsAdded", "play_type"))


def weighted_facts(tackles: DataFrame, plays: DataFrame, pbp: DataFrame,
                   season: int = SEASON) -> DataFrame:
    """Plays rows with the number of tackle facts each stands for, per play type.

    ``facts = tackle rows of the key * play-by-play rows of the key and type``; summing it
    over a grouping equals counting the joined fact rows, without materialising them.
    """
    t = tackles.groupBy(*PLAY_KEY).agg(F.count(F.lit(1)).alias("_tackles"))
    b = (season_pbp(pbp, season).where(F.col("gameId").isNotNull() & F.col("playId").isNotNull())
         .groupBy(*PLAY_KEY, "play_type").agg(F.count(F.lit(1)).alias("_pbp")))
    p = plays.select(*PLAY_KEY, "defensiveTeam", "expectedPointsAdded")
    return (p.join(t, PLAY_KEY).join(b, PLAY_KEY)
            .select(*PLAY_KEY, "defensiveTeam", "expectedPointsAdded", "play_type",
                    (F.col("_tackles") * F.col("_pbp")).alias("facts")))


def _impact(facts: DataFrame, by: list[str]) -> DataFrame:
    rated = facts.where(F.col("expectedPointsAdded").isNotNull())
    agg = rated.groupBy(*by).agg(
        F.sum(F.when(F.col("expectedPointsAdded") < 0, F.col("facts")).otherwise(0)).alias("total_negative_epa"),
        F.sum("facts").alias("total_plays"),
    )
    return agg.withColumn("avg_DIR", F.col("total_negative_epa") / F.col("total_plays"))


def counted_plays(tackles: DataFrame, plays: DataFrame, pbp: DataFrame, season: int = SEASON) -> DataFrame:
    """Plays of the season that have a tackle record and known EPA, each once, with both teams."""
    known = plays.where(F.col("expectedPointsAdded").isNotNull())
    return (known.select(*PLAY_KEY, "defensiveTeam", "possessionTeam", "expectedPointsAdded").dropDuplicates(list(PLAY_KEY))
            .join(tackles.select(*PLAY_KEY), PLAY_KEY, "left_semi")
            .join(season_pbp(pbp, season).select(*PLAY_KEY), PLAY_KEY, "left_semi"))


def team_defensive_impact(tackles: DataFrame, plays: DataFrame, pbp: DataFrame,
                          season: int = SEASON, grain: str = "record") -> DataFrame:
    """Per defending team: negative-EPA tackle facts, all tackle facts, and their ratio.

    A play counts once per tackle record (and per matching play-by-play row), or once in all with
    ``grain="play"``; plays without tackles are absent.
    """
    if grain not in ("record", "play"):
        raise ValueError(f"grain must be record or play, not {grain!r}")
    facts = (counted_plays(tackles, plays, pbp, season).withColumn("facts", F.lit(1)) if grain == "play"
             else weighted_facts(tackles, plays, pbp, season))
    return _impact(facts, ["defensiveTeam"]).select(
        "defensiveTeam", "total_negative_epa", "total_plays", "avg_DIR")


def defensive_impact_by_play_type(tackles: DataFrame, plays: DataFrame, pbp: DataFrame,
                                  season: int = SEASON) -> DataFrame:
    """DIR per team and play type (``no_play`` and missing types left out).

    ``team_order`` numbers all teams of :func:`team_defensive_impact` alphabetically, the
    display order of the team axis.
    """
    by_type = _impact(weighted_facts(tackles, plays, pbp, season), ["defensiveTeam", "play_type"])
    # One row per team and play type, so a global window over them is tiny.
    order = F.dense_rank().over(Window.orderBy(F.asc_nulls_last("defensiveTeam")))
    return (by_type.withColumn("team_order", order)
            .where(F.col("play_type").isNotNull() & (F.col("play_type") != "no_play"))
            .select("defensiveTeam", "play_type", "total_negative_epa", "total_plays", "avg_DIR",
                    "team_order"))


def defense_leaderboard(tackles: DataFrame, plays: DataFrame, pbp: DataFrame,
                        season: int = SEASON) -> DataFrame:
    """Teams by DIR, best first (ties by team name), with their 1-based position."""
    impact = team_defensive_impact(tackles, plays, pbp, season)
    ranked = leaderboard(impact, "avg_DIR", ["defensiveTeam"], name="position")
    return ranked.select(F.col("position").cast("int").alias("position"), "defensiveTeam",
                         "total_negative_epa", "total_plays", "avg_DIR")


def impact_in_leaderboard_order(tackles: DataFrame, plays: DataFrame, pbp: DataFrame,
                                season: int = SEASON) -> DataFrame:
    """DIR per team and play type, each team with its ``place`` by overall DIR, the lowest first.

    A chart of run against pass then lists the teams as the chart of overall rates does.
    """
    places = level_table(team_defensive_impact(tackles, plays, pbp, season), "defensiveTeam", "avg_DIR")
    by_type = defensive_impact_by_play_type(tackles, plays, pbp, season).drop("team_order")
    return order_levels(by_type, "defensiveTeam", places, name="place")


def opponent_adjusted_impact(tackles: DataFrame, plays: DataFrame, pbp: DataFrame,
                             season: int = SEASON) -> DataFrame:
    """DIR per defence, every play counted once, beside what its opponents allow other defences.

    A play is expected to be negative as often as its offence's plays against all other defences are.
    ``expected_DIR`` is the mean over the defence's plays with such an expectation, and ``DIR_over_expected``
    how far its own rate on them is above it. Only pairs of teams are compared, after counting their plays.
    """
    pairs = counted_plays(tackles, plays, pbp, season).groupBy("defensiveTeam", "possessionTeam").agg(
        F.count(F.lit(1)).alias("n"), F.sum(negative_epa_flag().cast("long")).alias("negative"))
    offence = Window.partitionBy("possessionTeam")
    others = pairs.withColumns({"_n": F.sum("n").over(offence) - F.col("n"),
                                "_negative": F.sum("negative").over(offence) - F.col("negative")})
    met = F.col("_n") > 0
    plays_met = F.sum(F.when(met, F.col("n")))
    expected = F.sum(F.when(met, F.col("n") * F.col("_negative") / F.col("_n"))) / plays_met
    return others.groupBy("defensiveTeam").agg(
        F.sum("n").alias("total_plays"), F.sum("negative").alias("total_negative_epa"), (F.sum("negative") / F.sum("n")).alias("avg_DIR"),
        expected.alias("expected_DIR"), (F.sum(F.when(met, F.col("negative"))) / plays_met - expected).alias("DIR_over_expected"))


def rated_plays(plays: DataFrame, pbp: DataFrame, season: int = SEASON) -> DataFrame:
    """Plays of the season with known EPA, once each, with ``negative`` 1 where it is below 0."""
    known = plays.where(F.col("expectedPointsAdded").isNotNull())
    return (known.select(*PLAY_KEY, "defensiveTeam", negative_epa_flag().alias("negative")).distinct()
            .join(season_pbp(pbp, season).select(*PLAY_KEY), PLAY_KEY, "left_semi"))


def defender_report(tackles: DataFrame, players: DataFrame, plays: DataFrame, pbp: DataFrame,
                    season: int = SEASON) -> DataFrame:
    """Per defender: plays with a tackle record, the sums of its marks, and the share of rated
    plays on which the offence lost expected points (null without rated plays).

    A defender's repeated records of one play count once.
    """
    records = tackles.dropDuplicates([*PLAY_KEY, "nflId"])
    rated = rated_plays(plays, pbp, season).select(*PLAY_KEY, "negative")
    totals = records.join(rated, PLAY_KEY, "left").groupBy("nflId").agg(
        F.count(F.lit(1)).alias("total_plays"), F.sum("tackle").alias("tackles"),
        F.sum("assist").alias("assists"), F.sum("forcedFumble").alias("forced_fumbles"),
        F.sum("pff_missedTackle").alias("missed_tackles"), F.avg("negative").alias("avg_DIR"))
    names = players.select("nflId", "displayName", "position")
    return totals.join(names, "nflId", "left").select(
        "nflId", "displayName", "position", "total_plays", "tackles", "assists", "forced_fumbles",
        "missed_tackles", "avg_DIR")


def defense_weekly_form(tackles: DataFrame, plays: DataFrame, pbp: DataFrame, games: DataFrame,
                        season: int = SEASON) -> DataFrame:
    """Impact rate of each defence per week and over the season so far, each play counted once.

    The running totals are taken over one row per team and week.
    """
    tackled = rated_plays(plays, pbp, season).join(tackles.select(*PLAY_KEY), PLAY_KEY, "left_semi")
    weekly = (tackled.join(games.select("gameId", "week"), "gameId")
              .groupBy("defensiveTeam", "week")
              .agg(F.sum("negative").alias("total_negative_epa"), F.count(F.lit(1)).alias("total_plays")))
    so_far = Window.partitionBy("defensiveTeam").orderBy("week")
    return weekly.select(
        "defensiveTeam", "week", "total_negative_epa", "total_plays",
        (F.col("total_negative_epa") / F.col("total_plays")).alias("avg_DIR"),
        (F.sum("total_negative_epa").over(so_far) / F.sum("total_plays").over(so_far)).alias("season_DIR"))


def negative_epa_rate(plays: DataFrame) -> DataFrame:
    """Share of plays with negative EPA per box count and offensive formation.

    ``success_rate`` averages the flag over rows with known EPA; ``total_plays`` counts every
    row of the group. Groups with an unknown box count or formation (null or ``NA``) are left
    out.
    """
    rows = plays.where(F.col("defendersInTheBox").isNotNull()
                       & F.col("offenseFormation").isNotNull()
                       & (F.col("offenseFormation") != "NA"))
    return rows.groupBy("defendersInTheBox", "offenseFormation").agg(
        F.avg(negative_epa_flag()).alias("success_rate"),
        F.count(F.lit(1)).alias("total_plays"),
    )


def formation_series(plays: DataFrame) -> DataFrame:
    """One array per formation of ``(defendersInTheBox, success_rate, total_plays)``,
    ascending by box count; the arrays hold aggregated groups, a handful per formation."""
    return series_by_group(negative_epa_rate(plays), ["offenseFormation"], "defendersInTheBox",
                           ["success_rate", "total_plays"])


def working_data(tracking: DataFrame, plays: DataFrame) -> DataFrame:
    """Frame rows carrying their play's EPA, pass probability, defence and box count."""
    t = tracking.select(*PLAY_KEY, "nflId", "frameId", "dis")
    p = plays.select(*PLAY_KEY, "defensiveTeam", "defendersInTheBox", "passProbability",
                     "expectedPointsAdded")
    return t.join(p, PLAY_KEY).select(*PLAY_KEY, "nflId", "frameId", "dis", "defensiveTeam",
                                      "defendersInTheBox", "passProbability",
                                      "expectedPointsAdded")


def tracking_counts(tracking: DataFrame) -> DataFrame:
    """Tracking rows per play key: all rows, and rows with a known distance."""
    return tracking.groupBy(*PLAY_KEY).agg(F.count(F.lit(1)).alias("n_rows"),
                                           F.count("dis").alias("n_dis"))


def _complete_play(extra: list[str] | None = None):
    cond = F.lit(True)
    for c in _FULL_ROW + (extra or []):
        cond = cond & F.col(c).isNotNull()
    return cond


def player_play_means(tracking: DataFrame, plays: DataFrame) -> DataFrame:
    """Per play and entity: mean distance per frame and the play's pass probability.

    Tracking is reduced to one row per (play, entity) before the join; since every plays
    row of a key pairs with every frame row, the means over the pairs equal the mean
    distance over frames and the mean pass probability over the plays rows. The ball is one
    group per play (null ``nflId``).
    """
    ent = (tracking.where(F.col("dis").isNotNull())
           .groupBy(*PLAY_KEY, "nflId").agg(F.avg("dis").alias("avg_distance")))
    pl = (plays.where(_complete_play())
          .groupBy(*PLAY_KEY).agg(F.avg("passProbability").alias("avg_pass_prob")))
    return ent.join(pl, PLAY_KEY).select(*PLAY_KEY, "nflId", "avg_distance", "avg_pass_prob")


def box_count_report(tracking: DataFrame, plays: DataFrame) -> DataFrame:
    """Per box count: frame-weighted pass probability and EPA, plus the play-level
    negative-EPA share, in one aggregation over plays rows carrying their frame counts."""
    counts = tracking_counts(tracking)
    p = (plays.where(F.col("defendersInTheBox").isNotNull())
         .select(*PLAY_KEY, *_FULL_ROW)
         .join(counts, PLAY_KEY, "left"))
    full = _complete_play() & (F.col("n_dis") > 0)
    epa_known = F.col("expectedPointsAdded").isNotNull() & (F.col("n_rows") > 0)
    agg = p.groupBy("defendersInTheBox").agg(
        F.sum(F.when(full, F.col("passProbability") * F.col("n_dis"))).alias("_pp"),
        F.sum(F.when(full, F.col("n_dis"))).alias("_pp_n"),
        F.sum(F.when(epa_known, F.col("expectedPointsAdded") * F.col("n_rows"))).alias("_epa"),
        F.sum(F.when(epa_known, F.col("n_rows"))).alias("_epa_n"),
        F.count(F.lit(1)).alias("total_plays"),
        F.avg(negative_epa_flag()).alias("success_rate"),
    )
    return agg.select(
        "defendersInTheBox",
        (F.col("_pp") / F.col("_pp_n")).alias("avg_pass_prob"),
        (F.col("_epa") / F.col("_epa_n")).alias("avg_epa"),
        "total_plays", "success_rate",
    )


def pass_probability_by_box(tracking: DataFrame, plays: DataFrame) -> DataFrame:
    """Mean pass probability per box count over frame rows (each play weighs by its frames
    with a known distance)."""
    counts = tracking_counts(tracking).where(F.col("n_dis") > 0)
    p = plays.where(_complete_play()).select(*PLAY_KEY, "defendersInTheBox", "passProbability")
    return (p.join(counts, PLAY_KEY).groupBy("defendersInTheBox")
            .agg((F.sum(F.col("passProbability") * F.col("n_dis")) / F.sum("n_dis"))
                 .alias("avg_pass_prob")))


def epa_by_box(tracking: DataFrame, plays: DataFrame) -> DataFrame:
    """Mean EPA per box count over frame rows (each play weighs by its tracking rows)."""
    counts = tracking_counts(tracking)
    p = (plays.where(F.col("expectedPointsAdded").isNotNull()
                     & F.col("defendersInTheBox").isNotNull())
         .select(*PLAY_KEY, "defendersInTheBox", "expectedPointsAdded"))
    return (p.join(counts, PLAY_KEY).groupBy("defendersInTheBox")
            .agg((F.sum(F.col("expectedPointsAdded") * F.col("n_rows")) / F.sum("n_rows"))
                 .alias("avg_epa")))


# Reference SQL (DuckDB dialect over the raw tables as views): what the queries return.

PBP_KEYS_SQL = """
SELECT CASE WHEN TRY_CAST(trim(old_game_id) AS DOUBLE) % 1 = 0
            THEN TRY_CAST(TRY_CAST(trim(old_game_id) AS DOUBLE) AS BIGINT) END AS gameId,
       CASE WHEN play_id % 1 = 0 THEN TRY_CAST(play_id AS BIGINT) END AS playId,
       play_type
FROM pbp WHERE season = 2022
"""

TACKLE_FACTS_SQL = f"""
WITH b AS ({PBP_KEYS_SQL})
SELECT t.gameId, t.playId, t.nflId, t.tackle, t.assist, p.defensiveTeam,
       p.expectedPointsAdded, b.play_type
FROM tackles t
JOIN plays p ON t.gameId = p.gameId AND t.playId = p.playId
JOIN b ON t.gameId = b.gameId AND t.playId = b.playId
"""

TEAM_DEFENSIVE_IMPACT_SQL = f"""
WITH f AS ({TACKLE_FACTS_SQL})
SELECT defensiveTeam,
       CAST(sum(CASE WHEN expectedPointsAdded < 0 THEN 1 ELSE 0 END) AS BIGINT) AS total_negative_epa,
       CAST(count(*) AS BIGINT) AS total_plays,
       sum(CASE WHEN expectedPointsAdded < 0 THEN 1 ELSE 0 END) / count(*) AS avg_DIR
FROM f WHERE expectedPointsAdded IS NOT NULL
GROUP BY defensiveTeam
"""

DEFENSIVE_IMPACT_BY_PLAY_TYPE_SQL = f"""
WITH f AS ({TACKLE_FACTS_SQL}),
teams AS (
  SELECT defensiveTeam, CAST(row_number() OVER (ORDER BY defensiveTeam NULLS LAST) AS INT) AS team_order
  FROM (SELECT DISTINCT defensiveTeam FROM f WHERE expectedPointsAdded IS NOT NULL)
)
SELECT f.defensiveTeam, f.play_type,
       CAST(sum(CASE WHEN expectedPointsAdded < 0 THEN 1 ELSE 0 END) AS BIGINT) AS total_negative_epa,
       CAST(count(*) AS BIGINT) AS total_plays,
       sum(CASE WHEN expectedPointsAdded < 0 THEN 1 ELSE 0 END) / count(*) AS avg_DIR,
       min(teams.team_order) AS team_order
FROM f JOIN teams ON f.defensiveTeam IS NOT DISTINCT FROM teams.defensiveTeam
WHERE expectedPointsAdded IS NOT NULL AND play_type IS NOT NULL AND play_type <> 'no_play'
GROUP BY f.defensiveTeam, f.play_type
"""

DEFENSE_LEADERBOARD_SQL = f"""
WITH d AS ({TEAM_DEFENSIVE_IMPACT_SQL})
SELECT CAST(row_number() OVER (ORDER BY avg_DIR DESC NULLS LAST, defensiveTeam ASC NULLS LAST) AS INT) AS position,
       defensiveTeam, total_negative_epa, total_plays, avg_DIR
FROM d
"""

IMPACT_IN_LEADERBOARD_ORDER_SQL = f"""
WITH places AS (
  SELECT defensiveTeam, CAST(row_number() OVER (ORDER BY avg_DIR NULLS LAST, defensiveTeam NULLS LAST) AS INT) AS place
  FROM ({TEAM_DEFENSIVE_IMPACT_SQL}))
SELECT t.* EXCLUDE (team_order), places.place
FROM ({DEFENSIVE_IMPACT_BY_PLAY_TYPE_SQL}) t LEFT JOIN places ON t.defensiveTeam IS NOT DISTINCT FROM places.defensiveTeam
"""

OPPONENT_ADJUSTED_IMPACT_SQL = f"""
WITH c AS (
  SELECT DISTINCT gameId, playId, defensiveTeam, possessionTeam, CAST(expectedPointsAdded < 0 AS INT) AS negative FROM plays p
  WHERE expectedPointsAdded IS NOT NULL
    AND EXISTS (SELECT 1 FROM tackles t WHERE t.gameId = p.gameId AND t.playId = p.playId)
    AND EXISTS (SELECT 1 FROM ({PBP_KEYS_SQL}) b WHERE b.gameId = p.gameId AND b.playId = p.playId)),
e AS (SELECT c.*, (SELECT avg(o.negative) FROM c o WHERE o.possessionTeam = c.possessionTeam AND o.defensiveTeam <> c.defensiveTeam) AS expected FROM c)
SELECT defensiveTeam, count(*) AS total_plays, sum(negative) AS total_negative_epa, avg(negative) AS avg_DIR, avg(expected) AS expected_DIR,
       avg(negative) FILTER (expected IS NOT NULL) - avg(expected) AS DIR_over_expected
FROM e GROUP BY defensiveTeam
"""

_RATED_PLAYS_SQL = f"""
SELECT DISTINCT gameId, playId, defensiveTeam, CASE WHEN expectedPointsAdded < 0 THEN 1 ELSE 0 END AS negative
FROM plays p
WHERE expectedPointsAdded IS NOT NULL
  AND EXISTS (SELECT 1 FROM ({PBP_KEYS_SQL}) b WHERE b.gameId = p.gameId AND b.playId = p.playId)
"""

DEFENDER_REPORT_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM tackles), r AS ({_RATED_PLAYS_SQL})
SELECT t.nflId, min(p.displayName) AS displayName, min(p.position) AS position,
       count(*) AS total_plays, CAST(sum(tackle) AS BIGINT) AS tackles, CAST(sum(assist) AS BIGINT) AS assists,
       CAST(sum(forcedFumble) AS BIGINT) AS forced_fumbles,
       CAST(sum(pff_missedTackle) AS BIGINT) AS missed_tackles, avg(r.negative) AS avg_DIR
FROM t LEFT JOIN r ON t.gameId = r.gameId AND t.playId = r.playId LEFT JOIN players p ON t.nflId = p.nflId
GROUP BY t.nflId
"""

DEFENSE_WEEKLY_FORM_SQL = f"""
WITH r AS (
  SELECT r.*, g.week FROM ({_RATED_PLAYS_SQL}) r JOIN games g ON r.gameId = g.gameId
  WHERE EXISTS (SELECT 1 FROM tackles t WHERE t.gameId = r.gameId AND t.playId = r.playId))
SELECT w.defensiveTeam, w.week, CAST(sum(r.negative) FILTER (r.week = w.week) AS BIGINT) AS total_negative_epa,
       count(*) FILTER (r.week = w.week) AS total_plays,
       avg(r.negative) FILTER (r.week = w.week) AS avg_DIR, avg(r.negative) AS season_DIR
FROM (SELECT DISTINCT defensiveTeam, week FROM r) w
JOIN r ON r.defensiveTeam = w.defensiveTeam AND r.week <= w.week
GROUP BY w.defensiveTeam, w.week
"""

NEGATIVE_EPA_RATE_SQL = """
SELECT defendersInTheBox, offenseFormation,
       avg(CASE WHEN expectedPointsAdded IS NULL THEN NULL WHEN expectedPointsAdded < 0 THEN 1 ELSE 0 END) AS success_rate,
       CAST(count(*) AS BIGINT) AS total_plays
FROM plays
WHERE defendersInTheBox IS NOT NULL AND offenseFormation IS NOT NULL AND offenseFormation <> 'NA'
GROUP BY defendersInTheBox, offenseFormation
"""

WORKING_DATA_SQL = """
SELECT t.gameId, t.playId, t.nflId, t.frameId, t.dis, p.defensiveTeam, p.defendersInTheBox,
       p.passProbability, p.expectedPointsAdded
FROM tracking t JOIN plays p ON t.gameId = p.gameId AND t.playId = p.playId
"""

_FULL_WORKING = f"""
SELECT * FROM ({WORKING_DATA_SQL}) w
WHERE expectedPointsAdded IS NOT NULL AND defensiveTeam IS NOT NULL
  AND defendersInTheBox IS NOT NULL AND passProbability IS NOT NULL AND dis IS NOT NULL
"""

PLAYER_PLAY_MEANS_SQL = f"""
SELECT gameId, playId, nflId, avg(dis) AS avg_distance, avg(passProbability) AS avg_pass_prob
FROM ({_FULL_WORKING}) GROUP BY gameId, playId, nflId
"""

PASS_PROBABILITY_BY_BOX_SQL = f"""
SELECT defendersInTheBox, avg(passProbability) AS avg_pass_prob
FROM ({_FULL_WORKING}) GROUP BY defendersInTheBox
"""

EPA_BY_BOX_SQL = f"""
SELECT defendersInTheBox, avg(expectedPointsAdded) AS avg_epa
FROM ({WORKING_DATA_SQL}) w
WHERE expectedPointsAdded IS NOT NULL AND defendersInTheBox IS NOT NULL
GROUP BY defendersInTheBox
"""

BOX_COUNT_REPORT_SQL = f"""
WITH a AS ({PASS_PROBABILITY_BY_BOX_SQL}),
     e AS ({EPA_BY_BOX_SQL}),
     r AS (
       SELECT defendersInTheBox, CAST(count(*) AS BIGINT) AS total_plays,
              avg(CASE WHEN expectedPointsAdded IS NULL THEN NULL WHEN expectedPointsAdded < 0 THEN 1 ELSE 0 END) AS success_rate
       FROM plays WHERE defendersInTheBox IS NOT NULL GROUP BY defendersInTheBox),
     k AS (SELECT defendersInTheBox FROM a UNION SELECT defendersInTheBox FROM e
           UNION SELECT defendersInTheBox FROM r)
SELECT k.defendersInTheBox, a.avg_pass_prob, e.avg_epa, r.total_plays, r.success_rate
FROM k LEFT JOIN a USING (defendersInTheBox) LEFT JOIN e USING (defendersInTheBox)
       LEFT JOIN r USING (defendersInTheBox)
"""
