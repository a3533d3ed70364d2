"""Precomputed play explorer: everything the explorer shows, for every play, stored by game.

The explorer opens one play at a time. Instead of scanning all tracking per click, this
plan writes five tables partitioned by ``gameId`` (replay frames with hover text, field
markers, play-card metrics, play details and descriptions) and one with the keys that users choose
plays by. A lookup then reads the folders of the games asked for and nothing else.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import plays as pv
from playlens.operators.tables import checkpointed
from playlens.sources.schemas import PLAY_KEY
from playlens.sources.tables import current_run, dealt_by, new_run_folder, publish_run, write_tables

EXPLORER_TABLES = ("frames", "markers", "metrics", "details", "descriptions")

#: The stored replay frames; the types of partition columns aren't stored with them.
FRAMES = """gameId bigint, playId bigint, frameId int, time timestamp_ntz, nflId bigint, displayName string, x double, y double,
    role string, color string, team string, position string, label string"""

#: A request for up to so many plays reads their games alone; a larger one is joined to all frames.
LOOKUP_PLAYS = 200_000


def explorer_tables(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    tracking, plays, players, games = (tables[n] for n in ("tracking", "plays", "players", "games"))
    frames = dealt_by(pv.play_frames(tracking, plays, players), ["gameId"]).sortWithinPartitions(*PLAY_KEY, "frameId")
    few_rows = {
        "markers": pv.field_markers(plays, tracking),
        "metrics": pv.play_metrics(plays, games),
        "details": pv.play_details(plays),
        "descriptions": pv.play_descriptions(tracking, plays),
    }
    # These have few bytes but a file for each game, so a fixed number of tasks writes them: by bytes, one would write all.
    tasks = int(tracking.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Labels are made last, as they are longer than the rest of a row and would be shuffled and sorted with it.
    return {"frames": frames.withColumn("label", pv.hover_label())} | {n: t.repartition(tasks, "gameId") for n, t in few_rows.items()}


def play_explorer_extract(spark: SparkSession, tables: Mapping[str, DataFrame],
                          out_dir: str) -> DataFrame:
    """Writes the explorer tables to a new run folder under ``out_dir``, makes it the current one for
    :func:`look_up`, and returns one index row per play:
    description, direction and field lines, frame range and row count of the replay, and the
    eight play-card rows as an ordered array."""
    parts = explorer_tables(tables)
    run = new_run_folder(out_dir)
    paths = write_tables(parts, run, partition_by={n: ["gameId"] for n in EXPLORER_TABLES})
    write_tables({"keys": pv.plays_with_matchup(tables["plays"], tables["games"])}, run)
    publish_run(spark, out_dir, run)
    # Partition values are read back with their stored types, not inferred ones.
    read = {n: spark.read.schema(parts[n].schema).parquet(paths[n]) for n in EXPLORER_TABLES}
    replay = read["frames"].groupBy(*PLAY_KEY).agg(
        F.min("frameId").alias("first_frame"), F.max("frameId").alias("last_frame"),
        F.count(F.lit(1)).alias("frame_rows"))
    card = read["metrics"].groupBy(*PLAY_KEY).agg(F.sort_array(F.collect_list(
        F.struct("metric_order", "Metric", "Value"))).alias("card"))
    markers = read["markers"].select(*PLAY_KEY, "play_direction", "scrimmage_line",
                                     "first_down_line").distinct()
    plays_keys = read["metrics"].select(*PLAY_KEY).distinct()
    keys = plays_keys.unionByName(read["descriptions"].select(*PLAY_KEY)).distinct()
    return (keys.join(read["descriptions"], PLAY_KEY, "left")
            .join(markers, PLAY_KEY, "left")
            .join(replay, PLAY_KEY, "left")
            .join(card, PLAY_KEY, "left")
            .select(*PLAY_KEY, "description", "play_direction", "scrimmage_line",
                    "first_down_line", "first_frame", "last_frame",
                    F.coalesce("frame_rows", F.lit(0)).alias("frame_rows"), "card"))


def look_up(spark: SparkSession, out_dir: str, requests: DataFrame) -> DataFrame:
    """The replay frames of the plays that ``requests`` name, from the tables published last under ``out_dir``.

    See :func:`playlens.operators.plays.requested_plays` for the requests. The games found prune the frames' folders
    while the query runs (dynamic partition pruning). A play that several requests find is returned once.
    """
    run = current_run(spark, out_dir)
    found = checkpointed(pv.requested_plays(requests, spark.read.parquet(f"{run}/keys")))
    # Pruning takes a small side that is broadcast, and one that the planner sees filtered.
    found = found.where(F.col("playId").isNotNull() & (F.col("playId") >= 0))
    if found.count() <= LOOKUP_PLAYS:
        found = F.broadcast(found)
    frames = spark.read.schema(FRAMES).parquet(f"{run}/frames")
    return frames.join(found, PLAY_KEY).select("week", "matchup", *[c for c in frames.columns if c != "label"])
