"""The precomputed explorer index against direct counts over the raw tables."""

import glob

import pytest
from pyspark.sql import functions as F

from playlens import jobs
from playlens.plans import explorer
from playlens.sources.tables import read_table
from tests.rows import frame, table


def test_explorer_index_agrees_with_raw_tables(spark, data_root):
    folder = f"{data_root}/odd"
    index = jobs.play_explorer_extract(spark, folder)
    rows = {(r.gameId, r.playId): r for r in index.collect()}
    plays = read_table(spark, folder, "plays").select("gameId", "playId").distinct()
    tracking = read_table(spark, folder, "tracking")
    tracked = {(r.gameId, r.playId): r["n"] for r in
               tracking.groupBy("gameId", "playId").agg(F.count(F.lit(1)).alias("n")).collect()}
    keys = {(r.gameId, r.playId) for r in plays.collect()} | set(tracked)
    assert set(rows) == keys
    for key, row in rows.items():
        assert row.frame_rows == tracked.get(key, 0)
        if row.card is not None:
            assert [c.metric_order for c in row.card] == list(range(1, 9))
    markers = {(r.gameId, r.playId): r.scrimmage_line for r in jobs.field_markers(spark, folder).collect()}
    for key, line in markers.items():
        assert rows[key].scrimmage_line == line


def test_small_tables_are_written_by_several_tasks(spark, data_root):
    names = ("tracking", "plays", "players", "games")
    tables = explorer.explorer_tables({name: read_table(spark, f"{data_root}/sf0.001", name) for name in names})
    # Spark joins small partitions unless their number is given, and one task would then write a file for every game.
    for name in ("markers", "metrics", "details", "descriptions"):
        assert "REPARTITION_BY_NUM" in tables[name]._jdf.queryExecution().toString()


def test_lookup_reads_only_the_games_asked_for(spark, scratch):
    games = table(spark, "games", [
        {"gameId": g, "week": 1, "homeTeamAbbr": "AAA", "visitorTeamAbbr": "BBB" if g != 3 else "CCC", "season": 2022} for g in (1, 2, 3, 4)])
    plays = table(spark, "plays", [
        {"gameId": g, "playId": p, "defensiveTeam": "AAA", "possessionTeam": "BBB", "quarter": p} for g in (1, 2, 3, 4) for p in (1, 2)])
    tracking = table(spark, "tracking", [frame(game=g, play=p, nfl=n, frame_id=f) for g in (1, 2, 3) for p in (1, 2) for n in (7, None) for f in (1, 1)])
    tables = {"games": games, "plays": plays, "tracking": tracking, "players": table(spark, "players", [])}
    explorer.play_explorer_extract(spark, tables, scratch)
    # A made-up broken file: whoever reads game 3 fails.
    folder = glob.glob(f"{scratch}/run=*/frames/gameId=3")[0]
    with open(f"{folder}/part-broken.parquet", "wb") as broken:
        broken.write(b"not a table")

    def ask(*requests):
        asked = spark.createDataFrame(list(requests), "week int, matchup string, defensiveTeam string, quarter int, playId bigint")
        return explorer.look_up(spark, scratch, asked)

    found = ask((1, "AAA vs BBB", "AAA", None, 2), (1, "AAA vs BBB", "AAA", 2, 2), (1, "AAA vs BBB", "AAA", 2, 1), (2, "AAA vs BBB", "AAA", 1, 1))
    assert "dynamicpruning" in found._jdf.queryExecution().executedPlan().toString()
    # Games 1 and 2 share the matchup, game 4 has no tracking; repeated frames stay repeated.
    assert sorted((r.gameId, r.playId, r.nflId or 0) for r in found.collect()) == [(g, 2, n) for g in (1, 2) for n in (0, 0, 7, 7)]
    assert ask().count() == 0
    with pytest.raises(Exception, match="part-broken"):
        ask((1, "AAA vs CCC", "AAA", None, 1)).collect()
