"""Readers and writers by round trip through fresh scratch folders."""

import os

import pytest

from playlens.operators.tables import drop_index_column, normalize_names
from playlens.sources import SCHEMAS, read_csv, read_csv_shards, read_tables, write_tables
from playlens.sources import tables
from playlens.sources.tables import FILES_PER_VALUE, current_run, dealt_by, new_run_folder, publish_run, superseded_runs
from tests.rows import frame, table


def test_read_csv_nulls_and_names(spark, scratch):
    path = f"{scratch}/train.csv"
    # Made-up survey export with an unnamed index column and raw headers.
    with open(path, "w") as fh:
        fh.write(',id,Gender,On-board service,Departure/Arrival time convenient,Arrival Delay in Minutes\n')
        fh.write('0,11,Female,3,0,NA\n1,12,"",0,4,5.0\n')
    df = drop_index_column(normalize_names(read_csv(spark, path)))
    assert df.columns == ["id", "Gender", "On_board_service", "Departure_Arrival_time_convenient",
                          "Arrival_Delay_in_Minutes"]
    rows = [tuple(r) for r in df.orderBy("id").collect()]
    assert rows == [(11, "Female", 3, 0, None), (12, None, 0, 4, 5.0)]


def test_read_csv_shards_stacks_matching_files(spark, scratch):
    names = [f.name for f in SCHEMAS["games"].fields]
    for week, gid in ((1, 2022090800), (2, 2022091500)):
        with open(f"{scratch}/tracking_week_{week}.csv", "w") as fh:
            fh.write(",".join(names) + "\n")
            fh.write(f"{gid},2022,{week},09/08/2022,20:20:00,AAA,BBB,NA,3\n")
    with open(f"{scratch}/other.csv", "w") as fh:
        fh.write(",".join(names) + "\n1,2022,1,x,y,C,D,1,1\n")
    df = read_csv_shards(spark, scratch, "tracking_week_", SCHEMAS["games"])
    assert sorted(r.gameId for r in df.collect()) == [2022090800, 2022091500]
    assert df.where("homeFinalScore IS NULL").count() == 2


def test_shards_match_a_schema_by_name(spark, scratch):
    names = [f.name for f in SCHEMAS["games"].fields]
    with open(f"{scratch}/tracking_week_9.csv", "w") as fh:
        fh.write(",".join(reversed(names)) + "\n3, 1,B,A,x,y,9,2022,77\n")
    row = read_csv_shards(spark, scratch, "tracking_week_", SCHEMAS["games"]).first()
    assert (row.gameId, row.week, row.homeTeamAbbr, row.homeFinalScore, row.visitorFinalScore) == (77, 9, "A", 1, 3)
    with open(f"{scratch}/tracking_week_10.csv", "w") as fh:
        fh.write("gameId,unknown\n1,2\n")
    with pytest.raises(KeyError):
        read_csv_shards(spark, scratch, "tracking_week_", SCHEMAS["games"])


def test_readers_find_the_last_published_run(spark, scratch):
    first, stopped, last = (new_run_folder(scratch) for _ in range(3))
    publish_run(spark, scratch, first)
    write_tables({"games": spark.range(1)}, stopped)  # never published, as if the run had stopped
    assert current_run(spark, scratch) == first
    publish_run(spark, scratch, last)
    assert current_run(spark, scratch) == last


def test_replaced_runs_are_listed_after_a_while(spark, scratch, monkeypatch):
    runs = [new_run_folder(scratch) for _ in range(3)]
    hour = 3600 * 10**9
    for run, at in zip(runs, (1, 2, 30)):
        monkeypatch.setattr(tables.time, "time_ns", lambda at=at: at * hour)
        publish_run(spark, scratch, run)
    # The first was replaced after 2 hours, the second after 30; the third is the current one.
    for now, old in ((31, runs[:1]), (53, runs[:1]), (55, runs[:2]), (999, runs[:2])):
        monkeypatch.setattr(tables.time, "time_ns", lambda now=now: now * hour)
        assert [r.run for r in superseded_runs(spark, scratch).orderBy("replaced_at").collect()] == old


def test_write_and_read_tables_round_trip(spark, scratch):
    t = table(spark, "tracking", [frame(nfl=1), frame(nfl=None, frame_id=2)])
    run = new_run_folder(scratch)
    paths = write_tables({"tracking": t}, run, partition_by={"tracking": ["playId"]})
    assert os.path.isdir(paths["tracking"])
    back = read_tables(spark, run, ["tracking"])["tracking"]
    assert back.count() == 2 and set(back.columns) == set(t.columns)
    assert new_run_folder(scratch) != run


def test_partitioned_writes_make_few_files_for_each_value(spark, scratch):
    rows = spark.range(0, 1000, 1, 16).selectExpr("id", "id % 5 AS game")
    paths = write_tables({"rows": dealt_by(rows, ["game"])}, new_run_folder(scratch), {"rows": ["game"]})
    back = spark.read.parquet(paths["rows"])
    assert back.count() == 1000 and len(back.inputFiles()) <= 5 * FILES_PER_VALUE
