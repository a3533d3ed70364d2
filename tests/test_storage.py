"""Tables stored as folders, shards with reordered headers, and stored models of changed rows."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlens.functions.columns import percent
from playlens.sources.tables import pbp_play_keys, read_csv_shards
from tests.rows import table


def test_shards_are_stacked_by_name(spark, scratch):
    for i, text in enumerate(["x,y\n1, DEN \n", "y,x\nKC,2\n"]):
        with open(f"{scratch}/tracking_week_{i}.csv", "w") as f:
            f.write(text)
    assert {(r.x, r.y) for r in read_csv_shards(spark, scratch).collect()} == {(1, "DEN"), (2, "KC")}


def test_one_job_reads_the_headers_of_all_shards(spark, scratch):
    texts = [f"a,b\n{i},x\n" if i % 2 else f"b,a\ny,{i}\n" for i in range(24)]
    for i, text in enumerate([*texts, ""]):
        with open(f"{scratch}/tracking_week_{i} 50%.csv", "w") as f:
            f.write(text)
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])

    def jobs_of(contains: str) -> int:
        spark.sparkContext.setJobGroup(contains, contains)
        rows = read_csv_shards(spark, scratch, contains, schema)
        count = len(spark.sparkContext.statusTracker().getJobIdsForGroup(contains))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert {(r.a, r.b) for r in rows.collect()} == {(i, "x" if i % 2 else "y") for i in range(24) if f"tracking_week_{i} ".startswith(contains)}
        return count

    assert jobs_of("tracking_week_") <= jobs_of("tracking_week_1")


def test_percentages_keep_ties(spark):
    assert spark.range(1).select(percent(F.lit(23), F.lit(160))).first()[0] == 14.38


def test_only_numbers_become_keys(spark):
    rows = table(spark, "pbp", [{"old_game_id": t, "play_id": 1.0} for t in ("2022090800", " 2022090800 ", "\t2022090800\r\n", "2022090800d", "NA")])
    assert [r.gameId for r in pbp_play_keys(rows).collect()] == [2022090800] * 3 + [None, None]
