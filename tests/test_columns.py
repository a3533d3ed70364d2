"""Scalar rules on small hand-made rows, including nulls and boundary values."""


import pytest
from pyspark.sql import functions as F

from playlens.functions import columns as C
from playlens.operators import tables as ops


def one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_fixed_width_bin_is_right_closed(spark):
    df = one_col(spark, [0, 5, 6, 10, -1, None], "int")
    idx, label = C.fixed_width_bin("v", 5)
    got = [(r.i, r.l) for r in df.select(idx.alias("i"), label.alias("l")).collect()]
    assert got == [(0, "0-4"), (0, "0-4"), (1, "5-9"), (1, "5-9"), (None, None), (None, None)]


def test_clock_display_and_seconds(spark):
    df = one_col(spark, ["7:52", "07:52", "10:00", "0:45", None, "bad"], "string")
    got = [(r.d, r.s) for r in df.select(C.clock_display("v").alias("d"),
                                          C.clock_seconds("v").alias("s")).collect()]
    assert got == [("7:52", 472), ("7:52", 472), ("10:00", 600), (":45", 45), (None, None),
                   ("bad", None)]


def test_clamp_keeps_null(spark):
    df = one_col(spark, [5, 50, 120, None], "int")
    assert [r[0] for r in df.select(C.clamp("v", 10, 110)).collect()] == [10, 50, 110, None]


def test_whole_number(spark):
    df = one_col(spark, [56.0, 56.5, None, float("nan"), float("inf")], "double")
    assert [r[0] for r in df.select(C.whole_number("v")).collect()] == [56, None, None, None, None]


def test_percent_half_even(spark):
    df = one_col(spark, [1 / 3, 2 / 3, 0.00125], "double")
    assert [r[0] for r in df.select(C.percent("v", F.lit(1))).collect()] == [33.33, 66.67, 0.12]


def test_plain_number_and_labels(spark):
    df = one_col(spark, [35.0, 35.24, 71.35, None], "double")
    got = [r[0] for r in df.select(C.plain_number("v", 1)).collect()]
    assert got == ["35", "35.2", "71.4", None]
    row = spark.createDataFrame([("a", None)], "n string, r string").select(
        C.row_label([("Name", F.col("n")), ("Role", F.col("r"))])).first()[0]
    assert row == "Name: a <br>Role: NA"


def test_score_line_and_matchup(spark):
    df = spark.createDataFrame([("AAA", 7, "BBB", 3), (None, 7, "BBB", None)],
                               "h string, hs int, v string, vs int")
    got = [r[0] for r in df.select(C.score_line("h", "hs", "v", "vs")).collect()]
    assert got == ["AAA 7 - BBB 3", "NA 7 - BBB NA"]
    m = df.select(C.matchup_label("h", "v").alias("m")).first().m
    assert m == "AAA vs BBB"
    assert df.select(C.matchup_teams(F.lit(m))).first()[0] == ["AAA", "BBB"]


def test_normalize_names_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`A b/c-d` int, `x` int")
    assert ops.normalize_names(df).columns == ["A_b_c_d", "x"]
    with pytest.raises(ValueError):
        ops.normalize_names(spark.createDataFrame([(1, 2)], "`a b` int, `a-b` int"))


def test_row_positions_match_plain_window(spark):
    from pyspark.sql import Window
    rows = [(g % 3 if g % 7 else None, (g * 37) % 101, g) for g in range(500)]
    # one hot group holding most rows
    rows += [(9, (g * 13) % 97, 1000 + g) for g in range(2000)]
    df = spark.createDataFrame(rows, "g int, v int, k int").repartition(7)
    got = ops.row_positions(df, ["g"], [F.col("v").desc(), F.col("k").asc()], "p", partitions=16)
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("k").asc())
    want = df.withColumn("p", F.row_number().over(w))
    assert sorted(map(tuple, got.select("k", "p").collect())) == \
        sorted(map(tuple, want.select("k", "p").collect()))


def test_value_range_and_levels(spark):
    df = spark.createDataFrame([(1, "b"), (3, "a"), (None, "B"), (2, None)], "n int, s string")
    r = {x.column_name: (x.min_value, x.max_value) for x in ops.value_range(df, ["n"]).collect()}
    assert r == {"n": (1.0, 3.0)}
    lv = [(x.s, x.level) for x in ops.distinct_values(df, "s").orderBy("level").collect()]
    assert lv == [("B", 1), ("a", 2), ("b", 3)]
