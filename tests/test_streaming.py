"""Incremental jobs: files arriving over several runs (late frames, repeats, restarts) end
in the same result as the batch query over all rows, with nothing counted twice."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from playlens.operators import  tracking
from playlens.sources.schemas import SCHEMAS
from playlens.streaming.ingest import decode_batch, ingest_tracking_weeks, rejected_shards, shard_lines
from tests.rows import frame, table

ARROW = {"LongType": pa.int64(), "IntegerType": pa.int32(), "StringType": pa.string(),
         "DoubleType": pa.float64(), "TimestampNTZType": pa.timestamp("us")}


def write_rows(path, name, rows):
    schema = pa.schema([(f.name, ARROW[type(f.dataType).__name__]) for f in SCHEMAS[name].fields])
    cols = {f.name: [r.get(f.name) for r in rows] for f in SCHEMAS[name].fields}
    pq.write_table(pa.table(cols, schema=schema), path)


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_shard_ingest_matches_by_name_and_rejects_bad_headers(spark, scratch):
    src, out = f"{scratch}/shards", f"{scratch}/out"
    os.makedirs(src)
    names = [f.name for f in SCHEMAS["tracking"].fields]
    # A made-up player name with a quote and a comma, to exercise CSV quoting.
    rows = [frame(nfl=7, frame_id=1, displayName='Jo "Quick", Jr'), frame(nfl=None, frame_id=2, s=None)]

    def line(values):
        out_vals = []
        for v in values:
            if v is None:
                out_vals.append("NA")
            else:
                text = str(v)
                out_vals.append('"' + text.replace('"', '""') + '"' if ("," in text or '"' in text) else text)
        return ",".join(out_vals)

    def write(path, cols, data):
        with open(path, "w") as fh:
            fh.write(",".join(cols) + "\n")
            for r in data:
                fh.write(line([r.get(c) for c in cols]) + "\n")

    write(f"{src}/tracking_week_1.csv", names, rows)
    ingest_tracking_weeks(spark, shard_lines(spark, src), out)
    write(f"{src}/tracking_week_2.csv", list(reversed(names)), rows[:1])
    write(f"{src}/tracking_week_3.csv", names[:-1] + ["extra"], rows[:1])   # renamed column
    got = ingest_tracking_weeks(spark, shard_lines(spark, src), out)
    got = ingest_tracking_weeks(spark, shard_lines(spark, src), out)   # restart: no new rows
    assert got.count() == 3
    back = sorted((r.frameId, r.displayName, r.s, r.nflId) for r in got.collect())
    assert back == [(1, 'Jo "Quick", Jr', 1.0, 7), (1, 'Jo "Quick", Jr', 1.0, 7), (2, "football", None, None)]
    bad = [r.file for r in rejected_shards(spark, out).collect()]
    assert len(bad) == 1 and bad[0].endswith("tracking_week_3.csv")
    assert got.schema == SCHEMAS["tracking"] or [f.dataType for f in got.schema.fields] == \
        [f.dataType for f in SCHEMAS["tracking"].fields]


def test_ingest_changes_no_text_but_empty_and_na(spark):
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.IntegerType())])
    lines = ["name,n", "NA,NA", ",", " NA , NA ", "  , 3 ", " x,4"]
    batch = spark.createDataFrame([("file", line) for line in lines], "file string, line string")
    rows, _ = decode_batch(batch, schema)
    assert {(r.name, r.n) for r in rows.collect()} == {(None, None), (" NA ", None), ("  ", 3), (" x", 4)}


def test_shard_lines_are_parsed_once_and_where_they_are(spark, capsys):
    """A parse for each field, or a shuffle of all lines, would make large shards take hours."""
    names = [f.name for f in SCHEMAS["tracking"].fields]
    batch = spark.createDataFrame([("file", ",".join(names)), ("file", ",".join(["1"] * len(names)))], "file string, line string")
    decode_batch(batch)[0].explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" not in plan and "Exchange hashpartitioning" not in plan
    assert plan.count("from_csv(") == 1
