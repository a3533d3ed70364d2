"""Scans and sinks for the raw and curated tables.

Raw tables are read with declared schemas. Filters and projections written after a read
are pushed into the Parquet scan by Catalyst, so callers select columns and rows freely.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlens.functions.columns import whole_number
from playlens.sources.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table stored as ``<folder>/<name>.parquet``, under its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def load_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in names}


def tables_version(spark: SparkSession, folder: str, names: Iterable[str]) -> str:
    """A text that changes when a file of these tables is added, removed or rewritten."""
    files = [spark.read.format("binaryFile").load(table_path(folder, name)).select("path", "modificationTime", "length")
             for name in names]
    every = reduce(DataFrame.unionAll, files)
    return str(every.agg(F.sum(F.xxhash64(*every.columns).cast("decimal(20,0)"))).first()[0])


def _blank_to_null(df: DataFrame) -> DataFrame:
    """Text cells are trimmed, and those then empty or ``NA`` become null; NaN doubles become null."""
    exprs: list[Column] = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            t = F.trim(c)
            c = F.when((t == "") | (t == "NA"), F.lit(None).cast("string")).otherwise(t)
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.nanvl(c, F.lit(None).cast(field.dataType))
        exprs.append(c.alias(field.name))
    return df.select(*exprs)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A headed CSV file or folder; empty and ``NA`` cells are missing.

    With a schema the header must name its columns in the same order (a mismatch raises
    instead of silently binding by position); without one, types are inferred.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("nullValue", "NA")
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", True)
    return _blank_to_null(reader.csv(path))


def read_csv_shards(
    spark: SparkSession, folder: str, contains: str = "tracking_week_",
    schema: T.StructType | None = None,
) -> DataFrame:
    """All CSV files of a folder whose name contains ``contains``, stacked by column name.

    A shard is one file, or a folder of part files as Spark writes it. One job finds the first line of every
    file, however many there are. Files with the same header are then read in one scan, and the scans are
    stacked by name; a column that a file lacks is null. With a schema, the result has its columns and types
    (a column outside it raises); without one, types are inferred. Only file names and headers pass through the driver.
    """
    lines = spark.read.text(f"{folder.rstrip('/')}/*{contains}*").select(
        "value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("place"))
    # A file begins in the block at 0, and the rows of a block are numbered in their order.
    firsts = lines.where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "place").alias("header"))
    shards: dict[str, list[str]] = {}
    for row in firsts.orderBy("file_path").collect():
        shards.setdefault(row.header, []).append(unquote(row.file_path))
    reader = (spark.read.option("header", True).option("escape", '"').option("nullValue", "NA")
              .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True))
    scans = []
    # A schema stays set on the reader, so all headers are parsed before.
    for paths, names in [(paths, reader.csv(paths[0]).columns) for paths in shards.values()]:
        typed = (reader.option("inferSchema", True) if schema is None
                 else reader.schema(T.StructType([schema[n] for n in names])))
        scans.append(typed.csv(paths))
    if schema is not None:
        scans.insert(0, spark.createDataFrame([], schema))
    return _blank_to_null(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scans))


def pbp_play_keys(pbp: DataFrame) -> DataFrame:
    """Adds the tracking tables' play key to play-by-play rows.

    ``gameId`` is ``old_game_id`` read as a decimal number (white space ignored) and then as
    a whole number; ``playId`` is ``play_id`` as a whole number. Text that is not a number,
    ``NA``, null or a fraction gives null.
    """
    text = F.regexp_replace("old_game_id", r"^\s+|\s+$", "")
    # A cast alone would also read texts such as "2022090800d".
    game = F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), text.try_cast("double"))
    return pbp.select(
        whole_number(game).alias("gameId"),
        whole_number(F.col("play_id")).alias("playId"),
        *[F.col(c) for c in pbp.columns],
    )


def load_pbp_seasons(spark: SparkSession, folder: str, seasons: Iterable[int] = (2022,)) -> DataFrame:
    """Play-by-play rows of chosen seasons with numeric play keys.

    The season filter is pushed into the scan (and prunes folders when the table is stored
    partitioned by season); every delivered row is kept, revised ones included.
    """
    wanted = sorted({int(s) for s in seasons})
    pbp = read_table(spark, folder, "pbp").where(F.col("season").isin(wanted))
    return pbp_play_keys(pbp)


def new_run_folder(folder: str) -> str:
    """A fresh ``run=<time>-<id>`` folder below ``folder`` for one run's output."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{folder.rstrip('/')}/run={stamp}-{uuid.uuid4().hex[:8]}"


def publish_run(spark: SparkSession, folder: str, run: str) -> None:
    """Makes ``run`` the current set of ``folder``; call it once all of the run's tables are written.

    Each call adds one small file to ``<folder>/published``. It appears as a whole or not at all, so
    readers find either the earlier set or the new one, complete.
    """
    entry = spark.createDataFrame([(run, time.time_ns())], "run string, published bigint")
    entry.coalesce(1).write.mode("append").parquet(f"{folder.rstrip('/')}/published")


def current_run(spark: SparkSession, folder: str) -> str:
    """The folder of the run published last."""
    runs = spark.read.schema("run string, published bigint").parquet(f"{folder.rstrip('/')}/published")
    return runs.agg(F.max_by("run", "published")).first()[0]


def superseded_runs(spark: SparkSession, folder: str, spare_hours: float = 24.0) -> DataFrame:
    """Runs of ``folder`` that a later one replaced over ``spare_hours`` ago: ``(run, replaced_at)``.

    The current run is never among them, nor one that a reader who began within that time may still be
    reading. The library deletes no earlier output: give this list to whatever cleans the storage, and it
    stops growing with the number of runs.
    """
    runs = spark.read.schema("run string, published bigint").parquet(f"{folder.rstrip('/')}/published")
    # One row for each run, so ordering them in one task is cheap.
    replaced = F.lead("published").over(Window.orderBy("published", "run"))
    old = runs.select("run", replaced.alias("_replaced")).where(F.col("_replaced") < time.time_ns() - int(spare_hours * 3600e9))
    return old.select("run", F.timestamp_micros(F.floor(F.col("_replaced") / 1000)).alias("replaced_at"))


#: Tasks that write rows of one partition value, and so its files in one write.
FILES_PER_VALUE = 4


def dealt_by(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``df`` dealt for a write partitioned by ``cols``: few files for each value, and no value in one task alone."""
    return df.repartition(*cols, F.pmod(F.xxhash64(*df.columns), F.lit(FILES_PER_VALUE)))


def write_tables(
    tables: Mapping[str, DataFrame], folder: str,
    partition_by: Mapping[str, Iterable[str]] | None = None,
) -> dict[str, str]:
    """Writes each table to ``<folder>/<name>`` and returns the paths.

    ``folder`` should be new for each run (see :func:`new_run_folder`): a rerun writes a
    complete new set that supersedes the earlier one, and nothing earlier is deleted.
    """
    out: dict[str, str] = {}
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}"
        writer = df.write.mode("errorifexists")
        cols = list((partition_by or {}).get(name, ()))
        if cols:
            writer = writer.partitionBy(*cols)
        writer.parquet(path)
        out[name] = path
    return out


def read_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Reads tables written by :func:`write_tables`, with their stored types."""
    return {name: spark.read.parquet(f"{folder.rstrip('/')}/{name}") for name in names}
