"""Ingest of weekly tracking shards (CSV) into a curated, game-partitioned Parquet table.

Shards may order their columns differently, so a shard's header decides which field is
which. The stream reads shard lines as text with their file path; inside each micro-batch
the header line of every new file is found, checked against the declared columns, and
joined to that file's data lines (one small row per file). Fields are then
picked by name and cast to the declared types: no type guessing.

A shard whose header lacks, renames or adds a column is not loaded; its path is recorded in
``rejected``. Each micro-batch is written to its own ``(gameId, batch_id)`` partitions with
dynamic overwrite, so a batch replayed after a stop replaces its own output: every delivered
row lands exactly once. Late rows and exact repeats are kept as delivered.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlens.operators.tables import checkpointed
from playlens.sources.schemas import TRACKING
from playlens.sources.tables import dealt_by
from playlens.streaming.common import run_available

def _fields_schema(width: int) -> str:
    return ", ".join(f"f{i} STRING" for i in range(width))


def shard_lines(spark: SparkSession, folder: str, pattern: str = "*.csv",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the CSV shards arriving in ``folder`` (searched recursively), with paths."""
    reader = (spark.readStream.format("text").option("pathGlobFilter", pattern)
              .option("recursiveFileLookup", True))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(folder)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))


def _typed(text, dtype: T.DataType):
    """A cell under its declared type; empty and ``NA`` are missing, in texts only if there is nothing else."""
    if isinstance(dtype, T.StringType):
        return F.when(~text.isin("", "NA"), text)
    trimmed = F.trim(text)
    cast = F.when(~trimmed.isin("", "NA"), trimmed).cast(dtype)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        cast = F.nanvl(cast, F.lit(None).cast(dtype))
    return cast


def decode_batch(batch: DataFrame, schema: T.StructType = TRACKING) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejected)`` of one micro-batch of shard lines.

    A header line is recognised by its cells (quotes stripped), which name declared columns;
    only data lines are parsed, once per line. Files whose
    header is not exactly the declared set of names, or that have none, go to ``rejected``.
    """
    names = [f.name for f in schema.fields]
    known = F.array(*[F.lit(n) for n in names])
    unquoted = F.replace(F.col("line"), F.lit('"'), F.lit(""))
    # A header names at least two declared columns; a data line would need two cells that
    # spell column names. Whether the header is exactly right is checked below.
    name = f" *(?:{'|'.join(map(re.escape, names))}) *"
    is_header = F.concat(F.lit(","), unquoted).rlike(rf"(?s),{name},(?:.*,)?{name}(?:,|\z)")
    lines = batch.where(F.trim("line") != "")
    headers = lines.groupBy("file").agg(F.collect_list(F.when(is_header, F.col("line"))).alias("headers"))
    line = F.get("headers", F.lit(0))
    cells = F.transform(F.split(F.replace(line, F.lit('"'), F.lit("")), ","), F.trim)
    headers = headers.select("file", F.size("headers").alias("n"), line.alias("header_line"), cells.alias("header"))
    valid = ((F.col("n") == 1) & (F.size("header") == len(names)) & (F.size(F.array_distinct("header")) == len(names))
             & (F.size(F.array_except("header", known)) == 0))
    places = [(F.array_position("header", n) - 1).cast("int").alias(f"at{i}") for i, n in enumerate(names)]
    headers = checkpointed(headers.select("file", "header_line", *places, F.coalesce(valid, F.lit(False)).alias("valid")))
    # Rejected: a wrong header, or no header line at all.
    rejected = headers.where(~F.col("valid")).select("file")
    # One row for each file, so the data lines stay where they are.
    data = lines.join(F.broadcast(headers.where("valid")), "file").where(F.col("line") != F.col("header_line"))
    # Most lines have no quotes and need no parser.
    parsed = F.array(F.from_csv("line", _fields_schema(len(names)), {"escape": '"'}))
    quoted = F.get(F.transform(parsed, lambda r: F.array(*[r[f"f{i}"] for i in range(len(names))])), F.lit(0))
    fields = F.when(F.contains(F.col("line"), F.lit('"')), quoted).otherwise(F.split("line", ","))
    rows = data.withColumn("fields", fields).select(*[
        _typed(F.get("fields", F.col(f"at{i}")), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])
    return rows, rejected


def ingest_tracking_weeks(spark: SparkSession, lines: DataFrame, out_dir: str,
                          schema: T.StructType = TRACKING,
                          partition_by: Sequence[str] = ("gameId",)) -> DataFrame:
    """Appends every valid shard's rows to ``<out_dir>/table`` and returns that table."""
    table, rejected_path = f"{out_dir}/table", f"{out_dir}/rejected"

    def write(batch: DataFrame, batch_id: int) -> None:
        rows, rejected = decode_batch(batch, schema)
        (dealt_by(rows, partition_by).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by, "batch_id").parquet(table))
        (rejected.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(rejected_path))

    query = (lines.writeStream.foreachBatch(write)
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True).queryName("ingest_tracking_weeks").start())
    run_available(query)
    names = [f.name for f in schema.fields]
    stored = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(stored).parquet(table).select(*names)


def rejected_shards(spark: SparkSession, out_dir: str) -> DataFrame:
    """Paths of shards that were not loaded because of their header."""
    return (spark.read.schema("file string, batch_id bigint").parquet(f"{out_dir}/rejected")
            .select("file").distinct())
