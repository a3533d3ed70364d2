"""Shared pieces of the text operators: stored intermediate tables, row keys, hot-key spreading."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.session import shared_dir


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder name below the session's shared checkpoint folder.

    Only a session on one machine (``local[...]``) that names no such folder gets a temporary
    one; on a cluster the setting is required.
    """
    local = spark.sparkContext.master.startswith("local[") or spark.sparkContext.master == "local"
    if local and not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="playlens-", dir="/tmp"))
    return shared_dir(spark, "text", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later steps then see the same rows however often they run, also after a lost executor.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: A join side of up to so many rows of a few numbers each is broadcast; a larger one is joined by key.
BROADCAST_ROWS = 1_000_000


def small_side(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcast if it is small by count; it should be stored or cheap to count."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def spread_aggregate(df: DataFrame, keys: Sequence[str], spread: Column, aggregates: dict[str, tuple[str, str]],
                     salts: int = 64) -> DataFrame:
    """Adds group aggregates to every row, without bringing a whole group into one task.

    ``aggregates`` maps a new column to ``(function, column)`` with a function that can be
    applied to its own partial results: ``min``, ``max`` or ``sum``. Rows are dealt by their
    keys and a salt made from ``spread``; each (keys, salt) part is aggregated, the few parts
    of a key are combined, and the result is joined back on keys and salt. Keys match as null-safe.
    """
    fn = {"min": F.min, "max": F.max, "sum": F.sum}
    salt = F.pmod(F.xxhash64(spread), F.lit(salts)).cast("int")
    rows = df.withColumn("_salt", salt)
    parts = rows.groupBy(*keys, "_salt").agg(*[fn[f](c).alias(n) for n, (f, c) in aggregates.items()])
    whole = parts.groupBy(*keys).agg(F.collect_list("_salt").alias("_salts"),
                                     *[fn[f](n).alias(n) for n, (f, _) in aggregates.items()])
    back = whole.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                        F.explode("_salts").alias("_s"), *aggregates)
    on = [rows[k].eqNullSafe(back[f"_k{i}"]) for i, k in enumerate(keys)] + [rows["_salt"] == back["_s"]]
    return rows.join(back, on).select(*df.columns, *aggregates)
