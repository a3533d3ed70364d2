"""Generic table operators: name cleaning, sentinels, keys, lookups, levels, orderings.

Ordering is explicit everywhere: Spark tables have no row order, so operators that number
rows take the columns that define the order and end it on a unique key.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def normalize_names(df: DataFrame) -> DataFrame:
    """Turns each space, ``/`` and ``-`` in a column name into ``_``; case is kept.

    Raises when two columns would end up with the same name.
    """
    names = [re.sub(r"[ /-]", "_", c) for c in df.columns]
    seen: set[str] = set()
    for name in names:
        if name in seen:
            raise ValueError(f"column names collide after cleaning: {name!r}")
        seen.add(name)
    return df.toDF(*names)


def sentinel_to_null(df: DataFrame, cols: Iterable[str], sentinel: object = 0) -> DataFrame:
    """A cell equal to ``sentinel`` in any listed column becomes null."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit(sentinel)) for c in cols})


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drops rows with a null in any listed column (any column when none are listed)."""
    return df.na.drop(how="any", subset=list(cols) if cols else None)


def drop_index_column(df: DataFrame, name: str = "_c0") -> DataFrame:
    """Removes the unnamed leading index column of a CSV export, when present."""
    return df.drop(name) if name in df.columns else df


def restrict_to_keys(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key appears in ``keys``; never multiplies rows (left semi join)."""
    return df.join(keys.select(*on), on=list(on), how="left_semi")


def distinct_values(df: DataFrame, col: str, by: Sequence[str] = (),
                    descending: bool = False) -> DataFrame:
    """Distinct non-null values of ``col`` (per ``by``), numbered 1.. in sorted order.

    The window runs over already de-duplicated values, whose count per group is bounded by
    the column's domain, never over fact rows.
    """
    vals = df.where(F.col(col).isNotNull()).select(*by, col).distinct()
    order = F.col(col).desc() if descending else F.col(col).asc()
    w = Window.partitionBy(*by).orderBy(order) if by else Window.orderBy(order)
    return vals.withColumn("level", F.row_number().over(w))


def value_range(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Least and greatest non-null value of each column, as doubles, one row per column.

    One pass with partial aggregation; the single aggregated row is unpivoted.
    """
    aggs = []
    for c in cols:
        aggs += [F.min(c).cast("double").alias(f"min__{c}"), F.max(c).cast("double").alias(f"max__{c}")]
    one = df.agg(*aggs)
    rows = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"min__{c}").alias("min_value"),
                 F.col(f"max__{c}").alias("max_value"))
        for c in cols
    ]))
    return one.select(rows)


def series_by_group(df: DataFrame, by: Sequence[str], order: str, cols: Sequence[str],
                    name: str = "series") -> DataFrame:
    """One ordered array of ``(order, *cols)`` structs per group of already aggregated rows."""
    item = F.struct(F.col(order), *[F.col(c) for c in cols])
    return df.groupBy(*by).agg(F.sort_array(F.collect_list(item)).alias(name))


def level_table(df: DataFrame, col: str, by: str | None = None, descending: bool = False) -> DataFrame:
    """The distinct values of ``col``, numbered 1.. as ``level``: by value, or by their greatest ``by``.

    Missing values come last. Meant for categories, whose distinct values fit one task.
    """
    metric = F.max(by) if by else F.first(col)
    values = df.groupBy(col).agg(metric.alias("_metric"))
    order = F.desc_nulls_last("_metric") if descending else F.asc_nulls_last("_metric")
    return values.select(col, F.row_number().over(Window.orderBy(order, F.asc_nulls_last(col))).alias("level"))


def order_levels(df: DataFrame, col: str, like: DataFrame | None = None, name: str = "level") -> DataFrame:
    """Adds the number of each row's ``col`` in a shared order of its values.

    ``like`` is a :func:`level_table`, also of another result, so that several results list their categories
    alike; without it, values are numbered by themselves. Equal values have equal numbers, and those
    absent from ``like`` null.
    """
    levels = level_table(df, col) if like is None else like
    levels = levels.select(F.col(col).alias("_value"), F.col("level").alias("_level"))
    return df.join(levels, F.col(col).eqNullSafe(F.col("_value")), "left").select(*df.columns, F.col("_level").alias(name))


def leaderboard(df: DataFrame, metric: str, keys: Sequence[str], name: str = "position") -> DataFrame:
    """Numbers aggregated rows 1.. by ``metric`` descending, then ``keys`` ascending, nulls last."""
    w = Window.orderBy(F.desc_nulls_last(metric), *[F.asc_nulls_last(k) for k in keys])
    return df.select(F.row_number().over(w).alias(name), *df.columns)


def first_n(df: DataFrame, order_by: Sequence[str], n: int | None = None) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (all rows when ``n`` is None); a top-k, not a sort."""
    if n is None:
        return df
    return df.orderBy(*order_by).limit(n)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back (lineage cut).

    The rows are cached while the checkpoint is written, so the plan runs once rather than
    once for the action and again for the checkpoint files; the cache is released after.
    """
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def row_positions(df: DataFrame, by: Sequence[str], order: Sequence[Column],
                  name: str = "position", partitions: int | None = None) -> DataFrame:
    """Adds a 1-based ``row_number`` within groups ``by`` following ``order``.

    A plain window sends each group to one task, so one hot group (a class holding half the
    rows, a busy game) becomes a straggler. Here the rows are range-partitioned on
    ``(by, order)``, which splits a large group across many tasks; each task numbers its
    slice, a small table of per-(group, partition) counts (at most groups + partitions rows)
    supplies the offset of every slice, and a join adds it back. The numbered rows are
    checkpointed to the shared checkpoint folder so both uses read identical row numbers,
    even after a lost executor. ``order`` should end on a unique key.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    sort_exprs = [F.col(c).asc_nulls_first() for c in by] + list(order)
    staged = (df.repartitionByRange(n, *sort_exprs)
                .sortWithinPartitions(*sort_exprs)
                .withColumn("_seq", F.monotonically_increasing_id()))
    staged = checkpointed(staged.withColumn("_slice", F.shiftrightunsigned("_seq", 33)))
    slices = (staged.groupBy(*by, "_slice")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first")))
    before = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    s = slices.select(*[F.col(c).alias(f"_b{i}") for i, c in enumerate(by)],
                      F.col("_slice").alias("_sl"), "_first", "_before")
    cond = [staged[c].eqNullSafe(s[f"_b{i}"]) for i, c in enumerate(by)] + [staged["_slice"] == s["_sl"]]
    joined = staged.join(s, on=cond, how="inner")
    position = (F.col("_seq") - F.col("_first") + F.col("_before") + 1)
    return joined.select(*[staged[c] for c in df.columns], position.alias(name))
