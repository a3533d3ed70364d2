"""Passenger-survey analytics: cleaning, segments, histograms, counts, shares and levels.

Reshaping to long form (one row per column and value) is done with ``inline`` inside the
scan stage, and the counts that follow aggregate partially before the shuffle, so the
18-fold row expansion never crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.columns import fixed_width_bin, percent
from playlens.operators.tables import drop_incomplete, first_n, sentinel_to_null, value_range

LABEL = "satisfaction"
ALL = "All"

# Ratings where 0 means "not answered".
ZERO_AS_MISSING = ("inflight_wifi_service", "ease_of_online_booking", "food_and_drink",
                   "online_boarding", "seat_comfort", "inflight_entertainment",
                   "on_board_service", "leg_room_service", "baggage_handling",
                   "checkin_service", "inflight_service", "cleanliness")
# All fourteen ratings in table order; 0 stays a value in the two not listed above.
RATINGS = ("inflight_wifi_service", "departure_arrival_time_convenient",
           "ease_of_online_booking", "gate_location", "food_and_drink", "online_boarding",
           "seat_comfort", "inflight_entertainment", "on_board_service", "leg_room_service",
           "baggage_handling", "checkin_service", "inflight_service", "cleanliness")
CATEGORIES = ("gender", "customer_type", "type_of_travel", "travel_class")
DELAYS = ("departure_delay_in_minutes", "arrival_delay_in_minutes")
NUMERIC = ("age", "flight_distance", *RATINGS, *DELAYS)
FEATURES = NUMERIC
# Histogram columns and their bin widths.
BIN_WIDTHS = (("age", 5), ("flight_distance", 100), ("departure_delay_in_minutes", 10),
              ("arrival_delay_in_minutes", 10))


def clean_survey(survey: DataFrame, limit: int | None = None, keep_row: bool = False,
                 row: str = "file_row") -> DataFrame:
    """Raw returns to the analysis table.

    Zero in the twelve zero-as-missing ratings becomes null, returns missing any of them are
    dropped, then the first ``limit`` returns by file position are kept (a top-k, not a
    sort; ``None`` keeps all). Repeated respondents stay separate rows.
    """
    df = drop_incomplete(sentinel_to_null(survey, ZERO_AS_MISSING, 0), ZERO_AS_MISSING)
    df = first_n(df, [row], limit)
    return df if keep_row else df.drop(row)


def survey_segment(clean: DataFrame, label: str = ALL, age_min: int | None = None,
                   age_max: int | None = None) -> DataFrame:
    """Rows of one label (``All`` keeps every row) within an inclusive age range.

    Missing bounds default to the least and greatest age, so only rows with an age pass.
    """
    cond = F.col("age").isNotNull()
    if label != ALL:
        cond = cond & (F.col(LABEL) == F.lit(label))
    if age_min is not None:
        cond = cond & (F.col("age") >= age_min)
    if age_max is not None:
        cond = cond & (F.col("age") <= age_max)
    return clean.where(cond)


def _long(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (LABEL,)) -> DataFrame:
    """``(column_name, value)`` rows, the value as text, via an in-stage ``inline``."""
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in cols])
    return df.select(*keep, F.inline(items))


def survey_histograms(clean: DataFrame, label: str = ALL,
                      age_range: tuple[int, int] | None = None) -> DataFrame:
    """Counts per right-closed fixed-width bin and label for age, distance and delays."""
    lo, hi = age_range if age_range else (None, None)
    seg = clean if (label == ALL and age_range is None) else survey_segment(clean, label, lo, hi)
    items = []
    for name, width in BIN_WIDTHS:
        index, text = fixed_width_bin(name, width)
        items.append(F.struct(F.lit(name).alias("column_name"), index.alias("bin_index"),
                              text.alias("bin_label")))
    long = seg.select(LABEL, F.inline(F.array(*items)))
    return (long.groupBy("column_name", "bin_index", "bin_label", LABEL)
            .agg(F.count(F.lit(1)).alias("Count"))
            .select("column_name", "bin_index", "bin_label", LABEL, "Count"))


def binned_counts(df: DataFrame, col: str, width: int, label: str = LABEL) -> DataFrame:
    """``Count`` per bin of one column and label."""
    index, text = fixed_width_bin(col, width)
    return (df.select(index.alias("bin_index"), text.alias("bin_label"), label)
            .groupBy("bin_index", "bin_label", label).agg(F.count(F.lit(1)).alias("Count")))


def category_counts(df: DataFrame, cols: Sequence[str], label: str = LABEL) -> DataFrame:
    """``Count`` per ``(column_name, value, label)``; null values and labels are groups."""
    return (_long(df, cols, [label]).groupBy("column_name", "value", label)
            .agg(F.count(F.lit(1)).alias("Count")))


def survey_category_counts(clean: DataFrame) -> DataFrame:
    return category_counts(clean, [*CATEGORIES, *RATINGS]).select(
        "column_name", "value", LABEL, "Count")


def label_shares(df: DataFrame, cols: Sequence[str], label: str = LABEL) -> DataFrame:
    """Counts per value and label with each label's percentage of the value's rows.

    The percentage window runs over aggregated counts (values x labels), not over returns.
    """
    counts = category_counts(df, cols, label)
    total = F.sum("Count").over(Window.partitionBy("column_name", "value"))
    return counts.withColumn("Percentage", percent(F.col("Count"), total))


SHARE_COLUMNS = (*ZERO_AS_MISSING, "customer_type", "type_of_travel", "travel_class", "gender")


def survey_label_shares(clean: DataFrame, label: str = ALL,
                        age_range: tuple[int, int] | None = None) -> DataFrame:
    lo, hi = age_range if age_range else (None, None)
    seg = clean if (label == ALL and age_range is None) else survey_segment(clean, label, lo, hi)
    return label_shares(seg, SHARE_COLUMNS).select("column_name", "value", LABEL, "Count",
                                                    "Percentage")


def survey_value_ranges(clean: DataFrame) -> DataFrame:
    return value_range(clean, NUMERIC)


def survey_category_levels(clean: DataFrame) -> DataFrame:
    """Sorted distinct non-null values of each categorical column, numbered 1.. (binary order)."""
    vals = _long(clean, [*CATEGORIES, LABEL], []).where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return vals.withColumn("level", F.row_number().over(w).cast("int"))


def survey_pair_projection(clean: DataFrame, x: str = "age", y: str = "flight_distance",
                           row: str = "file_row", label: str = LABEL) -> DataFrame:
    """The row key, two chosen columns and the label; a column chosen twice appears once."""
    cols: list[str] = []
    for c in (row, x, y, label):
        if c not in cols:
            cols.append(c)
    return clean.select(*cols)


def model_frame(clean: DataFrame, label: str = LABEL, row: str = "file_row",
                exclude: Sequence[str] = ("id", *CATEGORIES)) -> DataFrame:
    """The classifier's input: numeric features, the label and the row key, complete rows."""
    kept = [c for c in clean.columns if c not in set(exclude)]
    return clean.select(*kept).na.drop(how="any")


def survey_model_frame(survey: DataFrame) -> DataFrame:
    return model_frame(clean_survey(survey, limit=None, keep_row=True)).select(
        "file_row", *FEATURES, LABEL)


def _clean_sql(limit: int | None, keep_row: bool) -> str:
    cond = " AND ".join(f"{c} IS NOT NULL AND {c} <> 0" for c in ZERO_AS_MISSING)
    cols = ", ".join(["file_row", "id", "gender", "customer_type", "age", "type_of_travel",
                      "travel_class", "flight_distance", *RATINGS, *DELAYS, LABEL])
    inner = f"SELECT {cols} FROM survey WHERE {cond}"
    if limit is not None:
        inner += f" ORDER BY file_row LIMIT {limit}"
    if keep_row:
        return inner
    return f"SELECT * EXCLUDE (file_row) FROM ({inner})"


# Reference SQL (DuckDB dialect over the raw tables as views).

CLEAN_SURVEY_SQL = _clean_sql(10000, keep_row=False)
CLEAN_SURVEY_ALL_SQL = _clean_sql(None, keep_row=True)

SURVEY_SEGMENT_SQL = f"SELECT * FROM ({CLEAN_SURVEY_ALL_SQL}) WHERE age IS NOT NULL"

SURVEY_PAIR_PROJECTION_SQL = f"SELECT file_row, age, flight_distance, satisfaction FROM ({CLEAN_SURVEY_ALL_SQL})"

SURVEY_MODEL_FRAME_SQL = f"""
SELECT file_row, {", ".join(FEATURES)}, satisfaction FROM ({CLEAN_SURVEY_ALL_SQL})
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in ("file_row", *FEATURES, LABEL))}
"""

SURVEY_HISTOGRAMS_SQL = " UNION ALL ".join(
    f"""SELECT column_name, bin_index, CAST(bin_index * {w} AS VARCHAR) || '-' || CAST((bin_index + 1) * {w} - 1 AS VARCHAR) AS bin_label,
           satisfaction, count(*) AS Count
    FROM (SELECT '{c}' AS column_name,
                 CASE WHEN {c} >= 0 THEN CAST(greatest(ceil({c} / {w}) - 1, 0) AS INT) END AS bin_index,
                 satisfaction FROM ({CLEAN_SURVEY_ALL_SQL}))
    GROUP BY column_name, bin_index, satisfaction"""
    for c, w in BIN_WIDTHS)

SURVEY_CATEGORY_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, satisfaction, count(*) AS Count "
    f"FROM ({CLEAN_SURVEY_ALL_SQL}) GROUP BY 2, 3" for c in (*CATEGORIES, *RATINGS))

_SHARE_COUNTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, satisfaction, count(*) AS Count "
    f"FROM ({CLEAN_SURVEY_ALL_SQL}) GROUP BY 2, 3" for c in SHARE_COLUMNS)

SURVEY_LABEL_SHARES_SQL = f"""
SELECT column_name, value, satisfaction, Count,
       round_even(100.0 * Count / sum(Count) OVER (PARTITION BY column_name, value), 2) AS Percentage
FROM ({_SHARE_COUNTS})
"""

SURVEY_VALUE_RANGES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(min({c}) AS DOUBLE) AS min_value, "
    f"CAST(max({c}) AS DOUBLE) AS max_value FROM ({CLEAN_SURVEY_ALL_SQL})" for c in NUMERIC)

SURVEY_CATEGORY_LEVELS_SQL = f"""
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) AS INT) AS level
FROM ({" UNION ".join(f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM ({CLEAN_SURVEY_ALL_SQL}) WHERE {c} IS NOT NULL" for c in (*CATEGORIES, LABEL))})
"""
