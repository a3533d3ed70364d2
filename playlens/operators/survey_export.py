"""Raw CSV files of the survey tool, kept as text lines, into the survey's analysis table.

Files order their columns as they like, so each file's own header line says which cell is
which. Headers are joined to their files' lines; each header is repeated over a few salts, so
that a file holding a large share of all lines is still spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.columns import fixed_width_bin
from playlens.operators.survey import BIN_WIDTHS, CATEGORIES, CLEAN_SURVEY_ALL_SQL, FEATURES, LABEL, ZERO_AS_MISSING
from playlens.operators.tables import drop_incomplete, sentinel_to_null

# Columns of the analysis table in the survey tool's wording (with ``_`` for spaces and signs).
EXPORT_COLUMNS = (
    "id", "Gender", "Customer_Type", "Age", "Type_of_Travel", "Class", "Flight_Distance",
    "Inflight_wifi_service", "Departure_Arrival_time_convenient", "Ease_of_Online_booking",
    "Gate_location", "Food_and_drink", "Online_boarding", "Seat_comfort",
    "Inflight_entertainment", "On_board_service", "Leg_room_service", "Baggage_handling",
    "Checkin_service", "Inflight_service", "Cleanliness", "Departure_Delay_in_Minutes",
    "Arrival_Delay_in_Minutes", "satisfaction")
# The survey table names this column differently; the others differ in case only.
SURVEY_NAMES = {"Class": "travel_class"}
FILE_SALTS = 16


def survey_name(column: str) -> str:
    return SURVEY_NAMES.get(column, column.lower())


def column_type(column: str) -> str:
    name = survey_name(column)
    if name in (*CATEGORIES, LABEL):
        return "string"
    return {"id": "bigint", "arrival_delay_in_minutes": "double"}.get(name, "int")


def _cells(line: str) -> Column:
    """Cells of a line without the white space and double quotes around them."""
    return F.transform(F.split(line, ","), lambda c: F.regexp_replace(c, r'^[\s"]+|[\s"]+$', ""))


def _cell(column: str) -> Column:
    text = F.get("cells", F.array_position("names", column).cast("int") - 1)
    return text.try_cast(column_type(column)).alias(column)


def clean_survey_export(lines: DataFrame) -> DataFrame:
    """Every return that answers the twelve ratings in which 0 means "not answered".

    ``lines`` holds ``file_id``, ``line_number`` (1 for a file's header) and ``line``. Empty and
    ``NA`` cells are null, as is a number that can't be read and a column that a file lacks; columns
    outside :data:`EXPORT_COLUMNS`, such as the unnamed index, are left out.
    """
    names = F.transform(_cells("line"), lambda c: F.regexp_replace(c, "[ /-]", "_"))
    headers = (lines.where(F.col("line_number") == 1)
               .select("file_id", names.alias("names"),
                       F.explode(F.sequence(F.lit(0), F.lit(FILE_SALTS - 1))).alias("_salt")))
    returns = (lines.where(F.col("line_number") > 1)
               .select("file_id", (F.col("line_number") % FILE_SALTS).alias("_salt"),
                       F.transform(_cells("line"), lambda c: F.when(~c.isin("", "NA"), c)).alias("cells")))
    table = returns.join(headers, ["file_id", "_salt"]).select(*[_cell(c) for c in EXPORT_COLUMNS])
    ratings = [c for c in EXPORT_COLUMNS if survey_name(c) in ZERO_AS_MISSING]
    return drop_incomplete(sentinel_to_null(table, ratings, 0), ratings)


def with_survey_names(clean: DataFrame) -> DataFrame:
    """The cleaned export under the survey table's column names."""
    return clean.select(*[F.col(c).alias(survey_name(c)) for c in EXPORT_COLUMNS])


def export_drift(survey: DataFrame, export: DataFrame) -> DataFrame:
    """How often each value occurs among the surveyed and the newly exported returns, column by column.

    Both tables are cleaned, under the survey's names. Ages, distances and delays are compared in left-closed bins. ``level``
    numbers a column's values in the survey's order, so that new ones stand out by having none. Each return is
    read once, and only counts of values are shuffled.
    """
    widths = dict(BIN_WIDTHS)

    def item(name: str) -> Column:
        place, text = F.lit(None).cast("double"), F.col(name).cast("string")
        if name in widths:
            place, text = fixed_width_bin(name, widths[name], closed="left")
        elif name in FEATURES:
            place = F.col(name)
        return F.struct(F.lit(name).alias("column_name"), text.alias("value"), place.cast("double").alias("place"))

    columns = [*FEATURES, *CATEGORIES, LABEL]
    counts = [side.select(F.inline(F.array(*[item(c) for c in columns]))).groupBy("column_name", "value", "place").agg(
        *[F.count(F.lit(1)).alias(n) if n == name else F.lit(0).cast("long").alias(n) for n in ("survey_count", "export_count")])
        for side, name in ((survey, "survey_count"), (export, "export_count"))]
    both = counts[0].unionByName(counts[1]).groupBy("column_name", "value", "place").agg(
        F.sum("survey_count").alias("survey_count"), F.sum("export_count").alias("export_count"))
    column = Window.partitionBy("column_name")
    leveled = F.col("value").isNotNull() & (F.col("survey_count") > 0)
    level = F.row_number().over(column.orderBy(F.desc(leveled), "place", "value"))
    shares = [(F.col(f"{side}_count") / F.nullif(F.sum(f"{side}_count").over(column), F.lit(0))).alias(f"{side}_share") for side in ("survey", "export")]
    return both.select("column_name", "value", F.when(leveled, level).alias("level"), "survey_count", "export_count", *shares)


def scorable(clean: DataFrame) -> DataFrame:
    """Returns under the survey table's names that have every feature of the classifier."""
    return drop_incomplete(with_survey_names(clean), FEATURES)


def _cell_sql(column: str) -> str:
    text = f"nullif(nullif(cells[list_position(names, '{column}')], ''), 'NA')"
    value = f"TRY_CAST({text} AS {column_type(column).replace('string', 'varchar')})"
    return f"nullif({value}, 0)" if survey_name(column) in ZERO_AS_MISSING else value


# Reference SQL (DuckDB dialect over the lines as a view).
CLEAN_SURVEY_EXPORT_SQL = f"""
WITH c AS (
  SELECT file_id, line_number, list_transform(string_split(line, ','), lambda c: trim(c, ' "')) AS cells
  FROM survey_export),
h AS (
  SELECT file_id, list_transform(cells, lambda c: regexp_replace(c, '[ /-]', '_', 'g')) AS names
  FROM c WHERE line_number = 1),
t AS (
  SELECT {", ".join(f"{_cell_sql(c)} AS {c}" for c in EXPORT_COLUMNS)}
  FROM c JOIN h USING (file_id) WHERE line_number > 1)
SELECT * FROM t WHERE {" AND ".join(f"{c} IS NOT NULL" for c in EXPORT_COLUMNS if survey_name(c) in ZERO_AS_MISSING)}
"""


def _values_sql(column: str) -> str:
    """A column's values as number and text, in left-closed bins where it has a width."""
    width = dict(BIN_WIDTHS).get(column)
    if width:
        low = f"CAST({width} * floor({column} / {width}) AS INT)"
        return f"SELECT '{column}' AS column_name, {low} AS place, {low} || '-' || ({low} + {width - 1}) AS value"
    return f"SELECT '{column}' AS column_name, {column if column in FEATURES else 'NULL'} AS place, CAST({column} AS VARCHAR) AS value"


_SIDES = {"survey": CLEAN_SURVEY_ALL_SQL,
          "export": f"SELECT {', '.join(f'{c} AS {survey_name(c)}' for c in EXPORT_COLUMNS)} FROM ({CLEAN_SURVEY_EXPORT_SQL})"}
_COUNTS = {side: " UNION ALL ".join(f"{_values_sql(c)}, count(*) AS n FROM {side}_rows GROUP BY ALL" for c in (*FEATURES, *CATEGORIES, LABEL))
           for side in _SIDES}

EXPORT_DRIFT_SQL = f"""
WITH survey_rows AS ({_SIDES["survey"]}), export_rows AS ({_SIDES["export"]}),
s AS (SELECT *, CASE WHEN value IS NOT NULL THEN row_number() OVER (PARTITION BY column_name ORDER BY place NULLS LAST, value NULLS LAST) END AS level
      FROM ({_COUNTS["survey"]})),
e AS ({_COUNTS["export"]})
SELECT coalesce(s.column_name, e.column_name) AS column_name, coalesce(s.value, e.value) AS value, CAST(s.level AS INT) AS level,
       coalesce(s.n, 0) AS survey_count, coalesce(e.n, 0) AS export_count, coalesce(s.n, 0) / (SELECT nullif(count(*), 0) FROM survey_rows) AS survey_share,
       coalesce(e.n, 0) / (SELECT nullif(count(*), 0) FROM export_rows) AS export_share
FROM s FULL JOIN e ON s.column_name = e.column_name AND s.value IS NOT DISTINCT FROM e.value
"""
