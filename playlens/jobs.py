"""Ready-to-run jobs: each reads the raw tables of a folder and returns one result.

Every function takes ``(spark, folder)``, where ``folder`` holds the raw tables as
``<name>.parquet``, and returns a lazy DataFrame (model fitting and streaming jobs run their
Spark work before returning). These are the entry points a scheduler or notebook calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens import sources
from playlens.operators import defense, feed_checks, plays, pursuit, smoothing, survey, survey_export, tracking
from playlens.plans import explorer, prepare
from playlens.session import fingerprint, shared_dir
from playlens.sources.tables import new_run_folder, read_table, read_tables, write_tables
from playlens.streaming import jobs as streams
from playlens.streaming.common import table_stream


#: The clean survey job keeps the first so many complete returns.
CLEAN_SURVEY_ROWS = 10_000


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


# Defence ----------------------------------------------------------------------------------

def tackle_facts(spark: SparkSession, folder: str) -> DataFrame:
    return defense.tackle_facts(*_t(spark, folder, "tackles", "plays", "pbp"))


def team_defensive_impact(spark: SparkSession, folder: str) -> DataFrame:
    return defense.team_defensive_impact(*_t(spark, folder, "tackles", "plays", "pbp"))


def defensive_impact_by_play_type(spark: SparkSession, folder: str) -> DataFrame:
    return defense.defensive_impact_by_play_type(*_t(spark, folder, "tackles", "plays", "pbp"))


def opponent_adjusted_impact(spark: SparkSession, folder: str) -> DataFrame:
    return defense.opponent_adjusted_impact(*_t(spark, folder, "tackles", "plays", "pbp"))


def impact_in_leaderboard_order(spark: SparkSession, folder: str) -> DataFrame:
    return defense.impact_in_leaderboard_order(*_t(spark, folder, "tackles", "plays", "pbp"))


def defense_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return defense.defense_leaderboard(*_t(spark, folder, "tackles", "plays", "pbp"))


def negative_epa_rate(spark: SparkSession, folder: str) -> DataFrame:
    return defense.negative_epa_rate(*_t(spark, folder, "plays"))


def formation_series(spark: SparkSession, folder: str) -> DataFrame:
    return defense.formation_series(*_t(spark, folder, "plays"))


def working_data(spark: SparkSession, folder: str) -> DataFrame:
    return defense.working_data(*_t(spark, folder, "tracking", "plays"))


def player_play_means(spark: SparkSession, folder: str) -> DataFrame:
    return defense.player_play_means(*_t(spark, folder, "tracking", "plays"))


def pass_probability_by_box(spark: SparkSession, folder: str) -> DataFrame:
    return defense.pass_probability_by_box(*_t(spark, folder, "tracking", "plays"))


def epa_by_box(spark: SparkSession, folder: str) -> DataFrame:
    return defense.epa_by_box(*_t(spark, folder, "tracking", "plays"))


def box_count_report(spark: SparkSession, folder: str) -> DataFrame:
    return defense.box_count_report(*_t(spark, folder, "tracking", "plays"))


def defender_report(spark: SparkSession, folder: str) -> DataFrame:
    return defense.defender_report(*_t(spark, folder, "tackles", "players", "plays", "pbp"))


def defense_weekly_form(spark: SparkSession, folder: str) -> DataFrame:
    return defense.defense_weekly_form(*_t(spark, folder, "tackles", "plays", "pbp", "games"))


# Tracking ---------------------------------------------------------------------------------

def load_pbp_seasons(spark: SparkSession, folder: str) -> DataFrame:
    return sources.load_pbp_seasons(spark, folder, (2022,))


def normalize_tracking(spark: SparkSession, folder: str) -> DataFrame:
    return tracking.normalize_tracking(*_t(spark, folder, "tracking"))


def player_momentum(spark: SparkSession, folder: str) -> DataFrame:
    return tracking.player_momentum(*_t(spark, folder, "tracking", "players"))


def run_play_keys(spark: SparkSession, folder: str) -> DataFrame:
    return tracking.run_play_keys(*_t(spark, folder, "pbp"))


def rb_carrier_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return tracking.rb_carrier_cohort(*_t(spark, folder, "plays", "players", "pbp"))


def cohort_frame_events(spark: SparkSession, folder: str) -> DataFrame:
    trk, plays, players, pbp = _t(spark, folder, "tracking", "plays", "players", "pbp")
    return tracking.cohort_frame_events(trk, tracking.rb_carrier_cohort(plays, players, pbp))


def frame_events(spark: SparkSession, folder: str) -> DataFrame:
    return tracking.frame_events(*_t(spark, folder, "tracking"))


def snap_frames(spark: SparkSession, folder: str) -> DataFrame:
    return tracking.start_frames(*_t(spark, folder, "tracking"))


def end_frames(spark: SparkSession, folder: str) -> DataFrame:
    return tracking.end_frames(*_t(spark, folder, "tracking"))


def play_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return tracking.play_bounds(*_t(spark, folder, "tracking"))


def tracking_in_play(spark: SparkSession, folder: str) -> DataFrame:
    return tracking.tracking_in_play(*_t(spark, folder, "tracking"))


def _curated_dir(spark: SparkSession, folder: str) -> str:
    return shared_dir(spark, "curated", "running_back_runs", fingerprint(folder))


def prepare_tracking(spark: SparkSession, folder: str) -> DataFrame:
    names = ("games", "plays", "players", "tackles", "tracking", "pbp")
    tables = dict(zip(names, _t(spark, folder, *names)))
    return prepare.prepare_tracking(spark, tables, _curated_dir(spark, folder))


def publish_curated_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Prepares and publishes the curated tables, then counts what a reader of them finds."""
    prepare_tracking(spark, folder)
    return prepare.table_report(prepare.current_tables(spark, _curated_dir(spark, folder)))


def audit_tracking(spark: SparkSession, folder: str) -> DataFrame:
    """Names each play's problems, and writes tracking with the rows of unusable plays in a folder of their own."""
    tracking, known = _t(spark, folder, "tracking", "plays")
    run = new_run_folder(shared_dir(spark, "curated", "audited_tracking", fingerprint(folder)))
    write_tables({"problems": feed_checks.audit_tracking(tracking, known)}, run)
    problems = read_tables(spark, run, ["problems"])["problems"]
    write_tables({"tracking": feed_checks.sorted_out(tracking, problems)}, run, {"tracking": ["verdict"]})
    return problems


def reconcile_play_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Compares the two feeds of plays; feed rows without a readable play key are written to a table of their own."""
    feed = load_pbp_seasons(spark, folder)
    unkeyed = feed.where(F.col("gameId").isNull() | F.col("playId").isNull())
    write_tables({"without_play_key": unkeyed}, new_run_folder(shared_dir(spark, "curated", "play_feeds", fingerprint(folder))))
    return feed_checks.reconcile_play_feeds(read_table(spark, folder, "plays"), feed)


def defender_separation(spark: SparkSession, folder: str) -> DataFrame:
    return pursuit.defender_separation(*_t(spark, folder, "tracking", "plays"))


def tackle_momentum(spark: SparkSession, folder: str) -> DataFrame:
    return pursuit.tackle_momentum(*_t(spark, folder, "tracking", "plays", "players", "pbp", "tackles"))


# Play explorer ----------------------------------------------------------------------------

def plays_with_matchup(spark: SparkSession, folder: str) -> DataFrame:
    return plays.plays_with_matchup(*_t(spark, folder, "plays", "games"))


def game_defense_quarters(spark: SparkSession, folder: str) -> DataFrame:
    return plays.game_defense_quarters(*_t(spark, folder, "plays"))


def plays_by_clock(spark: SparkSession, folder: str) -> DataFrame:
    return plays.plays_by_clock(*_t(spark, folder, "plays"))


def play_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return plays.play_metrics(*_t(spark, folder, "plays", "games"))


def play_frames(spark: SparkSession, folder: str) -> DataFrame:
    return plays.play_frames(*_t(spark, folder, "tracking", "plays", "players"))


def frame_hover_labels(spark: SparkSession, folder: str) -> DataFrame:
    return plays.frame_hover_labels(*_t(spark, folder, "tracking", "plays", "players"))


def field_markers(spark: SparkSession, folder: str) -> DataFrame:
    return plays.field_markers(*_t(spark, folder, "plays", "tracking"))


def field_marker_labels(spark: SparkSession, folder: str) -> DataFrame:
    return plays.field_marker_labels(*_t(spark, folder, "plays", "tracking"))


def play_details(spark: SparkSession, folder: str) -> DataFrame:
    return plays.play_details(*_t(spark, folder, "plays"))


def play_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    return plays.play_descriptions(*_t(spark, folder, "tracking", "plays"))


def play_explorer_extract(spark: SparkSession, folder: str) -> DataFrame:
    names = ("tracking", "plays", "players", "games")
    tables = dict(zip(names, _t(spark, folder, *names)))
    out_dir = shared_dir(spark, "curated", "play_explorer", fingerprint(folder))
    return explorer.play_explorer_extract(spark, tables, out_dir)


# Survey -----------------------------------------------------------------------------------

def _clean(spark: SparkSession, folder: str, keep_row: bool = False) -> DataFrame:
    return survey.clean_survey(read_table(spark, folder, "survey"), limit=None, keep_row=keep_row)


def clean_survey(spark: SparkSession, folder: str) -> DataFrame:
    return survey.clean_survey(read_table(spark, folder, "survey"), limit=CLEAN_SURVEY_ROWS)


def clean_survey_export(spark: SparkSession, folder: str) -> DataFrame:
    return survey_export.clean_survey_export(read_table(spark, folder, "survey_export"))


def survey_export_drift(spark: SparkSession, folder: str) -> DataFrame:
    exported = survey_export.with_survey_names(clean_survey_export(spark, folder))
    return survey_export.export_drift(_clean(spark, folder), exported)


def survey_histograms(spark: SparkSession, folder: str) -> DataFrame:
    return survey.survey_histograms(_clean(spark, folder))


def survey_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return survey.survey_category_counts(_clean(spark, folder))


def survey_label_shares(spark: SparkSession, folder: str) -> DataFrame:
    return survey.survey_label_shares(_clean(spark, folder))


def survey_value_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return survey.survey_value_ranges(_clean(spark, folder))


def survey_category_levels(spark: SparkSession, folder: str) -> DataFrame:
    return survey.survey_category_levels(_clean(spark, folder))


def survey_segment(spark: SparkSession, folder: str) -> DataFrame:
    return survey.survey_segment(_clean(spark, folder, keep_row=True))


def survey_pair_projection(spark: SparkSession, folder: str) -> DataFrame:
    return survey.survey_pair_projection(_clean(spark, folder, keep_row=True))


def survey_model_frame(spark: SparkSession, folder: str) -> DataFrame:
    return survey.survey_model_frame(read_table(spark, folder, "survey"))


# Smoothing --------------------------------------------------------------------------------

def pass_probability_loess(spark: SparkSession, folder: str) -> DataFrame:
    return smoothing.pass_probability_curve(player_play_means(spark, folder))


def approx_pass_probability_loess(spark: SparkSession, folder: str) -> DataFrame:
    return smoothing.pass_probability_curve(player_play_means(spark, folder), approximate=True)


def interpolated_pass_probability_loess(spark: SparkSession, folder: str) -> DataFrame:
    return smoothing.pass_probability_curve(player_play_means(spark, folder), interpolate=True)


# Streaming --------------------------------------------------------------------------------

def _stream_dir(spark: SparkSession, name: str, folder: str) -> str:
    return shared_dir(spark, "streams", name, fingerprint(folder))


def stream_play_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return streams.stream_play_bounds(spark, table_stream(spark, folder, "tracking"),
                                      _stream_dir(spark, "play_bounds", folder))


def stream_defensive_impact(spark: SparkSession, folder: str) -> DataFrame:
    plays_t, pbp = _t(spark, folder, "plays", "pbp")
    return streams.stream_defensive_impact(spark, table_stream(spark, folder, "tackles"), plays_t,
                                           pbp, _stream_dir(spark, "defensive_impact", folder))


def stream_survey_label_shares(spark: SparkSession, folder: str) -> DataFrame:
    return streams.stream_survey_label_shares(spark, table_stream(spark, folder, "survey"),
                                              _stream_dir(spark, "survey_label_shares", folder))


def stream_normalize_tracking(spark: SparkSession, folder: str) -> DataFrame:
    return streams.stream_normalize_tracking(spark, table_stream(spark, folder, "tracking"),
                                             _stream_dir(spark, "normalize_tracking", folder))
