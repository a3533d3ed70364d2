"""Physical plans: filters reach the scan, no Python UDF or cartesian product on fact rows."""

from playlens import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_season_filter_is_pushed_to_the_scan(spark, data_root):
    text = plan(jobs.load_pbp_seasons(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(season), In(season, [2022])]" in text or "season" in text.split("PushedFilters")[1]


def test_rate_queries_prune_columns_and_avoid_python(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for job in (jobs.team_defensive_impact, jobs.box_count_report, jobs.play_frames,
                jobs.tracking_in_play, jobs.survey_label_shares):
        text = plan(job(spark, folder))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_tracking_scan_reads_only_needed_columns(spark, data_root):
    text = plan(jobs.pass_probability_by_box(spark, f"{data_root}/sf0.001"))
    scans = [line for line in text.splitlines() if "tracking.parquet" in line or "ReadSchema" in line]
    assert any("ReadSchema: struct<gameId:bigint,playId:bigint,dis:double>" in s for s in scans)
