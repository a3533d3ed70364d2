"""Hand-worked inputs for the tricky semantics: mirroring, bounds, ties, rates, clocks."""

import math

import pytest

from playlens.operators import defense, plays, pursuit, survey, survey_export, tracking
from tests.rows import frame, table


def test_mirror_coordinates_and_angles(spark):
    rows = [frame(nfl=1, frame_id=i, playDirection=d, x=30.0, y=10.0, dir=a, o=a)
            for i, (d, a) in enumerate([("left", 0.0), ("left", 180.0), ("left", 181.0),
                                        ("left", 360.0), ("left", None), ("right", 90.0),
                                        (None, 90.0)], start=1)]
    out = tracking.normalize_tracking(table(spark, "tracking", rows)).orderBy("frameId").collect()
    assert [r.dir for r in out] == [180.0, 360.0, 1.0, 180.0, None, 90.0, None]
    assert (out[0].x, round(out[0].y, 9)) == (90.0, round(160 / 3 - 10, 9))
    assert (out[5].x, out[5].y) == (30.0, 10.0)
    assert (out[6].x, out[6].y, out[6].o) == (None, None, None)
    r = out[5]
    assert math.isclose(r.s_x, 1.0) and abs(r.s_y) < 1e-12
    assert math.isclose(r.s_x ** 2 + r.s_y ** 2, r.s ** 2)


def test_mirroring_twice_restores_coordinates(spark):
    df = table(spark, "tracking", [frame(nfl=1, playDirection="left", x=12.5, y=3.25)])
    twice = tracking.normalize_coordinates(tracking.normalize_coordinates(df)).first()
    assert (twice.x, round(twice.y, 9)) == (12.5, 3.25)


def test_momentum_uses_weight(spark):
    t = table(spark, "tracking", [frame(nfl=7, s=2.0, dir=90.0), frame(nfl=None, frame_id=2)])
    p = table(spark, "players", [{"nflId": 7, "weight": 200, "position": "RB"}])
    out = {r.frameId: r for r in tracking.player_momentum(t, p).collect()}
    assert math.isclose(out[1].m_x, 400.0) and out[1].weight == 200
    assert out[2].weight is None and out[2].m_x is None


def test_bounds_ties_and_missing_ends(spark):
    rows = [
        # play 1: two snap events on frame 2, tackle and fumble on 8, safety on 9
        frame(play=1, frame_id=2, event="ball_snap"), frame(play=1, nfl=5, frame_id=2, event="snap_direct"),
        frame(play=1, frame_id=8, event="tackle"), frame(play=1, nfl=5, frame_id=8, event="fumble"),
        frame(play=1, frame_id=9, event="safety"), frame(play=1, nfl=5, frame_id=5),
        # play 2: snap, no end
        frame(play=2, frame_id=3, event="autoevent_ballsnap"), frame(play=2, frame_id=4),
        # play 3: end only, arriving late in the table and repeated
        frame(play=3, frame_id=6, event="out_of_bounds"), frame(play=3, frame_id=6, event="out_of_bounds"),
    ]
    t = table(spark, "tracking", rows)
    starts = {r.playId: r.start_frame for r in tracking.start_frames(t).collect()}
    assert starts == {1: 2, 2: 3}
    ends = sorted((r.playId, r.end_frame) for r in tracking.end_frames(t).collect())
    assert ends == [(1, 8), (1, 8), (3, 6)]
    bounds = sorted((r.playId, r.start_frame, r.end_frame) for r in tracking.play_bounds(t).collect())
    assert bounds == [(1, 2, 8), (1, 2, 8), (2, 3, None), (3, None, 6)]
    clipped = tracking.tracking_in_play(t)
    # play 1 rows of frames 2..8 (five rows), doubled by the tied end; plays 2 and 3 give none
    assert clipped.where("playId = 1").count() == 10 and clipped.where("playId != 1").count() == 0


def test_negative_epa_rate_counts_missing_epa(spark):
    p = table(spark, "plays", [
        {"gameId": 1, "playId": i, "defendersInTheBox": 6, "offenseFormation": "SHOTGUN",
         "expectedPointsAdded": e} for i, e in enumerate([-1.0, 0.0, None])] + [
        {"gameId": 1, "playId": 9, "defendersInTheBox": 6, "offenseFormation": "NA", "expectedPointsAdded": -1.0},
        {"gameId": 1, "playId": 10, "defendersInTheBox": None, "offenseFormation": "I_FORM",
         "expectedPointsAdded": -1.0}])
    out = defense.negative_epa_rate(p).collect()
    assert [(r.offenseFormation, r.success_rate, r.total_plays) for r in out] == [("SHOTGUN", 0.5, 3)]


def test_defensive_impact_counts_tackle_rows(spark):
    p = table(spark, "plays", [
        {"gameId": 1, "playId": 1, "defensiveTeam": "D", "expectedPointsAdded": -1.0},
        {"gameId": 1, "playId": 2, "defensiveTeam": "D", "expectedPointsAdded": 1.0},
        {"gameId": 1, "playId": 3, "defensiveTeam": "D", "expectedPointsAdded": -2.0}])
    t = table(spark, "tackles", [{"gameId": 1, "playId": 1, "nflId": n} for n in (1, 2, 3)] +
              [{"gameId": 1, "playId": 2, "nflId": 4}])
    b = table(spark, "pbp", [{"season": 2022, "old_game_id": " 1 ", "play_id": float(k), "play_type": pt}
                             for k, pt in ((1, "run"), (2, "no_play"), (3, None))] +
              [{"season": 2022, "old_game_id": "NA", "play_id": 1.0, "play_type": "run"}])
    r = defense.team_defensive_impact(t, p, b).first()
    assert (r.total_negative_epa, r.total_plays, r.avg_DIR) == (3, 4, 0.75)
    by_type = defense.defensive_impact_by_play_type(t, p, b).collect()
    assert [(x.play_type, x.total_plays, x.team_order) for x in by_type] == [("run", 3, 1)]
    facts = defense.tackle_facts(t, p, b)
    assert facts.count() == 4


def test_plays_by_clock_ignores_quarter(spark):
    p = table(spark, "plays", [
        {"gameId": 1, "playId": 1, "defensiveTeam": "D", "quarter": 1, "gameClock": "2:00"},
        {"gameId": 1, "playId": 2, "defensiveTeam": "D", "quarter": 2, "gameClock": "14:00"},
        {"gameId": 1, "playId": 3, "defensiveTeam": "D", "quarter": 2, "gameClock": None},
        {"gameId": 1, "playId": 3, "defensiveTeam": "D", "quarter": 2, "gameClock": None}])
    out = sorted((r.position, r.playId) for r in plays.plays_by_clock(p).collect())
    assert out == [(1, 2), (2, 1), (3, 3)]
    chrono = sorted((r.position, r.playId) for r in plays.plays_by_clock(p, chronological=True).collect())
    assert chrono == [(1, 1), (2, 2), (3, 3)]


def test_roles_colours_and_ball(spark):
    t = table(spark, "tracking", [frame(nfl=1, club="DEF"), frame(nfl=2, club="OFF"),
                                  frame(nfl=3, club="ZZZ"), frame(nfl=None), frame(play=2, nfl=4, club="DEF")])
    p = table(spark, "plays", [{"gameId": 1, "playId": 1, "defensiveTeam": "DEF", "possessionTeam": "OFF"}] * 2)
    pl = table(spark, "players", [{"nflId": 1, "position": "CB"}])
    out = {(r.playId, r.nflId): r for r in plays.play_frames(t, p, pl).collect()}
    assert len(out) == 5
    assert (out[(1, 1)].role, out[(1, 1)].color, out[(1, 1)].position) == ("Defense", "red", "CB")
    assert (out[(1, 2)].role, out[(1, 2)].color) == ("Offense", "blue")
    assert (out[(1, 3)].role, out[(1, 3)].color) == ("Other", "gray")
    assert (out[(1, None)].role, out[(1, None)].color, out[(1, None)].team) == (None, "black", None)
    assert out[(2, 4)].role == "Other"


def test_field_markers(spark):
    p = table(spark, "plays", [
        {"gameId": 1, "playId": 1, "absoluteYardlineNumber": 30, "yardsToGo": 10},
        {"gameId": 1, "playId": 2, "absoluteYardlineNumber": 105, "yardsToGo": 10},
        {"gameId": 1, "playId": 3, "absoluteYardlineNumber": 7, "yardsToGo": 2},
        {"gameId": 1, "playId": 4, "absoluteYardlineNumber": 50, "yardsToGo": 5}])
    t = table(spark, "tracking", [frame(play=1, nfl=None, frame_id=1, playDirection="right"),
                                  frame(play=1, nfl=9, frame_id=1, playDirection="left"),
                                  frame(play=2, nfl=1, playDirection="right"),
                                  frame(play=3, nfl=1, playDirection="right")])
    out = {r.playId: (r.scrimmage_line, r.first_down_line) for r in plays.field_markers(p, t).collect()}
    assert out == {1: (90, 100), 2: (105, 110), 3: (10, 10), 4: (None, None)}


def test_play_metrics_and_descriptions(spark):
    p = table(spark, "plays", [{"gameId": 1, "playId": 1, "possessionTeam": "AAA", "defensiveTeam": "BBB",
                                "preSnapHomeScore": 7, "preSnapVisitorScore": 3, "quarter": 2,
                                "down": 1, "yardsToGo": 10, "gameClock": "07:52",
                                "playDescription": "run left"}])
    g = table(spark, "games", [{"gameId": 1, "homeTeamAbbr": "AAA", "visitorTeamAbbr": "BBB"}])
    m = {r.Metric: r.Value for r in plays.play_metrics(p, g).collect()}
    assert m["Score"] == "AAA 7 - BBB 3" and m["Game Clock"] == "7:52" and m["Ball Carrier"] == "NA"
    t = table(spark, "tracking", [frame(play=1), frame(play=2)])
    d = {r.playId: r.description for r in plays.play_descriptions(t, p).collect()}
    assert d == {1: "run left", 2: plays.NO_DESCRIPTION}


def test_survey_cleaning_keeps_gate_zero(spark):
    base = {c: 3 for c in survey.RATINGS}
    rows = [dict(base, file_row=1, id=1, seat_comfort=0, satisfaction="satisfied"),
            dict(base, file_row=2, id=2, gate_location=0, satisfaction="satisfied"),
            dict(base, file_row=3, id=2, gate_location=0, satisfaction="satisfied")]
    clean = survey.clean_survey(table(spark, "survey", rows))
    assert clean.count() == 2 and "file_row" not in clean.columns
    assert survey.clean_survey(table(spark, "survey", rows), limit=1, keep_row=True).first().file_row == 2


def test_label_shares_percentages(spark):
    df = spark.createDataFrame([("x", "a"), ("x", "b"), ("x", "b")], "gender string, satisfaction string")
    out = {r.satisfaction: (r.Count, r.Percentage) for r in survey.label_shares(df, ["gender"]).collect()}
    assert out == {"a": (1, 33.33), "b": (2, 66.67)}


def test_nearest_defender_breaks_ties_by_id(spark):
    t = table(spark, "tracking", [
        frame(nfl=1, frame_id=1, event="ball_snap", club="OFF", x=10.0, y=10.0),
        frame(nfl=9, frame_id=1, club="DEF", x=13.0, y=14.0), frame(nfl=8, frame_id=1, club="DEF", x=7.0, y=6.0),
        frame(nfl=2, frame_id=1, club="OFF", x=10.0, y=11.0),
        frame(nfl=1, frame_id=2, event="tackle", club="OFF"),  # no defender on this frame
        frame(nfl=1, frame_id=3, club="OFF"), frame(nfl=9, frame_id=3, club="DEF")])  # after the end
    p = table(spark, "plays", [{"gameId": 1, "playId": 1, "ballCarrierId": 1, "defensiveTeam": "DEF"}] * 2)
    out = pursuit.defender_separation(t, p).collect()
    assert [(r.frameId, r.nearest_nflId, r.separation) for r in out] == [(1, 8, 5.0)]


def test_export_cells_follow_their_own_header(spark):
    names = [c.replace("_", " ") for c in survey_export.EXPORT_COLUMNS]
    cells = ["3" if survey_export.column_type(c) != "string" else ' "Eco" ' for c in survey_export.EXPORT_COLUMNS]
    cells[0], cells[-1] = "7", "NA"
    made_up = [(1, 1, ",".join(names)), (1, 2, ",".join(cells)),
               (2, 1, ",".join(names[::-1])), (2, 2, ",".join(cells[::-1])),
               (2, 3, ",".join(cells[::-1]).replace("3", "0"))]  # unanswered ratings
    lines = spark.createDataFrame(made_up, "file_id bigint, line_number int, line string")
    out = survey_export.clean_survey_export(lines).collect()
    assert [(r.id, r.Class, r.Gate_location, r.satisfaction) for r in out] == [(7, "Eco", 3, None)] * 2
