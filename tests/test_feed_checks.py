"""Checks of the feeds, adjusted rates and drift on small made-up tables with results worked out by hand."""

import re

import pytest

from playlens.functions.columns import fixed_width_bin
from playlens.operators import defense, feed_checks, survey_export
from playlens.sources.tables import pbp_play_keys
from tests.rows import frame, table


def sound_play(play: int, frames=(1, 2, 3), **changes) -> list[dict]:
    """Eleven players a side and the ball on each frame, snapped on the first and ended on the last."""
    events = {frames[0]: "ball_snap", frames[-1]: "tackle"}
    return [frame(play=play, nfl=n, frame_id=f, event=events.get(f), **changes) for f in frames for n in (None, *range(1, 23))]


def test_problems_of_plays(spark):
    rows = sound_play(1) * 2  # repeated rows change nothing
    rows += [r for r in sound_play(2) if r["nflId"] != 7]
    rows += [r for r in sound_play(3) if (r["nflId"], r["frameId"]) != (7, 2)]
    rows += [r for r in sound_play(4) if r["nflId"] is not None]
    rows += [{**r, "event": None} for r in sound_play(5)]
    rows += [{**r, "event": {1: "tackle", 3: "ball_snap"}.get(r["frameId"])} for r in sound_play(6)]
    rows += sound_play(7) + [frame(play=7, nfl=1, frame_id=3, event="fumble")]
    rows += sound_play(8) + [frame(play=8, nfl=1, frame_id=2, playDirection=None)]
    rows += sound_play(9)
    plays = table(spark, "plays", [{"gameId": 1, "playId": p, "ballCarrierId": {2: 7, 5: None}.get(p, 3)} for p in (1, 1, 2, 3, 4, 5, 6, 7, 8, 10)])
    tracking = table(spark, "tracking", rows)
    found = feed_checks.audit_tracking(tracking, plays).cache()
    assert sorted((r.playId, r.problem) for r in found.collect()) == [
        (2, "missing player"), (2, "no carrier"), (3, "missing frame"), (4, "missing frame"), (5, "no carrier"), (5, "no end"), (5, "no snap"),
        (6, "end before snap"), (7, "tied end"), (8, "no direction"), (9, "no play row"), (10, "not tracked")]
    assert {r.problem for r in found.where("NOT blocking").collect()} == {"missing player", "missing frame", "tied end"}
    verdicts = feed_checks.sorted_out(tracking, found)
    assert verdicts.count() == len(rows)
    assert {r.playId for r in verdicts.where("verdict = 'quarantine'").select("playId").distinct().collect()} == {2, 5, 6, 8, 9}


def test_feeds_are_reconciled(spark):
    plays = table(spark, "plays", [{"gameId": 1, "playId": p, "expectedPointsAdded": epa} for p, epa in
                                   ((1, 0.5), (2, -0.5), (2, -0.5), (3, None), (4, 0.1), (5, 1.0))])
    feed = table(spark, "pbp", [{"old_game_id": game, "play_id": float(p), "epa": epa} for game, p, epa in
                                (("1", 1, 0.4), ("1", 1, 0.4), ("1", 2, 0.0), ("1", 3, -1.0), ("1", 3, None), ("1", 4, 0.1), ("1", 4, -0.1), ("1", 6, 1.0), ("NA", 5, 1.0))])
    got = {r.playId: (r.status, r.deliveries, r.min_epa, r.max_epa) for r in feed_checks.reconcile_play_feeds(plays, pbp_play_keys(feed)).collect()}
    assert got == {1: ("match", 1, 0.4, 0.4), 2: ("conflict", 1, 0.0, 0.0), 3: ("revised", 2, -1.0, -1.0), 4: ("conflict", 2, -0.1, 0.1),
                   5: ("plays only", 0, None, None), 6: ("feed only", 1, 1.0, 1.0)}


def test_rates_against_what_opponents_allow(spark):
    # Offence X: one of two plays negative against A, all of two against B, none of one against C. Offence Y only plays A.
    played = [("A", "X", -1.0), ("A", "X", 1.0), ("B", "X", -1.0), ("B", "X", -2.0), ("C", "X", 1.0), ("A", "Y", -1.0), ("D", "Z", None)]
    plays = table(spark, "plays", [{"gameId": 1, "playId": i, "defensiveTeam": d, "possessionTeam": o, "expectedPointsAdded": e}
                                   for i, (d, o, e) in enumerate(played)] * 2)
    tackles = table(spark, "tackles", [{"gameId": 1, "playId": i, "nflId": n} for i in range(7) for n in range(1 + i)])
    pbp = table(spark, "pbp", [{"old_game_id": "1", "play_id": float(i), "season": 2022} for i in range(7)] * 3)
    got = {r.defensiveTeam: tuple(r)[1:] for r in defense.opponent_adjusted_impact(tackles, plays, pbp).collect()}
    # Other defences against X: 2 of 3 for A's plays, 1 of 3 for B's, 3 of 4 for C's. A's play against Y has no other.
    assert got == {"A": (3, 2, pytest.approx(2 / 3), pytest.approx(2 / 3), pytest.approx(1 / 2 - 2 / 3)),
                   "B": (2, 2, 1.0, pytest.approx(1 / 3), pytest.approx(2 / 3)), "C": (1, 0, 0.0, 0.75, -0.75)}
    once = {r.defensiveTeam: (r.total_plays, r.total_negative_epa) for r in defense.team_defensive_impact(tackles, plays, pbp, grain="play").collect()}
    assert once == {"A": (3, 2), "B": (2, 2), "C": (1, 0)}
    with pytest.raises(ValueError):
        defense.team_defensive_impact(tackles, plays, pbp, grain="frame")


def test_left_closed_bins_hold_what_their_label_says(spark):
    index, label = fixed_width_bin("v", 5, closed="left")
    rows = spark.createDataFrame([(0.0,), (4.5,), (5.0,), (9.0,), (10.0,), (None,)], "v double").select(index, label).collect()
    assert [tuple(r) for r in rows] == [(0, "0-4"), (0, "0-4"), (1, "5-9"), (1, "5-9"), (2, "10-14"), (None, None)]
    with pytest.raises(ValueError):
        fixed_width_bin("v", 5, closed="both")


def test_new_values_stand_out_in_drift(spark):
    surveyed = table(spark, "survey", [{"age": a, "gender": g, "cleanliness": c} for a, g, c in ((5, "b", 2), (9, "a", 10), (10, None, 2))])
    exported = table(spark, "survey", [{"age": a, "gender": g, "cleanliness": c} for a, g, c in ((7, "c", 3), (None, "b", 10))])
    got = {(r.column_name, r.value): tuple(r)[2:] for r in survey_export.export_drift(surveyed, exported).collect()}
    third = pytest.approx(1 / 3)
    assert {k: v for k, v in got.items() if k[0] in ("age", "gender", "cleanliness")} == {
        ("age", "5-9"): (1, 2, 1, pytest.approx(2 / 3), 0.5), ("age", "10-14"): (2, 1, 0, third, 0.0), ("age", None): (None, 0, 1, 0.0, 0.5),
        ("gender", "a"): (1, 1, 0, third, 0.0), ("gender", "b"): (2, 1, 1, third, 0.5), ("gender", "c"): (None, 0, 1, 0.0, 0.5),
        ("gender", None): (None, 1, 0, third, 0.0), ("cleanliness", "2"): (1, 2, 0, pytest.approx(2 / 3), 0.0),
        ("cleanliness", "10"): (2, 1, 1, third, 0.5), ("cleanliness", "3"): (None, 0, 1, 0.0, 0.5)}
    alone = survey_export.export_drift(surveyed, exported.limit(0)).where("column_name = 'age'").collect()
    assert all(r.export_share is None and r.export_count == 0 for r in alone)


def test_audit_deals_tracking_by_play_before_it_counts(spark, capsys):
    """Counting before the shuffle would hold sets for all plays of a file in one task."""
    feed_checks.audit_tracking(table(spark, "tracking", [frame(nfl=1, frame_id=1)]), table(spark, "plays", [])).explain()
    plan = capsys.readouterr().out
    assert "REPARTITION_BY_COL" in plan
    assert not re.search(r"hashpartitioning\(gameId#\w+, playId#\w+, nflId", plan)
