"""Builders of small typed tables for tests: only the given columns are set, the rest null."""

from __future__ import annotations

import datetime as dt

from playlens.sources.schemas import SCHEMAS


def table(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


T0 = dt.datetime(2022, 9, 8, 20, 0, 0)


def frame(game=1, play=1, nfl=None, frame_id=1, event=None, **kw) -> dict:
    """One made-up tracking row (names, positions and times are invented for tests)."""
    row = {"gameId": game, "playId": play, "nflId": nfl, "frameId": frame_id, "event": event,
           "displayName": "football" if nfl is None else f"P{nfl}", "club": "football" if nfl is None else "AAA",
           "time": T0 + dt.timedelta(milliseconds=100 * frame_id), "playDirection": "right",
           "x": 30.0, "y": 10.0, "s": 1.0, "a": 0.5, "dis": 0.1}
    if nfl is not None:
        row.update({"o": 90.0, "dir": 90.0, "jerseyNumber": 20})
    row.update(kw)
    return row
