"""Declared schemas of the raw tables, so no job depends on type guessing."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {"BIGINT": T.LongType(), "INT": T.IntegerType(), "STRING": T.StringType(),
          "DOUBLE": T.DoubleType(), "TIMESTAMP_NTZ": T.TimestampNTZType()}


def _struct(spec: str) -> T.StructType:
    """``name TYPE, ...`` to a StructType of nullable fields (no session needed)."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


GAMES = _struct(
    "gameId BIGINT, season INT, week INT, gameDate STRING, gameTimeEastern STRING, "
    "homeTeamAbbr STRING, visitorTeamAbbr STRING, homeFinalScore INT, visitorFinalScore INT"
)

PLAYS = _struct(
    "gameId BIGINT, playId BIGINT, ballCarrierId BIGINT, ballCarrierDisplayName STRING, "
    "playDescription STRING, quarter INT, down INT, yardsToGo INT, possessionTeam STRING, "
    "defensiveTeam STRING, yardlineSide STRING, yardlineNumber INT, gameClock STRING, "
    "preSnapHomeScore INT, preSnapVisitorScore INT, passResult STRING, passLength INT, "
    "penaltyYards INT, prePenaltyPlayResult INT, playResult INT, playNullifiedByPenalty STRING, "
    "absoluteYardlineNumber INT, offenseFormation STRING, defendersInTheBox INT, "
    "passProbability DOUBLE, expectedPoints DOUBLE, expectedPointsAdded DOUBLE, "
    "foulName1 STRING, foulNFLId1 BIGINT"
)

PLAYERS = _struct(
    "nflId BIGINT, height STRING, weight INT, birthDate STRING, collegeName STRING, "
    "position STRING, displayName STRING"
)

TACKLES = _struct(
    "gameId BIGINT, playId BIGINT, nflId BIGINT, tackle INT, assist INT, forcedFumble INT, "
    "pff_missedTackle INT"
)

TRACKING = _struct(
    "gameId BIGINT, playId BIGINT, nflId BIGINT, displayName STRING, frameId INT, "
    "time TIMESTAMP_NTZ, jerseyNumber INT, club STRING, playDirection STRING, x DOUBLE, "
    "y DOUBLE, s DOUBLE, a DOUBLE, dis DOUBLE, o DOUBLE, dir DOUBLE, event STRING"
)

PBP = _struct(
    "play_id DOUBLE, game_id STRING, old_game_id STRING, season INT, week INT, posteam STRING, "
    "defteam STRING, play_type STRING, qtr INT, yards_gained DOUBLE, epa DOUBLE, desc STRING"
)

SURVEY = _struct(
    "file_row BIGINT, id BIGINT, gender STRING, customer_type STRING, age INT, "
    "type_of_travel STRING, travel_class STRING, flight_distance INT, "
    "inflight_wifi_service INT, departure_arrival_time_convenient INT, "
    "ease_of_online_booking INT, gate_location INT, food_and_drink INT, online_boarding INT, "
    "seat_comfort INT, inflight_entertainment INT, on_board_service INT, leg_room_service INT, "
    "baggage_handling INT, checkin_service INT, inflight_service INT, cleanliness INT, "
    "departure_delay_in_minutes INT, arrival_delay_in_minutes DOUBLE, satisfaction STRING"
)

SURVEY_EXPORT = _struct("line_id BIGINT, file_id BIGINT, line_number INT, line STRING")

SCHEMAS: dict[str, T.StructType] = {
    "games": GAMES,
    "plays": PLAYS,
    "players": PLAYERS,
    "tackles": TACKLES,
    "tracking": TRACKING,
    "pbp": PBP,
    "survey": SURVEY,
    "survey_export": SURVEY_EXPORT,
}

PLAY_KEY = ["gameId", "playId"]
