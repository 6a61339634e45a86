"""Declared schemas of the four raw football families.

Raw files are read with these schemas instead of inferring them: inference
costs a full pass over every file and fails analysis when an optional field is
absent from all files of a run, while a declared field that is absent simply
reads as NULL.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_REF = "struct<id: bigint, name: string>"

COMPETITIONS_DDL = """
    competition_id bigint, season_id bigint, country_name string, competition_name string,
    competition_gender string, competition_youth boolean, competition_international boolean,
    season_name string, match_updated string
"""

_MANAGER = f"struct<id: bigint, name: string, nickname: string, dob: string, country: {_REF}>"


def _side(prefix: str) -> str:
    return (
        f"struct<{prefix}_team_id: bigint, {prefix}_team_name: string, "
        f"{prefix}_team_gender: string, {prefix}_team_group: string, country: {_REF}, "
        f"managers: array<{_MANAGER}>>"
    )


MATCHES_DDL = f"""
    match_id bigint, match_date string, kick_off string,
    competition struct<competition_id: bigint, country_name: string, competition_name: string>,
    season struct<season_id: bigint, season_name: string>,
    home_team {_side("home")}, away_team {_side("away")},
    home_score bigint, away_score bigint, match_status string, match_week bigint,
    competition_stage {_REF},
    stadium struct<id: bigint, name: string, country: {_REF}>,
    referee struct<id: bigint, name: string, country: {_REF}>
"""

_POSITION = (
    "struct<position_id: bigint, position: string, `from`: string, `to`: string, "
    "start_reason: string, end_reason: string>"
)

LINEUPS_DDL = f"""
    team_id bigint, team_name string,
    lineup array<struct<player_id: bigint, player_name: string, player_nickname: string,
                        jersey_number: bigint, country: {_REF}, positions: array<{_POSITION}>>>
"""

_POINT = "array<double>"

EVENTS_DDL = f"""
    id string, index bigint, period bigint, timestamp string, minute bigint, second bigint,
    type {_REF}, possession bigint, possession_team {_REF}, play_pattern {_REF},
    team {_REF}, player {_REF}, location {_POINT}, duration double,
    related_events array<string>, under_pressure boolean, counterpress boolean, off_camera boolean,
    pass struct<type: {_REF}, length: double, angle: double, height: {_REF}, outcome: {_REF},
                recipient: {_REF}, end_location: {_POINT}>,
    carry struct<end_location: {_POINT}>,
    shot struct<type: {_REF}, xg: double, outcome: {_REF}, technique: {_REF}, body_part: {_REF},
                end_location: {_POINT}>,
    duel struct<type: {_REF}, outcome: {_REF}>,
    goalkeeper struct<type: {_REF}, outcome: {_REF}>,
    foul_committed struct<type: {_REF}, card: {_REF}>,
    dribble struct<outcome: {_REF}>,
    interception struct<outcome: {_REF}>,
    block struct<deflection: boolean>,
    clearance struct<body_part: {_REF}>,
    foul_won struct<defensive: boolean>
"""

# Provenance columns every stored raw row carries: the file it came from and
# when that file last changed.
FILE_COLUMNS_DDL = "file_name string, file_modified timestamp"

RAW_DDL = {
    "competitions": COMPETITIONS_DDL,
    "matches": MATCHES_DDL,
    "lineups": LINEUPS_DDL,
    "events": EVENTS_DDL,
}

# Name of each family's table once the raw files have been landed as Parquet.
RAW_TABLE = {
    "competitions": "competitions",
    "matches": "match_records",
    "lineups": "lineup_sheets",
    "events": "match_events",
}


def raw_schema(family: str, with_file_columns: bool = True, xg_field: str = "xg") -> StructType:
    """Declared schema of a raw family, optionally with its provenance columns.

    ``xg_field`` is the name that a shot's expected goals have in the files.
    """
    ddl = RAW_DDL[family].replace(" xg: double", f" `{xg_field}`: double")
    if with_file_columns and family != "competitions":
        ddl = f"{FILE_COLUMNS_DDL}, {ddl}"
    return StructType.fromDDL(" ".join(ddl.split()))
