"""Declared column types of the twelve star-schema tables, for typed loads."""

from __future__ import annotations

from pyspark.sql.types import StructType

STAR_DDL = {
    "dim_competition": "competition_id bigint, competition_name string, country string, "
    "competition_gender string, competition_youth boolean, competition_international boolean",
    "dim_season": "season_id bigint, season_name string, competition_id bigint",
    "dim_manager": "manager_id bigint, manager_name string, manager_nickname string, "
    "manager_dob date, manager_country string",
    "dim_referee": "referee_id bigint, referee_name string, country string",
    "dim_stadium": "stadium_id bigint, stadium_name string, country string, city string",
    "dim_team": "team_id bigint, team_name string, country string, team_gender string, type string",
    "dim_match": "match_id bigint, competition_id bigint, season_id bigint, match_date date, "
    "kick_off string, home_team_id bigint, away_team_id bigint, home_manager_id bigint, "
    "away_manager_id bigint, stadium_id bigint, referee_id bigint, home_score bigint, "
    "away_score bigint, competition_stage string",
    "dim_player": "player_id bigint, player_name string, nickname string, country string, "
    "birth_date string, role string, footedness string, height int, weight int",
    "dim_position": "position_id bigint, position_name string, position_group string",
    "dim_event_type": "source_type_id bigint, event_type_name string, source_subtype_id bigint, "
    "event_subtype_name string, event_category string, event_type_sk bigint",
    "fact_lineups": "match_id bigint, team_id bigint, player_id bigint, shirt_number bigint, "
    "position_id bigint, position_name string, is_starter boolean",
    "fact_events": "event_id string, match_id bigint, team_id bigint, player_id bigint, "
    "possession_id bigint, possession_team_id bigint, period bigint, minute bigint, second bigint, "
    "timestamp string, play_pattern_id bigint, duration double, event_type_sk bigint, "
    "location_x double, location_y double, end_location_x double, end_location_y double, "
    "pass_length double, pass_angle double, pass_height string, pass_outcome string, "
    "pass_recipient_id bigint, carry_end_x double, carry_end_y double, shot_xg double, "
    "shot_outcome string, shot_technique string, shot_body_part string, "
    "shot_end_location_x double, shot_end_location_y double, dribble_outcome string, "
    "foul_type string, block_deflection boolean, clearance_body_part string, "
    "interception_outcome string, under_pressure boolean, counterpress boolean, "
    "off_camera boolean, related_event_ids array<string>",
}

STAR_SCHEMAS = {name: StructType.fromDDL(ddl) for name, ddl in STAR_DDL.items()}
