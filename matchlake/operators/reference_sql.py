"""Reference SQL of the operators, one DuckDB statement per relation.

Each file in ``sql/`` states one relation over the raw tables
(``competitions``, ``match_records``, ``lineup_sheets``, ``match_events``)
and the relations before it in :data:`SQL_ORDER`. The statements are written
from the definitions of the datasets, independently of the Spark code, and
serve as its test oracle.
"""

from __future__ import annotations

from importlib import resources

# Relations in dependency order: each statement reads only raw tables and
# relations listed before it.
SQL_ORDER = [
    "dim_competition", "dim_season", "dim_manager", "dim_referee", "dim_stadium", "dim_team",
    "dim_match", "dim_player", "fact_lineups", "dim_position", "dim_event_type", "fact_events",
    "stg_events", "stg_matches", "distinct_events", "player_match_stats", "possession_share",
    "team_match_totals", "team_fixtures", "team_match_stats", "player_pass_locations",
    "passing_network", "match_seasons", "player_season_aggregates", "player_minutes",
    "player_season_per90", "player_on_off", "dimension_history", "pressing_recoveries", "player_xg_chain", "season_overview",
    "possession_trend", "match_comparison", "player_contributions", "network_centrality",
    "edge_frequency", "match_phase_stats", "xg_timeline", "shot_zones", "score_goal_reconciliation", "team_season_stats",
    "network_features", "team_season_features", "standardize_features", "attach_managers",
    "manager_profile_names", "reference_managers", "manager_seasons",
    "check_event_id_unique", "check_event_not_null", "check_event_match_relationship",
    "check_shot_xg_range", "check_match_keys", "check_player_keys", "check_player_match_grain",
    "check_team_match_values", "quality_report",
]


# Intermediate relations that other statements read but that are not datasets.
HELPER_RELATIONS = {"manager_profile_names"}


def sql_text(name: str) -> str:
    """The reference statement of relation ``name``."""
    return resources.files("matchlake.operators").joinpath(f"sql/{name}.sql").read_text()


def with_prefix(name: str, extra: dict[str, str] | None = None) -> str:
    """One statement computing ``name``: every earlier relation as a common table expression.

    ``extra`` adds further named statements after the listed ones.
    """
    order = SQL_ORDER[: SQL_ORDER.index(name) + 1] if name in SQL_ORDER else list(SQL_ORDER)
    parts = [(n, sql_text(n)) for n in order]
    parts += list((extra or {}).items())
    ctes = ",\n".join(f"{n} AS (\n{_body(s)}\n)" for n, s in parts)
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _body(statement: str) -> str:
    lines = [ln for ln in statement.strip().splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines)
