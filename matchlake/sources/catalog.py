"""Staging views and mart tables in the session's SQL catalog, for queries by name.

Views read the star schema's files whenever they are queried, so a reload of
the star schema shows at once. Marts are tables of their own and keep their
rows until they are published again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlake.sources.sinks import TableStore

STAGING, MARTS = "staging", "marts"

# Each view's statement over the stored table that stands in for {0}.
VIEWS = {
    "stg_events": (
        "fact_events",
        """
        SELECT event_id, match_id, team_id, player_id, event_type_sk, period, minute, second,
               minute * 60 + second AS match_seconds, timestamp, location_x, location_y, end_location_x, end_location_y,
               shot_xg, pass_length, pass_outcome, pass_recipient_id, possession_team_id, duration,
               pass_outcome IS NULL AS is_pass_successful, shot_outcome, shot_outcome <=> 'Goal' AS is_goal,
               dribble_outcome, dribble_outcome <=> 'Complete' AS is_dribble_complete,
               under_pressure, counterpress, play_pattern_id
        FROM {0}
        """,
    ),
    "stg_matches": (
        "dim_match",
        """
        SELECT match_id, season_id, competition_id, match_date, home_team_id, away_team_id, home_score, away_score,
               CASE WHEN home_score > away_score THEN home_team_id WHEN away_score > home_score THEN away_team_id END AS winner_team_id
        FROM {0}
        """,
    ),
    "stg_players": ("dim_player", "SELECT * FROM {0}"),
    "stg_teams": ("dim_team", "SELECT * FROM {0}"),
    "stg_event_types": ("dim_event_type", "SELECT * FROM {0}"),
}


def publish_views(spark: SparkSession, star: TableStore) -> None:
    """Create or replace the five staging views over the star schema stored in ``star``."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {STAGING}")
    for name, (table, statement) in VIEWS.items():
        files = f"parquet.`{star.path(table)}`"
        spark.sql(f"CREATE OR REPLACE VIEW {STAGING}.{name} AS {statement.format(files)}")


def publish_marts(spark: SparkSession, marts: dict[str, DataFrame], target: TableStore) -> None:
    """Create or replace one table per mart, with its files in ``target``.

    The rows are stored in full before the catalog changes to them.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {MARTS}")
    for name, rows in marts.items():
        target.write(rows, name)
        spark.sql(f"DROP TABLE IF EXISTS {MARTS}.{name}")
        spark.catalog.createTable(f"{MARTS}.{name}", target.path(name), "parquet", rows.schema)


def relations(spark: SparkSession) -> DataFrame:
    """Every view and table that the catalog holds in the two schemas, with its columns and rows as a query finds them."""
    found = []
    for schema in (STAGING, MARTS):
        for entry in spark.catalog.listTables(schema):
            if not entry.isTemporary:
                table = spark.table(f"{schema}.{entry.name}")
                found.append((schema, entry.name, "view" if entry.tableType == "VIEW" else "table", len(table.columns), table.count()))
    return spark.createDataFrame(found, "schema_name string, relation_name string, kind string, column_count bigint, row_count bigint")
