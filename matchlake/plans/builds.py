"""Stored builds: star schema, marts, style table and the monthly refresh.

Each build writes whole tables with overwrite and reads its own outputs back
before the next stage uses them, so every stage starts from stored data (no
lineage back to raw files) and a rerun after a failure recomputes from the
stage's inputs and replaces everything it writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.columns import match_id_from_file_name
from matchlake.operators import features, quality, styles
from matchlake.operators.star import fact_events
from matchlake.plans.tables import MART_TABLES, STAR_TABLES, Tables
from matchlake.sources.raw import event_files_for_matches, read_raw_json
from matchlake.sources.sinks import TableStore, conform_to, materialize_view, publish_upper_case

STYLE_TABLE = "team_styles"
STYLE_MODEL = "style_model"

# Star tables in write order: every table is written after the tables it
# reads (dim_position reads fact_lineups; fact_events reads dim_event_type).
STAR_WRITE_ORDER = [
    "dim_competition",
    "dim_season",
    "dim_manager",
    "dim_referee",
    "dim_stadium",
    "dim_team",
    "dim_match",
    "dim_player",
    "fact_lineups",
    "dim_position",
    "dim_event_type",
    "fact_events",
]


def table_counts(spark: SparkSession, store: TableStore, names: list[str]) -> DataFrame:
    """One row per stored table: its name and the rows now stored in it."""
    rows = [(name, store.read(spark, name).count()) for name in names]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def star_schema_load(spark: SparkSession, raw: Tables, store: TableStore) -> DataFrame:
    """Turn the four raw families into the star schema, overwriting twelve tables.

    Tables that later tables read are written first and read back, so the
    large fact table joins the stored (small) event-type dimension.
    """
    stored: dict[str, DataFrame] = {}
    for name in STAR_WRITE_ORDER:
        current = raw.with_stored(stored)
        stored[name] = store.write_and_read(spark, current.star_table(name), name)
    return table_counts(spark, store, STAR_TABLES)


def marts_build(spark: SparkSession, store: TableStore, run_checks: bool = True) -> DataFrame:
    """Build staging views and the four marts from the stored star schema.

    ``distinct_events`` is stored once as a working table and shared by all
    marts; ``player_match_stats`` is stored before the marts that read it.
    The configured data checks run after the build and are stored as
    ``quality_report``.
    """
    star = Tables.from_star(spark, store)
    materialize_view(star.stg_events, "stg_events")
    materialize_view(star.stg_matches, "stg_matches")
    materialize_view(star.stg_players, "stg_players")
    materialize_view(star.stg_teams, "stg_teams")
    materialize_view(star.stg_event_types, "stg_event_types")
    distinct = store.write_and_read(spark, star.with_stored({}).distinct_events, "distinct_events")
    t = star.with_stored({"distinct_events": distinct})
    pms = store.write_and_read(spark, t.player_match_stats, "player_match_stats")
    t = t.with_stored({"player_match_stats": pms})
    for name in ["team_match_stats", "passing_network", "player_season_aggregates"]:
        store.write(t.mart(name), name)
    if run_checks:
        report = quality.quality_report(
            t.stg_events,
            t.stg_matches,
            t.stg_players,
            pms,
            store.read(spark, "team_match_stats"),
        )
        store.write(report, "quality_report")
    return table_counts(spark, store, MART_TABLES)


def style_inputs(spark: SparkSession, store: TableStore) -> tuple[Tables, DataFrame]:
    """The stored model and the team-season feature table built from its marts."""
    star = Tables.from_star(spark, store).with_stored(
        {name: store.read(spark, name) for name in MART_TABLES}
    )
    stats = features.team_season_stats(star.team_match_stats)
    net = features.network_features(star.passing_network, star.dim_match)
    return star, features.team_season_features(stats, net)


def build_team_styles(star: Tables, feats: DataFrame, k: int = 4, seed: int = 42, restarts: int = 10):
    """Fit the style model and return it with the (lower-case) style table."""
    model = styles.fit_style_model(feats, k=k, seed=seed, restarts=restarts)
    clustered = feats.join(
        styles.clusters(model, feats, k),
        ["team_id", "team_name", "season"],
        "left",
    )
    labelled = styles.label_styles(clustered)
    managers = styles.attach_managers(feats, star.dim_match, star.dim_manager)
    return model, styles.team_styles(labelled, managers)


def team_styles_build(spark: SparkSession, store: TableStore, seed: int = 42) -> DataFrame:
    """Cluster team-seasons into four styles and publish the upper-case style table.

    The feature table is stored first so that the ten k-means starts read
    stored rows rather than recomputing the marts. The fitted model is stored
    beside the table, so that later refreshes can label team-seasons without
    refitting. Returns the stored rows of the style table.
    """
    star, feats = style_inputs(spark, store)
    feats = store.write_and_read(spark, feats, "team_season_features")
    model, table = build_team_styles(star, feats, seed=seed)
    store.write(styles.model_rows(model, feats), STYLE_MODEL)
    return publish_upper_case(spark, table, store, STYLE_TABLE)


def monthly_refresh(spark: SparkSession, raw: Tables, store: TableStore) -> DataFrame:
    """Run the whole refresh: raw files to star schema, marts and the style table.

    Stages run in dependency order and each starts only after the previous
    one has finished writing; a failure stops the chain and leaves earlier
    tables as written. Returns one row per stored table with its row count.
    """
    star_counts = star_schema_load(spark, raw, store)
    mart_counts = marts_build(spark, store)
    team_styles_build(spark, store)
    style_count = table_counts(spark, store, [STYLE_TABLE])
    return star_counts.unionByName(mart_counts).unionByName(style_count)


def typed_star_load(spark: SparkSession, source: TableStore, target: TableStore, schemas: dict) -> DataFrame:
    """Load stored star-schema files into typed tables, conforming columns by name.

    ``schemas`` maps table name to its declared schema. Text dates that are
    not 'YYYY-MM-DD' load as NULL and missing columns as NULL. Returns one row
    per table with the stored row count.
    """
    for name, schema in schemas.items():
        target.write(conform_to(source.read(spark, name), schema), name)
    return table_counts(spark, target, list(schemas))


def read_event_subset(raw_events: DataFrame, event_types: DataFrame, match_ids: list[int]) -> DataFrame:
    """Flattened fact rows of the given matches only; unreadable file names never qualify."""
    ids = [int(m) for m in match_ids]
    subset = raw_events.where(match_id_from_file_name(F.col("file_name")).isin(ids))
    return fact_events(subset, event_types)


def read_event_files(
    spark: SparkSession, json_root: str, match_ids: list[int], event_types: DataFrame, xg_field: str = "xg"
) -> DataFrame:
    """Flattened fact rows read from only the named matches' raw JSON event files.

    The scan opens just ``events/<id>.json`` for each id, so a test or a
    repair run touches a few files instead of listing the whole folder.
    """
    raw = read_raw_json(spark, json_root, "events", files=event_files_for_matches(match_ids), xg_field=xg_field)
    return fact_events(raw, event_types)
