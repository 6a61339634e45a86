"""Runnable jobs: one function per published dataset, each taking a Spark
session and the folder holding the landed raw tables.

Every job reads the whole raw tables (``competitions``, ``match_records``,
``lineup_sheets``, ``match_events``) below ``root`` and returns a DataFrame.
Jobs that store tables write them below the session's shared checkpoint
folder (``spark.checkpoint.dir``), replacing earlier contents.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators import audit, features, history, league, marts, minutes, possessions, quality, reports, shot_model, similarity, staging, styles, threat
from matchlake.plans import builds, partitioned
from matchlake.plans.tables import MART_TABLES, Tables
from matchlake.session import checkpoint_dir
from matchlake.sources import catalog
from matchlake.sources.sinks import TableStore


def model(spark: SparkSession, root: str) -> Tables:
    """The whole model over the landed raw tables below ``root``."""
    return Tables.from_landed(spark, root)


def warehouse(spark: SparkSession) -> TableStore:
    """The stored tables' folder below the shared checkpoint folder."""
    return TableStore(f"{checkpoint_dir(spark)}/matchlake/warehouse")


def saved(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as a warehouse table, replacing its earlier content, and return the stored rows."""
    return warehouse(spark).write_and_read(spark, df, name)


def published(
    spark: SparkSession, root: str, name: str, build: Callable[[Tables], DataFrame], keep_events: bool = False
) -> DataFrame:
    """Store what ``build`` makes of the model as a warehouse table and return the stored rows.

    Tables stored on the way are removed again. ``keep_events`` stores the
    deduplicated events among them, for results that read them several times.
    """
    t = Tables.from_landed(spark, root, keep_events)
    try:
        return saved(spark, build(t), name)
    finally:
        t.close()


def cut(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the checkpoint folder and drop its lineage."""
    return df.checkpoint(eager=True)


# ------------------------------------------------------------- star schema


def dim_competition(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, root, "dim_competition", lambda t: t.dim_competition)


def dim_season(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, root, "dim_season", lambda t: t.dim_season)


def dim_manager(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, root, "dim_manager", lambda t: t.dim_manager)


def dim_referee(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, root, "dim_referee", lambda t: t.dim_referee)


def dim_stadium(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, root, "dim_stadium", lambda t: t.dim_stadium)


def dim_team(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, root, "dim_team", lambda t: t.dim_team)


def dim_match(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, root, "dim_match", lambda t: t.dim_match)


def dim_player(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, root, "dim_player", lambda t: t.dim_player)


def dim_position(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, root, "dim_position", lambda t: t.dim_position)


def dim_event_type(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, root, "dim_event_type", lambda t: t.dim_event_type)


def fact_lineups(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, root, "fact_lineups", lambda t: t.fact_lineups)


def fact_events(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, root, "fact_events", lambda t: t.fact_events)


def _staged(spark: SparkSession, root: str) -> Tables:
    """The model with the event types published; events are worked out where they are read and never stored."""
    types = dim_event_type(spark, root)
    return model(spark, root).with_stored({"dim_event_type": types})


def stg_events(spark: SparkSession, root: str) -> DataFrame:
    return _staged(spark, root).stg_events


def stg_matches(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, root, "stg_matches", lambda t: t.stg_matches)


def distinct_events(spark: SparkSession, root: str) -> DataFrame:
    return _staged(spark, root).distinct_events


def partitioned_event_store(spark: SparkSession, root: str) -> DataFrame:
    """Store the event facts by competition and season; returns the size of every part as read back."""

    def stored(t: Tables) -> DataFrame:
        events = partitioned.with_part(t.fact_events, t.dim_match, t.match_seasons)
        parts = partitioned.PartitionedEvents(warehouse(spark).path("events_by_season"), events.schema)
        parts.write(events)
        return partitioned.part_sizes(parts.read(spark))

    return published(spark, root, "events_by_season_sizes", stored)


def raw_file_audit(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, root, "raw_file_audit", lambda t: audit.raw_file_audit(t.events, t.lineups, t.matches))


# ------------------------------------------------------------------- marts


def player_match_stats(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, root, "player_match_stats", lambda t: t.player_match_stats)


def possession_share(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, root, "possession_share", lambda t: t.possession_share)


def team_match_totals(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, root, "team_match_totals", lambda t: t.team_match_totals)


def team_fixtures(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, root, "team_fixtures", lambda t: t.team_fixtures)


def team_match_stats(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, root, "team_match_stats", lambda t: t.team_match_stats, keep_events=True)


def player_pass_locations(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, root, "player_pass_locations", lambda t: t.player_pass_locations)


def passing_network(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, root, "passing_network", lambda t: t.passing_network, keep_events=True)


def match_seasons(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, root, "match_seasons", lambda t: t.match_seasons)


def player_season_aggregates(spark: SparkSession, root: str) -> DataFrame:
    stored = published(spark, root, "player_season_aggregates", lambda t: t.player_season_aggregates)
    return stored.orderBy(F.col("season").desc(), F.col("total_goals").desc())


# ----------------------------------------------------- what players contribute


def dimension_history(spark: SparkSession, root: str) -> DataFrame:
    """Every earlier name and country of players, teams, managers, referees and stadiums."""
    return published(spark, root, "dimension_history", lambda t: history.dimension_history(t.matches, t.lineups))


def player_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Minutes on the pitch per match, team and player."""
    return published(spark, root, "player_minutes", lambda t: minutes.player_minutes(t.lineups, minutes.match_ends(t.stg_events)))


def player_season_per90(spark: SparkSession, root: str) -> DataFrame:
    """Season rates per 90 minutes played; the minutes themselves are stored as ``player_minutes``."""
    played = player_minutes(spark, root)

    def rates(t: Tables) -> DataFrame:
        return minutes.player_season_per90(played, t.player_match_stats, t.dim_match, t.match_seasons)

    return published(spark, root, "player_season_per90", rates)


def player_threat(spark: SparkSession, root: str) -> DataFrame:
    """Value that players add by moving the ball; the value of every pitch cell is stored as ``pitch_values``."""

    def added(t: Tables) -> DataFrame:
        actions = saved(spark, threat.ball_actions(t.distinct_events, t.dim_event_type), "ball_actions")
        values = saved(spark, threat.cell_values(spark, actions), "pitch_values")
        return threat.player_threat(actions, values, t.match_seasons)

    return published(spark, root, "player_threat", added)


def player_xg_chain(spark: SparkSession, root: str) -> DataFrame:
    return published(
        spark, root, "player_xg_chain", lambda t: possessions.player_xg_chain(t.fact_events, t.dim_event_type, t.match_seasons)
    )


def pressing_recoveries(spark: SparkSession, root: str) -> DataFrame:
    return published(
        spark, root, "pressing_recoveries", lambda t: possessions.pressing_recoveries(t.distinct_events, t.dim_event_type)
    )


def _shots(t: Tables) -> DataFrame:
    """Staged shots, whole-row repeats removed; only shots are shuffled for that."""
    return staging.distinct_events(marts.events_of_type(t.stg_events, t.dim_event_type, "Shot"))


def player_on_off(spark: SparkSession, root: str) -> DataFrame:
    """A team's xG balance with and without each player on the pitch, per season."""
    return published(
        spark, root, "player_on_off", lambda t: minutes.player_on_off(t.lineups, minutes.match_ends(t.stg_events), _shots(t), t.match_seasons)
    )


def shot_quality_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit the expected-goals model, save it in a folder of its own and value every shot with the saved model."""
    shots = published(spark, root, "located_shots", lambda t: shot_model.located_shots(t.fact_events, t.dim_event_type))
    if shots.isEmpty():
        return shots.select("event_id", "match_id", "shot_xg", F.lit(None).cast("double").alias("model_xg"))
    path = f"{checkpoint_dir(spark)}/matchlake/models/shot_quality-{uuid.uuid4().hex}"
    shot_model.fit(shots).save(path)
    return saved(spark, shot_model.value(PipelineModel.load(path), shots), "shot_values")


# ----------------------------------------------------------------- reports


def expected_points_table(spark: SparkSession, root: str) -> DataFrame:
    """League tables with the points that each team's chances deserved."""
    return published(
        spark, root, "expected_points_table", lambda t: league.expected_points_table(t.stg_matches, t.match_seasons, t.stg_events, _shots(t))
    )


def season_overview(spark: SparkSession, root: str) -> DataFrame:
    return published(
        spark, root, "season_overview", lambda t: reports.season_overview(t.team_match_stats), keep_events=True
    )


def possession_trend(spark: SparkSession, root: str) -> DataFrame:
    return published(
        spark, root, "possession_trend", lambda t: reports.possession_trend(t.team_match_stats), keep_events=True
    )


def match_comparison(spark: SparkSession, root: str) -> DataFrame:
    return published(
        spark, root, "match_comparison", lambda t: reports.match_comparison(t.team_match_stats), keep_events=True
    )


def player_contributions(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, root, "player_contributions", lambda t: reports.player_contributions(t.player_match_stats))


def network_centrality(spark: SparkSession, root: str) -> DataFrame:
    return published(
        spark, root, "network_centrality", lambda t: reports.network_centrality(t.passing_network), keep_events=True
    )


def edge_frequency(spark: SparkSession, root: str) -> DataFrame:
    return published(
        spark, root, "edge_frequency", lambda t: reports.edge_frequency(t.passing_network, t.dim_match), keep_events=True
    )


def match_phase_stats(spark: SparkSession, root: str) -> DataFrame:
    return published(
        spark, root, "match_phase_stats", lambda t: reports.match_phase_stats(t.distinct_events, t.dim_event_type)
    )


def xg_timeline(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, root, "xg_timeline", lambda t: reports.xg_timeline(t.distinct_events, t.dim_event_type))


def shot_zones(spark: SparkSession, root: str) -> DataFrame:
    return published(
        spark, root, "shot_zones", lambda t: reports.shot_zones(t.distinct_events, t.dim_event_type, t.dim_match)
    )


def score_goal_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return published(
        spark, root, "score_goal_reconciliation", lambda t: reports.score_goal_reconciliation(t.stg_matches, t.distinct_events, t.dim_event_type)
    )


def approx_active_players(spark: SparkSession, root: str) -> DataFrame:
    return published(
        spark, root, "approx_active_players", lambda t: reports.approx_active_players(t.fact_events, t.dim_match)
    )


def approx_xg_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return published(
        spark, root, "approx_xg_quantiles", lambda t: reports.approx_xg_quantiles(t.distinct_events, t.dim_event_type, t.stg_matches)
    )


def passing_network_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return published(
        spark, root, "passing_network_pagerank", lambda t: reports.passing_network_pagerank(t.passing_network), keep_events=True
    )


# ---------------------------------------------------------------- features


def team_season_stats(spark: SparkSession, root: str) -> DataFrame:
    return published(
        spark, root, "team_season_stats", lambda t: features.team_season_stats(t.team_match_stats), keep_events=True
    )


def network_features(spark: SparkSession, root: str) -> DataFrame:
    return published(
        spark, root, "network_features", lambda t: features.network_features(t.passing_network, t.dim_match), keep_events=True
    )


def season_features(t: Tables) -> DataFrame:
    stats = features.team_season_stats(t.team_match_stats)
    net = features.network_features(t.passing_network, t.dim_match)
    return features.team_season_features(stats, net)


def team_season_features(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, root, "team_season_features", season_features, keep_events=True)


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    return features.standardize_features(team_season_features(spark, root))


def cluster_styles(spark: SparkSession, root: str) -> DataFrame:
    return styles.cluster_styles(team_season_features(spark, root))


def attach_managers(spark: SparkSession, root: str) -> DataFrame:
    def managers(t: Tables) -> DataFrame:
        return styles.attach_managers(season_features(t), t.dim_match, t.dim_manager)

    return published(spark, root, "team_season_managers", managers, keep_events=True)


def assign_styles(spark: SparkSession, root: str) -> DataFrame:
    """Label team-seasons with the model that the last style build stored, without refitting."""
    store = warehouse(spark)
    builds.star_schema_load(spark, model(spark, root), store)
    builds.marts_build(spark, store)
    builds.team_styles_build(spark, store)
    fitted = styles.model_from_rows(store.read(spark, builds.STYLE_MODEL))
    return styles.assign_styles(fitted, store.read(spark, "team_season_features"))


def style_model_save(spark: SparkSession, root: str) -> DataFrame:
    """Fit the playing-style model, store it and return the stored rows."""
    feats = team_season_features(spark, root)
    return saved(spark, styles.model_rows(styles.fit_style_model(feats), feats), builds.STYLE_MODEL)


def style_table(spark: SparkSession, root: str) -> DataFrame:
    """The style table of this refresh, with lower-case columns."""
    return published(spark, root, "style_table", lambda t: builds.build_team_styles(t, cut(season_features(t)))[1], keep_events=True)


# -------------------------------------------------------------- similarity


def manager_profiles(spark: SparkSession, root: str) -> DataFrame:
    return similarity.manager_profiles(style_table(spark, root))


def _unstyled_table(spark: SparkSession, root: str) -> DataFrame:
    """The style table without styles: the neighbour search compares features only."""

    def table(t: Tables) -> DataFrame:
        feats = cut(season_features(t))
        managers = styles.attach_managers(feats, t.dim_match, t.dim_manager)
        return styles.team_styles(styles.label_styles(feats.withColumn("cluster", F.lit(None).cast("int"))), managers)

    return published(spark, root, "unstyled_table", table, keep_events=True)


def _profiles(spark: SparkSession, root: str) -> DataFrame:
    return cut(similarity.manager_profiles(_unstyled_table(spark, root)))


def reference_managers(spark: SparkSession, root: str) -> DataFrame:
    return similarity.reference_managers(_profiles(spark, root))


def manager_seasons(spark: SparkSession, root: str) -> DataFrame:
    return similarity.manager_seasons(_profiles(spark, root))


def target_profiles(spark: SparkSession, root: str) -> DataFrame:
    return similarity.target_profiles(cut(similarity.manager_profiles(style_table(spark, root))))


def nearest_profiles(spark: SparkSession, root: str) -> DataFrame:
    return similarity.nearest_profiles(_profiles(spark, root))


def similar_managers(spark: SparkSession, root: str) -> DataFrame:
    return similarity.similar_managers(similarity.nearest_profiles(_profiles(spark, root)))


def manager_similarity_search(spark: SparkSession, root: str) -> DataFrame:
    return similar_managers(spark, root)


def metric_comparison(spark: SparkSession, root: str) -> DataFrame:
    profiles = _profiles(spark, root)
    similar = similarity.similar_managers(similarity.nearest_profiles(profiles))
    return similarity.metric_comparison(similar, profiles)


def feature_comparison(spark: SparkSession, root: str) -> DataFrame:
    profiles = _profiles(spark, root)
    similar = similarity.similar_managers(similarity.nearest_profiles(profiles))
    return similarity.feature_comparison(similar, profiles)


def comparison_matrix(spark: SparkSession, root: str) -> DataFrame:
    built = similarity.build_manager_profiles(_unstyled_table(spark, root))
    rows = cut(built.rows)
    built = similarity.ManagerProfiles(rows, built.scaler)
    similar = similarity.similar_managers(similarity.nearest_profiles(built.profiles))
    return similarity.comparison_matrix(similar, built)


def team_peer_search(spark: SparkSession, root: str) -> DataFrame:
    profiles = cut(similarity.team_profiles(style_table(spark, root)))
    peers = similarity.cluster_peers(profiles)
    summary = similarity.peer_summary(peers, profiles)
    return similarity.team_peer_search(peers, summary)


# ------------------------------------------------------------------ quality


def check_event_id_unique(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, root, "check_event_id_unique", lambda t: quality.check_event_id_unique(t.stg_events))


def check_event_not_null(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, root, "check_event_not_null", lambda t: quality.check_event_not_null(t.stg_events))


def check_event_match_relationship(spark: SparkSession, root: str) -> DataFrame:
    return published(
        spark, root, "check_event_match_relationship", lambda t: quality.check_event_match_relationship(t.stg_events, t.stg_matches)
    )


def check_shot_xg_range(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, root, "check_shot_xg_range", lambda t: quality.check_shot_xg_range(t.stg_events))


def check_match_keys(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, root, "check_match_keys", lambda t: quality.check_match_keys(t.stg_matches))


def check_player_keys(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, root, "check_player_keys", lambda t: quality.check_player_keys(t.stg_players))


def check_player_match_grain(spark: SparkSession, root: str) -> DataFrame:
    return published(
        spark, root, "check_player_match_grain", lambda t: quality.check_player_match_grain(t.player_match_stats)
    )


def check_team_match_values(spark: SparkSession, root: str) -> DataFrame:
    return published(
        spark, root, "check_team_match_values", lambda t: quality.check_team_match_values(t.team_match_stats), keep_events=True
    )


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    def report(t: Tables) -> DataFrame:
        return quality.quality_report(t.stg_events, t.stg_matches, t.stg_players, t.player_match_stats, t.team_match_stats)

    return published(spark, root, "quality_report", report, keep_events=True)


# ---------------------------------------------------------- stored builds


def star_schema_load(spark: SparkSession, root: str) -> DataFrame:
    return builds.star_schema_load(spark, model(spark, root), warehouse(spark))


def marts_build(spark: SparkSession, root: str) -> DataFrame:
    store = warehouse(spark)
    builds.star_schema_load(spark, model(spark, root), store)
    return builds.marts_build(spark, store)


def team_styles_build(spark: SparkSession, root: str) -> DataFrame:
    store = warehouse(spark)
    builds.star_schema_load(spark, model(spark, root), store)
    builds.marts_build(spark, store)
    stored = builds.team_styles_build(spark, store)
    return similarity.lower_case_columns(stored)


def catalog_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish five staging views and four marts in the SQL catalog; returns what the catalog then holds."""
    store = warehouse(spark)
    builds.star_schema_load(spark, model(spark, root), store)
    builds.marts_build(spark, store, run_checks=False)
    catalog.publish_views(spark, store)
    catalog.publish_marts(spark, {name: store.read(spark, name) for name in MART_TABLES}, TableStore(store.path("catalog")))
    return catalog.relations(spark)


def publish_team_styles(spark: SparkSession, root: str) -> DataFrame:
    store = warehouse(spark)
    builds.star_schema_load(spark, model(spark, root), store)
    builds.marts_build(spark, store)
    return builds.team_styles_build(spark, store).select(
        "TEAM_ID", "SEASON", "TEAM_NAME", "MATCHES_PLAYED", "CLUSTER", "STYLE_NAME", "MANAGER_NAME"
    )


def check_style_input(spark: SparkSession, root: str) -> DataFrame:
    store = warehouse(spark)
    builds.star_schema_load(spark, model(spark, root), store)
    builds.marts_build(spark, store)
    return quality.check_style_input(builds.team_styles_build(spark, store))


def monthly_refresh(spark: SparkSession, root: str) -> DataFrame:
    return builds.monthly_refresh(spark, model(spark, root), warehouse(spark))


def typed_star_load(spark: SparkSession, root: str) -> DataFrame:
    from matchlake.plans.star_types import STAR_SCHEMAS

    store = warehouse(spark)
    builds.star_schema_load(spark, model(spark, root), store)
    typed = TableStore(f"{checkpoint_dir(spark)}/matchlake/typed")
    return builds.typed_star_load(spark, store, typed, STAR_SCHEMAS)


def read_event_subset(spark: SparkSession, root: str, match_ids: list[int]) -> DataFrame:
    types = dim_event_type(spark, root)
    return builds.read_event_subset(model(spark, root).events, types, match_ids)


def first_match_ids(spark: SparkSession, root: str, n: int = 3) -> list[int]:
    """The ``n`` smallest match ids readable from event file names."""
    from matchlake.functions.columns import match_id_from_file_name

    ids = (
        model(spark, root)
        .events.select(match_id_from_file_name(F.col("file_name")).alias("m"))
        .where(F.col("m").isNotNull())
        .distinct()
        .orderBy("m")
        .limit(n)
        .collect()
    )
    return [r["m"] for r in ids]
