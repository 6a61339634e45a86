"""Tactical similarity: manager season profiles, nearest managers and style peers.

Every search takes a DataFrame of targets and answers them all in one
distributed job. Nearest neighbours are exact, found without pairing every
target with every profile: managers through an index of pivot cells
(:func:`matchlake.functions.metric.metric_nearest`), style peers in widening
bands (:func:`matchlake.functions.nearest.banded_nearest`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.columns import round_half_up, similarity_score
from matchlake.functions.metric import metric_nearest
from matchlake.functions.nearest import banded_nearest
from matchlake.operators.features import STYLE_FEATURES, Scaler, fit_scaler

# Display label of each scaled feature position, in feature order.
FEATURE_LABELS = ["Possession", "Passes", "Shots", "xG", "Pressing", "Shot Quality", "Width"]

# Distances and gaps are ranked rounded to this many decimals, so that values
# equal but for floating-point noise tie and fall back to the id order.
RANK_DIGITS = 9

MANAGER_PROFILE_COLUMNS = [
    "profile_id", "manager_name", "team_id", "team_name", "season", "matches_played",
    "avg_possession", "avg_passes", "pressing_intensity", "avg_xg", "style_name", "scaled",
]


def lower_case_columns(df: DataFrame) -> DataFrame:
    """The style table with lower-case column names (the stored table is upper-case)."""
    return df.toDF(*[c.lower() for c in df.columns])


@dataclass(frozen=True)
class ManagerProfiles:
    """Manager season profiles with the raw features and the scaler fitted on them."""

    rows: DataFrame
    scaler: Scaler

    @property
    def profiles(self) -> DataFrame:
        return self.rows.select(*MANAGER_PROFILE_COLUMNS)


def build_manager_profiles(styles: DataFrame, min_matches: int = 5) -> ManagerProfiles:
    """Season profiles of managers with standardized style features.

    Keeps team-seasons with ``min_matches`` or more matches; a missing manager
    becomes '<team> Manager'. The scaler is refitted over the kept rows only.
    """
    styles = lower_case_columns(styles)
    kept = styles.where(F.col("matches_played") >= min_matches)
    manager = F.coalesce(F.col("manager_name"), F.concat(F.col("team_name"), F.lit(" Manager")))
    kept = kept.withColumn("manager_name", manager).withColumn(
        "profile_id",
        F.concat(F.col("manager_name"), F.lit(" ("), F.col("team_name"), F.lit(" "), F.col("season"), F.lit(")")),
    )
    scaler = fit_scaler(kept, STYLE_FEATURES)
    rows = kept.withColumn("scaled", scaler.vector())
    return ManagerProfiles(rows, scaler)


def manager_profiles(styles: DataFrame, min_matches: int = 5) -> DataFrame:
    """Season profiles of managers: the search space for similarity."""
    return build_manager_profiles(styles, min_matches).profiles


def reference_managers(profiles: DataFrame) -> DataFrame:
    """Real manager names that can be chosen as search targets.

    Names with a non-blank character that do not end in ' Manager'; if none
    qualifies, every distinct non-NULL name. Sorted by code point.
    """
    names = profiles.select("manager_name").where(F.col("manager_name").isNotNull()).distinct()
    real = F.col("manager_name").rlike(r"\S") & ~F.col("manager_name").endswith(" Manager")
    qualified = names.where(real)
    chosen = qualified if qualified.limit(1).count() > 0 else names
    return chosen.orderBy("manager_name")


def manager_seasons(profiles: DataFrame) -> DataFrame:
    """Every season profile of every manager with a display label."""
    label = F.concat(
        F.col("season"), F.lit(" @ "), F.col("team_name"), F.lit(" ("),
        F.col("matches_played").cast("string"), F.lit(" matches)"),
    )
    return profiles.select("manager_name", "profile_id", "team_id", "season", label.alias("label"))


def first_profile_rows(profiles: DataFrame) -> DataFrame:
    """One row per profile id: the one with the lowest team id."""
    w = Window.partitionBy("profile_id").orderBy(F.col("team_id").asc_nulls_last())
    return profiles.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def reference_target_ids(profiles: DataFrame) -> DataFrame:
    """Profile ids of every reference manager: the default set of search targets."""
    names = reference_managers(profiles)
    return profiles.join(names, "manager_name", "left_semi").select("profile_id").distinct()


def target_profiles(profiles: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Headline measures of each requested target profile (all reference profiles by default)."""
    if ids is None:
        ids = reference_target_ids(profiles)
    rows = first_profile_rows(profiles.join(ids.select("profile_id").distinct(), "profile_id", "left_semi"))
    return rows.select(
        "profile_id", "manager_name", "team_name", "season", "avg_possession",
        "pressing_intensity", "avg_passes", "avg_xg",
        F.coalesce(F.col("style_name"), F.lit("Unknown")).alias("style_name"),
    )


def nearest_profiles(profiles: DataFrame, targets: DataFrame | None = None, n: int = 10) -> DataFrame:
    """For each target profile, the ``n`` nearest profiles of other managers.

    Targets default to every reference manager's profiles (each profile id
    once, its lowest-team-id row). Candidates are all profiles of a different
    manager, placeholders included. Distance is Euclidean over the scaled
    arrays; ties break on candidate profile id, then team id.
    """
    if targets is None:
        targets = first_profile_rows(profiles.join(reference_target_ids(profiles), "profile_id", "left_semi"))
    t = targets.select(
        F.col("profile_id").alias("target_profile_id"),
        F.col("manager_name").alias("t_manager"),
        F.col("scaled").alias("t_scaled"),
    )
    c = profiles.select(
        F.col("profile_id").alias("candidate_profile_id"),
        F.col("team_id").alias("c_team_id"),
        F.col("manager_name").alias("candidate_manager"),
        F.col("scaled").alias("c_scaled"),
    )
    found = metric_nearest(
        t,
        c,
        target_key="target_profile_id",
        target_vector="t_scaled",
        candidate_vector="c_scaled",
        valid=lambda: F.col("candidate_manager") != F.col("t_manager"),
        tie_breakers=["candidate_profile_id", "c_team_id"],
        k=n,
        rank_digits=RANK_DIGITS,
    )
    return found.select(
        "target_profile_id",
        F.col("rank").alias("pool_rank"),
        "candidate_profile_id",
        "candidate_manager",
        "distance",
    )


def similar_managers(nearest: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` most similar other managers per target, one profile each.

    Within each target's pool, each manager keeps their nearest profile; the
    first ``k`` of those are ranked from 1. A pool holding repeated managers
    can give fewer than ``k``.
    """
    close = F.round(F.col("distance"), RANK_DIGITS)
    by_manager = Window.partitionBy("target_profile_id", "candidate_manager").orderBy(
        close, "candidate_profile_id"
    )
    best = nearest.withColumn("_m", F.row_number().over(by_manager)).where(F.col("_m") == 1)
    by_target = Window.partitionBy("target_profile_id").orderBy(close, "candidate_profile_id")
    ranked = best.withColumn("rank", F.row_number().over(by_target)).where(F.col("rank") <= k)
    return ranked.select(
        "target_profile_id",
        "rank",
        F.col("candidate_manager").alias("similar_manager"),
        F.col("candidate_profile_id").alias("similar_profile_id"),
        "distance",
        similarity_score(F.col("distance")).alias("similarity_score"),
    )


def _pair_with_profiles(similar: DataFrame, rows: DataFrame, cols: list[str]) -> DataFrame:
    first = first_profile_rows(rows)
    target = first.select(F.col("profile_id").alias("target_profile_id"), *[F.col(c).alias(f"t_{c}") for c in cols])
    match = first.select(F.col("profile_id").alias("similar_profile_id"), *[F.col(c).alias(f"m_{c}") for c in cols])
    return similar.join(target, "target_profile_id", "left").join(match, "similar_profile_id", "left")


def metric_comparison(similar: DataFrame, profiles: DataFrame) -> DataFrame:
    """Target beside each similar manager on possession, pressing and xG."""
    metrics = [("Possession %", "avg_possession", 1), ("Pressing Intensity", "pressing_intensity", 2), ("Avg xG", "avg_xg", 2)]
    paired = _pair_with_profiles(similar, profiles, [m[1] for m in metrics])
    rows = F.array(
        *[
            F.struct(
                F.lit(label).alias("metric"),
                round_half_up(F.col(f"t_{col}"), d).alias("target_value"),
                round_half_up(F.col(f"m_{col}"), d).alias("match_value"),
            )
            for label, col, d in metrics
        ]
    )
    return paired.select("target_profile_id", "rank", F.inline(rows))


def feature_comparison(similar: DataFrame, profiles: DataFrame) -> DataFrame:
    """Target beside each similar manager on all seven scaled style features."""
    paired = _pair_with_profiles(similar, profiles, ["scaled"])
    labels = F.array(*[F.lit(x) for x in FEATURE_LABELS])
    zipped = F.arrays_zip(labels.alias("feature"), F.col("t_scaled").alias("target_scaled"), F.col("m_scaled").alias("match_scaled"))
    return paired.select("target_profile_id", "rank", F.inline(zipped))


def feature_label(column: str) -> str:
    """Display label of a feature column: no leading 'avg_', spaces, each word capitalized."""
    name = column[4:] if column.startswith("avg_") else column
    return " ".join(w.capitalize() for w in name.split("_"))


def comparison_matrix(similar: DataFrame, built: ManagerProfiles) -> DataFrame:
    """Feature-by-manager matrix of each target and its similar managers.

    Raw feature values, unfilled, are rescaled with the profiles' fitted
    statistics (NULL stays NULL); the target is column 0 and each similar
    manager sits at their rank.
    """
    first = first_profile_rows(built.rows)
    values = F.array(
        *[
            F.struct(
                F.lit(feature_label(c)).alias("feature_label"),
                built.scaler.scale(c, F.col(c)).alias("value"),
            )
            for c in STYLE_FEATURES
        ]
    )
    profile_values = first.select("profile_id", "manager_name", values.alias("_values"))
    targets = similar.select("target_profile_id").distinct().select(
        "target_profile_id",
        F.col("target_profile_id").alias("profile_id"),
        F.lit(0).alias("column_rank"),
    )
    matches = similar.select(
        "target_profile_id",
        F.col("similar_profile_id").alias("profile_id"),
        F.col("rank").alias("column_rank"),
    )
    columns = targets.unionByName(matches).join(profile_values, "profile_id", "left")
    return columns.select(
        "target_profile_id", "column_rank", "manager_name", F.inline("_values")
    ).select("target_profile_id", "feature_label", "column_rank", "manager_name", "value")


# ------------------------------------------------------------- style peers


def team_profiles(styles: DataFrame, min_matches: int = 11) -> DataFrame:
    """Team-season profiles with at least ``min_matches`` matches for the peer search."""
    styles = lower_case_columns(styles)
    kept = styles.where(F.col("matches_played") >= min_matches)
    return kept.select(
        F.concat(F.col("team_name"), F.lit(" ("), F.col("season"), F.lit(")")).alias("manager_id"),
        "team_id", "team_name", "season", "avg_possession", "pressing_intensity", "avg_passes",
        "avg_xg", "cluster",
    )


def cluster_peers(profiles: DataFrame, k: int = 10) -> DataFrame:
    """For each team profile, up to ``k`` others in its cluster with the closest possession.

    Targets are the distinct profile ids (lowest team id row). Peers share the
    cluster and have another id; they are ranked by absolute possession gap,
    NULL gaps last, ties by peer id then team id. Non-NULL gaps are searched
    with widening bands on possession within each cluster; only targets short
    of ``k`` such peers look at peers whose gap is NULL. These are ranked by
    id alone, so the first few ids of each cluster serve all its targets.
    """
    firsts = first_profile_rows(profiles.withColumnRenamed("manager_id", "profile_id")).withColumnRenamed(
        "profile_id", "manager_id"
    )
    t = firsts.select(
        F.col("manager_id").alias("target_id"),
        F.col("cluster").alias("t_cluster"),
        F.col("avg_possession").alias("t_poss"),
    )
    c = profiles.select(
        F.col("manager_id").alias("peer_id"),
        F.col("team_id").alias("p_team_id"),
        F.col("cluster").alias("p_cluster"),
        F.col("avg_possession").alias("p_poss"),
    )
    near = banded_nearest(
        t,
        c,
        target_key=["target_id"],
        target_coord="t_poss",
        candidate_coord="p_poss",
        equal_keys=[("t_cluster", "p_cluster")],
        valid=lambda: F.col("peer_id") != F.col("target_id"),
        distance=lambda: F.abs(F.col("p_poss") - F.col("t_poss")),
        tie_breakers=["peer_id", "p_team_id"],
        k=k,
    ).select("target_id", "peer_id", "p_team_id", F.col("distance").alias("possession_gap"))
    found = near.groupBy("target_id").agg(F.count(F.lit(1)).alias("_found"))
    short = t.join(found, "target_id", "left").where(F.coalesce(F.col("_found"), F.lit(0)) < k)
    null_gap = F.col("t_poss").isNull() | F.col("p_poss").isNull()
    by_id = Window.partitionBy("p_cluster", F.col("p_poss").isNull()).orderBy("peer_id")
    few = c.withColumn("_place", F.dense_rank().over(by_id)).where(F.col("_place") <= k + 1)
    extra = (
        short.join(few, short["t_cluster"] == few["p_cluster"], "inner")
        .where((F.col("peer_id") != F.col("target_id")) & null_gap)
        .select("target_id", "peer_id", "p_team_id", F.lit(None).cast("double").alias("possession_gap"))
    )
    rows = near.unionByName(extra)
    order = Window.partitionBy("target_id").orderBy(
        F.round(F.col("possession_gap"), RANK_DIGITS).asc_nulls_last(), "peer_id", "p_team_id"
    )
    ranked = rows.withColumn("peer_rank", F.row_number().over(order)).where(F.col("peer_rank") <= k)
    return ranked.select("target_id", "peer_rank", "peer_id", "possession_gap")


def peer_summary(peers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count and mean possession and pressing of each target's returned peers.

    Every target id of the profiles gets a row; a target without peers has
    count 0 and NULL means.
    """
    firsts = first_profile_rows(profiles.withColumnRenamed("manager_id", "profile_id"))
    peer_values = firsts.select(
        F.col("profile_id").alias("peer_id"), "avg_possession", "pressing_intensity"
    )
    targets = firsts.select(F.col("profile_id").alias("target_id"))
    joined = targets.join(peers.select("target_id", "peer_id"), "target_id", "left").join(
        peer_values, "peer_id", "left"
    )
    return joined.groupBy("target_id").agg(
        F.count("peer_id").alias("peer_count"),
        F.avg("avg_possession").alias("mean_possession"),
        F.avg("pressing_intensity").alias("mean_pressing"),
    )


def team_peer_search(peers: DataFrame, summary: DataFrame) -> DataFrame:
    """Peers of every target with the target's peer count; a target without peers has one NULL row."""
    out = summary.select("target_id", "peer_count").join(peers, "target_id", "left")
    return out.select("target_id", "peer_rank", "peer_id", "possession_gap", "peer_count")
