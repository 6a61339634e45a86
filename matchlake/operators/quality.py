"""Data-quality checks. Each check returns the violating rows; an empty result passes.

The generic checks (not NULL, unique, relationship, accepted range and
values) work on any DataFrame; the named checks apply them to the staged
tables and marts, and :func:`quality_report` runs all fifteen configured
checks and reports failures per check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.features import STYLE_FEATURES

# ------------------------------------------------------------ generic checks


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with their count."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("occurrences") > 1)


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Composite keys that occur more than once; NULLs group together."""
    counts = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("occurrences") > 1)


def check_relationship(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no parent row."""
    keys = parent.select(F.col(key).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    rows = child.where(F.col(column).isNotNull())
    return rows.join(keys, rows[column] == keys["_key"], "left_anti")


def check_accepted_range(df: DataFrame, column: str, lo=None, hi=None) -> DataFrame:
    """Rows whose value lies outside the inclusive bounds; NULL passes."""
    value = F.col(column)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | (value < lo)
    if hi is not None:
        bad = bad | (value > hi)
    return df.where(value.isNotNull() & bad)


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose value is not in ``values``; NULL passes."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))


# -------------------------------------------------------------- named checks


def check_event_id_unique(stg: DataFrame) -> DataFrame:
    """Event ids occurring in more than one staged row (before whole-row dedup)."""
    return check_unique(stg, "event_id").select("event_id", "occurrences")


def check_event_not_null(stg: DataFrame) -> DataFrame:
    """Staged events with no event id or no match id, and which is missing."""
    rows = stg.where(F.col("event_id").isNull() | F.col("match_id").isNull())
    missing = (
        F.when(F.col("event_id").isNull() & F.col("match_id").isNull(), "both")
        .when(F.col("event_id").isNull(), "event_id")
        .otherwise("match_id")
    )
    return rows.select("event_id", "match_id", missing.alias("missing"))


def check_event_match_relationship(stg: DataFrame, stg_matches_df: DataFrame) -> DataFrame:
    """Staged events whose match id has no staged match."""
    return check_relationship(stg, "match_id", stg_matches_df, "match_id").select("event_id", "match_id")


def check_shot_xg_range(stg: DataFrame) -> DataFrame:
    """Staged events whose shot xG lies outside 0 to 1."""
    return check_accepted_range(stg, "shot_xg", 0, 1).select("event_id", "match_id", "shot_xg")


def check_match_keys(stg_matches_df: DataFrame) -> DataFrame:
    """NULL or repeated match ids and negative home scores among staged matches."""
    nulls = check_not_null(stg_matches_df, "match_id").select(
        F.lit("match_id not_null").alias("check"), "match_id", F.lit(None).cast("string").alias("detail")
    )
    repeats = check_unique(stg_matches_df, "match_id").select(
        F.lit("match_id unique").alias("check"), "match_id", F.col("occurrences").cast("string").alias("detail")
    )
    scores = check_accepted_range(stg_matches_df, "home_score", 0).select(
        F.lit("home_score min 0").alias("check"), "match_id", F.col("home_score").cast("string").alias("detail")
    )
    return nulls.unionByName(repeats).unionByName(scores)


def check_player_keys(stg_players_df: DataFrame) -> DataFrame:
    """NULL or repeated player ids among staged players."""
    nulls = check_not_null(stg_players_df, "player_id").select(
        F.lit("player_id not_null").alias("check"), "player_id", F.lit(1).cast("bigint").alias("occurrences")
    )
    repeats = check_unique(stg_players_df, "player_id").select(
        F.lit("player_id unique").alias("check"), "player_id", "occurrences"
    )
    return nulls.unionByName(repeats)


def check_player_match_grain(player_match: DataFrame) -> DataFrame:
    """Repeated (match, player) pairs, NULL match ids and negative goals in player match rows."""
    repeats = check_unique_combination(player_match, ["match_id", "player_id"]).select(
        F.lit("match_id player_id unique").alias("check"), "match_id", "player_id", "occurrences"
    )
    one = F.lit(1).cast("bigint").alias("occurrences")
    nulls = check_not_null(player_match, "match_id").select(
        F.lit("match_id not_null").alias("check"), "match_id", "player_id", one
    )
    goals = check_accepted_range(player_match, "total_goals", 0).select(
        F.lit("total_goals min 0").alias("check"), "match_id", "player_id", one
    )
    return repeats.unionByName(nulls).unionByName(goals)


RESULTS = ["Win", "Loss", "Draw"]


def check_team_match_values(team_match: DataFrame) -> DataFrame:
    """Unknown results and possession outside 0 to 100 in team match rows."""
    results = check_accepted_values(team_match, "match_result", RESULTS).select(
        F.lit("match_result accepted").alias("check"), "match_id", "team_id",
        F.col("match_result").alias("value"),
    )
    possession = check_accepted_range(team_match, "possession_pct", 0, 100).select(
        F.lit("possession_pct range").alias("check"), "match_id", "team_id",
        F.col("possession_pct").cast("string").alias("value"),
    )
    return results.unionByName(possession)


STYLE_INPUT_COLUMNS = ["TEAM_NAME", "SEASON", "MANAGER_NAME", "MATCHES_PLAYED"] + [
    c.upper() for c in STYLE_FEATURES
]


def check_style_input(styles: DataFrame, required: Sequence[str] = tuple(STYLE_INPUT_COLUMNS)) -> DataFrame:
    """Missing required columns (case-sensitive) and an empty style table."""
    spark = styles.sparkSession
    present = set(styles.columns)
    problems = [("missing column", c) for c in required if c not in present]
    if styles.limit(1).count() == 0:
        problems.append(("empty table", None))
    return spark.createDataFrame(problems, "problem string, item string")


# ------------------------------------------------------------------- report

CHECK_NAMES = [
    "stg_events.event_id not_null",
    "stg_events.event_id unique",
    "stg_events.match_id not_null",
    "stg_events.match_id relationship stg_matches.match_id",
    "stg_events.shot_xg range 0..1",
    "stg_matches.match_id not_null",
    "stg_matches.match_id unique",
    "stg_matches.home_score min 0",
    "stg_players.player_id not_null",
    "stg_players.player_id unique",
    "player_match_stats (match_id, player_id) unique",
    "player_match_stats.match_id not_null",
    "player_match_stats.total_goals min 0",
    "team_match_stats.match_result in Win/Loss/Draw",
    "team_match_stats.possession_pct range 0..100",
]


def _count_rows(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("check_name"), "failures")


def quality_report(
    stg: DataFrame,
    stg_matches_df: DataFrame,
    stg_players_df: DataFrame,
    player_match: DataFrame,
    team_match: DataFrame,
) -> DataFrame:
    """Run the fifteen configured checks; one row per check with its failure count.

    Row-level checks of one table are counted together in a single pass with
    ``count_if``; key checks count repeated values. Every check runs even if
    others fail. Staging checks see events before whole-row dedup.
    """
    ev_keys = stg.select("event_id", "match_id", "shot_xg")
    ev_row = ev_keys.agg(
        F.count_if(F.col("event_id").isNull()).alias("a"),
        F.count_if(F.col("match_id").isNull()).alias("b"),
        F.count_if((F.col("shot_xg") < 0) | (F.col("shot_xg") > 1)).alias("c"),
    ).select(
        F.inline(
            F.array(
                F.struct(F.lit(CHECK_NAMES[0]).alias("check_name"), F.col("a").alias("failures")),
                F.struct(F.lit(CHECK_NAMES[2]).alias("check_name"), F.col("b").alias("failures")),
                F.struct(F.lit(CHECK_NAMES[4]).alias("check_name"), F.col("c").alias("failures")),
            )
        )
    )
    m_row = stg_matches_df.agg(
        F.count_if(F.col("match_id").isNull()).alias("a"),
        F.count_if(F.col("home_score") < 0).alias("b"),
    ).select(
        F.inline(
            F.array(
                F.struct(F.lit(CHECK_NAMES[5]).alias("check_name"), F.col("a").alias("failures")),
                F.struct(F.lit(CHECK_NAMES[7]).alias("check_name"), F.col("b").alias("failures")),
            )
        )
    )
    pm_row = player_match.agg(
        F.count_if(F.col("match_id").isNull()).alias("a"),
        F.count_if(F.col("total_goals") < 0).alias("b"),
    ).select(
        F.inline(
            F.array(
                F.struct(F.lit(CHECK_NAMES[11]).alias("check_name"), F.col("a").alias("failures")),
                F.struct(F.lit(CHECK_NAMES[12]).alias("check_name"), F.col("b").alias("failures")),
            )
        )
    )
    tm_row = team_match.agg(
        F.count_if(F.col("match_result").isNotNull() & ~F.col("match_result").isin(RESULTS)).alias("a"),
        F.count_if((F.col("possession_pct") < 0) | (F.col("possession_pct") > 100)).alias("b"),
    ).select(
        F.inline(
            F.array(
                F.struct(F.lit(CHECK_NAMES[13]).alias("check_name"), F.col("a").alias("failures")),
                F.struct(F.lit(CHECK_NAMES[14]).alias("check_name"), F.col("b").alias("failures")),
            )
        )
    )
    parts = [
        ev_row,
        _count_rows(check_unique(ev_keys, "event_id"), CHECK_NAMES[1]),
        _count_rows(check_relationship(ev_keys, "match_id", stg_matches_df, "match_id"), CHECK_NAMES[3]),
        m_row,
        _count_rows(check_unique(stg_matches_df, "match_id"), CHECK_NAMES[6]),
        _count_rows(check_not_null(stg_players_df, "player_id"), CHECK_NAMES[8]),
        _count_rows(check_unique(stg_players_df, "player_id"), CHECK_NAMES[9]),
        _count_rows(check_unique_combination(player_match, ["match_id", "player_id"]), CHECK_NAMES[10]),
        pm_row,
        tm_row,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", "failures", (F.col("failures") == 0).alias("passed"))
