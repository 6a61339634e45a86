"""Team-season style features and their standardization."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.columns import safe_ratio, season_label

# The seven style features, in the order of every feature vector.
STYLE_FEATURES = [
    "avg_possession",
    "avg_passes",
    "avg_shots",
    "avg_xg",
    "pressing_intensity",
    "avg_shot_quality",
    "team_width",
]

NETWORK_FEATURES = ["unique_passers", "avg_connection_strength", "team_width", "team_depth"]


def team_season_stats(team_match: DataFrame, min_matches: int = 5, start_month: int = 8) -> DataFrame:
    """Per team and season with ``min_matches`` or more matches: means of match measures
    and means of per-match intensity ratios.

    All competitions of a season pool together; a NULL date gives a NULL
    season, which is its own group. Each ratio is NULL for a match whose
    denominator is 0 or NULL and is then skipped by the mean.
    """
    rows = team_match.withColumn("season", season_label(F.col("match_date"), start_month))
    g = rows.groupBy("team_id", "team_name", "season").agg(
        F.count_distinct("match_id").alias("matches_played"),
        F.avg("possession_pct").alias("avg_possession"),
        F.avg("total_passes").alias("avg_passes"),
        F.avg("total_shots").alias("avg_shots"),
        F.avg("total_team_xg").alias("avg_xg"),
        F.avg("total_pressures").alias("avg_pressures"),
        F.avg(safe_ratio(F.col("total_team_xg"), F.col("total_shots"))).alias("avg_shot_quality"),
        F.avg(safe_ratio(F.col("total_passes"), F.col("possession_pct"))).alias("passing_intensity"),
        F.avg(safe_ratio(F.col("total_pressures"), F.col("possession_pct"))).alias("pressing_intensity"),
    )
    return g.where(F.col("matches_played") >= min_matches)


def network_features(network: DataFrame, dim_match_df: DataFrame, start_month: int = 8) -> DataFrame:
    """Per team and season, the shape of the passing network.

    ``team_width`` is the sample standard deviation of passer x over edge
    rows (so each passer is weighted by its number of edges) and
    ``team_depth`` the same of passer y; x is the attacking axis.
    """
    seasons = dim_match_df.select("match_id", season_label(F.col("match_date"), start_month).alias("season"))
    rows = network.join(seasons, "match_id", "left")
    return rows.groupBy("team_id", "season").agg(
        F.count_distinct("passer_player_id").alias("unique_passers"),
        F.avg("pass_count").alias("avg_connection_strength"),
        F.stddev_samp("passer_x").alias("team_width"),
        F.stddev_samp("passer_y").alias("team_depth"),
    )


def team_season_features(stats: DataFrame, network: DataFrame) -> DataFrame:
    """Season stats with network features attached; missing network features are 0.

    Joined on team and season by equality, so a NULL season never matches.
    Ordered by season descending, then team name.
    """
    net = network.select(
        "team_id", "season", *[F.col(c).alias(f"_{c}") for c in NETWORK_FEATURES]
    )
    joined = stats.join(net, ["team_id", "season"], "left")
    out = joined.select(
        *stats.columns,
        F.coalesce(F.col("_unique_passers"), F.lit(0).cast("bigint")).alias("unique_passers"),
        *[
            F.coalesce(F.col(f"_{c}"), F.lit(0.0)).alias(c)
            for c in ["avg_connection_strength", "team_width", "team_depth"]
        ],
    )
    return out.orderBy(F.col("season").desc(), F.col("team_name").asc())


@dataclass(frozen=True)
class Scaler:
    """Fitted per-feature mean and population standard deviation."""

    columns: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]

    def scale(self, column: str, value: Column) -> Column:
        """Scale one value; a feature with deviation 0 scales to 0, NULL stays NULL."""
        i = self.columns.index(column)
        mean, std = self.means[i], self.stds[i]
        if std is None or std == 0.0:
            return F.when(value.isNotNull(), F.lit(0.0))
        return (value - F.lit(mean)) / F.lit(std)

    def vector(self, df_cols: list[Column] | None = None, fill_null: bool = True) -> Column:
        """The scaled feature array, NULL features filled with 0 first by default."""
        cols = df_cols or [F.col(c) for c in self.columns]
        if fill_null:
            cols = [_filled(c) for c in cols]
        return F.array(*[self.scale(name, c) for name, c in zip(self.columns, cols)])


def _filled(value: Column) -> Column:
    """NULL (and NaN) as 0."""
    return F.coalesce(F.nanvl(value.cast("double"), F.lit(None).cast("double")), F.lit(0.0))


def fit_scaler(df: DataFrame, columns: list[str] | None = None) -> Scaler:
    """Fit mean and population deviation of each column over all rows, NULLs as 0.

    One global aggregate with a map-side partial phase; only the fitted
    numbers (two per feature) return to the driver.
    """
    columns = list(columns or STYLE_FEATURES)
    aggs = []
    for c in columns:
        filled = _filled(F.col(c))
        aggs += [F.avg(filled).alias(f"m_{c}"), F.stddev_pop(filled).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    means = tuple(row[f"m_{c}"] for c in columns)
    stds = tuple(row[f"s_{c}"] for c in columns)
    return Scaler(tuple(columns), means, stds)


def standardize_features(features: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Scale the style features of every team-season to mean 0 and variance 1.

    NULL features become 0 first; each feature is then centred on its mean and
    divided by its population standard deviation over all rows.
    """
    scaler = fit_scaler(features, columns)
    return features.select("team_id", "team_name", "season", scaler.vector().alias("scaled"))
