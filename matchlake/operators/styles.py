"""Playing styles: k-means clustering of team-seasons, style names and managers."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.columns import season_label
from matchlake.operators.features import STYLE_FEATURES, Scaler, fit_scaler

# Style name of each renumbered cluster (k = 4).
STYLE_NAMES = {
    0: "Balanced",
    1: "Counter-Attacking / Direct",
    2: "Slow-Tempo Positional",
    3: "High-Possession Dominators",
}

POSSESSION = STYLE_FEATURES.index("avg_possession")
PRESSING = STYLE_FEATURES.index("pressing_intensity")


def renumber_centroids(centroids: list[list[float]]) -> list[int]:
    """New cluster number of each centroid, by its position in feature space.

    For four centroids: the highest possession is 3, the lowest 1, and of the
    other two the lower pressing intensity is 2 and the last 0. For any other
    count, clusters are numbered by ascending possession. Ties break on the
    original index, so the numbering is deterministic.
    """
    idx = sorted(range(len(centroids)), key=lambda i: (centroids[i][POSSESSION], i))
    if len(centroids) != 4:
        out = [0] * len(centroids)
        for new, old in enumerate(idx):
            out[old] = new
        return out
    lowest, mid_a, mid_b, highest = idx
    mids = sorted([mid_a, mid_b], key=lambda i: (centroids[i][PRESSING], i))
    out = [0] * 4
    out[highest], out[lowest], out[mids[0]], out[mids[1]] = 3, 1, 2, 0
    return out


@dataclass(frozen=True)
class StyleModel:
    """A fitted style model: the scaler and the renumbered centroids (index = cluster).

    ``cost`` is the within-cluster sum of squares of the fit, NaN for a loaded model.
    """

    scaler: Scaler
    centroids: tuple[tuple[float, ...], ...]
    cost: float

    def assign(self, features: DataFrame) -> DataFrame:
        """Nearest centroid (ties to the lower index) and distance for every row."""
        if not self.centroids:
            return features.withColumn("distance", F.lit(None).cast("double")).withColumn(
                "cluster", F.lit(None).cast("int")
            )
        vec = self.scaler.vector()
        scored = features.withColumn("_v", vec)
        dists = []
        for c in self.centroids:
            sq = [F.pow(F.col("_v")[j] - F.lit(float(c[j])), 2) for j in range(len(c))]
            total = sq[0]
            for term in sq[1:]:
                total = total + term
            dists.append(F.sqrt(total))
        arr = F.array(*dists)
        return (
            scored.withColumn("_d", arr)
            .withColumn("distance", F.array_min("_d"))
            .withColumn("cluster", (F.array_position("_d", F.col("distance")) - 1).cast("int"))
            .drop("_v", "_d")
        )


def fit_style_model(
    features: DataFrame,
    k: int = 4,
    seed: int = 42,
    restarts: int = 10,
    max_iter: int = 100,
    parallel_starts: int = 10,
) -> StyleModel:
    """Fit k-means on the standardized features, keeping the best of ``restarts`` starts.

    Each start is a distributed MLlib k-means run with seed ``seed + i``; the
    one with the smallest within-cluster sum of squares wins (ties to the
    lower seed). Up to ``parallel_starts`` starts run as concurrent Spark jobs
    over the same cached vectors. Only centroids and costs come back to the
    driver. With fewer distinct rows than ``k``,
    every distinct row is its own centroid.
    """
    scaler = fit_scaler(features)
    vectors = features.select(array_to_vector(scaler.vector()).alias("features")).persist()
    try:
        distinct_rows = vectors.distinct().limit(k).collect()
        if len(distinct_rows) < k:
            centroids = [list(r["features"]) for r in distinct_rows]
            best_cost = 0.0
        else:

            def start(i: int):
                km = KMeans(k=k, seed=seed + i, maxIter=max_iter, tol=1e-9, featuresCol="features")
                model = km.fit(vectors)
                used = sum(1 for size in model.summary.clusterSizes if size > 0)
                centers = [list(c) for c in model.clusterCenters()]
                return i, model.summary.trainingCost, centers, used

            with ThreadPoolExecutor(max_workers=min(restarts, parallel_starts)) as pool:
                runs = list(pool.map(start, range(restarts)))
            complete = [r for r in runs if r[3] >= min(k, len(r[2]))]
            if not complete:
                raise RuntimeError("k-means produced no start that used every cluster")
            _, best_cost, centroids, _ = min(complete, key=lambda r: (r[1], r[0]))
    finally:
        vectors.unpersist()
    order = renumber_centroids(centroids)
    renumbered = [None] * len(centroids)
    for old, new in enumerate(order):
        renumbered[new] = tuple(float(x) for x in centroids[old])
    return StyleModel(scaler, tuple(renumbered), best_cost)


def model_rows(model: StyleModel, features: DataFrame) -> DataFrame:
    """A fitted model as a table: one row per cluster that holds any of ``features``.

    The centroid is the mean of the cluster's scaled rows; the means and
    deviations that scale them are the same on every row.
    """
    size = len(model.scaler.columns)
    scaled = model.assign(features).select("cluster", model.scaler.vector().alias("scaled"))
    rows = scaled.where(F.col("cluster").isNotNull()).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("team_seasons"),
        F.array(*[F.avg(F.col("scaled")[i]) for i in range(size)]).alias("centroid"),
    )
    fitted = [
        F.array(*[F.lit(value).cast("double") for value in values]).alias(name)
        for name, values in [("feature_means", model.scaler.means), ("feature_deviations", model.scaler.stds)]
    ]
    return rows.select("cluster", style_name(F.col("cluster")).alias("style_name"), "team_seasons", "centroid", *fitted)


def model_from_rows(rows: DataFrame) -> StyleModel:
    """The model that :func:`model_rows` described; without rows it assigns no cluster.

    A cluster number missing from the rows keeps its place but is never the nearest.
    """
    saved = {row.cluster: row for row in rows.collect()}  # one row per cluster
    if not saved:
        unknown = (None,) * len(STYLE_FEATURES)
        return StyleModel(Scaler(tuple(STYLE_FEATURES), unknown, unknown), (), 0.0)
    one = next(iter(saved.values()))
    nowhere = (float("inf"),) * len(STYLE_FEATURES)
    centroids = tuple(tuple(saved[i].centroid) if i in saved else nowhere for i in range(max(saved) + 1))
    scaler = Scaler(tuple(STYLE_FEATURES), tuple(one.feature_means), tuple(one.feature_deviations))
    return StyleModel(scaler, centroids, float("nan"))


def cluster_styles(features: DataFrame, k: int = 4, seed: int = 42, restarts: int = 10) -> DataFrame:
    """Group team-seasons into ``k`` playing styles by k-means, best of ``restarts`` starts."""
    return clusters(fit_style_model(features, k, seed, restarts), features, k)


def clusters(model: StyleModel, features: DataFrame, k: int = 4) -> DataFrame:
    """Cluster of each team-season the model was fitted on.

    Fewer than ``k`` of them are a cluster each, equal ones too, numbered by
    possession like the clusters of a small model.
    """
    keys = ["team_id", "team_name", "season"]
    if features.limit(k).count() == k:
        return model.assign(features).select(*keys, "cluster")
    order = Window.orderBy(model.scaler.vector()[POSSESSION], *keys)
    return features.select(*keys, (F.row_number().over(order) - 1).cast("int").alias("cluster"))


def assign_styles(model: StyleModel, features: DataFrame, names: dict[int, str] | None = None) -> DataFrame:
    """Apply a fitted style model to new team-seasons without refitting."""
    assigned = model.assign(features)
    named = assigned.withColumn("style_name", style_name(F.col("cluster"), names))
    return named.select("team_id", "team_name", "season", "cluster", "style_name", "distance")


def style_name(cluster, names: dict[int, str] | None = None):
    """Style name of a cluster number; NULL for a number without a name."""
    names = names or STYLE_NAMES
    pairs = []
    for key, value in sorted(names.items()):
        pairs += [F.lit(int(key)), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), cluster)


def cluster_sizes(clustered: DataFrame) -> DataFrame:
    """Number of team-seasons in each cluster, largest first."""
    sizes = clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("team_seasons"))
    return sizes.orderBy(F.col("team_seasons").desc(), F.col("cluster").asc())


def cluster_profiles(clustered: DataFrame) -> DataFrame:
    """Mean of each unscaled style feature per cluster, NULLs skipped (not filled)."""
    return clustered.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in STYLE_FEATURES])


def label_styles(clustered: DataFrame, names: dict[int, str] | None = None) -> DataFrame:
    """Attach a style name to every clustered team-season."""
    return clustered.withColumn("style_name", style_name(F.col("cluster"), names))


def styles_for_teams(styles: DataFrame, team_names: list[str]) -> DataFrame:
    """Style rows of the requested team names (exact match), all seasons."""
    return styles.where(F.col("team_name").isin(list(team_names)))


def attach_managers(
    features: DataFrame,
    dim_match_df: DataFrame,
    dim_manager_df: DataFrame,
    start_month: int = 8,
) -> DataFrame:
    """Name the manager of each team-season: the one listed first in most of its matches.

    Ties go to the lowest manager id; all three columns are NULL when no
    manager is known for the team-season.
    """
    sides = dim_match_df.select(
        "match_id",
        season_label(F.col("match_date"), start_month).alias("season"),
        F.inline(
            F.array(
                F.struct(F.col("home_team_id").alias("team_id"), F.col("home_manager_id").alias("manager_id")),
                F.struct(F.col("away_team_id").alias("team_id"), F.col("away_manager_id").alias("manager_id")),
            )
        ),
    ).where(F.col("manager_id").isNotNull())
    counts = sides.groupBy("team_id", "season", "manager_id").agg(
        F.count_distinct("match_id").alias("manager_matches")
    )
    best = Window.partitionBy("team_id", "season").orderBy(
        F.col("manager_matches").desc(), F.col("manager_id").asc()
    )
    top = counts.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1).drop("_r")
    names = dim_manager_df.select("manager_id", "manager_name")
    out = features.select("team_id", "season").join(top, ["team_id", "season"], "left")
    out = out.join(names, "manager_id", "left")
    return out.select("team_id", "season", "manager_id", "manager_matches", "manager_name")


TEAM_STYLE_COLUMNS = [
    "team_id", "season", "team_name", "matches_played", "avg_possession", "avg_passes",
    "avg_shots", "avg_xg", "avg_pressures", "avg_shot_quality", "passing_intensity",
    "pressing_intensity", "unique_passers", "avg_connection_strength", "team_width",
    "team_depth", "cluster", "style_name", "manager_name",
]


def team_styles(labelled: DataFrame, managers: DataFrame) -> DataFrame:
    """The style table: labelled team-season features with the season's manager name."""
    names = managers.select("team_id", "season", "manager_name")
    out = labelled.join(names, ["team_id", "season"], "left")
    return out.select(*TEAM_STYLE_COLUMNS)
