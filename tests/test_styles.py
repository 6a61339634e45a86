"""k-means styles: separated groups are recovered, every row is nearest its own mean,
and clusters are numbered by the centroid rule."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from matchlake.operators import styles
from matchlake.operators.features import STYLE_FEATURES


def _features(spark):
    rnd = random.Random(1)
    centres = [(40, 300), (60, 500), (50, 400), (50, 350)]
    pressing = [0.5, 0.5, 0.2, 0.9]
    rows = []
    for g, ((poss, passes), press) in enumerate(zip(centres, pressing)):
        for i in range(12):
            rows.append((g * 100 + i, f"Team {g}-{i}", "2021/2022", poss + rnd.random(), passes + rnd.random(),
                         10.0, 1.0, press + rnd.random() * 0.01, 0.1, 20.0))
    cols = ["team_id", "team_name", "season"] + STYLE_FEATURES
    return spark.createDataFrame(rows, cols), rows


def test_recovers_groups_and_numbering(spark):
    feats, rows = _features(spark)
    clustered = {r.team_id: r.cluster for r in styles.cluster_styles(feats).collect()}
    by_group = {}
    for team_id, cluster in clustered.items():
        by_group.setdefault(team_id // 100, set()).add(cluster)
    assert all(len(v) == 1 for v in by_group.values())
    numbering = {g: next(iter(v)) for g, v in by_group.items()}
    # group 1 has the highest possession (3), group 0 the lowest (1); of the middle two
    # group 2 presses less (2) and group 3 is the rest (0).
    assert numbering == {0: 1, 1: 3, 2: 2, 3: 0}


def test_rows_nearest_their_own_centroid(spark):
    feats, _ = _features(spark)
    model = styles.fit_style_model(feats)
    scaled = feats.withColumn("v", model.scaler.vector())
    rows = [(r.team_id, list(r.v)) for r in scaled.collect()]
    cluster = {r.team_id: r.cluster for r in model.assign(feats).collect()}
    assert set(cluster.values()) == {0, 1, 2, 3}
    members = {}
    for team_id, v in rows:
        members.setdefault(cluster[team_id], []).append(v)
    means = {c: [sum(col) / len(vs) for col in zip(*vs)] for c, vs in members.items()}
    for team_id, v in rows:
        own = math.dist(v, means[cluster[team_id]])
        assert all(own <= math.dist(v, m) + 1e-9 for m in means.values())


def test_fewer_rows_than_k(spark):
    feats, _ = _features(spark)
    few = feats.limit(3)
    clusters = [r.cluster for r in styles.cluster_styles(few).collect()]
    assert sorted(clusters) == [0, 1, 2]


def test_renumber_rule():
    cents = [[0.0, 0, 0, 0, 5.0, 0, 0], [2.0, 0, 0, 0, 0, 0, 0], [-3.0, 0, 0, 0, 0, 0, 0], [1.0, 0, 0, 0, 1.0, 0, 0]]
    assert styles.renumber_centroids(cents) == [0, 3, 1, 2]


def test_saved_model_labels_other_rows(spark, scratch_dir):
    feats, rows = _features(spark)
    fitted = styles.fit_style_model(feats)
    styles.model_rows(fitted, feats).write.parquet(f"{scratch_dir}/model")
    stored = spark.read.parquet(f"{scratch_dir}/model")
    assert sum(r.team_seasons for r in stored.collect()) == len(rows)
    loaded = styles.model_from_rows(stored)
    own = {r.team_id: r.cluster for r in fitted.assign(feats).collect()}
    assert {r.team_id: r.cluster for r in loaded.assign(feats).collect()} == own
    # a made-up new team-season, far out on possession only
    new = spark.createDataFrame([(9, "New", "2022/2023", 90.0, *rows[12][4:])], feats.schema)
    got = styles.assign_styles(loaded, new).first()
    scaled = [(v - m) / s if s else 0.0 for v, m, s in zip([90.0, *rows[12][4:]], loaded.scaler.means, loaded.scaler.stds)]
    assert (got.cluster, got.style_name) == (3, "High-Possession Dominators")
    assert math.isclose(got.distance, math.dist(scaled, loaded.centroids[3]), rel_tol=1e-9)


def test_model_without_rows_assigns_nothing(spark):
    feats, _ = _features(spark)
    none = feats.limit(0)
    loaded = styles.model_from_rows(styles.model_rows(styles.fit_style_model(none), none))
    assert {r.cluster for r in styles.assign_styles(loaded, feats).collect()} == {None}


def test_equal_rows_below_k_are_clusters_of_their_own(spark):
    feats, _ = _features(spark)
    one = feats.limit(1)
    few = one.union(one.withColumn("season", F.lit("2022/2023"))).union(feats.where("team_id = 105"))
    assert sorted(r.cluster for r in styles.cluster_styles(few).collect()) == [0, 1, 2]
