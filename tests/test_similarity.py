"""Manager profiles, similar managers and their comparisons, against values worked out by hand."""

from __future__ import annotations

import math

import pytest

from matchlake.functions.columns import similarity_score
from matchlake.operators import similarity
from matchlake.operators.features import STYLE_FEATURES

COLUMNS = ["TEAM_ID", "SEASON", "TEAM_NAME", "MATCHES_PLAYED", *[c.upper() for c in STYLE_FEATURES],
           "CLUSTER", "STYLE_NAME", "MANAGER_NAME"]


def _styles(spark):
    # made-up team-seasons; all but possession and pressing are constant, so they scale to 0
    def row(team, matches, possession, pressing, manager, style="Balanced"):
        values = {"avg_possession": possession, "pressing_intensity": pressing, "avg_xg": 1.25}
        return (team, "2021/2022", f"T{team}", matches, *[values.get(c, 10.0) for c in STYLE_FEATURES], 0, style, manager)

    rows = [row(1, 5, 40.0, 0.5, "Ana"), row(2, 9, 60.0, 0.5, "Bo"), row(3, 7, 40.0, 1.5, "Bo", None),
            row(4, 8, 60.0, 1.5, None), row(5, 4, 99.0, 9.0, "Cy")]
    types = ["bigint", "string", "string", "bigint", *["double"] * len(STYLE_FEATURES), "int", "string", "string"]
    return spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(COLUMNS, types)))


@pytest.fixture(scope="module")
def built(spark):
    return similarity.build_manager_profiles(_styles(spark))


ANA, BO2, BO3, NONE4 = "Ana (T1 2021/2022)", "Bo (T2 2021/2022)", "Bo (T3 2021/2022)", "T4 Manager (T4 2021/2022)"


def test_profiles_are_scaled_over_the_kept_rows(built):
    rows = {r.profile_id: r for r in built.profiles.collect()}
    assert set(rows) == {ANA, BO2, BO3, NONE4}  # team 5 played too few matches
    possession, pressing = STYLE_FEATURES.index("avg_possession"), STYLE_FEATURES.index("pressing_intensity")
    for profile, want in {ANA: (-1, -1), BO2: (1, -1), BO3: (-1, 1), NONE4: (1, 1)}.items():
        scaled = rows[profile].scaled
        assert (scaled[possession], scaled[pressing]) == pytest.approx(want)
        assert sum(map(abs, scaled)) == pytest.approx(2)


def test_target_profiles_default_to_real_managers(built):
    got = {r.profile_id: (r.avg_possession, r.style_name) for r in similarity.target_profiles(built.profiles).collect()}
    assert got == {ANA: (40.0, "Balanced"), BO2: (60.0, "Balanced"), BO3: (40.0, "Unknown")}


def test_similar_managers_keep_the_nearest_profile_of_each(built):
    nearest = similarity.nearest_profiles(built.profiles)
    got = {(r.target_profile_id, r["rank"]): r for r in similarity.similar_managers(nearest).collect()}
    assert {k: r.similar_profile_id for k, r in got.items() if k[0] == ANA} == {(ANA, 1): BO2, (ANA, 2): NONE4}
    assert got[ANA, 1].distance == pytest.approx(2)
    assert got[ANA, 1].similarity_score == pytest.approx(100 / 3)
    assert got[ANA, 2].distance == pytest.approx(math.sqrt(8))
    assert {r["rank"] for r in similarity.similar_managers(nearest, k=1).collect()} == {1}


def test_similarity_score(spark):
    scores = spark.createDataFrame([(0.0,), (1.0,), (None,)], "d double")
    assert [r.s for r in scores.select(similarity_score(scores.d).alias("s")).collect()] == [100.0, 50.0, None]


def test_comparisons_of_a_target_with_its_matches(spark, built):
    similar = spark.createDataFrame([(ANA, 1, BO3)], "target_profile_id string, rank int, similar_profile_id string")
    metrics = {r.metric: (r.target_value, r.match_value) for r in similarity.metric_comparison(similar, built.profiles).collect()}
    assert metrics == {"Possession %": (40.0, 40.0), "Pressing Intensity": (0.5, 1.5), "Avg xG": (1.25, 1.25)}
    features = {r.feature: (r.target_scaled, r.match_scaled) for r in similarity.feature_comparison(similar, built.profiles).collect()}
    assert list(features) == similarity.FEATURE_LABELS
    assert features["Possession"] == pytest.approx((-1, -1)) and features["Pressing"] == pytest.approx((-1, 1))
    matrix = {(r.feature_label, r.column_rank): (r.manager_name, r.value) for r in similarity.comparison_matrix(similar, built).collect()}
    assert len(matrix) == 2 * len(STYLE_FEATURES)
    assert matrix["Pressing Intensity", 0] == ("Ana", pytest.approx(-1))
    assert matrix["Pressing Intensity", 1] == ("Bo", pytest.approx(1))
    assert matrix["Xg", 0] == ("Ana", 0.0)


def test_team_profiles_peers_and_their_summary(spark):
    # made-up season: three teams of one cluster with enough matches, one alone in another
    base = _styles(spark).first().asDict()
    rows = [(1, 12, 50.0, 0), (2, 11, 53.0, 0), (3, 20, 49.0, 0), (4, 15, 50.0, 1), (5, 10, 50.0, 0)]
    styled = [tuple((base | {"TEAM_ID": t, "TEAM_NAME": f"T{t}", "MATCHES_PLAYED": n, "AVG_POSSESSION": p, "CLUSTER": c})[k]
                    for k in COLUMNS) for t, n, p, c in rows]
    profiles = similarity.team_profiles(spark.createDataFrame(styled, _styles(spark).schema))
    peers = similarity.cluster_peers(profiles)
    summary = similarity.peer_summary(peers, profiles)
    name = "T{} (2021/2022)".format
    found = {(r.target_id, r.peer_rank): (r.peer_id, r.possession_gap, r.peer_count)
             for r in similarity.team_peer_search(peers, summary).collect()}
    assert found == {
        (name(1), 1): (name(3), 1.0, 2), (name(1), 2): (name(2), 3.0, 2),
        (name(2), 1): (name(1), 3.0, 2), (name(2), 2): (name(3), 4.0, 2),
        (name(3), 1): (name(1), 1.0, 2), (name(3), 2): (name(2), 4.0, 2),
        (name(4), None): (None, None, 0),
    }
    means = {r.target_id: r.mean_possession for r in summary.collect()}
    assert means == {name(1): 51.0, name(2): 49.5, name(3): 51.5, name(4): None}
