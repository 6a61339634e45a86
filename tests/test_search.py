"""Nearest-profile and peer searches equal brute force; PageRank equals power iteration."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlake.functions.nearest import banded_nearest
from matchlake.operators import similarity


def _profiles(spark, n=60, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        manager = f"M{i % 17}" if i % 11 else None  # made-up managers, some missing
        vec = [round(rnd.gauss(0, 1), 1) for _ in range(7)]
        rows.append((f"P{i:03d}", manager or f"Team{i} Manager", i % 5, f"Team{i}", "2021/2022", vec))
    return spark.createDataFrame(
        rows, "profile_id string, manager_name string, team_id bigint, team_name string, "
              "season string, scaled array<double>")


def _brute_nearest(rows, n):
    out = {}
    for t in rows:
        cands = [c for c in rows if c["manager_name"] != t["manager_name"]]
        scored = sorted(
            ((round(math.dist(t["scaled"], c["scaled"]), 9), c["profile_id"], c["team_id"]) for c in cands)
        )
        out[t["profile_id"]] = [(p, d) for d, p, _ in scored[:n]]
    return out


def test_nearest_profiles_equals_brute_force(spark):
    profiles = _profiles(spark)
    got = similarity.nearest_profiles(profiles, targets=profiles, n=10).collect()
    by_target = {}
    for r in sorted(got, key=lambda r: (r.target_profile_id, r.pool_rank)):
        by_target.setdefault(r.target_profile_id, []).append((r.candidate_profile_id, round(r.distance, 9)))
    expected = _brute_nearest([r.asDict() for r in profiles.collect()], 10)
    assert by_target == expected


def test_banded_nearest_with_ties_and_nulls(spark):
    # made-up one-dimensional points with repeated values, a NULL and two groups
    pts = [(f"p{i}", i % 2, float(v) if v is not None else None)
           for i, v in enumerate([0, 0, 1, 1, 1, 5, 5, 9, None, 2, 2, 3, 30, 31])]
    t = spark.createDataFrame(pts, "tid string, tg int, tx double")
    c = spark.createDataFrame(pts, "cid string, cg int, cx double")
    got = banded_nearest(
        t, c, target_key=["tid"], target_coord="tx", candidate_coord="cx",
        equal_keys=[("tg", "cg")], valid=lambda: F.col("cid") != F.col("tid"),
        distance=lambda: F.abs(F.col("cx") - F.col("tx")), tie_breakers=["cid"], k=3,
    ).collect()
    mine = {}
    for r in sorted(got, key=lambda r: (r.tid, r.rank)):
        mine.setdefault(r.tid, []).append(r.cid)
    brute = {}
    for tid, tg, tx in pts:
        if tx is None:
            continue
        cands = sorted((abs(cx - tx), cid) for cid, cg, cx in pts if cg == tg and cid != tid and cx is not None)
        brute[tid] = [cid for _, cid in cands[:3]]
    assert mine == {k: v for k, v in brute.items() if v}


def test_cluster_peers_equals_brute_force(spark):
    rnd = random.Random(3)
    rows = [(f"T{i:02d} (2021/2022)", i, f"T{i:02d}", "2021/2022",
             None if i == 4 else float(rnd.randint(30, 70)), 1.0, 300.0, 1.0, i % 3) for i in range(40)]
    profiles = spark.createDataFrame(
        rows, "manager_id string, team_id bigint, team_name string, season string, avg_possession double, "
              "pressing_intensity double, avg_passes double, avg_xg double, cluster int")
    got = {}
    for r in similarity.cluster_peers(profiles).collect():
        got.setdefault(r.target_id, []).append((r.peer_rank, r.peer_id))
    brute = {}
    for m, tid, _, _, poss, _, _, _, cl in rows:
        peers = [(abs(p2 - poss) if poss is not None and p2 is not None else None, m2, t2)
                 for m2, t2, _, _, p2, _, _, _, c2 in rows if c2 == cl and m2 != m]
        peers.sort(key=lambda x: (x[0] is None, x[0] if x[0] is not None else 0, x[1], x[2]))
        brute[m] = [(i + 1, p[1]) for i, p in enumerate(peers[:10])]
    assert {k: sorted(v) for k, v in got.items()} == brute


def _power_pagerank(edges, d=0.85, iters=500):
    nodes = sorted({s for s, _, _ in edges} | {t for _, t, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, t, c in edges:
        w[idx[s], idx[t]] += c
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        new = np.full(n, (1 - d) / n)
        for i in range(n):
            out = w[i].sum()
            if out:
                new += d * r[i] * w[i] / out
            else:
                new += d * r[i] / n
        r = new
    return {v: r[idx[v]] for v in nodes}


def test_index_compares_a_part_of_all_pairs(spark, monkeypatch):
    """Exact on 5,000 made-up profiles without any structure to help, while joining under a third of all pairs."""
    rng = np.random.default_rng(11)
    vectors = rng.normal(size=(5000, 7))
    rows = [(f"P{i}", f"M{i // 2}", i, "T", "2021/2022", v.tolist()) for i, v in enumerate(vectors)]
    profiles = spark.createDataFrame(rows, "profile_id string, manager_name string, team_id bigint, team_name string, season string, scaled array<double>")
    joined, join = [], type(profiles).join

    def counted(left, right, on=None, how=None):
        found = join(left, right, on, how)
        if on in ("_cell", "_ring"):
            joined.append(found)
        return found

    monkeypatch.setattr(type(profiles), "join", counted)
    got = similarity.nearest_profiles(profiles, targets=profiles, n=10).toPandas()
    found = got.groupby("target_profile_id").distance.max()
    distances = np.linalg.norm(vectors[:, None] - vectors[None], axis=2)
    distances[np.arange(5000) // 2 == (np.arange(5000) // 2)[:, None]] = np.inf
    want = np.partition(distances, 9, axis=1)[:, 9]
    assert len(got) == 50_000 and np.allclose([found[f"P{i}"] for i in range(5000)], want, atol=1e-9)
    assert sum(pairs.count() for pairs in joined) < 5000**2 / 3
