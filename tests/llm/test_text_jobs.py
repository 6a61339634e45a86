"""Whole operators on small tables with nulls, repeated rows, ties and clashing column names."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlake.llm import editprint, language, mixing, pieces, quality, secrets, simhash, tokens, topk

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept int, copies int"


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdefghij"), 5)) for _ in range(300)]
    texts = [" ".join(rng.choice(words, 60)) for _ in range(40)]
    texts[7], texts[8], texts[9] = texts[3], None, ""
    rows = [(i, text, "x", None if i % 5 == 0 else f"s{i % 5}", 1, 0, 0) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, None, None, None, None, None, None)], SCHEMA).repartition(3)


def test_shards_give_back_every_document_in_order(docs, spark, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    shards = tokens.write(docs, scratch_dir, path, end=2)
    found = tokens.read(shards).orderBy("start").collect()
    texts = sorted(docs.collect(), key=lambda r: (-1 if r.doc_id is None else r.doc_id, r.text or ""))
    ids = [[*tokens._tokenizer(path).encode(r.text or "", add_special_tokens=False).ids, 2] for r in texts]
    assert [r.doc_id for r in found] == [r.doc_id for r in texts]
    assert [r.ids_crc32 for r in found] == [zlib.crc32(np.array(i, "<u4").tobytes()) for i in ids]
    assert [r.start for r in found] == np.cumsum([0, *map(len, ids)])[:-1].tolist()
    assert tokens.read(tokens.write(docs.limit(0), f"{scratch_dir}/none", path)).count() == 0


def test_search_equals_brute_force_with_ties(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (120, 4)) / 8
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, (500, None), (501, [1.0, float("nan")])], "vec_id long, embedding array<float>")
    found = topk.search(table, table.where("vec_id % 10 = 0"), k=7).orderBy("query_id", "rank").collect()
    whole = np.floor(vectors * 1024).astype(int)
    want = []
    for q in range(0, 120, 10):
        order = sorted((i for i in range(120) if i != q), key=lambda i: (-int(whole[q] @ whole[i]), i))[:7]
        want += [(q, rank + 1, i, int(whole[q] @ whole[i])) for rank, i in enumerate(order)]
    assert [tuple(row) for row in found] == want
    assert topk.search(table.limit(0), table.limit(0)).count() == 0


def test_near_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 1500, dtype=np.uint64)
    near = base[:500] ^ (np.uint64(1) << rng.integers(0, 64, 500).astype(np.uint64))
    near2 = near[:200] ^ np.uint64(0b111 << 30)
    points = np.unique(np.concatenate([base, near, near2]))
    for half in simhash.HALVES:
        tree = simhash.Tree(half, 1)
        tree.root = tree.grow(points, 100)
        shared = {(a, b) for _, at in tree.route(points) for a in at for b in at[np.bitwise_count((points[at] ^ points[a]) & half) <= 1]}
        close = np.argwhere(np.bitwise_count((points[:, None] ^ points[None, :]) & half) <= 1)
        assert set(map(tuple, close.tolist())) == shared and tree.shards > 5
    table = spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "fingerprint long")
    found = simhash.components(simhash.near_links(table, 3)).collect()
    root = {row.node: row.root for row in found}
    group = [root.get(int(p), int(p)) for p in points.view(np.int64)]
    for a, b in np.argwhere(np.bitwise_count(points[:, None] ^ points[None, :]) <= 3):
        assert group[a] == group[b]
    assert len(set(group)) == 1500


def test_one_document_of_each_group_stays(docs):
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    ids = sorted(row.doc_id for row in kept.collect() if row.doc_id is not None)
    assert ids == [i for i in range(40) if i not in (7, 9)]
    assert kept.where("doc_id is null").count() == 1


def test_mix_meets_targets_and_repeats_rows(docs):
    docs = docs.withColumn("copies_pattern", F.lit(1))
    mix = mixing.mixed(docs, F.array("source"), lambda sizes: {s: 2.5 * n if s else n / 2 for s, n in sizes.items()})
    assert mix.columns == docs.columns
    taken = {r.source: r.n for r in mix.groupBy("source").agg(F.sum(mixing.words(F.col("text"))).alias("n")).collect()}
    sizes = {r.source: r.n for r in docs.groupBy("source").agg(F.sum(mixing.words(F.col("text"))).alias("n")).collect()}
    assert all(abs(taken[s] - (2.5 * n if s else n / 2)) <= 60 for s, n in sizes.items())
    assert mix.groupBy("doc_id", "text").count().agg(F.max("count")).first()[0] <= 6  # one row comes twice


def test_mix_fills_the_gap_before_a_long_document(spark):
    """Long documents lie at the cut; many small ones behind them must fill what they leave."""
    rows = [("a", 200, i * 10**12) for i in range(1000)] + [("a", 100_000, 500 * 10**12 + 1), ("b", 7, 5), ("b", 9, 6)]
    rows += [("c", 5000 - i, i) for i in range(300)] + [("c", 1, 1000 + i) for i in range(3000)]
    measured = spark.createDataFrame(rows, "pattern string, size long, draw long")
    measured = measured.withColumn("pattern", F.concat(F.lit('["'), "pattern", F.lit('"]')))
    planned = mixing.plan(measured, {"a": 150_000, "b": 10, "c": 7400})
    taken = mixing.copies(measured, planned, F.col("pattern"), F.col("draw"), F.col("size"))
    found = {r.pattern: r.n for r in taken.groupBy("pattern").agg(F.sum(F.col("size") * F.col("copies")).alias("n")).collect()}
    assert found == {'["a"]': 150_000, '["b"]': 7, '["c"]': 7400}


def test_following_document_is_found_across_ranges(docs):
    found = {row.doc_id: row for row in editprint.compare_with_next(docs).collect()}
    assert len(found) == 41 and editprint.compare_with_next(docs).count() == docs.count()
    assert found[10].near_next == 0.0 and found[9].near_next == 1.0  # the next of 9 is null, which counts as empty


def test_near_copy_groups_equal_brute_force(spark, monkeypatch):
    """Made-up texts with edited copies, and 30 copies of one text that share most keys."""
    monkeypatch.setattr(editprint, "BLOCK", 7)
    rng = np.random.default_rng(8)
    texts = ["".join(rng.choice(list("abcdefghij "), 600)) for _ in range(30)]
    for i in [*range(0, 30, 2), *[1] * 30]:
        at = int(rng.integers(0, 590))
        texts.append(texts[i][:at] + "xyz"[: i % 3 + 1] + texts[i][at + 2 :])
    rows = [(i * 7 % 101, text) for i, text in enumerate([*texts, texts[0], "", None])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    one = spark.createDataFrame(sorted({text or "" for _, text in rows}), "string").toDF("text")
    both = one.crossJoin(one.select(F.col("text").alias("other"))).where("text < other")
    both = both.where("levenshtein(text, other) <= floor(greatest(length(text), length(other)) * 0.02D)").collect()
    group = {text or "": {text or ""} for _, text in rows}
    for link in both:
        joined = group[link.text] | group[link.other]
        group.update(dict.fromkeys(joined, joined))
    want = {hashlib.sha256(text.encode()).hexdigest(): min(i for i, other in rows if (other or "") in group[text]) for text in group}
    found = editprint.near_groups(table, editprint.compare_with_next(table)).collect()
    assert len(both) > 400 and len(found) == len(want) and {r.text_sha256: r.near_id for r in found} == want


def test_keys_that_one_text_has_alone_are_not_stored(spark, monkeypatch):
    """Made-up texts without near copies, and two that are near copies of each other."""
    kept, store = {}, editprint.stored
    monkeypatch.setattr(editprint, "stored", lambda df, name: kept.setdefault(name, store(df, name)))
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(list("abcdefghij "), 900)) for _ in range(20)]
    table = spark.createDataFrame([*enumerate(texts), (20, texts[0][:500] + "x" + texts[0][500:])], "doc_id long, text string")
    found = editprint.near_groups(table, editprint.compare_with_next(table)).collect()
    assert len({r.near_id for r in found}) == 20 and 0 < kept["near-keys"].count() <= 2 * len(editprint.KEYS)


def test_a_large_family_is_not_compared_pair_by_pair(spark, monkeypatch):
    """Made-up versions of one text, each too different from the others for a link, and near copies of two versions."""
    pairs, store = [], editprint.stored

    def counted(df, name):
        kept = store(df, name)
        if name == "near-pairs":
            pairs.append(kept.count())
        return kept

    monkeypatch.setattr(editprint, "stored", counted)
    rng = np.random.default_rng(4)
    base = rng.choice(list("abcdefghij "), 900)
    texts = []
    for _ in range(80):
        version = base.copy()
        version[rng.choice(900, 22, replace=False)] = rng.choice(list("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), 22)
        texts.append("".join(version))
    rows = [*enumerate(["".join(base), *texts]), (81, texts[0][:400] + "x" + texts[0][400:]), (82, texts[1][:500] + texts[1][505:])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    prints = editprint.compare_with_next(table)
    found = prints.join(editprint.near_groups(table, prints), "text_sha256").select("doc_id", "near_id").collect()
    assert dict(found) == {i: {81: 1, 82: 2}.get(i, i) for i in range(83)}
    assert sum(pairs) < 83 * 82 / 2 / 4


def test_near_copies_of_few_and_odd_rows(spark):
    """No rows, no links, repeated rows, and a null id, which comes last."""
    text = "a made-up line about nothing much, long enough for one edit to be allowed "
    for rows, want in ([], set()), ([(1, "x")], {1}), ([(None, text), (5, text + "!"), (5, text + "!"), (None, "alone")], {5, None}):
        table = spark.createDataFrame(rows, "doc_id long, text string")
        found = editprint.near_groups(table, editprint.compare_with_next(table)).collect()
        assert {r.near_id for r in found} == want


def test_every_row_gets_a_result(docs, spark):
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        model = quality.fit(docs, known)
        scores = [r.s for r in docs.select(model.score(docs["text"]).alias("s")).collect()]
        assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    filters = language.fit(docs)
    found = docs.select("text", filters.identify(docs["text"]).alias("f")).collect()
    assert all(r.f.lang_pred == ("x" if r.text else "und") for r in found)
    assert secrets.scan(docs).count() == docs.count()
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert pieces.encode_and_verify(docs, path).where("exact").count() == docs.count()
    back = pieces.decode(pieces.encode(docs, path), path)
    assert back.exceptAll(docs.select("doc_id", F.coalesce("text", F.lit("")))).count() == 0
