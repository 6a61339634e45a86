"""The text jobs and the corpus pipeline on whole tables, against plain counts and held-out labels."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from matchlake.llm import pieces, queries, secrets


def _crc(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode())


def test_languages_of_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet").where("lang is not null and text rlike '[a-zA-Z]'").collect()}
    rows = queries.document_languages(spark, root).collect()
    assert all(r.held_out == (_crc(r.doc_id) % 5 == 0) for r in rows)
    judged = [r.lang_pred == known[r.doc_id] for r in rows if r.held_out and r.doc_id in known]
    assert len(set(known.values())) > 2 and len(judged) > 100 and np.mean(judged) > 0.97


def test_quality_of_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    known = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").where("quality is not null").collect()}
    rows = queries.quality_scores(spark, root).collect()
    assert all(r.held_out == (_crc(r.doc_id) % 3 == 1) and r.predicted == (r.score >= 0.5) for r in rows)
    judged = [r.predicted == known[r.doc_id] for r in rows if r.held_out and r.doc_id in known]
    assert len(judged) > 50 and np.mean(judged) > 0.95


def test_mix_comes_near_targets_counted_plainly(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet").collect()
    sizes = {d.doc_id: len(re.findall("[^ \t-\r]+", d.text or "")) for d in docs}
    by_source = Counter()
    for d in docs:
        by_source[d.source] += sizes[d.doc_id]
    taken, source = Counter(), {d.doc_id: d.source for d in docs}
    rows = queries.source_mix(spark, root).collect()
    for r in rows:
        assert r.size == sizes[r.doc_id] and r.source_size == by_source[source[r.doc_id]] and r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
    target = {source[r.doc_id]: r.target for r in rows}
    assert sum(target.values()) == pytest.approx(sum(by_source.values()))
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] for s in target)


def test_pipeline_keeps_one_of_each_group_and_no_secret(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = [(r.doc_id, r.text) for r in pieces.decode(corpus_pipeline.run(spark, root), path).collect()]
    copies = Counter(rows)
    texts = [text for _, text in copies]
    assert rows and max(copies.values()) <= 3 and len(set(texts)) == len(texts)
    assert all(text == secrets.redact(docs[doc_id]) for doc_id, text in copies)
