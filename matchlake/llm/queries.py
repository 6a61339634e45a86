"""The text operators applied to whole tables, each as a function of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm import alignment, editprint, extract, language, mixing, pieces, pivots, quality, secrets, simhash, tokens, topk, whitening
from matchlake.llm.common import new_folder, remainder, shuffles_freed, stored

DOCUMENT_END = 2  # id that closes each document in the token shards


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, from a classifier that learns from two thirds of the labels."""
    docs = _table(spark, root, "documents")
    held_out = remainder(F.col("doc_id"), 3) == 1
    model = quality.fit(docs, _table(spark, root, "labels").where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), model.score(docs["text"]).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, from filters that learn from four fifths of the documents."""
    docs = _table(spark, root, "documents")
    held_out = remainder(F.col("doc_id"), 5) == 0
    filters = language.fit(docs.where(~held_out))
    found = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), filters.identify(docs["text"]).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def token_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents written as token shards, and each one's place, length and checksum read back from the files."""
    docs = _table(spark, root, "documents")
    shards = tokens.write(docs, new_folder(spark, "tokens"), _tokenizer_file("word_bpe_49k.json"), DOCUMENT_END)
    return tokens.read(shards)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector id."""
    vectors = _table(spark, root, "embeddings")
    return topk.search(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by format and all spans."""
    return secrets.scan(_table(spark, root, "documents"))


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Edit-tolerant fingerprint of every document, compared with a half-replaced copy and with the next document.

    ``near_id`` names the group of near copies, confirmed by edit distance, that a document belongs to.
    """
    docs = _table(spark, root, "documents")
    with shuffles_freed(spark):
        rows = stored(editprint.compare_with_next(docs), "edit-prints")
        groups = editprint.near_groups(docs, rows)
    return rows.join(groups, "text_sha256").select(*[c for c in rows.columns if c != "text_sha256"], "near_id")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, root, "pages")
    found = pages.select("page_id", "url", extract.extracted(pages["html"]).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to the document's text again."""
    docs = _table(spark, root, "documents")
    return pieces.encode_and_verify(docs, _tokenizer_file("piece_bpe_32k.model"))


def cyclic_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Target sizes of sources that weigh 1, 2, 3, 1, 2, 3 ... in order of their names, null last."""
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    return mixing.targets(sizes, {source: 1 + i % 3 for i, source in enumerate(order)})


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of sources with weights 1, 2, 3 takes."""
    docs = _table(spark, root, "documents")
    measured = mixing.measure(docs, F.array("source"))
    sizes = mixing.source_sizes(measured)[1]
    quotas = cyclic_targets(sizes)
    names = [(None if s is None else s, sizes[s], quotas[s]) for s in sizes]
    known = spark.createDataFrame(names, "source string, source_size long, target double")
    known = known.select(mixing.members(F.array("source")).alias("pattern"), "source_size", "target")
    rows = mixing.copies(measured, mixing.plan(measured, quotas), F.col("pattern"), F.col("draw"), F.col("size"))
    rows = rows.join(F.broadcast(known), "pattern", "left")
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the near-duplicate group that it belongs to."""
    groups = simhash.near_groups(_table(spark, root, "documents"), shingle=3, bits=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's whitened values on the 32 leading components of all vectors."""
    vectors = _table(spark, root, "embeddings")
    rows = whitening.whiten(vectors.select("vec_id", whitening.whole_numbers(F.col("embedding")).alias("x")), k=32)
    return rows.withColumn("deviation", F.col("deviation").try_cast("long"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer and of a SentencePiece model go together in every document."""
    docs = _table(spark, root, "documents")
    return alignment.link_statistics(docs, _tokenizer_file("byte_bpe_50k.json"), _tokenizer_file("piece_bpe_32k.model"))


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate vectors of equal label: partners and group of every vector."""
    return pivots.near_vectors(_table(spark, root, "embeddings"), cosine=0.93)
