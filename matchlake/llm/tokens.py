"""Token ids of a corpus in binary shards that can be read document by document.

A shard is a sequence of independent Zstandard frames, one per document, each
with a checksum of its content (the ids as little-endian unsigned 32-bit
integers). Two skippable frames follow: the documents' ids, and last the seek
table of the public Zstandard seekable format, with every frame's compressed
and raw size. A reader takes the table from the end of the file and
decompresses only the frames that it wants; any Zstandard tool can still
unpack the whole file.
"""

from __future__ import annotations

import os
import re
import struct
import unicodedata
import zlib
from array import array
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.common import slices
from matchlake.llm.wordids import Recent, WordIds

SKIPPABLE = 0x184D2A50  # first of the magic numbers for skippable frames
SEEK_TABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1  # ends every file in the seekable format
FOOTER = struct.Struct("<IBI")
WORDS = 600_000  # words remembered per worker
SEPARATORS = "[\x1c-\x1f]"  # white space when splitting, but not to tokenizers
SPECIAL = re.compile("[\u0130\u03a3]")  # letters whose lower case depends on more than themselves


@cache
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@cache
def _byte_letters() -> dict[int, int]:
    """Byte-level vocabularies spell each byte as a printable character: itself, or else the next one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {byte: 256 + i for i, byte in enumerate(sorted(set(range(256)) - printable))}


@cache
def _words(path: str) -> WordIds:
    """Remembered words of a tokenizer.

    A word of letters is one unit to the tokenizer, so after its normalization
    (composed characters, lower case) it goes straight to the vocabulary's
    merges. Full stops and commas after letters always stand alone. All other
    words take the tokenizer's whole way.
    """
    model = _tokenizer(path)
    merges = model.model

    def whole(text: str) -> bytes:
        return array("I", model.encode(text, add_special_tokens=False).ids).tobytes()

    def merged(letters: str) -> bytes:
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(_byte_letters())
        return array("I", [piece.id for piece in merges.tokenize(letters)]).tobytes()

    stems, tails = Recent(merged, WORDS), Recent(whole)

    def ids_of(word: str) -> bytes:
        stem = word.rstrip(".,")
        if not stem.isalpha() or not stem.isascii() and SPECIAL.search(stem):
            return whole(word)
        return stems[unicodedata.normalize("NFC", stem).lower()] + tails[word[len(stem) :]]

    return WordIds(ids_of, WORDS)


def encode(texts: pa.Array, tokenizer: str) -> list[bytes]:
    """Ids of each whole text as little-endian 32-bit integers, without special tokens added.

    For byte-level tokenizers that lower-case, drop white space and split
    letters from all else.
    """
    found = _words(tokenizer).spell(pc.utf8_split_whitespace(texts))
    for i in np.flatnonzero(np.asarray(pc.match_substring_regex(texts, SEPARATORS))):
        found[i] = array("I", _tokenizer(tokenizer).encode(texts[i].as_py(), add_special_tokens=False).ids).tobytes()
    return found


def _skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


class ShardWriter:
    """Writes one shard file. A retried task writes a file of its own; only those of finished tasks get listed."""

    def __init__(self, path: str):
        self.files, self.path = fs.FileSystem.from_uri(path)
        self.files.create_dir(self.path.rpartition("/")[0], recursive=True)
        self.file = self.files.open_output_stream(self.path, compression=None)
        self.pack = zstandard.ZstdCompressor(level=1, write_checksum=True, write_content_size=True)
        self.doc_ids, self.sizes = [], []

    def add(self, doc_id: int, ids: bytes) -> None:
        frame = self.pack.compress(ids)
        self.file.write(frame)
        self.doc_ids.append(doc_id)
        self.sizes.append((len(frame), len(ids)))

    def close(self) -> None:
        self.file.write(_skippable(SKIPPABLE, np.array(self.doc_ids, dtype="<i8").tobytes()))
        table = np.array(self.sizes + [(8 + 8 * len(self.doc_ids), 0)], dtype="<u4").tobytes()
        self.file.write(_skippable(SEEK_TABLE, table + FOOTER.pack(len(self.sizes) + 1, 0, SEEKABLE)))
        self.file.close()


class ShardReader:
    """Random access to the documents of a shard."""

    def __init__(self, path: str):
        files, path = fs.FileSystem.from_uri(path)
        self.file = files.open_input_file(path)
        size = self.file.size()
        count, _, magic = FOOTER.unpack(self.file.read_at(FOOTER.size, size - FOOTER.size))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = self.file.read_at(8 * count, size - FOOTER.size - 8 * count)
        self.sizes = np.frombuffer(table, dtype="<u4").reshape(-1, 2).astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes[:, 0])])
        ids = self.file.read_at(int(self.sizes[-1, 0]) - 8, int(self.starts[-2]) + 8)
        self.doc_ids = np.frombuffer(ids, dtype="<i8")
        self.unpack = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self.doc_ids)

    def read(self, place: int) -> bytes:
        """The ids of the document at ``place``; a damaged frame raises an error."""
        frame = self.file.read_at(int(self.sizes[place, 0]), int(self.starts[place]))
        return self.unpack.decompress(frame)


def write(docs: DataFrame, folder: str, tokenizer: str, end: int | None = None) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into shards below ``folder``, in ascending doc_id order.

    Each document's ids end with ``end`` if given. Null texts count as empty;
    repeated ids are all written, ordered by text; a null id is written as the
    smallest 64-bit integer and comes first. ``folder`` is on storage that all
    executors reach. Returns one row per shard: shard, path, documents, tokens.
    """
    closing = b"" if end is None else struct.pack("<I", end)
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")

    def write_shard(batches):
        from pyspark import TaskContext

        shard, writer, size = TaskContext.get().partitionId(), None, 0
        path = f"{folder}/shard-{shard:06d}-{TaskContext.get().taskAttemptId()}.ids.zst"
        for batch in batches:
            for part in slices(batch):
                writer = writer or ShardWriter(path)
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encode(part["text"], tokenizer), strict=True):
                    writer.add(doc_id, ids + closing)
                    size += len(ids + closing) // 4
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pylist([{"shard": shard, "path": path, "documents": len(writer.doc_ids), "tokens": size}])

    shards = docs.mapInArrow(write_shard, "shard long, path string, documents long, tokens long")
    return spark.createDataFrame(shards.toPandas().astype({"path": object}), shards.schema)


def read(shards: DataFrame) -> DataFrame:
    """Every document of the shards that :func:`write` listed, read back from the files.

    Per document: doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32, the checksum of its ids as little-endian 32-bit integers.
    """
    listed = shards.orderBy("shard").toPandas()
    listed["start"] = listed.tokens.cumsum() - listed.tokens
    spark = shards.sparkSession
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"

    def read_shard(batches):
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                shard, rows = ShardReader(path), []
                for place, doc_id in enumerate(shard.doc_ids.tolist()):
                    ids = shard.read(place)
                    rows.append((None if doc_id == -(2**63) else doc_id, start, len(ids) // 4, zlib.crc32(ids)))
                    start += len(ids) // 4
                yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"]).astype({"doc_id": "Int64"}), preserve_index=False)

    if not len(listed):
        return spark.createDataFrame([], schema)
    files = spark.createDataFrame(listed[["path", "start"]].astype({"path": object}), "path string, start long")
    return files.repartition(len(listed)).mapInArrow(read_shard, schema)
