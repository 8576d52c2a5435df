"""Token ids of a corpus as binary files with keyed access, for training loaders.

A shard is two files. ``NAME.ids`` holds the ids of its documents one after
another, as little-endian unsigned integers of 16 bits (32 for a vocabulary
over 65,536) and nothing else. ``NAME.idx`` (a NumPy archive) maps a document
key to its place in them by a minimal perfect hash. Shards follow the order of
doc_id, and a manifest table lists them with the keys they span, so that a
look-up opens one shard.

Only files named in the manifest count: a lost or repeated task leaves files
that no manifest row names.
"""

from __future__ import annotations

import io
import os
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from lzaudit.llm.key_index import KeyIndex
from lzaudit.llm.text import read
from lzaudit.llm.tokenization import END_ID, encoder
from lzaudit.sources.storage import run_dir, write_table

# A shard is closed once it holds so many ids, so that a reader can hold it whole.
SHARD_IDS = 1 << 24

# first_key and last_key are null in a shard whose rows all lack a key.
MANIFEST = "part int, shard int, path string, n_docs long, n_ids long, first_key long, last_key long"
_MANIFEST_ROW = pa.schema([
    ("part", pa.int32()), ("shard", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_ids", pa.int64()),
    ("first_key", pa.int64()), ("last_key", pa.int64()),
])
_STORED = "doc_id long, position long, n_tokens long, ids_crc32 long"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def _qualified(spark: SparkSession, path: str) -> str:
    """The path with the file system that Spark takes it to be on, so that executors write to the same one."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).makeQualified(path).toString()


class Shard:
    """One shard, opened for look-ups; ids come as NumPy arrays without reading the rest."""

    def __init__(self, path: str):
        files, at = _open(path)
        with files.open_input_file(f"{at}.idx") as f:
            index = np.load(io.BytesIO(f.read()))
        self.offsets, self.keys, self.first = index["offsets"], index["keys"], index["first"]
        self.dtype = np.dtype(str(index["dtype"]))
        self.index = KeyIndex.of(index["bits"], index["sizes"], index["prints"])
        self.ids = files.open_input_file(f"{at}.ids")

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def document(self, k: int) -> np.ndarray:
        """The ids of the shard's k-th document, its end id last."""
        start, end = self.offsets[k : k + 2].tolist()
        return np.frombuffer(self.ids.read_at((end - start) * self.dtype.itemsize, start * self.dtype.itemsize), self.dtype)

    def find(self, doc_ids: np.ndarray) -> np.ndarray:
        """Places of keys in the shard (of the first, where documents share a key), or -1."""
        number = self.index.find(doc_ids)
        return np.where(number >= 0, self.first[number], -1) if len(self.first) else number


class TokenFiles:
    """Keyed access to all shards, for a training loader.

    ``manifest`` holds the collected rows of the manifest, one a shard.
    """

    def __init__(self, manifest: Iterable[Row], open_shards: int = 8):
        keyed = sorted((row.last_key, row.first_key, row.path) for row in manifest if row.last_key is not None)
        self.last, self.spans = [last for last, _, _ in keyed], keyed
        self._shard = lru_cache(open_shards)(Shard)

    def ids(self, doc_id: int) -> np.ndarray | None:
        """The ids of a document (of the first, where documents share a key), its end id last; nothing for an unknown key."""
        at = bisect_left(self.last, doc_id)
        if at == len(self.last) or doc_id < self.spans[at][1]:
            return None
        shard = self._shard(self.spans[at][2])
        place = int(shard.find(np.array([doc_id], np.int64))[0])
        # The index takes one stranger in 2**32 for a key it holds; the stored keys tell.
        known = place >= 0 and shard.keys[place - (len(shard) - len(shard.keys))] == doc_id
        return shard.document(place) if known else None


def _write_shard(path: str, keys: list[int | None], lengths: list[int], dtype: np.dtype) -> None:
    known = np.array([k for k in keys if k is not None], np.int64)
    distinct, first = np.unique(known, return_index=True)
    index = KeyIndex(distinct)
    place = np.zeros(len(distinct), np.int64)
    place[index.find(distinct)] = first + len(keys) - len(known)  # rows without a key come first
    out = io.BytesIO()
    np.savez(out, offsets=np.cumsum([0, *lengths]), keys=known, first=place, dtype=dtype.str, **index.arrays())
    files, at = _open(f"{path}.idx")
    with files.open_output_stream(at) as f:
        f.write(out.getvalue())


def write_token_files(docs: DataFrame, tokenizer: str, out_dir: str) -> DataFrame:
    """Encode ``text`` and write it in ascending ``doc_id`` order under ``out_dir``; returns the manifest.

    ``out_dir`` must be a folder that all executors share. Each document ends
    with id 0; a null or empty text is that id alone. Rows that repeat a doc_id
    are all stored, side by side; rows with a null doc_id come first and have no key.
    """
    out_dir = _qualified(docs.sparkSession, out_dir)
    files, at = _open(out_dir)
    files.create_dir(at, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, shard = encoder(tokenizer), TaskContext.get().partitionId(), 0
        dtype = np.dtype("<u2" if encode.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        stream, keys, lengths = None, [], []

        def close() -> pa.RecordBatch:
            nonlocal stream, shard
            stream.close()
            _write_shard(path, keys, lengths, dtype)
            # Keys ascend, and rows without one come first.
            row = {
                "part": part, "shard": shard, "path": path, "n_docs": len(keys), "n_ids": sum(lengths),
                "first_key": next((k for k in keys if k is not None), None), "last_key": keys[-1],
            }
            stream, shard = None, shard + 1
            keys.clear()
            lengths.clear()
            return pa.RecordBatch.from_pylist([row], _MANIFEST_ROW)

        size = 0
        for batch in batches:
            for key, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist()), strict=True):
                # A key's rows stay in one shard, so that a look-up finds them all.
                if stream and size >= SHARD_IDS and key != keys[-1]:
                    yield close()
                if not stream:
                    path, size = f"{out_dir}/{part:06d}-{shard:04d}-{uuid.uuid4().hex}", 0
                    files, at = _open(f"{path}.ids")
                    stream = files.open_output_stream(at)
                own = np.frombuffer(ids + END_ID, "<u4")
                stream.write(own.astype(dtype).tobytes())
                keys.append(key)
                lengths.append(len(own))
                size += len(own)
        if stream:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return write_table(ordered.mapInArrow(write, MANIFEST), f"{out_dir}/manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Each stored document: doc_id, start (ids of all documents before it), n_tokens and ids_crc32.

    Every key is looked up in its shard's index, and its ids are read from there.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row["path"])
                nameless = len(shard) - len(shard.keys)
                place = shard.find(shard.keys)
                repeat = np.arange(len(place)) - np.searchsorted(shard.keys, shard.keys)
                order = [*range(nameless), *(place + repeat).tolist()]
                sums = [zlib.crc32(shard.document(k).astype("<u4").tobytes()) for k in order]
                start, end = shard.offsets[order], shard.offsets[np.array(order, np.int64) + 1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([None] * nameless + shard.keys.tolist(), pa.int64()), pa.array(start + row["before"]), pa.array(end - start), pa.array(sums, pa.int64())],
                    names=["doc_id", "position", "n_tokens", "ids_crc32"],
                )

    # One row a shard: the window over all of them is small. Each shard is then a task's work.
    order = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = manifest.select("path", "part", "shard", F.coalesce(F.sum("n_ids").over(order), F.lit(0)).alias("before"))
    return shards.repartition(max(1, manifest.count()), "path").mapInArrow(scan, _STORED).withColumnRenamed("position", "start")


def stored_token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the whole corpus as token files and read every document back by its key."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(read(spark, data_dir, "documents"), tokenizer, run_dir(spark, "token_files")))
