"""Join documents by the share of word n-grams they have in common.

All n-grams stand in one global order, that of their hashes. Cut at fixed
places, the order falls into fragments, and every document into segments, one
for each fragment. What two documents share is counted fragment by fragment,
in separate tasks, and summed for each pair. So no task holds a whole long
document, and none holds more than a block of segments.

Only documents that could be similar are counted: they agree on the smallest
n-grams under five other orders, in one of 40 such groups. A pair at the
similarity of 0.8 agrees in none once in ten million times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lzaudit.llm.candidates import block_texts, candidate_blocks, equal_sets, name_groups
from lzaudit.llm.components import components
from lzaudit.llm.near_duplicates import shingles
from lzaudit.llm.samples import row_key
from lzaudit.llm.text import read, utf8
from lzaudit.sources.storage import run_dir

FRAGMENTS = 8
BANDS, BAND_ORDERS = 40, 5
# N-grams and documents counted against each other in one block.
BLOCK_GRAMS = 250_000
BLOCK_DOCUMENTS = 1_000
# Shared n-grams counted by one matrix product.
_COLUMNS = 4096

_ORDERS = np.random.default_rng(1).integers(1, 1 << 63, BANDS * BAND_ORDERS, np.uint64) * np.uint64(2) + np.uint64(1)
_CUTS = np.array([k << 61 for k in range(1, FRAGMENTS)], np.uint64)


def band_keys(grams: np.ndarray) -> list[int]:
    """One key for each band: a hash of the n-grams that come first under its orders."""
    first = np.full(len(_ORDERS), ~np.uint64(0))
    for i in range(0, len(grams), 1024):
        np.minimum(first, (grams[i : i + 1024, None] * _ORDERS).min(0), out=first)
    return [xxhash.xxh3_64_intdigest(band.tobytes(), k) - (1 << 63) for k, band in enumerate(first.reshape(BANDS, BAND_ORDERS))]


def gram_sets(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, row_key, n_shingles, set_key, keys) of each document; without words the last two are null."""
    def compute(text: pa.Array) -> pa.Array:
        counts, names, keys = [], [], []
        for raw in utf8(text):
            own = shingles(raw, size)
            counts.append(len(own))
            names.append(xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None)
            keys.append(band_keys(own) if len(own) else None)
        columns = [pa.array(counts, pa.int64()), pa.array(names, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(columns, names=["n_shingles", "set_key", "keys"])

    udf = F.arrow_udf(compute, "n_shingles long, set_key binary, keys array<long>")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row_key"), udf("text").alias("s")).select("doc_id", "row_key", "s.*")


def segments(texts: DataFrame, size: int) -> DataFrame:
    """(block, node, n, fragment, grams): the part of each document's n-grams in each fragment of the order."""
    def cut(text: pa.Array) -> pa.Array:
        out = []
        for raw in utf8(text):
            own = shingles(raw, size)
            out.append({"n": len(own), "parts": [part.tobytes() for part in np.split(own, np.searchsorted(own, _CUTS))]})
        return pa.array(out, pa.struct([("n", pa.int64()), ("parts", pa.list_(pa.binary()))]))

    parts = texts.select("block", "node", F.arrow_udf(cut, "n long, parts array<binary>")("text").alias("s"))
    return parts.select("block", "node", "s.n", F.posexplode("s.parts").alias("fragment", "grams"))


def shared(parts: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two of the sorted sets share, as a matrix."""
    _, column, held = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    common = held[column] > 1
    owner, column = owner[common], (np.cumsum(held > 1) - 1)[column[common]]
    total = np.zeros((len(parts), len(parts)), np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, _COLUMNS):
        own = (column >= start) & (column < start + _COLUMNS)
        holds = np.zeros((len(parts), min(_COLUMNS, int(column.max()) + 1 - start)), np.float32)
        holds[owner[own], column[own] - start] = 1
        total += holds @ holds.T
    return total.astype(np.uint32)


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[list[dict]]:
    """Rows that follow each other with equal ``keys``, as lists."""
    rows: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and any(row[k] != rows[0][k] for k in keys):
                yield rows
                rows = []
            rows.append(row)
    if rows:
        yield rows


_COUNTED = pa.schema([("block", pa.int64()), ("nodes", pa.binary()), ("sizes", pa.binary()), ("counts", pa.binary())])


def _count_fragment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block and fragment: its documents, and how many n-grams each pair shares there."""
    packer = zstandard.ZstdCompressor(level=1)
    for rows in _groups(batches, ["block", "fragment"]):
        rows = [r for i, r in enumerate(rows) if not i or r["node"] != rows[i - 1]["node"]]  # a row may be stored more than once
        if len(rows) > 1:
            both = shared([np.frombuffer(r["grams"], np.uint64) for r in rows])[np.triu_indices(len(rows), 1)]
            yield pa.RecordBatch.from_pylist([{
                "block": rows[0]["block"], "nodes": np.array([r["node"] for r in rows], np.int64).tobytes(),
                "sizes": np.array([r["n"] for r in rows], np.int64).tobytes(),
                "counts": packer.compress(both.tobytes()),
            }], _COUNTED)


def _link(percent: int):
    """Sum the counts of each pair over the fragments; return links that connect what similar pairs connect."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdDecompressor()
        for rows in _groups(batches, ["block"]):
            nodes, sizes = (np.frombuffer(rows[0][k], np.int64) for k in ("nodes", "sizes"))
            a, b = np.triu_indices(len(nodes), 1)
            both = np.zeros(len(a), np.int64)
            for r in rows:
                both += np.frombuffer(packer.decompress(r["counts"]), np.uint32)
            similar = 100 * both >= percent * (sizes[a] + sizes[b] - both)
            root, links = np.arange(len(nodes)), []
            for i, j in zip(a[similar].tolist(), b[similar].tolist(), strict=True):
                if root[i] != root[j]:
                    root[root == root[j]] = root[i]
                    links.append((int(nodes[i]), int(nodes[j])))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return link


def joined_documents(docs: DataFrame, work_dir: str, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text).

    Two documents link when ``100 * |A & B| >= percent * |A | B|`` for their sets
    of ``size``-word n-grams; fewer words are one n-gram. ``component_id`` is the
    smallest doc_id that links reach. Null and empty texts have no n-grams and no
    links. Repeated rows are linked with each other; a row without doc_id is linked
    like any other, and component_id is null only where its whole group has none.
    """
    sets, nodes = equal_sets(gram_sets(docs, size), F.col("keys"), work_dir)
    blocks = candidate_blocks(nodes, percent, BLOCK_GRAMS, work_dir, BLOCK_GRAMS // BLOCK_DOCUMENTS)
    parts = segments(block_texts(docs, blocks), size).repartition("block", "fragment").sortWithinPartitions("block", "fragment", "node")
    counts = parts.mapInArrow(_count_fragment, "block long, nodes binary, sizes binary, counts binary")
    links = counts.repartition("block").sortWithinPartitions("block").mapInArrow(_link(percent), "a long, b long")
    return name_groups(sets, nodes, components(links, f"{work_dir}/groups")).select("doc_id", "n_shingles", "component_id")


def ngram_joined_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word n-grams."""
    return joined_documents(read(spark, data_dir, "documents"), run_dir(spark, "ngram_join"))
