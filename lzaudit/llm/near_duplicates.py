"""Groups of documents whose word shingles are nearly the same.

1. Every text becomes its set of shingles and a HyperMinHash sketch: in each
   of 128 buckets, the leading zeros and ten more bits of the smallest hash.
2. Texts with equal sets are one node from here on.
3. Nodes that agree on all registers of a band are joined into clusters. A pair
   at the similarity of 0.85 shares no band once in a million times. Only texts
   of such nodes are read again and moved.
4. Each cluster is compared in blocks of bounded size: first the sketches,
   corrected for chance agreement, then the full sets. Pairs that earlier links
   already connect are skipped, and only links that connect something leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lzaudit.llm.bloom import may_hold
from lzaudit.llm.candidates import block_texts, candidate_blocks, equal_sets, name_groups
from lzaudit.llm.components import components
from lzaudit.llm.samples import row_key
from lzaudit.llm.text import read, utf8
from lzaudit.sources.storage import run_dir, write_table

BUCKETS = 128
MANTISSA_BITS = 10
BAND_REGISTERS = 5
BANDS = BUCKETS // BAND_REGISTERS
# How often registers of unrelated sets agree: two smallest hashes fall in one cell of the
# exponent-mantissa grid.
CHANCE = 1 / (4 * 1.44 * 2**MANTISSA_BITS)
# Standard deviations that an estimate may lie under the threshold before its pair is dropped.
SLACK = 5.0
# Shingles of the sets compared in one block, which bounds a task's memory.
BLOCK_SHINGLES = 250_000

_PROBES = np.random.default_rng(0).integers(0, BUCKETS, (64, BUCKETS))


def shingles(raw: bytes, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words; fewer words are one run."""
    words = raw.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(h) - size + 1)
    out = np.full(n, min(size, len(h)), np.uint64)
    for k in range(min(size, len(h))):
        out = (out ^ h[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return np.unique(out)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of compressed registers for each set; a bucket that no shingle hit borrows another's."""
    low = np.zeros((len(sets), BUCKETS), np.uint64)
    full = np.zeros((len(sets), BUCKETS), bool)
    for row, filled, own in zip(low, full, sets, strict=True):
        own = own[::-1]  # of the hashes written to a bucket the last, the smallest, stays
        at = (own % np.uint64(BUCKETS)).astype(np.int64)
        row[at] = own
        filled[at] = True
    share, exponent = np.frexp((low >> np.uint64(11)).astype(np.float64))
    out = ((53 - exponent) << MANTISSA_BITS | ((2 * share - 1).clip(0) * 2**MANTISSA_BITS).astype(np.int64)).astype(np.uint16)
    doc, bucket = np.nonzero(~full & full.any(1, keepdims=True))
    for probe in _PROBES:
        source = probe[bucket]
        hit = full[doc, source]
        out[doc[hit], bucket[hit]] = out[doc[hit], source[hit]]
        doc, bucket = doc[~hit], bucket[~hit]
    if len(doc):  # nearly empty: the next bucket that holds something
        step = (bucket[:, None] + np.arange(BUCKETS)) % BUCKETS
        source = step[np.arange(len(doc)), full[doc[:, None], step].argmax(1)]
        out[doc, bucket] = out[doc, source]
    return out


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, row_key, n_shingles, set_key, registers) of each document; without words the last two are null."""
    def compute(text: pa.Array) -> pa.Array:
        counts, keys, rows = [], [], []
        for i in range(0, len(text), 512):
            sets = [shingles(r, size) for r in utf8(text[i : i + 512])]
            counts += map(len, sets)
            keys += [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            rows += [r.tobytes() if len(s) else None for s, r in zip(sets, registers(sets), strict=True)]
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(rows, pa.binary())],
            names=["n_shingles", "set_key", "registers"],
        )

    udf = F.arrow_udf(compute, "n_shingles long, set_key binary, registers binary")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row_key"), udf("text").alias("s")).select("doc_id", "row_key", "s.*")


def block_links(keys: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of a block which similar pairs connect."""
    root = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    sketches = registers(sets)
    # Shingles that one set alone holds never count; the others become columns.
    shingle, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    common = held[column] > 1
    owner, column = owner[common], (np.cumsum(held > 1) - 1)[column[common]]
    by_column = np.argsort(column, kind="stable")
    holders = np.split(owner[by_column], np.cumsum(np.bincount(column))[:-1]) if len(column) else []
    of = np.split(column, np.searchsorted(owner, np.arange(1, len(sets))))
    threshold, links = percent / 100, []
    for i in range(len(sets) - 1):
        small, large = np.minimum(sizes[i], sizes[i + 1 :]), np.maximum(sizes[i], sizes[i + 1 :])
        other = i + 1 + np.flatnonzero((100 * small >= percent * large) & (root[i + 1 :] != root[i]))
        if not len(other):
            continue
        estimate = ((sketches[other] == sketches[i]).mean(1) - CHANCE) / (1 - CHANCE)
        samples = np.minimum(np.minimum(sizes[other], sizes[i]), BUCKETS)
        other = other[estimate >= threshold - SLACK * np.sqrt(threshold * (1 - threshold) / samples)]
        if not len(other) or not len(of[i]):
            continue
        if len(other) < 8:
            both = np.array([len(np.intersect1d(of[i], of[j], assume_unique=True)) for j in other])
        else:
            both = np.bincount(np.concatenate([holders[c] for c in of[i]]), minlength=len(sets))[other]
        for j in other[100 * both >= percent * (sizes[i] + sizes[other] - both)]:
            if root[i] != root[j]:
                root[root == root[j]] = root[i]
                links.append((keys[i], keys[j]))
    return links


def _compare(size: int, percent: int):
    """Links of each block; its rows (block, node, text) come one after another."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def close() -> pa.RecordBatch:
            links = block_links(keys, sets, percent) if len(keys) > 1 else []
            keys.clear()
            sets.clear()
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

        keys, sets, current = [], [], None
        for batch in batches:
            for block, node, raw in zip(batch["block"].to_pylist(), batch["node"].to_pylist(), utf8(batch["text"]), strict=True):
                if block != current:
                    yield close()
                    current = block
                if not keys or keys[-1] != node:  # a row may be stored more than once
                    keys.append(node)
                    sets.append(shingles(raw, size))
        yield close()

    return compare


def near_duplicate_groups(docs: DataFrame, work_dir: str, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, row_key, n_shingles, component_id, kept, chosen) for each row of ``docs`` (doc_id, text).

    Documents are linked when ``100 * |A & B| >= percent * |A | B|`` for their
    sets of ``size``-word shingles. ``component_id`` is the smallest doc_id that
    links reach, and ``kept`` marks the documents that bear it. ``chosen`` marks
    one row of each group. A text without words has an empty set, no links and is
    a group of its own. Rows that share a doc_id but not their text are
    separate documents. A row without doc_id is linked like any other; where its
    whole group has none, component_id is null and ``kept`` follows ``chosen``.
    """
    width = 2 * BAND_REGISTERS
    bands = F.array(*(F.xxhash64(F.lit(k), F.substring("registers", k * width + 1, width)) for k in range(BANDS)))
    sketches, nodes = equal_sets(sketch(docs, size), bands, work_dir)
    blocks = candidate_blocks(nodes, percent, BLOCK_SHINGLES, work_dir)
    rows = block_texts(docs, blocks).repartition("block").sortWithinPartitions("block", "node")
    links = rows.select("block", "node", "text").mapInArrow(_compare(size, percent), "a long, b long")
    return name_groups(sketches, nodes, components(links, f"{work_dir}/groups"))


def drop_near_duplicates(docs: DataFrame, work_dir: str, size: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group, with all columns.

    Rows are dropped one by one, not by their doc_id: of two different texts under
    one id both can stay, and of exact copies one does. Texts without words stay.
    Only rows that may have to go are shuffled.
    """
    groups = near_duplicate_groups(docs.select("doc_id", "text"), work_dir, size, percent)
    same = groups.groupBy("doc_id", "row_key").agg(F.max("chosen").alias("_chosen"), F.count("*").alias("_rows"), F.max("n_shingles").alias("_n"))
    special = write_table(same.filter("_n > 0 and (not _chosen or _rows > 1)"), f"{work_dir}/special")
    keyed = docs.withColumn("_key", row_key())
    suspect = may_hold(special.select(F.col("row_key").alias("key")), special.count(), F.col("_key"))
    told = special.select(F.col("row_key").alias("_key"), F.col("doc_id").alias("_id"), "_chosen")
    checked = keyed.filter(suspect).join(told, (keyed["_key"] == told["_key"]) & keyed["doc_id"].eqNullSafe(told["_id"]), "left")
    checked = checked.select(*(keyed[c] for c in keyed.columns), "_chosen")
    once = checked.filter("_chosen").dropDuplicates(["doc_id", "_key"])
    return (
        keyed.filter(~suspect).select(docs.columns)
        .unionByName(checked.filter("_chosen is null").select(docs.columns))
        .unionByName(once.select(docs.columns))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    groups = near_duplicate_groups(read(spark, data_dir, "documents"), run_dir(spark, "near_duplicates"), size=3, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")
