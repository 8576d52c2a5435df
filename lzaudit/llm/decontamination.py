"""Find and cut passages of evaluation benchmarks in training documents.

The benchmark becomes phrases of ten consecutive words (a shorter item is one
phrase). Each block of documents gets an FM-index over its words; all phrases
are searched backwards in it at once, their places located, and overlapping
places merged into the spans to remove.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lzaudit.llm.fm_index import FMIndex
from lzaudit.llm.text import content_bytes, content_words, read
from lzaudit.sources.storage import run_dir, write_table

PHRASE_WORDS = 10
# Words indexed at once: bounds a task's memory whatever the size of a partition.
BLOCK_WORDS = 500_000
# Benchmark characters sent to the tasks at once; a larger benchmark is searched in several passes.
PASS_CHARS = 4_000_000

FOUND = "n_words:long, spans:array<struct<start:int,end:int>>, items:array<string>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


@dataclass
class Phrases:
    """Phrases as rows of word numbers (from 1), by length, with the items that hold them."""

    words: dict[bytes, int]
    by_length: dict[int, tuple[np.ndarray, list[set[str | None]]]]

    @classmethod
    def of(cls, items: list[tuple[str | None, bytes]], size: int = PHRASE_WORDS) -> Phrases:
        words: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str | None]] = defaultdict(set)
        for item, raw in items:
            ids = [words.setdefault(w, len(words) + 1) for w in content_words(raw)]
            for i in range(max(1, len(ids) - size + 1) if ids else 0):
                found[tuple(ids[i : i + size])].add(item)
        by_length = {}
        for n in sorted({len(p) for p in found}):
            own = [(p, i) for p, i in found.items() if len(p) == n]
            by_length[n] = np.array([p for p, _ in own], np.int64), [i for _, i in own]
        return cls(words, by_length)

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, 0 for one that no phrase holds; far smaller than the words."""
        return np.fromiter((self.words.get(w, 0) for w in words), np.int32, len(words))


def search(texts: list[np.ndarray], phrases: Phrases) -> tuple[list[np.ndarray], list[set[str]]]:
    """For each text (its word numbers): the starts and ends of phrases in it, and the items found."""
    spans, items = [np.empty((0, 2), np.int64)] * len(texts), [set() for _ in texts]
    if not phrases.by_length or not texts:
        return spans, items
    starts = np.concatenate([[0], np.cumsum([len(words) + 1 for words in texts])])
    close = np.zeros(1, np.int32)
    text = np.concatenate([part for words in texts for part in (words, close)])
    # A word that no phrase holds ends a run, and a run shorter than every phrase holds none:
    # such runs stay out of the index.
    ends = np.flatnonzero(text == 0)
    length = np.diff(ends, prepend=-1) - 1
    kept = np.repeat(length >= min(phrases.by_length), length + 1)
    if not kept.any():
        return spans, items
    place, text = np.flatnonzero(kept), text[kept].astype(np.int64)
    # Of adjoining zeros only those closing a run are left, as each run keeps its own.
    index = FMIndex(text, len(phrases.words) + 1)
    hits: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for n, (patterns, owners) in phrases.by_length.items():
        low, high = index.ranges(patterns)
        found = np.flatnonzero(high > low)
        count = high[found] - low[found]
        rows = np.repeat(low[found] - np.cumsum(count) + count, count) + np.arange(count.sum())
        at = place[index.locate(rows)]
        doc = np.searchsorted(starts, at, "right") - 1
        for d, start in zip(doc.tolist(), (at - starts[doc]).tolist(), strict=True):
            hits[d].append((start, start + n))
        for d, p in set(zip(doc.tolist(), np.repeat(found, count).tolist(), strict=True)):
            items[d] |= {i for i in owners[p] if i is not None}
    for d, own in hits.items():
        spans[d] = np.array(own, np.int64)
    return spans, items


def merge(spans: np.ndarray) -> list[dict[str, int]]:
    """Overlapping or touching spans as one, in order."""
    out: list[dict[str, int]] = []
    for start, end in sorted(map(tuple, spans.tolist())):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def _cut(raw: bytes, spans: list[dict[str, int]]) -> str:
    """A text without the words of ``spans``; what stood before and after is parted by a line break."""
    flat, edges, at = content_bytes(raw), [], 0
    for word in flat.split():
        at = flat.index(word, at)
        edges.append((at, at := at + len(word)))
    parts, at = [], 0
    for s in spans:
        parts.append(raw[at : edges[s["start"]][0]].strip())
        at = edges[s["end"] - 1][1]
    parts.append(raw[at:].strip())
    return b"\n".join(p for p in parts if content_words(p)).decode()


def _finder(phrases: Phrases, cut: bool):
    """What one pass finds in a text, added to what the passes before it found."""
    def find(text: pa.Array, before: pa.Array) -> pa.Array:
        counts, spans, items, clean = [], [], [], []
        block: list[tuple[bytes | None, np.ndarray, dict | None]] = []

        def close() -> None:
            for (raw, _, old), own, met in zip(block, *search([words for _, words, _ in block], phrases), strict=True):
                if old:
                    own = np.concatenate([own, np.array([(s["start"], s["end"]) for s in old["spans"]], np.int64).reshape(-1, 2)])
                    met = met | set(old["items"])
                spans.append(merge(own))
                items.append(sorted(met))
                if cut:
                    clean.append(_cut(raw, spans[-1]) if spans[-1] else None)
            block.clear()

        size = 0
        # One text at a time leaves the Arrow batch, and none stays as a list of words.
        for value, old in zip(text.cast(pa.binary()), before, strict=True):
            raw = value.as_py() or b""
            words = phrases.numbers(content_words(raw))
            counts.append(len(words))
            block.append((raw if cut else None, words, old.as_py()))
            size += len(words)
            if size >= BLOCK_WORDS:
                close()
                size = 0
        close()
        columns = {"n_words": pa.array(counts, pa.int64()), "spans": pa.array(spans, _SPANS), "items": pa.array(items, pa.list_(pa.string()))}
        if cut:
            columns["clean"] = pa.array(clean, pa.string())
        return pa.StructArray.from_arrays(list(columns.values()), names=list(columns))

    # Marked as such, it runs once however many later filters and columns use what it returns.
    return F.arrow_udf(find, f"struct<{FOUND}, clean:string>" if cut else f"struct<{FOUND}>").asNondeterministic()


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", out: str = "contamination", cut: bool = False) -> DataFrame:
    """Add ``out``: (n_words, spans, items), the benchmark passages in each document.

    ``spans`` are merged word ranges (end exclusive) and ``items`` the ids, as
    strings, of the benchmark items met. ``cut`` adds ``clean`` to them, the text
    without these ranges (null where there are none). ``benchmark`` has item_id
    and text. A null or empty text has no words and no spans. A null or empty
    benchmark item has no phrases; an item with a null id marks words but is not
    listed. Repeated rows each get their own result. An existing column ``out``
    is replaced. Documents are never shuffled.

    A large benchmark takes several passes. Each writes its table, so that no
    task and no plan holds the phrases of more than one.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").filter("text is not null").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-size // PASS_CHARS) or 1
    docs = docs.withColumn(out, F.lit(None).cast(f"struct<{FOUND}>"))
    for k in range(passes):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        find = _finder(Phrases.of([(r.item_id, r.text.encode()) for r in own]), cut and k == passes - 1)
        docs = docs.withColumn(out, find(text, out))
        if k < passes - 1:
            docs = write_table(docs, run_dir(docs.sparkSession, "decontamination"))
    return docs


def remove_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with all benchmark passages cut out of ``text``, and ``n_chars``, if there, counted anew.

    A document that consists of such passages alone is dropped; all others stay,
    untouched where they hold none.
    """
    found = find_passages(docs, benchmark, out="_found", cut=True).filter("_found.clean is null or _found.clean != ''")
    clean = F.col("_found.clean")
    new = {"text": F.coalesce(clean, F.col("text"))}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(clean.isNotNull(), F.length(clean).cast("long")).otherwise(F.col("n_chars"))
    return found.withColumns(new).select(docs.columns)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and from which items."""
    docs = find_passages(read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "benchmark"))
    hit = F.aggregate("contamination.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return docs.select(
        "doc_id",
        "contamination.n_words",
        hit.alias("n_hit"),
        F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("contamination.items")), 256).alias("items_sha256"),
        (F.size("contamination.spans") > 0).alias("contaminated"),
    )
