"""Pack documents into fixed-length training sequences with little padding.

Bulk-synchronous best fit. Documents are sorted by length and open sequences
by the gap they have left. In each round one sweep from large to small gives
every document the smallest gap that holds it; where several want the same
gap, rank decides. Gaps are then updated and the next round starts.

Documents of one length are interchangeable, and so are sequences with one
gap, so a round moves ranges of ranks instead of single rows. Its size is
bounded by the sequence length, not by the corpus, and the rows themselves
are shuffled once, to be ranked within their length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lzaudit.llm.text import read
from lzaudit.llm.tokenization import END_ID, encoder
from lzaudit.sources.storage import run_dir, write_table

SEQUENCE_TOKENS = 2048
# Rows of one length ranked by one task; a length that holds more is split.
RANKED_AT_ONCE = 100_000

PIECES = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"
_MOVES = "length long, rank_from long, n long, sequence_from long, offset long"


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, text: str = "text") -> DataFrame:
    """One row per piece of at most ``size`` tokens of each document and its end id.

    Keeps the other columns of ``docs``; ``text`` gives way to piece, start,
    length and ids_crc32 (of the ids as little-endian unsigned 32-bit
    integers), and columns with those names are replaced. A null or empty text
    is the end id alone.
    """
    def cut(texts: pa.Array) -> pa.Array:
        out = []
        for ids in encoder(tokenizer)(t.as_py() for t in texts):
            ids += END_ID
            parts = [ids[i : i + 4 * size] for i in range(0, len(ids), 4 * size)]
            out.append([
                {"piece": k, "start": k * size, "length": len(p) // 4, "ids_crc32": zlib.crc32(p)} for k, p in enumerate(parts)
            ])
        return pa.array(out, pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])))

    rest = [c for c in docs.columns if c not in (text, "piece", "start", "length", "ids_crc32")]
    return docs.select(*rest, F.inline(F.arrow_udf(cut, PIECES)(text)))


def best_fit(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` documents of each length: (length, rank_from, n, sequence_from, offset).

    The documents of that length ranked from ``rank_from`` on go, one each, to
    the ``n`` sequences from ``sequence_from`` on, at ``offset``.
    """
    waiting = {length: n for length, n in counts.items() if n}
    placed: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap -> ranges of sequences
    moves, opened = [], 0

    def place(length: int, n: int, sequence: int, gap: int, into: dict[int, list[tuple[int, int]]]) -> None:
        moves.append((length, placed[length], n, sequence, size - gap))
        placed[length] += n
        into[gap - length].append((sequence, n))
        waiting[length] -= n
        if not waiting[length]:
            del waiting[length]

    while waiting:
        # Documents over half a sequence never share one. Of the others, those that no gap holds
        # open as many sequences as their tokens need at least.
        widest = max((g for g, own in gaps.items() if own), default=0)
        alone = [x for x in waiting if 2 * x > size]
        left = {x: waiting[x] for x in waiting if x > widest}
        need = sum(waiting[x] for x in alone) or (max(1, sum(x * n for x, n in left.items()) // size) if left else 0)
        for length in sorted(alone or left, reverse=True):
            if n := min(need, left.get(length, waiting[length])):
                place(length, n, opened, size, gaps)
                opened, need = opened + n, need - n
        # One sweep from large to small: the gap met last is the smallest that still holds the document.
        free: list[int] = []
        after: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for length in sorted({*waiting, *(g for g, own in gaps.items() if own and g)}, reverse=True):
            if gaps.get(length):
                free.append(length)
            while length in waiting and free:
                first, n = gaps[free[-1]].pop()
                take = min(n, waiting[length])
                place(length, take, first, free[-1], after)
                if take < n:
                    gaps[free[-1]].append((first + take, n - take))
                if not gaps[free[-1]]:
                    free.pop()
        for gap, own in after.items():
            gaps[gap] += own
    return moves


def pack(pieces: DataFrame, work_dir: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to rows that have a ``length`` from 1 to ``size``.

    Offsets in a sequence leave no hole, and no sequence exceeds ``size``. Equal
    rows are separate pieces. ``work_dir`` gets one table of the rows.
    """
    spark = pieces.sparkSession
    rest = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = write_table(pieces.select(*rest, F.monotonically_increasing_id().alias("_row")), f"{work_dir}/pieces")
    counts = {r.length: r["count"] for r in rows.groupBy("length").count().collect()}
    moves = spark.createDataFrame(best_fit(counts, size), _MOVES)
    # Rank rows within their length. A length is cut into parts ranked apart, so a common one is many tasks.
    parts = -(-max(counts.values(), default=1) // RANKED_AT_ONCE)
    rows = rows.withColumn("_part", F.pmod(F.xxhash64("_row"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = rows.groupBy("length", "_part").count().select("length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    local = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_row")) - 1
    ranked = rows.withColumn("_rank", local).join(first, ["length", "_part"]).withColumn("_rank", F.col("_rank") + F.col("_first"))
    m = F.broadcast(moves.withColumnRenamed("length", "_length"))  # at most some thousand ranges, whatever the corpus
    fits = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("rank_from")) & (F.col("_rank") < F.col("rank_from") + F.col("n"))
    return ranked.join(m, fits).select(*rest, (F.col("sequence_from") + F.col("_rank") - F.col("rank_from")).alias("sequence_id"), "offset")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(read(spark, data_dir, "documents").select("doc_id", "text"), tokenizer)
    return pack(pieces, run_dir(spark, "packing"))
