"""Group the spelling variants of a corpus's words: words one edit apart, the rarer one led to the commoner.

Two words that differ by one edit agree everywhere but in one piece of three to
five letters. So words meet in small groups, one for each way to leave a piece
out, and only these pieces are compared.

Within a group the pieces are sorted. Each is compared with those after it by
an edit matrix of which only the band around the diagonal is kept. Rows for the
letters that a piece shares with the one before it are used again, and once a
shared start is over one edit away, all pieces with that start are skipped.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lzaudit.sources.storage import write_table

MIN_LETTERS = 6
MIN_COUNT = 5
# A form is so many times as common as its variant.
FORM_RATIO = 5
PIECE_LETTERS = 3
# Distinct words that a task counts before it passes them on.
MAX_WORDS = 500_000

_LETTERS = "[A-Za-zÀ-ÿ]"


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): every run of Latin letters in ``text``, A-Z lower-cased, that is long and common enough."""
    word = re.compile(f"{_LETTERS}{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def take() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])
            seen.clear()
            return out

        for batch in batches:
            for text in batch["text"].cast(pa.binary()).to_pylist():
                seen.update(word.findall((text or b"").lower().decode()))  # of bytes, only A-Z are lower-cased
                if len(seen) > MAX_WORDS:
                    yield take()
        yield take()

    counts = docs.select("text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _pieces(length: int) -> list[tuple[int, int]]:
    """Where a word of this length is cut."""
    count = max(2, length // PIECE_LETTERS)
    cuts = [length * k // count for k in range(count + 1)]
    return list(zip(cuts, cuts[1:], strict=False))


def near_pieces(pieces: list[str]) -> Iterator[tuple[int, int]]:
    """Pairs of the sorted, distinct ``pieces`` that are one edit apart."""
    n = len(pieces)
    common = [0] * n  # letters shared with the piece before
    for i in range(1, n):
        a, b, k = pieces[i - 1], pieces[i], 0
        while k < len(a) and k < len(b) and a[k] == b[k]:
            k += 1
        common[i] = k
    for i, own in enumerate(pieces):
        size = len(own)
        # rows[d]: edits from own[:d-1], own[:d] and own[:d+1] to the first d letters of the other piece.
        rows, shared, j = [(2, 0, 1)], 0, i + 1
        while j < n:
            other = pieces[j]
            del rows[min(shared, common[j]) + 1 :]
            d = len(rows) - 1
            left, middle, right = rows[d]
            while d < len(other):
                letter = other[d]
                # Places beyond the end of ``own`` only grow and never reach its end again.
                left = min(middle + 1, left + (0 < d <= size and own[d - 1] != letter) if d else 2)
                middle, old = min(middle + (d >= size or own[d] != letter), left + 1, right + 1), middle
                right = min(right + (d + 1 >= size or own[d + 1] != letter), middle + 1)
                d += 1
                rows.append((left, middle, right))
                if left > 1 and middle > 1 and right > 1:
                    break
            if min(rows[-1]) > 1:
                # Skip all that start like this.
                shared, j = d, j + 1
                while j < n and common[j] >= d:
                    j += 1
                shared = d if j == n else min(d, common[j])
                continue
            off = size - len(other)
            if -1 <= off <= 1 and rows[-1][off + 1] == 1:
                yield i, j
            shared, j = len(other), j + 1


def _groups(words: DataFrame, min_letters: int) -> DataFrame:
    """(group, length, piece, word, n): each word once for each piece left out, for partners as long, shorter or longer."""
    def cut(word: pa.Array) -> pa.Array:
        out = []
        for w in word.to_pylist():
            own = []
            for length in (len(w), len(w) - 1):
                if length >= min_letters:
                    for k, (start, end) in enumerate(_pieces(length)):
                        rest = f"{length} {k} {w[:start]} {w[end + len(w) - length :]}"
                        own.append({"group": xxhash.xxh3_64_intdigest(rest) - (1 << 63), "length": length, "piece": k})
            out.append(own)
        return pa.array(out, pa.list_(pa.struct([("group", pa.int64()), ("length", pa.int32()), ("piece", pa.int32())])))

    keys = F.arrow_udf(cut, "array<struct<group:long,length:int,piece:int>>")
    return words.select("word", "n", F.inline(keys("word")))


_NEAR = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("rank", pa.int64()), ("near", pa.string())])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a group: how many others are near, and the commonest of them."""
    group, current, out = [], None, []

    def close() -> None:
        if len(group) < 2:
            return
        length, k = group[0][1:3]
        start, end = _pieces(length)[k]
        before = _pieces(length)[k - 1][1] if k else 0
        own = sorted((w[start : end + len(w) - length], w, n) for _, _, _, w, n in group)
        near: dict[int, list[int]] = {}
        for i, j in near_pieces([piece for piece, _, _ in own]):
            a, b = own[i][1], own[j][1]
            if len(a) > length and len(b) > length:
                continue  # as long as each other: they meet among words of their own length
            if k and len(a) != len(b) and a[before + len(a) - length :] == b[before + len(b) - length :]:
                continue  # a letter doubled at the cut: they met in the piece before
            near.setdefault(i, []).append(j)
            near.setdefault(j, []).append(i)
        for i, others in near.items():
            best = min(others, key=lambda j: (-own[j][2], own[j][1]))
            out.append({"word": own[i][1], "n_near": len(others), "rank": -own[best][2], "near": own[best][1]})

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if row[:3] != current:
                close()
                group, current = [], row[:3]
            group.append(row)
        if len(out) > 10_000:
            yield pa.RecordBatch.from_pylist(out, _NEAR)
            out.clear()
    close()
    yield pa.RecordBatch.from_pylist(out, _NEAR)


def _roots(forms: DataFrame, work_dir: str) -> DataFrame:
    """(word, root): where each chain of forms ends. Every round doubles the steps taken."""
    roots, k = write_table(forms.select("word", F.col("form").alias("root")), f"{work_dir}/roots_0"), 0
    while not roots.join(roots.select(F.col("word").alias("root")), "root", "left_semi").isEmpty():
        k += 1
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = write_table(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), f"{work_dir}/roots_{k}")
    return roots


def spelling_variants(docs: DataFrame, work_dir: str, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``docs`` (text) that is long and common enough.

    Words are near if they differ by exactly one letter inserted, deleted or
    replaced. A word's form is the commonest near word (of equals, the first in
    code-point order) if that is five times as common; ``root`` is where the forms
    of forms end, or the word itself. Null and empty texts have no words; repeated
    rows count each time.
    """
    words = write_table(word_counts(docs, min_letters, min_count), f"{work_dir}/words")
    groups = _groups(words, min_letters).select("group", "length", "piece", "word", "n")
    near = groups.repartition("group").sortWithinPartitions("group", "length", "piece").mapInArrow(_compare, "word string, n_near long, rank long, near string")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("rank", "near")).alias("best"))
    known = words.join(near, "word", "left")
    is_form = -F.col("best.rank") >= FORM_RATIO * F.col("n")
    known = write_table(known.select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.rank")).alias("form_n"),
    ), f"{work_dir}/forms")
    roots = _roots(known.filter("form is not null"), work_dir)
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
