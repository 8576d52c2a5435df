"""Quality of texts by weak supervision: rules vote, and votes are weighed by how right the rules are.

Each rule looks at one measure of a text and votes good, bad, or abstains.
Nobody says which documents are good, so expectation-maximisation finds it:
from the votes the probability of good, from these each rule's accuracy, and
again. A document is judged by its posterior probability, not by passing
every rule. The rules vote in at most 3**7 patterns, so after one counting
pass over the corpus the rounds work on that small table.

Everything runs as built-in functions inside Spark.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lzaudit.llm.text import read
from lzaudit.sources.storage import run_dir, write_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
ROUNDS = 25
# Accuracies stay within these bounds, so that no rule decides alone and none turns around.
ACCURACY = (0.6, 0.98)

_SPACES = "[ \t\n\x0b\f\r]+"
# A word of letters with their marks (vowel signs, accents) and joiners, and one sign that may end it.
_PLAIN_WORD = r"(?<!\S)[\p{L}\p{M}\x{200C}\x{200D}]+[.,;:?!\x{060C}\x{061B}\x{061F}\x{06D4}\x{0964}\x{0965}]?(?!\S)"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column, n: Column) -> Column:
    """Words that stand in a three-word window found twice or more.

    Windows are compared by 64-bit hashes. Only where some repeat are they
    sorted, each with its position in the lowest bits: equal ones are then
    neighbours.
    """
    def covered(windows: Column) -> Column:
        unit = F.pow(F.lit(2.0), F.ceil(F.log2(n + F.lit(2)))).cast("long")

        def near(x: Column, y: Column, unit: Column) -> Column:
            return x.bitwiseXOR(y).between(0, unit - 1)

        def places(unit: Column) -> Column:
            keys = F.sort_array(F.transform(windows, lambda x, i: x.bitwiseAND(-unit) + i))
            twins = _let(keys, lambda k: F.filter(k, lambda x, i: F.coalesce(near(x, F.get(k, i + 1), unit), F.lit(False)) | F.coalesce(near(x, F.get(k, i - 1), unit), F.lit(False))))
            return F.sort_array(F.transform(twins, lambda x: x.bitwiseAND(unit - 1)))

        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
        total = F.aggregate(
            _let(unit, places), start,
            lambda seen, at: F.struct((seen["n"] + at + 3 - F.greatest(at, seen["end"])).alias("n"), (at + 3).alias("end")),
            lambda seen: seen["n"],
        )
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(total)

    each = F.slice(words, 1, F.greatest(n - 2, F.lit(0)).cast("int"))
    return _let(F.transform(each, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))), covered)


MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_capitals", "n_plain_words", "n_distinct_words", "n_repeat_words"]


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that rules use, named in ``MEASURES``.

    Write the result before filtering by a count: a filter on the plan itself would compute all counts anew.
    """
    own = F.coalesce(F.col(text), F.lit(""))

    def counts(words: Column, lines: Column) -> Column:
        n = F.size(words).cast("long")
        values = [
            n, F.length(F.array_join(words, "")), F.regexp_count(own, F.lit(r"[#*$%&|<>]")), F.size(lines),
            F.size(lines) - F.size(F.array_distinct(lines)), F.regexp_count(own, F.lit(r"\p{Lu}\p{Lu}")),
            F.regexp_count(own, F.lit(_PLAIN_WORD)), F.size(F.array_distinct(words)), _repeated_words(words, n),
        ]
        return F.struct(*(v.cast("long").alias(k) for k, v in zip(MEASURES, values, strict=True)))

    words = F.array_remove(F.split(own, _SPACES), "")
    lines = F.filter(F.split(own, "\n"), lambda x: x.rlike("[^ \t\n\x0b\f\r]"))
    both = _let(words, lambda w: _let(lines, lambda x: counts(w, x)))
    docs = docs.drop(*MEASURES).withColumn("_counts", both)
    return docs.select(*[c for c in docs.columns if c != "_counts"], "_counts.*")


def _rules() -> dict[str, Column]:
    """Each rule's vote: 1 good, -1 bad, 0 abstains. Only prose-like words speak for a text; the rest finds faults."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    length = F.col("word_chars") / words
    plain = F.col("n_plain_words") / words

    def bad(fault: Column) -> Column:
        return F.when(fault, -1).otherwise(0)

    return {
        "plain_words": F.when(plain < 0.7, -1).when(plain >= 0.85, 1).otherwise(0),
        "symbols": bad(F.col("n_symbols") / words > 0.1),
        "capitals": bad(F.col("n_capitals") / words > 0.5),
        "repeats": bad(F.col("n_repeat_words") / words > 0.3),
        "variety": bad((F.col("n_words") >= 50) & (F.col("n_distinct_words") / F.sqrt(words) < 3)),
        "lines": bad((F.col("n_lines") >= 3) & (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)) > 0.3)),
        "word_length": bad((length < 2.5) | (length > 15)),
    }


def _posterior(votes: dict[str, Column], prior: float, accuracy: dict[str, float]) -> Column:
    """Probability of good, given the share of good documents and how often each rule's vote is right."""
    odds = F.lit(math.log(prior / (1 - prior)))
    for rule, vote in votes.items():
        odds = odds + vote * math.log(accuracy[rule] / (1 - accuracy[rule]))
    return 1 / (1 + F.exp(-odds))


def fit_rules(measured: DataFrame) -> tuple[float, dict[str, float]]:
    """The share of good documents and each rule's accuracy, from how often rules agree over all rows."""
    votes = _rules()
    patterns = measured.select(*(v.alias(r) for r, v in votes.items())).groupBy(*votes).count()
    patterns = measured.sparkSession.createDataFrame(patterns.collect(), patterns.schema).coalesce(1)
    low, high = ACCURACY
    prior, accuracy = 0.8, dict.fromkeys(votes, 0.8)
    for _ in range(ROUNDS):
        good = _posterior({r: F.col(r) for r in votes}, prior, accuracy)
        sums = {"n": F.sum("count"), "good": F.sum(good * F.col("count"))}
        for r in votes:
            right = F.when(F.col(r) == 1, good).when(F.col(r) == -1, 1 - good)
            sums |= {f"{r}_right": F.sum(right * F.col("count")), f"{r}_votes": F.sum(F.abs(r) * F.col("count"))}
        s = patterns.agg(*(v.alias(k) for k, v in sums.items())).first()
        if not s.n:
            break
        before = accuracy
        prior = min(max(s.good / s.n, 0.05), 0.95)
        accuracy = {r: min(max(s[f"{r}_right"] / s[f"{r}_votes"], low), high) if s[f"{r}_votes"] else before[r] for r in votes}
        if max(abs(accuracy[r] - before[r]) for r in votes) < 1e-3:
            break
    return prior, accuracy


def judge_measures(measured: DataFrame) -> DataFrame:
    """Add base_failed, quality (posterior probability) and kept to rows that carry the measures."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    # What fails at once teaches the rules nothing about the rest.
    prior, accuracy = fit_rules(measured.filter(~failed))
    quality = _posterior(_rules(), prior, accuracy)
    return measured.withColumns({"base_failed": failed, "quality": quality, "kept": ~failed & (quality >= 0.5)})


def judge_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures, base_failed, quality and kept to every row of ``docs``.

    A text of under 50 words, or with over half its words in repeated three-word
    windows, fails at once. Null and empty texts have no words and fail. Existing
    columns with those names are replaced; repeated rows are judged alike. The rows
    are written once with their measures, from which the rules are fitted and applied.
    """
    return judge_measures(write_table(measure(docs, text), f"{run_dir(docs.sparkSession, 'quality_rules')}/measured"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the weighed rules keep it."""
    measured = measure(read(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    judged = judge_measures(write_table(measured, f"{run_dir(spark, 'quality_rules')}/measures"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
