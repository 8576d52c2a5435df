"""Find license wordings in texts by template markup.

Each template is compiled to an automaton over words: optional regions may be
skipped, replaceable ones take any words up to a limit, and all other wording
must match exactly. An automaton only starts where its first words stand.

A ban on commercial use inside a notice or close to it makes another license of
it: the text gets the label ``non-commercial`` in place of the notice's.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lzaudit.llm.license_templates import NOTICES, PHRASES, RESTRICTIONS
from lzaudit.llm.text import content_words, read, utf8

_MARK = re.compile(r"<<(beginOptional|endOptional|var;max=(\d+))>>")
RESTRICTED = "non-commercial"
# A restriction so many words before or after a notice belongs to it.
NEAR_WORDS = 60
FOUND = "array<struct<label:string,phrase:boolean,start:int,end:int,wording:int>>"


@dataclass
class Automaton:
    """States are numbers; ``words`` and ``free`` lead on with a word, ``skips`` without one."""

    label: str
    phrase: bool
    wording: int = 0  # words that must match
    words: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    free: dict[int, int] = field(default_factory=dict)
    skips: dict[int, set[int]] = field(default_factory=dict)
    first: list[bytes] = field(default_factory=list)

    @classmethod
    def of(cls, label: str, template: str, phrase: bool = False) -> Automaton:
        self, opened, at, fixed = cls(label, phrase), [], 0, True

        def step(word: bytes | None) -> None:
            state = len(self.words) - 1
            self.words.append({})
            if word is None:
                self.free[state] = state + 1
            else:
                self.words[state][word] = state + 1

        marks = [*((m.start(), m.end(), m) for m in _MARK.finditer(template)), (len(template), len(template), None)]
        for start, end, mark in marks:
            for word in content_words(template[at:start].encode()):
                step(word)
                if fixed:
                    self.first.append(word)
                self.wording += not opened
            at, fixed = end, fixed and mark is None
            if mark and mark[1] == "beginOptional":
                opened.append(len(self.words) - 1)
            elif mark and mark[1] == "endOptional":
                self.skips.setdefault(opened.pop(), set()).add(len(self.words) - 1)
            elif mark:
                own = [len(self.words) - 1]
                for _ in range(int(mark[2])):
                    step(None)
                    own.append(len(self.words) - 1)
                for state in own[:-1]:
                    self.skips.setdefault(state, set()).add(own[-1])
        if opened or not self.first:
            raise ValueError(f"template of {label} must close its regions and start with fixed words")
        return self

    def _reach(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for state in self.skips.get(todo.pop(), ()):
                if state not in states:
                    states.add(state)
                    todo.append(state)
        return states

    def end(self, words: list[bytes], start: int) -> int | None:
        """Where the longest match from ``start`` ends, if there is one."""
        states, last, found = self._reach({0}), len(self.words) - 1, None
        for at in range(start, len(words) + 1):
            if last in states:
                found = at
            if at == len(words):
                break
            word = words[at]
            states = self._reach({self.words[s][word] for s in states if word in self.words[s]} | {self.free[s] for s in states if s in self.free})
            if not states:
                break
        return found


def scan(raw: bytes, automata: list[Automaton]) -> tuple[int, list[dict]]:
    """The number of words, and every match."""
    words = content_words(raw)
    line, found = b" " + b" ".join(words) + b" ", []
    for a in automata:
        opening = b" " + b" ".join(a.first) + b" "
        at, number, counted = line.find(opening), 0, 0
        while at >= 0:
            number += line.count(b" ", counted, at)
            counted = at
            if (end := a.end(words, number)) is not None:
                found.append({"label": a.label, "phrase": a.phrase, "start": number, "end": end, "wording": a.wording})
            at = line.find(opening, at + 1)
    bans = [m for m in found if m["label"] == RESTRICTED]

    def altered(m: dict) -> bool:
        return any(m["start"] - NEAR_WORDS <= b["end"] and b["start"] <= m["end"] + NEAR_WORDS for b in bans)

    return len(words), [m for m in found if m["phrase"] or m["label"] == RESTRICTED or not altered(m)]


def find_licenses(text: str | Column, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES) -> Column:
    """(n_words, found): every place of a license wording. A null or empty text has none.

    Rows are judged one by one, so repeated rows get equal results.
    """
    notices = notices + [(RESTRICTED, r) for r in RESTRICTIONS]
    automata = [Automaton.of(*p, phrase=True) for p in phrases] + [Automaton.of(*n) for n in notices]

    def find(texts: pa.Array) -> pa.Array:
        rows = [scan(raw, automata) for raw in utf8(texts)]
        kind = pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("start", pa.int32()), ("end", pa.int32()), ("wording", pa.int32())])
        return pa.StructArray.from_arrays([pa.array([n for n, _ in rows], pa.int64()), pa.array([f for _, f in rows], pa.list_(kind))], names=["n_words", "found"])

    return F.arrow_udf(find, f"n_words long, found {FOUND}")(text)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document; the score grows with the longest wording matched."""
    docs = read(spark, data_dir, "documents").select("doc_id", find_licenses("text").alias("l")).select("doc_id", "l.*")
    phrases = F.filter("found", lambda m: m["phrase"])

    def labels(of: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda m: m["label"]))), ",")

    longest = F.coalesce(F.array_max(F.transform("found", lambda m: m["wording"])), F.lit(0))
    return docs.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda m: m["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform(phrases, lambda m: m["start"])).cast("long").alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("found")).alias("labels"), (longest / (longest + 2)).alias("score"),
    )
