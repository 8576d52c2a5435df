"""Repair conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation is an optional system turn, then user and assistant in
turns, the assistant last. The cheapest edits that get there are found from the
end backwards: for each place, what the rest costs from every state. Of these
cost vectors only every n-th is kept, n being the square root of the number of
turns. Walking forward, a block's vectors are computed again from the one kept
after it, and each step takes the first letter among the edits that stay on a
cheapest path.

A task reads a conversation twice, in one sorted run: first its turns without
text, as some ten bytes each, from which the edits follow; then the texts, which
pass by one at a time. However long a conversation is, its texts are never held.
Its checksum makes one task read it through.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
_SPACE = " \t\n\x0b\f\r"

# States: nothing yet, after a system turn, after a user's, after an assistant's.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
# The state that a turn by role initial leads to, by state; others can't stay as they are.
_KEPT = [{"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER}]
# The state after an inserted turn or one with a new role, and that role.
_NEW = [_USER, _USER, _ASSISTANT, _USER]
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}
_NEVER = 1 << 60
# Faults of a turn, the first that applies.
_SOUND, _BLANK, _DUPLICATE, _CUT = range(4)

SUMMARY = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
_SUMMARY = pa.schema([("conv_id", pa.int64()), *((k, pa.int64()) for k in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()), ("repaired_sha256", pa.string())])
REPAIRED = "conv_id long, position long, role string, text string"
_REPAIRED = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def _with_inserts(cost: list[int]) -> list[int]:
    """Costs from each state when turns may be inserted first."""
    start, system, user, assistant = cost
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return [min(start, INSERT + user), min(system, INSERT + user), user, assistant]


_END = _with_inserts([0, _NEVER, _NEVER, 0])


def _before(after: list[int], initial: str, fault: int) -> list[int]:
    """Costs from each state before a turn, given those after it."""
    cost = [DELETE + c for c in after]
    if fault in (_SOUND, _CUT):
        extra = TRUNCATED if fault == _CUT else 0
        for state in range(4):
            cost[state] = min(cost[state], REROLE + extra + after[_NEW[state]])
            if initial in _KEPT[state]:
                cost[state] = min(cost[state], KEEP + extra + after[_KEPT[state][initial]])
    return _with_inserts(cost)


class Conversation:
    """One conversation: its turns without text, then the cheapest edits."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.initials: list[str] = []
        self.faults = bytearray()
        self.digests = array("q")
        self.low = self.high = None
        self.distinct = 0

    def add(self, turn: int | None, initial: str, fault: int, digest: int) -> None:
        """Turns come in order."""
        self.initials.append(initial)
        self.faults.append(fault)
        self.digests.append(digest)
        if turn is not None and turn != self.high:
            self.low, self.high, self.distinct = turn if self.low is None else self.low, turn, self.distinct + 1

    def edits(self) -> Iterator[tuple[str, str | None]]:
        """The cheapest edits, the least by ASCII where several cost the same, each with the role it gives."""
        first = np.unique(np.frombuffer(self.digests, np.int64), return_index=True)[1] if self.digests else []
        repeated = np.ones(len(self.faults), bool)
        repeated[first] = False
        for i in np.flatnonzero(repeated).tolist():
            self.faults[i] = self.faults[i] if self.faults[i] == _BLANK else _DUPLICATE
        n = len(self.faults)
        step = isqrt(n) + 1
        stored, cost = {n: _END}, _END
        for i in range(n - 1, -1, -1):
            cost = _before(cost, self.initials[i], self.faults[i])
            if i % step == 0:
                stored[i] = cost
        self.cost, state = cost[_START], _START
        for start in range(0, n, step):
            end = min(start + step, n)
            block = [stored[end]]
            for i in range(end - 1, start - 1, -1):
                block.append(_before(block[-1], self.initials[i], self.faults[i]))
            for i in range(start, end):
                here, after = block[end - i], block[end - i - 1]
                while here[state] != DELETE + after[state] and here[state] == INSERT + here[_NEW[state]]:
                    state = _NEW[state]
                    yield "I", _ROLE[state]
                if here[state] == DELETE + after[state]:
                    yield "D", None
                    continue
                kept = _KEPT[state].get(self.initials[i])
                extra = TRUNCATED if self.faults[i] == _CUT else 0
                if kept is not None and here[state] == KEEP + extra + after[kept]:
                    state = kept
                    yield "K", None
                else:
                    state = _NEW[state]
                    yield "R", _ROLE[state]
        while _END[state]:
            state = _NEW[state]
            yield "I", _ROLE[state]

    def summary(self) -> dict[str, object]:
        legal = {"su", "ua", "au"}
        return {
            "conv_id": self.conv_id, "gaps": self.high - self.low + 1 - self.distinct if self.distinct else 0,
            "blank": self.faults.count(_BLANK), "duplicate": self.faults.count(_DUPLICATE), "truncated": self.faults.count(_CUT),
            "illegal": sum(a + b not in legal for a, b in zip(self.initials, self.initials[1:])), "cost": self.cost,
        }


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Conversation, str, str | None, str | None]]:
    """(conversation, edit, role, text) for every edit in order, and an empty edit at the end of each conversation."""
    own, edits = None, iter(())

    def rest() -> Iterator[tuple[Conversation, str, str | None, str | None]]:
        if own:
            yield from ((own, edit, role, "") for edit, role in edits or own.edits())
            yield own, "", None, None

    for batch in batches:
        for conv_id, part, turn, role, fault, digest, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if own is None or conv_id != own.conv_id:
                yield from rest()
                own, edits = Conversation(conv_id), None
            if part == 1:
                own.add(turn, role[:1], fault, digest)
            elif part == 2:
                edits = edits or own.edits()
                for edit, new in edits:
                    yield own, edit, new or role, "" if edit == "I" else text
                    if edit != "I":
                        break
    yield from rest()


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out, audit, checksum, line_end = [], bytearray(), hashlib.sha256(), ""
    for own, edit, role, text in _repaired(batches):
        if edit:
            audit += edit.encode()
            if edit != "D":
                checksum.update(f"{line_end}{role}:{text}".encode())
                line_end = "\n"
            continue
        out.append(own.summary() | {"audit": audit.decode(), "repaired_sha256": checksum.hexdigest()})
        audit, checksum, line_end = bytearray(), hashlib.sha256(), ""
        if len(out) == 10_000:
            yield pa.RecordBatch.from_pylist(out, _SUMMARY)
            out = []
    yield pa.RecordBatch.from_pylist(out, _SUMMARY)


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out, position, size = [], 0, 0
    for own, edit, role, text in _repaired(batches):
        if edit and edit != "D":
            out.append({"conv_id": own.conv_id, "position": position, "role": role, "text": text})
            size += len(text)
        position = 0 if not edit else position + (edit != "D")
        if len(out) == 10_000 or size > 1 << 24:
            yield pa.RecordBatch.from_pylist(out, _REPAIRED)
            out, size = [], 0
    yield pa.RecordBatch.from_pylist(out, _REPAIRED)


def _in_order(turns: DataFrame, every: DataFrame | None) -> DataFrame:
    """Each conversation as one sorted run: a mark for its id, its turns without text, its turns with text."""
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    end = F.right(F.rtrim(text, F.lit(_SPACE)), F.lit(1))
    fault = F.when(end == "", _BLANK).when(end.isin(".", "!", "?"), _SOUND).otherwise(_CUT)
    turns = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
        fault.alias("fault"), F.xxhash64(role, text).alias("digest"), text.alias("text"), F.left(text, F.lit(32)).alias("head"),
    )
    # The text stays behind in the first reading; its start and its hash put turns of one number in order.
    both = turns.withColumn("part", F.explode(F.array(F.lit(1), F.lit(2)))).withColumn("text", F.when(F.col("part") == 2, F.col("text")))
    if every is not None:
        both = both.unionByName(every.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).alias("part")).distinct(), allowMissingColumns=True)
    both = both.repartition("conv_id").sortWithinPartitions("conv_id", "part", F.col("turn").asc_nulls_first(), "role", "head", "digest")
    return both.select("conv_id", "part", "turn", "role", "fault", "digest", "text")


def repair_summary(turns: DataFrame, every: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, and what its cheapest repair does.

    ``turns`` has conv_id, turn, role and text; a null role or text counts as one
    space. Turns without number come first; turns that share a number follow by
    role and text. A repeated turn is a duplicate, wherever it stands. Conversations
    of ``every`` (conv_id) are listed even if they have no turn. Rows without
    conv_id are one conversation.

    Columns: gaps (turn numbers missing between the first and the last), blank,
    duplicate and truncated (turns by their first fault), illegal (neighbours whose
    roles may not follow each other), cost, audit (initials of the edits Keep,
    Rerole, Delete and Insert) and repaired_sha256, of the lines ``role:text``.
    """
    return _in_order(turns, every).mapInArrow(_summaries, SUMMARY)


def repair_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, position (from 0), role and text. See :func:`repair_summary`."""
    return _in_order(turns, None).mapInArrow(_turns, REPAIRED)
