"""Conversation repair, n-gram join and spelling variants against brute force on small odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations, product

from lzaudit.llm import conversation_repair, ngram_join, spelling_variants

# All turns and texts here are made up for the tests.
TURNS = "conv_id long, turn long, role string, text string, n string"


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(new[-1] + 1, row[j + 1] + 1, row[j] + (x != y)))
        row = new
    return row[-1]


def every_repair(rows, faults):
    """(cost, audit, lines) of every way to repair a short conversation with at most three inserts."""
    sound, start = re.compile("(s?(ua)+)?"), re.compile("s?(ua)*u?")
    todo = [(0, "", 0, "", [])]
    while todo:
        cost, audit, i, roles, lines = todo.pop()
        if not start.fullmatch(roles):
            continue
        if i == len(rows) and sound.fullmatch(roles):
            yield cost, audit, lines
        if audit.count("I") < 3:
            todo += [(cost + 3, audit + "I", i, roles + r[0], [*lines, f"{r}:"]) for r in ("user", "assistant")]
        if i < len(rows):
            _, role, text = rows[i]
            todo.append((cost + 4, audit + "D", i + 1, roles, lines))
            if faults[i] in ("", "truncated"):
                extra = 3 * (faults[i] == "truncated")
                todo.append((cost + extra, audit + "K", i + 1, roles + (role[:1] or "?"), [*lines, f"{role}:{text}"]))
                todo += [(cost + extra + 3, audit + "R", i + 1, roles + r[0], [*lines, f"{r}:{text}"]) for r in ("user", "assistant")]


def test_repairs_are_the_cheapest(spark):
    rng, conversations = random.Random(1), {}
    for conv in range(60):
        rows = [(rng.choice([None, 0, 1, 2, 3, 9]), rng.choice(["system", "user", "assistant", "user", "assistant", None, "tool", ""]), rng.choice(["Yes.", "No!", "Well", " \t", "", None, "So? ", "é."])) for _ in range(rng.randrange(1, 5))]
        conversations[conv] = rows
    turns = spark.createDataFrame([(c, *r, "x") for c, rows in conversations.items() for r in rows], TURNS)
    every = spark.createDataFrame([(c,) for c in [*conversations, 99, 99]], "conv_id long")
    got = {r.conv_id: r for r in conversation_repair.repair_summary(turns, every).collect()}
    assert got.keys() == {*conversations, 99} and tuple(got[99])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    lines = {}
    for r in conversation_repair.repair_turns(turns).orderBy("conv_id", "position").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for conv, rows in conversations.items():
        rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda x: (x[0] is not None, x[0] or 0, x[1:]))
        faults = []
        for i, (_, role, text) in enumerate(rows):
            ends = text.strip()[-1:]
            faults.append("blank" if not ends else "duplicate" if (role, text) in [r[1:] for r in rows[:i]] else "" if ends in ".!?" else "truncated")
        cost, audit, repaired = min(every_repair(rows, faults), key=lambda x: x[:2])
        own = got[conv]
        assert (own.cost, own.audit, own.repaired_sha256) == (cost, audit, hashlib.sha256("\n".join(repaired).encode()).hexdigest())
        assert lines.get(conv, []) == repaired
        assert (own.blank, own.duplicate, own.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        known = {t for t, _, _ in rows if t is not None}
        assert own.gaps == (max(known) - min(known) + 1 - len(known) if known else 0)
    assert conversation_repair.repair_summary(turns.limit(0)).count() == 0


def test_a_long_conversation_crosses_checkpoints(spark):
    turns = spark.range(5000).selectExpr("1 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text")
    row = conversation_repair.repair_summary(turns.filter("turn != 2500")).first()
    assert (row.gaps, row.cost, row.illegal, row.audit) == (1, 3, 1, "K" * 2500 + "I" + "K" * 2499)


def test_joined_documents_equal_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_GRAMS", 500)  # so that a group takes several blocks
    monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", 10)
    rng = random.Random(3)
    base = [f"w{rng.randrange(400)}" for _ in range(90)]
    texts = [(1, None), (2, ""), (3, "\n "), (4, "one two"), (5, "ONE two"), (5, "one two three"), (None, "no id"), (7, " ".join(base)), (7, " ".join(base))]
    for k in range(40):
        own = list(base)
        for _ in range(rng.randrange(5)):
            own[rng.randrange(90)] = f"new{rng.randrange(9)}"
        texts.append((100 + k, " ".join(own)))
    sets = []
    for _, text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    lowest = {g: min((i for (i, _), own in zip(texts, group, strict=True) if own == g and i is not None), default=None) for g in group}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, node string")
    got = ngram_join.joined_documents(docs, str(tmp_path)).collect()
    expected = [(i, len(s), lowest[g]) for (i, _), s, g in zip(texts, sets, group, strict=True)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
    assert ngram_join.joined_documents(docs.limit(0), str(tmp_path / "none")).count() == 0


def test_near_pieces_are_one_edit_apart():
    rng = random.Random(4)
    for _ in range(500):
        pieces = sorted({"".join(rng.choices("abc", k=rng.randrange(6))) for _ in range(rng.randrange(1, 12))})
        expected = {(i, j) for i, j in combinations(range(len(pieces)), 2) if edit_distance(pieces[i], pieces[j]) == 1}
        assert sorted(spelling_variants.near_pieces(pieces)) == sorted(expected)


def test_spelling_variants_equal_brute_force(spark, tmp_path):
    rng = random.Random(5)
    words = ["".join(p) for p in product(["abcabc", "abcab", "ÀÉÖabcd"], ["", "a", "b", "ca", "×÷"])]
    words = sorted({w.replace("c", "", rng.randrange(2)) for w in words} | set(words))
    counts = {w: 3 ** rng.randrange(1, 7) for w in words} | {"abcabc": 900, "abcabcb": 100, "abcabcbb": 9}
    texts = [" ".join([w] * n) for w, n in counts.items()] + [None, "", "Abcabc1abcabc", "漢字abcabcd漢字"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    n = {}
    for text in texts:
        for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            w = w.encode().lower().decode()
            n[w] = n.get(w, 0) + 1
    n = {w: c for w, c in n.items() if len(w) >= 6 and c >= 5}
    near = {w: [v for v in n if edit_distance(v, w) == 1] for w in n}
    form = {w: min(own, key=lambda v: (-n[v], v)) for w, own in near.items() if own}
    form = {w: v for w, v in form.items() if n[v] >= 5 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    got = {r.word: tuple(r)[1:] for r in spelling_variants.spelling_variants(docs, str(tmp_path / "a")).collect()}
    assert got == {w: (form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}
    assert any(form.get(v) for v in form.values())  # a form that has a form
    assert spelling_variants.spelling_variants(docs.limit(0), str(tmp_path / "b")).count() == 0
