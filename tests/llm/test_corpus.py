"""Corpus operators against brute force, the tokenizers themselves, and odd rows."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import unicodedata
import zlib
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceTrainer
from tokenizers import Tokenizer

from lzaudit.llm import (
    decontamination,
    language_id,
    license_scan,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    token_counts,
    token_files,
    tokenization,
    url_filter,
)
from lzaudit.llm.components import components
from lzaudit.llm.key_index import KeyIndex
from lzaudit.llm.samples import per_label

# All texts here are made up for the tests.
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()
SCHEMA = "doc_id long, text string, batch string"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def prose(seed: int, n: int) -> str:
    return " ".join(f"{w}{random.Random(seed + i).randrange(60)}" for i, w in enumerate(random.Random(seed).choices(WORDS, k=n)))


def docs(spark, texts):
    """Documents with an extra column whose name operators use inside."""
    return spark.createDataFrame([(i, t, "x") for i, t in texts], SCHEMA)


ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "É ü 漢字 \x00"), (5, "a b c"), (5, "a b c"), (None, "no id at all"), (6, "word " * 30_000)]


def test_passages_are_found_cut_and_merged(spark):
    item = prose(1, 14)
    found = docs(spark, [*ODD, (10, f"Before it. {item.upper()}! After it."), (11, " ".join(item.split()[:9])), (12, item)])
    bench = spark.createDataFrame([(1, item), (2, "short item"), (3, None), (4, "")], "item_id long, text string")
    rows = {r.doc_id: r.contamination for r in decontamination.find_passages(found, bench).collect()}
    assert [tuple(s) for s in rows[10].spans] == [(2, 16)] and rows[10]["items"] == ["1"]
    assert not rows[11].spans and rows[1].n_words == 0 and rows[6].n_words == 30_000
    clean = {r.doc_id: r.text for r in decontamination.remove_passages(found, bench).collect()}
    assert clean[10] == "Before it.\n! After it." and 12 not in clean and clean[6] == ODD[-1][1] and clean[1] is None
    assert decontamination.find_passages(found, bench.limit(0)).filter("size(contamination.spans) > 0").isEmpty()


def test_a_large_benchmark_is_searched_in_passes(spark, monkeypatch):
    items = [prose(100 + k, 12) for k in range(6)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = docs(spark, [(1, " . ".join(items)), (2, prose(7, 50))])
    whole = decontamination.find_passages(found, bench).collect()
    monkeypatch.setattr(decontamination, "PASS_CHARS", 200)
    assert decontamination.find_passages(found, bench).collect() == whole
    assert whole[0].contamination["items"] == ["0", "1", "2", "3", "4", "5"]


def test_the_passage_search_does_not_hold_all_words(spark):
    texts = pa.array([prose(k, 1000) for k in range(10)] * 100)
    phrases = decontamination.Phrases.of([("1", prose(3, 14).encode())])
    find = decontamination._finder(phrases, True).func
    tracemalloc.start()
    found = find(texts, pa.nulls(len(texts), pa.struct([("spans", pa.null()), ("items", pa.null())])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[3]["items"].as_py() == ["1"] and found[3]["n_words"].as_py() == 1000
    assert peak < 45e6


def test_license_templates():
    automaton = license_scan.Automaton.of("x", "one <<beginOptional>>two three<<endOptional>> four <<var;max=2>> five")
    for text, end in [("one four five", 3), ("One, two three four a b five", 7), ("one two four five", None), ("one four a b c five", None)]:
        assert automaton.end(license_scan.content_words(text.encode()), 0) == end


def filled(label: str) -> str:
    """The text of a notice template with its optional words left in and names put in."""
    template = next(t for own, t in license_scan.NOTICES if own == label)
    return re.sub(r"<<(begin|end)Optional>>", " ", re.sub(r"<<var;max=\d+>>", " Example Company ", template))


def test_altered_licenses_lose_the_plain_label(spark, tmp_path):
    mit, by_nc = filled("mit"), "This work is licensed under a Creative Commons Attribution-NonCommercial{} License."
    # The altered licenses are made up for the test.
    texts = {
        "mit": [mit, f"Copyright 2020\n{mit.upper()}.", mit.replace("(including the next paragraph)", "")],
        "mit-0": [filled("mit-0")],
        "": [mit.replace("sublicense, ", ""), mit[: len(mit) // 2], by_nc.format("-Whatever 3.0"), "", None],
        "non-commercial": [f"{mit}. Commercial use is prohibited.", mit.replace("conditions:", "conditions: commercial use is not permitted.")],
        "bsd": [filled("bsd")], "isc": [filled("isc")],
        "cc-by-nc": [by_nc.format(" 4.0 International"), by_nc.format(" 3.0 United States")],
        "cc-by-nc-nd": [by_nc.format("-NoDerivs 3.0 Unported")], "cc-by-nc-sa": [by_nc.format("-ShareAlike 3.0 Unported")],
        "mit,non-commercial": [f"{mit} {'word ' * 80} for non-commercial use only"],
        "apache-2": [filled("apache-2"), "the Apache License, Version 2.0"],
    }
    rows = [(label, text) for label, some in texts.items() for text in some]
    docs(spark, [(k, text) for k, (_, text) in enumerate(rows)]).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.labels for r in license_scan.document_licenses(spark, str(tmp_path)).collect()}
    assert [got[k] for k in range(len(rows))] == [label for label, _ in rows]


def test_repeated_windows_and_lines(spark):
    texts = [*ODD, (20, "a b c d a b c\na b c d a b c\n\n"), (21, " ".join(random.Random(3).choices([a + b for a in WORDS for b in WORDS], k=200)))]
    rows = quality_rules.judge_quality(docs(spark, texts)).collect()
    assert len(rows) == len(texts)
    got = {r.doc_id: r for r in rows}
    assert (got[20].n_repeat_words, got[20].n_dup_lines, got[20].n_words) == (14, 1, 14)
    assert got[21].kept and got[6].base_failed and got[1].n_words == 0 and not got[1].kept
    assert quality_rules.judge_quality(docs(spark, texts).limit(0)).count() == 0


# Plain words of several scripts; the texts put together from them are made up.
SCRIPTS = {
    "Hindi": "बच्चे बाहर खेल रहे हैं और उनकी माँ रसोई में खाना बना रही है। किताब नदी पहाड़ सूरज मिट्टी दूसरी कहानी पुराने शहर",
    "Bengali": "ছেলেরা মাঠে খেলছে আর তাদের মা রান্নাঘরে খাবার তৈরি করছেন। নদী পাহাড় সূর্য মাটি দ্বিতীয় কাহিনী পুরানো শহরের বাড়ি",
    "Tamil": "குழந்தைகள் வெளியே விளையாடுகிறார்கள் அவர்களின் தாய் சமையல் செய்கிறார். புத்தகம் ஆறு மலை சூரியன் மண் இரண்டாவது கதை பழைய நகரம்",
    "Persian": "بچه‌ها بیرون بازی می‌کنند و مادرشان غذا می‌پزد، کتاب رودخانه کوه خورشید خاک دومین داستان شهر قدیمی خانه؟",
    "French, decomposed": unicodedata.normalize("NFD", "élève père forêt où déjà été même très près après hélas naïve château août garçon français règle fête crème île"),
}


def test_clean_texts_of_all_scripts_are_kept(spark):
    rng = random.Random(4)
    texts = [(k, " ".join(rng.choices(own.split(), k=80))) for k, own in enumerate(SCRIPTS.values())]
    english = "the children play outside while their mother cooks in a small kitchen near old river and green hill under morning sun".split()
    texts += [(100 + k, " ".join(rng.choices(english, k=80))) for k in range(40)]
    # Deliberately broken texts, made up for the test.
    texts += [(200 + k, " ".join(f"{rng.randrange(999)}#{w}%" for w in rng.choices(english, k=80))) for k in range(10)]
    rows = {r.doc_id: r for r in quality_rules.judge_quality(docs(spark, texts)).collect()}
    assert all(rows[k].n_plain_words == 80 for k in range(len(SCRIPTS)))
    assert {k for k, r in rows.items() if r.kept} == {k for k in rows if k < 200}


def test_longest_listed_address_decides(spark):
    pages = spark.createDataFrame(
        [(1, "http://A.Example.com/en/x?q"), (2, "https://www.example.com/en/"), (3, "http://badexample.com/en/"), (4, None), (5, "no scheme"), (6, "http://x.net/es/a#b"), (7, "http://x.org"), (1, "http://x.com")],
        "page_id long, url string",
    )
    listed = spark.createDataFrame(url_filter.DEFAULT_LIST, url_filter.LISTED)
    got = sorted((r.page_id, r.host, r.path, r.rule or "", r.verdict) for r in url_filter.judge_urls(pages, listed).collect())
    assert got == [
        (1, "a.example.com", "/en/x", "example.com/en/", "block"), (1, "x.com", "", "", "allow"),
        (2, "www.example.com", "/en/", "www.example.com/en/", "allow"), (3, "badexample.com", "/en/", "com/", "allow"),
        (4, "", "", "", "allow"), (5, "", "", "", "allow"), (6, "x.net", "/es/a", "net/es/", "block"), (7, "x.org", "", "", "allow"),
    ]


def test_classifiers_on_held_out_rows(spark, sf001):
    d = quality_classifier.document_quality_scores(spark, sf001).filter("held_out")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    assert d.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    langs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    d = language_id.document_languages(spark, sf001).filter("held_out")
    assert d.join(langs, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.95
    odd = docs(spark, ODD).select("doc_id", language_id.identify("text", {}).alias("l"), quality_classifier.quality_score("text", None).alias("s"))
    assert {(r.l.lang, r.s) for r in odd.collect()} == {("und", 0.5)}


def test_samples_are_bounded_whatever_the_ids(spark):
    rows = spark.range(6000).select(
        F.when(F.col("id") % 3 == 0, 7).alias("doc_id"), F.when(F.col("id") < 4000, F.col("id").cast("string")).otherwise("copy").alias("text"),
        F.when(F.col("id") < 4000, "ids").otherwise("copies").alias("label"),
    )
    got = {r.label: r["count"] for r in per_label(rows, "label", 100).groupBy("label").count().collect()}
    assert 50 < got["ids"] < 200 and got["copies"] <= 200
    assert per_label(rows.limit(30), "label", 100).count() == 30


def test_rare_and_empty_languages_leave_the_others_alone(spark, sf0001):
    given = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "lang")
    # Made-up texts: one short document of a rare language, and labels without any letters.
    rare = "Ang mga bata ay naglalaro sa labas ng bahay habang umuulan nang malakas kahapon ng hapon."
    odd = spark.createDataFrame([(-1, rare, "tl"), (-2, "", "xx"), (-3, "12 34 !", "yy"), (-4, "o", "zz")], given.schema)
    dictionaries = language_id.train_dictionaries(given.union(odd))
    assert {"tl", "zz"} < dictionaries.keys() and not {"xx", "yy"} & dictionaries.keys()
    alone = language_id.train_dictionaries(given)
    assert {k: dictionaries[k] for k in alone} == alone
    clean = given.filter("length(text) > 300").select("lang", language_id.identify("text", dictionaries).alias("l"))
    right, sure = clean.agg(F.avg((F.col("l.lang") == F.col("lang")).cast("int")), F.avg(F.col("l.sure").cast("int"))).first()
    assert right > 0.95 and sure > 0.98
    other = spark.createDataFrame([("Umuulan nang malakas habang ang mga bata ay nasa loob ng bahay.",)], "text string")
    assert other.select(language_id.identify("text", dictionaries).alias("l")).first().l.lang == "tl"


def test_near_duplicates_equal_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 600)  # so that a cluster takes several blocks
    texts, rng = [*ODD], random.Random(5)
    for k in range(30):
        own = prose(9, 80).split()
        for _ in range(rng.randrange(6)):
            own[rng.randrange(80)] = f"new{rng.randrange(9)}"
        texts.append((100 + k, " ".join(own)))
    texts += [(200, prose(11, 60)), (201, prose(11, 60).upper())]
    sets = {i: set(near_duplicates.shingles((t or "").encode(), 3).tolist()) for i, t in texts if i is not None}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    rows = near_duplicates.near_duplicate_groups(docs(spark, texts), str(tmp_path / "a"), 3, 85).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == group
    left = near_duplicates.drop_near_duplicates(docs(spark, texts), str(tmp_path / "b"), 3, 85).collect()
    assert sorted(r.doc_id for r in left if r.doc_id is not None) == sorted(set(group.values()))


def test_components_of_chains(spark, tmp_path):
    chain = [(1, 4), (4, 3), (3, 5), (5, 2)]
    rows = components(spark.createDataFrame(chain, "a long, b long"), str(tmp_path / "five")).collect()
    assert sorted(map(tuple, rows)) == [(k, 1) for k in range(1, 6)]


def test_packing_leaves_no_hole(spark, tmp_path):
    counts = {n: random.Random(n).randrange(40) for n in range(1, 65)}
    fill, seen = {}, {}
    for length, first, n, sequence, offset in packing.best_fit(counts, 64):
        assert first == seen.get(length, 0)
        seen[length] = first + n
        for s in range(sequence, sequence + n):
            assert fill.get(s, 0) == offset
            fill[s] = offset + length
    assert seen == {k: n for k, n in counts.items() if n} and max(fill.values()) <= 64
    # Placed one by one, largest first, each into the smallest gap that holds it.
    gaps = []
    for length in sorted((k for k, n in counts.items() for _ in range(n)), reverse=True):
        best = min((g for g in gaps if g >= length), default=None)
        if best is not None:
            gaps.remove(best)
        gaps.append((64 if best is None else best) - length)
    assert len(fill) <= 1.01 * len(gaps) + 1
    rows = spark.createDataFrame([(k,) for k in (3, 3, 64, 10)], "length long")
    assert packing.pack(rows, str(tmp_path / "p"), 64).count() == 4
    assert packing.pack(rows.limit(0), str(tmp_path / "q"), 64).count() == 0


def test_keys_are_numbered_without_gaps():
    keys = np.unique(np.random.default_rng(0).integers(-(1 << 60), 1 << 60, 5000))
    index = KeyIndex.of(**KeyIndex(keys).arrays())
    assert sorted(index.find(keys)) == list(range(len(keys))) and (index.find(keys + 1) == -1).all()


def test_hashing_a_text_leaves_nothing_in_memory():
    tracemalloc.start()
    try:
        for k in range(20):
            near_duplicates.shingles(" ".join(f"w{k}x{i}" for i in range(10_000)).encode(), 3)
        assert tracemalloc.get_traced_memory()[0] < 1_000_000
    finally:
        tracemalloc.stop()


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizers")
def test_an_encoder_keeps_few_pieces_but_those_that_recur(monkeypatch):
    monkeypatch.setattr(tokenization, "MAX_PIECES", 1000)
    monkeypatch.setattr(tokenization, "_TEXTS_AT_ONCE", 1)
    encoder, encoded = tokenization.Encoder(os.path.join(TOKENIZERS, "byte_bpe_50k.json")), []
    tokenizer = encoder.tokenizer

    class Recorder:
        def encode_batch_fast(self, pieces, **options):
            encoded.extend(pieces)
            return tokenizer.encode_batch_fast(pieces, **options)

    encoder.tokenizer = Recorder()
    texts = ["river " + " ".join(f"w{k}x{i}" for i in range(100)) for k in range(50)]
    for text, ids in zip(texts, encoder(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert len(encoder.pieces) + len(encoder.older) <= 1000
    assert encoded.count("river") == 1


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizers")
def test_an_encoder_remembers_many_pieces_in_little_memory():
    encoder, encoded = tokenization.Encoder(os.path.join(TOKENIZERS, "byte_bpe_50k.json")), []

    class Lengths:
        def encode_batch_fast(self, pieces, **options):
            encoded.append(len(pieces))
            return [SimpleNamespace(ids=[len(piece), 7]) for piece in pieces]

    encoder.tokenizer = Lengths()
    texts = [" ".join(f"w{k}x{i}" for i in range(1000)) for k in range(700)]
    first = list(encoder(texts))
    assert list(encoder(texts)) == first and sum(encoded) == 700_000
    assert np.frombuffer(first[0], "<u4")[:4].tolist() == [4, 7, 5, 7]
    assert encoder.pieces.nbytes + encoder.ids.nbytes < 50 * 700_000


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizers")
@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
def test_texts_are_cut_where_the_tokenizer_cuts(name):
    encoder, rng = tokenization.Encoder(os.path.join(TOKENIZERS, f"{name}.json")), random.Random(1)
    signs = [*"ab Z\u00e9\u00d7'.,<=17 \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\u8000\u6f22\u2014\u00b2\u044f\u0338\u0301", "'s", "  ", "<|endoftext|>"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(25))) for _ in range(20_000)]
    for text, ids in zip(texts, encoder([*texts, None]), strict=False):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizers")
def test_token_files_give_back_what_the_tokenizer_makes(spark, tmp_path):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    texts = [*ODD, (7, "don't  stop,\t  ok—,  x\r\n\r\n <|endoftext|> '  s")]
    got = token_files.read_token_files(token_files.write_token_files(docs(spark, texts), path, str(tmp_path / "t"))).orderBy("start").collect()
    at = 0
    for row, (i, text) in zip(got, sorted(texts, key=lambda x: (x[0] is not None, x[0])), strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(row) == (i, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizers")
def test_one_shard_answers_for_each_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_IDS", 50)
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    texts = [*ODD, *((2 * i, prose(i, 9)) for i in range(10, 60))]
    manifest = token_files.write_token_files(docs(spark, texts), path, str(tmp_path / "t")).collect()
    assert len(manifest) > 5 and all(row.path.startswith("file:") for row in manifest)
    tokenizer, files = Tokenizer.from_file(path), token_files.TokenFiles(manifest)
    for key, text in texts:
        if key is not None:
            assert files.ids(key).tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    assert [files.ids(key) for key in (-5, 0, 7, 21, 119, 1000)] == [None] * 6
    assert token_files.TokenFiles([]).ids(1) is None


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_counts_equal_the_tokenizer(tmp_path, kind):
    rng = random.Random(2)
    lines = (" ".join("".join(rng.choices("aabbc", k=rng.randrange(1, 7))) for _ in range(12)) for _ in range(400))
    SentencePieceTrainer.train(
        sentence_iterator=lines, model_prefix=str(tmp_path / kind), model_type=kind, vocab_size=320, byte_fallback=True,
        remove_extra_whitespaces=False, normalization_rule_name="identity", hard_vocab_limit=False, minloglevel=2,
    )
    check_counts(str(tmp_path / f"{kind}.model"), ["".join(rng.choices("abc  ▁\n漢", k=rng.randrange(1, 30))) for _ in range(500)])


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizers")
def test_counts_equal_the_large_tokenizer(sf0001):
    texts = pq.read_table(f"{sf0001}/documents.parquet")["text"].to_pylist()
    check_counts(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), [*texts, "international", " a", "a ", "  a  b  ", " ", "   "])


def check_counts(path, texts):
    count = token_counts.counter(path)
    texts += [t for _, t in ODD]
    assert count.by_word and count(texts) == [len(count.model.encode(t or "")) for t in texts]
    assert count([None, ""]) == [0, 0]
    # Random characters, made up to give many ties, rare signs and runs of spaces.
    rng = random.Random(1)
    texts = ["".join(rng.choices("aab  e\nth é漢字\x00▁!?👍🏽न्<0x41>\t'ﬁ½", k=rng.randrange(60))) for _ in range(2000)]
    want = [len(ids) for ids in count.model.encode(texts)]
    assert count(texts) == want
    assert [count.count_word(count.model.normalize(t)) if t else 0 for t in texts] == want
