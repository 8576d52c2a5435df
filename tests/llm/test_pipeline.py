"""The whole corpus pipeline over odd rows. All texts are made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

ENGLISH = "the children play outside while their mother cooks in a small kitchen near old river and green hill under morning sun with many friendly birds".split()


def prose(seed: int, n: int = 90) -> str:
    return " ".join(random.Random(seed).choices(ENGLISH, k=n)) + "."


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")
def test_all_stages_on_odd_rows(spark, tmp_path):
    leak = prose(500, 15)
    texts = [(k, prose(k)) for k in range(1, 21)]
    texts += [(1, prose(300)), (30, prose(2)), (31, prose(3).upper().lower()), (5, prose(5)), (None, prose(301))]
    texts += [(40, f"{prose(41)}\n{leak}\n{prose(42)}"), (50, None), (51, ""), (52, "#% " * 200)]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(7, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = sorted(r.doc_id or 0 for r in packed if r.piece == 0)
    # Both texts under id 1 stay, as does the one without id; of the copies, one each; what holds no prose goes.
    assert kept == [0, 1, *range(1, 21), 40]


def test_a_removed_passage_leaves_the_rest(spark):
    leak = prose(500, 15)
    docs = spark.createDataFrame([(1, f"{prose(41)}\n{leak}\n{prose(42)}")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, leak)], "item_id long, text string")
    clean = corpus_pipeline.remove_passages(docs, bench)
    assert clean.first().text == f"{prose(41)}\n.\n{prose(42)}"
    assert clean._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
