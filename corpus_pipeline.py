"""From raw documents to packed training sequences, in five stages.

Each stage takes all that the one before kept and returns the columns of
``documents``; the last returns the places of token pieces. ``run`` writes
every stage as Parquet and reads it back, so a lost executor never costs more
than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lzaudit.llm.decontamination import remove_passages
from lzaudit.llm.language_id import identify, train_dictionaries
from lzaudit.llm.near_duplicates import drop_near_duplicates
from lzaudit.llm.packing import pack, token_pieces
from lzaudit.llm.quality_rules import judge_quality
from lzaudit.llm.text import read
from lzaudit.sources.storage import run_dir, write_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the weighed quality rules keep."""
    return judge_quality(docs).filter("kept").select(docs.columns)


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear."""
    found = docs.withColumn("_language", identify("text", train_dictionaries(docs)))
    return found.filter("_language.sure").drop("_language")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs, run_dir(spark, "near_duplicates"))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages they share with the benchmark."""
    return remove_passages(docs, read(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens stand in the training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(docs.select("doc_id", "text"), tokenizer), run_dir(spark, "packing"))


STAGES = [
    ("quality rules", quality),
    ("language", language),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs, work_dir = read(spark, sf_dir, "documents"), run_dir(spark, "corpus_pipeline")
    for k, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{work_dir}/stage_{k}")
    return docs
