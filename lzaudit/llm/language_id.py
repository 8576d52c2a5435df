"""Language of texts by compression.

Each language has a dictionary of its own text for zstandard. A text is
compressed with every dictionary in turn: the language whose dictionary makes
it smallest is the one it is written in. Where the two best are too close, the
answer is marked unsure.
"""

from __future__ import annotations

import re

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lzaudit.llm.samples import held_out, per_label
from lzaudit.llm.text import read

# Training documents of a language, and characters taken from each.
SAMPLE_DOCUMENTS = 200
SAMPLE_CHARS = 600
# A dictionary's largest size. A rare language has a smaller one: it still shortens its own
# texts more than a full dictionary of another language does.
DICTIONARY_BYTES = 60_000
# Texts are compressed in pieces: beyond one, a text would serve as its own dictionary.
PIECE_BYTES = 4096
LEVEL = 9
# The second-best size must be larger by this share of the best.
MIN_MARGIN = 0.002

_NOT_LETTERS = re.compile(r"[\W\d_]+")
FOUND = "lang string, score double, sure boolean"


def letters(text: str) -> bytes:
    """Lower-cased words without digits and signs, which tell nothing of the language."""
    words = _NOT_LETTERS.sub(" ", text.lower()).strip()
    # Numerals such as ½ or Ⅷ stand in words too; a text of these alone has no letter.
    return words.encode() if any(map(str.isalpha, words)) else b""


def train_dictionaries(docs: DataFrame) -> dict[str, bytes]:
    """A dictionary for each ``lang`` of ``docs`` (doc_id, text, lang), from a bounded sample.

    A ``lang`` whose texts hold no letters has none. No dictionary's size depends on another's.
    """
    known = docs.filter("lang is not null and text is not null")
    rows = per_label(known, "lang", SAMPLE_DOCUMENTS).select("doc_id", "lang", "text")
    # A long text gives a part from its middle.
    start = F.greatest(F.lit(1), (F.length("text") - SAMPLE_CHARS) / 2 + 1).cast("int")
    parts: dict[str, list[bytes]] = {}
    for r in rows.select("lang", F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("part"), "doc_id").orderBy("lang", F.xxhash64("doc_id"), "part").collect():
        if own := letters(r.part):
            parts.setdefault(r.lang, []).append(own)
    # The compressor takes no dictionary under 8 bytes.
    return {lang: b" ".join(p)[:DICTIONARY_BYTES].ljust(8) for lang, p in parts.items()}


def identify(text: str | Column, dictionaries: dict[str, bytes]) -> Column:
    """(lang, score, sure) of a text column.

    A null text, or one without letters, is ``und`` with score 0 and not sure. Repeated rows get the
    same answer; of languages that tie, the first by name is named, and not as sure.
    The score is 0.5 where the two best languages tie and nears 1 with distance.
    """
    def find(texts: pa.Array) -> pa.Array:
        names = sorted(dictionaries)
        tools = []
        for name in names:
            own = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            own.precompute_compress(level=LEVEL)
            tools.append(zstandard.ZstdCompressor(dict_data=own, level=LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False))
        out = []
        for text in texts.to_pylist():
            raw = letters(text or "")
            if not raw or not names:
                out.append({"lang": "und", "score": 0.0, "sure": False})
                continue
            pieces = [raw[i : i + PIECE_BYTES] for i in range(0, len(raw), PIECE_BYTES)]
            sizes = sorted((sum(len(t.compress(p)) for p in pieces), name) for t, name in zip(tools, names, strict=True))
            margin = sizes[1][0] / sizes[0][0] - 1 if len(sizes) > 1 else 1.0
            out.append({"lang": sizes[0][1], "score": 1 - 0.5 / (1 + 20 * margin), "sure": margin >= MIN_MARGIN})
        return pa.array(out, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("sure", pa.bool_())]))

    return F.arrow_udf(find, FOUND)(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three in four of them."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    dictionaries = train_dictionaries(docs.filter(~held_out("doc_id")))
    found = docs.select("doc_id", held_out("doc_id").alias("held_out"), identify("text", dictionaries).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", "l.sure")
