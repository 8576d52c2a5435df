"""Splitting text into words, shared by the text operators.

Both splitters work on UTF-8 bytes: their separators are all ASCII, so the
words equal those of the same split on characters, at a fraction of the cost.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Letters, digits and everything beyond ASCII stay (A-Z lower-cased); the rest separates words.
_CONTENT = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def content_words(raw: bytes) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return raw.translate(_CONTENT).split()


def content_bytes(raw: bytes) -> bytes:
    """``raw`` with every separator of :func:`content_words` as one space, lengths unchanged."""
    return raw.translate(_CONTENT)


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; null is empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data set folder, with the schema its files carry."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
