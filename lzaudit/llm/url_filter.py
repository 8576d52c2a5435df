"""Judge page addresses by a list of hosts and paths to allow or block.

A listed address fits its host with all subdomains and every path that starts
with its own; the longest that fits decides. Each page has few addresses that
could be listed: its host without leading labels, with a start of its path. A
blocked Bloom filter, one 64-bit word per key, drops nearly all that are not;
an exact hash join with the list removes its false positives.

Everything runs as built-in functions inside Spark.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lzaudit.llm.bloom import may_hold
from lzaudit.llm.text import read

LISTED = "host string, path string, verdict string"
DEFAULT_LIST = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def canonical(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty for null or without ``://``."""
    whole = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, whole, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(url, whole, 2)


def judge_urls(pages: DataFrame, listed: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule (the deciding address, or null) and verdict to every row.

    ``listed`` has host, path and verdict; rows with a null are ignored, and where
    one address is listed twice, block wins over allow. An address that nothing
    fits gets ``default``. Existing columns with those names are replaced, and
    repeated pages are judged alike.
    """
    listed = listed.dropna().groupBy(F.concat("host", "path").alias("key"), "host", "path").agg(F.max("verdict").alias("verdict"))
    size, lengths = listed.agg(F.count("*"), F.collect_set(F.length("path"))).first()
    host, path = canonical(F.col(url))
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})

    labels = F.split("host", r"\.")
    hosts = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    starts = F.transform(F.filter(F.array(*map(F.lit, sorted(lengths))).cast("array<int>"), lambda n: n <= F.length("path")), lambda n: F.substring("path", F.lit(1), n))
    # Addresses repeat, so each is looked up once.
    could = pages.select("host", "path").distinct().select("host", "path", F.explode(hosts).alias("h"), starts.alias("starts"))
    could = could.select("host", "path", "h", F.explode("starts").alias("p")).withColumn("key", F.concat("h", "p"))
    possible = could.filter(may_hold(listed.select("key"), size, F.col("key")))
    exact = listed.select("key", F.col("host").alias("h"), F.col("path").alias("p"), "verdict")
    fits = possible.join(exact, ["key", "h", "p"]).groupBy("host", "path").agg(
        F.max(F.struct(F.length("key").alias("length"), F.col("key").alias("rule"), "verdict")).alias("best")
    )
    judged = pages.join(fits, ["host", "path"], "left")
    return judged.withColumns({"rule": F.col("best.rule"), "verdict": F.coalesce("best.verdict", F.lit(default))}).drop("best")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed."""
    listed = spark.createDataFrame(DEFAULT_LIST, LISTED)
    return judge_urls(read(spark, data_dir, "pages").select("page_id", "url"), listed).select("page_id", "host", "path", "rule", "verdict")
