"""TLS versions compared as (major, minor) numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VERSION_PATTERN = r"^(\d+)\.(\d+)$"


def tls_key(c: Column) -> Column:
    """major*1000 + minor for ``M.N`` text, NULL otherwise."""
    t = F.trim(c)
    major = F.regexp_extract(t, VERSION_PATTERN, 1).try_cast("long")
    minor = F.regexp_extract(t, VERSION_PATTERN, 2).try_cast("long")
    return F.when(t.rlike(VERSION_PATTERN), major * 1000 + minor)


def tls_below(version: Column, minimum: Column) -> Column:
    """True when a minimum is set and the version is NULL, unparsable or lower."""
    v = tls_key(version)
    m = tls_key(minimum)
    return F.when(minimum.isNull(), F.lit(False)).otherwise(F.coalesce(v < m, F.lit(True)))
