"""Build small tables with the declared schemas from dicts (missing keys are NULL)."""

from __future__ import annotations

import datetime as dt

from lzaudit.sources.tables import SCHEMAS


def table(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)
