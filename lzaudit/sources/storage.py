"""Where jobs write their tables and stream checkpoints.

Jobs write to a folder passed by the caller or, by default, to a fresh
folder under the shared folder the session names in ``spark.checkpoint.dir``,
so that written tables and checkpoints outlive any one executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is set."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A new folder for one run of ``job``."""
    base = out_dir.rstrip("/") if out_dir else f"{shared_dir(spark)}/lzaudit"
    return f"{base}/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet and return a DataFrame reading it back.

    Reading the written table cuts the lineage: later stages, and any stage
    rerun after an executor loss, start from the files instead of recomputing.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
