"""Run one job from the command line.

    python -m lzaudit list
    python -m lzaudit run JOB DATA_DIR [OUTPUT]

``run`` writes the job's result as parquet to OUTPUT, or shows a sample.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from lzaudit.catalog import JOBS


def main(argv: list[str]) -> int:
    if len(argv) < 1 or argv[0] not in ("list", "run"):
        print(__doc__)
        return 2
    if argv[0] == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    job, data_dir = argv[1], argv[2]
    spark = SparkSession.builder.appName(f"lzaudit-{job}").getOrCreate()
    df = JOBS[job](spark, data_dir)
    if len(argv) > 3:
        df.write.mode("overwrite").parquet(argv[3])
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
