"""Intermediate tables written to the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplens.session import scratch_dir

ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Texts are long: a Python task holds this many of them at once, with all it derives from them.
TEXTS_PER_BATCH = 1000


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table under ``spark.checkpoint.dir`` and read it back.

    The lineage ends there, so a lost executor rereads the table instead of recomputing it, and
    the planner knows the table's real size when it chooses a join."""
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    usual = int(spark.conf.get(ARROW_ROWS))
    if usual <= 0 or usual > TEXTS_PER_BATCH:  # 0 or less means no limit
        spark.conf.set(ARROW_ROWS, TEXTS_PER_BATCH)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(ARROW_ROWS, usual)
    return spark.read.schema(df.schema).parquet(path)
