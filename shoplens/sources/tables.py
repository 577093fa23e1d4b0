"""Readers for the tables a load produces, one Parquet dataset per table under a root folder.

Only ``spark.read.parquet`` is used, so column pruning and filter pushdown reach the scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("order_lines", "product_records", "landing_files", "object_listings")

# How many landed files a scan holds in memory at once; Spark's default is 4,096 rows.
FILES_PER_BATCH = 16


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw order lines: the 21 export columns as text, plus ``src_file``."""
    return read_table(spark, root, "order_lines")


def read_product_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw product records: 14 catalog fields plus ``src_file`` and ``src_pos``."""
    return read_table(spark, root, "product_records")


def read_file_versions(spark: SparkSession, folder: str) -> DataFrame:
    """A Parquet dataset of file versions, such as newly landed ones that a job has saved.

    Each row holds a whole file, so they are read a few at a time. Spark takes that setting from
    the session that opens the table; the union gives the rows back to the caller's session."""
    few_rows = spark.newSession()
    few_rows.conf.set("spark.sql.parquet.columnarReaderBatchSize", FILES_PER_BATCH)
    none = spark.read.parquet(folder).limit(0)
    return none.unionByName(few_rows.read.parquet(folder))


def read_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed file versions: ``path``, ``arrived_at``, ``generation`` and ``body``."""
    return read_file_versions(spark, f"{root.rstrip('/')}/landing_files.parquet")


def read_object_listings(spark: SparkSession, root: str) -> DataFrame:
    """Bucket listing snapshots, one row per object per snapshot."""
    return read_table(spark, root, "object_listings")
