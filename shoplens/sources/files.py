"""Reading the exports straight from storage: the bucket (or a copy of it) under a root URI.

Each file is read whole as one row (``wholetext``), so its header stays with its lines and
array positions stay with their records; the rows then go through the same parsers as landed
file versions. Parallelism comes from the number of files (the exports are many files of a few
hundred lines). Spark skips names starting with '_' or '.', as for any file source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.schemas import CATALOG_COLUMNS, ORDER_COLUMNS
from shoplens.sources.landing import parse_order_files, parse_product_files


def _relative(path_col, root: str):
    """The object name under ``root``: the file URI with the root's URI prefix removed."""
    name = F.regexp_replace(path_col, r"^.*?" + _escape(root.rstrip("/").split(":", 1)[-1])
                            + "/", "")
    return name


def _escape(text: str) -> str:
    return "".join("\\" + ch if ch in r"\.^$|?*+()[]{}" else ch for ch in text)


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` with its size and modification time; file contents are not
    read (the binary file source loads them only when the content column is selected)."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", "length", "modificationTime"))
    return files.select(_relative(F.col("path"), root).alias("path"),
                        F.col("length").alias("size_bytes"),
                        F.col("modificationTime").alias("updated_at"))


def read_bodies(spark: SparkSession, root: str, glob: str) -> DataFrame:
    """(path, body) for every file under ``root`` whose name matches ``glob``, at any depth."""
    raw = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
           .text(root, wholetext=True))
    return raw.select(_relative(F.col("_metadata.file_path"), root).alias("path"),
                      F.col("value").alias("body"))


def read_order_files(spark: SparkSession, root: str) -> DataFrame:
    """Order lines of every '*.csv' under ``root``, bound to each file's own header, in the
    shape of the ``order_lines`` table (21 text columns and ``src_file``)."""
    rows = parse_order_files(read_bodies(spark, root, "*.csv"))
    return rows.select(*ORDER_COLUMNS, "src_file")


def read_product_files(spark: SparkSession, root: str) -> DataFrame:
    """Product records of every '*.json' under ``root`` in the shape of the
    ``product_records`` table (14 catalog fields, ``src_file``, ``src_pos``); malformed files
    give no records (``scan_rejects`` reports them)."""
    rows = parse_product_files(read_bodies(spark, root, "*.json"))
    return rows.select(*CATALOG_COLUMNS, "src_file", "src_pos")
