"""From a table of documents to a training mix, in stages that each read what the last one kept.

Every stage takes ``(spark, docs, folder)`` and returns documents with the columns it got; the
last adds how often each document is taken. ``run`` applies them all to a folder's ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.line_runs import drop_repeated_runs
from shoplens.llm.queries import document_quality, identify_documents
from shoplens.llm.shingle_join import join_similar
from shoplens.llm.source_mixing import mix_sources
from shoplens.llm.storage import written
from shoplens.llm.template_matches import find_contaminated
from shoplens.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is in no known language: no letters, or only noise."""
    rejected = written(identify_documents(docs).where(~F.col("kept")).select("doc_id"),
                       "unknown-languages")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds, and drop documents of which nothing stays."""
    cut = drop_repeated_runs(docs)
    emptied = (F.col("n_removed") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return (cut.where(~F.coalesce(emptied, F.lit(False)))
            .withColumn("n_chars", F.when(F.col("n_removed") > 0, F.char_length("text").cast("long"))
                        .otherwise(F.col("n_chars")))
            .select(*docs.columns))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    later = join_similar(docs).where("component_id < doc_id").select("doc_id")
    return docs.join(written(later, "near-duplicates"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_questions(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    found = find_contaminated(docs, read_table(spark, folder, "benchmark"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mix, with ``size`` and ``taken``, the words that each has and contributes.
    They replace columns of these names."""
    mix = mix_sources(docs, document_quality()).where("taken > 0")
    return docs.drop("size", "taken").join(mix.select("doc_id", "size", "taken"), "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("repeated_lines", cut_repeated_lines),
    ("near_duplicates", keep_one_of_similar),
    ("benchmark", drop_benchmark_questions),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each result written before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus-{name}")
    return docs
