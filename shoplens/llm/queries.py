"""Queries that apply the operators to the tables of a folder. Each takes ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    language_evidence,
    line_runs,
    quality_outliers,
    shingle_join,
    source_divergence,
    source_mixing,
    substring_dedup,
    template_matches,
    token_counts,
    toxic_clauses,
)
from shoplens.llm.storage import written
from shoplens.sources.tables import read_table


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts and the outlier verdict of every document."""
    return quality_outliers.judge_quality(read_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document under the 32k piece vocabulary in ``TOKENIZER_DIR``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, model)


def identify_documents(docs: DataFrame) -> DataFrame:
    """Languages of documents: their ``lang`` is the declared one, their source the host."""
    model = language_evidence.fit_languages(docs)
    nothing = F.lit(None).cast("string")
    return language_evidence.identify_languages(
        docs, "doc_id", model, declared=F.col("lang"), host=F.col("source"), parent=nothing,
        suffix=nothing)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, with the verdict whether to keep it."""
    return identify_documents(read_table(spark, folder, "documents"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page from its visible text, ``lang`` attribute, host and suffix."""
    model = language_evidence.fit_languages(read_table(spark, folder, "documents"))
    hidden = r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>"
    host = F.regexp_extract(F.lower("url"), r"^[^:]*://([^/?#:]*)", 1)
    pages = read_table(spark, folder, "pages").select(
        "page_id", F.regexp_replace("html", hidden, " ").alias("text"), host.alias("host"),
        F.nullif(F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([a-z]+)", 1), F.lit(""))
        .alias("declared"))
    return language_evidence.identify_languages(
        pages, "page_id", model, declared=F.col("declared"), host=F.col("host"),
        parent=F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1),
        suffix=F.regexp_extract("host", r"([^.]+)$", 1))


def document_quality() -> Column:
    """A weight from 0.05 to 1 per document that falls with its share of symbol characters."""
    text = F.coalesce(F.col("text"), F.lit(""))
    symbols = F.char_length(text) - F.char_length(F.translate(text, "#*$%&|<>", ""))
    return F.greatest(1 - 10 * symbols / F.greatest(F.char_length(text), F.lit(1)), F.lit(0.05))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document enter a mix of all sources, weighted 1, 2, 3 in turn."""
    docs = read_table(spark, folder, "documents")
    return source_mixing.mix_sources(docs, document_quality())


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with passages that an earlier document already holds cut from the text."""
    return line_runs.drop_repeated_runs(read_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, whether it holds a benchmark question, also with other values."""
    return template_matches.judge_contamination(read_table(spark, folder, "documents"),
                                                read_table(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their 3-word shingles."""
    return shingle_join.join_similar(read_table(spark, folder, "documents"), size=3, percent=90)


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once strings of 200 bytes that occur twice are removed."""
    cut = substring_dedup.drop_repeated_strings(read_table(spark, folder, "documents"))
    return cut.drop("removed")


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the word use of each two sources of a language differs, and each source's words."""
    return source_divergence.audit_sources(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. A fifth of the documents is held out: its labels are not used."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = (read_table(spark, folder, "labels").select("doc_id", "toxic")
              .where(~held_out & F.col("toxic").isNotNull()))
    sample = F.broadcast(toxic_clauses.sample_labels(labels))  # 20,000 rows at most
    examples = written(docs.join(sample, "doc_id"), "toxic-examples")
    scored = toxic_clauses.score_toxicity(docs, toxic_clauses.fit_toxicity(examples))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
