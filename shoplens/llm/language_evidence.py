"""Language identification that weighs several kinds of evidence by Bayes' rule.

The text gives a likelihood per language from its byte trigrams. A language declared in markup
or metadata and the country suffix of the address are further observations, each right most of
the time. What a host usually writes is the prior: language counts per host, smoothed towards
those of the host's parent domain and of all rows, computed by grouped aggregation."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import written

BUCKETS = 1 << 13
OTHER = "und"  # text that no known language explains better than chance
# Country suffixes that speak for a language; generic ones say nothing.
SUFFIXES = {"de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "uk": "en", "us": "en"}

# Letters in lower case, everything else as one blank.
_LETTERS = np.array([b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32
                     for b in range(256)], dtype=np.uint32)


def trigram_buckets(text: str | None) -> np.ndarray:
    """Hashed byte trigrams around every letter of a text, blanks at its ends included."""
    letters = _LETTERS[np.frombuffer(f" {text or ''} ".encode(), dtype=np.uint8)]
    a, b, c = letters[:-2], letters[1:-1], letters[2:]
    code = (a << np.uint32(16) | b << np.uint32(8) | c) * np.uint32(2654435761)
    return (code >> np.uint32(19))[b != 32].astype(np.int64)


@dataclass
class LanguageModel:
    """Log probabilities of trigram buckets, one row per language and a last one for chance."""

    languages: list[str]
    log_probs: np.ndarray


def fit_languages(labelled: DataFrame, max_rows: int = 20_000) -> LanguageModel:
    """Count trigrams per language over rows with ``text`` and ``lang``.

    The fit uses a sample of about ``max_rows`` labelled rows, chosen by a hash of the text, or
    all rows if there are fewer. The counts are one small table: languages times buckets."""
    labelled = labelled.select("text", "lang").where("lang is not null and text is not null")
    share = min(1.0, max_rows / max(1, labelled.count()))
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def counts(batches):
        totals: dict[str, np.ndarray] = {}
        for frame in batches:
            for text, lang in zip(frame["text"], frame["lang"]):
                found = np.bincount(trigram_buckets(text), minlength=BUCKETS)
                totals[lang] = totals[lang] + found if lang in totals else found
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": at, "n": total[at]})

    rows = (sample.mapInPandas(counts, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    table = np.full((len(languages) + 1, BUCKETS), 0.5)
    for i, lang in enumerate(languages):
        own = rows[rows["lang"] == lang]
        table[i, own["bucket"]] += own["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=1, keepdims=True))
                         .astype(np.float32))


def text_evidence(spark, model: LanguageModel, strength: int = 200):
    """A column function giving each text's log likelihood per language. Neighbouring trigrams
    are not independent, so a text counts as ``strength`` of them at most; null without any."""
    shared = spark.sparkContext.broadcast(model.log_probs)

    @F.pandas_udf("array<double>")
    def evidence(texts: pd.Series) -> pd.Series:
        table = shared.value
        out = []
        for text in texts:
            found = trigram_buckets(text)
            if len(found):
                mean = np.array([row[found].mean(dtype=np.float64) for row in table])
                out.append(mean * min(len(found), strength))
            else:
                out.append(None)
        return pd.Series(out)

    return evidence


def _observed(value: Column, languages: list[str], trust: float) -> list[Column]:
    """Log probability of an observed language given each true one; 0 where none is known."""
    known = value.isin(languages) if languages else F.lit(False)
    wrong = float(np.log((1 - trust) / max(1, len(languages))))
    return [F.when(~known | value.isNull(), 0.0).when(value == lang, float(np.log(trust)))
            .otherwise(wrong) for lang in languages] + [F.when(known, wrong).otherwise(0.0)]


def identify_languages(rows: DataFrame, key: str, model: LanguageModel, declared: Column,
                       host: Column, parent: Column, suffix: Column, least: float = 0.5,
                       smoothing: float = 20.0, declared_trust: float = 0.9,
                       suffix_trust: float = 0.8) -> DataFrame:
    """The language of every row's ``text``: ``key``, ``language``, ``probability``, ``kept``.

    ``declared``, ``host``, ``parent`` and ``suffix`` are columns of ``rows``; each may be null
    and then adds nothing. ``kept`` is false for texts without letters (null and empty ones
    too, with null language), for those that chance explains best, and where no language
    reaches the probability ``least``. Repeated rows give repeated results."""
    names = [*model.languages, OTHER]
    score = text_evidence(rows.sparkSession, model)
    seen = written(rows.select(
        F.col(key), score(F.col("text")).alias("ll"), F.lower(declared).alias("declared"),
        F.coalesce(host, F.lit("")).alias("host"), F.coalesce(parent, F.lit("")).alias("parent"),
        F.lower(suffix).alias("suffix")), "language-evidence")

    # Arrays keep these expressions small: written out per language, each probability would hold
    # every other one's terms, and planning them would take hundreds of megabytes.
    def relative(logs: Column) -> Column:
        return F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda so_far, x: so_far + x)

    fields = [f"p{i}" for i in range(len(names))]
    usual = (seen.where(F.col("ll").isNotNull())
             .select("host", "parent", relative(F.col("ll")).alias("odds"))
             .withColumn("all", total(F.col("odds")))
             .groupBy("host", "parent")
             .agg(*[F.sum(F.col("odds")[i] / F.col("all")).alias(f) for i, f in enumerate(fields)]))
    usual = written(usual, "host-languages")

    def smoothed(counts: DataFrame, above: list[Column], name: str) -> list[Column]:
        n = sum((F.col(f) for f in fields), F.lit(0.0))
        return [((F.col(f) + smoothing * a) / (n + smoothing)).alias(f"{name}{i}")
                for i, (f, a) in enumerate(zip(fields, above))]

    everywhere = usual.agg(*[F.sum(f).alias(f) for f in fields]).first()
    rows_seen = sum(everywhere[f] or 0.0 for f in fields)
    overall = [F.lit(((everywhere[f] or 0.0) + 1.0) / (rows_seen + len(fields))) for f in fields]
    parents = usual.groupBy("parent").agg(*[F.sum(f).alias(f) for f in fields])
    parents = parents.select("parent", *smoothed(parents, overall, "d"))
    hosts = usual.join(parents, "parent")
    hosts = written(hosts.select("host", "parent", *smoothed(
        hosts, [F.col(f"d{i}") for i in range(len(fields))], "h")), "host-priors")

    fused = [F.col("ll")[i] + F.log(f"h{i}") + d + s for i, (d, s) in enumerate(zip(
        _observed(F.col("declared"), model.languages, declared_trust),
        _observed(F.element_at(F.create_map(*[F.lit(x) for kv in SUFFIXES.items() for x in kv]),
                               F.col("suffix")), model.languages, suffix_trust)))]
    judged = (seen.join(hosts, ["host", "parent"], "left").select(key, "ll", F.array(*[
        F.struct(x.alias("log"), F.lit(name).alias("lang")) for x, name in zip(fused, names)])
        .alias("scores")))
    found = F.col("ll").isNotNull()
    language = F.array_max("scores")["lang"]
    probability = 1 / total(relative(F.col("scores.log")))
    return judged.select(
        key, F.when(found, language).alias("language"),
        F.when(found, probability).alias("probability"),
        (found & (language != OTHER) & (probability >= least)).alias("kept"))
