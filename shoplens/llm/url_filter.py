"""URL filtering by host and path rules, with a logistic regression for all other addresses.

The model sees hashed character n-grams of host and path and is trained from a small table of
labelled addresses. Everything runs as DataFrame operations and Spark ML, inside the JVM."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def with_address(df: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (after the first ``://``, A-Z lower-cased) and ``path`` (up to ``?`` or
    ``#``). Both are empty for a null url or one without ``://``."""
    address = F.coalesce(F.col(url), F.lit(""))
    return (df.withColumn("host", F.translate(F.regexp_extract(address, ADDRESS, 1),
                                              string.ascii_uppercase, string.ascii_lowercase))
            .withColumn("path", F.regexp_extract(address, ADDRESS, 2)))


def _grams(sizes: Sequence[int]) -> Column:
    """All character n-grams of host and path. The marks around the host tell its ends apart
    from its middle and keep short addresses from having none."""
    text = F.concat(F.lit("^"), F.col("host"), F.lit("$"), F.col("path"))
    return F.concat(*[
        F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(text) - n + 1, F.lit(1))),
                    lambda i, n=n: F.substring(text, i, F.lit(n)))
        for n in sizes])


def train_url_model(labelled: DataFrame, sizes: Sequence[int] = (3, 4), buckets: int = 1 << 14,
                    penalty: float = 0.01) -> PipelineModel:
    """Fit the model on ``labelled`` (``url``, ``blocked`` 0 or 1), a table of at most some
    thousand rows. Rows without a label are left out."""
    rows = (with_address(labelled).where(F.col("blocked").isNotNull())
            .select(_grams(sizes).alias("grams"), F.col("blocked").cast("double").alias("label")))
    return Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=buckets, binary=True),
        LogisticRegression(regParam=penalty, maxIter=50)]).fit(rows)


def _fits(host: str, path: str) -> Column:
    same = F.col("host") == host
    below = F.endswith(F.col("host"), F.lit("." + host))
    return (same | below) & F.startswith(F.col("path"), F.lit(path))


def filter_urls(pages: DataFrame, model: PipelineModel, rules: Sequence[tuple[str, str]],
                sizes: Sequence[int] = (3, 4)) -> DataFrame:
    """Judge every row's ``url``.

    ``rules`` pairs an address such as ``example.com/de/`` with ``allow`` or ``block``. A rule
    fits its host and all subdomains where the path starts with the rule's; the longest fitting
    rule decides, and on equal length the one with the longer host. Other rows take the model's
    verdict, also those without an address. ``pages`` keeps its other columns, except that
    ``host``, ``path``, ``rule`` and ``verdict`` are replaced; repeated rows stay."""
    parts = [(rule, *rule.partition("/")[::2], verdict) for rule, verdict in rules]
    parts.sort(key=lambda p: (-len(p[0]), -len(p[1]), p[0]))
    rule, ruled = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, host, rest, verdict in reversed(parts):
        fits = _fits(host, "/" + rest)
        rule = F.when(fits, F.lit(name)).otherwise(rule)
        ruled = F.when(fits, F.lit(verdict)).otherwise(ruled)
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    scored = model.transform(with_address(pages.select(*kept)).withColumn("grams", _grams(sizes)))
    learned = F.when(F.col("prediction") > 0.5, "block").otherwise("allow")
    return scored.select(*kept, "host", "path", rule.alias("rule"),
                         F.coalesce(ruled, learned).alias("verdict"))
