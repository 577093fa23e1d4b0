"""Quality rules with robust multivariate outlier detection, in DataFrame operations only.

Every text gets base counts and a vector of intensities: word length, symbols per word, share
of repeated lines and share of repeated words, each transformed to even out its scale. Per
language and source, the minimum covariance determinant method finds the centre and covariance
of the most concentrated part of the vectors, so that junk cannot widen the limits that should
catch it. The estimate of a source with few texts leans on that of its language. Texts far from
the centre by Mahalanobis distance are rejected."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import written

WHITE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
FEATURES = ("x1", "x2", "x3", "x4")
# Smallest standard deviation taken for each feature: a source whose texts all have, say, no
# symbols would otherwise reject the first text with one.
LEAST_SD = (0.06, 0.05, 0.1, 0.1)
CORE_SHARE = 0.75
# Makes the covariance of the central three quarters of a 4-dimensional normal distribution
# equal to that of the whole: 0.75 / P(chi2 with 6 degrees of freedom < 5.385).
CORE_SCALE = 1.49


def distance_limit(share: float) -> float:
    """The Mahalanobis distance that this share of a 4-dimensional normal distribution exceeds.

    The squared distance x follows chi-square with 4 degrees of freedom, which exceeds x with
    probability (1 + x / 2) exp(-x / 2); solved for x by fixed-point iteration."""
    x = 0.0
    for _ in range(100):
        x = 2 * math.log((1 + x / 2) / share)
    return math.sqrt(x)


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with the base counts of each text in place of ``text``: ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    Words in 3-word windows found twice are counted within the row: windows are hashed, and
    only texts in which two hashes agree sort them to find which."""
    text = F.coalesce(F.col("text"), F.lit(""))
    length = F.char_length
    out = (docs.withColumn("_t", text).drop("text")
           .withColumn("_w", F.filter(F.split("_t", WHITE), lambda w: w != ""))
           .withColumn("_l", F.transform(
               F.filter(F.split("_t", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
               lambda line: F.xxhash64(line)))
           .withColumn("n_words", F.size("_w").cast("long"))
           .withColumn("word_chars", length(F.translate("_t", " \t\n\x0b\f\r", "")).cast("long"))
           .withColumn("n_symbols", (length("_t") - length(F.translate("_t", SYMBOLS, "")))
                       .cast("long"))
           .withColumn("n_dup_lines", (F.size("_l") - F.size(F.array_distinct("_l"))).cast("long"))
           .drop("_t", "_l"))
    windows = F.expr("transform(slice(_w, 1, greatest(n_words - 2, 0)), "
                     "(w, i) -> xxhash64(w, _w[i + 1], _w[i + 2]))")
    repeated = F.expr("""
        size(array_distinct(flatten(transform(
            filter(sequence(0, size(_s) - 1),
                   i -> _s[i].h = get(_s, i - 1).h or _s[i].h = get(_s, i + 1).h),
            i -> array(_s[i].i, _s[i].i + 1, _s[i].i + 2)))))""")
    return (out.withColumn("_h", windows).drop("_w")
            .withColumn("_s", F.when(F.size("_h") > F.size(F.array_distinct("_h")),
                                     F.sort_array(F.expr("transform(_h, (h, i) -> struct(h, i))"))))
            .withColumn("n_repeat_words",
                        F.when(F.col("_s").isNull(), 0).otherwise(repeated).cast("long"))
            .drop("_h", "_s"))


def _features() -> list[Column]:
    """The vector of one text with words, on scales where usual texts spread evenly."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
            F.sqrt(F.col("n_symbols") / words),
            F.sqrt(F.col("n_dup_lines") / words),
            F.sqrt(F.col("n_repeat_words") / words)]


def _factored(groups: DataFrame) -> DataFrame:
    """Per group, the Cholesky factor of its covariance from sums of products."""
    d = len(FEATURES)
    for i in range(d):
        for j in range(i + 1):
            value = F.col(f"s{i}{j}")
            for k in range(j):
                value = value - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            if i == j:
                value = F.sqrt(F.greatest(value, F.lit(LEAST_SD[i] ** 2)))
            else:
                value = value / F.col(f"l{j}{j}")
            groups = groups.withColumn(f"l{i}{j}", value)
    log_det = sum((F.log(f"l{i}{i}") for i in range(d)), F.lit(0.0))
    return groups.withColumn("log_det", log_det).select(
        "grp", "log_det", *[f"m{i}" for i in range(d)],
        *[f"l{i}{j}" for i in range(d) for j in range(i + 1)])


def _distance(df: DataFrame) -> DataFrame:
    """Squared Mahalanobis distance ``d2`` by forward substitution with the Cholesky factor."""
    for i, x in enumerate(FEATURES):
        value = F.col(x) - F.col(f"m{i}")
        for k in range(i):
            value = value - F.col(f"l{i}{k}") * F.col(f"_z{k}")
        df = df.withColumn(f"_z{i}", value / F.col(f"l{i}{i}"))
    total = sum((F.col(f"_z{i}") * F.col(f"_z{i}") for i in range(len(FEATURES))), F.lit(0.0))
    return df.withColumn("d2", total).drop(*[f"_z{i}" for i in range(len(FEATURES))])


def _moments(df: DataFrame) -> DataFrame:
    """Centre and covariance of each group's rows, by one partially aggregated pass."""
    d = len(FEATURES)
    return _factored(df.groupBy("grp").agg(
        *[F.avg(x).alias(f"m{i}") for i, x in enumerate(FEATURES)],
        *[(F.covar_pop(FEATURES[i], FEATURES[j]) * F.lit(CORE_SCALE)
           + F.lit(LEAST_SD[i] ** 2 if i == j else 0.0)).alias(f"s{i}{j}")
          for i in range(d) for j in range(i + 1)]))


def core_estimates(vectors: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant centre and Cholesky factor per ``grp``.

    Starts from medians and quartile ranges, then repeats concentration steps: keep the three
    quarters of the group nearest to the present estimate and estimate anew from them. The
    determinant falls with each step; the steps end when it falls no further in any group."""
    d = len(FEATURES)
    quartiles = [F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(f"_q{i}")
                 for i, x in enumerate(FEATURES)]
    start = vectors.groupBy("grp").agg(*quartiles)
    for i in range(d):
        q = F.col(f"_q{i}")
        start = start.withColumn(f"m{i}", q[1])
        for j in range(i + 1):
            spread = F.pow((q[2] - q[0]) / 1.349, 2) + LEAST_SD[i] ** 2
            start = start.withColumn(f"s{i}{j}", spread if i == j else F.lit(0.0))
    estimates, last = written(_factored(start), "mcd-start"), None
    while True:
        near = _distance(vectors.join(estimates, "grp"))
        limits = written(near.groupBy("grp").agg(
            F.percentile_approx("d2", CORE_SHARE, 1000).alias("_h")), "mcd-limits")
        core = near.join(limits, "grp").where(F.col("d2") <= F.col("_h")).select("grp", *FEATURES)
        following = written(_moments(core), "mcd-step")
        if last is not None:
            falls = (following.join(estimates.select("grp", F.col("log_det").alias("_was")), "grp")
                     .where(F.col("log_det") < F.col("_was") - 1e-3))
            if falls.isEmpty():
                return estimates
        estimates, last = following, estimates


def _towards_language(estimates: DataFrame, sources: DataFrame, weight: float) -> DataFrame:
    """Estimates per source, drawn towards its language's as if ``weight`` texts like the
    language's were added. ``sources`` has ``grp``, the language's group ``_pool`` and ``n``."""
    d = len(FEATURES)
    cells = [(i, j) for i in range(d) for j in range(i + 1)]

    def named(key: str, mark: str) -> DataFrame:
        return estimates.select(
            F.col("grp").alias(key), *[F.col(f"m{i}").alias(f"{mark}m{i}") for i in range(d)],
            *[sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j + 1)), F.lit(0.0))
              .alias(f"{mark}s{i}{j}") for i, j in cells])

    own = F.col("n") / (F.col("n") + F.lit(weight))
    names = [f"m{i}" for i in range(d)] + [f"s{i}{j}" for i, j in cells]
    both = sources.join(named("grp", "_own_"), "grp").join(named("_pool", "_all_"), "_pool")
    return _factored(both.select("grp", *[
        (own * F.col(f"_own_{x}") + (1 - own) * F.col(f"_all_{x}")).alias(x) for x in names]))


def judge_quality(docs: DataFrame, false_rejects: float = 1e-9,
                  language_weight: float = 200.0) -> DataFrame:
    """Base counts and the verdict ``kept`` for every document.

    ``docs`` has ``doc_id``, ``lang``, ``source`` and ``text``; other columns are ignored.
    ``base_failed`` marks texts under 50 words or with more than half their words in repeated
    3-word windows; null and empty texts are among them. The others are judged by ``distance``,
    in robust standard deviations, within their language and source. The limit is the distance
    that a share of ``false_rejects`` of normally distributed texts would exceed. A source's
    estimate counts by its number of such texts, its language's as ``language_weight`` texts;
    null is a language and a source like any other. Repeated rows stay repeated."""
    counted = written(text_counts(docs.select("doc_id", "lang", "source", "text")), "text-counts")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    pool = [F.col("lang"), F.col("lang").isNull()]
    vectors = (counted.withColumn("base_failed", failed)
               .withColumn("_pool", F.xxhash64(*pool))
               .withColumn("grp", F.xxhash64(*pool, F.col("source"), F.col("source").isNull())))
    for name, feature in zip(FEATURES, _features()):
        vectors = vectors.withColumn(name, feature)
    vectors = written(vectors.drop("lang", "source"), "quality-vectors")
    sound = vectors.where(~F.col("base_failed"))
    sources = written(sound.groupBy("grp", "_pool").agg(F.count(F.lit(1)).alias("n")),
                      "quality-sources")
    estimates = core_estimates(sound.select(
        F.explode(F.array("grp", "_pool")).alias("grp"), *FEATURES))
    estimates = written(_towards_language(estimates, sources, language_weight), "quality-limits")
    judged = _distance(vectors.join(estimates, "grp", "left"))
    distance = F.when(~F.col("base_failed"), F.sqrt("d2"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", distance.alias("distance"),
        (~F.col("base_failed") & (distance <= distance_limit(false_rejects))).alias("kept"))
