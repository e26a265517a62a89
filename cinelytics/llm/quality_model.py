"""A quality classifier that also weighs where a document comes from.

A logistic regression on counts taken from the text gives each document's own evidence.  The
places it comes from, from coarse (a host) to fine (a path on it), have a quality of their own:
the mean over their documents, drawn towards the next coarser level's the more, the fewer
documents there are and the less such places differ (empirical Bayes).  A document's prior leaves
out the document itself, so no evidence counts twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.quality_rules import measure
from cinelytics.session import materialize

# Labelled documents that the regression is fitted on, at most.
TRAINING_ROWS = 50_000
_SURE = 1e-6  # probabilities stay this far from 0 and 1


def _logit(p: Column) -> Column:
    safe = F.least(F.greatest(p, F.lit(_SURE)), F.lit(1 - _SURE))
    return F.log(safe / (1 - safe))


def _sigmoid(x: Column) -> Column:
    return 1 / (1 + F.exp(-x))


def _features() -> dict[str, Column]:
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "repeated": F.col("n_repeat_words") / words,
        "symbols": F.least(F.col("n_symbols") / words, F.lit(3)),
        "duplicate_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "capitals": F.col("n_capitals") / chars,
        "exclamations": F.least(F.col("n_exclamations") / words, F.lit(3)),
        "long_words": F.col("n_long_words") / words,
        "word_length": F.least(chars / words, F.lit(50)),
        "size": F.log(words.cast("double")),
    }


def fit_evidence(measured: DataFrame, labels: DataFrame) -> tuple[Column, float]:
    """The log-odds of good quality as an expression over counts, and those of the labels alone.

    Both are 0 if the labels don't show both classes.
    """
    features = _features()
    known = measured.join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
    rows = known.select(F.col("quality").cast("double").alias("label"), *[f.alias(n) for n, f in features.items()])
    sample = materialize(rows.orderBy(F.xxhash64(*rows.columns)).limit(TRAINING_ROWS), "training-rows")
    share = sample.agg(F.avg("label")).first()[0]
    if not share or share == 1:
        return F.lit(0.0), 0.0
    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(sample)
    model = LogisticRegression(regParam=1e-3, maxIter=50).fit(assembled)
    evidence = F.lit(float(model.intercept))
    for weight, feature in zip(model.coefficients, features.values()):
        evidence += float(weight) * feature
    return evidence, sample.agg(_logit(F.avg("label"))).first()[0]


def _pull(groups: DataFrame) -> float:
    """How many documents the coarser level counts for: variance within groups over that between."""
    n = F.col("n")
    totals = groups.agg(
        F.count("*").alias("groups"), F.sum("n").alias("n"), F.sum(n.cast("double") * n).alias("n2"),
        F.sum("total").alias("total"), F.sum("squares").alias("squares"),
        F.sum(F.col("total") * F.col("total") / n).alias("explained"),
    ).first()
    if totals["groups"] < 2 or totals["n"] <= totals["groups"]:
        return 1.0
    within = (totals["squares"] - totals["explained"]) / (totals["n"] - totals["groups"])
    between = (totals["explained"] - totals["total"] ** 2 / totals["n"]) / (totals["groups"] - 1)
    size = (totals["n"] - totals["n2"] / totals["n"]) / (totals["groups"] - 1)
    spread = (between - within) / size
    return min(1e6, max(1.0, within / spread)) if spread > 0 else 1e6


def classify_quality(
    documents: DataFrame, labels: DataFrame, levels: Sequence[str] = ("source", "lang"), keep_from: float = 0.5
) -> DataFrame:
    """Per row of ``documents`` the probability ``quality`` that it is good, and whether it is ``kept``.

    ``levels`` name the columns of a document's origin, coarse to fine; a null one is a place of
    its own.  ``labels`` has ``quality`` 0 or 1 for some ``doc_id``.  Also returns the text's
    ``evidence``, the ``prior`` from its origin and the ``digest`` of the text, which with
    ``doc_id`` tells the rows apart.  A null text is an empty one.
    """
    places = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"place{i}") for i, c in enumerate(levels)]
    measured = materialize(
        measure(documents, "doc_id", F.xxhash64("text").alias("digest"), *places), "quality-counts"
    )
    evidence, base = fit_evidence(measured, labels)
    names = [f"place{i}" for i in range(len(levels))]
    scored = measured.select("doc_id", "digest", *names, evidence.alias("evidence")).withColumn(
        "p", _sigmoid(F.col("evidence"))
    )
    sums = [F.count("*").alias("n"), F.sum("p").alias("total"), F.sum(F.col("p") * F.col("p")).alias("squares")]
    finest = materialize(scored.groupBy(*names).agg(*sums), "places")
    overall = finest.agg(F.sum("total") / F.sum("n")).first()[0]

    prior, out = F.lit(overall), scored
    for depth in range(1, len(names) + 1):
        keys = names[:depth]
        groups = finest.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")])
        pull = _pull(groups)
        out = out.join(groups.drop("squares"), keys).withColumn(
            "prior", (F.col("total") - F.col("p") + pull * prior) / (F.col("n") - 1 + pull)
        ).drop("n", "total")
        prior = F.col("prior")
    quality = _sigmoid(_logit(prior) + F.col("evidence") - base)
    return out.select(
        "doc_id", "digest", "evidence", prior.alias("prior"), quality.alias("quality"),
        (quality >= keep_from).alias("kept"),
    )
