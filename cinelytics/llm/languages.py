"""Language identification that fuses the text with what is declared and where it was found.

The text's likelihood under each language comes from byte trigrams counted over labelled texts.
Two grouped aggregates over the whole corpus turn the other signs into evidence: how often pages
in a language declare which markup language, and which languages a host publishes in, smoothed
towards its address suffix and that towards the corpus.  A sign that a row lacks says nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.session import materialize

BUCKETS = 1 << 14
OVERLAP = 3  # neighbouring trigrams share bytes, so each counts for a third
SUFFIX_PULL, HOST_PULL = 50.0, 10.0  # rows that the coarser prior counts for
_LEAST = 1e-9
_BLOCK = 1 << 20  # bytes looked up at a time


def _trigrams(text: bytes) -> Iterator[np.ndarray]:
    """Hash buckets of the text's byte trigrams, in blocks."""
    raw = np.frombuffer(b" " + text.lower() + b" ", "uint8")
    for start in range(0, len(raw) - 2, _BLOCK):
        part = raw[start : start + _BLOCK + 2].astype("uint32")
        key = (part[:-2] << 16) | (part[1:-1] << 8) | part[2:]
        yield (key * np.uint32(2654435761)) >> np.uint32(32 - 14)


def train(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and log-likelihoods of each bucket by language, from columns ``text`` and ``lang``.

    Every labelled text counts.  At most one row per language and bucket reaches the driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                table = counts.setdefault(lang, np.zeros(BUCKETS, "int64"))
                for keys in _trigrams(text.encode()):
                    table += np.bincount(keys, minlength=BUCKETS)
        for lang, table in counts.items():
            seen = np.flatnonzero(table)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": table[seen]})

    known = texts.where("text is not null and lang is not null").select("text", "lang")
    rows = (
        known.mapInPandas(count, "lang string, bucket int, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).collect()
    )
    langs = sorted({r["lang"] for r in rows})
    table = np.ones((BUCKETS, len(langs)))
    for r in rows:
        table[r["bucket"], langs.index(r["lang"])] += r["n"]
    return langs, np.log(table / table.sum(axis=0)).astype("float32")


def text_likelihoods(text: Column, model: tuple[list[str], np.ndarray], spark) -> Column:
    """The likelihood of a text under each language, scaled to a sum of 1."""
    shared = spark.sparkContext.broadcast(model[1])

    @F.pandas_udf("array<double>")
    def score(batch: pd.Series) -> pd.Series:
        table = shared.value

        def one(text: str | None) -> np.ndarray:
            total = np.zeros(table.shape[1])
            for keys in _trigrams(text.encode()) if text else ():
                total += np.bincount(keys, minlength=BUCKETS) @ table
            odds = np.exp((total - total.max()) / OVERLAP)
            return odds / odds.sum()

        return pd.Series([one(text) for text in batch])

    return score(text)


def identify(rows: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``rows`` with their ``language`` and its ``probability`` in place of ``text``.

    Besides ``text``, ``rows`` has ``declared`` (markup language), ``suffix`` (of the address) and
    ``host``, each null where unknown.  Without any sign at all the corpus's main language wins.
    """
    langs, _ = model
    if not langs:
        empty = [F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability")]
        return rows.drop("text", "declared", "suffix", "host").select("*", *empty)
    kept = [c for c in rows.columns if c not in ("text", "declared", "suffix", "host")]
    scored = materialize(
        rows.withColumn("p", text_likelihoods(F.col("text"), model, rows.sparkSession)).drop("text"),
        "text-languages",
    )
    each = range(len(langs))

    def shares(by: list[str], name: str) -> DataFrame:
        """Per group the summed likelihoods by language."""
        sums = F.array(*[F.sum(F.col("p")[i]) for i in each]).alias(name)
        return scored.where(F.col(by[-1]).isNotNull()).groupBy(*by).agg(sums)

    overall = scored.agg(*[F.sum(F.col("p")[i]) for i in each]).first()
    count = sum(x or 0 for x in overall) or 1.0
    base = [(x or 0) / count for x in overall]
    joined = (
        scored.join(shares(["declared"], "by_declared"), "declared", "left")
        .join(shares(["suffix"], "by_suffix"), "suffix", "left")
        .join(shares(["host"], "by_host"), "host", "left")
    )

    def total(of: str) -> Column:
        return F.aggregate(of, F.lit(0.0), lambda a, b: a + b)

    def smoothed(of: str, i: int, coarser: Column, pull: float) -> Column:
        """The group's share of a language without this row's own part; the coarser one if unknown."""
        own = (F.col(of)[i] - F.col("p")[i] + pull * coarser) / (total(of) - 1 + pull)
        return F.coalesce(own, coarser)

    scores = []
    for i, lang in enumerate(langs):
        prior = smoothed("by_host", i, smoothed("by_suffix", i, F.lit(base[i]), SUFFIX_PULL), HOST_PULL)
        # How often this language's pages declare what this one declares, with one row more in all.
        declares = F.coalesce((F.col("by_declared")[i] - F.col("p")[i] + 0.01) / (base[i] * count + 1), F.lit(1.0))
        safe = lambda x: F.greatest(x, F.lit(_LEAST))
        weight = safe(F.col("p")[i]) * safe(declares) * safe(prior)
        scores.append(F.struct(weight.alias("weight"), F.lit(lang).alias("lang")))
    best = joined.select(*kept, F.array(*scores).alias("scores")).withColumn("best", F.array_max("scores"))
    sum_all = F.aggregate("scores", F.lit(0.0), lambda a, b: a + b.weight)
    return best.select(
        *kept, F.col("best.lang").alias("language"), (F.col("best.weight") / sum_all).alias("probability")
    )


def page_signs(pages: DataFrame) -> DataFrame:
    """Web pages as ``identify`` takes them: their visible text and the signs around it."""
    hidden = r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>"
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z]+://([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract("html", r"""(?i)<html[^>]*\slang=["']?([a-z]+)""", 1))
    known = lambda x: F.when(x != "", x)
    return pages.select(
        "page_id",
        F.regexp_replace("html", hidden, " ").alias("text"),
        known(declared).alias("declared"),
        known(F.regexp_extract(host, r"\.([a-z]+)$", 1)).alias("suffix"),
        known(host).alias("host"),
    )
