"""Finding benchmark passages in training documents.

The benchmark's word windows are a small table that every task gets.  A first scan hashes only
every few words: a window of ten words always covers one whole block of five that starts at a
multiple of five, so documents without a known block are done.  The rest are compared window by
window, word for word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.rows import small, without
from cinelytics.session import materialize

NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_KEY = ["doc_id", "digest"]


def _words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), NOT_A_WORD), lambda x: x != "")


def _lower(text: Column) -> Column:
    """Lower case for A-Z alone."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _folded(text: Column) -> Column:
    """Lower case for all letters, which equates no fewer words than A-Z alone and is faster.

    The two small forms of sigma count as one, as which of them is chosen depends on what follows.
    """
    return F.replace(F.lower(text), F.lit("\u03c2"), F.lit("\u03c3"))


def _runs(words: str, size: int, step: int, merge) -> Column:
    """``merge`` of each ``size`` neighbouring words, starting at every ``step``-th word."""
    last = F.floor((F.size(words) - size) / step).cast("int")
    one = lambda i: merge(*[F.get(words, i * step + k) for k in range(size)])
    return F.when(F.size(words) >= size, F.transform(F.sequence(F.lit(0), last), one))


def _grams(words: str, size: int) -> Column:
    """All windows of ``size`` words with their start and length."""
    grams = _runs(words, size, 1, lambda *of: F.concat_ws(" ", *of))
    return F.transform(
        F.coalesce(grams, F.array().cast("array<string>")),
        lambda gram, i: F.struct(gram.alias("gram"), i.alias("start"), F.lit(size).alias("length")),
    )


def benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Each window of the items: its ``gram``, its ``length`` in words, and the ``items`` with it.

    An item with fewer words than ``size`` is one window; one without words has none.
    """
    items = benchmark.select("item_id", _words(_lower(F.col("text"))).alias("words"))
    joined = lambda *words: F.concat_ws(" ", *words)
    whole = F.array(F.array_join("words", " "))
    grams = F.when(F.size("words") >= size, _runs("words", size, 1, joined)).otherwise(whole)
    return (
        items.where(F.size("words") > 0)
        .select("item_id", F.least(F.size("words"), F.lit(size)).alias("length"), F.explode(grams).alias("gram"))
        .groupBy("gram", "length")
        .agg(F.collect_set("item_id").alias("items"))
    )


def find_passages(documents: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Per document the benchmark ``items`` it holds and the word ``spans`` they cover.

    Returns ``doc_id``, ``digest`` (of the text), ``n_words``, ``spans`` (start and length of
    each occurring window, by start) and ``items``; both are empty where nothing was found.
    Every row gives a row, repeated ones too; a null text has no words.
    """
    windows = materialize(benchmark_windows(benchmark, size), "benchmark-windows")
    lengths = sorted(r["length"] for r in windows.select("length").distinct().collect())
    blocks = sorted({(length + 1) // 2 for length in lengths})

    known = windows.withColumn("words", F.split(_folded(F.col("gram")), " ")).select(
        F.explode(F.flatten(F.array(*[
            F.when((F.col("length") + 1) / 2 >= b, F.coalesce(_runs("words", b, 1, F.xxhash64), F.array().cast("array<bigint>")))
            .otherwise(F.array().cast("array<bigint>"))
            for b in blocks or [1]
        ]))).alias("block")
    ).distinct().withColumn("hit", F.lit(True))
    keyed = documents.select("doc_id", F.xxhash64("text").alias("digest"), "text")
    split = keyed.select(*_KEY, _words(_folded(F.col("text"))).alias("words"))
    none = F.array().cast("array<bigint>")
    hashed = split.select(
        *_KEY,
        F.monotonically_increasing_id().alias("row"),
        F.size("words").cast("long").alias("n_words"),
        F.flatten(F.array(*[F.coalesce(_runs("words", b, b, F.xxhash64), none) for b in blocks or [1]])).alias("blocks"),
    )
    checked = materialize(
        hashed.select("row", *_KEY, "n_words", F.explode_outer("blocks").alias("block"))
        .join(small(known), "block", "left")
        .groupBy("row", *_KEY, "n_words")
        .agg(F.coalesce(F.max("hit"), F.lit(False)).alias("suspect")),
        "suspects",
    )

    same = lambda a, b: a.doc_id.eqNullSafe(b.doc_id) & (a.digest == b.digest)
    suspects = small(checked.where("suspect").select(*_KEY).distinct())
    close = keyed.join(suspects, same(keyed, suspects), "left_semi").select(
        *_KEY, _words(_lower(F.col("text"))).alias("words")
    )
    grams = F.flatten(F.array(*[_grams("words", n) for n in lengths or [size]]))
    found = (
        close.select(*_KEY, F.size("words").alias("n"), F.inline(grams))
        .join(small(windows), ["gram", "length"])
        .groupBy(*_KEY)
        .agg(
            F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans"),
            F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        )
    )
    return checked.join(found, same(checked, found), "left").select(
        checked.doc_id, checked.digest, "n_words",
        F.coalesce("spans", F.array()).alias("spans"), F.coalesce("items", F.array()).alias("items"),
    )


def covered_words(spans: str) -> Column:
    """Words that lie in at least one of the spans, which are ordered by start."""
    step = lambda seen, span: F.struct(
        F.greatest(seen.end, span.start + span.length).alias("end"),
        (seen.total + F.greatest(F.lit(0), span.start + span.length - F.greatest(seen.end, span.start))).cast("long").alias("total"),
    )
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(spans, start, step, lambda seen: seen.total)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """The documents in which no benchmark window occurs, with all their columns."""
    found = find_passages(documents, benchmark, size).where(F.size("items") > 0).select(*_KEY)
    return without(documents, materialize(found.distinct(), "contaminated"))
