"""What each quality filter removes, alone and after the others, in every order of the filters.

One pass over a text's bytes yields all counts that the filters need.  A table gives each byte's
class; two states, inside and outside of a word, follow from the classes, and each word's span goes
into a hash table that compares bytes before it calls two words equal.  Documents then shrink to the
set of filters that they fail, and few such sets are left to count for the many orders.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.session import materialize

COUNTS = ("n_words", "n_distinct", "n_capitals", "n_points", "n_symbols")
# Under which conditions a text fails.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_points",
    "D": "n_symbols > 0",
}
COPY_FILTER = "E"  # fails texts that a row with a smaller id has too

_WORD, _CAPITAL, _POINT, _SYMBOL = 1, 2, 4, 8
_CHUNK = 1 << 22  # bytes of text that are scanned together
_PRIME = 0x9E3779B97F4A7C15


def _byte_classes() -> np.ndarray:
    """For each byte: part of a word, one of A-Z, first of a code point, one of #$%&*|."""
    of = lambda value, byte_values: np.isin(np.arange(256), byte_values) * value
    white, continuing = [0x20, *range(0x09, 0x0E)], range(0x80, 0xC0)
    classes = (
        _WORD - of(_WORD, white)
        + of(_CAPITAL, list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
        + _POINT - of(_POINT, list(continuing))
        + of(_SYMBOL, list(b"#$%&*|"))
    )
    return classes.astype(np.uint8)


_CLASSES = _byte_classes()


def _powers(base: int, many: int) -> np.ndarray:
    """1, base, base squared, ... modulo 2^64."""
    factors = np.full(many, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span's bytes, from running sums over all of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + 1) * _powers(_PRIME, len(data)), out=sums[1:])
    # Dividing by the power at the start makes equal spans equal wherever they lie.
    back = _powers(pow(_PRIME, -1, 1 << 64), len(data) + 1)
    hashes = (sums[ends] - sums[starts]) * back[starts]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether the spans from ``a`` and from ``b``, none of them empty, hold the same bytes."""
    if not len(lengths):
        return np.zeros(0, bool)
    first = np.cumsum(lengths) - lengths
    within = np.arange(lengths.sum()) - np.repeat(first, lengths)
    equal = data[np.repeat(a, lengths) + within] == data[np.repeat(b, lengths) + within]
    return np.logical_and.reduceat(equal, first)


def _first_spans(data: np.ndarray, owner: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One span of each set of equal ones of an owner, found with an open-addressing hash table.

    All spans try their slot at once.  One of them gets it; those equal to it are done, and the
    others go on to the next slot.
    """
    size = 1 << max(4, int(2 * len(starts)).bit_length())
    table = np.full(size, -1, np.int64)
    slot = ((hashes + owner.astype(np.uint64) * np.uint64(_PRIME)) >> np.uint64(7)).astype(np.int64) & (size - 1)
    lengths, pending = ends - starts, np.arange(len(starts))
    while len(pending):
        free = pending[table[slot[pending]] < 0]
        table[slot[free]] = free
        held = table[slot[pending]]
        same = (hashes[pending] == hashes[held]) & (owner[pending] == owner[held]) & (lengths[pending] == lengths[held])
        check = np.flatnonzero(same & (pending != held))
        same[check] = _same_bytes(data, starts[pending[check]], starts[held[check]], lengths[pending[check]])
        pending = pending[~same]
        slot[pending] = (slot[pending] + 1) & (size - 1)
    return table[table >= 0]


def _scan(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """The counts of the texts that lie between successive ``bounds`` of ``data``."""
    classes = _CLASSES[data]
    inside = (classes & _WORD).astype(bool)
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    per_text = lambda places: np.diff(np.searchsorted(places, bounds))
    owner = np.searchsorted(bounds, starts, side="right") - 1
    distinct = _first_spans(data, owner, starts, ends, _span_hashes(data, starts, ends))
    having = lambda flag: per_text(np.flatnonzero(classes & flag))
    return {
        "n_words": per_text(starts),
        "n_distinct": np.bincount(owner[distinct], minlength=len(bounds) - 1),
        "n_capitals": having(_CAPITAL),
        "n_points": having(_POINT),
        "n_symbols": having(_SYMBOL),
    }


def count_texts(texts: pa.Array) -> pa.StructArray:
    """``COUNTS`` of every text; null counts as empty.  Long batches are scanned in portions."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    found, at = [], 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + _CHUNK, side="right")) - 1)
        found.append(_scan(data[bounds[at] : bounds[end]], bounds[at : end + 1] - bounds[at]))
        at = end
    columns = [np.concatenate([f[name] for f in found]) if found else np.zeros(0) for name in COUNTS]
    return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=list(COUNTS))


def measured(text: Column) -> Column:
    """A struct of ``COUNTS`` for each text."""

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def counts(texts: pa.Array) -> pa.Array:
        return count_texts(texts)

    return counts(text)


def failed_filters(documents: DataFrame) -> DataFrame:
    """Rows per ``part`` (the language; '' for null), ``doc_id`` and set of ``failed`` filters.

    Bit k of ``failed`` stands for the k-th filter.  Of equal texts those with the smallest id
    aren't copies; a row without an id never is one.  Repeated rows count each.
    """
    text = F.coalesce("text", F.lit(""))
    seen = documents.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"), measured(text).alias("counts"),
    ).select("doc_id", "part", "digest", "counts.*")
    bits = sum((F.when(F.expr(fails), 1 << k).otherwise(0) for k, fails in enumerate(FILTERS.values())), F.lit(0))
    stored = materialize(seen.select("doc_id", "part", "digest", bits.alias("failed")), "failed-filters")
    firsts = stored.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    # Joined by id as well, so that a text with very many copies is spread over all tasks.
    is_copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return stored.join(firsts, ["digest", "doc_id"], "left").select(
        "part", "doc_id", (F.col("failed") + F.when(is_copy, 1 << len(FILTERS)).otherwise(0)).alias("failed")
    )


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part, order of the filters and step: what the step keeps, removes and costs.

    ``removed`` fail the step's filter and none before it, ``redundant`` fail one before it too,
    ``unique_fails`` fail no other filter at all.  ``good_lost`` and ``toxic_lost`` are the removed
    ones labelled quality 1 and toxic 1; documents without a label are neither.  ``shapley`` sums
    what the filter removes over all orders.  An empty table has no parts and gives no rows.
    """
    names = [*FILTERS, COPY_FILTER]
    bit = {name: 1 << k for k, name in enumerate(names)}
    marked = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    sets = (
        failed_filters(documents)
        .join(marked, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    )
    steps = [
        ("".join(order), k + 1, sum(bit[name] for name in order[:k]), bit[order[k]])
        for order in permutations(names)
        for k in range(len(names))
    ]
    columns = [F.lit(list(values)).alias(name) for name, values in zip(("filter_order", "step", "before", "own"), zip(*steps))]
    every = sets.select("*", F.inline(F.arrays_zip(*columns)))
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    gone = F.col("failed").bitwiseAND(F.col("before")) != 0
    total = lambda chosen, of="n": F.sum(F.when(chosen, F.col(of)).otherwise(0))
    # In one of m orders each of the m filters that a document fails comes first among them.
    share = F.lit(factorial(len(names))) / F.greatest(F.bit_count("failed"), F.lit(1))
    return every.groupBy("part", "filter_order", "step").agg(
        total(~gone & ~fails).alias("kept"),
        total(~gone & fails).alias("removed"),
        total(gone & fails).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(~gone & fails, "good").alias("good_lost"),
        total(~gone & fails, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, F.col("n") * share.cast("long")).otherwise(0)).alias("shapley"),
    )
