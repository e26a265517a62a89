"""Removing byte strings that occur more than once anywhere in a corpus.

A suffix array cut off at the threshold: only the first ``length`` bytes of each suffix matter, so
groups of equal prefixes are exactly the repeated strings.  Prefixes are told apart digit by digit
from the most significant one, and leave as soon as they are alone.  Neighbouring windows share
their most significant digit, the smallest hash of a shorter string inside them, and go through
the passes together as one block:

1. blocks whose digit no other block has are unique;
2. blocks that equal another one byte for byte are repeated as a whole;
3. what is left lies at the edges of repeats and is told apart window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.session import materialize

_SEGMENT = 1 << 20  # windows that are handled at a time
_PLACES = np.uint64(2 * _SEGMENT - 1)
_BASE = 0x9E3779B97F4A7C15


class _Blocks:
    """Splits a text's windows into blocks with one most significant digit."""

    def __init__(self, length: int):
        self.length = length
        self.digit = length * 5 // 8
        size = _SEGMENT + length
        self._up = np.cumprod(np.full(size, _BASE, "uint64"))
        self._down = np.cumprod(np.full(size, pow(_BASE, -1, 1 << 64), "uint64"))
        self._letters = np.random.default_rng(0).integers(1, 1 << 63, 256, "uint64") * np.uint64(2)

    def of(self, text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """First and last window start of each block, and its digit."""
        for start in range(0, len(text) - self.length + 1, _SEGMENT):
            part = np.frombuffer(text, "uint8", min(_SEGMENT + self.length - 1, len(text) - start), start)
            sums = np.concatenate(([np.uint64(0)], np.cumsum(self._letters[part] * self._up[: len(part)])))
            hashes = (sums[self.digit :] - sums[: -self.digit]) * self._down[: len(part) - self.digit + 1]
            hashes ^= hashes >> np.uint64(32)
            hashes *= np.uint64(0xD6E8FEB86659FD93)
            hashes ^= hashes >> np.uint64(32)
            # The place below the hash makes the leftmost of equal hashes the smallest.
            least = (hashes & ~_PLACES) | np.arange(len(hashes), dtype="uint64")
            width, wanted = 1, self.length - self.digit + 1
            while width < wanted:
                step = min(width, wanted - width)
                least = np.minimum(least[:-step], least[step:])
                width += step
            cuts = np.flatnonzero(least[1:] != least[:-1]) + 1
            first = np.concatenate(([0], cuts))
            last = np.concatenate((cuts, [len(least)])) - 1
            digits = hashes[(least[first] & _PLACES).astype("int64")]
            yield first + start, last + start, digits.view("int64")


def _digests(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    from xxhash import xxh3_64_intdigest

    view = memoryview(text)
    found = (xxh3_64_intdigest(view[a:b]) for a, b in zip(starts.tolist(), ends.tolist()))
    return np.fromiter(found, "uint64", len(starts)).view("int64")


def _blocks(texts: DataFrame, length: int) -> DataFrame:
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks = _Blocks(length)
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                raw = text.encode()
                for first, last, digit in blocks.of(raw):
                    yield pd.DataFrame(
                        {"key": key, "first": first, "last": last, "digit": digit, "digest": _digests(raw, first, last + length)}
                    )

    return texts.mapInPandas(_joined(split), "key long, first long, last long, digit long, digest long")


def _joined(function, rows: int = 100_000):
    """``function`` with its small output frames put together."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, many = [], 0
        for frame in function(batches):
            held.append(frame)
            many += len(frame)
            if many >= rows:
                yield pd.concat(held)
                held, many = [], 0
        if held:
            yield pd.concat(held)

    return gather


def _edge_windows(texts: DataFrame, edges: DataFrame, length: int) -> DataFrame:
    """Starts of the windows in ``edges`` (blocks) that occur twice, by ``key``.

    Each task compares its own windows first and passes on one of each kind, so a string in very
    many documents reaches the shuffle only a few times.
    """

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for key, text, blocks in zip(batch["key"], batch["text"], batch["blocks"]):
                raw = text.encode()
                starts = np.concatenate([np.arange(b["first"], b["last"] + 1) for b in blocks])
                found.append(pd.DataFrame({"digest": _digests(raw, starts, starts + length), "key": key, "first": starts}))
            if found:
                frame = pd.concat(found)
                frame["known"] = frame.duplicated("digest", keep=False)
                again = frame.duplicated("digest")
                frame["digest"] = frame["digest"].astype("Int64").mask(again)
                yield frame

    by_text = edges.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("blocks"))
    sent = texts.join(by_text, "key").mapInPandas(windows, "digest long, key long, first long, known boolean")
    sent = materialize(sent, "edge-windows")
    others = F.count("*").over(Window.partitionBy("digest"))
    compared = sent.where("digest is not null").withColumn("n", others).where("known or n > 1")
    return compared.select("key", "first").unionByName(sent.where("digest is null").select("key", "first"))


def repeated_spans(documents: DataFrame, length: int) -> DataFrame:
    """The repeated strings of ``length`` bytes, as runs of their starts by ``key`` of the document.

    Returns ``key``, ``first`` and ``last``.  ``documents`` has a ``key`` and a ``text``; rows that
    share both are documents of their own and repeat each other.
    """
    blocks = materialize(_blocks(documents, length), "text-blocks")
    digits = (
        blocks.groupBy("digit")
        .agg(F.count("*").alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high"))
        .where("n > 1")
        .select("digit", (F.col("low") != F.col("high")).alias("varied"))
    )
    shared = materialize(
        blocks.join(digits, "digit").withColumn("id", F.monotonically_increasing_id()), "shared-blocks"
    )
    varied = shared.where("varied")
    equal = varied.groupBy("digit", "digest").agg(F.count("*").alias("n"), F.min("id").alias("one"))
    counted = varied.join(equal, ["digit", "digest"])
    edges = _edge_windows(documents, counted.where("n = 1 or id = one"), length)
    whole = shared.where("not varied").unionByName(counted.where("n > 1").select(shared.columns))
    return whole.select("key", "first", "last").unionByName(edges.withColumn("last", F.col("first")))


def remove_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte of a string of ``length`` bytes that also starts somewhere else.

    Strings are UTF-8 bytes within one document and are judged on the input.  Per row: ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the bytes that remain.  A
    null text is an empty one.  Rows without an id, and repeated rows, count like any other.
    """
    keyed = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    spans = (
        repeated_spans(keyed.drop("doc_id"), length)
        .groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch["doc_id"], batch["text"], batch["spans"]):
                raw = text.encode()
                removed, runs, kept, end = 0, 0, [], 0
                for first, last in sorted((s["first"], s["last"] + length) for s in (found if found is not None else ())):
                    if first > end or not runs:
                        kept.append(raw[end:first])
                        runs += 1
                        end = first
                    removed += max(0, last - end)
                    end = max(end, last)
                rows.append((doc_id, len(raw), removed, runs, b"".join([*kept, raw[end:]])))
            out = pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
            yield out.astype({"doc_id": "Int64"})

    return keyed.join(spans, "key", "left").select("doc_id", "text", "spans").mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
