"""Near-duplicate passages inside different documents.

Each hash function orders a text's shingles.  All sequences of a passage's length that have the same
smallest shingle form a compact window: a node of the Cartesian tree over the hashes that spans at
least a passage.  A sliding minimum finds these nodes without building the tree's lower part.  Joining
the windows of two functions where they overlap gives sequences with two smallest shingles in common,
and these two values are a signature.  Similar passages share it for most pairs of functions, and a
phrase that many texts use says little in company of another.

That leaves some passages out by chance.  But similar passages also share an unbroken run of shingles,
whose least length follows from their similarity.  The smallest phrase in every run of that length is a
signature too, so each such pair of passages has one in common.  What has a signature in common is laid
side by side and judged by the shingles that both sides share, wherever words were put in or left out.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.llm.rows import small
from cinelytics.session import materialize

SHINGLE_WORDS = 5
# Passages of similarity 0.8 agree in one function with probability 0.8, in both of a pair with 0.64,
# and in at least one of four pairs with 0.98.
PAIRS = 4
PORTION = 5_000  # passages that one document is asked for at a time, about
STRETCH = 2_000  # shingles that are compared at a time, about
BLOCK = 50_000  # shingles that are searched for windows at a time, unless one text has more
_PLACE = np.uint64((1 << 31) - 1)


def shingles(text: str) -> np.ndarray:
    """A hash per ``SHINGLE_WORDS`` neighbouring words, in lower case."""
    from xxhash import xxh3_64_intdigest

    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), "uint64", len(words))
    size = len(words) - SHINGLE_WORDS + 1
    if size < 1:
        return np.zeros(0, "uint64")
    total = np.zeros(size, "uint64")
    for i in range(SHINGLE_WORDS):
        total = total * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[i : i + size]
    return total ^ (total >> np.uint64(31))


def _mixed(values: np.ndarray, seed: int) -> np.ndarray:
    values = (values ^ np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def smallest(hashes: np.ndarray, length: int) -> np.ndarray:
    """For each sequence of ``length`` hashes, the place of its smallest one, the leftmost of equals.

    Runs of one place are the compact windows.
    """
    least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype="uint64")
    width = 1
    while width < length:
        step = min(width, length - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return (least & _PLACE).astype("int64")


def unbroken(length: int, similarity: float) -> int:
    """How many neighbouring shingles two passages of at least ``length`` shingles surely share.

    Of n shingles in both together, at most n * (1 - similarity) / (1 + similarity) are not shared.  A
    changed, added or missing word takes 9 of them or more, and a moved part 8 at each seam, unless four
    words in a row occur twice in a passage.
    """
    both, seam = 2 * length, 2 * (SHINGLE_WORDS - 1)
    shared, breaks = both * similarity / (1 + similarity), both * (1 - similarity) / (1 + similarity) / seam
    return ceil(shared / (breaks + 1) - 1e-9)


def _phrases(joined: np.ndarray, text: np.ndarray, ends: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, signature and place of the smallest phrase in each run of ``run`` shingles."""
    size = (run + 2) // 3  # longer phrases are rarer in other texts, but leave more signatures to store
    hashes = np.zeros(len(joined) - size + 1, "uint64")
    for i in range(size):
        hashes = hashes * np.uint64(0x9FB21C651E98DF25) + joined[i : i + len(hashes)]
    hashes = _mixed(hashes, 2 * PAIRS + 1)
    least = smallest(hashes, run - size + 1)
    owner = text[: len(least)]
    inside = np.arange(len(least)) + run <= ends[owner]
    at, owner = least[inside], owner[inside]
    begins = np.concatenate(([True], at[1:] != at[:-1]))
    return owner[begins], hashes[at[begins]].view("int64"), at[begins]


def signatures(texts: list[np.ndarray], length: int, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of the passages in several texts, given as shingles.

    Returns the number of the text, the signature and the place of one of its shingles.  No text
    may have fewer than ``length`` shingles.  Passages that share ``run`` neighbouring shingles have
    a signature in common.
    """
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    joined = np.concatenate(texts)
    texts_of = np.repeat(np.arange(len(texts)), sizes)
    text = texts_of[: len(joined) - length + 1]
    inside = np.arange(len(text)) + length <= ends[text]  # sequences that don't run into the next text
    found = []
    for pair in range(PAIRS):
        windows, values = [], []
        for function in (2 * pair, 2 * pair + 1):
            hashes = _mixed(joined, function + 1)
            windows.append(smallest(hashes, length)[inside])
            values.append(hashes)
        (a, b), owner = windows, text[inside]
        # The windows of a function follow each other, so where either one ends, so does an overlap.
        begins = np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
        a, b, owner = a[begins], b[begins], owner[begins]
        found.append((owner, _mixed(values[0][a] + (values[1][b] << np.uint64(1)), pair + 1).view("int64"), a - (ends - sizes)[owner]))
    owner, signature, at = _phrases(joined, texts_of, ends, run)
    found.append((owner, signature, at - (ends - sizes)[owner]))
    return tuple(np.concatenate(column) for column in zip(*found))


def _signatures(texts: DataFrame, length: int, run: int) -> DataFrame:
    """``signature``, ``key`` and place (``at``), with the text's size in words."""

    def frame(keys: list[int], hashes: list[np.ndarray]) -> pd.DataFrame:
        owner, signature, at = signatures(hashes, length, run)
        sizes = np.array([len(h) + SHINGLE_WORDS - 1 for h in hashes])
        return pd.DataFrame({"signature": signature, "key": np.array(keys)[owner], "at": at, "size": sizes[owner]})

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, hashes, waiting = [], [], 0
            for key, text in zip(batch["key"], batch["text"]):
                one = shingles(text)
                if len(one) < length:
                    continue
                keys.append(key)
                hashes.append(one)
                waiting += len(one)
                if waiting >= BLOCK:
                    yield frame(keys, hashes)
                    keys, hashes, waiting = [], [], 0
            if keys:
                yield frame(keys, hashes)

    return texts.mapInPandas(find, "signature long, key long, at int, size int")


def _shared_runs(a: np.ndarray, b: np.ndarray, shift: int, slack: int, least: int) -> list[tuple[int, int, int]]:
    """``(i, j, n)`` of runs of n shingles that both lists have, from i in ``a`` and j in ``b``.

    ``shift`` is i - j at the start; a run may lie up to ``slack`` off the one before it.
    """
    order = np.argsort(b, kind="stable")
    low, high = np.searchsorted(b[order], a, "left"), np.searchsorted(b[order], a, "right")
    hits = np.flatnonzero(high > low)
    runs, k, end = [], 0, 0
    if len(hits) < least:
        return runs
    order, low, high, hits = order.tolist(), low[hits].tolist(), high[hits].tolist(), hits.tolist()
    while k < len(hits):
        i = hits[k]
        near = bisect_left(order, i - shift, low[k], high[k])  # equal shingles lie in the order of their places
        if near == high[k] or near > low[k] and i - shift - order[near - 1] <= order[near] - i + shift:
            near -= 1
        j = order[near]
        if j < end or abs(i - j - shift) > slack:
            k += 1
            continue
        n = min(len(a) - i, len(b) - j)
        differ = a[i : i + n] != b[j : j + n]
        if differ.any():
            n = int(differ.argmax())
        runs.append((i, j, n))
        shift, end = i - j, j + n
        k = bisect_left(hits, i + n, k + 1)
    return runs


def near_copies(a: np.ndarray, b: np.ndarray, shift: int, length: int, similarity: float) -> list[tuple[int, int, int, int]]:
    """Start and end in ``a`` and in ``b`` of the longest passages that are at least this similar.

    Passages have at least ``length`` shingles, and begin and end with a shared one unless they
    would be shorter.  Without a shared shingle for a whole passage, one ends.
    """
    # m shared of n and k shingles: m / (n + k - m) >= similarity.
    gain = lambda m, n, k: (1 + similarity) * m - similarity * (n + k) + 1e-9
    least = ceil(2 * length * similarity / (1 + similarity))
    found, chain = [], []
    if min(len(a), len(b)) < length:
        return found

    def judge() -> None:
        i, j, n = np.array(chain).T
        total = np.cumsum(n)
        starts, ends = gain(total - n, i, j), gain(total, i + n, j + n)
        highest = np.maximum.accumulate(ends[::-1])  # of this run and those after it
        reached = -1
        for s in range(len(chain)):
            e = len(chain) - 1 - int(np.searchsorted(highest, starts[s]))
            if e <= reached:
                continue
            spans = []
            for first, last, size in ((i[s], i[e] + n[e], len(a)), (j[s], j[e] + n[e], len(b))):
                last = min(size, max(last, first + length))
                spans += [int(min(first, last - length)), int(last)]
            if gain(total[e] - total[s] + n[s], spans[1] - spans[0], spans[3] - spans[2]) >= 0:
                found.append(tuple(spans))
                reached = e

    for run in _shared_runs(a, b, shift, length // 2, least):
        if chain and max(run[0] - chain[-1][0], run[1] - chain[-1][1]) - chain[-1][2] >= length:
            judge()
            chain = []
        chain.append(run)
    if chain:
        judge()
    return found


def _numbered_runs(spans: DataFrame, *by: str) -> DataFrame:
    """``part`` numbers the runs of overlapping or adjoining spans (``first``, ``last``)."""
    line = Window.partitionBy(*by).orderBy("first", "last")
    reached = F.max("last").over(line.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("first") <= reached + 1, 0).otherwise(1)
    return spans.withColumn("begins", begins).withColumn("part", F.sum("begins").over(line))


def _copies(ids: DataFrame, sizes: DataFrame) -> DataFrame:
    """A passage over the whole text for each document whose text another one has too."""
    groups = ids.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    copied = small(materialize(groups.where("n > 1").drop("n"), "copied-texts"))
    long_enough = sizes.join(copied.select("key"), "key", "left_semi").groupBy("key").agg(F.max("size").alias("n_words"))
    other = F.when(F.col("doc_id") == F.col("least"), F.nullif("most", "least")).otherwise(F.col("least"))
    return (
        ids.join(copied, "key").join(small(materialize(long_enough, "sizes-of-copies")), "key")
        .select("doc_id", F.lit(0).cast("long").alias("first_word"), F.col("n_words").cast("long").alias("n_words"), other.alias("other_doc_id"))
    )


def repeated_passages(documents: DataFrame, words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Passages of at least ``words`` words that nearly repeat one in another place.

    Returns ``doc_id``, ``first_word`` and ``n_words`` of each run of such words, and the smallest
    ``other_doc_id`` that part of it was compared with.  A text that several documents have is one
    passage in each of them; it names the smallest of their ids, and that document the largest.

    Of all places with one signature each is compared with the one of the smallest key, so a passage
    in thousands of documents gives thousands of rows, not their square.  Null and short texts have
    no passages.  Rows without an id take part like others, and a repeated row counts once.
    """
    length = words - SHINGLE_WORDS + 1
    keyed = documents.where("text is not null").select("doc_id", F.xxhash64("text").alias("key"), "text")
    ids = materialize(keyed.select("doc_id", "key").distinct(), "text-keys")
    marks = materialize(_signatures(keyed.drop("doc_id"), length, unbroken(length, similarity)), "passage-signatures")
    place = F.xxhash64("key", "at")
    known = marks.groupBy("signature").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a != b")
    known = materialize(known.select("signature"), "shared-signatures")
    signed = materialize(marks.drop("size").join(known, "signature").distinct(), "signed-places")
    ones = signed.groupBy("signature").agg(F.min(F.struct("key", "at")).alias("one"))
    ones = materialize(ones, "first-places")  # joined as a table, a frequent signature can be split

    reach = length * 5 // 4
    apart = (F.col("key") != F.col("one.key")) | (F.col("at") - F.col("one.at") >= words)
    lane = F.floor((F.col("at") - F.col("other_at")) / length)  # pairs far off each other's line stay apart
    line = ["key", "other_key", "lane", "block"]
    laid = (
        signed.join(ones, "signature").where(apart)
        .select("key", F.col("one.key").alias("other_key"), "at", F.col("one.at").alias("other_at"))
        .distinct()
        .select("*", lane.alias("lane"), F.floor(F.col("at") / STRETCH).alias("block"), (F.col("at") - reach).alias("first"), (F.col("at") + reach).alias("last"))
    )
    place = F.struct("at", "other_at")
    stretches = materialize(
        _numbered_runs(laid, *line)
        .groupBy(*line, "part")
        .agg(F.min(place).alias("start"), F.max("last").alias("last"), F.min("other_at").alias("low"), F.max("other_at").alias("high"))
        .withColumn("pair", F.monotonically_increasing_id()),
        "stretches",
    )
    side = lambda number, at, first, last: F.struct(
        "pair", F.lit(number).alias("side"), F.col(at).alias("at"), F.greatest(first, F.lit(0)).alias("first"), last.alias("last")
    ).alias("s")
    own = stretches.select("key", side(0, "start.at", F.col("start.at") - reach, F.col("last")))
    other = stretches.select(
        F.col("other_key").alias("key"), side(1, "start.other_at", F.col("low") - reach, F.col("high") + reach)
    )

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["pair", "side", "key", "at", "first", "hashes"])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[tuple] = []
        for batch in batches:
            for key, text, wanted in zip(batch["key"], batch["text"], batch["wanted"]):
                hashes = (shingles(text) >> np.uint64(32)).astype("uint32").view("int32")
                for s in wanted:
                    rows.append((s["pair"], s["side"], key, s["at"] - s["first"], s["first"], hashes[s["first"] : s["last"] + 1]))
                    if len(rows) == 2000:
                        yield frame(rows)
                        rows = []
        if rows:
            yield frame(rows)

    # A document that very many others were compared with is asked in portions.
    asked = own.unionByName(other)
    counts = materialize(asked.groupBy("key").agg(F.count("*").alias("n")), "asked-texts")
    portion = F.pmod(F.xxhash64("s.pair"), F.lit(1) + F.floor(F.coalesce("n", F.lit(0)) / PORTION))
    busy = counts.where(F.col("n") > PORTION)
    dealt = asked.join(busy, "key", "left").select("key", "s", portion.alias("portion")).repartition("key", "portion")
    wanted = dealt.groupBy("key", "portion").agg(F.collect_list("s").alias("wanted"))
    texts = keyed.join(small(counts.select("key")), "key", "left_semi").select("key", "text").dropDuplicates(["key"])
    sides = materialize(
        texts.join(wanted.select("key", "wanted"), "key")
        .mapInPandas(read, "pair long, side int, key long, at long, first long, hashes array<int>"),
        "passage-hashes",
    )

    @F.pandas_udf("array<struct<start:long,end:long,other_start:long,other_end:long>>")
    def verify(a: pd.Series, b: pd.Series, shift: pd.Series) -> pd.Series:
        names = ("start", "end", "other_start", "other_end")
        return pd.Series([
            [dict(zip(names, x)) for x in near_copies(*sides, length, similarity)] for sides in zip(a, b, shift)
        ])

    a, b = sides.where("side = 0").drop("side"), sides.where("side = 1").drop("side")
    b = b.select("pair", *[F.col(c).alias(f"other_{c}") for c in ("key", "at", "first", "hashes")])
    found = a.join(b, "pair").withColumn("span", F.explode(verify("hashes", "other_hashes", F.col("at") - F.col("other_at"))))
    place = lambda mine, others: F.struct(
        F.col(f"{mine}key").alias("key"),
        (F.col(f"{mine}first") + F.col(f"span.{mine}start")).alias("first"),
        (F.col(f"{mine}first") + F.col(f"span.{mine}end") + SHINGLE_WORDS - 1).alias("last"),
        F.col(f"{others}key").alias("other_key"),
    )
    both = F.array(place("", "other_"), place("other_", ""))
    # Texts that several documents have are passages as a whole.
    owners = ids.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
    others = owners.select(F.col("key").alias("other_key"), F.col("doc_id").alias("other"))
    spans = materialize(found.select(F.inline(both)).distinct(), "similar-passages")
    passages = (
        spans.join(others, "other_key").groupBy("key", "first", "last").agg(F.min("other").alias("other"))
        .join(owners.where("n = 1").drop("n"), "key")
    )
    return (
        _numbered_runs(passages, "key")
        .groupBy("key", "part")
        .agg(F.first("doc_id").alias("doc_id"), F.min("first").alias("first_word"), F.max("last").alias("last"), F.min("other").alias("other_doc_id"))
        .select("doc_id", "first_word", (F.col("last") - F.col("first_word")).alias("n_words"), "other_doc_id")
        .unionByName(_copies(ids, marks.select("key", "size")))
    )
