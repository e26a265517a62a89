"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Covering locality-sensitive hashing finds the close fingerprints: every bit gets a non-zero code,
and each table keeps the bits whose code has an odd overlap with the table's own number.  A few
differing bits never span all codes, so some table drops them all and the pair meets there
(Pagh, "Locality-sensitive Hashing without False Negatives").  Only different fingerprints are
compared, and a crowded bucket is resolved by shared midpoints rather than by pairs.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.components import connected_components
from cinelytics.llm.rows import once, without
from cinelytics.session import materialize

BITS = 64
HASH_SEED = 42
_BLOCK = 1 << 16  # shingles whose bits are counted at a time


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprint(text: str | None, words_each: int) -> int:
    """A bit is set if it is set in over half of the hashes of the text's word shingles."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    columns = [words[i:] for i in range(min(words_each, len(words)))]
    shingles = map(b" ".join, zip(*columns))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    ones = np.zeros(BITS, "int64")
    for start in range(0, len(hashes), _BLOCK):
        block = hashes[start : start + _BLOCK].view("uint8").reshape(-1, BITS // 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype="int32")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any ``radius`` bits are missing together from at least one of them."""
    tables = (1 << (radius + 1)) - 1
    return [
        sum(1 << bit for bit in range(BITS) if ((bit % tables + 1) & table).bit_count() % 2)
        for table in range(1, tables + 1)
    ]


def close_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints at most ``radius`` bits apart.

    ``prints`` has a row per different ``fingerprint`` and the ``node`` it stands for.  Two
    fingerprints alone in a bucket are compared.  In a fuller one, each member names all points
    within half the radius that share the bucket's bits: members that name the same point are
    close enough, and every close pair has such a point.  Few members fit around one point, so no
    group grows with the data.
    """
    if radius % 2:
        raise ValueError("the radius must be even")
    masks = covering_masks(radius)
    one = F.struct("fingerprint", "node")
    bucket = F.explode(
        F.array(*[F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(_signed(m)).alias("key")) for i, m in enumerate(masks)])
    )
    placed = prints.select(one.alias("one"), bucket.alias("bucket"))
    buckets = placed.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("one").alias("a"), F.max("one").alias("b")
    )
    differing = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint")))
    pairs = buckets.where((F.col("n") == 2) & (differing <= radius)).select("a.node", F.col("b.node").alias("other"))

    def steps(mask: int) -> list[int]:
        free = [1 << bit for bit in range(BITS) if not mask >> bit & 1]
        chosen = (c for many in range(radius // 2 + 1) for c in combinations(free, many))
        return [_signed(reduce(int.__or__, c, 0)) for c in chosen]

    near = F.array(*[F.array(*map(F.lit, steps(mask))) for mask in masks])
    crowded = placed.join(buckets.where("n > 2").select("bucket"), "bucket")
    around = (
        crowded.select("one", F.explode(near[F.col("bucket.table")]).alias("step"))
        .groupBy(F.col("one.fingerprint").bitwiseXOR(F.col("step")).alias("point"))
        .agg(F.collect_set("one.node").alias("nodes"))
        .where(F.size("nodes") > 1)
    )
    stars = around.select(F.array_min("nodes").alias("node"), F.explode("nodes").alias("other"))
    return pairs.unionByName(stars.where("node != other")).toDF("a", "b")


def near_duplicates(documents: DataFrame, words_each: int = 3, radius: int = 2) -> DataFrame:
    """Each document's fingerprint and the smallest ``doc_id`` that it is linked to, over any steps.

    Documents are linked when their fingerprints differ in at most ``radius`` bits.  Texts without
    words, null ones included, share the fingerprint zero.  Every row gives a row; one without an
    id has no component and links nobody.
    """

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, words_each) for text in texts], dtype="int64")

    marked = materialize(
        documents.select("doc_id", prints("text").alias("fingerprint"), F.xxhash64("text").alias("digest")), "fingerprints"
    )
    different = (
        marked.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    found = connected_components(close_fingerprints(different, radius))
    groups = materialize(
        different.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id")),
        "fingerprint-groups",
    )  # stored, so that the join can split the documents of a very common fingerprint
    return marked.join(groups, "fingerprint", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
        "digest",
    )


def keep_one_of_each(documents: DataFrame, words_each: int = 3, radius: int = 2) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, with all columns.

    Of different texts under that id, one stays; of repeated rows too.  Rows without an id belong to no
    group, so only repeated ones go.
    """
    groups = materialize(near_duplicates(documents, words_each, radius), "near-duplicates")
    smallest = groups.where("doc_id = component_id").groupBy("component_id").agg(F.min("digest").alias("kept"))
    shared = smallest.join(groups.where("doc_id = component_id"), "component_id").where("digest != kept")
    copies = groups.where("doc_id != component_id").select("doc_id", "digest").union(shared.select("doc_id", "digest"))
    return without(once(documents), materialize(copies.distinct(), "copies"))
