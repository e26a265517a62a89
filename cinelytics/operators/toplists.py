"""The best-scoring items for each of very many owners, without those that are ruled out.

Scores are products of factor vectors.  Owners and items are dealt into blocks; a task scores one
block of owners against one block of items and keeps ``n`` entries for each owner, so neither tied
scores nor long lists of excluded items make anything longer than ``n``.

A score is at most the product of both vectors' lengths.  A task takes the longest items first and
leaves an owner out once no later item can reach the last place of its list.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OWNERS, FEW_OWNERS, ITEMS = 65_536, 512, 262_144  # rows of a block; few owners still use all cores
_TILE = 1_000_000  # scores held at a time
_ITEMS_AT_ONCE = 1024


def _scores(owners: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Products of the rows of both, summed in one order, so that equal vectors score exactly alike."""
    total = np.zeros(len(owners))
    for k in range(owners.shape[1]):
        total += owners[:, k] * items[:, k]
    return total.astype(np.float32)


class _Lists:
    """The ``n`` best items so far of each owner; of equal scores, the first item is the best."""

    def __init__(self, owners: int, n: int):
        self.scores = np.full((owners, n), -np.inf, np.float32)
        self.items = np.full((owners, n), np.iinfo(np.int64).max)

    def add(self, owner: np.ndarray, item: np.ndarray, score: np.ndarray) -> None:
        last, last_item = self.scores[owner, -1], self.items[owner, -1]
        better = (score > last) | ((score == last) & (item < last_item))
        owner, item, score = owner[better], item[better], score[better]
        changed, n = np.unique(owner), self.scores.shape[1]
        owner = np.concatenate([np.repeat(changed, n), owner])
        item = np.concatenate([self.items[changed].ravel(), item])
        score = np.concatenate([self.scores[changed].ravel(), score])
        order = np.lexsort((item, -score, owner))
        best = order[np.searchsorted(owner[order], changed)[:, None] + np.arange(n)]
        self.scores[changed], self.items[changed] = score[best], item[best]


def _best(owners: np.ndarray, items: np.ndarray, ruled_out: tuple[np.ndarray, np.ndarray], n: int) -> _Lists:
    """The best ``items`` of each of the ``owners`` but for the pairs (owner, item) in ``ruled_out``."""
    lists = _Lists(len(owners), n)
    lengths = np.linalg.norm(items.astype(float), axis=1)
    by_length = np.argsort(-lengths, kind="stable")
    place = np.empty_like(by_length)
    place[by_length] = np.arange(len(items))
    out_owner, out_place = ruled_out[0], place[ruled_out[1]]
    order = np.lexsort((out_owner, out_place // _ITEMS_AT_ONCE))
    out_owner, out_place = out_owner[order], out_place[order]
    reach = np.linalg.norm(owners.astype(float), axis=1)
    rough_owners, rough_items = owners.astype(np.float32), items[by_length].astype(np.float32)
    rounding = (owners.shape[1] + 4) * 2.0**-21  # of a rough score, as a share of both lengths

    for start in range(0, len(items), _ITEMS_AT_ONCE):
        some = rough_items[start : start + _ITEMS_AT_ONCE]
        longest = lengths[by_length[start]]
        slack = reach * longest * rounding
        in_reach = np.flatnonzero(reach * longest + slack >= lists.scores[:, -1])
        if not len(in_reach):
            break
        here = slice(*np.searchsorted(out_place // _ITEMS_AT_ONCE, [start // _ITEMS_AT_ONCE, start // _ITEMS_AT_ONCE + 1]))
        step = max(1, _TILE // len(some))
        for rows in (in_reach[i : i + step] for i in range(0, len(in_reach), step)):
            rough = rough_owners[rows] @ some.T
            first, end = np.searchsorted(out_owner[here], [rows[0], rows[-1] + 1])
            out_row = np.searchsorted(rows, out_owner[here][first:end])
            open_ = rows[out_row] == out_owner[here][first:end]
            rough[out_row[open_], out_place[here][first:end][open_] - start] = -np.inf
            least = lists.scores[rows, -1] - slack[rows]
            if len(some) >= n and np.isinf(least).any():
                least = np.maximum(least, np.partition(rough, -n, axis=1)[:, -n] - 2 * slack[rows])
            least = np.maximum(least, np.finfo(np.float32).min).astype(np.float32)
            row, column = np.divmod(np.flatnonzero(rough >= np.nextafter(least, np.float32(-np.inf))[:, None]), len(some))
            open_ = rough[row, column] != -np.inf
            owner, item = rows[row[open_]], by_length[start + column[open_]]
            if len(owner):
                lists.add(owner, item, _scores(owners[owner], items[item]))
    return lists


def _best_of_blocks(n: int):
    def best(owners: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if not len(owners) or not len(items):
            return pd.DataFrame({"owner": [], "item": [], "score": []})
        items = items.sort_values("id")
        ids = items["id"].to_numpy()
        lists_out = [np.empty(0, np.int64) if out is None else np.asarray(out, np.int64) for out in owners["excluded"]]
        out_owner, out = np.repeat(np.arange(len(owners)), [len(x) for x in lists_out]), np.concatenate(lists_out)
        at = np.minimum(np.searchsorted(ids, out), len(ids) - 1)
        known = ids[at] == out
        found = _best(
            np.stack(owners["features"].to_numpy()), np.stack(items["features"].to_numpy()), (out_owner[known], at[known]), n
        )
        row, rank = np.nonzero(found.scores != -np.inf)
        return pd.DataFrame(
            {"owner": owners["id"].to_numpy()[row], "item": ids[found.items[row, rank]], "score": found.scores[row, rank]}
        )

    return best


def top_lists(owners: DataFrame, items: DataFrame, n: int, excluded: DataFrame | None = None) -> DataFrame:
    """For each owner the ``n`` items with the highest scores, equal ones by ascending id.

    ``owners`` and ``items`` have ``id`` and ``features``; ``excluded`` has pairs of ``owner`` and
    ``item`` to leave out.  Returns ``owner`` and ``entries`` (item, score), shorter where fewer
    items are left; an owner without any gets no row.
    """
    cores = owners.sparkSession.sparkContext.defaultParallelism
    many = owners.count()
    owner_blocks = max(1, ceil(many / OWNERS), min(cores, ceil(many / FEW_OWNERS)))
    item_blocks = max(1, ceil(items.count() / ITEMS))
    dealt = lambda column, blocks: F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(blocks)).cast("int")
    all_of = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    long_id = F.col("id").cast("long").alias("id")

    o = owners.select(long_id, "features", dealt("id", owner_blocks).alias("o"), all_of(item_blocks).alias("i"))
    if excluded is None:
        o = o.withColumn("excluded", F.lit(None).cast("array<long>"))
    else:
        out = excluded.groupBy(F.col("owner").alias("id"), dealt("item", item_blocks).alias("i")).agg(
            F.collect_set(F.col("item").cast("long")).alias("excluded")
        )
        o = o.join(out, ["id", "i"], "left")
    i = items.select(long_id, "features", dealt("id", item_blocks).alias("i"), all_of(owner_blocks).alias("o"))
    best = o.groupBy("o", "i").cogroup(i.groupBy("o", "i")).applyInPandas(
        lambda a, b: _best_of_blocks(n)(a, b), "owner long, item long, score float"
    )
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "item", "score")))
    entry: Column = F.transform(F.slice(ranked, 1, n), lambda e: F.struct(e["item"].alias("item"), e["score"].alias("score")))
    return best.groupBy("owner").agg(entry.alias("entries"))
