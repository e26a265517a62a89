"""Repairing chats whose turns are missing, doubled, cut off or in the wrong role.

A sound chat has at most one system turn, then user and assistant in turn, ending with the assistant.
Every turn is kept, given another role or deleted, and turns may be inserted; each edit has a cost.
The cheapest repair is the lightest derivation of the item "all turns, from the start state" from
smaller ones (Knuth's generalisation of Dijkstra's algorithm): an item is the rest of a chat from one
turn on, to be read from one state, and an edit in front of it derives the next item.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.session import materialize

# What a state expects: initials of roles and the state that follows.  A chat may end in 0 and 3.
NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
ENDS = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
CUT_OFF = 5  # more for a turn that stays though its text is cut off

_WHITE = " \t\n\x0b\x0c\r"
_BLOCK = 4096  # turns that are repaired, or joined into one string, at a time


def _new_role(state: int) -> str:
    """The one role among user and assistant that a state expects."""
    return next(role for role in NEXT[state] if role in ROLES)


def _derive(codes: str, rest: dict[int, int], goals: set[int]) -> tuple[dict[int, int], list[dict[int, str]]]:
    """Costs of the items at the first of these turns, and each item's first edit.

    ``rest`` has the costs at the end of ``codes``.  Items leave the agenda by cost, turns used up and
    edit, an order in which an edit never lowers an item; so the first time is final, and the work
    ends with the last of ``goals``.  From one state, different edits lead to different states, so the
    first letter decides between repairs of equal cost.
    """
    n = len(codes)
    first: list[dict[int, str]] = [{} for _ in range(n + 1)]
    costs, agenda = {}, [(cost, 0, "", state) for state, cost in rest.items()]
    agenda.sort()
    while agenda:
        cost, used, edit, state = heappop(agenda)
        at = n - used
        if state in first[at]:
            continue
        first[at][state] = edit
        if at == 0:
            costs[state] = cost
            if goals <= costs.keys():
                break
        for before in NEXT:
            if NEXT[before][_new_role(before)] == state and before not in first[at]:
                heappush(agenda, (cost + COSTS[INSERT], used, INSERT, before))
        if at == 0:
            continue
        code = codes[at - 1]
        heappush(agenda, (cost + COSTS[DELETE], used + 1, DELETE, state))
        if code == "x":
            continue
        stays = cost + (CUT_OFF if code.isupper() else 0)
        for before, follows in NEXT.items():
            if follows.get(code.lower()) == state:
                heappush(agenda, (stays + COSTS[KEEP], used + 1, KEEP, before))
            if follows[_new_role(before)] == state:
                heappush(agenda, (stays + COSTS[REROLE], used + 1, REROLE, before))
    return costs, first


def _repair(codes: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; of equally cheap ones, the first in ASCII order.

    Each turn is a letter: s, u, a or o (any other role), in upper case if cut off, or x if it has to
    go.  Long chats are derived block by block from the end, which bounds the agenda.
    """
    blocks = [codes[i : i + _BLOCK] for i in range(0, len(codes), _BLOCK)] or [""]
    costs, firsts = dict.fromkeys(ENDS, 0), []
    for i, block in reversed(list(enumerate(blocks))):
        costs, first = _derive(block, costs, {0} if i == 0 else set(NEXT))
        firsts.append(first)
    edits, state = [], 0
    for block, first in zip(blocks, reversed(firsts)):
        at = 0
        while edit := first[at].get(state):
            edits.append(edit)
            if edit == KEEP:
                state = NEXT[state][block[at].lower()]
            elif edit != DELETE:
                state = NEXT[state][_new_role(state)]
            at += edit != INSERT
    return costs[0], "".join(edits)


_short_repair = lru_cache(1 << 16)(_repair)  # few patterns make up most chats


def repair(codes: str) -> tuple[int, str]:
    return _short_repair(codes) if len(codes) <= 64 else _repair(codes)


def _spaced(column: str) -> Column:
    return F.coalesce(column, F.lit(" "))


def _joined(order: str, piece: str) -> Column:
    """The strings ``piece`` of a group in their order, as one."""
    pieces = F.array_sort(F.collect_list(F.struct(order, piece)))
    return F.array_join(F.transform(pieces, lambda x: x[piece]), "")


def diagnose(conversations: DataFrame) -> DataFrame:
    """Per ``conv_id`` the faults of its turns, and ``codes`` with one letter for each turn.

    A turn counts with its first fault: ``blank``, ``duplicate`` (role and text seen earlier) or
    ``truncated`` (no end punctuation).  ``illegal`` counts neighbours whose roles can't follow each
    other, ``gaps`` the turn numbers missing between the first and the last.  Turns are ordered by
    number, null first, then role and text; a null role or text counts as one space.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    end = F.rtrim(F.col("text"), F.lit(_WHITE))
    initial = F.substring("role", 1, 1)
    turns = conversations.select("conv_id", "turn", _spaced("role").alias("role"), _spaced("text").alias("text")).select(
        "conv_id", "turn", initial.alias("initial"),
        F.row_number().over(in_order).alias("at"),
        F.lag("turn").over(in_order).alias("turn_before"),
        F.lag(initial).over(in_order).alias("initial_before"),
        F.when(end == "", "blank")
        .when(F.row_number().over(alike) > 1, "duplicate")
        .when(~F.substring(end, -1, 1).isin(".", "!", "?"), "truncated").alias("fault"),
    )
    letter = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault").isNotNull(), F.upper(letter)).otherwise(letter)
    pair = F.concat("initial_before", "initial")
    counts = ["numbers", "blank", "duplicate", "truncated", "illegal"]
    blocks = (
        turns.withColumn("code", code)
        .withColumn("block", F.floor(F.col("at") / _BLOCK))
        .groupBy("conv_id", "block")
        .agg(
            _joined("at", "code").alias("codes"),
            F.min("turn").alias("low"), F.max("turn").alias("high"),
            F.count_if(F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))).alias("numbers"),
            *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
            F.count_if(~pair.isin("su", "ua", "au")).alias("illegal"),
        )
    )
    return blocks.groupBy("conv_id").agg(
        _joined("block", "codes").alias("codes"),
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0).cast("long")).alias("gaps"),
        *[F.sum(name).alias(name) for name in counts[1:]],
    )


def _cheapest(codes: pa.Array) -> pa.Array:
    costs, audits = zip(*(repair(x) for x in codes.to_pylist())) if len(codes) else ((), ())
    return pa.StructArray.from_arrays([pa.array(costs, pa.int64()), pa.array(audits, pa.string())], names=["cost", "audit"])


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """``diagnose``, and for each conversation the ``cost`` and the edits (``audit``) of its repair.

    Each letter of ``audit`` stands for one edit, in the order of the turns: K keeps a turn, R gives
    it another role, D deletes it and I inserts one without text.
    """
    cheapest = F.arrow_udf(_cheapest, "cost long, audit string")
    return diagnose(conversations).withColumn("repair", cheapest("codes")).select("*", "repair.*").drop("repair", "codes")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Applies to each conversation's turns the edits that come before them."""
    conv, audit, state, at, position = None, "", 0, 0, 0

    def put(role: str, text: str, edit: str) -> None:
        nonlocal state, position
        out.append((conv, position, edit, role, text))
        position += 1

    def inserted() -> None:
        nonlocal state, at
        while audit[at : at + 1] == INSERT:
            role = _new_role(state)
            put(ROLES[role], "", INSERT)
            state, at = NEXT[state][role], at + 1

    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["audit"] is not None:
                conv, audit, state, at, position = row["conv_id"], row["audit"], 0, 0, 0
                inserted()
                continue
            edit, role = audit[at], row["role"]
            at += 1
            if edit != DELETE:
                initial = role[:1] if edit == KEEP else _new_role(state)
                put(role if edit == KEEP else ROLES[initial], row["text"], edit)
                state = NEXT[state][initial]
            inserted()
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in out], type_) for i, type_ in enumerate(_REPAIRED.values())], names=list(_REPAIRED)
        )


_REPAIRED = {"conv_id": pa.int64(), "position": pa.int64(), "edit": pa.string(), "role": pa.string(), "text": pa.string()}


def apply_repairs(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the repair: ``conv_id``, ``position`` from 0, ``edit``, ``role`` and ``text``.

    A conversation passes through one task as a sorted stream, its edits first; it is never held as a
    whole.  The result keeps each conversation together and in order.
    """
    turns = conversations.select(
        "conv_id", F.lit(None).cast("string").alias("audit"), "turn", _spaced("role").alias("role"), _spaced("text").alias("text")
    )
    edits = plans.select("conv_id", "audit").withColumn("first", F.lit(0))
    together = turns.withColumn("first", F.lit(1)).unionByName(edits, allowMissingColumns=True)
    ordered = together.repartition("conv_id").sortWithinPartitions("conv_id", "first", "turn", "role", "text")
    schema = "conv_id long, position long, edit string, role string, text string"
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(_edited, schema)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, which arrive in order."""
    from hashlib import sha256

    conv, digest, done = None, None, []
    for batch in batches:
        for key, rows in groupby(batch.to_pylist(), lambda row: row["conv_id"]):
            if digest is None or key != conv:
                if digest:
                    done.append((conv, digest.hexdigest()))
                conv, digest, between = key, sha256(), b""
            for row in rows:
                digest.update(between + f"{row['role']}:{row['text']}".encode())
                between = b"\n"
        yield _digest_batch(done)
        done = []
    if digest:
        yield _digest_batch([(conv, digest.hexdigest())])


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())], names=["conv_id", "repaired_sha256"]
    )


def repair_report(conversations: DataFrame) -> DataFrame:
    """Per conversation its faults, the cheapest repair and the SHA-256 of the repaired turns.

    The digest covers ``role:text`` of each turn, joined by newlines.
    """
    plans = materialize(plan_repairs(conversations), "conversation-repairs")
    digests = apply_repairs(conversations, plans).mapInArrow(_digests, "conv_id long, repaired_sha256 string")
    same = plans.conv_id.eqNullSafe(digests.conv_id)
    return plans.join(digests, same, "left").select(
        plans["*"], F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )
