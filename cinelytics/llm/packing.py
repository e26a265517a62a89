"""Packing documents into training sequences by their histogram of lengths.

Documents are tokenised and cut into pieces in one scan.  Only the histogram of piece lengths,
which has at most one row per possible length, reaches the Spark driver.  There whole groups of
equal pieces are placed at once, longest first, each into the pack that is shortest so far.  The
resulting patterns are matched with the pieces by each piece's rank among those of its length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.session import materialize

END_OF_DOCUMENT = 1

_PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task int, place long"
)
_RANK_BITS = 48  # of a key: the piece length above, the rank below


class Encoder:
    """Token ids of a byte-level BPE tokenizer file, without added special tokens.

    The same ranks without special tokens encode ordinary text several times faster; texts that
    hold one of the tokenizer's special strings go to the tokenizer itself.
    """

    def __init__(self, tokenizer_file: str):
        import tiktoken
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        visible = _byte_letters()
        self._fast = tiktoken.Encoding(
            os.path.basename(tokenizer_file),
            # how byte-level BPE splits text before merging
            pat_str=r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""",
            mergeable_ranks={
                bytes(visible[letter] for letter in token): rank
                for token, rank in self._tokenizer.get_vocab().items()
                if token not in self._special
            },
            special_tokens={},
        )

    def ids(self, text: str) -> np.ndarray:
        if any(special in text for special in self._special):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return np.asarray(self._fast.encode_to_numpy(text), "<u4")


def _byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, other bytes for the letters from U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def cut_documents(documents: DataFrame, tokenizer_file: str, size: int) -> DataFrame:
    """Cut each document's ids into pieces of ``size`` and a shorter rest.

    ``task`` and ``place`` say which piece of its length this is within its task's output.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, task = Encoder(tokenizer_file), TaskContext.get().partitionId()
        met = np.zeros(size + 1, "int64")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encoder.ids(text or ""), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                for start in range(0, len(ids), size):
                    piece = ids[start : start + size]
                    rows.append(
                        (doc_id, start, len(piece), zlib.crc32(piece), len(ids), task, met[len(piece)])
                    )
                    met[len(piece)] += 1
            out = pd.DataFrame(
                rows,
                columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "place"],
            )
            yield out.astype({"doc_id": "Int64"})

    return documents.select("doc_id", "text").mapInPandas(cut, _PIECES)


def plan_packs(counts: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """Packs of at most ``size`` for ``counts`` pieces by length, as (how many, their lengths).

    Longest pieces first, each into the shortest pack with room for it, or else into a new one.
    Packs with equal contents are handled as one group, so the work depends on the number of
    lengths, not of pieces.
    """
    groups: dict[int, list[tuple[int, list[int]]]] = {}  # by room left
    rooms: list[int] = []  # the keys of groups, rising

    def put(many: int, lengths: list[int], room: int) -> None:
        if not many:
            return
        if room not in groups:
            groups[room] = []
            insort(rooms, room)
        groups[room].append((many, lengths))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = rooms[-1] if rooms else -1
            if room < length:
                each = size // length
                put(left // each, [length] * each, size - each * length)
                rest = left % each
                put(min(rest, 1), [length] * rest, size - rest * length)
                break
            many, lengths = groups[room].pop()
            if not groups[room]:
                del groups[room], rooms[bisect_left(rooms, room)]
            used = min(many, left)
            put(many - used, lengths, room)
            put(used, [*lengths, length], room - length)
            left -= used
    return [group for room in rooms for group in groups[room]]


def _slots(packs: list[tuple[int, list[int]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For runs of ranks within a length: the first one's key, its sequence and its offset there."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for many, lengths in packs:
        offset = 0
        for length in lengths:
            rank = taken.get(length, 0)
            rows.append(((length << _RANK_BITS) + rank, sequence, offset))
            taken[length] = rank + many
            offset += length
        sequence += many
    table = np.array(sorted(rows), "int64").reshape(-1, 3)
    return table[:, 0], table[:, 1], table[:, 2]


def pack_documents(documents: DataFrame, tokenizer_file: str, size: int = 2048) -> DataFrame:
    """Place every token of every document, and an end token for each, into sequences.

    Returns a row per piece: ``doc_id``, ``start`` and ``length`` within the document's ids, the
    CRC-32 of the piece's ids, ``doc_tokens``, and the ``sequence_id`` and ``offset`` where it
    lies.  A null text is an empty document of one end token; repeated rows and rows without an
    id are documents of their own.
    """
    pieces = materialize(cut_documents(documents, tokenizer_file, size), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_task.select(
        "length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")
    )
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = documents.sparkSession.sparkContext.broadcast(_slots(plan_packs(counts, size)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        keys, sequences, offsets = slots.value
        key = (length.to_numpy() << _RANK_BITS) + rank.to_numpy()
        run = np.searchsorted(keys, key, "right") - 1
        return pd.DataFrame(
            {"sequence_id": sequences[run] + key - keys[run], "offset": offsets[run]}
        )

    placed = pieces.join(starts, ["length", "task"]).withColumn(
        "at", place("length", F.col("first") + F.col("place"))
    )
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "at.sequence_id", "at.offset"
    )
