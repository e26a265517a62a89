"""Token counts of whole documents, looked up word by word.

A SentencePiece BPE model never merges across a space, so a text's token count is the sum of the
counts of its space-separated words.  Two tiers answer the look-ups inside the scan, without
moving a single word between tasks: a broadcast table with the lengths of frequent words, and a
bounded cache in each Python worker for the words that the table lacks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows whose words fill the broadcast table, words that it holds, and words a worker may add.
# They bound memory only: a word outside both tables is encoded, so counts don't depend on them.
TABLE_ROWS = 1000
TABLE_WORDS = 50_000
CACHE_WORDS = 800_000
CACHED_LENGTH = 50  # characters; in texts without spaces a word can be a whole line

_RUNS = re.compile(" *[^ ]*")


def _words(text: str) -> list[str]:
    """The words after single spaces; a line break starts a word of its own."""
    return text.replace("\n", " \n").split(" ")


class WordLengths(dict):
    """Token counts by word: those given, then those of the words met so far."""

    def __init__(self, model_file: str, known: dict[str, int] | None = None):
        import sentencepiece

        super().__init__(known or {})
        self._known = known or {}
        self._model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = map(self._model.id_to_piece, range(self._model.vocab_size()))
        self._by_word = not any(re.search("[^▁]▁|\n", piece) for piece in pieces)

    def __missing__(self, word: str) -> int:
        # The model puts a space before whatever it encodes; a line break has none.
        count = len(self._model.encode(word)) - word.startswith("\n")
        if len(word) <= CACHED_LENGTH:
            self[word] = count
        return count

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if not self._by_word or "▁" in text:  # which the model takes for a space
            return len(self._model.encode(text))
        if len(self) > len(self._known) + CACHE_WORDS:
            self.clear()
            self.update(self._known)
        words = _words(text)
        if "" not in words:
            return sum(map(self.__getitem__, words))
        return self._count_spaced(text)

    def _count_spaced(self, text: str) -> int:
        """For texts with runs of spaces, which merge with each other and the next word."""
        total = 0
        for position, run in enumerate(_RUNS.findall(" " + text)[:-1]):
            if run == " " and position:
                total += 1
            else:
                total += len(self._model.encode(run[1:]))
        return total


def frequent_lengths(texts: DataFrame, model_file: str) -> dict[str, int]:
    """Token counts of the most frequent words in the first rows of ``texts``."""

    def table(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter[str] = Counter()
            for text in batch["text"].head(TABLE_ROWS).dropna():
                seen.update(_words(text))
            seen.pop("", None)
            words = [word for word, _ in seen.most_common(TABLE_WORDS)]
            lengths = WordLengths(model_file)
            yield pd.DataFrame({"words": [words], "lengths": [[lengths[w] for w in words]]})
            return

    rows = texts.mapInPandas(table, "words array<string>, lengths array<int>").take(1)
    return dict(zip(rows[0]["words"], rows[0]["lengths"])) if rows else {}


def token_count(text: Column, texts: DataFrame, model_file: str) -> Column:
    """The number of tokens of ``text``, without begin or end tokens; null and empty have none.

    ``texts`` (column ``text``) supplies the words of the broadcast table; ``model_file`` is a
    SentencePiece BPE model at the same path on every machine.
    """
    spark = texts.sparkSession
    table = spark.sparkContext.broadcast(frequent_lengths(texts, model_file))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths = WordLengths(model_file, table.value)
        for batch in batches:
            yield pd.Series([lengths.count(text) for text in batch], dtype="int64")

    return count(text)


def count_tokens(documents: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Per document its size in bytes, its tokens, and whether it has more than ``limit`` of them.

    One output row per input row, repeated rows and null ids included; a null text counts as an
    empty one.
    """
    tokens = token_count(F.col("text"), documents.select("text"), model_file)
    return documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokens.alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
