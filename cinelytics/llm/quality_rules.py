"""Quality filtering by rules that vote, weighed by how reliable they prove to be.

Each rule votes good or bad on a document, or abstains.  Expectation-maximisation estimates from
the votes alone how often each rule speaks up on good and on bad documents; a document is kept by
its posterior probability of being good, not by passing every rule.  Equal vote patterns are
equal cases, so only their counts (at most 3 to the number of rules) leave the cluster.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.session import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]"

# Rule: (bad from, good up to) of a share; between the two the rule abstains.
RULES = {
    "repeated_words": (0.30, 0.10),
    "symbols_per_word": (0.20, 0.05),
    "duplicate_lines": (0.30, 0.05),
    "capitals": (0.50, 0.15),
    "exclamations_per_word": (0.20, 0.05),
    "long_words": (0.20, 0.05),
}
ROUNDS = 50
PRIOR_GOOD = 0.75
# What is expected of any rule before its votes are seen: shares of bad, no and good votes on good
# and on bad documents.  A bad document rarely has every fault, so most rules call it good.
EXPECTED_WEIGHT = 4  # times the votes themselves
EXPECTED = {True: (0.002, 0.078, 0.92), False: (0.17, 0.08, 0.75)}
_POSITION_BITS = 20


def _count(text: Column, pattern: str) -> Column:
    """Characters of ``text`` in the class ``pattern`` (given negated)."""
    return F.length(F.regexp_replace(text, pattern, "")).cast("long")


def _neighbours(array: str, merge) -> Column:
    """``merge`` of each element with the next one; with null after the last."""
    return F.zip_with(array, F.slice(array, F.lit(2), F.greatest(F.size(array), F.lit(1))), merge)


def measure(documents: DataFrame, *kept: str | Column) -> DataFrame:
    """Per row of ``documents`` its ``kept`` columns and the counts that the rules use.

    ``n_repeat_words`` counts the words in three-word windows that occur twice or more in the
    text.  Window hashes are sorted together with their positions, so equal ones are neighbours
    and the work stays near linear for any text.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    split = documents.select(
        *kept,
        F.filter(F.split(text, WHITE_SPACE + "+"), lambda x: x != "").alias("words"),
        lines.alias("lines"),
        _count(text, "[^#*$%&|<>]+").alias("n_symbols"),
        _count(text, "[^A-Z]+").alias("n_capitals"),
        _count(text, "[^!]+").alias("n_exclamations"),
    )
    hashed = split.select(
        "*",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"),
        F.size(F.filter("words", lambda x: F.length(x) > 25)).alias("n_long_words"),
        F.transform("words", lambda x: F.xxhash64(x)).alias("hashes"),
    ).drop("words", "lines")
    both = lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b))
    pairs = hashed.withColumn("pairs", _neighbours("hashes", both))
    after = F.slice("hashes", F.lit(3), F.greatest(F.size("hashes"), F.lit(1)))
    windows = pairs.withColumn("windows", F.zip_with("pairs", after, both)).drop("pairs", "hashes")

    # The hash above, the position below.  Longer texts than fit sort pairs of the two instead.
    low = (1 << _POSITION_BITS) - 1
    packed = F.transform(
        "windows", lambda x, i: x.bitwiseAND(~low).bitwiseOR(i.cast("long"))
    )
    ordered = windows.withColumn(
        "ordered",
        F.when(F.col("n_words") <= low, F.sort_array(F.filter(packed, lambda x: x.isNotNull()))),
    ).withColumn(
        "ordered_pairs",
        F.when(
            F.col("n_words") > low,
            F.array_sort(
                F.filter(
                    F.transform("windows", lambda x, i: F.struct(x.alias("h"), i.alias("i"))),
                    lambda x: x.h.isNotNull(),
                )
            ),
        ),
    )
    at = lambda x: x.bitwiseAND(low).cast("int")
    window = lambda x: F.get("windows", at(x))
    same = lambda a, b: F.when(
        (a.bitwiseAND(~low) == b.bitwiseAND(~low)) & (window(a) == window(b)), F.array(at(a), at(b))
    )
    same_pairs = lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i))
    found = F.coalesce(_neighbours("ordered", same), _neighbours("ordered_pairs", same_pairs))
    repeated = ordered.withColumn(
        "starts",
        F.array_sort(F.array_distinct(F.flatten(F.filter(found, lambda x: x.isNotNull())))),
    ).drop("windows", "ordered", "ordered_pairs")
    covered = _neighbours("starts", lambda a, b: F.coalesce(F.least(b - a, F.lit(3)), F.lit(3)))
    return repeated.withColumn(
        "n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda total, x: total + x)
    ).drop("starts")


def _votes() -> dict[str, Column]:
    """Per rule 0 for bad, 1 for no vote, 2 for good."""
    words = F.greatest("n_words", F.lit(1))
    shares = {
        "repeated_words": F.col("n_repeat_words") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "duplicate_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "capitals": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
        "exclamations_per_word": F.col("n_exclamations") / words,
        "long_words": F.col("n_long_words") / words,
    }
    return {
        rule: F.when(shares[rule] >= bad, 0).when(shares[rule] <= good, 2).otherwise(1)
        for rule, (bad, good) in RULES.items()
    }


def posteriors(patterns: Mapping[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """The probability of being good for each vote pattern, from how often the patterns occur.

    A two-class model in which rules vote independently given the class.  It starts from calling
    bad whatever any rule calls bad.  The expected rates weigh more than the votes: else
    documents with one rare fault end up in the good class, and their rule with them.
    """
    if not patterns:
        return {}
    rules = range(len(next(iter(patterns))))
    good = {p: 0.05 if 0 in p else 0.95 for p in patterns}
    total = sum(patterns.values())
    for _ in range(ROUNDS):
        weight = {True: total * PRIOR_GOOD, False: total * (1 - PRIOR_GOOD)}
        rates = {(y, r): [EXPECTED_WEIGHT * weight[y] * x for x in EXPECTED[y]] for y in weight for r in rules}
        for pattern, many in patterns.items():
            for y, share in ((True, good[pattern]), (False, 1 - good[pattern])):
                weight[y] += many * share
                for r in rules:
                    rates[y, r][pattern[r]] += many * share
        rate = lambda y, r, vote: rates[y, r][vote] / sum(rates[y, r])
        for pattern in patterns:
            odds = log(weight[True] / weight[False]) + sum(
                log(rate(True, r, pattern[r]) / rate(False, r, pattern[r])) for r in rules
            )
            good[pattern] = 1 / (1 + exp(-max(-500, min(500, odds))))
    return good


def judge_quality(documents: DataFrame, keep_from: float = 0.5) -> DataFrame:
    """Counts, base checks and verdict per row of ``documents``.

    ``base_failed`` marks texts under 50 words or with over half of their words in repeated
    windows.  ``kept`` needs a passed base check and a posterior ``quality`` of ``keep_from``.  A
    null text has no words.
    """
    votes = _votes()
    powers = [3**i for i in range(len(votes))]
    code = sum((vote * power for vote, power in zip(votes.values(), powers)), F.lit(0))
    measured = materialize(measure(documents, "doc_id").withColumn("votes", code.cast("int")), "rule-votes")
    counted = measured.groupBy("votes").count().collect()
    digits = lambda n: tuple(n // power % 3 for power in powers)
    quality = posteriors({digits(r["votes"]): r["count"] for r in counted})
    of_votes = F.create_map(*[F.lit(x) for r in counted for x in (r["votes"], quality[digits(r["votes"])])])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    posterior = of_votes[F.col("votes")] if counted else F.lit(None).cast("double")
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (posterior >= keep_from)).alias("kept"),
        posterior.alias("quality"),
    )
