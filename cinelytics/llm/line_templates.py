"""Dropping lines that come from templates which other documents use too.

Lines are parsed down a tree of fixed depth: by their number of tokens, then by their leading
tokens, with numbers blanked out.  Lines in one leaf that agree with a sample in four fifths of
their tokens are one template, whatever varies in the rest.  Lines that miss it get samples of
their own, until no two that are left agree.  Short lines are only compared as a whole.

Two documents may share a line by chance, so a template counts only once several documents have it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.rows import match, small
from cinelytics.session import materialize

LEADING_TOKENS = 3
MIN_TOKENS = 5  # shorter lines carry too little to tell what varies in them
PARTS, AGREEING_PARTS = 5, 4
MIN_DOCUMENTS = 5  # that use a template before its lines are dropped
MORE_SAMPLES = 8  # times as many samples of a block in each further round


def _lines(documents: DataFrame) -> DataFrame:
    """A row per line: the document's key, the line's number and size, tree leaf and contents.

    ``exact`` stands for the whole line, ``tokens`` has a hash of each token.
    """
    blanked = F.regexp_replace(
        F.regexp_replace(F.trim("line"), r"[\t\f\r\x0B]+ *| {2,}", " "), "[0-9]+", "0"
    )
    split = (
        documents.select(
            F.col("doc_id").alias("id"), F.xxhash64("text").alias("digest"), F.posexplode(F.split("text", "\n")).alias("number", "line")
        )
        .where(F.col("line").rlike(r"\S"))
        .select("id", "digest", "number", "line", F.split(blanked, " ").alias("tokens"))
        .withColumn("size", F.size("tokens"))
    )
    short = F.col("size") < MIN_TOKENS
    whole = F.xxhash64("size", F.trim("line"))
    return split.select(
        "id", "digest", "number", "size",
        F.when(short, whole).otherwise(F.xxhash64("size", F.slice("tokens", 1, LEADING_TOKENS))).alias("leaf"),
        F.when(short, whole).otherwise(F.xxhash64("size", "tokens")).alias("exact"),
        F.when(~short, F.transform("tokens", lambda x: F.hash(x))).alias("tokens"),
    )


def _blocks() -> Column:
    """Hashes of the blocks of a line, of which lines of one template have one in common.

    There is one block more than tokens that may differ.
    """
    size = F.size("tokens")
    many = F.floor(size * (PARTS - AGREEING_PARTS) / PARTS).cast("int") + 1
    cut = lambda i: F.floor((size - LEADING_TOKENS) * i / many).cast("int")
    block = lambda i: F.slice("tokens", cut(i) + LEADING_TOKENS + 1, cut(i + 1) - cut(i))
    return F.transform(F.sequence(F.lit(0), many - 1), lambda i: F.xxhash64("leaf", i, block(i)))


def _templates(lines: DataFrame) -> DataFrame:
    """``exact`` and ``template`` of the different ``lines`` that agree with a sample, and of the samples.

    Each round takes more samples of a block than the last, so that the number of rounds hardly grows
    with the number of templates in one block.  Of those that a line agrees with, the smallest counts.
    """
    tokens = lines.select("exact", "tokens")
    left = materialize(lines.select("exact", F.explode(_blocks()).alias("block")), "line-blocks")
    found = lines.sparkSession.createDataFrame([], "exact long, template long")
    n_samples = 1
    while True:
        share = F.pmod("exact", F.lit(n_samples))
        samples = left.groupBy("block", share.alias("share")).agg(F.min("exact").alias("sample"))
        samples = samples.groupBy("block").agg(F.collect_list("sample").alias("samples"))
        pairs = materialize(
            left.join(samples, "block")
            .select("exact", "block", F.array_contains("samples", F.col("exact")).alias("sampled"), F.explode("samples").alias("template"))
            .where("template < exact or template > exact and not sampled"),
            "line-pairs",
        )
        if pairs.isEmpty():
            return found
        models = tokens.select(F.col("exact").alias("template"), F.col("tokens").alias("model"))
        same = F.size(F.filter(F.zip_with("tokens", "model", lambda a, b: a == b), lambda x: x))
        agreeing = (
            pairs.select("exact", "template").distinct().join(tokens, "exact").join(models, "template")
            .where(PARTS * same >= AGREEING_PARTS * F.size("tokens")).select("exact", "template")
        )
        alike = materialize(
            pairs.join(agreeing, ["exact", "template"]).groupBy("exact", "block").agg(F.min("template").alias("template"))
            .select("exact", "template").distinct(),
            "similar-lines",
        )
        found = found.unionByName(alike).unionByName(alike.select(F.col("template").alias("exact"), "template").distinct())
        rest = pairs.where("not sampled").select("exact", "block").distinct()
        left = rest.join(alike.select("exact").distinct(), "exact", "left_anti")
        n_samples *= MORE_SAMPLES


def repeated_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The lines (``id``, ``digest``, ``number``) whose template an earlier document has.

    Only templates that occur in ``min_documents`` documents or more count.

    Earlier means with a smaller ``doc_id``; documents without one come last.  Of each template
    the first document keeps its lines, so no text disappears from the corpus.
    """
    lines = materialize(_lines(documents), "lines")
    order = F.coalesce("id", F.lit((1 << 63) - 1))
    leaves = materialize(
        lines.groupBy("leaf")
        .agg(
            F.min(order).alias("first"), F.max(order).alias("last"), F.count("*").alias("lines"),
            F.min("exact").alias("sample"), F.max("exact").alias("other"),
        )
        # A template lies in one leaf, so a leaf of fewer lines has none that counts.
        .where((F.col("first") < F.col("last")) & (F.col("lines") >= min_documents))
        .select("leaf", (F.col("sample") != F.col("other")).alias("varied")),
        "shared-leaves",
    )
    shared = materialize(lines.drop("size", "tokens").join(small(leaves), "leaf"), "shared-lines")
    # In most leaves all lines are equal; only the others are compared, one of each kind.
    varied = lines.join(small(leaves.where("varied")), "leaf").groupBy("leaf", "exact").agg(F.first("tokens").alias("tokens"))
    templates = _templates(materialize(varied, "varied-lines"))
    found = materialize(
        shared.join(templates, "exact", "left").select(
            "id", "digest", "number", F.coalesce("template", "exact").alias("template")
        ),
        "templates-of-lines",
    )
    used = found.groupBy("template", "id", "digest").agg(F.lit(1).alias("one")).groupBy("template").agg(
        F.min(order).alias("first"), F.count("*").alias("documents")
    )
    # Stored before the join, which can then split the lines of a very common template.
    common = materialize(used.where(F.col("documents") >= min_documents).drop("documents"), "common-templates")
    return found.join(small(common), "template").where(order > F.col("first")).select("id", "digest", "number").distinct()


def drop_repeated_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``documents`` without the lines of common templates that an earlier document has.

    All rows and columns stay; ``text`` changes, and ``n_lines`` and ``n_dropped`` are added, in place
    of columns of these names.  A null text stays null and has no lines.
    """
    dropped = materialize(
        repeated_lines(documents, min_documents)
        .groupBy(F.col("id").alias("doc_id"), "digest")
        .agg(F.collect_set("number").alias("dropped")),
        "dropped-lines",
    )
    lines = F.split("row.text", "\n")
    kept = F.filter(lines, lambda line, i: ~F.array_contains("dropped", i))
    added = {
        "n_lines": F.greatest(F.coalesce(F.size(lines), F.lit(0)), F.lit(0)),
        "n_dropped": F.coalesce(F.size("dropped"), F.lit(0)),
    }
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns if c not in added]
    return match(documents, dropped, "left").select(*columns, *[n.cast("long").alias(name) for name, n in added.items()])
