"""Mixing sources to target weights, counted in words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from basketlens.llm.runtime import WORD, durable, sized

# Rows of one source that are sorted together.
SLICE_ROWS = 50_000


def source_targets(sizes: DataFrame, weights: list[float], most_epochs: int) -> DataFrame:
    """``target`` words for each source of ``sizes`` (``source``, ``rows``, ``source_size``).

    Sources in code point order, null last, take the ``weights`` in turn and
    share the words of all sources by them. A target stops at ``most_epochs``
    times its source's words; what is above is shared again by weight among the
    others. In closed form: targets are min(cap, weight * level), where the
    level is the highest that any number of capped sources leaves.
    """
    order = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    caps = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (order % len(weights) + 1).cast("int"))).withColumn(
        "cap", F.lit(float(most_epochs)) * F.col("source_size")
    )
    everything = W.partitionBy(F.lit(1))
    before = everything.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(W.unboundedPreceding, -1)
    left = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - left("cap")) / (F.sum("weight").over(everything) - left("weight"))
    return caps.withColumn("level", level).withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything))).select(
        "source", "rows", "source_size", "target"
    )


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_epochs: int = 3, id_col: str = "doc_id",
    text_col: str = "text", source_col: str = "source", seed: int = 0,
) -> DataFrame:
    """How many words of each document the mix takes.

    Each source's documents are put in a random but repeatable order (by a hash
    of id and text). The source's target is laid along their running total of
    words: whole epochs first, then the beginning of the order up to the exact
    budget, where the last document is cut.

    Returns for each row ``id_col``, ``text_hash``, ``size`` (words, 0 for a null
    text), ``source`` (null is a source of its own), ``source_size``, ``target``
    and ``taken``, at most ``most_epochs`` times the size. Rows that repeat are
    taken one after the other.
    """
    sized_docs = durable(docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(id_col, text_col, F.lit(seed)).alias("key"),
    ))
    sources = source_targets(sized_docs.groupBy("source").agg(F.count("*").alias("rows"), F.sum("size").alias("source_size")), list(weights), most_epochs)
    sources = sized(durable(sources))
    # Keys are spread evenly, so equal ranges of them hold about equally many rows of a source.
    n_slices = F.ceil(F.col("rows") / SLICE_ROWS)
    slice_no = F.floor((F.shiftrightunsigned("key", 11) / F.lit(float(1 << 53))) * n_slices).cast("long")
    same = sized_docs["source"].eqNullSafe(sources["source"])
    sliced = sized_docs.join(sources, same).select(
        sized_docs["source"], "id", "text_hash", "size", "key", "source_size", "target", slice_no.alias("slice")
    )
    by_slice = sliced.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    ahead = W.partitionBy("source").orderBy("slice").rowsBetween(W.unboundedPreceding, -1)
    starts = durable(by_slice.select(F.col("source").alias("_source"), F.col("slice").alias("_slice"), F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("start")))
    inside = W.partitionBy("source", "slice").orderBy(F.shiftrightunsigned("key", 11), "key", "id", "text_hash").rowsBetween(W.unboundedPreceding, -1)
    placed = sliced.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        sized(starts), F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice"))
    ).withColumn("before", F.col("before") + F.col("start"))
    budget = F.round("target").cast("long")
    size = F.greatest("source_size", F.lit(1))
    epochs = F.floor(budget / size)
    rest = budget - epochs * size
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    return placed.select(F.col("id").alias(id_col), "text_hash", "size", "source", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The mix itself: rows of ``docs``, whole ones once for each epoch, those at the end of a budget cut to its words.

    Takes the options of :func:`mix_sources`. Documents without words are not part of the mix.
    """
    plan = mix_sources(docs, id_col=id_col, text_col=text_col, **options).where("taken > 0").select(
        F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash"), "size", "taken"
    )
    # Rows that repeat share one entry: each is taken as often as all of them together, shared out.
    plan = plan.withColumn("_nth", F.row_number().over(W.partitionBy("_id", "_hash").orderBy(F.desc("taken"))))
    rows = docs.withColumn("_key", F.xxhash64(text_col)).withColumn("_nth", F.row_number().over(W.partitionBy(id_col, "_key").orderBy(F.lit(1))))
    joined = rows.join(plan, rows[id_col].eqNullSafe(plan["_id"]) & (rows["_key"] == plan["_hash"]) & (rows["_nth"] == plan["_nth"]))
    copies = joined.withColumn("_epoch", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")))))
    words = F.least(F.col("size"), F.col("taken") - (F.col("_epoch") - 1) * F.col("size"))
    text = F.when(words == F.col("size"), F.col(text_col)).otherwise(_first_words(F.col(text_col), words))
    return copies.select(*(text.alias(c) if c == text_col else rows[c] for c in docs.columns))


def _first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word, white space as it was."""
    pieces = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(pieces, 1, n.cast("int")), "")
