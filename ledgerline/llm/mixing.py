"""Mixing sources to target weights by repeating or thinning whole documents.

Each source gets a word target from its weight. Its repetition rate is the
target over its size; a document appears ``floor(rate)`` times, plus once more
with a probability equal to the rate's fraction. That draw is a hash of the
document id and a seed, so a rerun emits the same corpus. Each source tries
several seeds and takes the one whose words come closest to its target, as one
draw alone can miss the target of a source with few or very uneven documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.column import Column

from ledgerline.llm.storage import stored, unit_draw
from ledgerline.sources.tables import read_table

# Runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# Seeds each source tries.
DRAWS = 64


def word_count(text: str) -> Column:
    """Number of words in a text; 0 for a null or blank one."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """One row per source with its size, word target and repetition rate.

    ``sizes`` holds ``source`` and ``size``. Sources in code-point order, null
    last, take ``weights`` in turn, and the targets sum to ``share`` times all
    words. No target exceeds ``most`` times its source's size; what a full
    source cannot take goes to the others by weight. A source without words has
    target and rate 0.

    If the sources are lined up by how soon they fill, the level the unfilled
    ones reach is the largest of the levels found by assuming that exactly the
    first k are full. So one ordered pass over the sources replaces repeated
    resharing. Only this table of one row per source is ordered as a whole.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("cap", most * F.col("source_size"))
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
        .withColumn("left", share * F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("level", F.max(F.col("left") / F.sum("weight").over(onwards)).over(whole))
        .select(
            "source", "source_size",
            F.least("cap", F.col("weight") * F.greatest("level", F.lit(0.0))).alias("target"),
        )
        .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    )


def _extra(seed: int) -> Column:
    """Whether a document gets one copy more than the whole part of its source's rate."""
    return unit_draw("doc_id", "draw", seed=seed) < F.col("rate") - F.floor("rate")


def source_rates(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                 seed: int = 17) -> DataFrame:
    """:func:`source_targets` with the ``draw`` of each source that comes closest to its target.

    ``sizes`` holds ``doc_id``, ``source`` and ``size``. The words of every draw
    are summed up in one aggregation by source and draw, which combines rows
    before the shuffle, so a source with most of the documents costs a few rows
    per task.
    """
    targets = stored(source_targets(sizes.select("source", "size"), weights, share, most), "mixing_targets")
    known = [F.col(c).alias(f"known_{c}") if c == "source" else F.col(c) for c in targets.columns]
    missed = F.abs(F.col("extra") - (F.col("rate") - F.floor("rate")) * F.col("source_size"))
    return stored(
        sizes.select("doc_id", "source", "size")
        .join(targets.select(*known), F.col("source").eqNullSafe(F.col("known_source")))
        .withColumn("draw", F.explode(F.sequence(F.lit(0), F.lit(DRAWS - 1))))
        .groupBy(*targets.columns, "draw").agg(F.sum(F.when(_extra(seed), F.col("size")).otherwise(0)).alias("extra"))
        .groupBy(*targets.columns).agg(F.min(F.struct(missed.alias("missed"), "draw"))["draw"].alias("draw")),
        "mixing_rates",
    )


def with_copies(docs: DataFrame, rates: DataFrame, seed: int = 17) -> DataFrame:
    """``docs`` with ``source_size``, ``target``, ``rate`` and ``copies``, which replace columns of those names.

    ``rates`` comes from :func:`source_rates` with the same ``seed``.
    """
    added = ["source_size", "target", "rate", "copies"]
    docs = docs.drop(*added)
    drawn = docs.select("doc_id", "source", F.struct(*docs.columns).alias("row"))
    return (
        drawn.join(rates.withColumnRenamed("source", "known_source"), F.col("source").eqNullSafe(F.col("known_source")), "left")
        .withColumn("copies", (F.floor("rate") + _extra(seed).cast("int")).cast("int"))
        .select("row.*", *added)
    )


def mixed(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
          seed: int = 17) -> DataFrame:
    """Every document with the number of ``copies`` the mix takes of it.

    ``docs`` needs ``doc_id``, ``source`` and ``size`` (words). Its columns are
    kept, and ``source_size``, ``target``, ``rate`` and ``copies`` are added,
    replacing columns of those names. Rows that repeat an id share its draw.
    Null ids share one draw too, and null sources form one source. An empty
    table gives an empty mix.
    """
    return with_copies(docs, source_rates(docs, weights, share, most, seed), seed)


def emitted(mix: DataFrame) -> DataFrame:
    """The mixed corpus itself: each document as many times as ``copies`` says, numbered from 1 in ``copy``, which replaces a column of that name."""
    return mix.drop("copy").where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))


def mixed_corpus(docs: DataFrame) -> DataFrame:
    """Documents with ``text``, mixed and emitted, with their own columns and ``copy``, which replaces a column of that name."""
    docs = docs.drop("copy")
    sizes = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "mixing_sizes")
    return emitted(with_copies(docs, source_rates(sizes))).select(*docs.columns, "copy")


def mixed_documents(spark, tables_dir: str) -> DataFrame:
    """Words the mix takes of every document, beside its source's size and target."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "source", "text"])
    sizes = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "mixing_sizes")
    return mixed(sizes).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )
