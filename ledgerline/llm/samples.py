"""Labelled documents for fitting classifiers, all of them or bounded samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import held_out, stored, unit_draw


def labelled(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1) of every document that a model may learn from.

    Held-out documents, null ids and labels other than 0 and 1 are left out. An
    id labelled twice counts as 1 if either label is.
    """
    return (
        labels.where(~held_out()).where(f"doc_id IS NOT NULL AND {label} IN (0, 1)")
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    )


def labelled_ids(labels: DataFrame, label: str, per_class: int, seed: int) -> DataFrame:
    """About ``per_class`` of the ``labelled`` documents of each class, all if there are fewer.

    ``share`` is the part of its class that was drawn.
    """
    known = labelled(labels, label)
    sizes = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    shares = [min(1.0, per_class / max(1, sizes.get(i, 0))) for i in (0, 1)]
    share = F.when(F.col("label") == 1, shares[1]).otherwise(shares[0])
    return stored(known.withColumn("share", share).where(unit_draw("doc_id", seed=seed) < F.col("share")), "labelled_sample")
