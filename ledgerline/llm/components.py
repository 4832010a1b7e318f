"""Connected components of a graph stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it can reach, ``component``, for every linked node.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and self-links
    do not matter, and rows with a null are ignored. Two steps alternate until
    neither changes the links: every node hands its larger neighbours to its
    smallest neighbour, then its smaller ones. Each component shrinks to a star
    around its smallest node in a few rounds. A node's smallest neighbour is
    found by aggregation and joined back, so a node with very many links is
    never gathered in one task. Each round is written to the shared folder.
    """
    links = stored(_downward(links), "component_links")
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _handed_over(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller = _handed_over(_downward(larger))
        links = stored(
            _downward(smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))
                      .unionByName(smaller.select("a", F.col("least").alias("b")))),
            "component_links",
        )
        before, state = state, _state(links)
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _handed_over(links: DataFrame) -> DataFrame:
    """Links with the smallest node among ``a`` and its neighbours, ``least``."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a").withColumn("least", F.least("a", "least"))


def _state(links: DataFrame) -> tuple:
    """Number of links and an order-free checksum of them."""
    checksum = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), checksum).first())
