"""Exact top-k search by inner product, pruned by segment statistics.

A vector is cut into segments, and each segment is summed up by its mean and
its deviation. From these alone follows the most that the inner product of two
vectors can be (equally, the least their distance can be). Few long segments
give a coarse bound and many short ones a fine one. Candidates whose bound
cannot reach the best scores found so far are dropped level by level, and only
the rest are multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.sources.tables import read_table

# Segments of the bounds, coarse to fine.
LEVELS = (2, 8, 16)


def _summary(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations per segment, scaled so that the product of two summaries bounds the inner product."""
    parts = np.array_split(vectors, min(segments, max(1, vectors.shape[1])), axis=1)
    scale = [np.sqrt(max(1, p.shape[1])) for p in parts]
    means = [p.mean(1) * s if p.shape[1] else np.zeros(len(p)) for p, s in zip(parts, scale)]
    spreads = [p.std(1) * s if p.shape[1] else np.zeros(len(p)) for p, s in zip(parts, scale)]
    return np.stack(means + spreads, axis=1)


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
                  levels: tuple[int, ...] = LEVELS) -> Iterator[tuple[int, int, int]]:
    """(query, candidate, score) of each query's ``k`` best in one block, all that tie for the last place included.

    All arrays hold integers. A candidate with the query's own id is left out.
    """
    floats, wanted = vectors.astype(float), queries.astype(float)
    summaries = [(_summary(wanted, n), _summary(floats, n)) for n in levels]
    for i, query in enumerate(queries):
        rows = np.flatnonzero(ids != query_ids[i])
        if not len(rows):
            continue
        reached = -np.inf
        for asked, given in summaries:
            # Finer bounds are worked out only for what the coarser ones left.
            bound = given[rows] @ asked[i]
            # The candidates with the best bounds set the score to reach.
            likely = rows if len(rows) <= 4 * k else rows[np.argpartition(-bound, 4 * k)[:4 * k]]
            reached = max(reached, np.sort(vectors[likely] @ query)[-min(k, len(likely))])
            # Rounding in a bound is far below half a unit.
            rows = rows[bound >= reached - 0.5]
        scores = vectors[rows] @ query
        if len(rows) > k:
            keep = scores >= np.partition(scores, -k)[-k]
            rows, scores = rows[keep], scores[keep]
        order = np.lexsort((ids[rows], -scores))[:k]
        yield from zip([query_ids[i]] * len(order), ids[rows[order]], scores[order])


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """The vectors in blocks of up to ``rows``, with equal dimension in each: ``dimension``, ``ids``, ``values``."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}
        for batch in batches:
            for key, vector in zip(batch["id"].to_pylist(), batch["vector"].to_pylist()):
                block = waiting.setdefault(len(vector), [])
                block.append((key, vector))
                if len(block) == rows:
                    yield _packed(len(vector), waiting.pop(len(vector)))
        for dimension, block in waiting.items():
            yield _packed(dimension, block)

    return vectors.mapInArrow(packed, "dimension int, ids binary, values binary")


def _packed(dimension: int, block: list) -> pa.RecordBatch:
    ids, vectors = zip(*block)
    return pa.RecordBatch.from_arrays(
        [pa.array([dimension], pa.int32()), pa.array([np.array(ids, np.int64).tobytes()], pa.binary()),
         pa.array([np.array(vectors, np.int64).tobytes()], pa.binary())],
        ["dimension", "ids", "values"])


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 5, block_rows: int = 2048) -> DataFrame:
    """Each query's ``k`` highest inner products: ``query_id``, ``rank``, ``id`` and ``score``.

    Both inputs hold ``id`` (long) and ``vector`` (array of long). Equal scores
    go to the smaller id, and a query with fewer candidates gets them all. A
    candidate with the query's own id takes no part, nor do null ids, null
    vectors, vectors with a null, and pairs of different dimension. Repeated
    queries are answered once, and an id with several query vectors is asked
    with the least of them. Repeated candidates are candidates of their own.
    Empty inputs give an empty result.

    Every query has to meet every candidate, so both are packed into blocks of
    rows and the blocks are paired. What is paired is one row per block, and
    each pair of blocks returns at most ``k`` rows for each query.
    """
    usable = "id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"
    asked = queries.where(usable).groupBy("id").agg(F.min("vector").alias("vector"))
    asked = stored(_blocks(asked, block_rows), "search_queries")
    given = stored(_blocks(candidates.where(usable).select("id", "vector"), block_rows), "search_vectors")
    pairs = given.crossJoin(asked.select(F.col("dimension").alias("q_dimension"), F.col("ids").alias("q_ids"),
                                         F.col("values").alias("q_values")))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                dimension, q_dimension = batch["dimension"][row].as_py(), batch["q_dimension"][row].as_py()
                if dimension != q_dimension:
                    continue
                ids, q_ids = (np.frombuffer(batch[c][row].as_py(), np.int64) for c in ("ids", "q_ids"))
                values, q_values = (
                    np.frombuffer(batch[c][row].as_py(), np.int64).reshape(n, dimension)
                    for c, n in (("values", len(ids)), ("q_values", len(q_ids)))
                )
                found = list(best_of_block(q_values, q_ids, values, ids, k))
                columns = zip(*found) if found else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "id", "score"])

    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        pairs.mapInArrow(searched, "query_id long, id long, score long")
        .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )


def nearest_embeddings(spark, tables_dir: str) -> DataFrame:
    """The 5 closest vectors to every fiftieth embedding, components in steps of 1/256."""
    rows = read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"]).where(
        "NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    )
    vectors = rows.select(F.col("vec_id").alias("id"), F.expr("transform(embedding, x -> floor(256 * double(x)))").alias("vector"))
    return nearest(vectors.where("id % 50 = 0"), vectors).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
