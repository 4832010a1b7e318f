"""A table to which every streaming micro-batch appends its winners; readers pick the winners over all batches.

A batch costs what it brings, however large the table is. Each one writes a
folder of its own, which counts once Spark has marked it complete, so readers
never see half a batch, and what a stopped batch left is passed over. A batch
that is run again is skipped if it was complete.

Now and then a batch writes the whole table instead, so readers have few folders
to merge. Nothing is overwritten or removed. Folders older than the last whole
one can be deleted once their readers are done.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.paths import exists, list_dirs

# Batches after which the table is written as a whole again.
REBUILD_AFTER = 32
_WHOLE = "whole"

Merge = Callable[[DataFrame], DataFrame]


def _complete(spark: SparkSession, table_dir: str) -> list[str]:
    """Names of the complete batches in order: number, a part that is unique, and whether it holds the whole table."""
    return [name for name in sorted(list_dirs(spark, table_dir)) if exists(spark, f"{table_dir}/{name}/_SUCCESS")]


def _current(spark: SparkSession, table_dir: str, schema: str) -> tuple[DataFrame | None, int]:
    """Rows of the last whole table and of the batches since, and the number of their folders."""
    names = _complete(spark, table_dir)
    wholes = [i for i, name in enumerate(names) if name.endswith(_WHOLE)]
    names = names[wholes[-1] if wholes else 0:]
    return (spark.read.schema(schema).parquet(*[f"{table_dir}/{name}" for name in names]) if names else None), len(names)


def read_latest(spark: SparkSession, table_dir: str, schema: str, merge: Merge) -> DataFrame:
    """The table after the last complete batch."""
    rows, _ = _current(spark, table_dir, schema)
    return spark.createDataFrame([], schema) if rows is None else merge(rows)


def append(batch: DataFrame, batch_id: int, table_dir: str, schema: str, merge: Merge) -> None:
    """Add ``merge(batch)`` to the table. Merging winners of several batches must give the winners of all their rows."""
    spark = batch.sparkSession
    if any(int(name.split("-")[0]) == batch_id for name in _complete(spark, table_dir)):
        return
    stored, parts = _current(spark, table_dir, schema)
    rebuild = parts >= REBUILD_AFTER
    rows = merge(batch)
    if rebuild:
        rows = merge(stored.unionByName(rows.select(*stored.columns)))
    rows.write.parquet(f"{table_dir}/{batch_id:012d}-{uuid.uuid4().hex[:12]}-{_WHOLE if rebuild else 'part'}")
