"""Intermediate tables of the corpus jobs, written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.column import Column

from ledgerline.session import job_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back.

    The result survives lost executors, is computed once however often it is
    used, and has a known size, so Spark broadcasts it in a join only when it
    is really below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    path = job_dir(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that no model may learn from.

    The quarter is fixed by the id's CRC-32, so every model leaves out the same
    documents. A null id belongs to the other three quarters.
    """
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def unit_draw(*keys: Column | str, seed: int) -> Column:
    """A uniform number in [0, 1) that depends only on the keys and the seed."""
    return F.shiftrightunsigned(F.xxhash64(*keys, F.lit(seed)), 11) / F.lit(float(1 << 53))
