"""Streaming jobs run to the end of their input (available-now trigger)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import job_dir
from ledgerline.sources.tables import table_path
from ledgerline.streaming import jobs


def _table_files(tables_dir: str, name: str) -> str:
    """A pattern for exactly one table, stored as a file or as a folder of part files.

    Written as a pattern because a stream takes a plain path for a folder only.
    """
    path = table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def facts_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the fact table from the stored cells read as a stream."""
    store = job_dir(spark, "facts_stream")
    jobs.drained(jobs.run_facts_stream(spark, _table_files(tables_dir, "statement_cells"), store))
    return jobs.current_facts(spark, store)


def quotes_stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the deduplicated quote table from the stored feed read as a stream."""
    store = job_dir(spark, "quotes_stream")
    jobs.drained(jobs.run_quotes_stream(spark, _table_files(tables_dir, "quotes"), store))
    return jobs.current_quotes(spark, store)
