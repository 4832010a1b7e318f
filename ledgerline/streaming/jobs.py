"""Streaming maintenance of the fact table and of the deduplicated quote table.

Both read their source as a file stream, checkpoint progress in the shared
folder, and append every micro-batch's winners to a table (see
``snapshots``). Winners are chosen by order-independent rules (highest seq;
latest receipt, then greatest value), so the table after the whole input
equals the batch job's result however the input is split into micro-batches,
and late rows of any delay are applied: no watermark drops data.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.facts import FACT_COLUMNS, latest_per_key, parse_cells, rejects_of
from ledgerline.operators.market import dedup_quotes
from ledgerline.streaming.snapshots import append, read_latest

CELLS_SCHEMA = (
    "batch_id bigint, seq bigint, company_id bigint, statement string, parameter string, period_label string, "
    "value_text string, source string, scraped_at timestamp"
)
FACTS_SCHEMA = (
    "company_id bigint, statement string, report_date date, parameter string, value decimal(28,6), "
    "updated_at timestamp, seq bigint"
)
QUOTES_SCHEMA = "company_id bigint, series string, trade_date date, value double, received_at timestamp"


def _file_stream(spark: SparkSession, source: str, schema: str, files_per_trigger: int | None,
                 glob: str | None) -> DataFrame:
    """Parquet files arriving in the folder ``source`` (only names matching ``glob`` if given)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def run_facts_stream(spark: SparkSession, source: str, store: str, files_per_trigger: int | None = None,
                     available_now: bool = True, glob: str | None = None):
    """Upsert accepted cells into ``store/facts``; rejects go to ``store/rejects/batch=<id>``."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        # Two outputs from one batch: parse once and keep the parsed rows for both writes.
        parsed = parse_cells(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            append(parsed.select(*FACT_COLUMNS, "reason"), batch_id, f"{store}/facts", FACTS_SCHEMA, latest_per_key)
            rejects_of(parsed).write.mode("overwrite").parquet(f"{store}/rejects/batch={batch_id}")
        finally:
            parsed.unpersist()

    stream = _file_stream(spark, source, CELLS_SCHEMA, files_per_trigger, glob)
    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", f"{store}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_facts(spark: SparkSession, store: str) -> DataFrame:
    return read_latest(spark, f"{store}/facts", FACTS_SCHEMA, latest_per_key).select(*FACT_COLUMNS)


def _dedup_merge(rows: DataFrame) -> DataFrame:
    return dedup_quotes(rows).select("company_id", "series", "trade_date", "value", "received_at")


def run_quotes_stream(spark: SparkSession, source: str, store: str, files_per_trigger: int | None = None,
                      available_now: bool = True, glob: str | None = None):
    """Keep one current row per (company, series, day) in ``store/quotes``."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("company_id", "series", "trade_date", "value", "received_at")
        append(rows, batch_id, f"{store}/quotes", QUOTES_SCHEMA, _dedup_merge)

    stream = _file_stream(spark, source, QUOTES_SCHEMA, files_per_trigger, glob)
    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", f"{store}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_quotes(spark: SparkSession, store: str) -> DataFrame:
    return read_latest(spark, f"{store}/quotes", QUOTES_SCHEMA, _dedup_merge)


def drained(query) -> None:
    """Wait for an available-now run to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
