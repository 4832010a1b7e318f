"""Document-store jobs over JSON-lines exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import documents as ops
from ledgerline.operators.stores import complete_runs, next_run, written
from ledgerline.session import job_dir
from ledgerline.sources.jsonl import export_lines
from ledgerline.sources.tables import read_table


def parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.parse_lines(read_table(spark, tables_dir, "doc_lines", ["export_file", "line_no", "line"]))


def write_document_store(parsed_lines: DataFrame, out_dir: str, store: DataFrame | None = None) -> dict[str, str]:
    """Write the merged documents, earnings calls and quarantined lines; return their paths.

    With ``store``, the documents of an earlier run, the lines are merged into
    it, and the merged documents say where each category came from. The lines
    are parsed once and stored, as all three tables are made from them.
    """
    paths = {
        "lines": f"{out_dir}/parsed_lines",
        "documents": f"{out_dir}/classified_documents",
        "calls": f"{out_dir}/earnings_calls",
        "quarantine": f"{out_dir}/quarantine",
    }
    parsed_lines.write.mode("errorifexists").parquet(paths["lines"])
    lines = parsed_lines.sparkSession.read.parquet(paths["lines"])
    documents = ops.merged_documents(lines) if store is None else ops.merged_into_store(store, lines)
    documents.write.mode("errorifexists").parquet(paths["documents"])
    ops.earnings_calls(lines).write.mode("errorifexists").parquet(paths["calls"])
    ops.quarantined_lines(lines).write.mode("errorifexists").parquet(paths["quarantine"])
    return paths


def document_store_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = write_document_store(parsed(spark, tables_dir), job_dir(spark, "document_store"))
    return spark.read.parquet(paths["documents"])


def document_store_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the lines with odd numbers, then merge those with even numbers into that store."""
    lines = ops.with_compact_dates(parsed(spark, tables_dir))
    first = write_document_store(lines.where("line_no % 2 = 1"), job_dir(spark, "document_store"))
    store = spark.read.parquet(first["documents"])
    merged = write_document_store(lines.where("line_no % 2 = 0"), job_dir(spark, "document_store"), store)
    return spark.read.parquet(merged["documents"]).select(*ops.DOC_KEY, "category", "value", "origin")


def merge_export(spark: SparkSession, export_dir: str, store: str) -> DataFrame:
    """Merge the JSON-lines files of ``export_dir`` into the documents of ``store``, and return the merged documents.

    Exports may arrive in any order, and more than once. Blank lines are
    skipped; other lines that are no JSON object go to the run's quarantine.
    """
    earlier, run = complete_runs(spark, store, "documents"), next_run(spark, store)
    lines = written(ops.parse_lines(export_lines(spark, export_dir).filter("trim(line) != ''")), f"{run}/parsed_lines")
    ops.quarantined_lines(lines).write.parquet(f"{run}/quarantine")
    before = spark.read.parquet(f"{earlier[-1]}/documents") if earlier else None
    return written(ops.latest_categories(lines, before), f"{run}/documents")


def classified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ticker, June 2024."""
    return ops.classified_documents(ops.document_categories(parsed(spark, tables_dir)), None, "202406")


def document_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.document_tickers(parsed(spark, tables_dir))


def earnings_call(spark: SparkSession, tables_dir: str) -> DataFrame:
    companies = read_table(spark, tables_dir, "companies", ["company_id", "ticker"])
    return ops.earnings_call(ops.earnings_calls(parsed(spark, tables_dir)), companies)
