"""Jobs over the stored financial workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import workbooks as ops
from ledgerline.session import job_dir
from ledgerline.sources.tables import read_table, spread
from ledgerline.sources.workbook import workbook_cells


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "workbooks", ["path", "content"]).filter(F.col("path").endswith(".xlsx"))


def _cells(spark: SparkSession, files: DataFrame, store: str) -> DataFrame:
    """Open every workbook once and keep its cells as a written table."""
    workbook_cells(spread(files)).write.parquet(f"{store}/cells")
    return spark.read.parquet(f"{store}/cells")


def workbook_sections_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every statement value of every stored workbook, in long form."""
    cells = _cells(spark, _files(spark, tables_dir), job_dir(spark, "workbook_sections"))
    return ops.workbook_sections_long(ops.section_values(cells))


def workbook_statement_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all workbooks into CSV files by company and section; unreadable files are set aside with the reason."""
    files, store = _files(spark, tables_dir), job_dir(spark, "workbook_load")
    cells = _cells(spark, files, store)
    values = ops.section_values(cells)
    cells.filter("kind = 'error'").select("path", F.col("text").alias("reason")).write.parquet(f"{store}/quarantine")
    folders = ["company_name", "section"]
    ops.workbook_sections_long(values).repartition(*folders).write.partitionBy(*folders).csv(f"{store}/values", header=True)
    return ops.load_report(files, cells, values).select("path", "section", "status", "end_row", "n_accounts", "n_values")
