"""Web-page jobs over stored company pages.

Page filters that only need the URL run before parsing, so each job parses
just the pages it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import pages as ops
from ledgerline.sources.html import page_parts
from ledgerline.sources.tables import read_table, spread


def stored_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored pages, spread over all cores when stored in fewer splits (parsing them is CPU-bound).

    URL filters applied by the jobs still reach the scan, before any shuffle.
    """
    return spread(read_table(spark, tables_dir, "company_pages", ["page_id", "url", "html"]))


def page_statement_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = stored_pages(spark, tables_dir).filter(ops.is_financials_page())
    return ops.page_statement_facts(page_parts(pages))


def page_section_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = stored_pages(spark, tables_dir).filter(ops.is_consolidated_page())
    return ops.page_section_facts(page_parts(pages))


def page_company_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.page_company_keys(page_parts(stored_pages(spark, tables_dir)))


def page_schedule_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.page_schedule_items(page_parts(stored_pages(spark, tables_dir)))
