"""Ratio jobs: derive, store and serve statement and price ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import ratios
from ledgerline.plans.market import prices
from ledgerline.plans.statements import companies, facts
from ledgerline.session import job_dir
from ledgerline.sources.tables import Requested


def all_ratios(spark: SparkSession, tables_dir: str, company_ids: Requested = None) -> DataFrame:
    return ratios.all_ratios(facts(spark, tables_dir, company_ids), prices(spark, tables_dir, company_ids))


def derive_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratios.derive_ratios(facts(spark, tables_dir))


def derive_price_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratios.derive_price_ratios(facts(spark, tables_dir), prices(spark, tables_dir))


def ratio_table(spark: SparkSession, tables_dir: str, company_ids: Requested = None) -> DataFrame:
    return ratios.ratio_table(all_ratios(spark, tables_dir, company_ids), companies(spark, tables_dir), 2021, 2025)


# Ratio names asked for exactly; the mixed-case one matches nothing.
NAMED_RATIOS = ["current_ratio", "return_on_equity", "Net_Profit_Margin", "price_to_book_value"]


def ratio_table_named(spark: SparkSession, tables_dir: str, company_ids: Requested = None) -> DataFrame:
    return ratios.ratio_table(all_ratios(spark, tables_dir, company_ids), companies(spark, tables_dir), 2021, 2025, NAMED_RATIOS)


def ratio_table_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the stored ratio table for all companies as a new snapshot."""
    out = f"{job_dir(spark, 'ratio_table')}/financial_ratios"
    ratios.ratio_table_refresh(all_ratios(spark, tables_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# Ratios charted per company.
SERIES_RATIOS = ["current_ratio", "dividend_yield"]


def ratio_series(spark: SparkSession, tables_dir: str, company_ids: Requested = None) -> DataFrame:
    return ratios.ratio_series(all_ratios(spark, tables_dir, company_ids), companies(spark, tables_dir), SERIES_RATIOS, 2016, 2025)


# Metrics laid side by side per company and year.
MATRIX_METRICS = ["net_profit_margin", "current_ratio", "return_on_equity"]


def series_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratios.series_matrix(ratio_table(spark, tables_dir), MATRIX_METRICS)


def peer_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every company's ratios beside those of its sector."""
    return ratios.peer_comparison(all_ratios(spark, tables_dir), companies(spark, tables_dir))


def nest_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every company in ascending id order, then the unknown id 1, each with its ratio rows."""
    comp = companies(spark, tables_dir)
    known = ratios.request_positions(comp.select("company_id"))
    tail = comp.agg(F.count(F.lit(1)).cast("int").alias("position")).select(F.lit(1).cast("bigint").alias("company_id"), "position")
    requests = known.unionByName(tail)
    return ratios.nest_by_company(ratio_table(spark, tables_dir), comp, requests)
