"""Statement jobs: load the fact table, clean texts, and serve the statement views."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import cleaning, statements
from ledgerline.operators.facts import FACT_COLUMNS, latest_per_key, parse_cells, rejects_of, restatements, statement_facts
from ledgerline.session import job_dir
from ledgerline.sources.tables import Requested, read_table, requested, spread

CELL_COLUMNS = ["seq", "company_id", "statement", "parameter", "period_label", "value_text", "scraped_at"]


def cells(spark: SparkSession, tables_dir: str, company_ids: Requested = None) -> DataFrame:
    """Raw cells, spread over all cores when stored in fewer splits (parsing them is CPU-bound)."""
    return spread(requested(read_table(spark, tables_dir, "statement_cells", CELL_COLUMNS), company_ids))


def companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "companies")


def facts(spark: SparkSession, tables_dir: str, company_ids: Requested = None) -> DataFrame:
    """The current fact table computed from the stored cells (not persisted), of all or of the requested companies."""
    return statement_facts(cells(spark, tables_dir, company_ids))


def write_fact_snapshot(raw_cells: DataFrame, out_dir: str) -> str:
    """Write facts (partitioned by statement) and the quarantine as a new snapshot folder.

    Both outputs come from the same parsed cells, which are persisted for the
    two writes so the parsers run once (a lost block is recomputed from the
    scan); the cache is released when both are written.
    """
    parsed = parse_cells(raw_cells).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        latest_per_key(parsed.select(*FACT_COLUMNS, "reason")).write.mode("errorifexists").partitionBy(
            "statement"
        ).parquet(f"{out_dir}/facts")
        rejects_of(parsed).write.mode("errorifexists").parquet(f"{out_dir}/rejects")
    finally:
        parsed.unpersist()
    return f"{out_dir}/facts"


def statement_facts_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All scraped cells to the current fact table, written as a new snapshot with its rejects."""
    path = write_fact_snapshot(cells(spark, tables_dir), job_dir(spark, "statement_facts"))
    return spark.read.parquet(path).select(*FACT_COLUMNS)


def fact_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every reported figure changed from scrape to scrape."""
    return restatements(cells(spark, tables_dir))


def clean_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_amounts(read_table(spark, tables_dir, "statement_cells", ["seq", "value_text"]))


def clean_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_periods(read_table(spark, tables_dir, "statement_cells", ["period_label"]))


def clean_overviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_overviews(read_table(spark, tables_dir, "companies", ["company_id", "overview_text"]))


def statement_wide(spark: SparkSession, tables_dir: str, company_ids: Requested = None) -> DataFrame:
    """Profit and loss for every company or the requested ones, fiscal 2018 to 2022."""
    return statements.statement_wide(facts(spark, tables_dir, company_ids), companies(spark, tables_dir), "profit_and_loss", 2018, 2022)


# Accounts asked for in the balance-sheet account view; case and padding vary on purpose.
BALANCE_SHEET_REQUEST = ["Total Assets", "total liabilities", " Inventory ", "No Such Account"]


def statement_accounts(spark: SparkSession, tables_dir: str, company_ids: Requested = None) -> DataFrame:
    return statements.statement_accounts(
        facts(spark, tables_dir, company_ids), companies(spark, tables_dir), "balance_sheet", BALANCE_SHEET_REQUEST, 2016, 2025
    )


def fiscal_year_reshape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements.fiscal_year_reshape(facts(spark, tables_dir), 2016, 2025)


def route_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements.route_accounts(facts(spark, tables_dir))


# Accounts charted per company; 'MINORITY INTEREST' exists in two statements.
SERIES_ACCOUNTS = ["Total Revenues", "MINORITY INTEREST", "Net Income"]


def account_series(spark: SparkSession, tables_dir: str, company_ids: Requested = None) -> DataFrame:
    """Which statement an account belongs to is decided by all companies, whichever are requested."""
    routes = None if company_ids is None else facts(spark, tables_dir).select("statement", "parameter")
    return statements.account_series(
        facts(spark, tables_dir, company_ids), companies(spark, tables_dir), SERIES_ACCOUNTS, 2016, 2025, routes
    )


def yearly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements.yearly_growth(facts(spark, tables_dir), ["total revenues", "net income"])


def statement_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current facts as CSV with a header, one folder per company and section."""
    from ledgerline.operators.exports import export_statement_csv

    out = job_dir(spark, "statement_csv")
    return export_statement_csv(facts(spark, tables_dir), out)


# Reference SQL (DuckDB dialect): the typed cells, as the first part of the statements below.
TYPED_CELLS_SQL = r"""
WITH c AS (
  SELECT seq, company_id, statement, period_label, value_text, scraped_at,
         lower(regexp_replace(parameter, '^\s+|\s+$', '', 'g')) AS parameter,
         regexp_replace(period_label, '^\s+|\s+$', '', 'g') AS label,
         regexp_replace(value_text, '^\s+|\s+$', '', 'g') AS trimmed,
         regexp_replace(value_text, '[₹$,\s]', '', 'g') AS squeezed
  FROM statement_cells
),
s AS (
  SELECT *,
    CASE WHEN contains(squeezed, '(') AND contains(squeezed, ')')
         THEN '-' || replace(replace(squeezed, '(', ''), ')', '') ELSE squeezed END AS signed,
    coalesce(nullif(regexp_extract(label, 'Q[1-4]\s+(\d{4})', 1), ''),
             nullif(regexp_extract(label, 'Mar\s+(\d{4})', 1), ''),
             nullif(regexp_extract(label, '(\d{4})', 1), '')) AS fy
  FROM c
),
v AS (
  SELECT company_id, statement, parameter, scraped_at, seq,
    CASE WHEN fy IS NOT NULL THEN make_date(CAST(fy AS INTEGER), 3, 31) END AS report_date,
    CAST(CASE
      WHEN value_text IS NULL OR trimmed IN ('', '-', '—', 'N/A') THEN NULL
      WHEN ends_with(signed, '%') THEN TRY_CAST(left(signed, length(signed) - 1) AS DECIMAL(38, 12)) / 100
      WHEN ends_with(lower(signed), 'cr') THEN TRY_CAST(left(signed, length(signed) - 2) AS DECIMAL(38, 12)) * 10000000
      WHEN ends_with(lower(signed), 'l') THEN TRY_CAST(left(signed, length(signed) - 1) AS DECIMAL(38, 12)) * 100000
      WHEN ends_with(lower(signed), 'k') THEN TRY_CAST(left(signed, length(signed) - 1) AS DECIMAL(38, 12)) * 1000
      ELSE TRY_CAST(signed AS DECIMAL(38, 12)) END AS DECIMAL(28, 6)) AS value
  FROM s
)
"""

# The current fact table straight from the cells.
CURRENT_FACTS_SQL = TYPED_CELLS_SQL + """
SELECT company_id, statement, report_date, parameter,
       arg_max(value, seq) AS value, arg_max(scraped_at, seq) AS updated_at, max(seq) AS seq
FROM v
WHERE report_date IS NOT NULL AND value IS NOT NULL
GROUP BY company_id, statement, report_date, parameter
"""

# Every change of a fact's value, in order of arrival.
FACT_RESTATEMENTS_SQL = TYPED_CELLS_SQL + """
, a AS (SELECT DISTINCT * FROM v WHERE report_date IS NOT NULL AND value IS NOT NULL),
p AS (
  SELECT *, lag(value) OVER (PARTITION BY company_id, statement, report_date, parameter ORDER BY seq) AS previous_value
  FROM a
)
SELECT company_id, statement, report_date, parameter,
       CAST(row_number() OVER (PARTITION BY company_id, statement, report_date, parameter ORDER BY seq) AS INTEGER) AS restatement,
       previous_value, value, seq, scraped_at AS restated_at
FROM p WHERE value <> previous_value
"""
