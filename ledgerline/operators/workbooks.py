"""Statement sections sliced from workbook cell grids and melted to long rows.

A section starts at a known header row of period labels and ends at the first
blank row below it, however long it is. Column 0 holds the account name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.amounts import strip_ws
from ledgerline.functions.periods import with_periods
from ledgerline.sources.xbrl import file_stem

# Header rows of the statement sheet, counted from 0.
SECTIONS = {"Profit & Loss": 15, "Balance Sheet": 55, "Cashflow": 80}


def _filled(cells: DataFrame) -> DataFrame:
    return cells.filter(F.col("row").isNotNull() & (strip_ws("text") != ""))


def section_bounds(cells: DataFrame, sections: dict[str, int] | None = None) -> DataFrame:
    """``path``, ``section``, ``header_row`` and ``end_row`` (the first blank row) of every section with a header.

    Rows without a gap between them share the difference of row number and
    position, so each sheet falls into runs of filled rows.
    """
    position = F.row_number().over(Window.partitionBy("path").orderBy("row"))
    runs = (
        _filled(cells).select("path", "row").distinct().withColumn("run", F.col("row") - position)
        .groupBy("path", "run").agg(F.min("row").alias("first"), F.max("row").alias("last"))
    )
    headers = F.array(*[F.struct(F.lit(n).alias("section"), F.lit(r).alias("header_row")) for n, r in (sections or SECTIONS).items()])
    return (
        runs.select("path", "first", "last", F.inline(headers))
        .filter(F.col("header_row").between(F.col("first"), F.col("last")))
        .select("path", "section", "header_row", (F.col("last") + 1).alias("end_row"))
    )


def section_values(cells: DataFrame, sections: dict[str, int] | None = None) -> DataFrame:
    """Every filled cell of a section's accounts: path, section, row, col, parameter, header_text, text.

    Rows named "report date" are left out. Column 0, the account's own name, is among the cells.
    """
    placed = _filled(cells).join(section_bounds(cells, sections), "path").filter("row >= header_row AND row < end_row")
    headers = placed.filter("row = header_row").select("path", "section", "col", F.col("text").alias("header_text"))
    body = placed.filter("row > header_row").select("path", "section", "row", "col", "text")
    names = body.filter("col = 0").select("path", "section", "row", strip_ws("text").alias("parameter"))
    return (
        body.join(names, ["path", "section", "row"], "left")
        .filter(F.coalesce(F.lower("parameter"), F.lit("")) != "report date")
        .join(headers, ["path", "section", "col"], "left")
    )


def workbook_sections_long(values: DataFrame) -> DataFrame:
    """(parameter, report_date, value, section, company_name) rows from ``section_values``."""
    rows = values.filter("col > 0").withColumn(
        "period_label", F.coalesce(F.nullif(strip_ws("header_text"), F.lit("")), F.lit("Unknown_Date"))
    )
    return with_periods(rows, "period_label", sheet="report_date").select(
        "parameter", "period_label", "report_date", F.col("text").alias("value"), "section",
        F.regexp_replace(file_stem("path"), r"\.xlsx$", "").alias("company_name"),
    )


def load_report(files: DataFrame, cells: DataFrame, values: DataFrame, sections: dict[str, int] | None = None) -> DataFrame:
    """What each file gave, one row per section: status, end row, and numbers of accounts and values."""
    names = F.array(*[F.lit(n) for n in (sections or SECTIONS)])
    failed = cells.filter("row IS NULL").select("path", "kind")
    counts = values.groupBy("path", "section").agg(
        F.count_distinct("row").alias("n_accounts"), F.count_if(F.col("col") > 0).alias("n_values")
    )
    status = (
        F.when(F.col("kind") == "error", "unreadable").when(F.col("kind") == "no_sheet", "no_sheet")
        .when(F.col("end_row").isNull(), "no_section").otherwise("loaded")
    )
    return (
        files.select("path", F.explode(names).alias("section"))
        .join(failed, "path", "left").join(section_bounds(cells, sections), ["path", "section"], "left")
        .join(counts, ["path", "section"], "left")
        .select("path", "section", status.alias("status"), F.col("end_row").cast("int"),
                *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in ("n_accounts", "n_values")])
    )
