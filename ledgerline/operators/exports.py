"""File exports of the fact table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Short section codes of the three statements, as used in export folder names.
SECTION_CODES = {"profit_and_loss": "PL", "balance_sheet": "BS", "cashflow": "CF"}

# Tasks per core that write an export's files.
_TASKS_PER_CORE = 4

CSV_SCHEMA = "parameter string, report_date string, value string"


def statement_csv_rows(facts: DataFrame) -> DataFrame:
    section = F.create_map(*[x for k, v in SECTION_CODES.items() for x in (F.lit(k), F.lit(v))])[F.col("statement")]
    return facts.select(
        "company_id",
        section.alias("section"),
        "parameter",
        F.date_format("report_date", "yyyy-MM-dd").alias("report_date"),
        F.col("value").cast("string").alias("value"),
    )


def dealt(rows: DataFrame, *columns: str) -> DataFrame:
    """Bring the rows of each file together, and deal the files over all cores.

    Writing many small files takes time for each file, not for its bytes. Without
    a fixed number of partitions, Spark would merge small ones into a few tasks.
    """
    return rows.repartition(_TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism, *columns)


def export_statement_csv(facts: DataFrame, out_dir: str) -> DataFrame:
    """Write CSV with a header under ``company_id=<id>/section=<code>/`` and read it back.

    Fields holding a comma, quote or newline are quoted, with quotes doubled.
    The data is shuffled by the partition columns first so each folder gets one
    file per task that holds it, not one file per input partition.
    """
    rows = statement_csv_rows(facts)
    (
        dealt(rows, "company_id", "section")
        .write.mode("errorifexists")
        .partitionBy("company_id", "section")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .csv(out_dir)
    )
    spark = facts.sparkSession
    back = spark.read.option("header", True).option("escape", '"').option("multiLine", True).schema(CSV_SCHEMA).csv(out_dir)
    return back.select(
        F.col("company_id").cast("bigint").alias("company_id"), "section", "parameter", "report_date", "value"
    )


HOLDINGS_SCHEMA = (
    "assetType string, name string, category string, quantity double, price double, value double, status string, "
    "date date, portfolio_id long"
)

# Outer white space and line breaks stay in the text.
EXACT_CSV = {
    "header": "true", "escape": '"', "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def export_holdings_csv(holdings: DataFrame, out_dir: str) -> DataFrame:
    """Write one CSV file with a header per portfolio, latest holdings first, and read all lines back.

    The files lie under ``portfolio_id=<id>/``. ``line_no`` counts a file's
    lines from 1, without the header.
    """
    rows = holdings.select(
        F.col("asset_type").alias("assetType"), "name", "category", "quantity", "price", "value", "status",
        F.col("opened_on").alias("date"), "portfolio_id", "seq",
    )
    in_order = dealt(rows, "portfolio_id").sortWithinPartitions("portfolio_id", F.desc("date"), "seq").drop("seq")
    in_order.write.partitionBy("portfolio_id").options(**EXACT_CSV, nullValue="", emptyValue='""').csv(out_dir)
    # A file with line breaks in its values is read by one task, in order, so rising ids keep its lines in order.
    # Empty text is quoted and NULL is not. The reader tells them apart only if NULL stands for a text that no file holds.
    reader = holdings.sparkSession.read.options(**EXACT_CSV, nullValue=uuid.uuid4().hex, emptyValue="", multiLine="true")
    lines = reader.schema(HOLDINGS_SCHEMA).csv(out_dir)
    place = F.row_number().over(Window.partitionBy("portfolio_id").orderBy("_at"))
    numbered = lines.withColumn("_at", F.monotonically_increasing_id()).withColumn("line_no", place)
    return numbered.select("portfolio_id", "line_no", *lines.columns[:-1])
