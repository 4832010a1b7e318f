"""Scraped statement cells to the current fact table.

A cell is accepted when its period label reads under the fiscal profile and its
amount under the accounting profile. Per key (company, statement, report date,
account) the cell with the highest ``seq`` wins, whatever its ``scraped_at``:
late batches still lose to later arrivals. Replayed batches repeat ``seq``
values with identical rows, so they cannot change the result.

The winner is picked with a grouped ``max_by``, which Spark aggregates partially
before the shuffle, so a company scraped far more often than others costs one
row per key and map task rather than one per scrape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.amounts import strip_ws, with_amounts
from ledgerline.functions.periods import with_periods

FACT_KEY = ["company_id", "statement", "report_date", "parameter"]
FACT_COLUMNS = ["company_id", "statement", "report_date", "parameter", "value", "updated_at", "seq"]
STATEMENTS = ["profit_and_loss", "balance_sheet", "cashflow"]


def normalize_account(c) -> F.Column:
    """Account names match without case and outer white space."""
    return F.lower(strip_ws(c))


def parse_cells(cells: DataFrame, *kept: str) -> DataFrame:
    """Typed view of raw cells: parameter, report_date, value, plus the reject reason and the columns ``kept``."""
    parsed = with_amounts(with_periods(cells, "period_label", fiscal="report_date"), "value_text",
                          accounting="value", reason="_amount_reason")
    reason = F.when(F.col("report_date").isNull(), F.lit("unreadable_period")).otherwise(F.col("_amount_reason"))
    return parsed.select(
        "company_id",
        "statement",
        normalize_account("parameter").alias("parameter"),
        "report_date",
        "value",
        F.col("scraped_at").alias("updated_at"),
        "seq",
        "period_label",
        "value_text",
        reason.alias("reason"),
        *kept,
    )


def accepted_cells(cells: DataFrame) -> DataFrame:
    """Typed cells with their reject reason; ``latest_per_key`` keeps only accepted ones.

    The accept test is applied inside the winner aggregation rather than as a
    filter here: a filter on the parsed columns would be pushed below the
    staged parsing projections and re-expand every parsing expression.
    """
    return parse_cells(cells).select(*FACT_COLUMNS, "reason")


def rejected_cells(cells: DataFrame) -> DataFrame:
    """Quarantine rows: seq, raw texts and why the cell was not accepted (replays once)."""
    return rejects_of(parse_cells(cells))


def rejects_of(parsed: DataFrame) -> DataFrame:
    """The quarantine rows of already parsed cells (output of ``parse_cells``)."""
    rows = parsed.select("seq", "company_id", "statement", "period_label", "value_text", "reason")
    return rows.filter(F.col("reason").isNotNull()).dropDuplicates(["seq"])


def latest_per_key(rows: DataFrame) -> DataFrame:
    """Keep the highest-seq accepted row per fact key.

    ``rows`` are facts, optionally with a ``reason`` column; rows with a reason
    never win, and keys with no accepted row disappear after the aggregation.
    """
    order = F.when(F.col("reason").isNull(), F.col("seq")) if "reason" in rows.columns else F.col("seq")
    best = rows.groupBy(*FACT_KEY).agg(
        F.max_by("value", order).alias("value"), F.max_by("updated_at", order).alias("updated_at"), F.max(order).alias("seq")
    )
    return best.filter(F.col("seq").isNotNull())


def statement_facts(cells: DataFrame) -> DataFrame:
    """The current fact table from all scraped cells."""
    return latest_per_key(accepted_cells(cells))


# A fact's cells are compared in stretches of this many arrival numbers, so no task has to sort more cells than that for one fact.
STRETCH = 1 << 22


def restatements(cells: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Every change of a reported figure, in order of arrival, with the value before and after.

    Cells that were not accepted are passed over, and a replayed cell equals
    its twin, so neither shows up as a change. A fact scraped very often is cut
    into stretches of arrival numbers first: only the cells that begin a
    stretch or differ from the one before are compared across stretches.
    """
    def changed(rows: DataFrame, *group) -> DataFrame:
        earlier = Window.partitionBy(*FACT_KEY, *group).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
        compared = rows.withColumn("previous_value", F.last("value", ignorenulls=True).over(earlier))
        return compared.filter(F.col("value").isNotNull() & ~F.col("value").eqNullSafe(F.col("previous_value")))

    usable = accepted_cells(cells).withColumn("value", F.expr("CASE WHEN reason IS NULL THEN value END"))
    runs = changed(usable, F.floor(F.col("seq") / stretch))
    number = F.row_number().over(Window.partitionBy(*FACT_KEY).orderBy("seq"))
    return (
        changed(runs).filter("previous_value IS NOT NULL").withColumn("restatement", number)
        .select(*FACT_KEY, "restatement", "previous_value", "value", "seq", F.col("updated_at").alias("restated_at"))
    )


def source_disagreements(cells: DataFrame, tolerance_pct: int = 1) -> DataFrame:
    """Figures on which the scraped sources' latest cells differ by more than ``tolerance_pct`` of the larger one.

    ``unit_shift`` is n where one figure is 10^n times the other, to the same
    tolerance: most likely a mistaken unit, not a real difference. ``cells``
    needs ``source``.
    """
    order = F.when(F.col("reason").isNull(), F.col("seq"))
    by_source = parse_cells(cells, "source").groupBy(*FACT_KEY, "source").agg(F.max_by("value", order).alias("value"), F.max(order).alias("seq"))
    ranges = by_source.filter("seq IS NOT NULL").groupBy(*FACT_KEY).agg(
        F.count("*").cast("int").alias("n_sources"), F.min("value").alias("lowest"), F.max("value").alias("highest"))
    sized = ranges.selectExpr("*", "greatest(abs(lowest), abs(highest)) AS larger", "least(abs(lowest), abs(highest)) AS smaller")
    apart = sized.filter(f"n_sources > 1 AND (highest - lowest) * 100 > larger * {tolerance_pct}").selectExpr(
        "*", "CASE WHEN sign(lowest) = sign(highest) AND smaller > 0 THEN CAST(round(log10(double(larger) / double(smaller))) AS int) END AS shift")
    shifted = "smaller * CAST(pow(10, shift) AS decimal(28,0))"
    return apart.select(*FACT_KEY, "n_sources", "lowest", "highest", F.expr(
        f"CASE WHEN shift >= 1 AND abs(larger - {shifted}) * 100 <= {shifted} * {tolerance_pct} THEN shift END").alias("unit_shift"))


def with_fiscal_year(facts: DataFrame) -> DataFrame:
    return facts.withColumn("fiscal_year", F.year(F.add_months("report_date", 9)).cast("int"))
