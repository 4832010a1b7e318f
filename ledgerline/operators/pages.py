"""Facts, keys and schedule items from parsed company pages (see ``sources.html``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.amounts import AMOUNT, digits_amount, with_amounts
from ledgerline.functions.periods import with_periods

# Row names that label groups rather than accounts; header texts that label the name column.
GROUP_ROWS = ["assets", "liabilities", "equity"]
NAME_HEADERS = ["", "parameter", "metric"]

# Rows taken from each consolidated-page section, matched exactly.
SECTION_ROWS = {
    "profit-loss": ["Expenses", "Operating Profit"],
    "balance-sheet": ["Total Assets", "Fixed Assets", "Total Liabilities"],
}

# Sections whose schedule handlers are listed.
SCHEDULE_SECTIONS = ["quarters", "profit-loss", "balance-sheet", "cash-flow"]


def url_symbol(url_col: str = "url") -> F.Column:
    """The URL segment after /company/, only when a slash closes it."""
    return F.nullif(F.regexp_extract(F.col(url_col), r"/company/([^/?#]+)/", 1), F.lit(""))


def is_financials_page(url_col: str = "url") -> F.Column:
    """URL path ending in /financials (a query string may follow)."""
    return F.col(url_col).rlike(r"^[^?#]*/financials([?#].*)?$")


def is_consolidated_page(url_col: str = "url") -> F.Column:
    return F.col(url_col).contains("/consolidated/")


def statement_cells(parts: DataFrame) -> DataFrame:
    """Every (grid, row, header position) cell of the statement grids, with raw texts.

    Header positions are the original ones (blank headers keep their place);
    blank, 'parameter' and 'metric' headers and group rows are dropped.
    """
    grids = parts.select("page_id", "url", F.posexplode("grids").alias("grid_no", "grid"))
    rows = grids.select(
        "page_id", "url", "grid_no", F.col("grid.header").alias("header"),
        F.posexplode("grid.rows").alias("row_no", "cells"),
    )
    name = F.col("cells")[0]
    rows = rows.filter(
        (F.size("cells") >= 2) & (name != "") & ~F.lower(name).isin(GROUP_ROWS)
    )
    cells = rows.select(
        "page_id", "url", "grid_no", "row_no", "cells", name.alias("parameter"),
        F.posexplode("header").alias("col_no", "header_text"),
    )
    cells = cells.filter(
        (F.col("col_no") >= 1) & (F.col("col_no") < F.size("cells")) & ~F.lower("header_text").isin(NAME_HEADERS)
    )
    return cells.select(
        "page_id", "url", "grid_no", "row_no", "col_no", "parameter", "header_text",
        F.col("cells")[F.col("col_no")].alias("value_text"),
    )


def page_statement_facts(parts: DataFrame) -> DataFrame:
    """Facts from financials pages: fiscal date from the header, accounting amount from the cell.

    Should a page repeat a (parameter, date), the cell latest in the page wins.
    Unreadable cells are masked inside the aggregation instead of filtered
    before it, which keeps the parsing expressions from being re-expanded.
    """
    cells = statement_cells(parts.filter(is_financials_page()))
    typed = with_amounts(with_periods(cells, "header_text", fiscal="report_date"), "value_text", accounting="value")
    readable = F.col("report_date").isNotNull() & F.col("value").isNotNull()
    position = F.when(readable, F.struct("grid_no", "row_no", "col_no"))
    latest = F.max_by(F.struct("value", "url"), position).alias("w")
    facts = typed.groupBy("page_id", "parameter", "report_date").agg(latest).filter(F.col("w").isNotNull())
    return facts.select(
        "page_id", url_symbol("w.url").alias("ticker"), "parameter", "report_date", F.col("w.value").cast(AMOUNT).alias("value")
    )


def page_section_facts(parts: DataFrame, wanted: dict[str, list[str]] | None = None) -> DataFrame:
    """Chosen section rows paired by position with the section's header dates."""
    wanted = wanted or SECTION_ROWS
    sections = parts.filter(is_consolidated_page()).select("page_id", F.explode("sections").alias("s"))
    rows = sections.select(
        "page_id", F.col("s.section").alias("section"), F.col("s.dates").alias("dates"), F.explode("s.rows").alias("r")
    )
    keep = None
    for section, names in wanted.items():
        cond = (F.col("section") == section) & F.col("r.name").isin(names)
        keep = cond if keep is None else keep | cond
    rows = rows.filter(keep)
    paired = rows.select(
        "page_id", "section", F.col("r.name").alias("parameter"),
        F.posexplode(F.arrays_zip(F.col("dates").alias("date"), F.col("r.values").alias("text"))).alias("position", "pair"),
    ).filter(F.col("pair.date").isNotNull() & F.col("pair.text").isNotNull())
    typed = with_periods(paired.withColumn("date_text", F.col("pair.date")), "date_text", month_end="report_date")
    return typed.select(
        "page_id", "section", "parameter", F.col("position").cast("int"), "report_date",
        digits_amount(F.col("pair.text")).alias("value"),
    )


def page_company_keys(parts: DataFrame) -> DataFrame:
    """The site's numeric company id by three fallbacks, and the URL symbol."""
    attr = F.col("row_company_id")
    from_attr = F.when(attr.rlike(r"^[0-9]+$"), attr)
    quarter_links = F.filter("hrefs", lambda h: h.rlike(r"/company/source/quarter/\d+/\d+/\d+/"))
    from_quarter = F.nullif(
        F.regexp_extract(F.get(quarter_links, 0), r"/company/source/quarter/(\d+)/\d+/\d+/", 1), F.lit("")
    )
    id_links = F.filter("hrefs", lambda h: h.rlike(r"/company/\d+/"))
    from_link = F.nullif(F.regexp_extract(F.get(id_links, 0), r"/company/(\d+)/", 1), F.lit(""))
    site_id = F.coalesce(from_attr, from_quarter, from_link).try_cast("bigint")
    return parts.select("page_id", site_id.alias("site_company_id"), url_symbol("url").alias("symbol"))


# One call in a handler; a handler may hold several.
SCHEDULE_CALL = r"\bCompany\.showSchedule\(\s*'([^']*)'\s*,\s*'([^']*)'"


def page_schedule_items(parts: DataFrame) -> DataFrame:
    """One row per schedule handler of the chosen sections, numbered in document order."""
    calls = F.flatten(F.transform("onclicks", lambda v: F.regexp_extract_all(v, F.lit(SCHEDULE_CALL), F.lit(0))))
    items = F.transform(
        calls,
        lambda v: F.struct(
            F.regexp_extract(v, SCHEDULE_CALL, 1).alias("parent"), F.regexp_extract(v, SCHEDULE_CALL, 2).alias("section")
        ),
    )
    kept = F.filter(items, lambda it: it["section"].isin(SCHEDULE_SECTIONS))
    out = parts.select("page_id", F.posexplode(kept).alias("pos", "item"))
    return out.select(
        "page_id", (F.col("pos") + 1).cast("int").alias("occurrence"), F.col("item.parent").alias("parent"),
        F.col("item.section").alias("section"),
    )

