"""Period labels to dates, under three profiles, plus fiscal-year helpers.

fiscal     annual statements: the year after Q1..Q4, else after 'Mar', else the
           first four digits; always 31 March of that year.
month_end  section headers: an ISO date prefix, or 'Mon YYYY' as that month's
           last day.
sheet      workbook headers: an ISO prefix, 'Mon-YY' (20YY) or 'Mon-YYYY' as
           month end, 'Mon YYYY' as the first of the month, or M/D/YYYY.
compact    document dates such as 202406, read as a year and a month.

Unreadable labels give NULL. Fiscal years end on 31 March, so the fiscal year
of a date is ``year(date + 9 months)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.amounts import strip_ws

# English three-letter month abbreviations, January to December.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

FIRST_YEAR, LAST_YEAR = 2016, 2025


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _group(pattern: str, idx: int = 1) -> str:
    """SQL for regexp_extract on the trimmed label that gives NULL rather than '' on no match."""
    return f"nullif(regexp_extract(_per_t, r'{pattern}', {idx}), '')"


_MONTHS_SQL = "array(" + ", ".join(f"'{m}'" for m in MONTHS) + ")"


def _month_number(abbrev_sql: str) -> str:
    return f"CAST(nullif(array_position({_MONTHS_SQL}, lower({abbrev_sql})), 0) AS int)"


def with_periods(df: DataFrame, label_col: str, fiscal: str | None = None, month_end: str | None = None,
                 sheet: str | None = None) -> DataFrame:
    """Add the requested profile columns read from ``label_col``.

    The trimmed label and the month-name parts are staged as columns so each
    regular expression runs once per row. Expressions are SQL text, which keeps
    plan building to a few calls into the JVM.
    """
    staged = df.withColumn("_per_t", strip_ws(F.col(label_col)))
    temps = ["_per_t"]
    if fiscal is not None:
        year = (
            f"CAST(coalesce({_group(r'Q[1-4]\s+(\d{4})')}, {_group(r'Mar\s+(\d{4})')}, {_group(r'(\d{4})')}) AS int)"
        )
        staged = staged.withColumn("_per_fy", F.expr(year)).withColumn(
            fiscal, F.expr("CASE WHEN _per_fy IS NOT NULL THEN make_date(_per_fy, 3, 31) END")
        )
        temps.append("_per_fy")
    if month_end is not None or sheet is not None:
        staged = staged.withColumns({
            "_per_iso": F.expr(
                r"CASE WHEN _per_t RLIKE r'^\d{4}-\d{2}-\d{2}' THEN try_to_date(substr(_per_t, 1, 10), 'yyyy-MM-dd') END"
            ),
            "_per_sp_m": F.expr(_month_number(_group(r"^([A-Za-z]{3})\s+\d{4}$"))),
            "_per_sp_y": F.expr(f"CAST({_group(r'^[A-Za-z]{3}\s+(\d{4})$')} AS int)"),
        })
        temps += ["_per_iso", "_per_sp_m", "_per_sp_y"]
    if month_end is not None:
        staged = staged.withColumn(month_end, F.expr(
            "coalesce(_per_iso, CASE WHEN _per_sp_m IS NOT NULL THEN last_day(make_date(_per_sp_y, _per_sp_m, 1)) END)"
        ))
    if sheet is not None:
        staged = staged.withColumns({
            "_per_d_m": F.expr(_month_number(_group(r"^([A-Za-z]{3})-(?:\d{2}|\d{4})$"))),
            "_per_d_y": F.expr(_group(r"^[A-Za-z]{3}-(\d{2}|\d{4})$")),
        })
        dash_year = "CAST(CASE WHEN length(_per_d_y) = 2 THEN concat('20', _per_d_y) ELSE _per_d_y END AS int)"
        staged = staged.withColumn(sheet, F.expr(
            "coalesce(_per_iso, "
            f"CASE WHEN _per_d_m IS NOT NULL THEN last_day(make_date({dash_year}, _per_d_m, 1)) END, "
            "CASE WHEN _per_sp_m IS NOT NULL THEN make_date(_per_sp_y, _per_sp_m, 1) END, "
            r"CASE WHEN _per_t RLIKE r'^\d{1,2}/\d{1,2}/\d{4}$' THEN try_to_date(_per_t, 'M/d/yyyy') END)"
        ))
        temps += ["_per_d_m", "_per_d_y"]
    return staged.drop(*temps)


def compact_period(text) -> tuple[Column, Column]:
    """Year and month of a YYYYMM text: 9999 without four characters, January without six.

    Characters that are no number give NULL.
    """
    length = F.coalesce(F.length(text), F.lit(0))
    year = F.when(length >= 4, F.substring(text, 1, 4).try_cast("int")).otherwise(9999)
    month = F.when(length >= 6, F.substring(text, 5, 2).try_cast("int")).otherwise(1)
    return year, month


def fiscal_year(date_col) -> Column:
    """Fiscal year of a date: the year in which its 31 March year end falls."""
    return F.year(F.add_months(_col(date_col), 9)).cast("int")


def year_label_columns(first: int, last: int) -> list[tuple[int, str]]:
    """(fiscal year, 'mar_YY') pairs for an inclusive year range."""
    return [(y, f"mar_{y % 100:02d}") for y in range(first, last + 1)]


def resolve_year_range(start: int | None, end: int | None) -> tuple[int, int]:
    """Missing or zero bounds default to the full history; an inverted range means all years."""
    lo = start or FIRST_YEAR
    hi = end or LAST_YEAR
    if lo > hi:
        return FIRST_YEAR, LAST_YEAR
    return lo, hi
