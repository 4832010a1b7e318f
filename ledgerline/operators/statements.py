"""Statement views over the long fact table: wide by fiscal year, back to long,
account routing, yearly series and year-on-year growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.amounts import AMOUNT
from ledgerline.functions.periods import resolve_year_range, year_label_columns
from ledgerline.operators.companies import with_company
from ledgerline.operators.facts import STATEMENTS, normalize_account, with_fiscal_year


def _check_statement(statement: str) -> None:
    if statement not in STATEMENTS:
        raise ValueError(f"unknown statement {statement!r}; expected one of {STATEMENTS}")


def facts_wide(facts: DataFrame, first: int, last: int, keys: list[str]) -> DataFrame:
    """Long facts to one ``mar_YY`` column per fiscal year, by conditional aggregation.

    Rows cover every key with a fact in any year; the columns cover the range.
    The aggregation is keyed by company and account, so it combines map-side.
    """
    years = year_label_columns(first, last)
    dated = with_fiscal_year(facts)
    fields = ", ".join(f"'{label}', CAST(max(CASE WHEN fiscal_year = {y} THEN value END) AS {AMOUNT})" for y, label in years)
    wide = dated.groupBy(*keys).agg(F.expr(f"named_struct({fields})").alias("_w"))
    return wide.select(*keys, "_w.*")


def statement_wide(facts: DataFrame, companies: DataFrame, statement: str, start: int | None = None,
                   end: int | None = None) -> DataFrame:
    """All accounts of one statement per company, one column per fiscal year in range."""
    _check_statement(statement)
    first, last = resolve_year_range(start, end)
    chosen = facts.filter(F.col("statement") == statement).withColumnRenamed("parameter", "account")
    wide = facts_wide(chosen, first, last, ["company_id", "account"])
    labels = [label for _, label in year_label_columns(first, last)]
    return with_company(wide, companies).select("company_id", "full_name", "ticker", "account", *labels)


def statement_accounts(facts: DataFrame, companies: DataFrame, statement: str, accounts: list[str],
                       start: int | None = None, end: int | None = None) -> DataFrame:
    """The statement view for requested accounts, matched without case or outer spaces."""
    _check_statement(statement)
    wanted = sorted({a.strip().lower() for a in accounts})
    chosen = facts.filter(normalize_account(F.col("parameter")).isin(wanted))
    return statement_wide(chosen, companies, statement, start, end)


def wide_to_long(wide: DataFrame, statement: str | None = None) -> DataFrame:
    """The inverse of the wide view: one row per non-null ``mar_YY`` cell."""
    labels = [c for c in wide.columns if c.startswith("mar_") and len(c) == 6]
    ids = ["company_id", "account"] + (["statement"] if "statement" in wide.columns else [])
    long = wide.unpivot(ids, labels, "label", "value").filter(F.col("value").isNotNull())
    year = (F.lit(2000) + F.substring("label", 5, 2).cast("int")).cast("int")
    if statement is not None and "statement" not in wide.columns:
        long = long.withColumn("statement", F.lit(statement))
    return long.select(
        "company_id", "statement", "account", year.alias("fiscal_year"),
        F.make_date(year, F.lit(3), F.lit(31)).alias("report_date"), F.col("value").cast(AMOUNT).alias("value"),
    )


def fiscal_year_reshape(facts: DataFrame, start: int = 2016, end: int = 2025) -> DataFrame:
    """Wide views of all three statements converted back to long facts.

    One wide view keyed by statement as well as company and account: a single
    aggregation over the facts instead of one per statement.
    """
    first, last = resolve_year_range(start, end)
    chosen = facts.filter(F.col("statement").isin(STATEMENTS)).withColumnRenamed("parameter", "account")
    wide = facts_wide(chosen, first, last, ["company_id", "statement", "account"])
    labels = [label for _, label in year_label_columns(first, last)]
    return wide_to_long(wide.select("company_id", "statement", "account", *labels))


# Statement preference when one account name occurs in several statements.
ROUTE_PRIORITY = {"profit_and_loss": 1, "balance_sheet": 2, "cashflow": 3}


def route_accounts(facts: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Map each lower-cased account to one statement: profit and loss, balance sheet, cash flow."""
    if catalogue is None:
        catalogue = facts.select("statement", "parameter")
    prio = F.create_map(*[x for k, v in ROUTE_PRIORITY.items() for x in (F.lit(k), F.lit(v))])
    ranked = catalogue.select(normalize_account("parameter").alias("parameter"), "statement").filter(
        F.col("statement").isin(list(ROUTE_PRIORITY))
    )
    best = ranked.groupBy("parameter").agg(F.min(F.struct(prio[F.col("statement")].alias("p"), "statement")).alias("b"))
    return best.select("parameter", F.col("b.statement").alias("statement"))


def _requests(spark, accounts: list[str]) -> DataFrame:
    rows = [(a, a.strip().lower()) for a in accounts]
    return spark.createDataFrame(rows, "requested string, parameter string")


def yearly_series(values: DataFrame, keys: list[str], first: int, last: int) -> DataFrame:
    """Per key with any value: one row per year in range, NULL where the year has none.

    ``values`` holds (keys..., fiscal_year, value). The years are laid out as
    columns and unpivoted, which keeps NULL points and needs no year-spine join.
    """
    if first > last:
        return values.limit(0).select(*keys, F.lit(None).cast("int").alias("fiscal_year"), "value")
    years = list(range(first, last + 1))
    cols = [F.max(F.when(F.col("fiscal_year") == y, F.col("value"))).alias(f"y{y}") for y in years]
    wide = values.groupBy(*keys).agg(*cols)
    long = wide.unpivot(keys, [f"y{y}" for y in years], "_y", "value")
    return long.select(*keys, F.substring("_y", 2, 4).cast("int").alias("fiscal_year"), "value")


def account_series(facts: DataFrame, companies: DataFrame, accounts: list[str], start: int, end: int,
                   catalogue: DataFrame | None = None) -> DataFrame:
    """One yearly series per company and requested account, routed to its statement.

    ``catalogue`` holds the (statement, parameter) pairs that decide the routes,
    if ``facts`` are not those of all companies.
    """
    requests = _requests(facts.sparkSession, accounts)
    # Routing is decided per account, so only the requested accounts' facts are
    # needed; the filter reaches below the fact aggregation and the parsers.
    asked = F.col("parameter").isin(sorted({a.strip().lower() for a in accounts}))
    facts = facts.filter(asked)
    routed = requests.join(route_accounts(facts if catalogue is None else catalogue.filter(asked)), "parameter", "inner")
    matched = with_fiscal_year(facts).join(F.broadcast(routed), ["statement", "parameter"], "inner")
    values = matched.select("company_id", F.col("parameter").alias("account"), "requested", "fiscal_year", "value")
    series = yearly_series(values, ["company_id", "account", "requested"], start, end)
    named = with_company(series, companies, ("full_name",))
    return named.select(
        "company_id", "account", F.concat_ws(" - ", "full_name", "requested").alias("series_name"),
        "fiscal_year", F.col("value").cast(AMOUNT).alias("value"),
    )


def yearly_growth(facts: DataFrame, accounts: list[str], statement: str = "profit_and_loss") -> DataFrame:
    """``round(100 * (x / x_prev - 1), 1)`` per account and year; NULL unless both years are positive.

    The lag window is per company and account, which holds one row per fiscal
    year, so its partitions stay small however many companies there are.
    """
    wanted = sorted({a.strip().lower() for a in accounts})
    rows = with_fiscal_year(facts.filter((F.col("statement") == statement) & F.col("parameter").isin(wanted)))
    w = Window.partitionBy("company_id", "parameter").orderBy("fiscal_year")
    prev_year = F.lag("fiscal_year").over(w)
    prev = F.when(prev_year == F.col("fiscal_year") - 1, F.lag("value").over(w))
    x = F.col("value")
    ratio = F.try_divide(x, prev)
    growth = F.when((x > 0) & (prev > 0), F.round((ratio - F.lit(1)) * F.lit(100), 1))
    return rows.select(
        "company_id", F.col("parameter").alias("account"), "fiscal_year", growth.try_cast("decimal(10,1)").alias("growth")
    )
