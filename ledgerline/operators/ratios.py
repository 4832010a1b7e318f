"""Financial ratios per company and fiscal year, and the tables built from them.

Inputs are the current facts keyed by statement and lower-cased account. One
conditional aggregation per (company, fiscal year) lays the needed accounts out
as columns; every ratio is then a column expression over that row, and the
ratios are exploded back to long rows. The aggregation combines map-side and
its output has one row per company and year, so nothing here grows with the
number of scrapes.

A ratio row exists only for companies that report every input account of its
formula in some year, and then for every year in which the company has any
fact. A missing input or a zero divisor gives NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.amounts import AMOUNT
from ledgerline.functions.periods import FIRST_YEAR, LAST_YEAR, fiscal_year, year_label_columns
from ledgerline.operators.companies import with_company
from ledgerline.operators.facts import with_fiscal_year
from ledgerline.operators.ordering import ordinal
from ledgerline.operators.statements import yearly_series

# Input symbols: (statement, lower-cased account name, symbol).
SYMBOLS = [
    ("profit_and_loss", "total revenues", "REV"),
    ("profit_and_loss", "other revenues, total", "OREV"),
    ("profit_and_loss", "cost of goods sold, total", "COGS"),
    ("profit_and_loss", "gross profit", "GP"),
    ("profit_and_loss", "other operating expenses, total", "OOE"),
    ("profit_and_loss", "operating income", "OI"),
    ("profit_and_loss", "ebitda", "EBITDA"),
    ("profit_and_loss", "depreciation & amortization", "DA"),
    ("profit_and_loss", "interest expense, total", "INT"),
    ("profit_and_loss", "ebt, excl. unusual items", "EBT"),
    ("profit_and_loss", "income tax expense", "TAX"),
    ("profit_and_loss", "net income", "NI"),
    ("profit_and_loss", "total shares outstanding", "SH"),
    ("balance_sheet", "total assets", "TA"),
    ("balance_sheet", "total liabilities", "TL"),
    ("balance_sheet", "total equity", "TE"),
    ("balance_sheet", "total current assets", "CA"),
    ("balance_sheet", "total current liabilities", "CL"),
    ("balance_sheet", "inventory", "INV"),
    ("balance_sheet", "cash and equivalents", "CASH"),
    ("balance_sheet", "accounts receivable, total", "AR"),
    ("balance_sheet", "net property plant and equipment", "PPE"),
    ("balance_sheet", "retained earnings", "RE"),
    ("balance_sheet", "minority interest", "MI"),
    ("balance_sheet", "common stock, total", "CS"),
    ("balance_sheet", "long-term debt", "LTD"),
    ("cashflow", "cash from operations", "CFO"),
    ("cashflow", "capital expenditure", "CAPEX"),
    ("cashflow", "common dividends paid", "DIV"),
]

# Outflows negated under signs='conventional'; 'as_reported' keeps stored signs.
OUTFLOWS = ("CAPEX", "DIV", "INT")


# Statement ratios: (name, formula over input symbols as a SQL expression, percent flag).
# Names that share a formula each have their own row.
RATIOS = [
    ("debt_to_assets", "try_divide(TL, TA)", True),
    ("depreciation_to_net_profit", "try_divide(DA, NI)", True),
    ("receivables_turnover", "try_divide(REV, AR)", False),
    ("current_ratio", "try_divide(CA, CL)", False),
    ("sustainable_growth_rate", "try_divide(NI - DIV, TE)", True),
    ("retained_earnings_to_equity", "try_divide(NI - DIV, TE)", True),
    ("interest_coverage", "try_divide(OI, INT)", False),
    ("capex_to_operating_cash_flow", "try_divide(CAPEX, CFO)", True),
    ("operating_cash_flow_ratio", "try_divide(CFO, CL)", False),
    ("net_working_capital", "CA - CL", False),
    ("asset_turnover", "try_divide(REV, TA)", False),
    ("asset_efficiency_ratio", "try_divide(REV, TA)", False),
    ("cash_earnings_per_share", "try_divide(NI + DA, SH)", False),
    ("quick_ratio", "try_divide(CA - INV, CL)", False),
    ("cash_return_on_assets", "try_divide(CFO, TA)", True),
    ("dividend_per_share", "try_divide(DIV, SH)", False),
    ("equity_ratio", "try_divide(TE, TA)", True),
    ("shareholder_funds_to_total_assets", "try_divide(TE, TA)", True),
    ("dividend_coverage_ratio", "try_divide(CFO, DIV)", False),
    ("dividend_payout_coverage", "try_divide(CFO, DIV)", False),
    ("depreciation_to_sales", "try_divide(DA, REV)", True),
    ("net_income_to_operating_cf_ratio", "try_divide(NI, CFO)", False),
    ("net_profit_to_cash_flow_conversion", "try_divide(NI, CFO)", False),
    ("effective_interest_burden", "try_divide(INT, EBT)", True),
    ("working_capital_to_total_assets", "try_divide(CA - CL, TA)", True),
    ("financial_leverage", "try_divide(TA, TE)", False),
    ("free_cash_flow", "CFO - CAPEX", False),
    ("effective_tax_rate", "try_divide(TAX, EBT)", True),
    ("tax_burden", "try_divide(TAX, EBT)", True),
    ("inventory_turnover", "try_divide(COGS, INV)", False),
    ("fixed_asset_turnover", "try_divide(REV, PPE)", False),
    ("net_profit_margin", "try_divide(NI, REV)", True),
    ("retention_ratio", "try_divide(NI - DIV, NI)", True),
    ("retained_earnings_ratio", "try_divide(NI - DIV, NI)", True),
    ("return_on_equity", "try_divide(NI, TE)", True),
    ("minority_interest_to_net_profit", "try_divide(MI, NI)", True),
    ("ebitda_margin", "try_divide(EBITDA, REV)", True),
    ("cash_return_on_equity", "try_divide(CFO, TE)", True),
    ("ebit_margin", "try_divide(OI, REV)", True),
    ("operating_profit_margin", "try_divide(OI, REV)", True),
    ("cash_flow_margin", "try_divide(CFO, REV)", True),
    ("earnings_per_share", "try_divide(NI, SH)", False),
    ("cash_ratio", "try_divide(CASH, CL)", False),
    ("other_expense_ratio", "try_divide(OOE, REV)", True),
    ("book_value_per_share", "try_divide(TE, SH)", False),
    ("gross_profit_margin", "try_divide(GP, REV)", True),
    ("return_on_assets", "try_divide(NI, TA)", True),
    ("dividend_payout_ratio", "try_divide(DIV, NI)", True),
    ("reserves_to_equity", "try_divide(RE, CS)", False),
    ("other_income_to_sales", "try_divide(OREV, REV)", True),
    ("debt_to_equity", "try_divide(LTD, TE)", False),
    ("cash_flow_to_debt", "try_divide(CFO, LTD)", False),
    ("return_on_investment", "try_divide(NI, TE + LTD)", True),
]

# Price ratios over P, the last price of the fiscal year (see year_end_prices).
PRICE_RATIOS = [
    ("price_to_earnings_ratio", "try_divide(P, try_divide(NI, SH))", False),
    ("price_to_book_value", "try_divide(P, try_divide(TE, SH))", False),
    ("dividend_yield", "try_divide(100 * try_divide(DIV, SH), P)", True),
]


def formula_inputs(formula: str) -> list[str]:
    """The account symbols a formula reads (P, the price, is not an account)."""
    known = {sym for _, _, sym in SYMBOLS}
    return sorted({tok for tok in re.findall(r"\b[A-Z]+\b", formula) if tok in known})


RATIO_COLUMNS = ["company_id", "fiscal_year", "ratio", "value", "percent_or_not"]


def symbol_table(spark) -> DataFrame:
    return spark.createDataFrame(SYMBOLS, "statement string, parameter string, symbol string")


def company_year_inputs(facts: DataFrame, signs: str = "as_reported") -> DataFrame:
    """One row per (company, fiscal year with any fact) holding every input symbol.

    Also carries ``has_<S>``: whether the company reports symbol S in any year,
    taken over a per-company window of these (at most ten) yearly rows.
    """
    if signs not in ("as_reported", "conventional"):
        raise ValueError(f"unknown signs {signs!r}")
    spark = facts.sparkSession
    dated = with_fiscal_year(facts)
    tagged = dated.join(F.broadcast(symbol_table(spark)), ["statement", "parameter"], "left")
    symbols = [s for _, _, s in SYMBOLS]
    # All per-year inputs as one struct of plain aggregates: one expression to
    # build, and the aggregation still runs as a hash aggregate.
    fields = []
    for s in symbols:
        fields.append(f"'{s}', CAST(max(CASE WHEN symbol = '{s}' THEN value END) AS DOUBLE)")
        fields.append(f"'_y_{s}', max(CASE WHEN symbol = '{s}' THEN 1 ELSE 0 END)")
    inputs = F.expr("named_struct(" + ", ".join(fields) + ")").alias("_in")
    # Years are kept by joining a ten-row year table after aggregating. A filter on
    # the year, or the not-null filter Spark infers from a plain equi-join, would be
    # pushed below the fact aggregation and re-run the period parser above the
    # scan; the coalesce in the join key keeps that inference from happening.
    years = spark.range(FIRST_YEAR, LAST_YEAR + 1).select(F.col("id").cast("int").alias("_year"))
    per_year = tagged.groupBy("company_id", "fiscal_year").agg(inputs).select("company_id", "fiscal_year", "_in.*")
    per_year = per_year.join(F.broadcast(years), F.coalesce(per_year["fiscal_year"], F.lit(-1)) == years["_year"])
    outputs = []
    for s in symbols:
        sign = "-" if (signs == "conventional" and s in OUTFLOWS) else ""
        outputs.append(f"{sign}{s} AS {s}")
        outputs.append(f"max(_y_{s}) OVER (PARTITION BY company_id) = 1 AS has_{s}")
    return per_year.selectExpr("company_id", "fiscal_year", *outputs)


def _explode_ratios(rows: DataFrame, ratios) -> DataFrame:
    """One long row per ratio whose inputs the company reports, built as one SQL generator."""
    entries = []
    for name, formula, pct in ratios:
        exists = " AND ".join(f"has_{sym}" for sym in formula_inputs(formula)) or "true"
        entries.append(
            f"named_struct('ratio', '{name}', 'value', CAST({formula} AS DOUBLE), "
            f"'percent_or_not', {str(pct).lower()}, 'exists', {exists})"
        )
    generator = F.expr("inline(array(" + ", ".join(entries) + "))")
    out = rows.select("company_id", "fiscal_year", generator)
    return out.filter("exists").select(*RATIO_COLUMNS)


def derive_ratios(facts: DataFrame, signs: str = "as_reported") -> DataFrame:
    """The statement ratios per company and fiscal year, unrounded doubles."""
    return _explode_ratios(company_year_inputs(facts, signs), RATIOS)


def year_end_prices(prices: DataFrame) -> DataFrame:
    """Per company and fiscal year, the value on the latest trading day of that year.

    A grouped ``max_by`` (an as-of lookup within the year); a NULL value on that
    day stays NULL rather than falling back to an earlier day.
    """
    dated = prices.withColumn("fiscal_year", fiscal_year("trade_date"))
    return dated.groupBy("company_id", "fiscal_year").agg(F.max_by("value", "trade_date").alias("P"))


def derive_price_ratios(facts: DataFrame, prices: DataFrame, signs: str = "as_reported") -> DataFrame:
    """Price to earnings, price to book and dividend yield per company and fiscal year."""
    inputs = company_year_inputs(facts, signs).join(year_end_prices(prices), ["company_id", "fiscal_year"], "left")
    return _explode_ratios(inputs, PRICE_RATIOS)


def all_ratios(facts: DataFrame, prices: DataFrame, signs: str = "as_reported") -> DataFrame:
    """Statement and price ratios together, rounded half up to six decimals.

    Both come from one pass over the facts: the per-year inputs are computed
    once and the price join is added to that small table.
    """
    inputs = company_year_inputs(facts, signs).join(year_end_prices(prices), ["company_id", "fiscal_year"], "left")
    rows = _explode_ratios(inputs, RATIOS + PRICE_RATIOS)
    return rows.withColumn("value", F.col("value").try_cast(AMOUNT))


def ratio_names_present(facts: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Distinct ratio names (statement and price) that ``all_ratios`` gives a row for.

    A name has rows when some company reports every input account of its
    formula in fiscal 2016..2025, so only those accounts' facts are read: the
    account filter reaches the scan and the other cells are never parsed.
    ``names`` limits the check to those ratios.
    """
    chosen = [r for r in RATIOS + PRICE_RATIOS if names is None or r[0] in names]
    spark = facts.sparkSession
    if not chosen:
        return spark.createDataFrame([], "ratio string")
    symbols = {sym for _, formula, _ in chosen for sym in formula_inputs(formula)}
    if symbols:
        wanted = [(st, acc) for st, acc, sym in SYMBOLS if sym in symbols]
        facts = facts.filter(
            F.col("statement").isin(sorted({st for st, _ in wanted})) & F.col("parameter").isin(sorted({a for _, a in wanted}))
        )
    # Existence does not depend on the price, so the price column is left NULL.
    inputs = company_year_inputs(facts).withColumn("P", F.lit(None).cast("double"))
    return _explode_ratios(inputs, chosen).select("ratio").distinct()


def ratios_wide(ratios: DataFrame, first: int, last: int, prefix: str = "mar_") -> DataFrame:
    """One row per company and ratio with a row in any year; one column per year in range."""
    labels = [(y, f"{prefix}{y % 100:02d}") for y in range(first, last + 1)]
    fields = ", ".join(f"'{c}', CAST(max(CASE WHEN fiscal_year = {y} THEN value END) AS {AMOUNT})" for y, c in labels)
    wide = ratios.groupBy("company_id", "ratio", "percent_or_not").agg(F.expr(f"named_struct({fields})").alias("_w"))
    return wide.select("company_id", "ratio", "percent_or_not", "_w.*")


def ratio_table_refresh(ratios: DataFrame) -> DataFrame:
    """The stored ratio table: ``mar_16`` .. ``mar_25`` per company and ratio name."""
    wide = ratios_wide(ratios, FIRST_YEAR, LAST_YEAR)
    labels = [label for _, label in year_label_columns(FIRST_YEAR, LAST_YEAR)]
    return wide.select("company_id", F.col("ratio").alias("name"), "percent_or_not", *labels)


def ratio_table(ratios: DataFrame, companies: DataFrame, first: int = 2021, last: int = 2025,
                names: list[str] | None = None) -> DataFrame:
    """Ratio rows per known company with numbers and display text per year.

    The text prints six decimals and appends '%' to flagged ratios without
    scaling them, so 0.197531 reads '0.197531%'.
    """
    if names is not None:
        ratios = ratios.filter(F.col("ratio").isin(names))
    wide = ratios_wide(ratios, first, last, prefix="value_")
    years = [f"{y % 100:02d}" for y in range(first, last + 1)]
    texts = ", ".join(
        f"'text_{y}', CASE WHEN value_{y} IS NOT NULL THEN "
        f"concat(CAST(value_{y} AS string), CASE WHEN percent_or_not THEN '%' ELSE '' END) END"
        for y in years
    )
    named = with_company(wide, companies, ("full_name",)).withColumn("_t", F.expr(f"named_struct({texts})"))
    return named.select(
        "company_id", "full_name", "ratio", "percent_or_not", *[f"value_{y}" for y in years], "_t.*"
    )


# Substrings that mark a metric name as percent-like.
PERCENT_MARKERS = ["percent", "rate", "to_", "_growth", "%"]


def is_percent_metric(name: str) -> bool:
    return any(m in name for m in PERCENT_MARKERS)


def series_matrix(table: DataFrame, metrics: list[str]) -> DataFrame:
    """One row per company and year from the ratio table's text, '%' stripped, one column per metric."""
    text_cols = [c for c in table.columns if c.startswith("text_")]
    chosen = table.filter(F.col("ratio").isin(metrics)).select("company_id", "ratio", *text_cols)
    long = chosen.unpivot(["company_id", "ratio"], text_cols, "_label", "_text")
    number = F.regexp_replace("_text", "%$", "").try_cast(AMOUNT)
    long = long.select(
        "company_id", "ratio", (F.lit(2000) + F.substring("_label", 6, 2).cast("int")).cast("int").alias("fiscal_year"),
        number.alias("_n"),
    )
    cols = [F.max(F.when(F.col("ratio") == m, F.col("_n"))).alias(m) for m in metrics]
    wide = long.groupBy("company_id", "fiscal_year").agg(*cols)
    any_value = F.lit(False)
    for m in metrics:
        any_value = any_value | F.col(m).isNotNull()
    flags = [F.lit(is_percent_metric(m)).alias(f"{m}_is_pct") for m in metrics]
    return wide.filter(any_value).select("company_id", "fiscal_year", *metrics, *flags)


def request_positions(ids: DataFrame) -> DataFrame:
    """0-based place of each requested id in ascending order."""
    return ordinal(ids.select("company_id").distinct(), [], ["company_id"], "_pos").select(
        "company_id", (F.col("_pos") - 1).cast("int").alias("position")
    )


def nest_by_company(table: DataFrame, companies: DataFrame, requests: DataFrame) -> DataFrame:
    """One nested record per requested known company, its ratio rows as JSON in ratio order.

    ``requests`` holds (company_id, position). Ratio rows are collected per
    company, a list bounded by the number of ratio names.
    """
    value_cols = sorted(c for c in table.columns if c.startswith("text_"))
    years = [int(c[-2:]) + 2000 for c in value_cols]
    item = F.struct(
        F.col("ratio").alias("name"), F.col("percent_or_not"), F.array(*[F.col(c) for c in value_cols]).alias("values")
    )
    nested = table.groupBy("company_id").agg(F.to_json(F.sort_array(F.collect_list(item))).alias("data_json"))
    headers = F.to_json(F.array(*[F.lit(f"Mar {y}") for y in years]))
    known = requests.join(companies.select("company_id", F.col("full_name").alias("company_name"), "ticker"), "company_id")
    return known.join(nested, "company_id", "left").select(
        "position", "company_id", "company_name", "ticker", headers.alias("headers_json"),
        F.coalesce("data_json", F.lit("[]")).alias("data_json"),
    )


def ratio_series(ratios: DataFrame, companies: DataFrame, names: list[str], first: int, last: int) -> DataFrame:
    """Yearly numeric series per company for requested ratios, NULL where a year is missing."""
    chosen = ratios.filter(F.col("ratio").isin(names)).select("company_id", "ratio", "fiscal_year", "value")
    series = yearly_series(chosen, ["company_id", "ratio"], first, last)
    named = with_company(series, companies, ("full_name",))
    return named.select(
        "company_id", "ratio", F.concat_ws(" - ", "full_name", "ratio").alias("series_name"), "fiscal_year",
        F.col("value").cast(AMOUNT).alias("value"),
    )


def peer_comparison(ratios: DataFrame, companies: DataFrame) -> DataFrame:
    """Every ratio of a known company beside its sector's median, its rank there and the number of peers.

    The highest value of a fiscal year ranks 1, and equal values share a rank.
    A group has at most one row per listed company, and the median is read off
    the sorted rows, so a large sector spills to disk instead of filling memory.
    """
    peers = Window.partitionBy("sector", "fiscal_year", "ratio")
    by_value = peers.orderBy(F.desc("value"))
    place, n = F.col("_place"), F.col("n_peers")
    middle = (place == F.floor((n + 1) / 2)) | (place == F.floor(n / 2) + 1)
    return (
        ratios.filter(F.col("value").isNotNull()).join(companies.select("company_id", "full_name", "sector"), "company_id")
        .withColumns({
            "sector_rank": F.rank().over(by_value), "_place": F.row_number().over(by_value),
            "n_peers": F.count(F.lit(1)).over(peers).cast("int"),
        })
        .withColumn("sector_median", F.avg(F.when(middle, F.col("value"))).over(peers).cast("double"))
        .select("company_id", "full_name", "sector", "fiscal_year", "ratio", "value", "sector_median", "sector_rank", "n_peers")
    )
