"""What companies may be worth and earn next: discounted cash flow and a revenue forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.periods import FIRST_YEAR, LAST_YEAR
from ledgerline.operators.facts import with_fiscal_year
from ledgerline.operators.returns import latest_prices


def yearly_figures(facts: DataFrame, accounts: dict[str, str]) -> DataFrame:
    """One row per company with ``years``, its profit-and-loss figures by fiscal year in order.

    ``accounts`` maps a field of each year to its account. Only these accounts'
    cells are parsed. Years are picked from the short list, not by a filter,
    which Spark would apply by parsing every period again.
    """
    chosen = facts.filter((F.col("statement") == "profit_and_loss") & F.col("parameter").isin(list(accounts.values())))
    fields = [F.max(F.when(F.col("parameter") == account, F.col("value"))).alias(field) for field, account in accounts.items()]
    yearly = with_fiscal_year(chosen).groupBy("company_id", "fiscal_year").agg(*fields)
    listed = yearly.groupBy("company_id").agg(F.sort_array(F.collect_list(F.struct("fiscal_year", *accounts))).alias("years"))
    return listed.withColumn("years", F.expr(f"filter(years, y -> y.fiscal_year BETWEEN {FIRST_YEAR} AND {LAST_YEAR})"))


CASH_FLOW_ACCOUNTS = {"revenue": "total revenues", "income": "operating income", "shares": "total shares outstanding"}


def discounted_cash_flow(facts: DataFrame, prices: DataFrame, rates: tuple[str, ...] = ("0.10", "0.12", "0.14"),
                         growths: tuple[str, ...] = ("0.03", "0.04", "0.05"), tax: float = 0.25) -> DataFrame:
    """Value per share for every discount rate and terminal growth, beside the last price.

    Operating income after tax grows for five years as revenue did over the last
    three, then for ever at the terminal growth. The latest year with revenue,
    income and shares above zero counts; companies without it, or without
    revenue three years before, have no rows.
    """
    def grid(values: tuple[str, ...]) -> str:
        return f"explode(array({', '.join(f'CAST({v} AS decimal(4,2))' for v in values)}))"

    valued = (
        yearly_figures(facts, CASH_FLOW_ACCOUNTS)
        .withColumn("last", F.expr("array_max(filter(years, y -> y.revenue > 0 AND y.income > 0 AND y.shares > 0))"))
        .withColumn("before", F.expr("filter(years, y -> y.fiscal_year = last.fiscal_year - 3 AND y.revenue > 0)"))
        .filter("size(before) = 1")
        .selectExpr("company_id", "last.fiscal_year", "double(last.income) AS income", "double(last.shares) AS shares",
                    "pow(double(last.revenue) / double(before[0].revenue), 1D / 3) AS growth")
        .selectExpr("*", f"{grid(rates)} AS discount_rate").selectExpr("*", f"{grid(growths)} AS terminal_growth")
        .selectExpr("*", "double(discount_rate) AS w", "double(terminal_growth) AS h", f"income * {1 - tax}D AS flow")
    )
    value = F.expr(
        "(aggregate(sequence(1, 5), 0D, (total, t) -> total + flow * pow(growth, t) / pow(1 + w, t)) "
        "+ flow * pow(growth, 5) * (1 + h) / (w - h) / pow(1 + w, 5)) / shares")
    return valued.withColumn("intrinsic_value", value).join(latest_prices(prices), "company_id", "left").select(
        "company_id", "discount_rate", "terminal_growth", "fiscal_year", "intrinsic_value", "market_price",
        F.expr("100 * (try_divide(intrinsic_value, market_price) - 1)").alias("upside_pct"))


# A fall or rise of revenue beyond this factor's logarithm is a group of its own: most are mistaken units that revert.
_STEEP = 1.0
# A group with fewer examples than this goes by all companies' median.
_EXAMPLES = 20


def revenue_forecast(facts: DataFrame, first: int = 2021, last: int = LAST_YEAR + 1) -> DataFrame:
    """Each company's revenue of the coming year, learned from how all companies grew before it.

    The forecast multiplies the year before by the median growth of companies
    whose last change was of the same kind: a usual one, a steep fall, a steep
    rise, or none known. For a fiscal year only growth up to the year before is
    learned from. Growth is counted in steps of a thousandth, so medians are
    exact and need little memory however many companies there are.
    """
    rows = yearly_figures(facts, {"revenue": "total revenues"}).selectExpr(
        "company_id", f"explode(sequence({FIRST_YEAR + 1}, {last})) AS fiscal_year", "years"
    ).selectExpr("company_id", "fiscal_year", *[
        f"try_element_at(transform(filter(years, y -> y.fiscal_year = fiscal_year - {n}), y -> y.revenue), 1) AS {name}"
        for n, name in enumerate(["actual_revenue", "base_revenue", "earlier"])
    ]).filter("base_revenue > 0")
    change = "ln(double(base_revenue) / double(earlier))"
    kinds = rows.withColumn("kind", F.expr(
        f"CASE WHEN earlier > 0 THEN CASE WHEN {change} > {_STEEP} THEN 'rise' WHEN {change} < -{_STEEP} THEN 'fall' ELSE 'usual' END ELSE 'unknown' END"))
    grown = (
        kinds.filter("actual_revenue > 0").withColumn("growth", F.expr("round(ln(double(actual_revenue) / double(base_revenue)), 3)"))
        .groupBy("fiscal_year", "kind", "growth").agg(F.count("*").alias("n"))
        # Each year's growth is an example for all years after it.
        .selectExpr("growth", "n", "kind", f"explode(sequence(greatest(fiscal_year + 1, {first}), greatest({last}, fiscal_year + 1))) AS fiscal_year")
    )
    median = F.expr("percentile(growth, 0.5D, n)").alias("growth")
    by_kind = grown.groupBy("fiscal_year", "kind").agg(median, F.sum("n").alias("n")).filter(F.col("n") >= _EXAMPLES).drop("n")
    overall = grown.groupBy("fiscal_year").agg(median.alias("_all"))
    return (
        kinds.filter(F.col("fiscal_year").between(first, last)).join(by_kind, ["fiscal_year", "kind"], "left").join(overall, "fiscal_year", "left")
        .select("company_id", "fiscal_year", "base_revenue",
                F.expr("double(base_revenue) * exp(coalesce(growth, _all, 0D))").alias("predicted_revenue"), "actual_revenue")
    )
