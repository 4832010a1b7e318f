"""Analysts' jobs that bring several tables together: returns, valuations, forecasts and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.amounts import strip_ws
from ledgerline.operators import disclosures, portfolio, ratios, returns, valuation
from ledgerline.operators import facts as fact_ops
from ledgerline.plans.companies import holding_company_search
from ledgerline.plans.market import DEDUPLICATED_QUOTES_SQL, prices
from ledgerline.plans.statements import CELL_COLUMNS, TYPED_CELLS_SQL, companies, facts
from ledgerline.sources.tables import read_table, spread


def adjusted_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price histories made comparable across bonus issues and splits."""
    actions = read_table(spark, tables_dir, "corporate_actions", ["company_id", "purpose", "ex_date"])
    return returns.adjusted_prices(prices(spark, tables_dir), actions)


def insider_trade_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a share returned over 30 prices after each insider disclosure, beside its sector."""
    trades = read_table(spark, tables_dir, "insider_trades", ["trade_id", "company_id", "action", "reported_on"])
    return returns.returns_after(trades, companies(spark, tables_dir), prices(spark, tables_dir))


def portfolio_market_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every portfolio's active positions at each month end, as bought and at market prices."""
    found = holding_company_search(spark, tables_dir).groupBy("name").agg(F.count("*").alias("n"), F.min("company_id").alias("company_id"))
    held = read_table(spark, tables_dir, "portfolio_positions").filter("status = 'Active'").withColumn("name", strip_ws("name"))
    return portfolio.market_value(held, found.filter("n = 1"), prices(spark, tables_dir))


def dcf_valuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every company's value per share by discounted cash flow, over a grid of rates, beside its price."""
    return valuation.discounted_cash_flow(facts(spark, tables_dir), prices(spark, tables_dir))


def revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts of every company's revenue for fiscal 2021 to 2026, beside what was reported."""
    return valuation.revenue_forecast(facts(spark, tables_dir))


def pledge_risk_brief(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies whose pledged shares were seized; only their cells are parsed."""
    trades = read_table(spark, tables_dir, "insider_trades", ["company_id", "action", "shares", "reported_on"])
    invoked = disclosures.invoked_pledges(trades, companies(spark, tables_dir))
    yearly = ratios.derive_ratios(facts(spark, tables_dir, invoked))
    return disclosures.pledge_risk_brief(invoked, yearly, prices(spark, tables_dir, invoked))


def source_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported figures on which scraped sources disagree."""
    return fact_ops.source_disagreements(spread(read_table(spark, tables_dir, "statement_cells", [*CELL_COLUMNS, "source"])))


# Reference SQL (DuckDB dialect) stating the same results over the stored tables.
ADJUSTED_PRICES_SQL = "WITH q AS (" + DEDUPLICATED_QUOTES_SQL + r"""),
n AS (
  SELECT company_id, ex_date,
    [TRY_CAST(x AS DOUBLE) FOR x IN regexp_extract_all(regexp_extract(purpose, 'bonus [0-9.]+:[0-9.]+', 0, 'i'), '[0-9.]+')] AS bonus,
    [TRY_CAST(x AS DOUBLE) FOR x IN regexp_extract_all(regexp_extract(purpose, 'split from r[se] [0-9.]+ to r[se] [0-9.]+', 0, 'i'), '[0-9.]+')] AS split
  FROM corporate_actions WHERE ex_date IS NOT NULL
),
a AS (
  SELECT company_id, ex_date, bonus[2] / (bonus[1] + bonus[2]) AS ratio FROM n WHERE bonus[1] > 0 AND bonus[2] > 0
  UNION SELECT company_id, ex_date, split[2] / split[1] FROM n WHERE split[1] > 0 AND split[2] > 0
)
SELECT q.company_id, q.trade_date, any_value(q.value) AS price, coalesce(product(a.ratio), 1) AS factor,
       any_value(q.value) * coalesce(product(a.ratio), 1) AS adjusted_price
FROM q LEFT JOIN a ON a.company_id = q.company_id AND a.ex_date > q.trade_date
WHERE q.series = 'price' GROUP BY q.company_id, q.trade_date
"""

INSIDER_TRADE_RETURNS_SQL = "WITH q AS (" + DEDUPLICATED_QUOTES_SQL + """),
p AS (
  SELECT company_id, trade_date AS day, value, row_number() OVER (PARTITION BY company_id ORDER BY trade_date) AS i
  FROM q WHERE series = 'price' AND value > 0
),
t AS (
  SELECT trade_id, t.company_id, action, sector, (SELECT min(i) FROM p WHERE p.company_id = t.company_id AND p.day >= t.reported_on) AS i
  FROM insider_trades t LEFT JOIN companies c ON c.company_id = t.company_id
),
r AS (
  SELECT t.*, s.day AS start_date, e.day AS end_date, 100 * (e.value / s.value - 1) AS return_pct
  FROM t LEFT JOIN p s ON s.company_id = t.company_id AND s.i = t.i LEFT JOIN p e ON e.company_id = t.company_id AND e.i = t.i + 30
)
SELECT trade_id, any_value(r.company_id), any_value(action), any_value(start_date), any_value(end_date), any_value(return_pct),
       CAST(count(e.value) AS INTEGER) AS n_peers, avg(100 * (e.value / s.value - 1)) AS peer_return_pct
FROM r LEFT JOIN companies c ON c.sector = r.sector AND c.company_id <> r.company_id
LEFT JOIN p s ON s.company_id = c.company_id AND s.day = r.start_date
LEFT JOIN p e ON e.company_id = s.company_id AND e.day = r.end_date
GROUP BY trade_id
"""

SOURCE_DISAGREEMENTS_SQL = TYPED_CELLS_SQL + """
, f AS (
  SELECT company_id, statement, report_date, parameter, source, arg_max(v.value, seq) AS value
  FROM v JOIN (SELECT DISTINCT seq, source FROM statement_cells) USING (seq)
  WHERE report_date IS NOT NULL AND value IS NOT NULL GROUP BY ALL
),
k AS (
  SELECT company_id, statement, report_date, parameter, CAST(count(*) AS INTEGER) AS n_sources, min(value) AS lowest, max(value) AS highest,
         greatest(abs(min(value)), abs(max(value))) AS larger, least(abs(min(value)), abs(max(value))) AS smaller
  FROM f GROUP BY ALL
)
SELECT company_id, statement, report_date, parameter, n_sources, lowest, highest,
       (SELECT min(n) FROM range(1, 23) AS powers(n)
        WHERE lowest * sign(highest) > 0 AND abs(CAST(larger AS DOUBLE) / smaller / pow(10, n) - 1) <= 0.01) AS unit_shift
FROM k WHERE n_sources > 1 AND highest - lowest > 0.01 * larger
"""
