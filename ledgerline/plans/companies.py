"""Company, search, disclosure and portfolio jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import companies as comp_ops
from ledgerline.functions.amounts import strip_ws
from ledgerline.operators import disclosures, portfolio, search
from ledgerline.operators import ratios as ratio_ops
from ledgerline.operators.exports import export_holdings_csv
from ledgerline.plans.market import prices
from ledgerline.plans.statements import facts
from ledgerline.session import job_dir
from ledgerline.sources.tables import read_table


def companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "companies")


def company_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored id plus the unknown ids 0 and 1."""
    comp = companies(spark, tables_dir)
    unknown = spark.createDataFrame([(0,), (1,)], "company_id long")
    return comp_ops.company_by_id(comp, comp.select("company_id").unionByName(unknown))


def company_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored ticker, plus lower-case copies that match nothing."""
    comp = companies(spark, tables_dir)
    tickers = comp.select("ticker").unionByName(comp.select(F.lower("ticker").alias("ticker")))
    return comp_ops.company_universe(comp, tickers)


def company_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comp_ops.company_overview(companies(spark, tables_dir))


def annual_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comp_ops.annual_reports(companies(spark, tables_dir))


def quarterly_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comp_ops.quarterly_reports(companies(spark, tables_dir), [1, 2, 3, 4])


def search_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.search_companies(companies(spark, tables_dir), "steel", 10)


def holding_company_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listed companies behind the name of every portfolio holding."""
    held = read_table(spark, tables_dir, "portfolio_positions", ["name"]).select(strip_ws("name").alias("name"))
    return search.match_companies(held, companies(spark, tables_dir))


def search_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account and ratio names matching 'income', at most 50.

    Ratio candidates are the names the ratio table holds rows for. The pattern
    is first applied to the fixed list of ratio names, so only matching ratios
    are checked against the facts.
    """
    query = "income"
    listed = spark.createDataFrame([(n,) for n, _, _ in ratio_ops.RATIOS + ratio_ops.PRICE_RATIOS], "name string")
    matching = [r.name for r in listed.filter(F.col("name").ilike(search.like_pattern(query))).collect()]
    current = facts(spark, tables_dir)
    names = ratio_ops.ratio_names_present(current, matching).select(F.col("ratio").alias("name"))
    return search.search_parameters(current, names, query, 50)


def company_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return disclosures.company_stats(read_table(spark, tables_dir, "metric_snapshots"))


def shareholders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return disclosures.shareholders(read_table(spark, tables_dir, "shareholdings"), companies(spark, tables_dir))


def insider_trades_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return disclosures.insider_trades_view(read_table(spark, tables_dir, "insider_trades"), companies(spark, tables_dir))


def pledged_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return disclosures.pledged_shares(read_table(spark, tables_dir, "insider_trades"), companies(spark, tables_dir))


def positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "portfolio_positions")


def holdings_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.holdings_view(positions(spark, tables_dir), "steel", "Equity", "All", "value", True)


def holdings_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active equity holdings as one CSV file per portfolio."""
    holdings = portfolio.filtered_holdings(positions(spark, tables_dir), "", "Equity", "Active")
    return export_holdings_csv(holdings, job_dir(spark, "holdings_csv"))


def allocation_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.allocation_shares(positions(spark, tables_dir))


def portfolio_last_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last four monthly points (the one-year range) of every portfolio's value timeline."""
    return portfolio.portfolio_last_points(portfolio.value_timeline(positions(spark, tables_dir)), "1Y")


def watchlist_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies whose latest price rose from the previous trading day, with name and ticker."""
    watch = portfolio.day_changes(prices(spark, tables_dir))
    named = comp_ops.with_company(watch, companies(spark, tables_dir))
    return portfolio.watchlist_movers(named, "gainers").select(
        "company_id", "ticker", "full_name", "trade_date", "ltp", "change"
    )


# Reference SQL (DuckDB dialect) stating the same results over the stored tables.
COMPANY_BY_ID_SQL = """
SELECT company_id, full_name, ticker FROM companies
WHERE company_id IN (SELECT company_id FROM companies UNION ALL SELECT 0 UNION ALL SELECT 1)
"""

COMPANY_UNIVERSE_SQL = """
SELECT company_id, full_name, ticker FROM companies
WHERE ticker IN (SELECT ticker FROM companies UNION ALL SELECT lower(ticker) FROM companies)
"""

COMPANY_OVERVIEW_SQL = """
SELECT company_id, ticker, overview_text AS overview FROM companies
"""

ANNUAL_REPORTS_SQL = """
SELECT c.company_id, c.ticker, CAST(g.i - 1 AS INTEGER) AS position,
       CAST(CASE WHEN g.i <= 3 THEN 2021 + g.i END AS INTEGER) AS year, c.annual_file_ids[g.i] AS file_id
FROM companies c, LATERAL generate_series(1, len(c.annual_file_ids)) AS g(i)
WHERE c.annual_file_ids IS NOT NULL
"""

QUARTERLY_REPORTS_SQL = """
SELECT c.company_id, CAST(q.q AS INTEGER) AS quarter, c.quarterly_file_ids[len(c.quarterly_file_ids) - q.q + 1] AS file_id
FROM companies c, (SELECT unnest([1, 2, 3, 4]) AS q) q
WHERE c.quarterly_file_ids IS NOT NULL AND q.q <= len(c.quarterly_file_ids)
"""

COMPANY_STATS_SQL = """
SELECT company_id, metric_group, metric, value, coalesce(unit, '') AS unit, strftime(as_of, '%Y-%m-%d') AS as_of
FROM metric_snapshots
"""

SHAREHOLDERS_SQL = """
SELECT s.company_id, c.full_name, c.ticker,
       CAST(row_number() OVER (PARTITION BY s.company_id ORDER BY s.holding_id) AS INTEGER) AS ordinal,
       s.holding_id, s.investor, s.as_of, s.shares, s.chg_shares, s.owned_pct, s.market_value,
       s.chg_shares_pct, s.portfolio_pct
FROM shareholdings s JOIN companies c USING (company_id)
"""

INSIDER_TRADES_VIEW_SQL = """
SELECT t.trade_id, t.company_id, c.full_name, t.person_name, t.category_of_person, t.security_type,
       t.action, t.shares, t.pct, t.amount, t.reported_on
FROM insider_trades t JOIN companies c USING (company_id)
"""

ALLOCATION_SHARES_SQL = """
WITH v AS (SELECT * FROM portfolio_positions WHERE value IS NOT NULL),
t AS (SELECT portfolio_id, asset_type, sum(value) AS total FROM v GROUP BY 1, 2),
k AS (SELECT portfolio_id, asset_type, category, sum(value) AS total FROM v GROUP BY 1, 2, 3)
SELECT portfolio_id, 'asset_type' AS level, asset_type AS grp, total,
       round(100 * total / nullif(sum(total) OVER (PARTITION BY portfolio_id), 0), 1) AS pct
FROM t
UNION ALL
SELECT portfolio_id, 'category' AS level, asset_type || '/' || coalesce(category, '(none)') AS grp, total,
       round(100 * total / nullif(sum(total) OVER (PARTITION BY portfolio_id, asset_type), 0), 1) AS pct
FROM k
"""


def dividends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corporate actions with their dates, beside the company they belong to, if it is registered."""
    return disclosures.corporate_actions(read_table(spark, tables_dir, "corporate_actions"), companies(spark, tables_dir))


UNREAD_ALERT_COUNTS_SQL = """
SELECT portfolio_id, count(*) FILTER (WHERE unread) AS n_unread FROM news_alerts GROUP BY portfolio_id
"""


def unread_alert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unread news alerts of every portfolio that has alerts."""
    alerts = read_table(spark, tables_dir, "news_alerts", ["portfolio_id", "unread"])
    return alerts.groupBy("portfolio_id").agg(F.count_if("unread").alias("n_unread"))


def indicator_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The economic indicators each portfolio's panel shows."""
    return portfolio.indicator_panel(*(
        read_table(spark, tables_dir, name) for name in ("panel_settings", "indicators", "owner_indicators")
    ))
