"""Market jobs over the quote feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import market
from ledgerline.session import job_dir
from ledgerline.sources.tables import Requested, read_table, requested

QUOTE_COLUMNS = ["company_id", "series", "trade_date", "value", "received_at"]


def quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quotes", QUOTE_COLUMNS)


def deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.dedup_quotes(quotes(spark, tables_dir))


def prices(spark: SparkSession, tables_dir: str, company_ids: Requested = None) -> DataFrame:
    """Deduplicated price rows; the series filter is pushed to the scan."""
    raw = requested(quotes(spark, tables_dir), company_ids).filter(F.col("series") == "price")
    return market.dedup_quotes(raw).select("company_id", "trade_date", "value")


def latest_trading_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.latest_trading_date(read_table(spark, tables_dir, "quotes", ["company_id", "series", "trade_date"]))


def trailing_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' last year of deduplicated rows."""
    rows = deduped(spark, tables_dir).select("company_id", "series", "trade_date", "value")
    return market.trailing_period(rows, "1yr")


def price_with_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = quotes(spark, tables_dir).filter(F.col("series").isin("price", "volume"))
    return market.price_with_volume(market.dedup_quotes(raw), "price", "6month")


def moving_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.moving_averages(prices(spark, tables_dir))


def market_series_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the daily series table (price, volume, dma50, dma200) as a new snapshot."""
    raw = quotes(spark, tables_dir).filter(F.col("series").isin("price", "volume"))
    current = market.dedup_quotes(raw)
    averages = market.moving_averages(current.filter(F.col("series") == "price"))
    out = f"{job_dir(spark, 'market_series')}/series"
    market.market_series(current, averages).write.mode("errorifexists").partitionBy("series").parquet(out)
    return spark.read.parquet(out).select("company_id", "series", "trade_date", "value")


# Reference SQL (DuckDB dialect) stating the same results over the stored tables.
LATEST_TRADING_DATE_SQL = """
SELECT company_id, series, max(trade_date) AS latest_date
FROM quotes
GROUP BY company_id, series
"""

DEDUPLICATED_QUOTES_SQL = """
SELECT company_id, series, trade_date,
       arg_max_null(value, (received_at, value IS NOT NULL, value)) AS value,
       max(received_at) AS received_at
FROM quotes
GROUP BY company_id, series, trade_date
"""

TRAILING_YEAR_SQL = """
WITH d AS (""" + DEDUPLICATED_QUOTES_SQL + """),
e AS (SELECT company_id, series, max(trade_date) AS end_date FROM d GROUP BY company_id, series)
SELECT d.company_id, d.series, d.trade_date, d.value
FROM d JOIN e USING (company_id, series)
WHERE d.trade_date BETWEEN CAST(e.end_date - INTERVAL 12 MONTH AS DATE) AND e.end_date
"""

MOVING_AVERAGES_SQL = """
WITH d AS (""" + DEDUPLICATED_QUOTES_SQL + """),
p AS (SELECT company_id, trade_date, value FROM d WHERE series = 'price')
SELECT company_id, trade_date,
  CASE WHEN count(*) OVER w50 = 50 AND count(value) OVER w50 = 50 THEN avg(value) OVER w50 END AS dma50,
  CASE WHEN count(*) OVER w200 = 200 AND count(value) OVER w200 = 200 THEN avg(value) OVER w200 END AS dma200
FROM p
WINDOW w50 AS (PARTITION BY company_id ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
       w200 AS (PARTITION BY company_id ORDER BY trade_date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
"""
