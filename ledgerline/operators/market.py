"""Daily market series: deduplication, latest dates, trailing windows, moving averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES_KEY = ["company_id", "series", "trade_date"]

# Trailing periods accepted by the price views, in months.
PERIOD_MONTHS = {"1month": 1, "6month": 6, "1yr": 12, "3yr": 36, "5yr": 60, "10yr": 120}


def quote_winner_order() -> F.Column:
    """Later receipt wins; on a tie the greater value wins, NULL lowest."""
    return F.struct(F.col("received_at"), F.col("value").isNotNull(), F.col("value"))


def dedup_quotes(quotes: DataFrame) -> DataFrame:
    """One current row per (company, series, day): late rows and corrections applied.

    A grouped ``max_by`` keyed by the trading day combines map-side, so repeats
    and corrections of one day meet in one small group however hot the company.
    """
    winner = F.max_by(F.struct("value", "received_at"), quote_winner_order()).alias("w")
    return quotes.groupBy(*SERIES_KEY).agg(winner).select(*SERIES_KEY, "w.value", "w.received_at")


def latest_trading_date(quotes: DataFrame) -> DataFrame:
    """Greatest trade date per company and series, over every row including NULL values."""
    return quotes.groupBy("company_id", "series").agg(F.max("trade_date").alias("latest_date"))


def months_for(period: str) -> int:
    if period not in PERIOD_MONTHS:
        raise ValueError(f"unknown period {period!r}; expected one of {list(PERIOD_MONTHS)}")
    return PERIOD_MONTHS[period]


def trailing_period(rows: DataFrame, period: str) -> DataFrame:
    """Rows from N months before each series' own latest date up to that date.

    The latest date is an aggregate joined back on (company, series); the
    aggregate has one row per series, so the join is a broadcast-sized lookup
    rather than a window that would sort each whole series in one task.
    ``add_months`` clamps the day to the month's length (2024-03-31 minus one
    month is 2024-02-29).
    """
    months = months_for(period)
    latest = rows.groupBy("company_id", "series").agg(F.max("trade_date").alias("_end"))
    joined = rows.join(latest, ["company_id", "series"], "inner")
    start = F.add_months(F.col("_end"), -months)
    return joined.filter((F.col("trade_date") >= start) & (F.col("trade_date") <= F.col("_end"))).drop("_end")


def price_with_volume(deduped: DataFrame, series: str = "price", period: str = "6month") -> DataFrame:
    """A main series over a trailing period with volume beside it, each cut from its own latest date."""
    if series not in ("price", "dma50", "dma200"):
        raise ValueError(f"unknown series {series!r}")
    main = trailing_period(deduped.filter(F.col("series") == series), period).select("company_id", "trade_date", "value")
    volume = trailing_period(deduped.filter(F.col("series") == "volume"), period).select(
        "company_id", "trade_date", F.col("value").alias("volume")
    )
    volume = volume.join(main.select("company_id").distinct(), "company_id", "left_semi")
    return main.join(volume, ["company_id", "trade_date"], "full_outer").select(
        "company_id", "trade_date", "value", "volume"
    )


def moving_averages(prices: DataFrame, windows: tuple[int, ...] = (50, 200)) -> DataFrame:
    """Simple means over the last N trading rows; NULL until N rows exist or if any is NULL.

    The window is per company in trade-date order. Deduplicated prices hold at
    most one row per calendar day, so a company's partition is bounded by the
    length of its history, not by how much data the feed sends.
    """
    ordered = Window.partitionBy("company_id").orderBy("trade_date")
    cols = []
    for n in windows:
        frame = ordered.rowsBetween(1 - n, 0)
        full = (F.count(F.lit(1)).over(frame) == n) & (F.count("value").over(frame) == n)
        cols.append(F.when(full, F.avg("value").over(frame)).alias(f"dma{n}"))
    return prices.select("company_id", "trade_date", *cols)


def market_series(deduped: DataFrame, averages: DataFrame) -> DataFrame:
    """Long daily series table: price and volume rows plus non-NULL moving averages."""
    base = deduped.filter(F.col("series").isin("price", "volume")).select(*SERIES_KEY, "value")
    avg_cols = [c for c in averages.columns if c.startswith("dma")]
    stacked = averages.unpivot(["company_id", "trade_date"], avg_cols, "series", "value").filter(F.col("value").isNotNull())
    return base.unionByName(stacked.select(*SERIES_KEY, "value"))
