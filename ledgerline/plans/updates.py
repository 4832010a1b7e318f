"""Bring stored ratios and daily series up to date with what has arrived since, without a full rebuild.

Both stores keep the winners among each run's arrivals. The current value of a
fact or quote is the winner over all runs, so a late arrival can lose to a
stored one, and arrivals that are loaded twice change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators import market
from ledgerline.operators.facts import FACT_COLUMNS, accepted_cells, latest_per_key
from ledgerline.operators.ratios import all_ratios
from ledgerline.operators.stores import complete_runs, next_run, written
from ledgerline.plans.market import quotes
from ledgerline.plans.statements import cells
from ledgerline.session import job_dir

# Stored tables are built from what had arrived before this time; the rest is an update.
STORED_BEFORE = "TIMESTAMP '2025-03-01 00:00:00 UTC'"

RATIO_KEY = ["company_id", "fiscal_year", "ratio"]


def update_ratios(spark: SparkSession, store: str, new_cells: DataFrame, new_quotes: DataFrame) -> DataFrame:
    """Add arrivals to the ratios in ``store`` and return every ratio that this adds or changes.

    Only companies with arrivals are computed again. The run's folder holds the
    winners among its arrivals, a new snapshot of all ratios, and the changes.
    """
    earlier, run = complete_runs(spark, store, "changes"), next_run(spark, store)
    new_facts = written(latest_per_key(accepted_cells(new_cells)).select(*FACT_COLUMNS), f"{run}/facts")
    new_prices = written(market.dedup_quotes(new_quotes.filter("series = 'price'")), f"{run}/prices")
    touched = new_facts.select("company_id").union(new_prices.select("company_id")).distinct()

    def of_touched(part: str, new: DataFrame) -> DataFrame:
        """The part's rows from all runs, of companies with arrivals."""
        return spark.read.schema(new.schema).parquet(*[f"{r}/{part}" for r in [*earlier, run]]).join(touched, "company_id", "left_semi")

    prices = market.dedup_quotes(of_touched("prices", new_prices)).select("company_id", "trade_date", "value")
    fresh = all_ratios(latest_per_key(of_touched("facts", new_facts)), prices)
    before = spark.read.parquet(f"{earlier[-1]}/ratios") if earlier else fresh.limit(0)
    after = written(before.join(touched, "company_id", "left_anti").unionByName(fresh), f"{run}/ratios")

    old = before.select(*RATIO_KEY, F.col("value").alias("old_value"), F.lit(True).alias("_known"))
    compared = after.join(touched, "company_id", "left_semi").withColumnRenamed("value", "new_value").join(old, RATIO_KEY, "left")
    changes = compared.filter("_known IS NULL OR NOT old_value <=> new_value").select(
        *RATIO_KEY, F.expr("if(_known, 'changed', 'added')").alias("change"), "old_value", "new_value")
    return written(changes, f"{run}/changes")


def ratio_table_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the ratios as of a date, then add what arrived afterwards, and return what changed."""
    store, raw, feed = job_dir(spark, "ratio_store"), cells(spark, tables_dir), quotes(spark, tables_dir)
    stored_cells, stored_quotes = F.expr(f"scraped_at < {STORED_BEFORE}"), F.expr(f"received_at < {STORED_BEFORE}")
    update_ratios(spark, store, raw.filter(stored_cells), feed.filter(stored_quotes))
    return update_ratios(spark, store, raw.filter(~stored_cells), feed.filter(~stored_quotes))


# The longest moving average covers a day and this many trading rows before it.
TAIL_ROWS = 199


def current_series(spark: SparkSession, store: str) -> DataFrame:
    """The stored daily series: each day's value from the last run that changed it."""
    runs = complete_runs(spark, store, "changes")
    parts = spark.read.parquet(*[f"{run}/changes" for run in runs]).withColumn("_run", F.col("_metadata.file_path"))
    # Run folders are numbered, so a later run's files also come later in name order.
    last = parts.groupBy(*market.SERIES_KEY).agg(F.max_by(F.struct("change", "new_value"), "_run").alias("_last"))
    return last.filter("_last.change != 'removed'").select(*market.SERIES_KEY, F.col("_last.new_value").alias("value"))


def _averages_since(prices: DataFrame, since: DataFrame) -> DataFrame:
    """Moving averages from each company's ``since`` on, computed from that day's rows and the few before it."""
    dated = prices.join(since, "company_id")
    # How many rows lie between this one and the first day that is computed again.
    to_go = F.sum(F.when(F.col("trade_date") < F.col("since"), 1).otherwise(0)).over(
        Window.partitionBy("company_id").orderBy(F.desc("trade_date")))
    tail = dated.withColumn("_to_go", to_go).filter(F.col("_to_go") <= TAIL_ROWS)
    return market.moving_averages(tail).join(since, "company_id").filter("trade_date >= since").drop("since")


def update_series(spark: SparkSession, store: str, new_quotes: DataFrame) -> DataFrame:
    """Add arrivals to the daily series in ``store`` and return every row that this adds, removes or changes.

    The run's folder holds the winners among its arrivals and the changed rows,
    so history that no arrival touches stays as it is. An average is computed
    again from the company's first changed price on.
    """
    earlier, run = complete_runs(spark, store, "changes"), next_run(spark, store)
    arrived = written(market.dedup_quotes(new_quotes.filter("series IN ('price', 'volume')")), f"{run}/quotes")
    stored = current_series(spark, store) if earlier else arrived.select(*market.SERIES_KEY, "value").limit(0)
    kept = spark.read.schema(arrived.schema).parquet(*[f"{r}/quotes" for r in [*earlier, run]])
    winners = market.dedup_quotes(kept.join(arrived.select("company_id").distinct(), "company_id", "left_semi"))

    old = stored.select(*market.SERIES_KEY, F.col("value").alias("old_value"), F.lit(True).alias("_old"))
    new_days = winners.join(arrived.select(*market.SERIES_KEY), market.SERIES_KEY, "left_semi").select(
        *market.SERIES_KEY, F.col("value").alias("new_value"), F.lit(True).alias("_new"))
    days = written(new_days.join(old, market.SERIES_KEY, "left").filter("_old IS NULL OR NOT old_value <=> new_value"), f"{run}/days")

    since = days.filter("series = 'price'").groupBy("company_id").agg(F.min("trade_date").alias("since"))
    averages = _averages_since(winners.filter("series = 'price'").select("company_id", "trade_date", "value"), since)
    new_averages = averages.unpivot(["company_id", "trade_date"], ["dma50", "dma200"], "series", "new_value").filter(
        "new_value IS NOT NULL").select(*market.SERIES_KEY, "new_value", F.lit(True).alias("_new"))
    old_averages = old.filter("series IN ('dma50', 'dma200')").join(since, "company_id").filter("trade_date >= since").drop("since")
    compared = new_averages.join(old_averages, market.SERIES_KEY, "full_outer").filter(
        "_old IS NULL OR _new IS NULL OR NOT old_value <=> new_value")
    change = F.expr("CASE WHEN _old IS NULL THEN 'added' WHEN _new IS NULL THEN 'removed' ELSE 'changed' END").alias("change")
    changes = days.unionByName(compared).select(*market.SERIES_KEY, change, "old_value", "new_value")
    return written(changes, f"{run}/changes")


def market_series_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the daily series as of a date, then add what arrived afterwards, and return what changed.

    Differences of no more than one part in 10^11 are stored, but not reported.
    """
    store, feed = job_dir(spark, "series_store"), quotes(spark, tables_dir)
    before = F.expr(f"received_at < {STORED_BEFORE}")
    update_series(spark, store, feed.filter(before))
    changes = update_series(spark, store, feed.filter(~before))
    return changes.filter("""change != 'changed' OR old_value IS NULL OR new_value IS NULL
        OR abs(new_value - old_value) > 1e-11D * greatest(abs(old_value), abs(new_value))""")
