"""Portfolio views: holdings search, allocation shares, value timelines and movers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.ordering import ordinal

SORT_KEYS = {"date": "opened_on", "value": "value", "category": "category"}


def filtered_holdings(positions: DataFrame, search: str = "", asset_type: str = "All", status: str = "All") -> DataFrame:
    """Positions whose name contains ``search`` literally, case ignored; ``All`` turns a filter off."""
    rows = positions
    if search:
        rows = rows.filter(F.lower("name").contains(search.lower()))
    if asset_type != "All":
        rows = rows.filter(F.col("asset_type") == asset_type)
    if status != "All":
        rows = rows.filter(F.col("status") == status)
    return rows


def holdings_view(positions: DataFrame, search: str = "", asset_type: str = "All", status: str = "All",
                  sort_by: str = "date", descending: bool = True) -> DataFrame:
    """Literal case-insensitive name search, optional filters, stable sort with NULLs last.

    ``rank`` is a global position; it is computed with :func:`ordinal`, so the
    sort is spread over many tasks.
    """
    if sort_by not in SORT_KEYS:
        raise ValueError(f"unknown sort key {sort_by!r}")
    rows = filtered_holdings(positions, search, asset_type, status)
    key = F.col(SORT_KEYS[sort_by])
    order = [key.desc_nulls_last() if descending else key.asc_nulls_last(), F.col("seq")]
    ranked = ordinal(rows, [], order, "rank")
    return ranked.select("rank", "portfolio_id", "seq", "name", "category", "value", "status")


def allocation_shares(positions: DataFrame) -> DataFrame:
    """Value and percent of total per asset type, and per category within each asset type."""
    rows = positions.filter(F.col("value").isNotNull())
    by_type = rows.groupBy("portfolio_id", "asset_type").agg(F.sum("value").alias("total"))
    portfolio_total = F.sum("total").over(Window.partitionBy("portfolio_id"))
    types = by_type.select(
        "portfolio_id", F.lit("asset_type").alias("level"), F.col("asset_type").alias("grp"), "total",
        F.round(F.try_divide(F.col("total") * 100, portfolio_total), 1).alias("pct"),
    )
    by_cat = rows.groupBy("portfolio_id", "asset_type", "category").agg(F.sum("value").alias("total"))
    type_total = F.sum("total").over(Window.partitionBy("portfolio_id", "asset_type"))
    cats = by_cat.select(
        "portfolio_id", F.lit("category").alias("level"),
        F.concat_ws("/", "asset_type", F.coalesce("category", F.lit("(none)"))).alias("grp"), "total",
        F.round(F.try_divide(F.col("total") * 100, type_total), 1).alias("pct"),
    )
    return types.unionByName(cats)


# Timeline ranges and how many of the latest points each shows; 'Max' shows all.
RANGE_POINTS = {"3M": 2, "6M": 3, "1Y": 4, "3Y": 6, "5Y": 8, "Max": None}


def value_timeline(positions: DataFrame) -> DataFrame:
    """Per portfolio and month: value opened that month and the running total to date."""
    monthly = positions.filter(F.col("value").isNotNull()).groupBy(
        "portfolio_id", F.trunc("opened_on", "month").alias("month")
    ).agg(F.sum("value").alias("added"))
    running = Window.partitionBy("portfolio_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("portfolio_id", "month", "added", F.sum("added").over(running).alias("value"))


def portfolio_last_points(timeline: DataFrame, period: str = "1Y") -> DataFrame:
    """The last N points of each portfolio's timeline (points, not months)."""
    if period not in RANGE_POINTS:
        raise ValueError(f"unknown range {period!r}")
    n = RANGE_POINTS[period]
    latest_first = Window.partitionBy("portfolio_id").orderBy(F.col("month").desc())
    ranked = timeline.withColumn("_r", F.row_number().over(latest_first))
    if n is not None:
        ranked = ranked.filter(F.col("_r") <= n)
    return ranked.select("portfolio_id", F.date_format("month", "yyyy-MM").alias("month"), "value")


def market_value(positions: DataFrame, owners: DataFrame, prices: DataFrame) -> DataFrame:
    """Money invested and market value of every portfolio at each month end that has prices.

    ``owners`` names the one company (``company_id``) behind a holding's
    ``name``. Its equity positions are valued at the company's last price until
    the month end, all others as bought. Positions are summed up by the month they
    were opened in before they are repeated for the months they are open.
    """
    monthly = prices.filter("value IS NOT NULL").groupBy("company_id", F.last_day("trade_date").alias("month_end")).agg(
        F.max_by("value", "trade_date").alias("market_price"))
    first, last = monthly.agg(F.min("month_end"), F.max("month_end")).first()
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")

    def repeated(rows: DataFrame, until) -> DataFrame:
        """A row for each month end from its own to ``until``."""
        months = F.sequence(F.trunc("month_end", "month"), F.trunc(until, "month"), F.expr("INTERVAL 1 MONTH"))
        return rows.filter(F.col("month_end") <= until).withColumn("month_end", F.explode(months)).withColumn("month_end", F.last_day("month_end"))

    following = F.lead("month_end").over(Window.partitionBy("company_id").orderBy("month_end"))
    priced = monthly.withColumn("_until", F.coalesce(F.last_day(F.add_months(following, -1)), last))
    priced = repeated(priced, F.col("_until")).drop("_until")
    owned = owners.select("name", F.lit("Equity").alias("asset_type"), "company_id")
    bought = positions.filter("opened_on IS NOT NULL").join(owned, ["name", "asset_type"], "left").groupBy(
        "portfolio_id", "company_id", F.greatest(F.last_day("opened_on"), first).alias("month_end")
    ).agg(F.sum("quantity").alias("quantity"), F.sum(F.col("quantity") * F.col("price")).alias("invested"), F.count("*").alias("n"))
    held = repeated(bought, last)
    as_bought = held.filter("company_id IS NULL").withColumn("market_price", F.lit(None).cast("double"))
    valued = held.filter("company_id IS NOT NULL").join(priced, ["company_id", "month_end"], "left").unionByName(as_bought)
    at_market = F.col("market_price").isNotNull()
    return valued.groupBy("portfolio_id", "month_end").agg(
        F.sum("invested").alias("invested"),
        F.sum(F.when(at_market, F.col("quantity") * F.col("market_price")).otherwise(F.col("invested"))).alias("market_value"),
        F.sum(F.when(at_market, F.col("n")).otherwise(0)).cast("int").alias("n_priced"))


def day_changes(prices: DataFrame) -> DataFrame:
    """Per company: latest price and its change from the previous trading row."""
    w = Window.partitionBy("company_id").orderBy("trade_date")
    with_prev = prices.withColumn("_prev", F.lag("value").over(w))
    latest = with_prev.groupBy("company_id").agg(F.max_by(F.struct("trade_date", "value", "_prev"), "trade_date").alias("l"))
    return latest.select(
        "company_id", F.col("l.trade_date").alias("trade_date"), F.col("l.value").alias("ltp"),
        (F.col("l.value") - F.col("l._prev")).alias("change"),
    )


def watchlist_movers(watchlist: DataFrame, direction: str = "gainers") -> DataFrame:
    """Gainers (change > 0), losers (change < 0) or all rows of the watchlist."""
    if direction == "gainers":
        return watchlist.filter(F.col("change") > 0)
    if direction == "losers":
        return watchlist.filter(F.col("change") < 0)
    if direction == "all":
        return watchlist
    raise ValueError(f"unknown direction {direction!r}")


def indicator_panel(settings: DataFrame, indicators: DataFrame, own: DataFrame, region: str = "India") -> DataFrame:
    """Each portfolio's indicators: those of its region that it has not hidden, and those it added.

    A portfolio without a chosen region sees ``region``. An added indicator
    needs a name and a value; a change that is no number counts as 0. An
    indicator without a fall points up.
    """
    hidden = own.select("portfolio_id", F.col("hidden_indicator_id").alias("indicator_id")).filter("indicator_id IS NOT NULL")
    shown = (
        settings.select("portfolio_id", F.coalesce("region", F.lit(region)).alias("region")).join(indicators, "region")
        .join(hidden, ["portfolio_id", "indicator_id"], "left_anti")
        .select("portfolio_id", "indicator_id", "name", "value", "change", F.lit(False).alias("added"))
    )
    number = F.regexp_extract("change_text", r"^\s*([+-]?(?:\d+\.?\d*|\.\d+))", 1).try_cast("double")
    added = own.filter("hidden_indicator_id IS NULL AND trim(name) != '' AND trim(value) != ''").select(
        "portfolio_id", F.col("entry_id").alias("indicator_id"), "name", "value", F.coalesce(number, F.lit(0.0)).alias("change"),
        F.lit(True).alias("added"),
    )
    return shown.unionByName(added).withColumn("direction", F.when(F.col("change") >= 0, "up").otherwise("down"))
