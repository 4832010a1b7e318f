"""Company dimension: lookups, universes, registration and name joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.ordering import ordinal

COMPANY_COLUMNS = ["company_id", "full_name", "ticker"]


def with_company(df: DataFrame, companies: DataFrame, columns: tuple[str, ...] = ("full_name", "ticker")) -> DataFrame:
    """Add company name columns by id; rows of unknown companies are dropped.

    The company table is a dimension. Spark broadcasts it when its estimated
    size is under the broadcast threshold and falls back to a shuffle join
    otherwise; adaptive execution re-checks with the real size at run time.
    """
    dim = companies.select("company_id", *columns)
    return df.join(dim, "company_id", "inner")


def company_by_id(companies: DataFrame, ids: DataFrame) -> DataFrame:
    """Id, name and ticker for requested ids (a one-column ``company_id`` frame)."""
    wanted = ids.select(F.col("company_id").cast("bigint")).distinct()
    return companies.select(*COMPANY_COLUMNS).join(wanted, "company_id", "left_semi")


def company_universe(companies: DataFrame, tickers: DataFrame) -> DataFrame:
    """Companies whose ticker is in the list; exact, case-sensitive, NULL never matches."""
    wanted = tickers.select(F.col("ticker")).filter(F.col("ticker").isNotNull()).distinct()
    return companies.select(*COMPANY_COLUMNS).join(wanted, "ticker", "left_semi").select(*COMPANY_COLUMNS)


def ticker_index(companies: DataFrame) -> DataFrame:
    """One company id per ticker (the lowest, should a ticker repeat)."""
    return (
        companies.filter(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(F.min("company_id").alias("company_id"))
    )


def register_companies(companies: DataFrame, tickers: DataFrame) -> DataFrame:
    """Ids for requested tickers; unknown tickers get ``max(id) + rank`` in binary order.

    Only the new tickers are ranked, so the ordering window covers the tickers
    not yet registered, not the whole company table.
    """
    requested = tickers.select("ticker").filter(F.col("ticker").isNotNull()).distinct()
    index = ticker_index(companies)
    known = requested.join(index, "ticker", "inner").select("ticker", "company_id", F.lit(False).alias("is_new"))
    new = requested.join(index, "ticker", "left_anti")
    top = companies.agg(F.coalesce(F.max("company_id"), F.lit(0)).alias("_top")).withColumn("_one", F.lit(1))
    ranked = ordinal(new, [], ["ticker"], "_rank").withColumn("_one", F.lit(1))
    fresh = ranked.join(F.broadcast(top), "_one").select(
        "ticker", (F.col("_top") + F.col("_rank")).cast("bigint").alias("company_id"), F.lit(True).alias("is_new")
    )
    return known.unionByName(fresh)


def company_overview(companies: DataFrame, overviews: DataFrame | None = None) -> DataFrame:
    """Overview text per company; 'No overview available' only when no overview row exists."""
    if overviews is None:
        overviews = companies.select("company_id", "overview_text")
    marked = overviews.select("company_id", "overview_text", F.lit(True).alias("_has_row"))
    joined = companies.select("company_id", "ticker").join(marked, "company_id", "left")
    overview = F.when(F.col("_has_row").isNull(), F.lit("No overview available")).otherwise(F.col("overview_text"))
    return joined.select("company_id", "ticker", overview.alias("overview"))


def annual_reports(companies: DataFrame, first_year: int = 2022, years: int = 3) -> DataFrame:
    """Annual file ids with the year each list position stands for."""
    exploded = companies.select("company_id", "ticker", F.posexplode("annual_file_ids").alias("position", "file_id"))
    year = F.when(F.col("position") < years, F.col("position") + first_year)
    return exploded.select(
        "company_id", "ticker", F.col("position").cast("int"), year.cast("int").alias("year"), "file_id"
    )


def quarterly_reports(companies: DataFrame, quarters: list[int], from_end: bool = True) -> DataFrame:
    """The ``q``-th quarterly file counted from the end of each list (or from the start)."""
    valid = sorted({q for q in quarters if 1 <= q <= 4})
    if not valid:
        return companies.sparkSession.createDataFrame([], "company_id bigint, quarter int, file_id string")
    ids = F.col("quarterly_file_ids")
    rows = companies.filter(ids.isNotNull()).select(
        "company_id", ids.alias("ids"), F.explode(F.array(*[F.lit(q) for q in valid])).alias("quarter")
    )
    rows = rows.filter(F.col("quarter") <= F.size("ids"))
    index = -F.col("quarter") if from_end else F.col("quarter")
    return rows.select("company_id", F.col("quarter").cast("int"), F.try_element_at("ids", index).alias("file_id"))
