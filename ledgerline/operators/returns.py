"""What shares returned: prices adjusted for bonus issues and splits, and returns after disclosures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_NUMBER = r"([0-9]+(?:\\.[0-9]+)?)"
_BONUS = rf"(?i)\\bBonus\\s+{_NUMBER}\\s*:\\s*{_NUMBER}"
_SPLIT = rf"(?i)\\bSplit\\s+From\\s+R[se]\\.?\\s*{_NUMBER}(?:\\s*/-)?\\s+To\\s+R[se]\\.?\\s*{_NUMBER}"


def share_ratios(actions: DataFrame) -> DataFrame:
    """Old price units per new one for every bonus issue and split: ``company_id``, ``ex_date``, ``ratio``.

    ``Bonus 1:2`` gives one new share for two held, so a share is worth 2/3 of
    what it was; a split from Rs 10 to Rs 2 makes it a fifth. A purpose may name
    both. An action entered again, with the same day and ratio, counts once.
    Actions without a day or with a zero are left out.
    """
    def number(pattern: str, group: int) -> str:
        return f"try_cast(regexp_extract(purpose, '{pattern}', {group}) AS double)"

    new, held, old, face = number(_BONUS, 1), number(_BONUS, 2), number(_SPLIT, 1), number(_SPLIT, 2)
    ratios = (f"array(CASE WHEN {new} > 0 AND {held} > 0 THEN {held} / ({new} + {held}) END, "
              f"CASE WHEN {old} > 0 AND {face} > 0 THEN {face} / {old} END)")
    named = actions.filter("ex_date IS NOT NULL AND (purpose ILIKE '%bonus%' OR purpose ILIKE '%split%')")
    return named.selectExpr("company_id", "ex_date", f"explode({ratios}) AS ratio").filter("ratio IS NOT NULL").distinct()


def adjusted_prices(prices: DataFrame, actions: DataFrame) -> DataFrame:
    """Every price with the ``factor`` that makes it comparable with the company's prices of today.

    A company's actions travel as one short list, so a price row is joined once
    however many actions came after it.
    """
    listed = share_ratios(actions).groupBy("company_id").agg(F.sort_array(F.collect_list(F.struct("ex_date", "ratio"))).alias("_later"))
    factor = F.expr("coalesce(aggregate(filter(_later, a -> a.ex_date > trade_date), 1D, (f, a) -> f * a.ratio), 1D)")
    return prices.join(listed, "company_id", "left").select(
        "company_id", "trade_date", F.col("value").alias("price"), factor.alias("factor"), (F.col("value") * factor).alias("adjusted_price"))


def latest_prices(prices: DataFrame) -> DataFrame:
    """Each company's last known price, ``market_price``; days without a value are passed over."""
    known = prices.filter(F.col("value").isNotNull())
    return known.groupBy("company_id").agg(F.max_by("value", "trade_date").alias("market_price"))


def returns_after(trades: DataFrame, companies: DataFrame, prices: DataFrame, days: int = 30) -> DataFrame:
    """Each trade with the share's return over ``days`` prices after its disclosure, beside its sector's.

    The return starts at the first price on or after ``reported_on``. Peers are
    the other companies of the sector with a price on both days. Trades of one
    company and day share their dates, and companies of a sector mostly trade on
    the same days, so sector returns are computed once for each pair of dates,
    and a company's own return is taken out again.
    """
    known = prices.filter("value > 0").select("company_id", "trade_date", "value")
    by_day = Window.partitionBy("company_id").orderBy("trade_date")
    spans = known.select(
        "company_id", F.col("trade_date").alias("day"),
        F.struct(F.col("trade_date").alias("start_date"), F.lead("trade_date", days).over(by_day).alias("end_date"),
                 (100 * (F.lead("value", days).over(by_day) / F.col("value") - 1)).alias("return_pct")).alias("span"))
    asked = trades.select("company_id", F.col("reported_on").alias("day"), F.lit(None).cast(spans.schema["span"].dataType).alias("span")).distinct()
    # Read from the latest day back, the last span passed is the first on or after a disclosure.
    backwards = Window.partitionBy("company_id").orderBy(F.desc("day"), F.col("span").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    started = (
        spans.unionByName(asked).withColumn("_next", F.last("span", ignorenulls=True).over(backwards)).filter("span IS NULL")
        .select("company_id", F.col("day").alias("reported_on"), "_next.*")
    )
    sectors = companies.select("company_id", "sector")
    dated = started.join(sectors, "company_id", "left")
    periods = dated.filter("end_date IS NOT NULL AND sector IS NOT NULL").select("sector", "start_date", "end_date").distinct()
    begun = known.join(sectors, "company_id").select("company_id", "sector", F.col("trade_date").alias("start_date"), F.col("value").alias("_from"))
    ended = known.select("company_id", F.col("trade_date").alias("end_date"), F.col("value").alias("_to"))
    by_sector = periods.join(begun, ["sector", "start_date"]).join(ended, ["company_id", "end_date"]).groupBy("sector", "start_date", "end_date").agg(
        F.count("*").alias("_n"), F.sum(100 * (F.col("_to") / F.col("_from") - 1)).alias("_sum"))
    others = F.coalesce(F.col("_n") - 1, F.lit(0)).cast("int")
    compared = dated.join(by_sector, ["sector", "start_date", "end_date"], "left").select(
        "company_id", "reported_on", "start_date", "end_date", "return_pct", others.alias("n_peers"),
        F.when(others > 0, (F.col("_sum") - F.col("return_pct")) / others).alias("peer_return_pct"))
    return trades.select("trade_id", "company_id", "action", "reported_on").join(compared, ["company_id", "reported_on"], "left").select(
        "trade_id", "company_id", "action", "start_date", "end_date", "return_pct", "n_peers", "peer_return_pct")
