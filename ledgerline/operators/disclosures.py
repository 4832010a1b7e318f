"""Disclosure views: overview metrics, shareholdings, insider trades and pledges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.companies import with_company
from ledgerline.operators.ordering import ordinal


def company_stats(metrics: DataFrame) -> DataFrame:
    """Metric rows tagged by group: value as double, NULL unit as '', date as yyyy-MM-dd."""
    return metrics.select(
        "company_id", "metric_group", "metric", F.col("value").cast("double"),
        F.coalesce("unit", F.lit("")).alias("unit"), F.date_format("as_of", "yyyy-MM-dd").alias("as_of"),
    )


SHAREHOLDER_COLUMNS = ["holding_id", "investor", "as_of", "shares", "chg_shares", "owned_pct", "market_value",
                       "chg_shares_pct", "portfolio_pct"]


def shareholders(holdings: DataFrame, companies: DataFrame) -> DataFrame:
    """Positions of known companies with name, ticker and per-company ordinal by holding id."""
    named = with_company(holdings.select("company_id", *SHAREHOLDER_COLUMNS), companies)
    numbered = ordinal(named, ["company_id"], ["holding_id"])
    return numbered.select("company_id", "full_name", "ticker", "ordinal", *SHAREHOLDER_COLUMNS)


TRADE_COLUMNS = ["trade_id", "company_id", "full_name", "person_name", "category_of_person", "security_type",
                 "action", "shares", "pct", "amount", "reported_on"]


def insider_trades_view(trades: DataFrame, companies: DataFrame) -> DataFrame:
    return with_company(trades.drop("company_name"), companies, ("full_name",)).select(*TRADE_COLUMNS)


PLEDGE_ACTIONS = ["pledge_creation", "pledge_release", "pledge_invocation"]


def pledged_shares(trades: DataFrame, companies: DataFrame) -> DataFrame:
    """Pledge disclosures matched to companies by the exact filed company name (not by id)."""
    pledges = trades.filter(F.col("action").isin(PLEDGE_ACTIONS))
    names = companies.select(F.col("company_id").alias("matched_company_id"), F.col("full_name").alias("company_name"), "ticker")
    return pledges.join(names, "company_name", "inner").select(
        "trade_id", "matched_company_id", "company_name", "ticker", "person_name", "category_of_person",
        "action", "shares", "pct", "amount", "reported_on",
    )


def invoked_pledges(trades: DataFrame, companies: DataFrame) -> DataFrame:
    """Registered companies whose pledged shares were seized: how often, how many shares, and when last."""
    seized = trades.filter("action = 'pledge_invocation'").groupBy("company_id").agg(
        F.count("*").cast("int").alias("invocations"), F.sum("shares").alias("invoked_shares"), F.max("reported_on").alias("last_invoked"))
    return companies.select("company_id", "full_name").join(seized, "company_id")


BRIEFED_RATIOS = ["debt_to_equity", "interest_coverage", "cash_ratio"]


def pledge_risk_brief(invoked: DataFrame, ratios: DataFrame, prices: DataFrame) -> DataFrame:
    """Companies of ``invoked_pledges`` with their latest year's debt ratios and the price since the last seizure."""
    latest = ratios.groupBy("company_id").agg(F.max("fiscal_year").alias("fiscal_year"), *[
        F.max_by("value", F.when(F.col("ratio") == name, F.col("fiscal_year"))).alias(name) for name in BRIEFED_RATIOS])
    known = prices.filter("value IS NOT NULL").join(invoked.select("company_id", "last_invoked"), "company_id")
    moved = known.groupBy("company_id").agg(
        F.max_by("value", F.when(F.col("trade_date") <= F.col("last_invoked"), F.col("trade_date"))).alias("price_then"),
        F.max_by("value", "trade_date").alias("price_now"))
    return invoked.join(latest, "company_id", "left").join(moved, "company_id", "left").select(
        *invoked.columns, "fiscal_year", *BRIEFED_RATIOS, "price_then", "price_now",
        F.expr("100 * (try_divide(price_now, price_then) - 1)").alias("price_change_pct"))


def corporate_actions(actions: DataFrame, companies: DataFrame) -> DataFrame:
    """Every corporate action; ``full_name`` and ``ticker`` are NULL if its company is not registered."""
    named = companies.select("company_id", "full_name", "ticker")
    return actions.join(named, "company_id", "left").select(
        "action_id", "company_id", "full_name", "ticker", "series", "purpose", "face_value",
        "ex_date", "record_date", "book_closure_start_date", "book_closure_end_date",
    )
