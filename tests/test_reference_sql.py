"""Queries against their reference SQL, run by DuckDB over the same stored tables."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb
import pytest

from ledgerline.plans import analysis, companies, market, statements

CASES = [
    ("statement_facts", statements.facts, statements.CURRENT_FACTS_SQL),
    ("fact_restatements", statements.fact_restatements, statements.FACT_RESTATEMENTS_SQL),
    ("latest_trading_date", market.latest_trading_date, market.LATEST_TRADING_DATE_SQL),
    ("deduplicated_quotes", lambda s, d: market.deduped(s, d), market.DEDUPLICATED_QUOTES_SQL),
    ("trailing_period", market.trailing_period, market.TRAILING_YEAR_SQL),
    ("moving_averages", market.moving_averages, market.MOVING_AVERAGES_SQL),
    ("company_by_id", companies.company_by_id, companies.COMPANY_BY_ID_SQL),
    ("company_universe", companies.company_universe, companies.COMPANY_UNIVERSE_SQL),
    ("company_overview", companies.company_overview, companies.COMPANY_OVERVIEW_SQL),
    ("annual_reports", companies.annual_reports, companies.ANNUAL_REPORTS_SQL),
    ("quarterly_reports", companies.quarterly_reports, companies.QUARTERLY_REPORTS_SQL),
    ("company_stats", companies.company_stats, companies.COMPANY_STATS_SQL),
    ("shareholders", companies.shareholders, companies.SHAREHOLDERS_SQL),
    ("insider_trades_view", companies.insider_trades_view, companies.INSIDER_TRADES_VIEW_SQL),
    ("allocation_shares", companies.allocation_shares, companies.ALLOCATION_SHARES_SQL),
    ("adjusted_prices", analysis.adjusted_prices, analysis.ADJUSTED_PRICES_SQL),
    ("insider_trade_returns", analysis.insider_trade_returns, analysis.INSIDER_TRADE_RETURNS_SQL),
    ("source_disagreements", analysis.source_disagreements, analysis.SOURCE_DISAGREEMENTS_SQL),
    ("unread_alert_counts", companies.unread_alert_counts, companies.UNREAD_ALERT_COUNTS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, query, sql, scale):
    tables_dir = os.path.join(data_root, scale)
    got = _rows(query(spark, tables_dir).collect())
    want = _rows(_duck(tables_dir, sql))
    assert len(got) == len(want)
    assert got == want
